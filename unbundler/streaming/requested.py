"""Break out batches as they are requested, while sales lines and requests keep arriving in any order.

Both streams run through one query. Every micro-batch keeps what arrived, then replaces each parent that has become due:
a new line of a batch requested by now, or a line kept earlier whose batch is requested for the first time. So a parent is
replaced exactly once, whichever came first, and lines that wait for a request lie in a table instead of in stream state.

Tables under ``root``, each with one folder for each micro-batch:

- ``arrived``: lines and requests as delivered, by date;
- ``requests``: all batches requested so far, with the micro-batch that first asked for each;
- ``parents``: lines that became due; those with text too long for the archive stay in the sales table;
- ``items``: the item lines of the others, with ``parent_recordseq``;
- ``archive``: new archive rows.

A repeated micro-batch writes its own folders anew. Readers see only finished ones, so a stop neither loses nor doubles rows.
Lines carry load numbers from 0 up. Item lines count down from -1, so no line delivered later can have the id of one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from unbundler.functions.text import account_key, has_variant, is_bundle_title, is_earlier_item_line
from unbundler.operators.breakout import CHILD_COLUMNS, archive_rows, child_rows, expansion_lines, match_lines
from unbundler.operators.catalog import Catalog
from unbundler.operators.ids import numbered_rows
from unbundler.operators.joins import checked_broadcast
from unbundler.plans.batch import CHILD_ID_ORDER, is_long_text
from unbundler.schemas import ARCHIVE_SCHEMA, REQUEST_SCHEMA, SALES_COLUMNS, SALES_SCHEMA, sales_schema
from unbundler.sources.id_ranges import reserve_ids
from unbundler.sources.sinks import file_names, write_marker, write_table

ARRIVED_SCHEMA = StructType([*SALES_SCHEMA.fields, StructField("requested", BooleanType())])
REQUESTED_SCHEMA = "filedate DATE, account_key STRING, since BIGINT"


def _may_be_parent() -> Column:
    return is_bundle_title() & has_variant() & ~F.coalesce(is_earlier_item_line(), F.lit(False))


def _load_number() -> Column:
    message = F.concat(F.lit("sales line with a load number below 0: "), F.col("recordseq").cast("string"))
    return F.when(F.col("recordseq") < 0, F.raise_error(message)).otherwise(F.col("recordseq"))


@dataclass(frozen=True)
class RequestedBreakouts:
    """A sales table at ``root``, fed by the files of two folders or file patterns.

    ``archive`` holds the archive rows from before the stream; sales found there get no second one.
    """

    spark: SparkSession
    root: str
    catalog: Catalog
    archive: DataFrame

    def _folder(self, table: str, number: int) -> str:
        return f"{self.root.rstrip('/')}/{table}/micro_batch={number}"

    def _finished(self) -> int:
        """The last finished micro-batch; -1 before the first."""
        return max((int(name) for name in file_names(self.spark, f"{self.root.rstrip('/')}/finished")), default=-1)

    def _read(self, table: str, schema: StructType, last: int) -> DataFrame:
        """Rows of the micro-batches up to ``last``."""
        if last < 0:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField("micro_batch", LongType())])
        rows = self.spark.read.schema(stored).parquet(f"{self.root.rstrip('/')}/{table}")
        return rows.filter(F.col("micro_batch") <= last).select(schema.fieldNames())

    def _requests(self, number: int) -> DataFrame:
        if number < 0:
            return self.spark.createDataFrame([], REQUESTED_SCHEMA)
        return self.spark.read.schema(REQUESTED_SCHEMA).parquet(self._folder("requests", number))

    def _due(self, lines: DataFrame, requests: DataFrame, how: str = "left_semi") -> DataFrame:
        """Lines that are (``left_semi``) or are not (``left_anti``) parents of a requested batch."""
        wanted = checked_broadcast(requests.select(F.col("filedate").alias("_date"), F.col("account_key").alias("_key")))
        same = (F.col("filedate") == F.col("_date")) & (account_key("accountname") == F.col("_key"))
        fits = ~is_long_text() if how == "left_anti" else F.lit(True)
        return lines.join(wanted, same & _may_be_parent() & fits, how)

    def _keep_requests(self, arrived: DataFrame, number: int) -> None:
        new = arrived.filter("requested AND filedate IS NOT NULL AND accountname IS NOT NULL").select(
            "filedate", account_key("accountname").alias("account_key"), F.lit(number).cast("bigint").alias("since")
        )
        known = self._requests(number - 1).unionByName(new).groupBy("filedate", "account_key").agg(F.min("since").alias("since"))
        write_table(known, self._folder("requests", number))

    def process(self, batch: DataFrame, number: int) -> None:
        """Take in one micro-batch of lines and requests, and replace the parents that it makes due."""
        write_table(batch.withColumn("recordseq", _load_number()), self._folder("arrived", number), ["requested", "filedate"])
        arrived = self.spark.read.schema(ARRIVED_SCHEMA).parquet(self._folder("arrived", number))
        self._keep_requests(arrived, number)
        requests = self._requests(number)
        now = self._due(arrived.filter("NOT requested").select(SALES_COLUMNS), requests)
        before = self._read("arrived", ARRIVED_SCHEMA, number - 1).filter("NOT requested").select(SALES_COLUMNS)
        waited = self._due(before, requests.filter(F.col("since") == number))
        write_table(now.unionByName(waited), self._folder("parents", number))

        replaced = self.spark.read.schema(SALES_SCHEMA).parquet(self._folder("parents", number)).filter(~is_long_text())
        unarchived = replaced.join(self.archive.select("recordseq"), "recordseq", "left_anti")
        write_table(archive_rows(unarchived), self._folder("archive", number))
        items = child_rows(match_lines(replaced, expansion_lines(self.catalog)))
        with numbered_rows(items, [F.col(c).asc_nulls_first() for c in CHILD_ID_ORDER], 0, "recordseq") as numbered:
            first = reserve_ids(self.spark, f"{self.root.rstrip('/')}/items", numbered.count(), f"micro-batch-{number}", lambda: 0)
            own = numbered.withColumn("recordseq", -(F.col("recordseq") + first)).select("recordseq", *CHILD_COLUMNS)
            write_table(own, self._folder("items", number))
        write_marker(self.spark, f"{self.root.rstrip('/')}/finished/{number}")

    def run(self, sales: str, requests: str, checkpoint: str, sales_files: str = "*.parquet", request_files: str = "*.parquet") -> None:
        """Take in all files that have landed since the last run; ``*_files`` are patterns of their names."""
        stream = self.spark.readStream
        lines = stream.schema(SALES_SCHEMA).option("pathGlobFilter", sales_files).parquet(sales).withColumn("requested", F.lit(False))
        asked = self.spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", request_files).parquet(requests)
        asked = asked.select("filedate", "accountname", F.lit(True).alias("requested"))
        both = lines.unionByName(asked, allowMissingColumns=True)
        query = both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()

    def sales(self) -> DataFrame:
        """The whole sales table: lines as delivered, but for replaced parents, and the item lines in their place."""
        last = self._finished()
        lines = self._read("arrived", ARRIVED_SCHEMA, last).filter("NOT requested").select(SALES_COLUMNS)
        items = self._read("items", sales_schema(True), last).select(SALES_COLUMNS)
        return self._due(lines, self._requests(last), "left_anti").unionByName(items)

    def archive_rows(self) -> DataFrame:
        """The archive from before the stream and the rows added since."""
        return self.archive.unionByName(self._read("archive", ARCHIVE_SCHEMA, self._finished()))

    def left_in_place(self) -> DataFrame:
        """Bundle lines of requested batches that were not replaced, since the archive cannot hold their text."""
        return self._read("parents", SALES_SCHEMA, self._finished()).filter(is_long_text())
