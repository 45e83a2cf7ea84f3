"""Load shop sales export lines into the sales table, partitioned by ``filedate``.

Lines are read with the declared 52-column schema, never inferred. A line that
cannot be keyed is quarantined with a reason: a NULL ``recordseq``, a
``recordseq`` shared by several lines (all of them) or held by a line of another
export, or a NULL ``filedate``. Everything else is accepted unchanged: no trimming,
case folding or repair, and lines loaded twice under different ids stay, since
finding them is a report of its own.

Several exports can hold lines of one date. Loading an export again replaces only
the lines it brought before; those that a breakout has replaced since stay
replaced. For this the ids of each load are kept beside the sales table.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from unbundler.operators.ids import max_id
from unbundler.operators.joins import checked_broadcast
from unbundler.schemas import SALES_COLUMNS, SALES_SCHEMA, sales_schema
from unbundler.session import ensure_checkpoint_dir
from unbundler.sources.id_ranges import keep_above
from unbundler.sources.sinks import (
    overwrite_partitions,
    path_exists,
    publishing,
    replace_dates,
    replace_filedate_partition,
    write_marker,
    write_table,
)
from unbundler.sources.tables import read_path

QUARANTINE_SCHEMA = StructType(
    SALES_SCHEMA.fields + [StructField("reason", StringType()), StructField("load_id", StringType())]
)

# What is kept of each load: the ids and dates of the lines it accepted.
LOAD_SCHEMA = StructType([StructField("recordseq", LongType()), StructField("filedate", DateType())])


def write_sales_table(df: DataFrame, path: str) -> None:
    """Write (or rewrite) the filedate partitions that ``df`` holds rows for."""
    replace_dates(df.select(SALES_COLUMNS), path)


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: why a line cannot be keyed, or NULL when it can.

    Repeated ids are found by counting lines per id with a partial aggregate
    (NULL ids left out), so neither a NULL nor a heavily repeated id gathers its
    lines in one task. Only the repeated ids are joined back; they are found once, and while
    they are few they are broadcast, so that no line is shuffled for them.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    repeated = (
        lines.filter(F.col("recordseq").isNotNull())
        .groupBy("recordseq")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .checkpoint(eager=True)
    )
    flagged = lines.join(checked_broadcast(repeated), "recordseq", "left")
    reason = (
        F.when(F.col("recordseq").isNull(), "null_recordseq")
        .when(F.col("_copies").isNotNull(), "duplicate_recordseq")
        .when(F.col("filedate").isNull(), "null_filedate")
    )
    return flagged.withColumn("reason", reason).drop("_copies")


class _Loads:
    """What earlier loads of one export brought, finished or not."""

    def __init__(self, spark: SparkSession, target: str, load_id: str) -> None:
        self.spark, self.root = spark, f"{target.rstrip('/')}.loads/{load_id}"
        self.begun, self.finished = 0, None
        while path_exists(spark, f"{self.root}/{self.begun}/_SUCCESS"):
            if path_exists(spark, f"{self.root}/{self.begun}.finished"):
                self.finished = self.begun
            self.begun += 1

    def ids(self, number: int) -> DataFrame:
        return read_path(self.spark, f"{self.root}/{number}", LOAD_SCHEMA)

    def finished_ids(self) -> DataFrame:
        """Lines of the last finished load."""
        return self.spark.createDataFrame([], LOAD_SCHEMA) if self.finished is None else self.ids(self.finished)

    def own_ids(self) -> DataFrame:
        """Lines that the last finished load or an interrupted one after it may have put in the table."""
        since = [self.ids(n) for n in range(self.finished or 0, self.begun)]
        return reduce(DataFrame.unionByName, since, self.spark.createDataFrame([], LOAD_SCHEMA))


def _merge(spark: SparkSession, accepted: DataFrame, target: str, loads: _Loads, number: int) -> None:
    """Replace what this export brought before by ``accepted``, on the dates that either touches."""
    own, schema = loads.own_ids(), sales_schema(True)
    current = read_path(spark, target, schema)
    replaced_since = loads.finished_ids().join(current, "recordseq", "left_anti").select("recordseq")
    fresh = accepted.join(replaced_since, "recordseq", "left_anti")
    dates = own.select("filedate").unionByName(loads.ids(number).select("filedate")).distinct()
    others = current.join(F.broadcast(dates), "filedate", "left_semi").join(own, "recordseq", "left_anti")
    staged = f"{loads.root}/{number}.content"
    write_table(others.unionByName(fresh, allowMissingColumns=True), staged)
    content = read_path(spark, staged, schema)
    replace_dates(content, target)
    # Dates of which no line is left; a handful of days at most.
    for row in dates.join(content, "filedate", "left_anti").collect():
        replace_filedate_partition(content.limit(0), target, row["filedate"])


def ingest_sales_export(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Load ``source`` into the sales table at ``target``; return (sales table, quarantined lines) read back.

    Quarantined lines go to ``quarantine`` with a ``reason`` column, in a
    partition named after the source, so reloading the same export replaces
    them as well. A load that stopped is finished by repeating it.
    """
    load_id = hashlib.sha256(source.encode()).hexdigest()[:16]
    with publishing(spark, target, load_id):
        loads = _Loads(spark, target, load_id)
        number = loads.begun
        lines = with_quarantine_reason(read_path(spark, source, SALES_SCHEMA))
        merging = path_exists(spark, target)
        if merging:
            present = read_path(spark, target, SALES_SCHEMA).select("recordseq")
            held = present.join(loads.own_ids(), "recordseq", "left_anti").distinct().withColumn("_held", F.lit(True))
            reason = F.coalesce("reason", F.when(F.col("_held"), "recordseq_in_use"))
            lines = lines.join(held, "recordseq", "left").withColumn("reason", reason).drop("_held")
            # The table is about to change, and with it what is in use.
            write_table(lines, f"{loads.root}/{number}.lines")
            lines = spark.read.parquet(f"{loads.root}/{number}.lines")
        accepted = lines.filter(F.col("reason").isNull()).select(SALES_COLUMNS)
        write_table(accepted.select(LOAD_SCHEMA.fieldNames()), f"{loads.root}/{number}")
        keep_above(spark, target, max_id(loads.ids(number), "recordseq"), load_id)
        rejected = lines.filter(F.col("reason").isNotNull()).withColumn("load_id", F.lit(load_id))
        if merging:
            _merge(spark, accepted, target, loads, number)
        else:
            write_sales_table(accepted, target)
        overwrite_partitions(rejected, quarantine, ["load_id"])
        write_marker(spark, f"{loads.root}/{number}.finished")
    quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).filter(F.col("load_id") == load_id)
    return read_path(spark, target, SALES_SCHEMA), quarantined
