"""Streaming jobs over arriving sales export lines.

Export files land in a folder and are read as a stream with the declared
schema. Each job keeps its progress in a checkpoint folder, so a restart
resumes where it stopped, and writes every micro-batch idempotently: output
rows go to a partition named after the micro-batch id, overwritten on replay,
so a batch that is run again after a failure replaces its own output instead
of adding it twice.

- ``stream_sales_breakout``: expand every arriving bundle line into item lines
  (the sales stream itself is not changed). Stateless, so any cut of the stream
  into micro-batches gives the same rows.
- ``stream_batch_arrivals``: running per-batch counts of lines, bundle lines
  and late lines. The state has one row per (filedate, account) batch; late
  rows are never dropped, so no watermark is set. Each micro-batch rewrites the
  whole, small, result table at ``<output>/latest``.
- ``stream_late_sales_watch``: bundle lines whose batch the archive already
  shows as broken out, joined against a static per-batch summary of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unbundler.functions.text import account_key, has_variant, is_bundle_title
from unbundler.operators.breakout import CHILD_COLUMNS, child_rows, expansion_lines, match_lines
from unbundler.operators.joins import fits_broadcast
from unbundler.operators.catalog import Catalog
from unbundler.operators.sales_reports import archived_batches, flag_late_lines
from unbundler.schemas import SALES_SCHEMA
from unbundler.sources.sinks import overwrite_partitions, path_exists, write_table

# A line is late when it loads more than this long after the start of its export date.
LATE_AFTER = "INTERVAL 2 DAYS"


def read_sales_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Sales export files landing in the folder ``source`` as a stream, with the declared schema.

    ``pattern`` (a file name glob) picks the export files when the folder holds other files too.
    """
    reader = spark.readStream.schema(SALES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _idempotent_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("micro_batch", F.lit(batch_id)), path, ["micro_batch"])

    return write


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows a stream has written so far; none if it had nothing to write yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows.drop("micro_batch")


def stream_sales_breakout(
    spark: SparkSession,
    source: str,
    catalog: Catalog,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> None:
    """Expand arriving bundle lines into item lines, written to their own table at ``output``."""
    lines = read_sales_stream(spark, source, files_per_trigger, pattern)
    parents = lines.filter(
        is_bundle_title() & has_variant() & F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
    )
    write = _idempotent_writer(output)
    # The catalog is static for the stream: its size is checked once, not per micro-batch.
    lines = expansion_lines(catalog)
    small = fits_broadcast(lines)

    def expand(batch: DataFrame, batch_id: int) -> None:
        write(child_rows(match_lines(batch, lines, broadcast=small)).select(CHILD_COLUMNS), batch_id)

    query = (
        parents.writeStream.foreachBatch(expand)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_batch_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> None:
    """Keep per-batch arrival counts up to date at ``output`` as lines arrive."""
    lines = read_sales_stream(spark, source, files_per_trigger, pattern).filter(
        F.col("filedate").isNotNull() & F.col("accountname").isNotNull() & F.col("createdate").isNotNull()
    )
    late = F.col("createdate") > F.col("filedate").cast("timestamp_ntz") + F.expr(LATE_AFTER)
    counts = lines.groupBy(F.col("filedate"), account_key("accountname").alias("account_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_bundle_title() & has_variant(), 1)).alias("bundle_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max("createdate").alias("last_loaded"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) result each time; a replayed batch rewrites it.
        write_table(batch, f"{output}/latest")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_late_sales_watch(
    spark: SparkSession,
    source: str,
    archive: DataFrame,
    output: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> None:
    """Flag arriving bundle lines of batches the archive shows as already broken out."""
    batches = archived_batches(archive)
    lines = read_sales_stream(spark, source, files_per_trigger, pattern).filter(
        is_bundle_title()
        & has_variant()
        & F.col("filedate").isNotNull()
        & F.col("accountname").isNotNull()
        & F.col("createdate").isNotNull()
    ).select("recordseq", "filedate", account_key("accountname").alias("account_key"), "createdate")
    flagged = flag_late_lines(lines, batches)
    query = (
        flagged.writeStream.foreachBatch(_idempotent_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
