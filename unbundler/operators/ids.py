"""Consecutive surrogate ids without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead the rows are
range-sorted across many partitions; each partition is counted, a running sum
over those few counts gives every partition its first id, and each row adds its
position inside its partition. The result equals a global ``row_number`` in the
sort order.

Counting and numbering read the sorted rows twice, so both reads must see the
same partitions. Three ways keep them fixed:

- ``number_stored_rows``, for rows that are written anyway, counts the rows of
  each file and keeps nothing besides; it suits any number of wide rows.
- ``numbered_rows`` (a context manager, for a job that writes the numbered rows
  at once) persists the sorted rows: both reads use one cached RDD with one
  range partitioner, and a partition lost with an executor is recomputed from
  the same shuffle into the same rows. The cache is released on exit.
- ``assign_consecutive_ids`` (for a frame returned to a caller) saves the sorted
  rows with a reliable ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.session import ensure_checkpoint_dir


def max_id(df: DataFrame, column: str) -> int:
    """Largest value of ``column``, or 0 when there is none."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def _number(ordered: DataFrame, start: int, id_column: str) -> DataFrame:
    positioned = ordered.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    # One row per partition: the running sum is over partition counts, not over data rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = positioned.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    new_id = F.lit(start).cast("bigint") + F.col("_offset") + (F.col("_pos") - F.col("_first"))
    return numbered.withColumn(id_column, new_id).drop("_part", "_pos", "_offset", "_first")


@contextmanager
def numbered_rows(df: DataFrame, order_by: list[Column], start: int, id_column: str) -> Iterator[DataFrame]:
    """Rows numbered ``start, start + 1, ...`` in ``order_by`` order, valid inside the ``with`` block."""
    # The range sort samples its input in a job of its own; keeping the input too means the
    # (possibly costly) plan that produced it runs once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.orderBy(*order_by).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield _number(ordered, start, id_column)
    finally:
        ordered.unpersist()
        source.unpersist()


def number_stored_rows(stored: DataFrame, start: int, id_column: str) -> DataFrame:
    """Rows of a Parquet table numbered ``start, start + 1, ...`` in the order of its files and of the rows in each.

    A table that was written sorted is numbered in that order. Only the row counts of its files are gathered.
    """
    placed = stored.withColumns({"_file": F.col("_metadata.file_name"), "_pos": F.col("_metadata.row_index")})
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    new_id = F.lit(start).cast("bigint") + F.col("_offset") + F.col("_pos")
    return placed.join(F.broadcast(offsets), "_file").withColumn(id_column, new_id).drop("_file", "_pos", "_offset")


def assign_consecutive_ids(df: DataFrame, order_by: list[Column], start: int, id_column: str) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order (ascending, NULLs first)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    return _number(ordered, start, id_column)
