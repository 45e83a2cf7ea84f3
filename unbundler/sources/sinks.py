"""Durable writes: appends, partition rewrites, whole-table replacement and run markers.

Parquet has no DELETE or MERGE, so a change to the sales table is a rewrite
of the ``filedate`` partitions it touches (dynamic partition overwrite), and a
change to a whole table is a staged write followed by a swap of folders.
Markers are empty files that record which steps of a run are done, so a
restarted run can skip them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.functions.text import account_key
from unbundler.session import drop_workspace, new_workspace

# Column that stored sales files have besides those of the sales table.
STORED_KEY = "account_key"

# Lines of so many dates are written side by side by a task; only if it meets more does it sort the rest by date.
OPEN_DATES = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
# Some 200,000 stored lines, which a task can sort in its memory. Small files of a date are read together up to this size.
SORTED_PIECES = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.minPartitionNum": "1",
    # Scans of different dates then share their compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Lines that are read only once: without dictionaries for every column of every open date they are written faster.
READ_ONCE = {"compression": "zstd", "parquet.enable.dictionary": "false"}
PIECE_LINES = 200_000
# Dates that one job puts in place; more would make its plan slow to prepare.
DATES_PER_JOB = 60


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


@contextmanager
def publishing(spark: SparkSession, table: str, run_id: str) -> Iterator[None]:
    """Let only one run change ``table`` at a time, guarded by a small file beside it.

    A run that fails inside keeps its guard, since the table may be half changed: restart it under
    the same run id to finish it. Any other run is refused until then.
    """
    path = f"{table.rstrip('/')}.publishing"
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
        out.write(bytearray(run_id.encode()))
        out.close()
    except Py4JJavaError:
        if not fs.exists(p):
            raise
        owner = spark.read.text(path).first()
        if owner is None or owner["value"] != run_id:
            raise RuntimeError(f"run {owner and owner['value']} is changing {table}; let it finish, or restart it if it stopped") from None
    yield
    fs.delete(p, False)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path``, replacing what a previous attempt left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; earlier files are never rewritten."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; all other partitions keep their files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use ``values`` as the session's settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def finish_swap(spark: SparkSession, path: str) -> None:
    """Complete a ``replace_table`` that stopped after it had moved the old table aside.

    Jobs that may follow a stopped one call this before they read the table.
    """
    fs, table = _fs(spark, path)
    if fs.exists(table):
        return
    for found in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.previous-*")) or []:
        staged = found.getPath().toString().replace(".previous-", ".staged-")
        if path_exists(spark, staged):
            rename(spark, staged, path)
            return


def replace_table(spark: SparkSession, df: DataFrame, path: str, run_id: str) -> str:
    """Swap in a new version of the table at ``path``.

    The new rows are written completely to a side folder first (they may be
    computed from the table itself), then the old folder is moved aside and
    the new one moved into place. The old version is kept at the returned path. A run that
    stopped on the way is finished by repeating it under its run id; once its version is in place, repeating changes nothing.
    """
    staged = f"{path.rstrip('/')}.staged-{run_id}"
    previous = f"{path.rstrip('/')}.previous-{run_id}"
    finish_swap(spark, path)
    if path_exists(spark, previous):
        return previous
    if not path_exists(spark, staged):
        write_table(df, staged + ".tmp")
        rename(spark, staged + ".tmp", staged)
    if path_exists(spark, path):
        rename(spark, path, previous)
    rename(spark, staged, path)
    return previous


def laid_out(sales: DataFrame) -> DataFrame:
    """Sales lines as they are stored: sorted by account within each date's files, with the key that accounts match on.

    A reader of one batch skips the row groups and pages of other accounts by the key's statistics. Lines are gathered by date
    first, and Spark splits dates by their size: each task then sorts a piece that fits its memory, and dates get few files.
    """
    keyed = sales.withColumn(STORED_KEY, account_key("accountname"))
    return keyed.hint("rebalance", F.col("filedate")).sortWithinPartitions("filedate", STORED_KEY)


def replace_dates(sales: DataFrame, path: str) -> None:
    """Put ``sales`` in place of all lines of the dates they hold, stored as ``laid_out`` describes.

    Nothing is shuffled: lines are first written as they come, a file for each date that a task meets, and every date is then
    read back in pieces that are sorted in memory. Parquet takes a small part of the room that shuffled lines of many columns do.
    """
    spark = sales.sparkSession
    unsorted = new_workspace(spark, "lines-by-date")
    with settings(spark, OPEN_DATES):
        sales.write.options(maxRecordsPerFile=PIECE_LINES, **READ_ONCE).partitionBy("filedate").parquet(unsorted)
    lines = spark.read.schema(sales.schema).parquet(unsorted).select(sales.columns)
    dates = [row["filedate"] for row in lines.select("filedate").distinct().sort("filedate").collect()]
    for first in range(0, max(1, len(dates)), DATES_PER_JOB):
        # Each date is a scan of its own, so that no task gets lines of two dates and files do not become small.
        scans = [lines.filter(F.col("filedate").eqNullSafe(F.lit(date))) for date in dates[first : first + DATES_PER_JOB]]
        keyed = reduce(DataFrame.union, scans or [lines]).withColumn(STORED_KEY, account_key("accountname"))
        with settings(spark, SORTED_PIECES):
            overwrite_partitions(keyed.sortWithinPartitions("filedate", STORED_KEY), path, ["filedate"])
    drop_workspace(spark, unsorted)


def replace_filedate_partition(df: DataFrame, path: str, filedate) -> None:
    """Overwrite the one ``filedate`` partition of the sales table at ``path`` with ``df``.

    Every row must carry that date. Other partitions keep their files. Empty
    content empties the partition.
    """
    stray = df.filter(~F.coalesce(F.col("filedate") == F.lit(filedate), F.lit(False))).limit(1).count()
    if stray:
        raise ValueError(f"rows for another date than {filedate} in the replacement")
    if df.limit(1).count() == 0:
        # A dynamic overwrite skips dates without rows, so this one is written by its own path.
        df.drop("filedate").write.mode("overwrite").parquet(f"{path.rstrip('/')}/filedate={filedate}")
        return
    overwrite_partitions(laid_out(df), path, ["filedate"])
