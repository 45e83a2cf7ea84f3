"""Streaming jobs: results do not depend on how the stream is cut, and restarts add nothing."""

import tempfile

from pyspark.sql import functions as F

from tests.builders import sale, sales_frame
from unbundler.functions.text import has_variant, is_bundle_title
from unbundler.operators.breakout import CHILD_COLUMNS, expand_parents
from unbundler.operators.sales_reports import late_sales_after_breakout
from unbundler.sources.tables import read_archive, read_catalog, read_sales
from unbundler.streaming import entry, jobs


def land_in_pieces(spark, tables, pieces=4):
    """Write the sales table as several export files, split by load id, into a new landing folder."""
    landing = tempfile.mkdtemp(prefix="unbundler-landing-")
    sales = read_sales(spark, tables)
    bounds = sales.agg(F.min("recordseq"), F.max("recordseq")).first()
    low, high = bounds[0], bounds[1] + 1
    step = (high - low) // pieces + 1
    for i in range(pieces):
        part = sales.filter((F.col("recordseq") >= low + i * step) & (F.col("recordseq") < low + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{landing}/export-{i}")
    return landing


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_breakout_equals_batch_expansion_and_restarts_cleanly(spark, sf0001):
    landing = land_in_pieces(spark, sf0001)
    work = tempfile.mkdtemp(prefix="unbundler-stream-")
    catalog = read_catalog(spark, sf0001)
    source = f"{landing}/export-*"
    jobs.stream_sales_breakout(spark, source, catalog, f"{work}/items", f"{work}/ckpt", files_per_trigger=1)
    streamed = spark.read.parquet(f"{work}/items")
    assert streamed.select("micro_batch").distinct().count() == 4
    sales = read_sales(spark, sf0001)
    parents = sales.filter(
        is_bundle_title() & has_variant() & F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
    )
    batch = expand_parents(parents, catalog).select(CHILD_COLUMNS)
    assert same_bag(streamed.select(CHILD_COLUMNS), batch)
    jobs.stream_sales_breakout(spark, source, catalog, f"{work}/items", f"{work}/ckpt", files_per_trigger=1)
    assert spark.read.parquet(f"{work}/items").count() == batch.count()


def test_stream_arrivals_and_late_watch_match_batch_reports(spark, sf0001):
    landing = land_in_pieces(spark, sf0001, pieces=3)
    work = tempfile.mkdtemp(prefix="unbundler-stream-")
    source = f"{landing}/export-*"
    jobs.stream_batch_arrivals(spark, source, f"{work}/arrivals", f"{work}/ckpt-a", files_per_trigger=1)
    arrivals = spark.read.parquet(f"{work}/arrivals/latest")
    sales = read_sales(spark, sf0001).filter(
        F.col("filedate").isNotNull() & F.col("accountname").isNotNull() & F.col("createdate").isNotNull()
    )
    assert arrivals.agg(F.sum("lines")).first()[0] == sales.count()
    archive = read_archive(spark, sf0001)
    jobs.stream_late_sales_watch(spark, source, archive, f"{work}/late", f"{work}/ckpt-l", files_per_trigger=1)
    flagged = spark.read.parquet(f"{work}/late").drop("micro_batch")
    assert same_bag(flagged, late_sales_after_breakout(read_sales(spark, sf0001), archive))


def test_streams_read_tables_of_several_files(spark, tmp_path):
    rows = [sale(recordseq=1), sale(recordseq=2, accountname="Other")]
    sales_frame(spark, rows).repartition(2).write.parquet(f"{tmp_path}/shop_sales.parquet")
    arrivals = entry.stream_batch_arrivals(spark, str(tmp_path)).collect()
    assert sorted((r.account_key, r.lines, r.bundle_lines) for r in arrivals) == [("harbour tapes", 1, 1), ("other", 1, 1)]


def test_arrivals_of_an_empty_export(spark, tmp_path):
    sales_frame(spark, [sale(recordseq=1, filedate=None)]).limit(0).write.parquet(f"{tmp_path}/shop_sales.parquet")
    assert entry.stream_batch_arrivals(spark, str(tmp_path)).count() == 0
