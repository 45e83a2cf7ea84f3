"""Entry points of the streaming jobs: run the stream over the delivered sales file and return the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unbundler.operators.breakout import CHILD_COLUMNS
from unbundler.schemas import sales_schema
from unbundler.session import new_workspace
from unbundler.sources.tables import read_archive, read_catalog, stream_source
from unbundler.streaming import jobs
from unbundler.streaming.requested import RequestedBreakouts

# Columns of the two output tables, declared so that a stream without any output can be read too.
ITEM_SCHEMA = StructType([sales_schema(True)[c] for c in CHILD_COLUMNS])
LATE_SCHEMA = "recordseq BIGINT, filedate DATE, account_key STRING, createdate TIMESTAMP_NTZ, archived_at TIMESTAMP_NTZ"

ARRIVALS_SCHEMA = "filedate DATE, account_key STRING, lines BIGINT, bundle_lines BIGINT, late_lines BIGINT, last_loaded TIMESTAMP_NTZ"


def stream_sales_breakout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines of every bundle sales line, built by the streaming breakout."""
    work = new_workspace(spark, "stream-breakout")
    source, files = stream_source(spark, tables_dir, "shop_sales")
    jobs.stream_sales_breakout(spark, source, read_catalog(spark, tables_dir), f"{work}/items", f"{work}/checkpoint", pattern=files)
    return jobs.read_output(spark, f"{work}/items", ITEM_SCHEMA)


def stream_batch_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch arrival counts after the stream has caught up."""
    work = new_workspace(spark, "stream-arrivals")
    source, files = stream_source(spark, tables_dir, "shop_sales")
    jobs.stream_batch_arrivals(spark, source, f"{work}/arrivals", f"{work}/checkpoint", pattern=files)
    return jobs.read_output(spark, f"{work}/arrivals/latest", ARRIVALS_SCHEMA)


def stream_late_sales_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle lines flagged by the streaming watch as loaded after their batch's breakout."""
    work = new_workspace(spark, "stream-late")
    source, files = stream_source(spark, tables_dir, "shop_sales")
    jobs.stream_late_sales_watch(spark, source, read_archive(spark, tables_dir), f"{work}/late", f"{work}/checkpoint", pattern=files)
    return jobs.read_output(spark, f"{work}/late", LATE_SCHEMA)


def stream_requested_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after every requested batch was broken out as its lines and requests arrived."""
    work = new_workspace(spark, "stream-requested")
    job = RequestedBreakouts(spark, f"{work}/sales", read_catalog(spark, tables_dir), read_archive(spark, tables_dir))
    (sales, sales_files), (requests, request_files) = (stream_source(spark, tables_dir, name) for name in ("shop_sales", "breakout_requests"))
    job.run(sales, requests, f"{work}/checkpoint", sales_files, request_files)
    return job.sales()
