"""Entry points of the breakout: each reads the tables under ``tables_dir`` and returns a DataFrame.

Read-only jobs return lazy DataFrames over the given tables. Jobs that change
tables work on copies in a fresh workspace (see ``unbundler.plans.store``)
and return the changed table read back from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.functions.text import is_parent
from unbundler.operators.breakout import (
    CHILD_COLUMNS,
    archive_rows,
    expand_parents,
    select_parents,
)
from unbundler.operators.catalog import allocated_bundle_lines as allocate_catalog_cents
from unbundler.operators.catalog import bundle_item_totals as item_totals
from unbundler.operators.catalog import bundle_lines as weighted_lines
from unbundler.operators.ids import assign_consecutive_ids, max_id
from unbundler.operators.pricing import allocate_amounts
from unbundler.plans.batch import CHILD_ID_ORDER, BatchBreakout, BreakoutOptions, BreakoutResult
from unbundler.plans.defaults import (
    DEFAULT_ACCOUNT,
    DEFAULT_CREATED_AT,
    DEFAULT_CREATED_BY,
    DEFAULT_FILEDATE,
)
from unbundler.plans.store import load_store
from unbundler.schemas import SALES_COLUMNS
from unbundler.sources.tables import read_catalog, read_sales


def select_bundle_sales(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The bundle sales lines (parents) of one batch, as they stand."""
    return select_parents(read_sales(spark, tables_dir), filedate, account)


def archive_bundle_sales(
    spark: SparkSession,
    tables_dir: str,
    filedate=DEFAULT_FILEDATE,
    account=DEFAULT_ACCOUNT,
    created_at: dt.datetime = DEFAULT_CREATED_AT,
    created_by: str = DEFAULT_CREATED_BY,
) -> DataFrame:
    """Archive summary rows of one batch's parents, without writing them."""
    return archive_rows(select_bundle_sales(spark, tables_dir, filedate, account), created_at, created_by)


def expand_bundles(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT, **options
) -> DataFrame:
    """Item lines replacing one batch's parents, tagged with ``parent_recordseq``; no ids yet."""
    parents = select_bundle_sales(spark, tables_dir, filedate, account)
    return expand_parents(parents, read_catalog(spark, tables_dir), **options)


def breakout_weighted_pricing(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """Item lines priced at each item's weighted share of the bundle price."""
    return expand_bundles(spark, tables_dir, filedate, account, pricing="weighted")


def breakout_dedupe_distributors(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """Item lines counting each catalog item once, however many distributor links its bundle has."""
    return expand_bundles(spark, tables_dir, filedate, account, dedupe_links=True)


def breakout_match_variant(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """Item lines from the catalog row of the variant sold only."""
    return expand_bundles(spark, tables_dir, filedate, account, match_variant=True)


def breakout_allocated_pricing(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """Item lines carrying the parent's real amounts split by weight in whole cents."""
    parents = select_bundle_sales(spark, tables_dir, filedate, account)
    return allocate_amounts(parents, read_catalog(spark, tables_dir)).select(CHILD_COLUMNS)


def remove_bundle_parents(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The sales table without one batch's parents."""
    # The parents come from this very table, so the test that selects them is enough: no join.
    parent = F.col("recordseq").isNotNull() & is_parent(filedate, account)
    return read_sales(spark, tables_dir).filter(~F.coalesce(parent, F.lit(False)))


def assign_child_ids(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """Consecutive new sales ids for one batch's item lines, following the table's largest id."""
    sales = read_sales(spark, tables_dir)
    children = expand_parents(select_parents(sales, filedate, account), read_catalog(spark, tables_dir))
    start = max_id(sales, "recordseq") + 1
    numbered = assign_consecutive_ids(children.select(CHILD_ID_ORDER), [F.col(c).asc_nulls_first() for c in CHILD_ID_ORDER], start, "recordseq")
    return numbered.select(*CHILD_ID_ORDER, "recordseq")


def bundle_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of item prices per bundle row that has items."""
    catalog = read_catalog(spark, tables_dir)
    return item_totals(catalog.bundles, catalog.items)


def bundle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog item's weight and prorated price, once per link; also published as view ``bundle_lines``."""
    lines = weighted_lines(read_catalog(spark, tables_dir))
    lines.createOrReplaceTempView("bundle_lines")
    return spark.table("bundle_lines")


def bundle_lines_zero_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``bundle_lines``, with NULL weights instead of an error for bundles totalling zero."""
    return weighted_lines(read_catalog(spark, tables_dir), zero_safe=True)


def allocated_bundle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item prices in whole cents that add up exactly to each bundle's price."""
    catalog = read_catalog(spark, tables_dir)
    return allocate_catalog_cents(catalog.bundles, catalog.items)


def run_breakout(
    spark: SparkSession,
    tables_dir: str,
    filedate=DEFAULT_FILEDATE,
    account=DEFAULT_ACCOUNT,
    options: BreakoutOptions | None = None,
    label: str = "breakout",
) -> BreakoutResult:
    """Copy the tables into a workspace and break out one batch there."""
    store, stage_root = load_store(spark, tables_dir, label)
    job = BatchBreakout(
        spark=spark,
        store=store,
        catalog=read_catalog(spark, tables_dir),
        filedate=filedate,
        account=account,
        stage_root=stage_root,
        options=options or BreakoutOptions(),
    )
    return job.run()


def breakout_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after breaking out every batch of the request log once."""
    from unbundler.plans.backfill import requested_batches
    from unbundler.sources.tables import read_table

    store, stage_root = load_store(spark, tables_dir, "backfill")
    batches = requested_batches(read_table(spark, tables_dir, "breakout_requests"))
    job = BatchBreakout(
        spark=spark,
        store=store,
        catalog=read_catalog(spark, tables_dir),
        filedate=None,
        account=None,
        stage_root=stage_root,
        batches=batches,
    )
    return job.run().sales


def breakout_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after breaking out every never-processed batch with the corrections on.

    Children carry the parent's real amounts split in cents (so every batch keeps
    its revenue to the cent), record their parent, and parents without catalog
    lines stay in place for the catalog to be completed first.
    """
    from unbundler.plans.backfill import pending_batches
    from unbundler.sources.tables import read_archive

    store, stage_root = load_store(spark, tables_dir, "pending")
    batches = pending_batches(read_sales(spark, tables_dir), read_archive(spark, tables_dir))
    job = BatchBreakout(
        spark=spark,
        store=store,
        catalog=read_catalog(spark, tables_dir),
        filedate=None,
        account=None,
        stage_root=stage_root,
        batches=batches,
        options=BreakoutOptions(pricing="allocated", keep_unmatched=True, track_lineage=True),
    )
    return job.run().sales.select(SALES_COLUMNS + ["parent_recordseq"])


def breakout_batch(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The sales table after breaking out one batch."""
    return run_breakout(spark, tables_dir, filedate, account).sales


def breakout_archive(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The archive after breaking out one batch: earlier rows plus one per replaced parent."""
    return run_breakout(spark, tables_dir, filedate, account).archive


def breakout_keep_unmatched(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The sales table after a breakout that leaves parents without catalog lines in place."""
    return run_breakout(spark, tables_dir, filedate, account, BreakoutOptions(keep_unmatched=True)).sales


def breakout_with_lineage(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """The sales table after a rerun-safe breakout that records each child's parent."""
    result = run_breakout(spark, tables_dir, filedate, account, BreakoutOptions(track_lineage=True))
    return result.sales.select(SALES_COLUMNS + ["parent_recordseq"])
