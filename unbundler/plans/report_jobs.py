"""Entry points of the catalog and sales reports: each reads ``tables_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unbundler.operators import approx, catalog_reports, catalog_upkeep, sales_reports
from unbundler.operators.breakout import select_parents
from unbundler.operators.catalog import bundle_item_totals, bundle_lines
from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE
from unbundler.schemas import BUNDLE_DISTRIBUTOR_SCHEMA, BUNDLE_ITEM_SCHEMA, BUNDLE_SCHEMA, IDENTITY_COLUMNS
from unbundler.sources.tables import read_archive, read_catalog, read_sales, read_table


def catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bundle row: the catalog problems that distort a breakout."""
    c = read_catalog(spark, tables_dir)
    return catalog_reports.catalog_issues(c.bundles, c.items, c.links)


def duplicate_distributor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundles with more than one distributor row."""
    return catalog_reports.duplicate_distributor_links(read_table(spark, tables_dir, "bundle_distributor"))


def shared_bundle_upcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids held by several bundle rows."""
    return catalog_reports.shared_bundle_upcs(read_table(spark, tables_dir, "bundle"))


def orphan_bundle_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that belong to no bundle row."""
    c = read_catalog(spark, tables_dir)
    return catalog_reports.orphan_bundle_items(c.bundles, c.items)


def item_catalog_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item barcode: bundles and products using it, and its price range."""
    c = read_catalog(spark, tables_dir)
    return catalog_reports.item_catalog_usage(c.bundles, c.items)


def read_catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read and rows breaking the declarations, per catalog table."""
    parts = [
        catalog_reports.declaration_report(name, read_table(spark, tables_dir, name), schema, IDENTITY_COLUMNS.get(name))
        for name, schema in (
            ("bundle", BUNDLE_SCHEMA),
            ("bundle_item", BUNDLE_ITEM_SCHEMA),
            ("bundle_distributor", BUNDLE_DISTRIBUTOR_SCHEMA),
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_catalog_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``bundle_item_totals`` and ``bundle_lines`` as temporary views; report their row counts."""
    c = read_catalog(spark, tables_dir)
    bundle_item_totals(c.bundles, c.items).createOrReplaceTempView("bundle_item_totals")
    bundle_lines(c).createOrReplaceTempView("bundle_lines")
    return spark.sql(
        "SELECT 'bundle_item_totals' AS view_name, COUNT(*) AS row_count FROM bundle_item_totals "
        "UNION ALL SELECT 'bundle_lines', COUNT(*) FROM bundle_lines"
    )


def unmatched_bundle_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle lines whose product has no catalog line, per product key."""
    return sales_reports.unmatched_bundle_sales(read_sales(spark, tables_dir), read_catalog(spark, tables_dir))


def rerun_hazard_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier item lines that a rerun would expand again, per batch."""
    return sales_reports.rerun_hazard_children(read_sales(spark, tables_dir))


def processed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that earlier runs archived."""
    return sales_reports.processed_batches(read_archive(spark, tables_dir))


def late_sales_after_breakout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle lines that loaded after their batch was broken out."""
    return sales_reports.late_sales_after_breakout(read_sales(spark, tables_dir), read_archive(spark, tables_dir))


def reloaded_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines loaded more than once."""
    return sales_reports.reloaded_sales_lines(read_sales(spark, tables_dir))


def account_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of each account, grouped by matching key."""
    return sales_reports.account_spelling_variants(read_sales(spark, tables_dir))


def bundle_title_false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that look like bundles only through a longer word."""
    return sales_reports.bundle_title_false_positives(read_sales(spark, tables_dir))


def archived_not_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines archived by a run but still present."""
    return sales_reports.archived_not_removed(read_sales(spark, tables_dir), read_archive(spark, tables_dir))


def batch_reconciliation(
    spark: SparkSession, tables_dir: str, filedate=DEFAULT_FILEDATE, account=DEFAULT_ACCOUNT
) -> DataFrame:
    """One batch's parent revenue next to its children's revenue."""
    parents = select_parents(read_sales(spark, tables_dir), filedate, account)
    return sales_reports.batch_reconciliation(parents, read_catalog(spark, tables_dir))


def request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct requested batch."""
    return sales_reports.request_status(
        read_table(spark, tables_dir, "breakout_requests"), read_archive(spark, tables_dir), read_sales(spark, tables_dir)
    )


def pending_bundle_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches with bundle lines that were never broken out."""
    return sales_reports.pending_bundle_batches(read_sales(spark, tables_dir), read_archive(spark, tables_dir))


def bundle_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bundle sales per account and product."""
    return sales_reports.bundle_sales_by_month(read_sales(spark, tables_dir))


def item_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle revenue attributed to items by weight, per barcode and month."""
    return sales_reports.item_revenue_by_month(read_sales(spark, tables_dir), read_catalog(spark, tables_dir))


def top_bundles_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best bundle products by units per account and month."""
    return sales_reports.top_bundles_by_units(read_sales(spark, tables_dir))


def bundle_share_of_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle share of each account's monthly revenue."""
    return sales_reports.bundle_share_of_revenue(read_sales(spark, tables_dir))


def bundle_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns of bundle products."""
    return sales_reports.bundle_returns(read_sales(spark, tables_dir))


def bundle_discount_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount rate on bundle gross sales per account and month."""
    return sales_reports.bundle_discount_rate(read_sales(spark, tables_dir))


def item_units_after_breakout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What earlier breakouts booked per item barcode."""
    return sales_reports.item_units_after_breakout(read_sales(spark, tables_dir))


def sold_price_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle variants sold at a price other than the catalog's."""
    return sales_reports.sold_price_vs_catalog(read_sales(spark, tables_dir), read_table(spark, tables_dir, "bundle"))


def conform_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle lines whose values would not fit the archive columns."""
    return sales_reports.conform_archive_rows(read_sales(spark, tables_dir))


def approx_distinct_orders_per_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per bundle product."""
    return approx.approx_distinct_orders_per_bundle(read_sales(spark, tables_dir))


def approx_bundle_net_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated net-sales quantiles of bundle lines per account."""
    return approx.approx_bundle_net_quantiles(read_sales(spark, tables_dir))


def approx_top_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle products with at least one percent of bundle lines."""
    return approx.approx_top_bundles(read_sales(spark, tables_dir))


def sample_parents_for_audit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Up to five random bundle lines from every batch."""
    return approx.sample_parents_for_audit(read_sales(spark, tables_dir), seed)


def item_value_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standalone value per item barcode that best explains the bundle prices."""
    from unbundler.operators.item_values import item_value_estimate as estimate

    c = read_catalog(spark, tables_dir)
    return estimate(c.bundles, c.items)


def bundle_line_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line scored for how much it looks like a real bundle sale."""
    from unbundler.operators.classifier import bundle_line_classifier as classify

    return classify(read_sales(spark, tables_dir), read_table(spark, tables_dir, "bundle"))


def restate_earlier_item_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier item lines re-priced at weighted shares of their archived bundle sale."""
    from unbundler.operators.restate import restate_earlier_item_lines as restate
    from unbundler.plans.catalog_maintenance import dedupe_archive_rows

    archive = dedupe_archive_rows(read_archive(spark, tables_dir))
    return restate(read_sales(spark, tables_dir), archive, read_catalog(spark, tables_dir))


def breakout_impact_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: the parents a breakout would replace, the children it would make, revenue before and after."""
    return sales_reports.breakout_impact_by_batch(read_sales(spark, tables_dir), read_catalog(spark, tables_dir))


def link_account_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle products sold by accounts that none of their distributor links names."""
    return sales_reports.link_account_mismatches(read_sales(spark, tables_dir), read_catalog(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that shoppers buy in one order and no bundle holds yet."""
    return catalog_upkeep.products_bought_together(read_sales(spark, tables_dir), read_table(spark, tables_dir, "bundle"))
