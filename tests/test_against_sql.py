"""Each query with a SQL statement of what it returns, run on Spark and on DuckDB over the same tables."""

from pathlib import Path

import pytest

from tests.compare import assert_same_bag, duck, rows_of_duck, rows_of_spark
from unbundler.plans import breakout_jobs as B
from unbundler.plans import report_jobs as R
from unbundler.streaming import entry as S

SQL_DIRS = [Path(B.__file__).parent, Path(S.__file__).parent]


def sql_of(name):
    for folder in SQL_DIRS:
        if (folder / f"{name}.sql").exists():
            return (folder / f"{name}.sql").read_text()
    return None

JOBS = {
    "select_bundle_sales": B.select_bundle_sales,
    "archive_bundle_sales": B.archive_bundle_sales,
    "expand_bundles": B.expand_bundles,
    "remove_parents": B.remove_bundle_parents,
    "assign_child_ids": B.assign_child_ids,
    "bundle_item_totals": B.bundle_item_totals,
    "bundle_lines": B.bundle_lines,
    "bundle_lines_zero_safe": B.bundle_lines_zero_safe,
    "allocated_bundle_lines": B.allocated_bundle_lines,
    "breakout_weighted_pricing": B.breakout_weighted_pricing,
    "breakout_dedupe_distributors": B.breakout_dedupe_distributors,
    "breakout_match_variant": B.breakout_match_variant,
    "breakout_batch": B.breakout_batch,
    "breakout_backfill": B.breakout_backfill,
    "breakout_keep_unmatched": B.breakout_keep_unmatched,
    "breakout_with_lineage": B.breakout_with_lineage,
    "stream_sales_breakout": S.stream_sales_breakout,
    "stream_batch_arrivals": S.stream_batch_arrivals,
    "stream_late_sales_watch": S.stream_late_sales_watch,
    "stream_requested_breakouts": S.stream_requested_breakouts,
    "breakout_impact_by_batch": R.breakout_impact_by_batch,
    "link_account_mismatches": R.link_account_mismatches,
    "catalog_issues": R.catalog_issues,
    "duplicate_distributor_links": R.duplicate_distributor_links,
    "shared_bundle_upcs": R.shared_bundle_upcs,
    "orphan_bundle_items": R.orphan_bundle_items,
    "item_catalog_usage": R.item_catalog_usage,
    "read_catalog": R.read_catalog_report,
    "register_catalog_views": R.register_catalog_views,
    "unmatched_bundle_sales": R.unmatched_bundle_sales,
    "rerun_hazard_children": R.rerun_hazard_children,
    "processed_batches": R.processed_batches,
    "late_sales_after_breakout": R.late_sales_after_breakout,
    "reloaded_sales_lines": R.reloaded_sales_lines,
    "account_spelling_variants": R.account_spelling_variants,
    "bundle_title_false_positives": R.bundle_title_false_positives,
    "archived_not_removed": R.archived_not_removed,
    "batch_reconciliation": R.batch_reconciliation,
    "request_status": R.request_status,
    "pending_bundle_batches": R.pending_bundle_batches,
    "bundle_sales_by_month": R.bundle_sales_by_month,
    "item_revenue_by_month": R.item_revenue_by_month,
    "top_bundles_by_units": R.top_bundles_by_units,
    "bundle_share_of_revenue": R.bundle_share_of_revenue,
    "bundle_returns": R.bundle_returns,
    "bundle_discount_rate": R.bundle_discount_rate,
    "item_units_after_breakout": R.item_units_after_breakout,
    "sold_price_vs_catalog": R.sold_price_vs_catalog,
    "conform_archive_rows": R.conform_archive_rows,
    "products_bought_together": R.products_bought_together,
}


@pytest.mark.parametrize("name", sorted(n for n in JOBS if sql_of(n) is not None))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    import os

    from tests.conftest import tables_root

    folder = os.path.join(tables_root(), scale)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(tables_root().rstrip("/")), scale)
    df = JOBS[name](spark, folder)
    sql = sql_of(name)
    assert_same_bag(rows_of_spark(df), rows_of_duck(duck(folder), sql), df.columns)
