"""Physical plans: batch filters reach the scan, no Python UDF, no cartesian product."""

import glob
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from unbundler.operators.breakout import expand_parents, select_parents
from unbundler.operators.pricing import allocate_amounts
from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE
from unbundler.plans.report_jobs import bundle_sales_by_month, catalog_issues, sample_parents_for_audit
from unbundler.sources.ingest import write_sales_table
from unbundler.sources.tables import read_catalog, read_path, read_sales
from unbundler.schemas import SALES_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_read_prunes_partitions_and_pushes_filters(spark, sf001):
    path = tempfile.mkdtemp(prefix="unbundler-plan-") + "/shop_sales.parquet"
    write_sales_table(read_sales(spark, sf001), path)
    parents = select_parents(read_path(spark, path, SALES_SCHEMA), DEFAULT_FILEDATE, DEFAULT_ACCOUNT)
    plan = plan_of(parents)
    assert "PartitionFilters: [isnotnull(filedate" in plan and "2019-11-22" in plan
    assert "PushedFilters: [IsNotNull(variant_title)" in plan or "IsNotNull(variant_title)" in plan


def test_expansion_broadcasts_the_checked_catalog(spark, sf001):
    children = expand_parents(select_parents(read_sales(spark, sf001), DEFAULT_FILEDATE, DEFAULT_ACCOUNT), read_catalog(spark, sf001))
    plan = plan_of(children)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_allocation_shuffles_no_sales(spark, sf001):
    children = allocate_amounts(select_parents(read_sales(spark, sf001), DEFAULT_FILEDATE, DEFAULT_ACCOUNT), read_catalog(spark, sf001))
    # Whatever is exchanged lies below the broadcast of the catalog.
    above = plan_of(children).split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in above and "Exchange" not in above and "Window" not in above and "Python" not in above


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (catalog_issues(spark, sf001), bundle_sales_by_month(spark, sf001)):
        plan = plan_of(df)
        assert "Python" not in plan and "CartesianProduct" not in plan


def test_audit_sample_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(sample_parents_for_audit(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_expansion_without_broadcast_salts_the_join(spark, sf001):
    from unbundler.operators.breakout import expansion_lines, child_rows
    from unbundler.operators.joins import join_to_catalog
    from unbundler.functions.text import text_key

    parents = select_parents(read_sales(spark, sf001), DEFAULT_FILEDATE, DEFAULT_ACCOUNT)
    lines = expansion_lines(read_catalog(spark, sf001))
    salted = child_rows(join_to_catalog(parents, lines, [text_key("product_id")], ["line_key"], broadcast=False))
    direct = child_rows(join_to_catalog(parents, lines, [text_key("product_id")], ["line_key"], broadcast=True))
    assert salted.exceptAll(direct).count() == 0 and direct.exceptAll(salted).count() == 0
    assert "_line_salt" in plan_of(salted) or "explode" in plan_of(salted).lower()
    assert salted.count() == direct.count() == children_count(direct)


def children_count(df):
    return df.agg(F.count(F.lit(1))).first()[0]
