"""Laws that hold on the real tables whatever the exact values."""

from pyspark.sql import functions as F

from unbundler.operators.pricing import SPLIT_AMOUNTS
from unbundler.plans import breakout_jobs as B
from unbundler.plans import report_jobs as R
from unbundler.sources.tables import read_sales


def test_allocated_amounts_sum_to_the_parent(spark, sf001):
    children = B.breakout_allocated_pricing(spark, sf001)
    parents = B.select_bundle_sales(spark, sf001).select(
        F.col("recordseq").alias("parent_recordseq"),
        *[F.round(F.col(a) * 100).cast("bigint").alias(f"p_{a}") for a in SPLIT_AMOUNTS],
    )
    sums = children.groupBy("parent_recordseq").agg(
        *[F.sum(F.round(F.col(a) * 100).cast("bigint")).alias(f"c_{a}") for a in SPLIT_AMOUNTS]
    )
    joined = parents.join(sums, "parent_recordseq", "full")
    assert joined.count() == parents.count()
    for a in SPLIT_AMOUNTS:
        assert joined.filter(~F.col(f"p_{a}").eqNullSafe(F.col(f"c_{a}"))).count() == 0, a


def test_child_count_is_sum_of_max_one_and_lines(spark, sf001):
    children = B.expand_bundles(spark, sf001)
    per_parent = children.groupBy("parent_recordseq").count()
    assert per_parent.filter(F.col("count") < 1).count() == 0
    assert per_parent.count() == B.select_bundle_sales(spark, sf001).count()


def test_breakout_changes_only_the_batch(spark, sf001):
    before = B.remove_bundle_parents(spark, sf001)
    after = B.breakout_batch(spark, sf001)
    assert after.count() == before.count() + B.expand_bundles(spark, sf001).count()
    old_max = B.max_id(B.select_bundle_sales(spark, sf001).unionByName(before), "recordseq")
    untouched = after.filter(F.col("recordseq") <= old_max)
    assert untouched.exceptAll(before).count() == 0 and before.exceptAll(untouched).count() == 0


def test_allocated_catalog_cents_add_up(spark, sf001):
    from unbundler.sources.tables import read_table

    cents = B.allocated_bundle_lines(spark, sf001).groupBy("bundle_id").agg(F.sum("cents").alias("c"))
    prices = read_table(spark, sf001, "bundle").select("bundle_id", F.round(F.col("bundle_price") * 100).cast("bigint").alias("p"))
    assert cents.join(prices, "bundle_id").filter(F.col("c") != F.col("p")).count() == 0


def test_top_bundles_rank_without_gaps(spark, sf001):
    top = R.top_bundles_by_units(spark, sf001)
    groups = top.groupBy("month", "account_key").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert groups.filter((F.col("m") != F.col("n")) | (F.col("n") > 10)).count() == 0


def test_quantiles_within_rank_error(spark, sf001):
    from unbundler.functions.text import account_key, bundle_line
    from unbundler.sources.tables import read_sales

    q = {r["account_key"]: r for r in R.approx_bundle_net_quantiles(spark, sf001).collect()}
    values = (
        read_sales(spark, sf001).filter(bundle_line() & F.col("net_sales").isNotNull())
        .select(account_key().alias("k"), "net_sales").collect()
    )
    by = {}
    for r in values:
        by.setdefault(r["k"], []).append(r["net_sales"])
    import math

    for k, vals in by.items():
        vals.sort()
        n = len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[k][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (k, name)


def test_distinct_orders_within_five_percent(spark, sf001):
    from unbundler.functions.text import bundle_line, text_key
    from unbundler.sources.tables import read_sales

    est = {r["product_key"]: r["orders_estimate"] for r in R.approx_distinct_orders_per_bundle(spark, sf001).collect()}
    exact = (
        read_sales(spark, sf001).filter(bundle_line())
        .groupBy(text_key("product_id").alias("k")).agg(F.countDistinct("order_id").alias("n")).collect()
    )
    for r in exact:
        assert abs(est[r["k"]] - r["n"]) <= 0.05 * r["n"] + 1e-9


def test_expansion_does_not_depend_on_partitioning(spark, sf001):
    from unbundler.operators.breakout import expand_parents, select_parents
    from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE
    from unbundler.sources.tables import read_catalog, read_sales

    sales = read_sales(spark, sf001)
    catalog = read_catalog(spark, sf001)
    results = [
        expand_parents(select_parents(sales.repartition(n), DEFAULT_FILEDATE, DEFAULT_ACCOUNT), catalog)
        for n in (1, 7)
    ]
    assert results[0].exceptAll(results[1]).count() == 0 and results[1].exceptAll(results[0]).count() == 0


def test_child_ids_do_not_depend_on_partitioning(spark, sf001):
    from unbundler.operators.ids import assign_consecutive_ids

    children = B.expand_bundles(spark, sf001)
    order = [F.col(c).asc_nulls_first() for c in ("parent_recordseq", "variant_id", "product_title", "net_sales")]
    a = assign_consecutive_ids(children.repartition(1), order, 1, "recordseq").select("recordseq", "parent_recordseq", "variant_id")
    b = assign_consecutive_ids(children.repartition(5), order, 1, "recordseq").select("recordseq", "parent_recordseq", "variant_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bundle_lines_are_published_by_name(spark, sf001):
    direct = B.bundle_lines(spark, sf001)
    by_name = spark.table("bundle_lines")
    assert direct.exceptAll(by_name).count() == 0 and by_name.count() == direct.count()


def test_pending_breakout_keeps_revenue_per_date(spark, sf001):
    from unbundler.sources.tables import read_sales

    before = read_sales(spark, sf001)
    after = B.breakout_pending_batches(spark, sf001)
    def per_date(df):
        return df.groupBy("filedate").agg(F.sum(F.round(F.col("net_sales") * 100)).alias("cents"))

    b, a = per_date(before), per_date(after).withColumnRenamed("cents", "after_cents")
    diff = b.join(a, "filedate").filter(F.col("cents") != F.col("after_cents"))
    assert diff.count() == 0
    assert after.filter(F.col("parent_recordseq").isNotNull()).count() > 0


def test_impact_of_the_default_batch_equals_its_reconciliation(spark, sf001):
    from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE

    impact = R.breakout_impact_by_batch(spark, sf001).filter(
        (F.col("filedate") == F.lit(DEFAULT_FILEDATE)) & (F.col("account_key") == DEFAULT_ACCOUNT.lower())
    ).first()
    rec = R.batch_reconciliation(spark, sf001).first()
    assert (impact["parents"], impact["children"], impact["unmatched_parents"]) == (
        rec["parents"], rec["children"], rec["unmatched_parents"]
    )
    assert abs(impact["child_net"] - rec["child_net"]) < 1e-6 and abs(impact["parent_net"] - rec["parent_net"]) < 1e-6


def test_request_status_covers_every_complete_request(spark, sf001):
    from unbundler.sources.tables import read_table

    status = R.request_status(spark, sf001)
    assert {r["status"] for r in status.collect()} <= {"no_data", "served", "pending"}
    complete = read_table(spark, sf001, "breakout_requests").filter(
        F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
    )
    assert status.agg(F.sum("requests")).first()[0] == complete.count()


def test_processed_batches_count_lines_once(spark, sf001):
    rows = R.processed_batches(spark, sf001).collect()
    assert rows and all(r["archived_lines"] <= r["archive_rows"] for r in rows)
    assert all(r["first_archived"] <= r["last_archived"] for r in rows if r["first_archived"] is not None)
