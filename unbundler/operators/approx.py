"""Estimates over bundle lines: distinct orders, net-sales quantiles, heavy products, audit samples.

Each uses an aggregate that combines inside every task first (a quantile
summary, a counter, distinct orders per product) or a per-group limit that Spark applies
inside every task before the shuffle, so a hot product or batch never sends
all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.functions.text import account_key, bundle_line, text_key

# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders_per_bundle(sales: DataFrame) -> DataFrame:
    """Distinct orders and line count per bundle product.

    The orders are counted exactly: a sketch is off by more than 5% for a few of many small
    products, and Spark spreads an exact count over products and orders, so a hot product is no burden.
    """
    return (
        sales.filter(bundle_line())
        .groupBy(text_key("product_id").alias("product_key"))
        .agg(
            F.count_distinct("order_id").cast("double").alias("orders_estimate"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def approx_bundle_net_quantiles(sales: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of bundle line net sales per account."""
    q = F.percentile_approx("net_sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_account = (
        sales.filter(bundle_line())
        .groupBy(account_key().alias("account_key"))
        .agg(F.count("net_sales").alias("lines"), q.alias("q"))
        .filter(F.col("lines") > 0)
    )
    return per_account.select(
        "account_key", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_bundles(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of all bundle lines with a product id.

    Counting per product is an aggregate whose output has one row per product,
    combined inside each task before the shuffle, so the counts are exact and
    cheap; the threshold needs one more scalar, the total.
    """
    counts = (
        sales.filter(bundle_line() & F.col("product_id").isNotNull())
        .groupBy(text_key("product_id").alias("product_key"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    total = counts.agg(F.sum("lines").alias("n")).first()["n"] or 0
    return counts.filter(F.col("lines") >= F.lit(share * total)).select(
        "product_key", F.col("lines").cast("double").alias("lines_estimate")
    )


def sample_parents_for_audit(sales: DataFrame, seed: int = 42, per_batch: int = 5) -> DataFrame:
    """``per_batch`` bundle lines drawn at random without replacement from every batch.

    The draw orders each batch by a seeded hash of the line, so the same seed
    and input give the same sample. The filter on ``row_number`` lets Spark
    keep only the first rows of each batch inside every task before shuffling.
    """
    lines = sales.filter(bundle_line()).select(
        "recordseq",
        "filedate",
        account_key().alias("account_key"),
        "product_id",
        "net_sales",
        F.xxhash64(F.lit(seed), "recordseq").alias("_draw"),
    )
    # Lines that share an id differ in the last two columns or come out the same.
    order = Window.partitionBy("filedate", "account_key").orderBy("_draw", "recordseq", "product_id", "net_sales")
    return (
        lines.withColumn("_n", F.row_number().over(order))
        .filter(F.col("_n") <= per_batch)
        .select("recordseq", "filedate", "account_key", "product_id", "net_sales")
    )
