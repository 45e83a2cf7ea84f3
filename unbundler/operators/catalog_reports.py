"""Profiles of the bundle catalog: the problems that distort a breakout.

All of these read only the three catalog tables, which are small next to the
sales, and aggregate before they join, so every join is between per-key
summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unbundler.schemas import TEXT_LIMIT, text_columns, too_long


def catalog_issues(bundles: DataFrame, items: DataFrame, links: DataFrame) -> DataFrame:
    """One row per bundle row: item count, NULL prices, item total, links, shared upcs, price gap."""
    per_bundle_items = items.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("bundle_item_price").isNull(), 1)).alias("null_price_items"),
        F.sum("bundle_item_price").alias("item_total"),
    )
    per_bundle_links = links.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("link_rows"))
    per_upc = (
        bundles.filter(F.col("bundle_upc").isNotNull())
        .groupBy("bundle_upc")
        .agg(F.count(F.lit(1)).alias("upc_rows"))
    )
    out = (
        bundles.select("bundle_id", "bundle_upc", "bundle_price")
        .join(per_bundle_items, "bundle_id", "left")
        .join(per_bundle_links, "bundle_id", "left")
        .join(per_upc, "bundle_upc", "left")
    )
    return out.select(
        "bundle_id",
        "bundle_upc",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("null_price_items", F.lit(0)).cast("bigint").alias("null_price_items"),
        "item_total",
        F.coalesce("link_rows", F.lit(0)).cast("bigint").alias("link_rows"),
        F.coalesce("upc_rows", F.lit(1)).cast("bigint").alias("upc_rows"),
        (F.col("bundle_price") - F.col("item_total")).alias("price_gap"),
    )


def duplicate_distributor_links(links: DataFrame) -> DataFrame:
    """Bundles with more than one distributor row; identical rows counted apart."""
    distinct_rows = (
        links.filter(F.col("bundle_id").isNotNull())
        .groupBy("bundle_id", "bundle_dist_id", "bundle_dist_name", "bundle_dist_acct")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        distinct_rows.groupBy("bundle_id")
        .agg(
            F.sum("copies").cast("bigint").alias("link_rows"),
            F.countDistinct("bundle_dist_id").alias("distributors"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .filter(F.col("link_rows") > 1)
        .select(
            "bundle_id",
            "link_rows",
            F.col("distributors").cast("bigint").alias("distributors"),
            (F.col("link_rows") - F.col("distinct_rows")).cast("bigint").alias("identical_rows"),
        )
    )


def shared_bundle_upcs(bundles: DataFrame) -> DataFrame:
    """Product ids held by several bundle rows, with how many variants, sizes and prices."""
    return (
        bundles.filter(F.col("bundle_upc").isNotNull())
        .groupBy("bundle_upc")
        .agg(
            F.count(F.lit(1)).alias("bundle_rows"),
            F.countDistinct("bundle_variant").alias("variants"),
            F.countDistinct("bundle_size").alias("sizes"),
            F.countDistinct("bundle_price").alias("prices"),
        )
        .filter(F.col("bundle_rows") > 1)
        .select(
            "bundle_upc",
            *[F.col(c).cast("bigint").alias(c) for c in ("bundle_rows", "variants", "sizes", "prices")],
        )
    )


def orphan_bundle_items(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose bundle id is NULL or names no bundle row."""
    known = bundles.select("bundle_id").filter(F.col("bundle_id").isNotNull()).distinct()
    return items.join(known, "bundle_id", "left_anti").select(
        "bundle_item_id",
        "bundle_id",
        "bundle_item_upc",
        F.when(F.col("bundle_id").isNull(), "no_bundle_id").otherwise("unknown_bundle").alias("reason"),
    )


def item_catalog_usage(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Per item barcode: how many item rows, bundle rows and products use it, at what prices."""
    return (
        items.join(bundles.select("bundle_id", "bundle_upc"), "bundle_id")
        .groupBy("bundle_item_upc")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.countDistinct("bundle_id").alias("bundle_rows"),
            F.countDistinct("bundle_upc").alias("products"),
            F.min("bundle_item_price").alias("min_price"),
            F.max("bundle_item_price").alias("max_price"),
        )
        .select(
            "bundle_item_upc",
            F.col("item_rows").cast("bigint"),
            F.col("bundle_rows").cast("bigint"),
            F.col("products").cast("bigint"),
            "min_price",
            "max_price",
        )
    )


def declaration_report(name: str, df: DataFrame, schema: StructType, id_column: str | None) -> DataFrame:
    """One row for a table: rows read, NULL ids, repeated ids and rows with over-long text."""
    long_text = F.lit(False)
    for c in text_columns(schema):
        long_text = long_text | too_long(c, TEXT_LIMIT)
    if id_column is None:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.lit(0).cast("bigint").alias("null_ids"),
            F.lit(0).cast("bigint").alias("repeated_ids"),
            F.count(F.when(long_text, 1)).alias("long_texts"),
        )
    per_id = df.groupBy(id_column).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(long_text, 1)).alias("long"),
    )
    return per_id.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col(id_column).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(
            F.sum(F.when(F.col(id_column).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum("long"), F.lit(0)).cast("bigint").alias("long_texts"),
    )
