"""Catalog views: item totals per bundle, catalog lines and weighted item prices.

A *catalog line* is one bundle row, one of its items and one of its
distributor links. Nothing in the catalog is a key except the two identity
columns, so joins never assume uniqueness: a bundle with two links yields each
of its items twice, and two bundle rows with one product id both expand for
every sale of that product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.functions.text import text_key


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables: bundle rows, their items and their distributor links."""

    bundles: DataFrame
    items: DataFrame
    links: DataFrame


def bundle_item_totals(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Sum of item prices per bundle row that has at least one item.

    Inner join on bundle_id, so bundles without items and items without a
    bundle drop out. NULL prices are skipped; an all-NULL bundle totals NULL.
    The sum runs as a partial aggregate before the shuffle.
    """
    return (
        items.select("bundle_id", "bundle_item_price")
        .join(bundles.select("bundle_id", "bundle_upc"), "bundle_id")
        .groupBy("bundle_id", "bundle_upc")
        .agg(F.sum("bundle_item_price").alias("item_total"))
    )


def catalog_lines(catalog: Catalog, *, dedupe_links: bool = False) -> DataFrame:
    """One row per bundle row, item and distributor link.

    With ``dedupe_links`` the link only has to exist: each item appears once
    however many link rows its bundle has (a semi join instead of a join).
    ``line_key`` is the bundle's product id as matched against sales.
    """
    lines = catalog.bundles.select(
        "bundle_id", "bundle_upc", "bundle_variant", "bundle_price"
    ).join(
        catalog.items.select(
            "bundle_item_id", "bundle_item_upc", "bundle_item_name", "bundle_id", "bundle_item_price"
        ),
        "bundle_id",
    )
    linked = catalog.links.select("bundle_id")
    lines = lines.join(linked, "bundle_id", "left_semi" if dedupe_links else "inner")
    return lines.withColumn("line_key", text_key("bundle_upc"))


def weight(zero_safe: bool = False) -> Column:
    """An item's share of its bundle row's total; a zero total is NULL if ``zero_safe``, else an error."""
    if zero_safe:
        return F.try_divide(F.col("bundle_item_price"), F.col("item_total"))
    # Fail on a zero total whatever the session's ANSI setting says about division by zero.
    message = F.concat(F.lit("[DIVIDE_BY_ZERO] item prices of bundle "), F.col("bundle_id").cast("string"), F.lit(" total zero"))
    return F.when(F.col("item_total") == 0, F.raise_error(message)).otherwise(F.col("bundle_item_price") / F.col("item_total"))


def with_weights(lines: DataFrame, bundles: DataFrame, items: DataFrame, *, zero_safe: bool = False) -> DataFrame:
    """Add ``item_total``, ``bundle_weight`` and ``bundle_line_price`` to catalog lines.

    The weight is the item price over the sum of its bundle row's non-NULL item
    prices; the line price is weight times bundle price, unrounded. A zero
    total raises a division-by-zero error unless ``zero_safe``, which yields
    NULL instead.
    """
    totals = bundle_item_totals(bundles, items).select("bundle_id", "item_total")
    out = lines.join(totals, "bundle_id")
    return out.withColumn("bundle_weight", weight(zero_safe)).withColumn(
        "bundle_line_price", F.col("bundle_weight") * F.col("bundle_price")
    )


LINE_COLUMNS = [
    "bundle_upc",
    "bundle_item_upc",
    "bundle_item_name",
    "bundle_price",
    "bundle_item_price",
    "bundle_weight",
    "bundle_line_price",
]


def bundle_lines(catalog: Catalog, *, zero_safe: bool = False) -> DataFrame:
    """Each catalog item's weight in its bundle and its prorated price, once per link."""
    lines = catalog_lines(catalog)
    return with_weights(lines, catalog.bundles, catalog.items, zero_safe=zero_safe).select(LINE_COLUMNS)


def allocated_bundle_lines(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Price each item of a bundle row in whole cents so the items add up to the bundle price.

    Only bundle rows with a price and a positive item total take part. Each
    item gets the floor of its weighted share of the bundle's cents; the cents
    left over go one each to the largest fractional remainders, ties to the
    lower item id. The window is per bundle row, whose size is bounded by the
    number of items a bundle has, not by the sales volume.
    """
    joined = bundles.select("bundle_id", "bundle_price").join(
        items.select("bundle_item_id", "bundle_item_upc", "bundle_id", "bundle_item_price"), "bundle_id"
    )
    per_bundle = Window.partitionBy("bundle_id")
    w = (
        joined.withColumn("item_total", F.sum("bundle_item_price").over(per_bundle))
        .filter(F.col("bundle_price").isNotNull() & (F.col("item_total") > 0))
        .withColumn("bundle_cents", F.round(F.col("bundle_price") * 100).cast("bigint"))
        .withColumn("weight", F.coalesce(F.col("bundle_item_price"), F.lit(0.0)) / F.col("item_total"))
        .withColumn("exact", F.col("bundle_cents") * F.col("weight"))
        .withColumn("base", F.floor("exact").cast("bigint"))
        .withColumn("remainder", F.col("exact") - F.col("base"))
        .withColumn("leftover", F.col("bundle_cents") - F.sum("base").over(per_bundle))
        .withColumn(
            "rank",
            F.row_number().over(per_bundle.orderBy(F.desc("remainder"), F.asc("bundle_item_id"))),
        )
    )
    cents = (F.col("base") + F.when(F.col("rank") <= F.col("leftover"), 1).otherwise(0)).cast("bigint")
    return w.select(
        "bundle_id",
        "bundle_item_id",
        "bundle_item_upc",
        cents.alias("cents"),
        (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("line_price"),
    )
