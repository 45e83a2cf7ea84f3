"""Pricing children from their parent's real amounts instead of catalog prices.

``allocate_amounts`` splits each of a parent's amounts over its item lines by
weight, in whole cents, so that every amount sums back to the parent's to the
cent. Every sale of a product has the same item lines and shares, so the catalog keeps them as one
array for each product. The sales meet it by a broadcast join and split their amounts with array functions,
in the task that read them: no sales row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unbundler.functions.text import text_key
from unbundler.operators.breakout import CHILD_COLUMNS, expansion_lines
from unbundler.operators.catalog import Catalog, bundle_item_totals
from unbundler.operators.joins import join_to_catalog
from unbundler.schemas import SALES_COLUMNS

# Parent amounts that are split across item lines.
SPLIT_AMOUNTS = ["total_sales", "discounts", "gross_sales", "net_sales", "returns", "shipping", "taxes"]


def product_shares(catalog: Catalog) -> DataFrame:
    """``(line_key, items)``: every product's item lines with their share of a sale, ordered by barcode, then name.

    A line's weight is its item price over its bundle row's item total (a NULL price counts 0), its share that
    weight over the sum of the product's weights. Products whose weights sum to zero are left out.
    """
    totals = bundle_item_totals(catalog.bundles, catalog.items).select("bundle_id", "item_total")
    weight = F.coalesce(F.try_divide(F.coalesce(F.col("bundle_item_price"), F.lit(0.0)), F.col("item_total")), F.lit(0.0))
    line = F.struct("bundle_item_upc", "bundle_item_name", "bundle_id", "bundle_item_id", weight.alias("weight"))
    lines = expansion_lines(catalog).filter(F.col("line_key").isNotNull()).join(totals, "bundle_id", "left")
    products = lines.groupBy("line_key").agg(F.sort_array(F.collect_list(line)).alias("lines"), F.sum(weight).alias("weights"))
    share = F.transform("lines", lambda x: F.struct(x["bundle_item_upc"].alias("upc"), x["bundle_item_name"].alias("name"), (x["weight"] / F.col("weights")).alias("share")))
    return products.filter("weights > 0").select("line_key", share.alias("items"))


def _split(sales: DataFrame, amount: str) -> DataFrame:
    """``sales`` with ``_<amount>``: the amount of each of ``items``, in whole cents.

    Each item gets the floor of its share; the cents left over go one each to the largest remainders, first come first.
    """
    cents, exact, whole, winners = (f"_{amount}_{name}" for name in ("cents", "exact", "whole", "winners"))
    sales = sales.withColumn(cents, F.round(F.col(amount) * 100).cast("bigint"))
    sales = sales.withColumn(exact, F.transform("items", lambda x: F.abs(F.col(cents)).cast("double") * x["share"]))
    sales = sales.withColumn(whole, F.transform(exact, lambda e: F.floor(e).cast("bigint")))
    left = F.abs(F.col(cents)) - F.aggregate(whole, F.lit(0).cast("bigint"), lambda total, x: total + x)
    by_remainder = F.sort_array(F.transform(exact, lambda e, i: F.struct((F.floor(e) - e).alias("missing"), i.alias("i"))))
    sales = sales.withColumn(winners, F.transform(F.slice(by_remainder, F.lit(1), F.greatest(left, F.lit(0)).cast("int")), lambda x: x["i"]))

    def share(x: Column, i: Column) -> Column:
        got = x + F.when(F.array_contains(winners, i), 1).otherwise(0)
        return F.when(F.col(cents) < 0, -got).otherwise(got).cast("double") / 100

    return sales.withColumn(f"_{amount}", F.transform(whole, share)).drop(cents, exact, whole, winners)


def allocate_amounts(parents: DataFrame, catalog: Catalog) -> DataFrame:
    """Children whose amounts are the parent's amounts split by item weight in cents.

    Each amount becomes ``round(amount * 100)`` cents, which the product's item lines share (see ``product_shares``); leftover
    cents go to the largest remainders (ties to the lower barcode, then name). The
    sign follows the parent. ``product_price`` is the line's gross sales over
    the absolute quantity, in cents, NULL for a zero quantity. A parent with no
    line, or whose weights sum to zero, keeps its amounts on one line whose item
    columns (title, variant id, barcode) are NULL.
    """
    sales = join_to_catalog(parents, product_shares(catalog), [text_key("product_id")], ["line_key"]).drop("line_key")
    for amount in SPLIT_AMOUNTS:
        sales = _split(sales, amount)
    lines = F.arrays_zip("items", *[f"_{amount}" for amount in SPLIT_AMOUNTS])
    rows = sales.select(*SALES_COLUMNS, F.explode_outer(lines).alias("line"))
    split = F.col("line").isNotNull()
    replaced = {amount: F.when(split, F.col(f"line._{amount}")).otherwise(F.col(amount)) for amount in SPLIT_AMOUNTS}
    quantity = F.abs(F.col("net_quantity"))
    replaced |= {
        "product_price": F.when(quantity != 0, F.round(replaced["gross_sales"] / quantity, 2)),
        "product_title": F.col("line.items.name"),
        "variant_id": F.col("line.items.upc"),
        "fix_upc": F.col("line.items.upc"),
    }
    types = dict(parents.dtypes)
    columns = {c: replaced[c].cast(types[c]).alias(c) if c in replaced else F.col(c) for c in SALES_COLUMNS} | {"parent_recordseq": F.col("recordseq").alias("parent_recordseq")}
    return rows.select([columns[c] for c in CHILD_COLUMNS])
