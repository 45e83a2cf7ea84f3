"""Re-price item lines written by earlier breakouts at weighted shares of their bundle sale.

Earlier breakouts gave each item line its catalog price, ignoring what the bundle actually sold for. The lines of one sale
are tied to it by ``tie_item_lines``. Each line's share is its price over the total of its set, the weight that the catalog
gave it at the time, and the restated amount is that share of the archived net sales, so a set sums back to its sale. Lines
without an archived sale, or whose set totals zero, keep their amount.

The catalog of today tells whether a set is complete: whether it has as many lines as a breakout would write now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.functions.text import account_key, is_earlier_item_line, text_key
from unbundler.operators.catalog import Catalog, catalog_lines
from unbundler.operators.earlier_sales import tie_item_lines
from unbundler.operators.joins import checked_broadcast


def restate_earlier_item_lines(sales: DataFrame, archive: DataFrame, catalog: Catalog) -> DataFrame:
    """Earlier item lines with their share of the archived bundle amount and the restated net sales.

    ``archive`` holds one row for each archived sale.
    """
    ties = tie_item_lines(sales, archive).drop("filedate")
    lines = sales.filter(is_earlier_item_line()).select(
        "recordseq", "filedate", account_key().alias("account_key"), text_key("product_id").alias("product_key"), "fix_upc",
        F.col("net_sales").alias("catalog_net_sales"),
    ).join(ties, "recordseq")
    sets = lines.groupBy("set_id").agg(F.sum("catalog_net_sales").alias("total"), F.count(F.lit(1)).alias("set_lines"))
    usual = catalog_lines(catalog).groupBy("line_key").agg(F.count(F.lit(1)).alias("usual_lines"))
    known = lines.join(sets, "set_id").join(checked_broadcast(usual), F.col("product_key") == F.col("line_key"), "left")
    share = F.when(F.col("total") != 0, F.col("catalog_net_sales") / F.col("total"))
    amount = F.col("sale.amount").cast("double")
    return known.select(
        "recordseq",
        "filedate",
        "account_key",
        "product_key",
        "fix_upc",
        "catalog_net_sales",
        share.alias("share"),
        F.col("sale.recordseq").alias("archived_recordseq"),
        amount.alias("parent_amount"),
        F.coalesce(share * amount, F.col("catalog_net_sales")).alias("restated_net_sales"),
        F.coalesce(F.col("set_lines") == F.col("usual_lines"), F.lit(False)).alias("complete"),
    )
