"""Reports over the sales table and the archive.

Every report aggregates with Spark's partial (map-side) aggregation before any
shuffle, and joins only per-key summaries, so a hot product or account adds
rows to one partial aggregate per task rather than to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.functions.text import (
    account_key,
    bundle_line,
    has_variant,
    is_bundle_title,
    is_earlier_item_line,
    month_of,
    text_key,
)
from unbundler.operators.breakout import ARCHIVED_TEXT, expansion_lines, match_lines
from unbundler.operators.catalog import Catalog, bundle_item_totals
from unbundler.operators.joins import NARROW_MAX_ROWS, checked_broadcast
from unbundler.schemas import TEXT_LIMIT, too_long
from unbundler.session import ensure_checkpoint_dir

# A whole-word occurrence of the bundle marker: not preceded or followed by a letter.
WHOLE_WORD_BUNDLE = r"(?<!\p{L})bundle(?!\p{L})"


def _bundle_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(bundle_line())


def _batch_keys(df: DataFrame) -> list[Column]:
    return [F.col("filedate"), account_key("accountname").alias("account_key")]


def archived_batches(archive: DataFrame) -> DataFrame:
    """Batches that an archive run touched, with the latest archive time: (filedate, account_key, archived_at)."""
    return (
        archive.filter(
            F.col("recordseq").isNotNull() & F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
        )
        .groupBy(*_batch_keys(archive))
        .agg(F.max("createdate").alias("archived_at"))
    )


def unmatched_bundle_sales(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Bundle sales lines of any batch whose product matches no catalog line, per product key."""
    keys = checked_broadcast(expansion_lines(catalog).select("line_key").distinct())
    candidates = sales.filter(is_bundle_title() & has_variant())
    unmatched = candidates.join(keys, text_key(candidates["product_id"]) == keys["line_key"], "left_anti")
    return unmatched.groupBy(text_key("product_id").alias("product_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales").alias("net_sales"),
        F.min("filedate").alias("first_filedate"),
        F.max("filedate").alias("last_filedate"),
    )


def rerun_hazard_children(sales: DataFrame) -> DataFrame:
    """Earlier item lines that a rerun of their batch would take for bundles again."""
    hazard = (
        is_earlier_item_line()
        & is_bundle_title()
        & has_variant()
        & F.col("filedate").isNotNull()
        & F.col("accountname").isNotNull()
    )
    return (
        sales.filter(hazard)
        .groupBy(*_batch_keys(sales))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales"))
    )


def processed_batches(archive: DataFrame) -> DataFrame:
    """Batches archived by earlier runs: rows, distinct lines, amount and archive times."""
    per_line = (
        archive.filter(
            F.col("recordseq").isNotNull() & F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
        )
        .groupBy(*_batch_keys(archive), F.col("recordseq"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("amount").alias("amount"),
            F.min("createdate").alias("first"),
            F.max("createdate").alias("last"),
        )
    )
    return per_line.groupBy("filedate", "account_key").agg(
        F.sum("rows").cast("bigint").alias("archive_rows"),
        F.count(F.lit(1)).alias("archived_lines"),
        F.sum("amount").cast("decimal(28,4)").alias("amount"),
        F.min("first").alias("first_archived"),
        F.max("last").alias("last_archived"),
    )


def late_sales_after_breakout(sales: DataFrame, archive: DataFrame) -> DataFrame:
    """Bundle lines that loaded after their batch was broken out."""
    batches = archived_batches(archive)
    lines = sales.filter(
        is_bundle_title()
        & has_variant()
        & F.col("filedate").isNotNull()
        & F.col("accountname").isNotNull()
        & F.col("createdate").isNotNull()
    ).select("recordseq", *_batch_keys(sales), "createdate")
    return flag_late_lines(lines, batches)


def flag_late_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines (recordseq, filedate, account_key, createdate) loaded after their batch's archive time."""
    return (
        lines.join(batches, ["filedate", "account_key"])
        .filter(F.col("createdate") > F.col("archived_at"))
        .select("recordseq", "filedate", "account_key", "createdate", "archived_at")
    )


def content_digest(sales: DataFrame) -> list[Column]:
    """Two 64-bit hashes of all columns but the load id and load time; equal for equal content only.

    The hash skips NULLs, so which columns are NULL is hashed as well.
    """
    content = [F.col(c) for c in sales.columns if c not in ("recordseq", "createdate")]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in content])
    return [F.xxhash64(F.lit(seed), nulls, *content).alias(name) for seed, name in ((1, "_digest_a"), (2, "_digest_b"))]


def split_reloaded_lines(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sales lines to keep, and those that repeat an earlier loaded line.

    Of lines equal in all but load id and load time, those with the earliest load time stay (NULL
    counts as earliest), however many; they came in one load and are no repeats.
    """
    lines = sales.withColumns({"_loaded": F.coalesce("createdate", F.lit("0001-01-01").cast("timestamp_ntz"))} | dict(
        zip(("_digest_a", "_digest_b"), content_digest(sales))))
    first = lines.groupBy("_digest_a", "_digest_b").agg(F.min("_loaded").alias("_first"), F.max("_loaded").alias("_last"))
    # Both results need the groups, so they are found once.
    ensure_checkpoint_dir(sales.sparkSession)
    groups = first.filter("_last > _first").select(F.col("_digest_a").alias("_a"), F.col("_digest_b").alias("_b"), "_first")
    reloaded = checked_broadcast(groups.checkpoint(eager=True), NARROW_MAX_ROWS)
    again = (F.col("_digest_a") == F.col("_a")) & (F.col("_digest_b") == F.col("_b")) & (F.col("_loaded") > F.col("_first"))
    return tuple(lines.join(reloaded, again, how).select(sales.columns) for how in ("left_anti", "left_semi"))


def reloaded_sales_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but the load id and load time.

    Lines are grouped by a 128-bit digest of their content, so the shuffle carries
    only digests, ids and load times, never full rows.
    """
    return (
        sales.select("recordseq", "createdate", *content_digest(sales))
        .groupBy("_digest_a", "_digest_b")
        .agg(
            F.min("recordseq").alias("recordseq"),
            F.count(F.lit(1)).alias("copies"),
            F.min("createdate").alias("first_loaded"),
            F.max("createdate").alias("last_loaded"),
        )
        .filter(F.col("copies") > 1)
        .select("recordseq", "copies", "first_loaded", "last_loaded")
    )


def account_spelling_variants(sales: DataFrame) -> DataFrame:
    """Every exact spelling of each account, with the matching key and how many spellings share it."""
    spellings = (
        sales.filter(F.col("accountname").isNotNull())
        .groupBy("accountname")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("account_key", account_key("accountname"))
    )
    # One row per spelling, so the window holds spellings, not sales rows.
    per_key = Window.partitionBy("account_key")
    return spellings.select(
        "accountname", "account_key", "rows", F.count(F.lit(1)).over(per_key).cast("bigint").alias("spellings")
    )


def bundle_title_false_positives(sales: DataFrame) -> DataFrame:
    """Titles that pass the bundle test only through a longer word such as 'Unbundled'."""
    title = F.lower(F.col("product_title"))
    false_positive = title.contains("bundle") & ~title.rlike(WHOLE_WORD_BUNDLE)
    return (
        sales.filter(F.col("product_title").isNotNull() & false_positive)
        .groupBy("product_title")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("variant_title").isNotNull(), 1)).alias("selectable"),
        )
    )


def archived_not_removed(sales: DataFrame, archive: DataFrame) -> DataFrame:
    """Sales lines that an archive run recorded but that are still in the sales table."""
    per_id = (
        archive.filter(F.col("recordseq").isNotNull())
        .groupBy("recordseq")
        .agg(F.count(F.lit(1)).alias("archive_rows"), F.min("createdate").alias("first_archived"))
    )
    return sales.select("recordseq", "filedate", "accountname").join(per_id, "recordseq")


def batch_reconciliation(parents: DataFrame, catalog: Catalog) -> DataFrame:
    """Parent revenue next to the revenue of the children that would replace it, in one row."""
    joined = match_lines(parents, expansion_lines(catalog))
    children = joined.select(
        F.col("line_price").alias("child_net"), F.col("line_key").isNull().alias("unmatched")
    )
    tagged = parents.select(
        F.lit(1).alias("is_parent"), F.col("net_sales").alias("parent_net"),
        F.lit(None).cast("double").alias("child_net"), F.lit(False).alias("unmatched"),
    ).unionByName(
        children.select(
            F.lit(0).alias("is_parent"), F.lit(None).cast("double").alias("parent_net"), "child_net", "unmatched"
        )
    )
    return tagged.agg(
        F.count(F.when(F.col("is_parent") == 1, 1)).alias("parents"),
        F.sum("parent_net").alias("parent_net"),
        F.count(F.when(F.col("is_parent") == 0, 1)).alias("children"),
        F.sum("child_net").alias("child_net"),
        F.count(F.when(F.col("unmatched"), 1)).alias("unmatched_parents"),
    )


def request_status(requests: DataFrame, archive: DataFrame, sales: DataFrame) -> DataFrame:
    """For each requested batch: no_data, served (archived since the last request) or pending."""
    asked = (
        requests.filter(F.col("filedate").isNotNull() & F.col("accountname").isNotNull())
        .groupBy(*_batch_keys(requests))
        .agg(F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_requested"))
    )
    present = (
        sales.filter(F.col("filedate").isNotNull() & F.col("accountname").isNotNull())
        .groupBy(*_batch_keys(sales))
        .agg(F.lit(True).alias("has_data"))
    )
    served = archived_batches(archive)
    out = asked.join(present, ["filedate", "account_key"], "left").join(served, ["filedate", "account_key"], "left")
    status = (
        F.when(F.col("has_data").isNull(), "no_data")
        .when(F.col("archived_at") >= F.col("last_requested") - F.expr("INTERVAL 1 HOUR"), "served")
        .otherwise("pending")
    )
    return out.select("filedate", "account_key", "requests", "last_requested", status.alias("status"))


def pending_bundle_batches(sales: DataFrame, archive: DataFrame) -> DataFrame:
    """Batches holding bundle lines that no archive run has touched, with their workload."""
    lines = _bundle_lines(sales).select(*_batch_keys(sales), "net_sales", "createdate")
    pending = lines.join(archived_batches(archive), ["filedate", "account_key"], "left_anti")
    return pending.groupBy("filedate", "account_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_sales").alias("net_sales"),
        F.min("createdate").alias("first_loaded"),
        F.max("createdate").alias("last_loaded"),
    )


def bundle_sales_by_month(sales: DataFrame) -> DataFrame:
    """Monthly bundle lines, units, distinct orders and net revenue per account and product."""
    return (
        _bundle_lines(sales)
        .groupBy(
            month_of().alias("month"), account_key().alias("account_key"), text_key("product_id").alias("product_key")
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_quantity").cast("bigint").alias("units"),
            F.countDistinct("order_id").cast("bigint").alias("orders"),
            F.sum("net_sales").alias("net_sales"),
        )
    )


def item_revenue_by_month(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Bundle net revenue attributed to catalog items by weight, per item barcode and month."""
    totals = bundle_item_totals(catalog.bundles, catalog.items).select("bundle_id", "item_total")
    lines = expansion_lines(catalog).join(totals, "bundle_id", "left").withColumn(
        "weight",
        F.coalesce(F.try_divide(F.coalesce("bundle_item_price", F.lit(0.0)), F.col("item_total")), F.lit(0.0)),
    )
    # An item's share is the same for every sale of its product, so it is worked out per product.
    items = lines.groupBy("line_key", "bundle_item_upc").agg(F.sum("weight").alias("item_weight"))
    total = F.sum("item_weight").over(Window.partitionBy("line_key"))
    shares = items.withColumn("_total", total).filter(F.col("_total") > 0).select(
        "line_key", "bundle_item_upc", (F.col("item_weight") / F.col("_total")).alias("share")
    )
    sold = (
        _bundle_lines(sales)
        .groupBy(month_of().alias("month"), text_key("product_id").alias("line_key"))
        .agg(F.sum("net_sales").alias("net_sales"), F.sum("net_quantity").alias("units"))
    )
    return sold.join(shares, "line_key").groupBy("month", "bundle_item_upc").agg(
        F.sum(F.col("net_sales") * F.col("share")).alias("revenue"), F.sum("units").cast("bigint").alias("units")
    )


def top_bundles_by_units(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` bundle products with most units per account and month."""
    units = (
        _bundle_lines(sales)
        .filter(F.col("product_id").isNotNull())
        .groupBy(
            month_of().alias("month"), account_key().alias("account_key"), text_key("product_id").alias("product_key")
        )
        .agg(F.sum("net_quantity").cast("bigint").alias("units"))
    )
    ranked = units.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("month", "account_key").orderBy(F.desc_nulls_last("units"), F.asc("product_key"))
        ),
    )
    top = ranked.filter(F.col("rank") <= k)
    return top.select("month", "account_key", F.col("rank").cast("int"), "product_key", "units")


def bundle_share_of_revenue(sales: DataFrame) -> DataFrame:
    """Share of each account's monthly net revenue that comes from bundle lines."""
    is_bundle = is_bundle_title() & has_variant() & F.col("fix_upc").isNull()
    monthly = (
        sales.filter(F.col("filedate").isNotNull() & F.col("accountname").isNotNull())
        .groupBy(month_of().alias("month"), account_key().alias("account_key"))
        .agg(
            F.sum("net_sales").alias("net_sales"),
            F.coalesce(F.sum(F.when(is_bundle, F.col("net_sales"))), F.lit(0.0)).alias("bundle_net_sales"),
        )
    )
    share = F.when(F.col("net_sales") != 0, F.col("bundle_net_sales") / F.col("net_sales"))
    return monthly.withColumn("share", share)


def bundle_returns(sales: DataFrame) -> DataFrame:
    """Returned units, return lines and refunds per bundle product."""
    return (
        _bundle_lines(sales)
        .groupBy(text_key("product_id").alias("product_key"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("sale_kind") == "return", 1)).alias("return_lines"),
            F.sum("returned_item_quantity").cast("bigint").alias("returned_units"),
            F.sum("returns").alias("refunded"),
        )
        .withColumn("return_rate", F.col("return_lines") / F.col("lines"))
    )


def bundle_discount_rate(sales: DataFrame) -> DataFrame:
    """Share of bundle gross sales given away as discounts, per account and month."""
    monthly = (
        _bundle_lines(sales)
        .groupBy(month_of().alias("month"), account_key().alias("account_key"))
        .agg(
            F.sum("gross_sales").alias("gross_sales"),
            F.sum("discounts").alias("discounts"),
            F.count(F.when(F.col("discounts") < 0, 1)).alias("discounted_lines"),
        )
    )
    rate = F.when(F.col("gross_sales") != 0, -F.col("discounts") / F.col("gross_sales"))
    return monthly.select(
        "month", "account_key", "gross_sales", "discounts", rate.alias("discount_rate"), "discounted_lines"
    )


def item_units_after_breakout(sales: DataFrame) -> DataFrame:
    """What earlier breakouts booked per item barcode."""
    return (
        sales.filter(is_earlier_item_line())
        .groupBy("fix_upc")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("net_quantity").cast("bigint").alias("units"),
            F.sum("net_sales").alias("net_sales"),
            F.countDistinct(account_key()).cast("bigint").alias("accounts"),
            F.min("filedate").alias("first_filedate"),
            F.max("filedate").alias("last_filedate"),
        )
    )


def sold_price_vs_catalog(sales: DataFrame, bundles: DataFrame) -> DataFrame:
    """Bundle variants sold at a unit price more than half a cent away from the catalog price."""
    prices = (
        bundles.filter(F.col("bundle_price").isNotNull())
        .groupBy(text_key("bundle_upc").alias("product_key"), text_key("bundle_variant").alias("variant_key"))
        .agg(F.min("bundle_price").alias("catalog_price"))
        .filter(F.col("product_key").isNotNull() & F.col("variant_key").isNotNull())
    )
    lines = (
        _bundle_lines(sales)
        .filter(F.col("product_price").isNotNull())
        .select(
            text_key("product_id").alias("product_key"), text_key("variant_id").alias("variant_key"), "product_price"
        )
    )
    differing = lines.join(checked_broadcast(prices), ["product_key", "variant_key"]).filter(
        F.abs(F.col("product_price") - F.col("catalog_price")) > 0.005
    )
    return differing.groupBy("product_key", "variant_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("product_price").alias("sold_min"),
        F.max("product_price").alias("sold_max"),
        F.min("catalog_price").alias("catalog_price"),
    )


def conform_archive_rows(sales: DataFrame) -> DataFrame:
    """Bundle lines whose values would not fit the archive's declared columns."""
    candidates = sales.filter(
        is_bundle_title()
        & has_variant()
        & F.col("filedate").isNotNull()
        & F.col("accountname").isNotNull()
    )
    problems = [
        F.when(
            too_long(source, TEXT_LIMIT),
            F.struct(F.lit(target).alias("column_name"), F.lit("too_long").alias("problem")),
        )
        for target, source in ARCHIVED_TEXT.items()
    ]
    overflow = F.col("net_sales").isNotNull() & F.col("net_sales").try_cast("decimal(18,4)").isNull()
    problems.append(
        F.when(overflow, F.struct(F.lit("amount").alias("column_name"), F.lit("overflow").alias("problem")))
    )
    found = candidates.select("recordseq", F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
    return found.select("recordseq", "p.column_name", "p.problem")


def breakout_impact_by_batch(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """What the default breakout would do to every batch: parents, children and revenue before and after.

    The catalog is first reduced to one row per product key (its number of lines
    and the sum of their item prices), so each sales line joins one small row and
    nothing is multiplied: a parent yields ``max(1, lines)`` children worth that
    sum. The result has one row per batch with bundle lines.
    """
    per_product = (
        expansion_lines(catalog)
        .groupBy("line_key")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("bundle_item_price").alias("_item_total"))
    )
    parents = sales.filter(
        is_bundle_title() & has_variant() & F.col("filedate").isNotNull() & F.col("accountname").isNotNull()
    ).select("filedate", account_key().alias("account_key"), text_key("product_id").alias("_key"), "net_sales")
    per_product = checked_broadcast(per_product)
    joined = parents.join(per_product, parents["_key"] == per_product["line_key"], "left")
    return joined.groupBy("filedate", "account_key").agg(
        F.count(F.lit(1)).alias("parents"),
        F.sum("net_sales").alias("parent_net"),
        F.sum(F.coalesce(F.col("_lines"), F.lit(1))).cast("bigint").alias("children"),
        F.sum("_item_total").alias("child_net"),
        F.count(F.when(F.col("_lines").isNull(), 1)).alias("unmatched_parents"),
    )


# Distributor account that stands for every shop account.
ANY_ACCOUNT = "n/a"


def link_account_mismatches(sales: DataFrame, catalog: Catalog) -> DataFrame:
    """Bundle products sold by an account that none of their distributor links names.

    A breakout never compares a link's account with the batch's, so such sales
    are expanded through another shop's links. Link accounts are compared as
    keys (lower-cased, trailing spaces dropped); a link account of 'N/A' stands
    for every account. Only products with at least one link are reported. Both
    sides are reduced first: links to one row per product, sales to one row per
    product and account.
    """
    link_accounts = (
        catalog.bundles.select("bundle_id", text_key("bundle_upc").alias("product_key"))
        .join(catalog.links.select("bundle_id", text_key("bundle_dist_acct").alias("_acct")), "bundle_id")
        .filter(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.array_sort(F.collect_set("_acct")).alias("link_accounts"))
    )
    sold = (
        sales.filter(bundle_line())
        .groupBy(text_key("product_id").alias("product_key"), account_key().alias("account_key"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_sales").alias("net_sales"))
    )
    joined = sold.join(checked_broadcast(link_accounts), "product_key")
    covered = F.array_contains("link_accounts", F.col("account_key")) | F.array_contains("link_accounts", ANY_ACCOUNT)
    return joined.filter(~covered).select("product_key", "account_key", "lines", "net_sales", "link_accounts")
