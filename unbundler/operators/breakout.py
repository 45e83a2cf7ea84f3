"""The breakout operators: select parents, archive them, expand them, remove them.

A *parent* is a bundle sales line of one batch (export date and account). Its
*children* are copies of it, one per matching catalog line, carrying the item's
price, name and barcode. Nothing here writes; the staged job in
``unbundler.plans.batch`` composes these pieces and makes them durable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unbundler.functions.text import is_parent, text_key
from unbundler.operators.catalog import Catalog, bundle_item_totals, catalog_lines, weight
from unbundler.operators.joins import join_to_catalog
from unbundler.schemas import (
    ARCHIVE_COLUMNS,
    ARCHIVE_DISTRIBUTOR_ID,
    ARCHIVE_FORMAT_TYPE_ID,
    SALES_COLUMNS,
)

# Sales columns that a child takes from its catalog line; all others are copied from the parent.
REPLACED_COLUMNS = [
    "product_price",
    "product_title",
    "variant_id",
    "total_sales",
    "gross_sales",
    "net_sales",
    "fix_upc",
]

# Amount columns that take the item's price.
PRICE_COLUMNS = ["product_price", "total_sales", "gross_sales", "net_sales"]

# Parent text columns that go into the declared archive columns, by archive column.
ARCHIVED_TEXT = {
    "product_id": "product_id",
    "variant_id": "variant_id",
    "variant_type": "variant_title",
    "description": "product_title",
    "accountname": "accountname",
}

CHILD_COLUMNS = ["parent_recordseq"] + [c for c in SALES_COLUMNS if c != "recordseq"]


def select_parents(sales: DataFrame, filedate: dt.date | str | None, account: str | None) -> DataFrame:
    """Bundle sales lines of one batch, whole and unchanged (lines loaded twice both appear)."""
    return sales.filter(is_parent(filedate, account))


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def archive_rows(
    parents: DataFrame,
    created_at: dt.datetime | Column | None = None,
    created_by: str | Column | None = None,
    *,
    distributor_id: int = ARCHIVE_DISTRIBUTOR_ID,
    format_type_id: int = ARCHIVE_FORMAT_TYPE_ID,
) -> DataFrame:
    """One archive summary row per parent.

    Distributor and format are constants whatever the parent holds; both
    amounts are the parent's net sales as DECIMAL(18,4), with no currency
    conversion. Without ``created_at`` / ``created_by`` the archive defaults
    apply: the current local time and the current user.
    """
    at = F.localtimestamp() if created_at is None else _as_column(created_at)
    by = F.current_user() if created_by is None else _as_column(created_by)
    amount = F.col("net_sales").cast("decimal(18,4)")
    return parents.select(
        F.col("recordseq").cast("bigint").alias("recordseq"),
        F.lit(distributor_id).cast("int").alias("distributorid"),
        F.lit(format_type_id).cast("int").alias("formattypeid"),
        F.col("filedate"),
        F.col("product_id"),
        F.col("variant_id"),
        F.col("variant_title").alias("variant_type"),
        F.col("product_title").alias("description"),
        amount.alias("amount"),
        amount.alias("amountusd"),
        F.col("net_quantity").cast("int").alias("quantity"),
        F.col("accountname"),
        at.cast("timestamp_ntz").alias("createdate"),
        by.cast("string").alias("createuser"),
    ).select(ARCHIVE_COLUMNS)


def expansion_lines(
    catalog: Catalog,
    *,
    dedupe_links: bool = False,
    pricing: str = "catalog",
) -> DataFrame:
    """The narrow catalog lines an expansion needs, keyed by ``line_key`` (and ``variant_key``).

    ``pricing="catalog"`` carries the item's catalog price as ``line_price``;
    ``"weighted"`` carries the bundle's price and item total instead, from which
    ``expand_parents`` prices the lines that were sold.
    """
    lines = catalog_lines(catalog, dedupe_links=dedupe_links)
    if pricing == "weighted":
        totals = bundle_item_totals(catalog.bundles, catalog.items).select("bundle_id", "item_total")
        lines, priced = lines.join(totals, "bundle_id"), ["bundle_price", "item_total"]
    elif pricing == "catalog":
        lines, priced = lines.withColumn("line_price", F.col("bundle_item_price")), ["line_price"]
    else:
        raise ValueError(f"unknown pricing {pricing!r}")
    return lines.select(
        "line_key",
        text_key("bundle_variant").alias("variant_key"),
        "bundle_id",
        "bundle_item_id",
        "bundle_item_upc",
        "bundle_item_name",
        "bundle_item_price",
        *priced,
    )


def match_lines(
    parents: DataFrame,
    lines: DataFrame,
    *,
    match_variant: bool = False,
    how: str = "left",
    salt_source: Column | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Parents joined to the catalog lines of their product (and variant).

    ``broadcast`` fixes the join strategy when the caller has already checked
    the size of ``lines`` (a stream does so once, not per micro-batch).
    """
    sales_keys = [text_key("product_id")]
    line_keys = ["line_key"]
    if match_variant:
        sales_keys.append(text_key("variant_id"))
        line_keys.append("variant_key")
    return join_to_catalog(parents, lines, sales_keys, line_keys, how, salt_source=salt_source, broadcast=broadcast)


def child_rows(matched: DataFrame) -> DataFrame:
    """Turn parent-and-line rows into children, tagged with ``parent_recordseq``.

    The four amounts take the line price, the title the item name, the variant
    id and fix_upc the item barcode; every other column is the parent's. A
    parent with no line keeps one child with these seven columns NULL.
    """
    replaced = {
        "product_price": F.col("line_price"),
        "total_sales": F.col("line_price"),
        "gross_sales": F.col("line_price"),
        "net_sales": F.col("line_price"),
        "product_title": F.col("bundle_item_name"),
        "variant_id": F.col("bundle_item_upc"),
        "fix_upc": F.col("bundle_item_upc"),
    }
    cols = [F.col("recordseq").alias("parent_recordseq")]
    types = dict(matched.dtypes)
    for c in SALES_COLUMNS:
        if c == "recordseq":
            continue
        cols.append(replaced[c].cast(types[c]).alias(c) if c in replaced else F.col(c))
    return matched.select(cols)


def expand_parents(
    parents: DataFrame,
    catalog: Catalog,
    *,
    dedupe_links: bool = False,
    match_variant: bool = False,
    pricing: str = "catalog",
) -> DataFrame:
    """Children of the given parents: one per matching catalog line, else one all-NULL child.

    Quantities, discounts, taxes and the other measures are copied, not split.
    No record id is assigned yet; ``parent_recordseq`` tells where each came from.
    """
    lines = expansion_lines(catalog, dedupe_links=dedupe_links, pricing=pricing)
    matched = match_lines(parents, lines, match_variant=match_variant)
    if pricing == "weighted":
        # After the join, so that a bundle totalling zero fails the job only if it was sold.
        matched = matched.withColumn("line_price", weight() * F.col("bundle_price"))
    return child_rows(matched)


def remove_parents(sales: DataFrame, parents: DataFrame, filedate, account) -> DataFrame:
    """Drop sales rows whose record id is a parent's and which still pass the parent test.

    The test sits inside the anti join's condition, so rows with a NULL title
    or account are kept, and a NULL record id never matches.
    """
    # An anti join ignores repeats on its right side, so the ids need no de-duplication shuffle.
    ids = parents.select(F.col("recordseq").alias("_parent_id")).filter(F.col("_parent_id").isNotNull())
    cond = (sales["recordseq"] == ids["_parent_id"]) & is_parent(filedate, account)
    return sales.join(ids, cond, "left_anti")
