"""Text rules for matching accounts, products and bundle titles.

Accounts and product ids arrive in several spellings: mixed case and trailing
spaces. Two values are the same key when they are equal after lower-casing and
dropping trailing spaces. Accents and Unicode form still matter, so a
decomposed spelling is a different key. Normalisation happens only inside
comparisons and keys; output columns keep the spelling as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word that marks a product title as a bundle, matched in any case.
BUNDLE_MARKER = "bundle"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Lower-cased text with trailing spaces dropped; NULL stays NULL."""
    return F.lower(F.rtrim(_col(c)))


def account_key(c: str | Column = "accountname") -> Column:
    return text_key(c)


def is_bundle_title(c: str | Column = "product_title", marker: str = BUNDLE_MARKER) -> Column:
    """The title contains the marker in any case, anywhere (so 'Unbundled' counts).

    NULL for a NULL title, which a filter treats as false.
    """
    return F.lower(_col(c)).contains(marker.lower())


def has_variant(c: str | Column = "variant_title") -> Column:
    """A variant title is present; an empty string counts."""
    return _col(c).isNotNull()


def in_batch(filedate: dt.date | str | None, account: str | None) -> Column:
    """Rows of the batch (export date, account); a NULL argument selects nothing.

    The date is a plain equality, so it prunes filedate partitions and reaches
    the Parquet reader as a pushed filter.
    """
    if filedate is None or account is None:
        return F.lit(False)
    day = filedate if isinstance(filedate, dt.date) else dt.date.fromisoformat(str(filedate))
    return (F.col("filedate") == F.lit(day)) & (account_key("accountname") == text_key(F.lit(account)))


def is_parent(filedate: dt.date | str | None, account: str | None) -> Column:
    """Bundle sales line of one batch: in the batch, bundle title, variant present."""
    return in_batch(filedate, account) & is_bundle_title() & has_variant()


def bundle_line() -> Column:
    """A bundle sale in the sales reports.

    A bundle title, a variant title, no item barcode (which leaves out item lines
    written by earlier breakouts), and a known date and account.
    """
    return (
        is_bundle_title()
        & has_variant()
        & F.col("fix_upc").isNull()
        & F.col("filedate").isNotNull()
        & F.col("accountname").isNotNull()
    )


def is_earlier_item_line() -> Column:
    """An item line written by an earlier breakout: its barcode is in both fix_upc and variant_id."""
    return (
        F.col("fix_upc").isNotNull()
        & F.col("variant_id").isNotNull()
        & (F.col("fix_upc") == F.col("variant_id"))
    )


def month_of(c: str | Column = "filedate") -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
