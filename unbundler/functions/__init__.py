"""Column expressions shared by every job."""

from unbundler.functions.text import (
    account_key,
    bundle_line,
    has_variant,
    in_batch,
    is_bundle_title,
    is_earlier_item_line,
    month_of,
    text_key,
)

__all__ = [
    "account_key",
    "bundle_line",
    "has_variant",
    "in_batch",
    "is_bundle_title",
    "is_earlier_item_line",
    "month_of",
    "text_key",
]
