"""Declared schemas of the sales, catalog, archive and request tables.

Types are Spark DDL. The catalog and archive tables declare text columns of at
most 255 characters; ``TEXT_LIMIT`` holds that limit and ``check_text_limit``
enforces it before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Longest text the declared catalog and archive columns accept.
TEXT_LIMIT = 255

SALES_DDL = (
    "recordseq BIGINT, filedate DATE, accountname STRING, day TIMESTAMP_NTZ, adjustment STRING, "
    "cancelled STRING, financial_status STRING, fulfillment_status STRING, order_id BIGINT, "
    "order_name STRING, sale_kind STRING, sale_line_type STRING, billing_city STRING, "
    "billing_company STRING, billing_region STRING, billing_country STRING, product_id STRING, "
    "product_price DOUBLE, product_title STRING, product_type STRING, product_vendor STRING, "
    "variant_id STRING, variant_sku STRING, variant_title STRING, shipping_city STRING, "
    "shipping_region STRING, shipping_country STRING, referrer_host STRING, referrer_name STRING, "
    "referrer_path STRING, referrer_source STRING, referrer_url STRING, total_sales DOUBLE, "
    "discounts DOUBLE, gross_sales DOUBLE, net_sales DOUBLE, orders INT, returns DOUBLE, "
    "shipping DOUBLE, taxes DOUBLE, net_quantity INT, ordered_item_quantity INT, "
    "returned_item_quantity INT, fix_upc STRING, distributorid INT, createdate TIMESTAMP_NTZ, "
    "createuser STRING, jobnumber INT, formattypeid INT, countryid INT, albumid INT, "
    "new_variant_sku STRING"
)

BUNDLE_DDL = (
    "bundle_id BIGINT, bundle_upc STRING, bundle_variant STRING, bundle_size STRING, "
    "bundle_name STRING, bundle_dist_id INT, bundle_price DOUBLE"
)

BUNDLE_ITEM_DDL = (
    "bundle_item_id BIGINT, bundle_item_upc STRING, bundle_item_name STRING, bundle_id BIGINT, "
    "bundle_item_price DOUBLE"
)

BUNDLE_DISTRIBUTOR_DDL = (
    "bundle_dist_id INT, bundle_id BIGINT, bundle_dist_name STRING, bundle_dist_acct STRING"
)

ARCHIVE_DDL = (
    "recordseq BIGINT, distributorid INT, formattypeid INT, filedate DATE, product_id STRING, "
    "variant_id STRING, variant_type STRING, description STRING, amount DECIMAL(18,4), "
    "amountusd DECIMAL(18,4), quantity INT, accountname STRING, createdate TIMESTAMP_NTZ, "
    "createuser STRING"
)

REQUEST_DDL = "filedate DATE, accountname STRING, requested_at TIMESTAMP_NTZ, requested_by STRING"


# Spark SQL type names used in the declarations above.
_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(18,4)": DecimalType(18, 4),
}


def _struct(ddl: str) -> StructType:
    """Build the schema from ``name TYPE`` pairs, without needing a Spark session."""
    fields = []
    for part in ddl.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SALES_SCHEMA = _struct(SALES_DDL)
BUNDLE_SCHEMA = _struct(BUNDLE_DDL)
BUNDLE_ITEM_SCHEMA = _struct(BUNDLE_ITEM_DDL)
BUNDLE_DISTRIBUTOR_SCHEMA = _struct(BUNDLE_DISTRIBUTOR_DDL)
ARCHIVE_SCHEMA = _struct(ARCHIVE_DDL)
REQUEST_SCHEMA = _struct(REQUEST_DDL)

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]
BUNDLE_COLUMNS = [f.name for f in BUNDLE_SCHEMA.fields]

# Identity column of each table that has one.
IDENTITY_COLUMNS = {"bundle": "bundle_id", "bundle_item": "bundle_item_id"}

# Values that the archive and distributor tables give to columns an insert leaves out.
ARCHIVE_ACCOUNT_DEFAULT = "N/A"
DISTRIBUTOR_ACCOUNT_DEFAULT = "N/A"

# Constants that every breakout writes into its archive rows.
ARCHIVE_DISTRIBUTOR_ID = 207
ARCHIVE_FORMAT_TYPE_ID = 1


def text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.simpleString() == "string"]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types.

    Missing columns become typed NULLs, so a frame built from fewer columns
    still lines up with the table it is written to.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def too_long(column: str | Column, limit: int = TEXT_LIMIT) -> Column:
    """True when the text has more than ``limit`` characters (code points, spaces counted)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))


class TextTooLongError(ValueError):
    """Raised before a write when text would exceed a declared column length."""


def sales_schema(with_lineage: bool) -> StructType:
    """The sales columns, with ``parent_recordseq`` when item lines record their parent."""
    return StructType(SALES_SCHEMA.fields + [StructField("parent_recordseq", LongType())]) if with_lineage else SALES_SCHEMA


def check_text_limit(df: DataFrame, columns: list[str], what: str, limit: int = TEXT_LIMIT) -> None:
    """Fail when any of ``columns`` holds text longer than ``limit``.

    One aggregate over ``df``; call it on the rows about to be written, before
    the first write of a job, so that a failing job leaves every table as it was.
    """
    if not columns:
        return
    flags = [F.max(too_long(c, limit).cast("int")).alias(c) for c in columns]
    row = df.agg(*flags).first()
    bad = [c for c in columns if row is not None and row[c] == 1]
    if bad:
        raise TextTooLongError(f"{what}: text longer than {limit} characters in {', '.join(bad)}")
