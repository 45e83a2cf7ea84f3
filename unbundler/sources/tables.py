"""Read the sales, catalog, archive and request tables with their declared schemas.

Every table lives at ``<root>/<name>.parquet``, a Parquet file or folder. The
schema is always given, never inferred, so a wrongly typed file fails fast and
the same code reads the delivered export files and the tables this package
writes (where the sales table is partitioned by ``filedate``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unbundler.operators.catalog import Catalog
from unbundler.schemas import (
    ARCHIVE_SCHEMA,
    BUNDLE_DISTRIBUTOR_SCHEMA,
    BUNDLE_ITEM_SCHEMA,
    BUNDLE_SCHEMA,
    REQUEST_SCHEMA,
    SALES_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop_sales": SALES_SCHEMA,
    "bundle": BUNDLE_SCHEMA,
    "bundle_item": BUNDLE_ITEM_SCHEMA,
    "bundle_distributor": BUNDLE_DISTRIBUTOR_SCHEMA,
    "bundle_archive": ARCHIVE_SCHEMA,
    "breakout_requests": REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, columns in the schema's order."""
    return spark.read.schema(schema).parquet(path).select([f.name for f in schema.fields])


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern under which a stream finds the files of a table.

    A stream reads folders only: a table that is a single file is picked by its name from the folder around it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(root, name), "*"
    return root, f"{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_path(spark, table_path(root, name), TABLE_SCHEMAS[name])


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sales")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bundle_archive")


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(
        bundles=read_table(spark, root, "bundle"),
        items=read_table(spark, root, "bundle_item"),
        links=read_table(spark, root, "bundle_distributor"),
    )
