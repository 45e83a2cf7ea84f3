"""Set up a workspace from delivered files: tables, lasting views, catalog, sales and a first breakout."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from unbundler.plans.batch import BatchBreakout
from unbundler.plans.catalog_maintenance import create_tables
from unbundler.plans.defaults import DEFAULT_ACCOUNT, DEFAULT_FILEDATE
from unbundler.session import new_workspace
from unbundler.sources.ingest import ingest_sales_export
from unbundler.sources.sales_store import SalesStore
from unbundler.sources.sinks import path_exists, rename, replace_table
from unbundler.sources.tables import TABLE_SCHEMAS, read_catalog, read_path, read_table, table_path

CATALOG_TABLES = ["bundle", "bundle_item", "bundle_distributor"]

# The catalog views for SQL users, by name; {bundle} and so on stand for the tables.
VIEWS = {
    "bundle_item_totals": """
        SELECT bundle_id, bundle_upc, SUM(bundle_item_price) AS item_total
        FROM {bundle} JOIN {bundle_item} USING (bundle_id)
        GROUP BY bundle_id, bundle_upc""",
    "bundle_lines": """
        WITH priced AS (
          SELECT bundle_id, SUM(bundle_item_price) AS item_total FROM {bundle_item} GROUP BY bundle_id
        )
        SELECT bundle_upc, bundle_item_upc, bundle_item_name, bundle_price, bundle_item_price,
               bundle_item_price / item_total AS bundle_weight,
               bundle_item_price / item_total * bundle_price AS bundle_line_price
        FROM {bundle} JOIN {bundle_item} USING (bundle_id) JOIN priced USING (bundle_id)
        JOIN {bundle_distributor} USING (bundle_id)""",
}


def load_delivered_catalog(spark: SparkSession, source: str, root: str) -> None:
    """Put the catalog rows delivered in ``source``, with their ids, in place of those under ``root``."""
    for name in CATALOG_TABLES:
        replace_table(spark, read_table(spark, source, name), table_path(root, name), uuid.uuid4().hex[:12])


def publish_views(spark: SparkSession, root: str) -> list[str]:
    """Create the catalog views over the tables under ``root`` in the session's catalog.

    They outlast the session where Spark has a lasting metastore (``spark.sql.catalogImplementation=hive``).
    """
    tables = {name: f"parquet.`{table_path(root, name)}`" for name in CATALOG_TABLES}
    names = []
    for name, query in VIEWS.items():
        names.append(f"{spark.catalog.currentDatabase()}.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[-1]} AS {query.format(**tables)}")
    return names


def set_up(
    spark: SparkSession, source: str, root: str, filedate: dt.date = DEFAULT_FILEDATE, account: str = DEFAULT_ACCOUNT
) -> DataFrame:
    """Create or replace everything under ``root`` from the files in ``source`` and break out one batch.

    Returns each table and view with its row count.
    """
    create_tables(spark, root, replace=True)
    load_delivered_catalog(spark, source, root)
    views = publish_views(spark, root)
    sales = table_path(root, "shop_sales")
    # An earlier set-up's sales, load record and id ranges are moved aside, so that its breakout does not carry over.
    for old in (sales, f"{sales}.loads", f"{sales}.ids"):
        if path_exists(spark, old):
            rename(spark, old, f"{old}.previous-{uuid.uuid4().hex[:12]}")
    ingest_sales_export(spark, table_path(source, "shop_sales"), sales, f"{root}/sales_quarantine")
    store = SalesStore(sales=sales, archive=table_path(root, "bundle_archive"))
    BatchBreakout(spark, store, read_catalog(spark, root), filedate, account, f"{root}/stage").run()
    counts = [(name, "table", read_path(spark, table_path(root, name), schema).count())
              for name, schema in TABLE_SCHEMAS.items() if name != "breakout_requests"]
    counts += [(name.split(".")[-1], "view", spark.table(name).count()) for name in views]
    return spark.createDataFrame(counts, "object_name STRING, kind STRING, row_count BIGINT")


def set_up_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a new workspace from the delivered tables; return its tables and views with their row counts."""
    return set_up(spark, tables_dir, new_workspace(spark, "set-up"))
