"""Small made-up tables for unit tests: one bundle of four items and one sale of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from unbundler.operators.catalog import Catalog
from unbundler.schemas import BUNDLE_DISTRIBUTOR_SCHEMA, BUNDLE_ITEM_SCHEMA, BUNDLE_SCHEMA, SALES_SCHEMA

# One bundle and its items. Shop, order and towns of the sale below are made up for the tests.
TITLE = "Café Nights (LP Bundle)"
UPC = "1732905074786"
ITEMS = [
    (1, "888072062993", f"{TITLE}-LP\t", 1, 7.5),
    (2, "888072082519", f"{TITLE}-Tee XL", 1, 5.423064067),
    (3, "888072082540", f"{TITLE}-Bag", 1, 3.232980501),
    (4, "888072082571", f"{TITLE}-Pin Set", 1, 3.823955432),
]
DAY = dt.date(2019, 11, 15)


def sale(**changes) -> dict:
    row = {f.name: None for f in SALES_SCHEMA.fields}
    row.update(
        recordseq=500017,
        filedate=DAY,
        accountname="Harbour Tapes",
        day=dt.datetime(2019, 11, 9),
        adjustment="No",
        cancelled="No",
        financial_status="paid",
        fulfillment_status="fulfilled",
        order_id=7300000000042,
        order_name="HT-0042",
        sale_kind="order",
        sale_line_type="product",
        billing_city="Aarhus",
        billing_region="Midtjylland",
        billing_country="DK",
        product_id=UPC,
        product_price=19.98,
        product_title=TITLE,
        product_type="Set",
        product_vendor="Label",
        variant_id="16126033526882",
        variant_title="XL",
        shipping_city="Odense",
        referrer_source="Search",
        total_sales=19.98,
        discounts=0.0,
        gross_sales=19.98,
        net_sales=19.98,
        orders=1,
        returns=0.0,
        shipping=0.0,
        taxes=0.0,
        net_quantity=1,
        ordered_item_quantity=1,
        returned_item_quantity=0,
        createdate=dt.datetime(2019, 11, 18, 6, 30),
        createuser="loader",
    )
    row.update(changes)
    return row


def sales_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in SALES_SCHEMA.fields) for r in rows], SALES_SCHEMA)


def catalog(spark: SparkSession, bundles=None, items=None, links=None) -> Catalog:
    bundles = bundles if bundles is not None else [(1, UPC, "16126033526882", "XL", TITLE, 207, 19.98)]
    items = items if items is not None else ITEMS
    links = links if links is not None else [(207, 1, "WEBSHOP", "HARBOUR TAPES")]
    return Catalog(
        bundles=spark.createDataFrame(bundles, BUNDLE_SCHEMA),
        items=spark.createDataFrame(items, BUNDLE_ITEM_SCHEMA),
        links=spark.createDataFrame(links, BUNDLE_DISTRIBUTOR_SCHEMA),
    )
