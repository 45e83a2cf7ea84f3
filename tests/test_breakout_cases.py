"""The breakout on one hand-built bundle sale and its variations."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, ITEMS, UPC, catalog, sale, sales_frame
from unbundler.operators.breakout import archive_rows, expand_parents, remove_parents, select_parents
from unbundler.operators.catalog import bundle_item_totals, bundle_lines
from unbundler.operators.pricing import allocate_amounts

AT = dt.datetime(2020, 7, 10)


def test_golden_case_totals_and_weights(spark):
    cat = catalog(spark)
    totals = bundle_item_totals(cat.bundles, cat.items).collect()
    assert len(totals) == 1 and totals[0]["item_total"] == pytest.approx(19.98, abs=1e-9)
    weights = {r["bundle_item_upc"]: r["bundle_weight"] for r in bundle_lines(cat).collect()}
    assert weights["888072062993"] == pytest.approx(0.375375375, abs=1e-9)
    assert weights["888072082571"] == pytest.approx(0.191389161, abs=1e-9)


def test_catalog_price_not_weighted_price(spark):
    cat = catalog(spark, bundles=[(1, UPC, "v", "XL", "t", 207, 15.0)])
    lines = {r["bundle_item_upc"]: r["bundle_line_price"] for r in bundle_lines(cat).collect()}
    assert lines["888072062993"] == pytest.approx(5.630631, abs=1e-6)
    children = expand_parents(sales_frame(spark, [sale()]), cat).agg(F.sum("net_sales")).first()[0]
    assert children == pytest.approx(19.98, abs=1e-9)
    weighted = expand_parents(sales_frame(spark, [sale()]), cat, pricing="weighted").agg(F.sum("net_sales")).first()[0]
    assert weighted == pytest.approx(15.0, abs=1e-9)


def test_return_books_positive_item_prices(spark):
    kids = expand_parents(sales_frame(spark, [sale(net_quantity=-1, net_sales=-19.98)]), catalog(spark)).collect()
    assert all(k["net_quantity"] == -1 for k in kids)
    assert sum(k["net_sales"] for k in kids) == pytest.approx(19.98)


def test_two_links_double_the_children(spark):
    cat = catalog(spark, links=[(207, 1, "WEBSHOP", "HARBOUR TAPES"), (208, 1, "SECOND", "N/A")])
    assert expand_parents(sales_frame(spark, [sale()]), cat).count() == 8
    assert expand_parents(sales_frame(spark, [sale()]), cat, dedupe_links=True).count() == 4
    weights = bundle_lines(cat).agg(F.sum("bundle_weight")).first()[0]
    assert weights == pytest.approx(2.0)


def test_account_rule(spark):
    df = sales_frame(spark, [sale(recordseq=1, accountname="HARBOUR TAPES  "), sale(recordseq=2, accountname="Acmé")])
    assert [r["recordseq"] for r in select_parents(df, DAY, "harbour tapes ").collect()] == [1]
    assert select_parents(df, DAY, None).count() == 0
    assert select_parents(df, None, "harbour tapes").count() == 0


def test_title_and_variant_rules(spark):
    rows = [
        sale(recordseq=1, variant_title=None),
        sale(recordseq=2, variant_title=""),
        sale(recordseq=3, product_title="Unbundled"),
        sale(recordseq=4, product_title=None),
        sale(recordseq=5, filedate=dt.date(2019, 11, 22)),
    ]
    df = sales_frame(spark, rows)
    assert sorted(r["recordseq"] for r in select_parents(df, DAY, "harbour tapes").collect()) == [2, 3]
    kept = remove_parents(df, select_parents(df, DAY, "harbour tapes"), DAY, "harbour tapes")
    assert sorted(r["recordseq"] for r in kept.collect()) == [1, 4, 5]


def test_allocated_pricing_conserves_cents(spark):
    kids = allocate_amounts(sales_frame(spark, [sale(taxes=1.25, shipping=4.0, discounts=-2.0)]), catalog(spark)).collect()
    prices = sorted(k["net_sales"] for k in kids)
    assert prices == [3.23, 3.83, 5.42, 7.5]
    assert sum(k["taxes"] for k in kids) == pytest.approx(1.25)
    assert sum(k["shipping"] for k in kids) == pytest.approx(4.0)
    assert sum(k["discounts"] for k in kids) == pytest.approx(-2.0)


def test_archive_rows_keep_spelling_and_constants(spark):
    row = archive_rows(sales_frame(spark, [sale(distributorid=9, formattypeid=2)]), AT, "me").first()
    assert (row["distributorid"], row["formattypeid"], row["accountname"]) == (207, 1, "Harbour Tapes")


def test_zero_item_total_fails_weights_but_not_catalog_expansion(spark):
    zero = [(i, u, n, b, 0.0) for i, u, n, b, _ in ITEMS]
    cat = catalog(spark, items=zero)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        bundle_lines(cat).collect()
    assert all(r["bundle_weight"] is None for r in bundle_lines(cat, zero_safe=True).collect())
    kids = expand_parents(sales_frame(spark, [sale()]), cat).collect()
    assert len(kids) == 4 and all(k["net_sales"] == 0.0 for k in kids)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        expand_parents(sales_frame(spark, [sale()]), cat, pricing="weighted").collect()


def test_unsold_bundle_totalling_zero_fails_no_weighted_price(spark):
    bundles = [(1, UPC, "v", "XL", "sold", 207, 20.0), (2, "unsold", "v", "XL", "free", 207, 5.0)]
    items = [(1, "A", "a", 1, 3.0), (2, "B", "b", 1, 1.0), (3, "C", "c", 2, 0.0)]
    cat = catalog(spark, bundles, items, [(207, 1, "WEBSHOP", "N/A"), (207, 2, "WEBSHOP", "N/A")])
    rows = expand_parents(sales_frame(spark, [sale()]), cat, pricing="weighted").collect()
    assert sorted(r["net_sales"] for r in rows) == [5.0, 15.0]
