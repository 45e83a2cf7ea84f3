"""Writes and table changes on small built tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY, catalog, sale, sales_frame
from unbundler.operators.sales_reports import split_reloaded_lines
from unbundler.plans import breakout_jobs as B
from unbundler.schemas import ARCHIVE_SCHEMA, SALES_SCHEMA
from unbundler.sources.ingest import ingest_sales_export
from unbundler.sources.sinks import replace_filedate_partition, write_table
from unbundler.sources.tables import read_path


def folder():
    return tempfile.mkdtemp(prefix="unbundler-tables-")


def test_ingest_quarantines_unkeyed_lines_and_reloads_in_place(spark):
    work = folder()
    # Made-up export lines: a repeated id, a missing id, a missing date and a padded account.
    rows = [
        sale(recordseq=1),
        sale(recordseq=2),
        sale(recordseq=2, accountname="Other"),
        sale(recordseq=None),
        sale(recordseq=3, filedate=None),
        sale(recordseq=4, accountname=" Harbour Tapes  "),
    ]
    write_table(sales_frame(spark, rows), f"{work}/export")
    accepted, quarantined = ingest_sales_export(spark, f"{work}/export", f"{work}/sales", f"{work}/quarantine")
    assert sorted(r["recordseq"] for r in accepted.collect()) == [1, 4]
    assert accepted.filter(F.col("recordseq") == 4).first()["accountname"] == " Harbour Tapes  "
    reasons = sorted((r["recordseq"] or 0, r["reason"]) for r in quarantined.collect())
    assert reasons == [(0, "null_recordseq"), (2, "duplicate_recordseq"), (2, "duplicate_recordseq"), (3, "null_filedate")]
    again, _ = ingest_sales_export(spark, f"{work}/export", f"{work}/sales", f"{work}/quarantine")
    assert again.count() == 2


def test_exports_sharing_a_date_keep_each_others_lines(spark):
    """Two shops' exports and a late file for one date, each loaded twice, then a corrected one."""
    work, other_day = folder(), dt.date(2019, 11, 8)
    exports = {
        "first": [sale(recordseq=1), sale(recordseq=2, filedate=other_day)],
        "second": [sale(recordseq=3, accountname="Other"), sale(recordseq=1, accountname="Other")],
        "late": [sale(recordseq=4)],
    }

    def load(name):
        table, rejected = ingest_sales_export(spark, f"{work}/{name}", f"{work}/sales", f"{work}/quarantine")
        return sorted((r["recordseq"], r["accountname"]) for r in table.collect()), [r["reason"] for r in rejected.collect()]

    for name, rows in exports.items():
        write_table(sales_frame(spark, rows), f"{work}/{name}")
    everything = [(1, "Harbour Tapes"), (2, "Harbour Tapes"), (3, "Other"), (4, "Harbour Tapes")]
    load("first")
    assert load("second")[1] == ["recordseq_in_use"]
    load("late")
    for name in exports:
        assert load(name)[0] == everything
    # The first export comes again without its line of the other day, which was the only one.
    write_table(sales_frame(spark, exports["first"][:1]), f"{work}/first")
    assert load("first")[0] == [everything[0]] + everything[2:]


def test_reloaded_lines_are_told_from_equal_lines_of_one_load(spark):
    # Made-up lines: 1 and 2 came together, 3 repeats them later, 4 differs in which column is NULL.
    later = dt.datetime(2019, 12, 1)
    rows = [sale(recordseq=1), sale(recordseq=2), sale(recordseq=3, createdate=later),
            sale(recordseq=4, createdate=later, billing_city=None, billing_company="Aarhus")]
    kept, removed = split_reloaded_lines(sales_frame(spark, rows))
    assert sorted(r["recordseq"] for r in kept.collect()) == [1, 2, 4]
    assert [r["recordseq"] for r in removed.collect()] == [3]


def test_partition_replacement_checks_its_content(spark):
    work = folder()
    path = f"{work}/sales"
    write_table(sales_frame(spark, [sale(recordseq=1), sale(recordseq=2, filedate=dt.date(2019, 11, 8))]), path, ["filedate"])
    other_day = sales_frame(spark, [sale(recordseq=3, filedate=dt.date(2019, 11, 8))])
    with pytest.raises(ValueError):
        replace_filedate_partition(other_day, path, DAY)
    replace_filedate_partition(sales_frame(spark, [sale()]).limit(0), path, DAY)
    assert [r["recordseq"] for r in read_path(spark, path, SALES_SCHEMA).collect()] == [2]
    replace_filedate_partition(sales_frame(spark, [sale(recordseq=9)]), path, DAY)
    assert sorted(r["recordseq"] for r in read_path(spark, path, SALES_SCHEMA).collect()) == [2, 9]


def test_archive_after_breakout_is_old_rows_plus_summaries(spark, sf001):
    after = B.breakout_archive(spark, sf001).drop("createdate", "createuser")
    old = read_path(spark, f"{sf001}/bundle_archive.parquet", ARCHIVE_SCHEMA).drop("createdate", "createuser")
    new = B.archive_bundle_sales(spark, sf001).drop("createdate", "createuser")
    expected = old.unionByName(new)
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0


def test_restatement_spreads_the_archived_amount(spark):
    from tests.builders import catalog
    from unbundler.operators.breakout import archive_rows, expand_parents
    from unbundler.operators.restate import restate_earlier_item_lines

    # Two sales of one product, alike but for order and amount, and one that was never archived.
    sold = sales_frame(spark, [sale(recordseq=1, net_sales=15.0), sale(recordseq=2, order_id=99, net_sales=10.0)])
    other = sales_frame(spark, [sale(recordseq=3, variant_title="S")])
    children = expand_parents(sold.unionByName(other), catalog(spark)).withColumnRenamed("parent_recordseq", "recordseq")
    children = children.withColumn("recordseq", F.col("recordseq") * 100 + F.monotonically_increasing_id() % 10)
    archive = archive_rows(sold, dt.datetime(2020, 1, 1), "x")
    out = restate_earlier_item_lines(children.select(SALES_SCHEMA.fieldNames()), archive, catalog(spark)).collect()
    for archived, amount in ((1, 15.0), (2, 10.0)):
        lines = [r for r in out if r["archived_recordseq"] == archived]
        assert len(lines) == 4 and {r["recordseq"] // 100 for r in lines} == {archived} and all(r["complete"] for r in lines)
        assert sum(r["restated_net_sales"] for r in lines) == pytest.approx(amount)
        assert sum(r["share"] for r in lines) == pytest.approx(1.0)
    left = [r for r in out if r["archived_recordseq"] is None]
    assert len(left) == 4 and all(r["restated_net_sales"] == r["catalog_net_sales"] for r in left)
