"""Breakouts served as requests and lines arrive, on a few lines made up for the test."""

import datetime as dt
import tempfile
from itertools import permutations

import pytest

from tests.builders import DAY, catalog, sale, sales_frame
from tests.test_breakout_cases import AT
from tests.test_stopped_jobs import rows_of, stopping_after
from unbundler.schemas import ARCHIVE_SCHEMA, REQUEST_SCHEMA
from unbundler.streaming.requested import RequestedBreakouts

FIRST = [sale(recordseq=1), sale(recordseq=2, product_title="A single"), sale(recordseq=3, accountname="Other"), sale(recordseq=4, accountname=None)]
LATE = [
    sale(recordseq=5, accountname="HARBOUR tapes "),
    sale(recordseq=6, product_title="Bundle " + "x" * 250),  # its text is too long for the archive
    sale(recordseq=7, variant_id="888", fix_upc="888"),  # item line of an earlier breakout
    sale(recordseq=8, filedate=None),
]
REQUESTS = [(DAY, "harbour tapes", AT, "ann"), (DAY, "Harbour Tapes", AT, "ann"), (None, "Other", AT, "ann"), (DAY, None, AT, "ann"), (dt.date(2019, 11, 22), "Other", AT, "ann")]


@pytest.fixture
def landing(spark):
    root = tempfile.mkdtemp(prefix="unbundler-requested-")
    archived = spark.createDataFrame([(5, 207, 1, DAY, None, None, None, None, None, None, 1, "Harbour Tapes", AT, "earlier")], ARCHIVE_SCHEMA)
    job = RequestedBreakouts(spark, f"{root}/table", catalog(spark), archived)

    def land(what):
        rows = spark.createDataFrame(REQUESTS, REQUEST_SCHEMA) if what == "requests" else sales_frame(spark, {"first": FIRST, "late": LATE}[what])
        rows.coalesce(1).write.mode("append").parquet(f"{root}/{'requests' if what == 'requests' else 'lines'}")

    for folder, empty in (("lines", sales_frame(spark, [])), ("requests", spark.createDataFrame([], REQUEST_SCHEMA))):
        empty.write.parquet(f"{root}/{folder}")
    return job, land, lambda: job.run(f"{root}/lines", f"{root}/requests", f"{root}/checkpoint")


def check(job):
    sales = job.sales().collect()
    assert sorted(r.recordseq for r in sales if r.recordseq >= 0) == [2, 3, 4, 6, 7, 8]
    items = [r for r in sales if r.recordseq < 0]
    assert sorted(r.recordseq for r in items) == list(range(-8, 0))
    assert sorted(r.accountname for r in items) == ["HARBOUR tapes "] * 4 + ["Harbour Tapes"] * 4
    assert sum(r.net_sales for r in items) == pytest.approx(2 * 19.98)
    # Line 5 was archived before.
    assert sorted(r.recordseq for r in job.archive_rows().collect()) == [1, 5]
    assert [r.recordseq for r in job.left_in_place().collect()] == [6]


@pytest.mark.parametrize("order", list(permutations(["first", "late", "requests"]))[1::2])
def test_order_of_arrival_does_not_matter(landing, order):
    job, land, run = landing
    for what in order:
        land(what)
        run()
    check(job)
    before = rows_of(job.sales())
    run()
    assert rows_of(job.sales()) == before


def test_a_stopped_stream_resumes(landing, monkeypatch):
    job, land, run = landing
    land("first")
    run()
    before = rows_of(job.sales())
    land("late")
    land("requests")
    for steps in (1, 3, 4):
        with monkeypatch.context() as stopped:
            stopping_after(stopped, steps)
            with pytest.raises(Exception, match="Stopped"):
                run()
        assert rows_of(job.sales()) == before
    run()
    check(job)


def test_a_load_number_below_zero_is_refused(landing, spark):
    job, _, _ = landing
    from pyspark.sql import functions as F

    with pytest.raises(Exception, match="load number below 0"):
        job.process(sales_frame(spark, [sale(recordseq=-4)]).withColumn("requested", F.lit(False)), 0)
