"""Jobs that change tables, stopped after each of their writes and repeated, end as if never stopped."""

import datetime as dt
from itertools import count

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.builders import DAY, catalog
from tests.test_breakout_cases import AT
from unbundler.sources import sinks
from unbundler.sources.id_ranges import keep_above, reserve_ids


class Stopped(Exception):
    pass


def stopping_after(monkeypatch, steps):
    """Let ``steps`` writes and renames happen, then fail like a killed job. Returns a count of those that happened."""
    done = [0]

    def counted(step):
        def run(*args, **kwargs):
            if done[0] == steps:
                raise Stopped
            step(*args, **kwargs)
            done[0] += 1

        return run

    monkeypatch.setattr(DataFrameWriter, "parquet", counted(DataFrameWriter.parquet))
    monkeypatch.setattr(sinks, "rename", counted(sinks.rename))
    return done


def ends_alike(monkeypatch, prepare, job):
    """Whether ``job(state)`` leaves the same rows however often it is stopped; it returns what it left as comparable rows."""
    want = job(prepare())
    for steps in count():
        state = prepare()
        with monkeypatch.context() as stopped:
            stopping_after(stopped, steps)
            try:
                job(state)
                assert steps > 1
                return
            except Stopped:
                pass
        assert job(state) == want, f"stopped after {steps} writes"


def rows_of(df, *left_out):
    return sorted(str(row.asDict() | dict.fromkeys(left_out)) for row in df.collect())


def archived(i, user, at=AT):
    return (i, 207, 1, DAY, "p", "v", "XL", "t", None, None, 1, "Harbour Tapes", at, user)


def test_id_ranges(spark, tmp_path):
    table = f"{tmp_path}/sales"

    def unread():
        raise AssertionError("the table was read although a mark is kept")

    keep_above(spark, table, 50, "early")
    assert reserve_ids(spark, table, 3, "one", lambda: 10) == 11
    assert reserve_ids(spark, table, 3, "one", unread) == 11
    assert reserve_ids(spark, table, 2, "two-b", unread) == 14
    keep_above(spark, table, 12, "low")
    assert reserve_ids(spark, table, 0, "none", unread) == reserve_ids(spark, table, 1, "three", unread) == 16
    keep_above(spark, table, 90, "high")
    assert reserve_ids(spark, table, 1, "four", unread) == 91
