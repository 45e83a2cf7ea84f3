"""Chances of good lines against enumeration, and accuracy on documents that training never saw."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from unbundler.llm import line_quality, queries
from unbundler.llm.tables import let_workers_import


def test_chances_equal_enumeration():
    draw = np.random.default_rng(0)
    first, x, weights = np.array([0, 1, 5, 12]), draw.normal(size=(12, 4)), draw.normal(size=6) * 2
    got = line_quality._chances(x, first, weights)
    for text, (a, b) in enumerate(zip(first, first[1:])):
        total, bad, both = 0.0, np.zeros(b - a), np.zeros((2, b - a))
        for labels in itertools.product((0, 1), repeat=b - a):
            pairs = np.array([[0, *(u == v == k for u, v in zip(labels, labels[1:]))] for k in (0, 1)])
            chance = np.exp(np.array(labels) @ x[a:b] @ weights[:-2] + (weights[-2:] @ pairs).sum())
            total, bad, both = total + chance, bad + chance * np.array(labels), both + chance * pairs
        assert np.allclose(got.bad[a:b], bad / total)
        assert np.allclose([got.both_good[a:b], got.both_bad[a:b]], both / total)
        assert np.isclose(got.log_sum[text], np.log(total))


def test_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    got = queries.quality_scores(spark, sf01)
    assert got.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()
    got = got.where("held_out").join(labels, "doc_id").toPandas()
    assert set(got.quality) == {0, 1}
    assert all((got.predicted == got.quality)[got.quality == k].mean() > 0.95 for k in (0, 1))


@pytest.fixture(scope="module")
def made_up(spark):
    """Short good and bad texts made up for the test."""
    let_workers_import(spark)
    good = [(1, f"the river runs past house {chr(97 + i)}.\nit is wide and calm there, they say") for i in range(20)]
    bad = [(0, f"CLICK!!! HERE!!! NOW {i}!!!\nbuy buy buy buy buy buy\n$$$ ### $$$") for i in range(20)]
    return spark.createDataFrame([*good, *bad], "quality int, text string")


def test_odd_texts(spark, made_up):
    model = line_quality.train(made_up, 0.5)
    texts = [None, "", "\n\n\n", "they say it runs there", "BUY!!! BUY!!! BUY!!! $$$", "calm and wide is the river\n" * 100_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "$$$ ### $$$", "x"), (None, "it is wide", "x")], "doc_id long, text string, score string")
    got = line_quality.score(rows, model).collect()
    assert len(got) == len(texts) + 2 and all(0 <= r.score <= 1 for r in got)
    scores = {r.doc_id: r.score for r in got if r.doc_id in (4, 5)} | {"three": sorted(r.score for r in got if r.doc_id == 3)}
    assert scores[4] < 0.5 and scores["three"][0] < 0.5 < scores["three"][1]
    assert line_quality.score(rows.limit(0), model).count() == 0


def test_labels_of_one_class_or_none(spark, made_up):
    for labelled in (made_up.where("quality = 1"), made_up.limit(0)):
        model = line_quality.train(labelled, 0.9)
        got = line_quality.score(made_up.select(F.lit(1).alias("doc_id"), "text"), model)
        assert {round(r.score, 6) for r in got.collect()} == {0.9}


def test_draw_keeps_only_labelled_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (2, None), (None, 1)], "doc_id long, quality int")
    assert sorted(map(tuple, line_quality.draw_labelled(documents, labels).collect())) == [(0, None), (1, "a")]
