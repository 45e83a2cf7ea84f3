"""Estimates checked against brute force on small made-up catalogs and sales."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.builders import catalog, sale, sales_frame
from unbundler.operators.approx import approx_top_bundles, sample_parents_for_audit
from unbundler.operators.ids import assign_consecutive_ids


def test_consecutive_ids_match_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 7).alias("b"), "id"
    )
    numbered = assign_consecutive_ids(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), F.col("id")], 101, "n")
    rows = sorted(numbered.collect(), key=lambda r: r["n"])
    assert [r["n"] for r in rows] == list(range(101, 5101))
    keys = [(r["a"], -1 if r["b"] is None else r["b"], r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_top_bundles_thresholds(spark):
    rows = [sale(recordseq=i, product_id="HOT" if i < 60 else f"p{i % 30}") for i in range(200)]
    got = {r["product_key"]: r["lines_estimate"] for r in approx_top_bundles(sales_frame(spark, rows)).collect()}
    assert got["hot"] == 60
    assert all(v >= 0.01 * 200 for v in got.values())


def test_audit_sample_takes_five_per_batch(spark):
    rows = [sale(recordseq=i, accountname="Harbour Tapes" if i < 12 else "Other") for i in range(15)]
    df = sales_frame(spark, rows)
    first = sample_parents_for_audit(df, seed=7).collect()
    again = sample_parents_for_audit(df, seed=7).collect()
    assert sorted(r["recordseq"] for r in first) == sorted(r["recordseq"] for r in again)
    per = {}
    for r in first:
        per[r["account_key"]] = per.get(r["account_key"], 0) + 1
    assert per == {"harbour tapes": 5, "other": 3}


def test_classifier_held_out_accuracy(spark, sf0001):
    from unbundler.operators.classifier import held_out_accuracy
    from unbundler.plans.report_jobs import bundle_line_classifier

    scored = bundle_line_classifier(spark, sf0001).cache()
    assert scored.count() == spark.read.parquet(f"{sf0001}/shop_sales.parquet").count()
    assert held_out_accuracy(scored) >= 0.9
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_classifier_scores_after_the_session_observed_metrics(spark):
    from unbundler.operators.classifier import bundle_line_classifier

    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    # Made-up sales: every other product is a bundle of the catalog.
    rows = [sale(recordseq=i, product_id=f"p{i % 20}", product_title="Tape Bundle" if i % 2 else "Single Tape") for i in range(100)]
    cat = catalog(spark, bundles=[(i, f"p{i}", "v", None, "a", 207, 10.0) for i in range(1, 20, 2)], items=[])
    scored = bundle_line_classifier(sales_frame(spark, rows), cat.bundles).collect()
    assert len(scored) == 100
    assert all(r["predicted"] == r["catalog_bundle"] == r["recordseq"] % 2 for r in scored)


def test_numbered_rows_match_a_global_row_number(spark):
    from unbundler.operators.ids import numbered_rows

    df = spark.range(0, 3000, numPartitions=5).select((F.col("id") % 17).alias("a"), "id")
    with numbered_rows(df, [F.col("a"), F.col("id")], 1, "n") as numbered:
        rows = sorted(numbered.collect(), key=lambda r: r["n"])
    assert [r["n"] for r in rows] == list(range(1, 3001))
    assert [(r["a"], r["id"]) for r in rows] == sorted((r["a"], r["id"]) for r in rows)
