"""Tell real bundle sales lines from look-alikes by their titles.

The catalog says which products are bundles: a sales line whose product id
matches a catalog ``bundle_upc`` is a real bundle line (label 1); every other
line, and every item line that an earlier breakout wrote, is not (label 0). A logistic regression learns from the words of the
title (hashed term counts) plus three flags: the title contains 'bundle' as a
whole word, the line has a variant title, and it looks like an item line of an
earlier breakout. Every line is then scored, so lines of bundle products missing
from the catalog stand out with high scores and no catalog match, and
'Unbundled'-style look-alikes with low ones.

Training leaves out a seeded share of the products, so that held-out lines have
titles the model has not seen; they are scored like every other line. Lines with
equal titles and flags are trained on once, weighted by their number.
Everything runs in Spark ML's distributed estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.functions.text import account_key, has_variant, is_earlier_item_line, text_key
from unbundler.operators.sales_reports import WHOLE_WORD_BUNDLE
from unbundler.session import new_workspace

# Share of products (by hash of the product id) held out from training.
HOLD_OUT = 0.2
# Size of the hashed word space.
WORD_FEATURES = 1 << 16
# Optimiser iterations of the logistic regression.
MAX_ITERATIONS = 20


def _features(sales: DataFrame, bundles: DataFrame, seed: int) -> DataFrame:
    keys = bundles.select(text_key("bundle_upc").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    lines = sales.select(
        "recordseq",
        "filedate",
        account_key().alias("account_key"),
        text_key("product_id").alias("product_key"),
        F.coalesce(F.lower("product_title"), F.lit("")).alias("title"),
        F.coalesce(F.lower("product_title").rlike(WHOLE_WORD_BUNDLE), F.lit(False)).cast("double").alias("whole_word"),
        has_variant().cast("double").alias("has_variant"),
        F.coalesce(is_earlier_item_line(), F.lit(False)).cast("double").alias("item_line"),
        (F.pmod(F.xxhash64(F.lit(seed), text_key("product_id")), F.lit(1000)) < F.lit(int(HOLD_OUT * 1000))).alias("held_out"),
    )
    labelled = lines.join(keys, lines["product_key"] == keys["_key"], "left")
    real = F.col("_key").isNotNull() & (F.col("item_line") == 0)
    return labelled.withColumn("label", real.cast("double")).drop("_key")


def bundle_line_classifier(sales: DataFrame, bundles: DataFrame, seed: int = 42) -> DataFrame:
    """Every sales line with its catalog label, bundle score (probability) and held-out flag."""
    data = _features(sales, bundles, seed)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES),
            VectorAssembler(inputCols=["word_counts", "whole_word", "has_variant", "item_line"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="lines", maxIter=MAX_ITERATIONS, regParam=0.01),
        ]
    )
    alike = ["title", "whole_word", "has_variant", "item_line", "label"]
    model = pipeline.fit(data.filter(~F.col("held_out")).groupBy(alike).agg(F.count(F.lit(1)).cast("double").alias("lines")))
    # A fitted model carries its training summary, and with it the session, which no longer goes to tasks once the session
    # has observed metrics. A saved model has no summary.
    saved = new_workspace(sales.sparkSession, "bundle-line-model")
    model.save(saved)
    scored = PipelineModel.load(saved).transform(data)
    return scored.select(
        "recordseq",
        "filedate",
        "account_key",
        "product_key",
        F.col("label").cast("int").alias("catalog_bundle"),
        vector_to_array("probability")[1].alias("score"),
        F.col("prediction").cast("int").alias("predicted"),
        "held_out",
    )


def held_out_accuracy(scored: DataFrame) -> float:
    """Share of held-out lines whose prediction equals their catalog label."""
    row = scored.filter(F.col("held_out")).agg(
        F.avg((F.col("predicted") == F.col("catalog_bundle")).cast("double")).alias("acc")
    ).first()
    return float(row["acc"] or 0.0)
