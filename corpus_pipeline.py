"""Prepare a folder's documents for training: known languages, no repeats, no benchmark leaks, as tokens.

Run it with ``run(spark, folder)`` or stage by stage. Each stage works on all that the one before kept.
Rows that repeat a doc_id share its fate; rows without one are never judged and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.llm import bpe, language_id, line_dedup
from unbundler.llm.decontaminate import find_leaks
from unbundler.llm.ngram_join import link_similar
from unbundler.llm.tables import read_corpus, tokenizer_file
from unbundler.session import new_workspace


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that no language explains better than plain bytes.

    Where no document names its language, none can be learned, and every document with a letter stays.
    """
    model = language_id.train(docs.select("lang", "text"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}") | F.col("doc_id").isNull())
    scored = language_id.identify(docs, model)
    rejected = scored.where((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("bits_per_byte") >= 8))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which nothing is left."""
    cut = line_dedup.cut_repeated_lines(docs).where((F.size("removed_lines") == 0) | (F.trim("text") != ""))
    fresh = {"text": F.col("text"), "n_chars": F.when(F.size("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return cut.select([fresh.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    later = link_similar(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that give away a benchmark item."""
    leaking = find_leaks(docs, read_corpus(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is written before the next begins."""
    docs, root = read_corpus(spark, folder, "documents"), new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
