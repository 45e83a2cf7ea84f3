"""Entry points of the corpus operators: each takes (spark, folder) and reads the tables of that folder."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unbundler.llm import bit_planes, bpe, exact_dedup, fill_middle, language_id, line_dedup, line_quality, ngram_join, sharding, toxicity, warc_zip
from unbundler.llm import decontaminate as leaks
from unbundler.llm.tables import read_corpus, tokenizer_file
from unbundler.session import new_workspace

SHARDS = 8


def _fold(folds: int) -> Column:
    """Which of ``folds`` equal parts a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw a third of them."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language_id.train(documents.where(~held_out).select("lang", "text"))
    scored = language_id.identify(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return ngram_join.link_similar(read_corpus(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return line_dedup.drop_repeated_lines(read_corpus(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first equal one. The older half by id is the snapshot, the rest a new batch."""
    documents = read_corpus(spark, folder, "documents")
    least, most = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if least is None else (least + most) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_dedup.mark_copies(documents.where(older), documents.where(~older))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it gives away."""
    return leaks.find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("ids"), batch.column("text")
        raw = [hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids]
        decoded = [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ids.value_lengths().cast(pa.int64()), pa.array(raw, pa.string()), pa.array(decoded, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode(read_corpus(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from the archives that it was written to."""
    archives = new_workspace(spark, "archives")
    warc_zip.write_warcs(read_corpus(spark, folder, "pages"), archives, dt.datetime.now(dt.timezone.utc))
    return warc_zip.read_warcs(spark, archives).drop("payload", "url")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its place there, and its shard if there were one more."""
    return sharding.deal(read_corpus(spark, folder, "documents"), SHARDS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from a lexicon that never saw the labels of a fifth of them."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read_corpus(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(toxicity.draw_labelled(documents, labels))
    return toxicity.score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding with its cluster and exact squared distance to the centroid."""
    return bit_planes.cluster_vectors(read_corpus(spark, folder, "embeddings"))


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with digests of the new and the restored text."""
    rearranged = fill_middle.rearrange(read_corpus(spark, folder, "documents"))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from line labels learned without the labels of a fifth of them."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = read_corpus(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    good_share = labels.where("quality IN (0, 1)").agg(F.avg("quality")).first()[0] or 0.0
    model = line_quality.train(line_quality.draw_labelled(documents, labels), good_share)
    scored = line_quality.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "good_lines")
