"""Tell the language of a text by prediction by partial matching over its bytes.

For each language a tree of byte contexts, up to ``ORDER`` bytes deep, counts which byte follows. The
next byte is coded in the deepest known context; a byte that never followed there costs an escape
and is coded one byte shallower, down to a uniform guess. A text's code length under a language is
the sum over its bytes, and the language with the shortest code wins. After training the counts
are frozen, so the code length of every (context, byte) pair is worked out once and scoring a text
is three table look-ups a byte and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.llm.words import chunks, text_buffer

# Bytes of context at most.
ORDER = 3
# Texts of each language that training reads, about, and contexts that a language's tree keeps.
TEXTS_PER_LANGUAGE = 2_000
CONTEXTS_PER_LANGUAGE = 4_000
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Controls, digits and ASCII signs say little about a language; all count as a space.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of the texts: the ``ORDER`` bytes before it (spaces before the start), itself, and its text."""
    raw, bounds = text_buffer(column)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(column)), sizes)
    data = _LOWER[raw[bounds[0] : bounds[-1]]]
    place = np.arange(len(data)) - np.repeat(bounds[:-1] - bounds[0], sizes)
    context = np.zeros(len(data), np.uint32)
    for back in range(ORDER, 0, -1):
        before = np.full(len(data), 32, np.uint32)
        before[back:] = data[:-back] if len(data) > back else data[:0]
        before[place < back] = 32
        context = (context << np.uint32(8)) | before
    return context, data, owner


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): how often each context and byte occur in the texts of each language."""
    for batch in batches:
        langs, codes = np.unique(np.array(batch.column(0).to_pylist(), object).astype(str), return_inverse=True)
        for start, end in chunks(batch.column(1)):
            context, data, owner = _grams(batch.column(1).slice(start, end - start))
            keys = (codes[start:end][owner].astype(np.uint64) << np.uint64(32)) | (context.astype(np.uint64) << np.uint64(8)) | data
            grams, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[(grams >> np.uint64(32)).astype(int)]), pa.array((grams & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                 pa.array(counts.astype(np.int64))],
                names=["lang", "gram", "n"],
            )


@dataclass(frozen=True)
class LanguageModel:
    """Frozen counts: for each language, the (gram, count) pairs of the contexts that were kept."""

    languages: tuple[str, ...]
    language: bytes
    gram: bytes
    n: bytes


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, contexts: int = CONTEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled`` (lang, text); rows without either are ignored.

    Reads a sample of about ``texts_per_language`` texts of each language, drawn by a hash of the text,
    and keeps the ``contexts`` most frequent contexts of each, so a language's tree does not depend on how many
    other languages there are. Without labelled rows the model knows no language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    )
    shares = rows.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = rows.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text")
    counts = (
        sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    known = counts.groupBy("lang", F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("seen"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("seen"), "context"))
    known = known.withColumn("place", place).where(F.col("place") <= contexts).select("lang", "context")
    kept = counts.withColumn("context", F.shiftright("gram", 8)).join(known, ["lang", "context"], "left_semi").drop("context").toPandas()
    languages = tuple(sorted(kept["lang"].unique()))
    codes = np.searchsorted(np.array(languages, object), kept["lang"].to_numpy(object)) if languages else np.zeros(0)
    return LanguageModel(
        languages, codes.astype(np.int32).tobytes(), kept["gram"].to_numpy(np.int64).tobytes(), kept["n"].to_numpy(np.int64).tobytes()
    )


def _levels(contexts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The nodes of a tree by depth, and the number of each depth's first: every context and every shorter one that it ends in."""
    levels = [np.unique(contexts & ((1 << (8 * depth)) - 1)) for depth in range(ORDER + 1)]
    return levels, np.concatenate([[0], np.cumsum([len(level) for level in levels])])


def _shorter(nodes: np.ndarray, depth: int, levels: list[np.ndarray]) -> np.ndarray:
    """Where the level above holds each node's context without its first byte."""
    return np.searchsorted(levels[depth - 1], nodes & ((1 << (8 * depth - 8)) - 1))


def _costs(levels: list[np.ndarray], contexts: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The code length in bits of each byte after each node of one language's tree."""
    costs, chance = [], np.full((1, 256), 1 / 256)
    for depth, nodes in enumerate(levels):
        counts = np.zeros((len(nodes), 256))
        np.add.at(counts, (np.searchsorted(nodes, contexts & ((1 << (8 * depth)) - 1)), byte), n)
        if depth:
            chance = chance[_shorter(nodes, depth, levels)]
        # A byte that never followed here costs an escape, then its price one byte shallower.
        total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        chance = np.where(counts > 0, counts, kinds * chance) / (total + kinds)
        costs.append(-np.log2(chance).astype(np.float32))
    return np.concatenate(costs).ravel()


@lru_cache(maxsize=1)
def _tables(model: LanguageModel) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The deepest node that any language has for each context; for each language, where its own costs for that node start, and the costs."""
    language = np.frombuffer(model.language, np.int32)
    gram, n = np.frombuffer(model.gram, np.int64), np.frombuffer(model.n, np.int64)
    levels, first = _levels(gram >> 8)
    trees = []
    for code in range(len(model.languages)):
        contexts = gram[language == code] >> 8
        own, own_first = _levels(contexts)
        start = np.zeros(first[-1], np.int32)
        for depth, nodes in enumerate(levels):
            at = np.minimum(np.searchsorted(own[depth], nodes), len(own[depth]) - 1)
            deepest = start[first[depth - 1] + _shorter(nodes, depth, levels)] if depth else 0
            start[first[depth] : first[depth + 1]] = np.where(own[depth][at] == nodes, (own_first[depth] + at) * 256, deepest)
        trees.append((start, _costs(own, contexts, gram[language == code] & 0xFF, n[language == code])))
    node_of = np.zeros(1 << (8 * ORDER), np.min_scalar_type(first[-1]))
    for depth, nodes in enumerate(levels):
        node_of.reshape(-1, 1 << (8 * depth))[:, nodes] = np.arange(first[depth], first[depth + 1])
    return node_of, trees


def _scored(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_of, trees = _tables(model)
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                part = batch.slice(start, end - start)
                context, data, owner = _grams(part.column(1))
                node = node_of[context]
                bits = np.stack([np.bincount(owner, costs[start[node] + data], part.num_rows) for start, costs in trees], axis=1)
                best = bits.argmin(axis=1)
                with np.errstate(under="ignore"):
                    score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(score),
                     pa.array(bits.min(axis=1) / np.maximum(np.bincount(owner, minlength=part.num_rows), 1)), part.column(2)],
                    names=["doc_id", "lang_pred", "score", "bits_per_byte", "has_letter"],
                )

    return run


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, bits_per_byte)`` for every row of ``documents`` (doc_id, text).

    ``score`` is the share of the winner when every language is weighed by its code length.
    ``bits_per_byte`` is the winner's code length; 8 and more means that no language explains the text.
    A text that is null or has no letter is ``und`` with score 0, as is every text under a model
    without languages. Ties go to the first language in alphabetical order.
    """
    text = F.col("text").cast("string")
    letters: Column = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), letters.alias("has_letter"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    scored = rows.mapInArrow(_scored(model), "doc_id long, lang_pred string, score double, bits_per_byte double, has_letter boolean")
    return scored.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        "bits_per_byte",
    )
