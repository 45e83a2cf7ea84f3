"""Find benchmark items inside documents by spaced-seed hashing, also when some words were replaced.

A seed is a mask over neighbouring words: the words at its kept positions are hashed and the others
ignored. The masks are chosen together: however the replaced words are spread, an item of which half the
words stand in place keeps at least one mask whole. Seeds of all items are compared with those at every word
of every document. Where they meet, the document's words are laid against the item's and the agreeing words
are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.llm.words import chunks, words_of
from unbundler.operators.joins import checked_broadcast
from unbundler.session import new_workspace

# The kept positions of each mask. Every way to keep half of 12 to 23 words holds one of these, and a longer
# item of which half stands has such a part.
MASKS = (
    (0, 1, 2, 3), (0, 1, 3, 4), (0, 1, 3, 9), (0, 1, 4, 7), (0, 1, 4, 8), (0, 1, 5, 6), (0, 1, 7, 8), (0, 1, 9, 11), (0, 1, 10, 11),
    (0, 2, 4, 6), (0, 2, 5, 7), (0, 2, 6, 8), (0, 2, 9, 11), (0, 3, 6, 7), (0, 3, 8, 11), (0, 4, 7, 8), (0, 4, 7, 11), (0, 5, 8, 9),
    (0, 5, 10, 11), (0, 6, 8, 9), (0, 8, 9, 10),
)
# The same for items of fewer than ``SPAN`` words, of which three can be half.
SHORT_MASKS = (
    (0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 1, 5), (0, 1, 6), (0, 2, 3), (0, 2, 4), (0, 2, 5), (0, 3, 4), (0, 3, 5), (0, 4, 5),
)
SPAN = 12
# Items with fewer words say too little to call a match a leak.
MIN_ITEM_WORDS = 5
# A leak shows this share of an item's words in place.
MIN_SHARE = 0.5
# One odd factor for each kept word of a mask, and one for the mask itself.
_FACTORS = tuple(np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93))
_MASK_FACTOR = 0xA0761D6478BD642F
# The screen has 2 ** 20 words of 64 bits, or up to 2 ** 22 for a large benchmark. A seed sets three bits of one word.
_SCREEN_BITS = (20, 22)


def _seeds(words: np.ndarray, masks: tuple[tuple[int, ...], ...]) -> Iterator[np.ndarray]:
    """For each mask, the seed at every word that has enough after it."""
    with np.errstate(over="ignore"):
        scaled = [words * f for f in _FACTORS]
        for mask in masks:
            count = max(0, len(words) - mask[-1])
            values = np.full(count, sum(1 << k for k in mask) * _MASK_FACTOR % (1 << 64), np.uint64)
            for part, k in zip(scaled, mask):
                values += part[k : k + count]
            yield values


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item_id, n_words, words, seeds, offsets) of every item that is long enough."""
    for batch in batches:
        found = words_of(batch.column(1))
        rows = []
        for i, item in enumerate(batch.column(0).to_pylist()):
            words = found.hashes[found.first[i] : found.first[i + 1]]
            if len(words) >= MIN_ITEM_WORDS:
                seeds = list(_seeds(words, SHORT_MASKS if len(words) < SPAN else MASKS))
                rows.append((item, len(words), words.view(np.int64), np.concatenate(seeds).view(np.int64),
                             np.concatenate([np.arange(len(s)) for s in seeds])))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["item_id", "n_words", "words", "seeds", "offsets"])


def _screened(slots: np.ndarray, bits: np.ndarray, size: int, masks: tuple[tuple[int, ...], ...], reach: int):
    """Stretches of each document, ``reach`` words around the seeds that pass the screen: (doc_id, start, words, seeds, at)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        screen = np.zeros(1 << size, np.uint64)
        screen[slots] = bits
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64())),
                            ("seeds", pa.list_(pa.int64())), ("at", pa.list_(pa.int64()))])
        for batch in batches:
            for low, high in chunks(batch.column(1)):
                part = batch.slice(low, high - low)
                found = words_of(part.column(1))
                seeds, places = [], []
                for values in _seeds(found.hashes, masks):
                    at = _in_screen(screen, size, values)
                    seeds.append(values[at])
                    places.append(at)
                at, values = np.concatenate(places), np.concatenate(seeds)
                order = np.argsort(at, kind="stable")
                at, values = at[order], values[order]
                owner = np.searchsorted(found.first, at, side="right") - 1
                new = np.concatenate([[True], (np.diff(at) > reach) | (np.diff(owner) > 0)]) if len(at) else np.zeros(0, bool)
                cuts = [*np.flatnonzero(new).tolist(), len(at)]
                ids, rows = part.column(0), []
                for a, b in zip(cuts, cuts[1:]):
                    first, last = found.first[owner[a]], found.first[owner[a] + 1]
                    start = max(first, at[a] - reach)
                    words = found.hashes[start : min(last, at[b - 1] + reach)]
                    rows.append((ids[int(owner[a])].as_py(), start - first, words.view(np.int64), values[a:b].view(np.int64), at[a:b] - first))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * 5, schema)], schema=schema)

    return run


def _in_screen(screen: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
    """The places of the seeds that have all three bits set; later bits are only looked up where the first is set."""
    at = np.flatnonzero(screen[seeds >> np.uint64(64 - size)] >> (seeds & np.uint64(63)) & np.uint64(1))
    for shift in (6, 12):
        some = seeds[at]
        at = at[(screen[some >> np.uint64(64 - size)] >> (some >> np.uint64(shift) & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return at


def _agreement(words: np.ndarray, start: int, item: np.ndarray, shifts: list[int]) -> tuple[int | None, list[int]]:
    """The first shift on which words of the item stand in place, and these words.

    They count on a shift where enough of all words stand, or within windows where enough do.
    """
    covered, first = np.zeros(len(item), bool), None
    window = min(SPAN, len(item))
    for shift in sorted(shifts):
        at = shift - start + np.arange(len(item))
        inside = (at >= 0) & (at < len(words))
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == item)
        if equal.sum() < MIN_SHARE * len(item):
            dense = np.convolve(equal, np.ones(window, int), "valid") >= MIN_SHARE * window
            equal &= np.convolve(dense, np.ones(window, int)) > 0
        if equal.any():
            covered |= equal
            first = shift if first is None else first
    return first, np.flatnonzero(covered).tolist()


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {n: batch.column(n).to_pylist() for n in batch.schema.names}
        found = [
            _agreement(np.array(w), s, np.array(i), shifts)
            for w, s, i, shifts in zip(columns["words"], columns["start"], columns["item"], columns["shifts"])
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), batch.column("n_words"), pa.array([f for f, _ in found], pa.int64()),
             pa.array([m for _, m in found], pa.list_(pa.int64()))],
            names=["doc_id", "item_id", "n_words", "first_word", "matched"],
        )


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``(doc_id, item_id, item_words, matched_words, share, first_word)`` for each document and item that it gives away.

    Reads ``documents`` (doc_id, text) and ``benchmark`` (item_id, text). ``share`` is the part of the item's words
    that stand in place in the document; no item of which half does is missed. ``first_word`` is the word at which
    the item begins there (it may lie before the text when only the item's end is quoted). Null, empty and very short items match nothing;
    rows that repeat an item_id or a doc_id are taken together.
    """
    spark = documents.sparkSession
    stage = new_workspace(spark, "leaks")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items.mapInArrow(
        _item_rows, "item_id long, n_words long, words array<long>, seeds array<long>, offsets array<long>"
    ).dropDuplicates(["item_id", "words"]).write.parquet(f"{stage}/items")
    items = spark.read.parquet(f"{stage}/items")
    seeds = items.select("item_id", "n_words", F.explode(F.arrays_zip("seeds", "offsets")).alias("s")).select(
        "item_id", "n_words", F.col("s.seeds").alias("seed"), F.col("s.offsets").alias("offset")
    )
    sizes = items.agg(F.min("n_words").alias("least"), F.max("n_words").alias("most"), F.sum(F.size("seeds")).alias("seeds")).first()
    low, high = _SCREEN_BITS
    size = min(high, max(low, (sizes.seeds or 0).bit_length()))
    masks = (*(MASKS if (sizes.most or 0) >= SPAN else ()), *(SHORT_MASKS if (sizes.least or SPAN) < SPAN else ()))
    # However large the benchmark, the screen is at most 2 ** 22 rows.
    slot = F.shiftrightunsigned("seed", 64 - size)
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned(seed, {shift}) & 63 as int))" for shift in (0, 6, 12)))
    screen = seeds.select(slot.alias("slot"), bits.alias("bits")).groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(
        _screened(screen["slot"].to_numpy(np.int64), screen["bits"].to_numpy(np.int64).view(np.uint64), size, masks, sizes.most or 0),
        "doc_id long, start long, words array<long>, seeds array<long>, at array<long>",
    ).write.parquet(f"{stage}/stretches")
    stretches = spark.read.parquet(f"{stage}/stretches").withColumn("stretch", F.xxhash64("doc_id", "start", "words"))

    hits = stretches.select("stretch", F.explode(F.arrays_zip("seeds", "at")).alias("h")).select(
        "stretch", F.col("h.seeds").alias("seed"), F.col("h.at").alias("at")
    )
    shifts = hits.join(checked_broadcast(seeds), "seed").groupBy("stretch", "item_id").agg(
        F.collect_set(F.col("at") - F.col("offset")).alias("shifts")
    )
    laid = (
        shifts.join(checked_broadcast(items.select("item_id", "n_words", F.col("words").alias("item"))), "item_id")
        .join(stretches.select("stretch", "doc_id", "start", "words"), "stretch")
        .select("doc_id", "item_id", "n_words", "start", "words", "item", "shifts")
    )
    matched = laid.mapInArrow(_verified, "doc_id long, item_id long, n_words long, first_word long, matched array<long>")
    together = matched.groupBy("doc_id", "item_id", "n_words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("matched")))).cast("long").alias("matched_words"), F.min("first_word").alias("first_word")
    )
    share = F.col("matched_words") / F.col("n_words")
    return together.where(share >= min_share).select(
        "doc_id", "item_id", F.col("n_words").alias("item_words"), "matched_words", share.alias("share"), "first_word"
    )
