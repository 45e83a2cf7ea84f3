"""Score texts for toxicity with a weighted lexicon of words and word stems.

Texts are folded first: lower case, accents stripped, look-alike letters of other scripts and digits
that stand for letters replaced, everything else a space. An Aho-Corasick automaton finds all lexicon
entries in one pass. Hits inside an exception phrase do not count. The summed weight, set against the
text's length, is turned into a score between 0 and 1 by a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.session import ensure_checkpoint_dir

# Labelled texts of each class that training reads, about.
TEXTS_PER_CLASS = 5_000
STEM_LENGTHS = range(4, 9)
# An entry must be this much more common in toxic texts, and occur in this many and this share of them.
MIN_LOG_ODDS = 2.5
MIN_TEXTS = 3
MIN_SHARE = 0.005
# Cyrillic and Greek letters and the signs that pass for Latin letters.
LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁɡαβεικνορτυχω0134578@$", "abekmhopctyxijsdgabeiknoptuxwoieastbas"
)


class _Folding(dict):
    """Character map that works out each character once."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code).lower()).translate(LOOKALIKES)
        self[code] = folded = "".join(c for c in plain if c.isalpha()) or ("" if unicodedata.combining(chr(code)) else " ")
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The folded text with a space before the first and after the last word."""
    return f" {' '.join((text or '').translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted entries (" stem" or " word "), harmless phrases around them, and the curve's slope and offset."""

    entries: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _automaton(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton | None:
    machine = ahocorasick.Automaton()
    for phrase in exceptions:
        machine.add_word(phrase, (len(phrase), None))
    for entry, weight in entries:
        machine.add_word(entry, (len(entry), weight))
    if not len(machine):
        return None
    machine.make_automaton()
    return machine


def hits(machine: ahocorasick.Automaton | None, folded: str) -> dict[int, tuple[float, int]]:
    """Weight and length of the strongest entry at each word start, without those inside exception phrases."""
    found: dict[int, tuple[float, int]] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in machine.iter(folded) if machine else ():
        start = end - length + 1
        if weight is None:
            harmless.append((start, end))
        else:
            found[start] = max((weight, length), found.get(start, (weight, length)))
    if not harmless:
        return found
    harmless.sort()
    starts, ends = [a for a, _ in harmless], list(accumulate((b for _, b in harmless), max))

    def inside(at: int) -> bool:
        before = bisect_right(starts, at)
        return before > 0 and ends[before - 1] > at

    return {at: w for at, w in found.items() if not inside(at)}


def weight_of(machine: ahocorasick.Automaton | None, folded: str) -> float:
    """The summed weight of a folded text's hits against its length; repeats of one entry add ever less."""
    counts = Counter((folded[at : at + length], weight) for at, (weight, length) in hits(machine, folded).items())
    return sum(w * math.log2(1 + n) for (_, w), n in counts.items()) / (10 + folded.count(" ")) ** 0.5


def _weigh(entries: tuple, exceptions: tuple):
    """(all but the text of each row, x): x is the summed weight set against the text's length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(entries, exceptions)
        for batch in batches:
            x = [weight_of(machine, fold(text.as_py())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.float64())], names=["key", "x"])

    return run


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic, clean): in how many texts of each class every stem and word occurs."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = set(fold(text.as_py()).split())
            counts[label].update({f" {w}" for w in words} | {f" {w[:k]}" for w in words for k in STEM_LENGTHS if k < len(w)})
        features = list(counts[0] | counts[1])
        columns = [pa.array(features, pa.string()), *(pa.array([counts[c][f] for f in features], pa.int64()) for c in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "clean"])


def _count_phrases(entries: tuple):
    """(feature, toxic, clean) for the two-word phrases around every hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(entries, ())
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                folded = fold(text.as_py())
                phrases = set()
                for at in hits(machine, folded):
                    end = folded.index(" ", at + 1)
                    if at:
                        phrases.add(folded[folded.rindex(" ", 0, at) : end + 1])
                    if end + 1 < len(folded):
                        phrases.add(folded[at : folded.index(" ", end + 1) + 1])
                counts[label].update(phrases)
            features = list(counts[0] | counts[1])
            columns = [pa.array(features, pa.string()), *(pa.array([counts[c][f] for f in features], pa.int64()) for c in (1, 0))]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "clean"])

    return run


def _pruned(entries: dict[str, float]) -> tuple[tuple[str, float], ...]:
    """Entries without those that a shorter, about as telling stem covers."""
    kept = {}
    for entry in sorted(entries, key=len):
        if not any(entries[entry] < kept.get(entry[:k], -1) + 1 for k in range(2, len(entry)) if entry[:k] in kept):
            kept[entry] = entries[entry]
    return tuple(sorted(kept.items(), key=lambda e: (-e[1], e[0])))


def draw_labelled(documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """``(toxic, text)`` of about ``texts_per_class`` documents of each class, for ``train``.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic. The draw is made among the labels, which
    leaves so few of them that they are broadcast: no text is shuffled. Rows without an id or label are left out.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(map(tuple, known.groupBy("toxic").count().collect()))
    share = F.when(F.col("toxic") == 1, texts_per_class / sizes.get(1, 1)).otherwise(texts_per_class / sizes.get(0, 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0) < share)
    ensure_checkpoint_dir(documents.sparkSession)
    # Training reads the drawn texts several times, the documents only once.
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text").checkpoint()


def train(labelled: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Learn the lexicon, the exception phrases and the curve from ``labelled`` (toxic 0/1, text).

    Rows without a label count for nothing. Reads about ``texts_per_class`` texts of each class, drawn by a
    hash of the text. Every entry above the thresholds counts; as each must occur in a fixed share of the texts read, their
    number follows from the length of a text, not from the corpus. Without texts of both classes every text gets a score
    below one half.
    """
    rows = labelled.where("toxic IN (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("string").alias("text"))
    sizes = dict(map(tuple, rows.groupBy("toxic").count().collect()))
    if len(sizes) < 2:
        return ToxicityModel((), (), 1.0, -3.0)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    share = F.when(F.col("toxic") == 1, texts_per_class / sizes[1]).otherwise(texts_per_class / sizes[0])
    sample = rows.where(draw < share)
    toxic, clean = (min(sizes[c], texts_per_class) for c in (1, 0))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 1.0) / clean)
    schema = "feature string, toxic long, clean long"

    def counted(run) -> DataFrame:
        return sample.mapInArrow(run, schema).groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    telling = counted(_count_features).where(F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * toxic)).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
    entries = _pruned({r["feature"]: r["odds"] for r in telling.select("feature", "odds").collect()})
    harmless = counted(_count_phrases(entries)).where((F.col("clean") >= MIN_TEXTS) & (odds < 0))
    exceptions = tuple(sorted(r["feature"] for r in harmless.select("feature").collect()))
    weighed = sample.mapInArrow(_weigh(entries, exceptions), "key int, x double").toPandas()
    slope, offset = _fit_curve(weighed["x"].to_numpy(), weighed["key"].to_numpy())
    return ToxicityModel(entries, exceptions, slope, offset)


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve by Newton steps, with a small penalty and both classes weighed alike."""
    weight = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum())) * len(x)
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (toxic - p)) - 0.1 * beta
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + step
        if abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``documents`` (doc_id, text); null and empty texts count no hits."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = rows.mapInArrow(_weigh(model.entries, model.exceptions), "key long, x double")
    chance = 1 / (1 + F.exp(-(F.col("x") * model.slope + model.offset)))
    return weighed.select(F.col("key").alias("doc_id"), chance.alias("score"), (chance >= 0.5).cast("int").alias("predicted"))
