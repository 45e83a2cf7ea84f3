"""Score the quality of texts by labelling each of their lines good or bad.

The lines of a text form a chain. A linear-chain conditional random field weighs what each line and its
neighbours look like, and how often good and bad lines follow each other. Forward-backward sums give the chance that a
line is good; a text's quality is the average chance over its lines, weighted by their length, put on a
logistic curve.

Only whole documents have labels. Training first gives every line its document's label, then lets the lines
of bad documents that look good be good, and fits again. The forward and backward sums of all lines in a batch
are worked out together: each pass joins stretches of twice the length, so a text of a million lines takes twenty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.llm.words import chunks, mix, shingles_of, text_buffer, words_of
from unbundler.session import new_workspace

# Labelled texts of each class that training reads, about.
TEXTS_PER_CLASS = 2_000
LOOKS = 11
# Weights: one offset, the looks of a line, of the one before and of the one after, being first and last.
_WEIGHTS = 3 + 3 * LOOKS
# Penalties on the squares of the weights and of the curve, and quasi-Newton steps at most.
_RIDGE = 1e-3
_CURVE_RIDGE = 1e-5
_STEPS = 40
# Tasks that the drawn texts, a few megabytes, are dealt over.
_TASKS = 12

_UPPER, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = np.zeros((4, 256), bool)
_KINDS[_UPPER, ord("A") : ord("Z") + 1] = True
# A longer character in UTF-8 counts as one letter, at its first byte.
_KINDS[_LETTER, [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]] = True
_KINDS[_DIGIT, ord("0") : ord("9") + 1] = True
_KINDS[_SIGN, [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"]] = True


def looks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each line looks like (``LOOKS`` numbers of about 0 to 1), its length, and the bounds of each text's lines."""
    lists = pc.split_pattern(pc.cast(pc.fill_null(texts, ""), pa.large_string()), "\n")
    lines = pc.list_flatten(lists)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    raw, bounds = text_buffer(lines)
    raw, bounds = raw[bounds[0] : bounds[-1]], bounds - bounds[0]
    upper, letters, digits, signs = (np.diff(np.concatenate([[0], np.cumsum(kind[raw])])[bounds]) for kind in _KINDS)
    words = words_of(lines)
    n = np.diff(words.first)
    distinct = np.diff(shingles_of(words, 1)[1])
    # Words that repeat the one before them.
    again = np.concatenate([[0, 0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])
    echoes = np.where(n > 0, again[words.first[1:]] - again[np.minimum(words.first[:-1] + 1, words.first[1:])], 0)
    # Lines with the same words as another line of the text.
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    with np.errstate(over="ignore"):
        sums = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes))])[words.first])
        _, of, times = np.unique(mix(sums + mix(text)), return_inverse=True, return_counts=True)
    size, some = np.diff(bounds), np.maximum(n, 1)
    columns = [
        np.log1p(n) / 5, n == 0, upper / np.maximum(letters, 1), np.minimum(signs / some, 2), np.minimum(signs / some, 0.2) * 5,
        np.minimum(digits / some, 2), echoes / some, (n - distinct) / some, np.log1p(n - distinct) / 5, np.minimum(letters / some, 20) / 10,
        (times[of] > 1) & (n > 0),
    ]
    return np.stack(columns, axis=1).astype(np.float32), size + 1, first


def _around(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The numbers that a line is judged by: its own looks and those of its neighbours."""
    starts, ends = np.zeros((2, len(own), 1), bool)
    starts[first[:-1]], ends[first[1:] - 1] = True, True
    before, after = np.roll(own, 1, axis=0) * ~starts, np.roll(own, -1, axis=0) * ~ends
    return np.concatenate([np.ones((len(own), 1)), own, before, after, starts, ends], axis=1)


def _running_products(steps: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the product of the 2 x 2 ``steps`` (2, 2, lines) of its text up to it, and the logarithm taken out of it."""
    steps, scale, reach = steps.copy(), np.zeros(len(place)), 1
    at = np.flatnonzero(place >= reach)
    while len(at):
        left, right = steps[:, :, at - reach], steps[:, :, at]
        product = left[:, 0, None] * right[None, 0] + left[:, 1, None] * right[None, 1]
        largest = product.max(axis=(0, 1))
        scale[at] += scale[at - reach] + np.log(largest)
        steps[:, :, at] = product / largest
        reach *= 2
        at = at[place[at] >= reach]
    return steps, scale


@dataclass(frozen=True)
class _Chances:
    """Chances of bad lines, and of pairs of neighbours that are both good or both bad, and the logarithm of each text's sum."""

    bad: np.ndarray
    both_good: np.ndarray
    both_bad: np.ndarray
    log_sum: np.ndarray


def _chances(x: np.ndarray, first: np.ndarray, weights: np.ndarray) -> _Chances:
    """Forward-backward sums over the lines of each text; ``weights`` ends with those of two good and two bad neighbours."""
    lines = np.arange(len(x))
    sizes = np.diff(first)
    place, left = lines - np.repeat(first[:-1], sizes), np.repeat(first[1:], sizes) - 1 - lines
    bad = np.clip(x @ weights[:-2], -50, 50)
    follow = np.exp(np.clip(np.array([[weights[-2], 0], [0, weights[-1]]]), -50, 50))
    top = np.maximum(bad, 0)
    own = np.exp(np.stack([-top, bad - top]))
    steps = np.where(place > 0, follow[:, :, None], 1) * own[None]
    forward, scale = _running_products(steps, place)
    forward = forward[0]
    # Backwards the same, over the transposed steps in reverse order.
    backward = _running_products(steps.transpose(1, 0, 2)[:, :, ::-1], left[::-1])[0][:, :, ::-1].sum(axis=0)
    behind = np.where(left > 0, np.roll(backward, -1, axis=1), 1)
    joint = forward * behind
    pairs = np.roll(forward, 1, axis=1)[:, None] * steps * behind[None]
    pairs = np.where(place > 0, pairs / pairs.sum(axis=(0, 1)), 0)
    last = first[1:] - 1
    log_sum = np.log(forward[:, last].sum(axis=0)) + scale[last] + np.add.reduceat(top, first[:-1])
    return _Chances(joint[1] / joint.sum(axis=0), pairs[0, 0], pairs[1, 1], log_sum)


def _slope(weights: np.ndarray, relabel: np.ndarray | None) -> Callable:
    """(value, gradient): each task's share of the training loss and of its slope, over rows (quality, looks, lines).

    Under ``relabel``, earlier weights, the lines of a bad text count as bad where those weights say so, and its worst line always.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, slope = 0.0, np.zeros(len(weights))
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column(1).flatten().to_numpy().reshape(-1, LOOKS)
            first = np.concatenate([[0], np.cumsum(batch.column(2).to_numpy())])
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            x, bad = _around(own, first), batch.column(0).to_numpy()[text] == 0
            if relabel is not None:
                earlier = _chances(x, first, relabel).bad
                bad &= (earlier >= 0.5) | (earlier == np.maximum.reduceat(earlier, first[:-1])[text])
            now = _chances(x, first, weights)
            pair = np.concatenate([[False], text[1:] == text[:-1]])
            both = np.stack([pair & ~bad & ~np.roll(bad, 1), pair & bad & np.roll(bad, 1)])
            # Every text counts alike, however many lines it has.
            share = 1 / np.diff(first)[text]
            total += (now.log_sum / np.diff(first)).sum() - (share * (bad * (x @ weights[:-2]) + weights[-2:] @ both)).sum()
            slope[:-2] += x.T @ (share * (now.bad - bad))
            slope[-2:] += (share * (np.stack([now.both_good, now.both_bad]) - both)).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([slope.tolist()], pa.list_(pa.float64()))], names=["value", "gradient"])

    return run


def _fit(rows: DataFrame, texts: int, relabel: np.ndarray | None) -> np.ndarray:
    """Weights of the smallest loss, by quasi-Newton steps (BFGS); every step is one pass of Spark over ``rows``."""

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        parts = rows.mapInArrow(_slope(weights, relabel), "value double, gradient array<double>")
        sums = parts.agg(F.sum("value"), *(F.sum(F.get("gradient", F.lit(k))) for k in range(len(weights)))).first()
        return sums[0] / texts + _RIDGE * weights @ weights, np.array(sums[1:]) / texts + 2 * _RIDGE * weights

    weights, inverse = np.zeros(_WEIGHTS + 2) if relabel is None else relabel, np.eye(_WEIGHTS + 2)
    value, slope = loss(weights)
    for _ in range(_STEPS):
        step, size = -inverse @ slope, 1.0
        while True:
            new_value, new_slope = loss(weights + size * step)
            if new_value <= value + 1e-4 * size * slope @ step or size < 1e-3:
                break
            size /= 4
        moved, turned = size * step, new_slope - slope
        if new_value > value - 1e-4:
            break
        weights, value, slope = weights + moved, new_value, new_slope
        if moved @ turned > 1e-12:
            rest = np.eye(len(weights)) - np.outer(moved, turned) / (moved @ turned)
            inverse = rest @ inverse @ rest.T + np.outer(moved, moved) / (moved @ turned)
    return weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(quality, looks, lines): the looks of all lines of a text in a row."""
    for batch in batches:
        for start, end in chunks(batch.column(1)):
            own, _, first = looks(batch.column(1).slice(start, end - start))
            lists = pa.ListArray.from_arrays(pa.array((first * LOOKS).astype(np.int32)), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists, pa.array(np.diff(first))], names=["quality", "looks", "lines"])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line labels, and slope and offset of the curve over a text's share of good lines."""

    weights: tuple[float, ...]
    slope: float
    offset: float


def draw_labelled(documents: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """``(quality, text)`` of about ``texts_per_class`` documents of each class, for ``train``.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad). The draw is made among the labels,
    by a hash of the id, so few are left that they are broadcast. Rows without an id or label are left out.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = dict(map(tuple, known.groupBy("quality").count().collect()))
    share = F.when(F.col("quality") == 1, texts_per_class / sizes.get(1, 1)).otherwise(texts_per_class / sizes.get(0, 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0) < share)
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select("quality", "text")


def train(labelled: DataFrame, good_share: float) -> QualityModel:
    """Learn from ``labelled`` (quality 0/1, text), a bounded draw; ``good_share`` is that of good texts among all that have a label.

    Without texts of both classes every text gets ``good_share`` as its score.
    """
    spark = labelled.sparkSession
    stage = new_workspace(spark, "quality")
    # Every step of the fit reads the drawn texts' looks, none reads the corpus again.
    labelled.repartition(_TASKS).write.parquet(f"{stage}/texts")
    labelled = spark.read.parquet(f"{stage}/texts")
    labelled.mapInArrow(_features, "quality int, looks array<float>, lines long").write.parquet(f"{stage}/looks")
    rows = spark.read.parquet(f"{stage}/looks")
    sizes = dict(map(tuple, rows.groupBy("quality").count().collect()))
    odds = float(np.log(max(good_share, 1e-6) / max(1 - good_share, 1e-6)))
    if len(sizes) < 2:
        return QualityModel((0.0,) * (_WEIGHTS + 2), 0.0, odds)
    texts = sum(sizes.values())
    weights = _fit(rows, texts, None)
    weights = _fit(rows, texts, weights)
    shares = labelled.mapInArrow(_good_shares(tuple(weights)), "doc_id long, share double").toPandas()
    slope, offset = _curve(shares["share"].to_numpy(), shares["doc_id"].to_numpy())
    # The curve weighs both classes alike; the offset puts back how common good texts are.
    return QualityModel(tuple(weights.tolist()), slope, offset + odds)


def _curve(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, with both classes weighed alike and a small penalty, by Newton steps."""
    weight = np.where(good == 1, 0.5 / (good == 1).sum(), 0.5 / (good == 0).sum())
    design, beta = np.stack([share, np.ones(len(share))], axis=1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (good - chance)) - _CURVE_RIDGE * beta
        beta = beta + np.linalg.solve(design.T @ (design * (weight * chance * (1 - chance))[:, None]) + _CURVE_RIDGE * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def _good_shares(weights: tuple[float, ...]) -> Callable:
    """(key, share): the length-weighted chance of good lines in the text of each row (key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                own, size, first = looks(batch.column(1).slice(start, end - start))
                bad = _chances(_around(own, first), first, np.array(weights)).bad
                share = np.add.reduceat(size * (1 - bad), first[:-1]) / np.add.reduceat(size, first[:-1])
                yield pa.RecordBatch.from_arrays([pc.cast(batch.column(0).slice(start, end - start), pa.int64()), pa.array(share)], names=["doc_id", "share"])

    return run


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score, good_lines)`` for every row of ``documents`` (doc_id, text).

    ``score`` is the chance that a text is good, ``good_lines`` the length-weighted share of its good lines. NULL and
    empty texts are one line without words.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shares = rows.mapInArrow(_good_shares(model.weights), "doc_id long, share double")
    return shares.select("doc_id", (1 / (1 + F.exp(-(F.col("share") * model.slope + model.offset)))).alias("score"), F.col("share").alias("good_lines"))
