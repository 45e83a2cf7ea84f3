"""Rearrange texts for fill-in-the-middle training, and put them back together.

A text is cut into units (a run of the letters A-Z and a-z, or any other single character) and two of the
places between them part it into prefix, middle and suffix. The middle goes last, behind markers, either after
prefix and suffix (``psm``) or after suffix and prefix (``spm``). Everything that is drawn by chance is
read off a hash of the document's id, so a second run gives the same texts.

Each batch is one pipeline of ``pyarrow.compute`` calls: split the texts into lists of units, flatten them with
the index of their text, number them within it, filter them by role, rebuild the lists and join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.llm.words import chunks

PREFIX, SUFFIX, MIDDLE, _NOTHING = (pa.scalar(marker, pa.large_binary()) for marker in (b"<P>", b"<S>", b"<M>", b""))
MARKERS = "<[PSM]>"
# Of 100 texts, so many stay as they are; of 100 others, so many put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# One unit in UTF-8: letters, another ASCII character, or a longer character with all its bytes.
_UNIT = rb"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
# This byte occurs in no UTF-8 text.
_END = b"\xff"


def _remainder(a: pa.Array, b: pa.Array | int) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _units(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Units of all texts, the index of each one's text, its number there, and how many units each text has."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=_UNIT, replacement=b"\\1" + _END), pattern=_END)
    # Splitting leaves an empty piece behind the last unit.
    counts = pc.cast(pc.subtract(pc.list_value_length(lists), 1), pa.int64())
    parents, units = pc.cast(pc.list_parent_indices(lists), pa.int64()), pc.list_flatten(lists)
    starts = pc.subtract(pc.cumulative_sum(pc.add(counts, 1)), pc.add(counts, 1))
    places = pc.subtract(pa.array(np.arange(len(units))), pc.take(starts, parents))
    return units, parents, places, counts


def _joined(units: pa.Array, parents: pa.Array, chosen: pa.Array, texts: int) -> pa.Array:
    """The chosen units of each text as one piece."""
    sizes = np.bincount(pc.filter(parents, chosen).to_numpy(zero_copy_only=False), minlength=texts)
    bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(bounds, pc.filter(units, chosen)), _NOTHING)


def _rearranged(plain_percent: int, suffix_first_percent: int):
    """(doc_id, text, n, form, prefix_chars, middle_chars, output) of batches (doc_id, text, h1, h2, h3, h4)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                part = batch.slice(start, end - start)
                text = pc.cast(part.column(1), pa.large_string())
                raw = pc.cast(text, pa.large_binary())
                units, parents, places, n = _units(raw)
                cuts = [_remainder(part.column(k), pc.add(n, 1)) for k in (2, 3)]
                low, high = pc.take(pc.min_element_wise(*cuts), parents), pc.take(pc.max_element_wise(*cuts), parents)
                in_prefix, in_suffix = pc.less(places, low), pc.greater_equal(places, high)
                in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
                prefix, middle, suffix = (_joined(units, parents, role, len(raw)) for role in (in_prefix, in_middle, in_suffix))
                plain = pc.or_(
                    pc.or_(pc.equal(n, 0), pc.match_substring_regex(text, MARKERS)),
                    pc.greater_equal(_remainder(part.column(4), 100), 100 - plain_percent),
                )
                suffix_first = pc.less(_remainder(part.column(5), 100), suffix_first_percent)
                psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, _NOTHING)
                spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, _NOTHING)
                chars = [pc.if_else(plain, None, pc.cast(pc.utf8_length(pc.cast(p, pa.large_string())), pa.int64())) for p in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), n, pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")), *chars,
                     pc.cast(pc.cast(pc.if_else(plain, raw, pc.if_else(suffix_first, spm, psm)), pa.large_string()), pa.string())],
                    names=["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def rearrange(documents: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``(doc_id, text, n, form, prefix_chars, middle_chars, output)`` for every row of ``documents`` (doc_id, text).

    ``n`` counts the text's units. ``form`` is ``plain`` (the text as it is), ``psm`` or ``spm``; empty texts and those
    that hold a marker are always plain. A NULL text counts as empty. Rows that repeat a doc_id are cut by
    the same draws, as are all rows without one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *draws).mapInArrow(
        _rearranged(plain_percent, suffix_first_percent),
        "doc_id long, text string, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def restored() -> F.Column:
    """The original text, worked out from the columns ``output`` and ``form`` alone."""
    pieces = F.split("output", MARKERS)
    prefix, suffix = (F.when(F.col("form") == "psm", F.get(pieces, F.lit(a))).otherwise(F.get(pieces, F.lit(b))) for a, b in ((1, 2), (2, 1)))
    return F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat(prefix, F.get(pieces, F.lit(3)), suffix))
