"""Encode texts with a byte-level BPE vocabulary and decode them again.

Texts are cut into pieces (a word with its leading space, a number, punctuation, white space). The
distinct pieces of a batch are laid end to end, and an index maps each mergeable pair to all the
places where it occurs. Merge ranks are applied in ascending order, each to all its places at
once; only the pairs next to a merge are looked up again. Ascending order gives the usual result
because a merged symbol can only take part in merges of a later rank.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.llm.words import chunks, slice_hashes

SPACE, LETTER, NUMBER, OTHER, CLOSED = range(5)
# Text encoded at once, in bytes.
BATCH_BYTES = 2_000_000


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token ids, merge ranks and token bytes, read from the text of a vocabulary file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        ids = spec["model"]["vocab"]
        names = _byte_names()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.size = size
        of_byte = np.zeros(256, np.int64)
        pieces = [b""] * size
        for name, i in ids.items():
            pieces[i] = bytes(names[c] for c in name)
            if len(name) == 1:
                of_byte[names[name]] = i
        for name, i in self.special.items():
            pieces[i] = name.encode()
        self.of_byte = of_byte
        self.pieces = KnownPieces()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        # Sorting 16-bit ranks takes linear time.
        self.rank_type = np.uint16 if len(merges) <= 1 << 16 else np.int64
        pairs = self.left * size + self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])[:-1]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, -1 for pairs that never merge."""
        if not len(self.pairs):
            return np.full(len(left), -1)
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, end to end, and where each piece begins."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        # A gap of one symbol (-1) parts the pieces, and one more closes the last.
        raw = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        symbols = self.of_byte[raw]
        symbols[ends] = -1
        symbols[-1] = -1
        after = np.arange(1, len(symbols) + 1)
        after[-1] = len(symbols) - 1
        before = np.arange(-1, len(symbols) - 1)
        before[0] = len(symbols) - 1
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks.astype(self.rank_type), kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(at)]
            for low, high in zip(cuts, cuts[1:]):
                rank = int(ranks[low])
                if rank not in places:
                    heapq.heappush(active, rank)
                places[rank].append(at[low:high])

        add(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = np.sort(np.concatenate(lists))
            at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a row of equal symbols every other pair merges, from the left.
                joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
                run_start = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.merged[rank]
            symbols[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([before[at], at]))
        kept = symbols != -2
        symbols = symbols[kept]
        gaps = np.flatnonzero(symbols == -1)[: len(pieces)]
        firsts = np.concatenate([[0], gaps[:-1] + 1])
        starts = firsts - np.arange(len(pieces))
        ids = symbols[symbols >= 0]
        return ids, np.concatenate([starts, [len(ids)]])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, end to end, and the number of bytes before each token."""
        return gathered(self.bytes, self.starts[ids], self.lengths[ids])


class KnownPieces:
    """Token ids of pieces encoded before, found by hash, so that later batches of a task encode only new ones."""

    # Beyond this many the store starts afresh, which bounds a task's memory.
    LIMIT = 1_000_000

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.hashes) > self.LIMIT:
            self.__init__()
        at = np.searchsorted(self.hashes, hashes)
        return self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def add(self, hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        merged = np.concatenate([self.hashes, hashes])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        return self.ids, self.starts[at], self.lengths[at]


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[starts : starts + lengths]`` end to end, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    return _classes()


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


def _classes() -> np.ndarray:
    """For each code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def cut_pieces(texts: list[str], specials: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of all texts: the texts end to end, each piece's start and end in that, and its text's number.

    A piece is a run of letters, of numbers or of other signs with the one space before it, the
    ending of a contraction ('s, 't, 're, 've, 'm, 'll, 'd), or white space. White space leaves its last
    character to what follows. A special token is a piece of its own.
    """
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _char_classes()[codes]
    closes = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds[closes] = CLOSED
    fixed = []
    for special in specials:
        at = joined.find(special)
        while at >= 0:
            kinds[at : at + len(special)] = CLOSED
            fixed.append((at, at + len(special)))
            at = joined.find(special, at + len(special))
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = kinds[1:] != kinds[:-1]
    # White space before something else: its last character stands alone or, if a space, joins what follows.
    turn = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != CLOSED))
    starts[turn] = True
    starts[turn[codes[turn] == 0x20] + 1] = False
    marks = np.flatnonzero((codes == ord("'")) & starts[:-1])
    following = np.concatenate([codes, np.zeros(2, np.uint32)])
    one, two = following[marks + 1], following[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    starts[marks[short | long] + 1] = False
    starts[marks[short] + 2] = True
    starts[marks[long] + 3] = True
    starts[closes] = starts[closes + 1] = True
    for low, high in fixed:
        starts[low + 1 : high] = False
        starts[low] = starts[high] = True
    bounds = np.flatnonzero(starts)
    begin, end = bounds[:-1], bounds[1:]
    owner = np.searchsorted(closes, begin)
    real = begin != closes[np.minimum(owner, len(closes) - 1)]
    return joined, begin[real], end[real], owner[real]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, and where each text begins. Special tokens in a text are recognised."""
    joined, begin, end, owner = cut_pieces(texts, list(vocabulary.special))
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    # Equal pieces are found by a 64-bit hash and encoded once.
    hashes, first, which = np.unique(slice_hashes(joined, begin, end), return_index=True, return_inverse=True)
    new = ~vocabulary.pieces.knows(hashes)
    pieces = [joined[a:b] for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())]
    ids, starts = vocabulary.encode([p.encode() for p in pieces])
    lengths = np.diff(starts)
    for at, piece in enumerate(pieces):
        if piece in vocabulary.special:
            ids[starts[at]], lengths[at] = vocabulary.special[piece], 1
    vocabulary.pieces.add(hashes[new], ids, starts[:-1], lengths)
    ids, starts, lengths = vocabulary.pieces.find(hashes)
    tokens, bounds = gathered(ids, starts[which], lengths[which])
    return tokens, bounds[np.searchsorted(owner, np.arange(len(texts) + 1))]


def _encode_batches(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary)
        for batch in batches:
            for start, end in chunks(batch.column(1), BATCH_BYTES):
                texts = [t or "" for t in batch.column(1).slice(start, end - start).to_pylist()]
                ids, bounds = encode_texts(known, texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], names=["doc_id", "ids"])

    return run


def _decode_batches(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary)
        for batch in batches:
            lists = batch.column(1)
            step = 256
            for start in range(0, len(lists), step):
                part = lists.slice(start, step)
                bounds = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                raw, at = known.decode(part.flatten().to_numpy().astype(np.int64))
                data = raw.tobytes()
                cuts = at[bounds]
                texts = [data[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, step), part, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return run


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``documents`` (doc_id, text), in their order within partitions.

    ``vocabulary`` is the text of a byte-level BPE file in the tokenizers format. A null or empty
    text has no tokens; a special token written out in a text becomes that token.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encode_batches(vocabulary), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, text)`` for rows of token ids; bytes that form no character become U+FFFD."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode_batches(vocabulary), "doc_id long, ids array<int>, text string")
