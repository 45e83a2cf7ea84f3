"""Near copies, exact copies, repeated lines and benchmark leaks against brute-force versions on built rows."""

import hashlib
import re

import numpy as np
import pytest

from unbundler.llm import fuse_filter, queries
from unbundler.llm.components import connected_components
from unbundler.llm.decontaminate import MASKS, SHORT_MASKS, find_leaks
from unbundler.llm.exact_dedup import mark_copies
from unbundler.llm.line_dedup import drop_repeated_lines
from unbundler.llm.ngram_join import link_similar
from unbundler.llm.tables import let_workers_import

DOCS = "doc_id long, text string, rank int, component string"


def sentence(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in draw.integers(0, 5_000, n))


def swapped(text, places):
    """The text with some words replaced, made up for the test."""
    words = text.split(" ")
    for at in places:
        words[at] = f"other{at}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts(spark):
    let_workers_import(spark)
    base, long = sentence(1, 120), sentence(2, 30_000)
    rows = [base, base.upper(), base.replace(" ", "  \n"), swapped(base, [5]), swapped(base, [60, 61]), swapped(base, range(0, 120, 4))]
    rows += [swapped(base, [k]) for k in range(20, 100, 10)]
    rows += [None, "", " \t\n", "one", "one", "One two", "a b c d e", "a b c d e f", long, long + " tail", sentence(3, 80)]
    return {10 + 3 * i: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], DOCS)


def groups_by_brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, sa in sets.items():
            for b, sb in sets.items():
                if sa and sb and 100 * len(sa & sb) >= 75 * len(sa | sb):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i]) for i, s in sets.items()}


def test_similar_documents(documents, texts):
    assert {tuple(r) for r in link_similar(documents).collect()} == groups_by_brute_force(texts)


def test_similar_documents_beyond_one_group(spark):
    """Near copies of one text that fill several groups, some only linked through others."""
    base = sentence(5, 60)
    draw = np.random.default_rng(6)
    texts = {i: swapped(base, draw.integers(0, 60, int(draw.integers(0, 3)))) for i in range(600)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in link_similar(rows).collect()} == groups_by_brute_force_fast(texts)


def test_large_cluster_with_few_links(spark):
    """Documents that share boilerplate, too little for a link, and a few real near copies among them."""
    boilerplate = sentence(7, 130)
    texts = {i: f"{boilerplate} {sentence(1_000 + i, 66)}" for i in range(700)}
    texts |= {1_000 + i: swapped(texts[i], [150]) for i in range(0, 700, 70)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {tuple(r) for r in link_similar(rows).collect()}
    assert got == groups_by_brute_force_fast(texts)
    assert len({component for _, _, component in got}) == 700


def test_similar_texts_under_one_id(spark):
    """A doc_id that comes with two texts, each with a near copy of its own."""
    one, two = sentence(8, 90), sentence(9, 90)
    rows = [(5, one), (5, two), (3, swapped(one, [4])), (4, swapped(two, [4])), (None, one), (6, None)]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (4, 4), (5, 3), (5, 4), (6, 6)]
    assert link_similar(spark.createDataFrame(rows[:0], "doc_id long, text string")).count() == 0


def groups_by_brute_force_fast(texts):
    """As above for many texts: distinct texts are compared once, and groups found by walking links."""
    sets = {i: frozenset(tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)) for i, t in texts.items()}
    left, out = dict(sets), set()
    while left:
        start = min(left)
        found, todo = {start}, [left.pop(start)]
        while todo:
            s = todo.pop()
            near = [i for i, o in left.items() if 100 * len(s & o) >= 75 * len(s | o)]
            found.update(near)
            todo += {left.pop(i) for i in near}
        out |= {(i, len(sets[i]), start) for i in found}
    return out


def test_components_of_a_long_chain_and_a_star(spark):
    let_workers_import(spark)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(500, 700)]
    edges = spark.createDataFrame([*chain, *star, (3, 3), (None, 4)], "a long, b long")
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(500, 700)]}
    # All in one task, joins until little is left, and joins alone.
    for links_per_task in (1_000, 250, 0):
        assert {r.node: r.component for r in connected_components(edges, links_per_task).collect()} == want
    assert connected_components(edges.limit(0)).count() == 0


def test_exact_copies(documents, texts):
    first, size = {}, {}
    for i, text in texts.items():
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        first.setdefault(key, i)
        size[key] = size.get(key, 0) + 1
    want = set()
    for i, text in texts.items():
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        want.add((i, first[key], size[key], first[key] == i, hashlib.sha256(key.encode()).hexdigest()))
    for middle in (0, 40, 10_000):  # also with an empty snapshot and an empty batch
        got = mark_copies(documents.where(f"doc_id <= {middle}"), documents.where(f"doc_id > {middle}")).collect()
        assert {tuple(r) for r in got} == want


def test_filter_has_no_false_negatives():
    draw = np.random.default_rng(4)
    for n in (0, 1, 3, 1_000, 30_000):
        keys = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        built = fuse_filter.build(np.concatenate([keys, keys]))
        assert fuse_filter.contains(built, keys).all()
        assert fuse_filter.contains(built, draw.integers(0, 1 << 63, 50_000, dtype=np.uint64)).mean() < 0.03


def test_repeated_lines(spark):
    a, b, c, d = (sentence(k, n) for k, n in ((20, 30), (21, 30), (22, 60), (23, 10)))
    texts = {
        1: f"{a}\n{b}\n{d}",  # first of everything
        2: f"x y\n{a}\n\n{b}\n{d}\nz",  # a later run, with a blank line inside
        3: f"{a}\nbetween\n{b}",  # single lines of 30 words are too short to count
        4: f"{c}\r\n{c}\n{c} ",  # repeats inside one document
        5: None, 6: "", 7: f"{d}\n{d}",
    }
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, row string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(rows).collect()}
    assert got == {
        1: (texts[1], []), 2: ("x y\n\nz", [1, 3, 4]), 3: (texts[3], []), 4: (f"{c}\r", [1, 2]), 5: (None, []), 6: ("", []), 7: (texts[7], []),
    }


def test_benchmark_leaks(spark, documents):
    item, short, tiny = sentence(30, 40), "seven words are enough for one leak", "too few words"
    texts = {
        1: f"before {item} after", 2: f"a b {swapped(item, [3, 11, 18, 27, 36])} c", 3: " ".join(item.split()[:12]), 4: f"x {short.upper()} y",
        5: tiny, 6: None, 7: "", 8: sentence(31, 400), 9: f"{sentence(32, 25_000)} {item}",
    }
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, seed int")
    items = spark.createDataFrame([(1, item), (2, short), (3, tiny), (4, None), (5, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched_words for r in find_leaks(rows, items).collect()}
    assert got == {(1, 1): 40, (2, 1): 35, (4, 2): 7, (9, 1): 40}


def test_repeated_lines_of_rows_that_came_twice(spark):
    shared = "\n".join(sentence(k, 20) for k in (24, 25, 26))
    rows = [(1, shared), (2, f"x\n{shared}\ny"), (2, f"x\n{shared}\ny"), (None, f"{shared}\nz"), (None, f"{shared}\nz")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # Rows without a doc_id come first.
    assert sorted((r.doc_id or 0, r.text, tuple(r.removed_lines)) for r in got) == [
        (0, f"{shared}\nz", ()), (0, f"{shared}\nz", ()), (1, "", (0, 1, 2)), (2, "x\ny", (1, 2, 3)), (2, "x\ny", (1, 2, 3)),
    ]


def test_masks_fit_however_half_the_words_are_kept():
    for n in [*range(5, 12), *range(12, 23, 2)]:  # an odd number of words is an even one and a spare
        kept = np.arange(1 << n, dtype=np.int32)
        kept = kept[np.bitwise_count(kept) == (n + 1) // 2]
        for mask in SHORT_MASKS if n < 12 else MASKS:
            for at in range(n - mask[-1]):
                bits = sum(1 << (at + k) for k in mask)
                kept = kept[kept & bits != bits]
        assert not len(kept), n


def test_benchmark_leaks_down_to_half_the_words(spark):
    """Items with replaced words, made up for the test: all with half their words in place are found, and no others."""
    draw = np.random.default_rng(40)
    items = {n: sentence(500 + n, n) for n in [*range(5, 31), 59, 150]}
    texts, want = {}, set()
    for n, item in items.items():
        half = n // 2
        for places in (range(0, n, 4), range(1, n, 2), range(half), range(n - half, n), *(draw.permutation(n)[: half + k] for k in (0, 0, 0, 1))):
            doc = len(texts)
            texts[doc] = f"{sentence(1_000 + doc, 30)} {swapped(item, places)}" + f" {sentence(9_000 + doc, 70)}" * (doc % 2)
            if 2 * (n - len(places)) >= n:
                want.add((doc, n, n - len(places), 30))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = find_leaks(rows, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.matched_words, r.first_word) for r in got.collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert link_similar(none).collect() == []
    assert drop_repeated_lines(none).collect() == []
    assert mark_copies(none, none).collect() == []
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_overlapping_repeats_keep_their_first_occurrence(spark):
    line = sentence(30, 30)
    rows = [(1, "\n".join([line] * 3)), (2, "\n".join([line] * 2)), (3, line), (4, "\n".join(["start", *[line] * 5, "end"]))]
    got = {r.doc_id: r.removed_lines for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [2], 2: [0, 1], 3: [], 4: [1, 2, 3, 4, 5]}


def test_exact_copies_with_very_large_ids(spark, tmp_path):
    top = (1 << 63) - 1
    spark.createDataFrame([(top, "a"), (top - 1, "a"), (top - 2, "b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.doc_id, r.keep_id) for r in queries.exact_copies(spark, str(tmp_path)).collect()} == {(top, top - 1), (top - 1, top - 1), (top - 2, top - 2)}
