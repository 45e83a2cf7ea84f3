"""Rearranged texts against a plain version, and back again."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from unbundler.llm import fill_middle
from unbundler.llm.tables import let_workers_import


def plain_version(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by a regular expression and slices."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows):
    let_workers_import(spark)
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n int, form string")
    got = fill_middle.rearrange(table).withColumn("restored", fill_middle.restored()).collect()
    assert len(got) == len(rows)
    assert sorted((str(r.doc_id), r.output, r.form) for r in got) == sorted((str(i), plain_version(i, t or "")[4], plain_version(i, t or "")[1]) for i, t in rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text)
        assert r.restored == r.text


def test_odd_and_long_texts(spark):
    odd = [None, "", "a", "é", "<P>", "a<S", "<", "<P", "M>", "x<M>y", "a\x00b\r\n\n", "日本語 text \U0001f389!", "word " * 200_000, "<<S<M" * 7]
    rows = [(i, t) for i, t in enumerate(odd * 9)]
    check(spark, [*rows, (3, "a b c d e"), (3, "a b c d e"), (3, "other text"), (None, "no id at all")])
    check(spark, [])


@settings(max_examples=8, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aZ<>PSM é\n\x00\U0001f389")), max_size=40))
def test_any_text(spark, texts):
    check(spark, list(enumerate(texts)))
