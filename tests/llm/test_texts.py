"""Languages, toxicity, tokens, shards, archives and tool calls: held-out accuracy, round trips and built cases."""

import datetime as dt
import hashlib
import io
import json
import math
import os
import random
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unbundler.llm import bpe, language_id, queries, toxicity, warc_zip
from unbundler.llm.sharding import deal
from unbundler.llm.tables import let_workers_import, tokenizer_file
from unbundler.llm.tool_calls import link_tool_calls

# Made up for the test: odd white space, contractions, numbers, other scripts and special tokens.
ODD_TEXTS = [
    None, "", " ", "\n", "aaaaaaa   aaaa\n\n  x", "<|endoftext|>a  <|endoftext|>", "it's we'll 's 't\n's x'sound", "½² ٣ x́y 日本語 \U0001f389",
    "\x00\x01 a b 　c", "ananananth " * 2_000, "=" * 5_000,
]


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    let_workers_import(spark)


def test_languages_held_out(spark, sf001):
    got = queries.languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "das ist gut")], "doc_id long, text string")
    model = language_id.train(spark.createDataFrame([("de", "das ist gut und das ist schön"), ("en", "this is good"), (None, "x")], "lang string, text string"))
    assert {r.doc_id: r.lang_pred for r in language_id.identify(rows, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "de"}
    untrained = language_id.train(rows.select(F.lit(None).cast("string").alias("lang"), "text"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(rows, untrained).collect()} == {("und", 0.0)}


def test_toxicity_held_out(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    got = queries.toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (got.predicted == got.toxic).mean() > 0.95


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_toxicity_folding_and_exceptions():
    assert toxicity.fold("Ídі0t, ѕcum!") == " idiot scum "  # a made-up insult in look-alike letters
    machine = toxicity._automaton(((" clown ", 2.0), (" scum", 3.0)), (" clown fish ",))
    assert toxicity.weight_of(machine, toxicity.fold("a clown fish")) == 0
    assert toxicity.weight_of(machine, toxicity.fold("a clown")) > 0
    assert toxicity.weight_of(machine, toxicity.fold("scummy")) > 0


def test_hits_equal_a_plain_search():
    """Random texts over three letters, with entries and exception phrases made up for the test."""
    draw = random.Random(5)
    entries = ((" ab", 2.0), (" abc", 3.0), (" b ", 1.0), (" ca", 1.5))
    exceptions = (" a ab ", " abc c ", " b b ")
    machine = toxicity._automaton(entries, exceptions)
    for _ in range(300):
        text = toxicity.fold("".join(draw.choice("abc ") for _ in range(40)))
        want = {}
        for at in range(len(text)):
            found = [(w, len(e)) for e, w in entries if text.startswith(e, at)]
            # The space that ends a phrase begins the next word, which the phrase does not cover.
            if found and not any(text.startswith(x, a) and at < a + len(x) - 1 for x in exceptions for a in range(max(0, at - len(x) + 1), at + 1)):
                want[at] = max(found)
        assert toxicity.hits(machine, text) == want


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "doc_id long, text string")
    model = toxicity.train(rows.select(F.lit(None).cast("int").alias("toxic"), "text"))
    assert {r.predicted for r in toxicity.score(rows, model).collect()} == {0}


def test_tokens_match_the_tokenizers_library(spark, sf001):
    source = tokenizer_file("byte_bpe_50k.json")
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    texts = dict(enumerate(ODD_TEXTS + real))
    rows = spark.createDataFrame([(i, t, [1]) for i, t in texts.items()], "doc_id long, text string, ids array<int>")
    tokenizer = Tokenizer.from_str(source)
    for row in bpe.decode(bpe.encode(rows, source), source).collect():
        want = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == tokenizer.decode(want, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_shards(spark):
    rows = spark.createDataFrame([(i, "é" * (i % 3), 0) for i in range(3_000)] + [(None, None, 0), (5, None, 0)], "doc_id long, text string, shard int")
    got = deal(rows, 8).toPandas()
    assert len(got) == 3_002
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert 280 < len(shard) < 470
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {8} and 250 < len(moved) < 420
    assert deal(rows.limit(0), 8).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "long enough " * 20
    pages = {1: "short", 2: "short", 3: page, 4: page, 5: None, 6: "é" * 60, 7: page, 8: "\r\n\r\n" * 50}
    rows = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i} x\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    warc_zip.write_warcs(rows.repartition(3), folder, dt.datetime(2026, 1, 2))
    got = {r.page_id: r for r in warc_zip.read_warcs(spark, folder).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        full = (html or "").encode()
        first = 3 if html == page and i != 3 else None
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (len(full), hashlib.sha256(full).hexdigest(), first)
        assert got[i].record_type == ("revisit" if first else "response")
        assert got[i].payload == (None if first else full)


def test_zip64_directories(monkeypatch):
    records = [warc_zip.warc_record(i, "u", np.random.default_rng(i).bytes(3_000), None, "d") for i in range(12)]
    # Low limits make the writer use the 64-bit forms for a small archive.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1_000)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    stream = io.BytesIO()
    assert warc_zip.write_archive(stream, iter(records), member_bytes=8_000) == 12
    file = pa.BufferReader(stream.getvalue())
    found = [f["warc-record-id"] for a, b in warc_zip.record_ranges(file, 5_000) for f, _ in warc_zip.parse_records(file.read_at(b - a, a))]
    assert found == [f"<urn:page:{i}>" for i in range(12)]


def test_tool_calls(spark):
    """A made-up chat whose log is out of order, with every kind of fault."""
    def call(i, name="add", arguments='{"b":2,"a":1}', after=None):
        return (i, name, arguments, after)

    messages = [
        (1, 0, "user", "hi", [], None),
        (1, 1, "tool", "3", [], "x"),  # logged before its call
        (1, 2, "assistant", "", [call("x"), call("y", after="z"), call("x")], None),
        (1, 3, "assistant", None, [call("z", arguments='{"a":"no","c":[1]}'), call("p", after="q"), call("q", after="p")], None),
        (1, 4, "tool", "5", [], "z"), (1, 5, "tool", "6", [], "z"), (1, 6, "tool", "?", [], "lost"), (1, 7, "tool", None, [], None),
        (2, None, None, None, None, None), (2, 1, "assistant", "t", [call("x", "sub"), call("v", arguments="{")], None),
    ]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string, after string>>, tool_call_id string"
    tools = [("add", '{"properties":{"a":{"type":"integer"},"b":{"type":"number"}},"required":["a","b"],"additionalProperties":false}')]
    got = link_tool_calls(spark.createDataFrame(messages, schema), spark.createDataFrame(tools, "name string, parameters string")).collect()
    assert len(got) == 5 + 5 + 8
    place = {(r.conv_id, r.kind, r.call_id, r.status): r.position for r in got}
    for conv in (1, 2):
        assert sorted(r.position for r in got if r.conv_id == conv) == list(range(sum(r.conv_id == conv for r in got)))
    assert place[1, "call", "x", "linked"] < place[1, "result", "x", "linked"]
    assert place[1, "call", "z", "linked"] < place[1, "result", "z", "linked"] < place[1, "call", "y", "unanswered"]
    assert {(1, "call", "x", "repeated"), (1, "call", "p", "circular"), (1, "call", "q", "circular"), (1, "result", "z", "repeated"),
            (1, "result", "lost", "orphan"), (1, "result", None, "orphan")} <= set(place)
    errors = {(r.conv_id, r.call_id): r.errors for r in got if r.kind == "call"}
    assert errors[1, "z"] == ["invalid a", "missing b", "unexpected c"] and errors[1, "y"] == []
    assert errors[2, "x"] == ["unknown tool"] and errors[2, "v"] == ["malformed arguments"]
    first = next(r.json for r in got if r.call_id == "x" and r.kind == "call" and r.conv_id == 1)
    assert first == json.dumps(json.loads(first), sort_keys=True, separators=(",", ":")) == '{"arguments":{"a":1,"b":2},"id":"x","name":"add"}'


def test_code_lengths_equal_a_plain_version(spark):
    """Escapes and shorter contexts worked out byte by byte, in three small languages made up for the test."""
    texts = {"aa": "abab abba baab", "bb": "abc cab bac cc", "cc": "zz zyz yzz"}
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string")
    asked = ["abba", "cab abc", "zyx", "b"]

    def bits(text, seen):
        counts = {}
        for i, c in enumerate("   " + seen):
            if i >= 3:
                for depth in range(4):
                    counts.setdefault(("   " + seen)[i - depth : i], Counter())[c] += 1

        def chance(context, c):
            shallower = chance(context[1:], c) if context else 1 / 256
            found = counts.get(context)
            if not found:
                return shallower
            return (found[c] or len(found) * shallower) / (found.total() + len(found))

        padded = "   " + text
        return -sum(math.log2(chance(padded[i - 3 : i], padded[i])) for i in range(3, len(padded)))

    got = language_id.identify(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), language_id.train(rows)).collect()
    for row in got:
        costs = {lang: bits(asked[row.doc_id], seen) for lang, seen in texts.items()}
        assert costs[row.lang_pred] == pytest.approx(min(costs.values()), rel=1e-5)
        assert row.bits_per_byte * len(asked[row.doc_id]) == pytest.approx(min(costs.values()), rel=1e-5)
