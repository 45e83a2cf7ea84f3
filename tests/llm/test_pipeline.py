"""The whole pipeline on a few documents made up for the test."""

import corpus_pipeline
from unbundler.llm.tables import let_workers_import


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [" ".join(f"{w}{k}" for k in "abcdefghijklmnopqrstuvwxyz") + "." for w in ("lo", "mi", "na", "pe")]
    passage = " ".join(f"repeated{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(55))
    leak = " ".join(f"question{chr(97 + k)}" for k in range(20))
    texts = [*clean, None, "123", f"{clean[0]} more", f"start\n{passage}", f"other start here\n{passage}", f"so {leak} it is", passage]
    rows = [(i, t, "en", None, 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 1, 2, 3, 7, 8}
    assert got[8].n_tokens < got[7].n_tokens
    assert all(r.n_tokens == len(r.ids) for r in got.values())


DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_without_any_language(spark, tmp_path):
    let_workers_import(spark)
    docs = spark.createDataFrame([(1, "some words here", None, "x", 15), (2, "12 !?", None, "x", 5), (3, None, None, "x", 0), (None, None, None, "x", 0)], DOCS)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, None}


def test_stages_on_repeated_rows_and_empty_tables(spark, tmp_path):
    """Texts made up for the test, each row twice; rows without an id stay."""
    let_workers_import(spark)
    spark.createDataFrame([(1, "what is the name of the largest river in the land")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "the quick brown fox jumps over it", "en", "x", 33), (2, "a slow dog sleeps under the old tree", "en", "x", 36), (None, "no id at all here", "en", "x", 17)]
    docs = spark.createDataFrame(rows * 2, DOCS)
    for name, stage in corpus_pipeline.STAGES:
        assert sorted(str(r.doc_id) for r in stage(spark, docs, str(tmp_path)).collect()) == ["1", "1", "2", "2", "None", "None"], name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
