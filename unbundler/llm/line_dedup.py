"""Delete later copies of runs of lines that repeat anywhere in a corpus, with DataFrame functions only.

Every document is a sequence of line ids (a 64-bit hash of the trimmed line; blank lines are passed
over). Prefix doubling ranks the suffixes of these sequences by their first 1, 2, 4, ... lines: the rank
for twice the length is made from the ranks of the two halves. Suffixes that share a rank lie side by side in the
suffix array, in an interval whose longest common prefix has at least that many lines; suffixes
alone in their rank cannot start a repeated run and drop out, so each pass has fewer rows.

A run counts as repeated when it has at least ``min_words`` words. Every maximal run of that kind is covered
by the shortest such runs from each of its lines on and up to each of its lines. These have at most
``min_words`` lines, so the number of passes does not depend on the corpus. The ranks of two
overlapping halves identify a run of any length. The first occurrence, by doc_id and line, stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.session import new_workspace

MIN_WORDS = 50


def _lines(documents: DataFrame) -> DataFrame:
    """``(doc, at, line, id, words)``: the ``at``-th line that is not blank, its number in the text, its id and its words."""
    split = F.split(F.col("text"), "\n")
    known = F.transform(split, lambda line, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).alias("t")))
    rows = documents.select("doc", F.posexplode(F.filter(known, lambda x: x["t"] != "")).alias("at", "x"))
    words = F.length("x.t") - F.length(F.replace(F.col("x.t"), F.lit(" "), F.lit(""))) + 1
    return rows.select("doc", "at", F.col("x.line").alias("line"), F.xxhash64("x.t").alias("id"), words.cast("long").alias("words"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc, at, n)``: the shortest runs of ``n`` lines with enough words, from each line on and up to each line."""
    order = Window.partitionBy("doc").orderBy("at")
    placed = lines.withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("before", F.col("upto") - F.col("words"))
    onward = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("upto").rangeBetween(1 - min_words, 0)
    sized = placed.select(
        "doc", "at", "upto", "before",
        F.count(F.lit(1)).over(onward).alias("onward"), F.max("upto").over(onward).alias("reach"), F.count(F.lit(1)).over(back).alias("back"),
    )
    starts = sized.where(F.col("reach") - F.col("before") >= min_words).select("doc", "at", F.col("onward").alias("n"))
    ends = sized.where(F.col("upto") >= min_words).select("doc", (F.col("at") - F.col("back") + 1).cast("int").alias("at"), F.col("back").alias("n"))
    return starts.unionByName(ends).distinct()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _shared(rows: DataFrame, path: str) -> DataFrame:
    """The rows whose ``rank`` occurs more than once, kept in ``path``.

    The repeated ranks are written before the join: Spark can only split a very common line over several
    tasks when the join reads plain tables.
    """
    repeated = _written(rows.groupBy("rank").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("rank"), f"{path}_repeated")
    return _written(rows.join(repeated, "rank", "left_semi"), path)


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, line)`` for every line inside a later copy of a repeated run.

    Reads ``documents`` (doc, text); rows that agree in both count as one.
    """
    spark = documents.sparkSession
    stage = new_workspace(spark, "lines")
    lines = _written(_lines(documents), f"{stage}/lines")
    # Every line has one place in the suffix array, also when its document came in several rows.
    if not lines.where("at = 0").groupBy("doc").agg(F.count(F.lit(1)).alias("times")).where("times > 1").isEmpty():
        lines = _written(lines.distinct(), f"{stage}/distinct_lines")
    ranks = _shared(lines.select("doc", "at", "words", F.col("id").alias("rank")), f"{stage}/ranks_1")
    # Only stretches of repeated lines can hold a repeated run, and only these are measured.
    gap = F.col("at") - F.row_number().over(Window.partitionBy("doc").orderBy("at"))
    stretches = ranks.select(F.struct("doc", gap.alias("gap")).alias("doc"), "at", "words")
    runs = _written(_runs(stretches, min_words).select("doc.doc", "at", "n"), f"{stage}/runs")

    copies, length = [], 1
    while length <= min_words:
        here = runs.where((F.col("n") >= length) & (F.col("n") < 2 * length))
        tail = ranks.select("doc", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        keyed = _written(
            here.join(ranks.select("doc", "at", "rank"), ["doc", "at"])
            .withColumn("tail_at", (F.col("at") + F.col("n") - length).cast("int"))
            .join(tail, ["doc", "tail_at"])
            .select("doc", "at", "n", F.xxhash64("n", "rank", "tail").alias("run")),
            f"{stage}/keyed_{length}",
        )
        firsts = keyed.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
        later = keyed.join(_written(firsts, f"{stage}/firsts_{length}"), "run").where((F.col("doc") != F.col("first.doc")) | (F.col("at") != F.col("first.at")))
        # A run that overlaps its first occurrence leaves that whole.
        after_first = F.when(F.col("doc") == F.col("first.doc"), F.col("first.at") + F.col("n"))
        later.select("doc", F.greatest("at", after_first).cast("int").alias("at"), (F.col("at") + F.col("n") - 1).cast("int").alias("upto")).write.parquet(
            f"{stage}/copies_{length}"
        )
        copies.append(f"{stage}/copies_{length}")
        if runs.where(F.col("n") >= 2 * length).isEmpty():
            break
        next_half = ranks.select("doc", (F.col("at") - length).cast("int").alias("at"), F.col("rank").alias("next"))
        doubled = ranks.join(next_half, ["doc", "at"]).select("doc", "at", F.xxhash64("rank", "next").alias("rank"))
        length *= 2
        ranks = _shared(_written(doubled, f"{stage}/doubled_{length}"), f"{stage}/ranks_{length}")

    covered = spark.read.parquet(*copies).select("doc", F.explode(F.sequence("at", "upto")).alias("at"))
    return covered.distinct().join(lines.select("doc", "at", "line"), ["doc", "at"]).select("doc", "line")


def cut_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, text, n_lines, removed_lines)``: every row of ``documents`` (doc_id, text, ...) and what is left of its text.

    ``removed_lines`` are the numbers (from 0) of the deleted lines, in order. A NULL text stays NULL;
    texts without a repeated run stay as they are, to the byte. Rows that repeat a doc_id with other
    texts are documents of their own, ordered by a hash of the text; rows that agree in both are
    answered alike.
    """
    text = F.col("text").cast("string")
    rows = documents.select(
        F.struct("*").alias("row"), text.alias("text"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version")).alias("doc")
    )
    removed = repeated_lines(rows.where("text IS NOT NULL"), min_words).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("removed"))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return rows.join(removed, "doc", "left").select(
        "row",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text, n_lines, removed_lines)`` for every row of ``documents``; see ``cut_repeated_lines``."""
    return cut_repeated_lines(documents, min_words).select("row.doc_id", "text", "n_lines", "removed_lines")
