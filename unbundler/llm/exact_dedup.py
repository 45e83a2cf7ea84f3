"""Find exact copies of texts in a new batch and in an immutable snapshot of texts kept before.

The snapshot's digests are dealt into buckets, and each bucket gets a static filter of about one byte a
digest. A new batch is grouped by digest first; each distinct digest is then screened by its
bucket's filter, and only positives are joined to the exact buckets, where the texts are compared
byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unbundler.llm import fuse_filter
from unbundler.operators.joins import checked_broadcast
from unbundler.session import new_workspace

# Distinct digests in a bucket, about; more digests make more buckets.
BUCKET_ROWS = 100_000


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _short(digest: str | Column) -> Column:
    """The digest's first eight bytes as a number."""
    return F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long")


def _built(key: tuple, rows: pa.Table) -> pa.Table:
    data = fuse_filter.build(rows.column("short").to_numpy())
    return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "filter": pa.array([data], pa.binary())})


def _screened(key: tuple, rows: pa.Table, filters: pa.Table) -> pa.Table:
    if not rows.num_rows or not filters.num_rows:
        return rows.select(["digest"]).slice(0, 0)
    hit = fuse_filter.contains(filters.column("filter")[0].as_py(), rows.column("short").to_numpy())
    return rows.select(["digest"]).filter(pa.array(np.asarray(hit)))


def digest_groups(digested: DataFrame) -> DataFrame:
    """``(digest, first_id, copies)`` of rows (doc_id, digest)."""
    return digested.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))


def mark_copies(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of both inputs (doc_id, text).

    Texts are equal when they agree after white-space runs become one space. Of equal texts in the
    snapshot, or only in the batch, the smallest doc_id stays; a copy in the snapshot always wins over the
    batch. NULL and empty texts are equal. Either input may be empty. Rows that repeat a doc_id are
    counted one by one, and each is marked as its doc_id is.
    """
    spark = batch.sparkSession
    stage = new_workspace(spark, "copies")
    both = snapshot.select("doc_id", "text", F.lit(True).alias("old")).unionByName(
        batch.select("doc_id", "text", F.lit(False).alias("old"))
    )
    both.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"), "old").write.parquet(f"{stage}/digests")
    digested = spark.read.parquet(f"{stage}/digests")

    old, new = digest_groups(digested.where("old")), digest_groups(digested.where("NOT old"))
    buckets = max(1, -(-digested.count() // BUCKET_ROWS))
    with_bucket = {"short": _short("digest"), "bucket": F.pmod(F.xxhash64("digest"), F.lit(buckets))}
    filters = old.withColumns(with_bucket).select("bucket", "short").groupBy("bucket").applyInArrow(_built, "bucket long, filter binary")
    filters.write.parquet(f"{stage}/filters")
    positives = (
        new.withColumns(with_bucket).select("digest", "short", "bucket").groupBy("bucket")
        .cogroup(spark.read.parquet(f"{stage}/filters").groupBy("bucket"))
        .applyInArrow(_screened, "digest binary")
    )
    matches = old.join(positives, "digest").join(
        new.select("digest", F.col("first_id").alias("new_id"), F.col("copies").alias("new_copies")), "digest"
    )
    matches.write.parquet(f"{stage}/matches")
    matches = spark.read.parquet(f"{stage}/matches")

    # Byte check of one text of each side; only these texts are moved.
    def texts(old: bool, id_column: str) -> DataFrame:
        wanted = matches.select("digest", F.col(id_column).alias("wanted"))
        side = both.where(F.col("old") == old).join(checked_broadcast(wanted), F.col("doc_id") == F.col("wanted"))
        return side.select("digest", normalised(F.col("text")).alias("text"))

    equal = texts(True, "first_id").join(texts(False, "new_id"), ["digest", "text"], "left_semi").select("digest").distinct()
    known = matches.join(equal, "digest", "left_semi").select(
        "digest", F.col("first_id").alias("keep_id"), F.col("new_copies"), (F.col("copies") + F.col("new_copies")).alias("group_size")
    )
    size = F.col("copies") + F.coalesce("new_copies", F.lit(0))
    groups = (
        old.join(known.select("digest", "new_copies"), "digest", "left")
        .select("digest", F.lit(True).alias("old"), F.col("first_id").alias("keep_id"), size.alias("group_size"))
        .unionByName(known.select("digest", F.lit(False).alias("old"), "keep_id", "group_size"))
        .unionByName(
            new.join(known, "digest", "left_anti")
            .select("digest", F.lit(False).alias("old"), F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"))
        )
    )
    return digested.join(groups, ["digest", "old"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
