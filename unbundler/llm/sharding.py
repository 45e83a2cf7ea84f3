"""Deal documents into numbered shards by jump consistent hashing.

The document id and the number of shards alone decide the shard. No table of the ring is kept, and
adding a shard moves just the rows that the new shard takes in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from unbundler.llm.words import mix

# Rows that one task numbers, about.
SLOT_ROWS = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each 64-bit key."""
    keys = mix(keys.astype(np.uint64))
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        with np.errstate(over="ignore"):
            keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * ((1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a whole-number key; NULL counts as 0."""

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(values.to_numpy(np.int64), shards).astype(np.int32))

    return place(F.coalesce(key.cast("long"), F.lit(0).cast("long")))


def deal(documents: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``documents`` (doc_id, text).

    ``size`` is the text's length in UTF-8 bytes plus one; NULL counts as empty. ``slot`` numbers the rows
    of each shard from 0 without gaps. ``grown_shard`` is the row's shard if there were one more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
    )
    rows = rows.withColumns({"shard": shard_of(F.col("doc_id"), shards), "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
    parts = max(1, -(-documents.count() // (SLOT_ROWS * shards)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    # Each part of a shard is numbered by itself, after as many slots as the parts before it fill.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    placed = rows.withColumn("at", F.row_number().over(order) - 1).join(offsets, ["shard", "part"])
    return placed.select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("at") + F.col("offset")).cast("long").alias("slot"), "grown_shard"
    )
