"""Connected components of a link table: joins and grouped minima until what is left fits one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from unbundler.session import drop_workspace, new_workspace

# So many links (16 bytes each) are solved in one task at once.
LINKS_PER_TASK = 1_000_000


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of the task's links (a, b): every component takes the smallest label next to it, until none is smaller."""
    rows = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
    if not rows:
        return
    nodes, ends = np.unique(np.concatenate([np.concatenate(side) for side in zip(*rows)]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, before[a], before[b])
        np.minimum.at(label, before[b], before[a])
        while (label[label] != label).any():
            label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "component"])


def connected_components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``; a component is named by its smallest node.

    While there are more than ``links_per_task`` links, two steps alternate: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The links shrink to stars in a few passes, also for
    long chains. Only the first step can meet a node with very many links, so only its minima are written before
    they are joined: Spark can split such a node over several tasks when the join reads plain tables. What a pass
    wrote is deleted after the next one. Links with a NULL end are ignored; an empty table gives an empty result.
    """
    spark, stage = edges.sparkSession, new_workspace(edges.sparkSession, "components")

    def written(links: DataFrame, name: str) -> tuple[DataFrame, dict]:
        """The links as a table, and sums that tell whether they changed."""
        seen = Observation()
        links.observe(
            seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")).alias("s")
        ).write.parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}"), seen.get

    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    links, state = written(pairs.distinct(), "links_0")
    number, before = 0, None
    while state["n"] > links_per_task and state != before:
        number, before = number + 1, state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _smallest(both).write.parquet(f"{stage}/smallest_{number}")
        handed = both.join(spark.read.parquet(f"{stage}/smallest_{number}"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        handed, _ = written(handed.where("a != b").distinct(), f"handed_{number}")
        smallest = _smallest(handed)
        moved = handed.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))
        links, state = written(moved.where("a != b").distinct(), f"links_{number}")
        for done in (f"links_{number - 1}", f"smallest_{number}", f"handed_{number}"):
            drop_workspace(spark, f"{stage}/{done}")
    if state["n"] <= links_per_task:
        links.coalesce(1).mapInArrow(_solved, "node long, component long").write.parquet(f"{stage}/solved")
        return spark.read.parquet(f"{stage}/solved")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _smallest(links: DataFrame) -> DataFrame:
    """``(a, low)``: the smallest of each ``a`` and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
