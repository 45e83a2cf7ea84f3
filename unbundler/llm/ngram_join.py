"""Link documents that share most of their word shingles, and name the groups that the links form.

Documents with equal shingle sets collapse into one representative. Representatives that agree on
one of ``BANDS`` keys, each made of ``ROWS`` minimum hashes, are drawn into one cluster of similar
documents. A cluster of at most ``GROUP`` documents is one group, in which all shared shingles are counted.

A larger cluster becomes a token-group matrix. Its documents are dealt into groups of similar ones, by their smallest
shingle hash, and each group keeps the union of its members' shingles as a table. First every group is
compared within itself and with the cluster's most typical document. Documents that this leaves outside the main
component then look for other groups. A link needs three quarters of a document's shingles, so any quarter
of them and one more holds a shared one: a group whose union has none of the document's rarest quarter can't hold a
link and stays closed. The others are opened, and there the links are counted exactly. So a large group of near
copies costs work in proportion to its size, as does a large cluster that only shares boilerplate.

Two documents that link miss each other in all keys with a chance below 4e-8 at the threshold
and 1e-11 at a similarity of 0.8; counts and links are otherwise exact (64-bit shingle hashes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unbundler.llm.components import connected_components
from unbundler.llm.words import chunks, mix, shingles_of, words_of
from unbundler.operators.ids import assign_consecutive_ids
from unbundler.operators.joins import checked_broadcast
from unbundler.session import drop_workspace, new_workspace

SHINGLE_WORDS = 5
# A link needs 100 * shared >= SIMILARITY * union.
SIMILARITY = 75
BANDS = 64
ROWS = 5
GROUP = 256
# Cells of the document-by-shingle matrix that are multiplied at once.
_CELLS = 8_000_000

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def _prints(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Two 64-bit fingerprints of each text's shingle set; zero for an empty set."""
    full = np.flatnonzero(np.diff(first))
    prints = np.zeros((2, len(first) - 1), np.uint64)
    if len(full):
        with np.errstate(over="ignore"):
            prints[0, full] = np.add.reduceat(mix(values), first[:-1][full])
            prints[1, full] = np.bitwise_xor.reduceat(mix(values + np.uint64(7)), first[:-1][full])
    return prints.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, two set fingerprints and the band keys of each document."""
    for batch in batches:
        for start, end in chunks(batch.column(1)):
            part = batch.slice(start, end - start)
            values, first = shingles_of(words_of(part.column(1)), SHINGLE_WORDS)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), BANDS), np.uint64)
            prints = _prints(values, first)
            if len(full):
                at = first[:-1][full]
                with np.errstate(over="ignore"):
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    for band in range(BANDS):
                        key = np.full(len(full), band + 1, np.uint64)
                        for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
                            key = mix(key + np.minimum.reduceat(short * factor, at).astype(np.uint64))
                        keys[:, band] = key
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(prints[0]),
                    pa.array(prints[1]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "keys"],
            )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, cluster, shingles) of rows (node, cluster, print_a, text) whose text has that fingerprint."""
    for batch in batches:
        for start, end in chunks(batch.column(3)):
            part = batch.slice(start, end - start)
            values, first = shingles_of(words_of(part.column(3)), SHINGLE_WORDS)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
            rows = pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], names=["node", "cluster", "shingles"])
            yield rows.filter(pa.array(_prints(values, first)[0] == part.column(2).to_numpy()))


def _links(ids: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the documents of one group, and those that ask to join it, as a few (id, id) pairs.

    The pairs connect the same documents as all links of the group do.
    """
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, token, holders = np.unique(values, return_inverse=True, return_counts=True)
    shared = holders[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    # The union bound: what a document shares with all others together must reach the threshold.
    open_ = np.bincount(owner, minlength=len(ids)) * 100 >= SIMILARITY * sizes
    kept = open_[owner]
    owner, token = np.cumsum(open_)[owner[kept]] - 1, token[kept]
    ids, sizes = ids[open_], sizes[open_]
    if len(ids) < 2:
        return ids[:0], ids[:0]
    counts = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    width = max(1, _CELLS // len(ids))
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        block = np.zeros((len(ids), min(width, int(token[-1]) + 1 - low)), np.float32)
        block[owner[a:b], token[a:b] - low] = 1
        counts += block @ block.T
    counts = np.rint(counts).astype(np.int64)
    linked = 100 * counts >= SIMILARITY * (sizes[:, None] + sizes[None, :] - counts)
    label = np.arange(len(ids))
    while True:
        lowest = np.where(linked, label[None, :], len(ids)).min(axis=1)
        lowest = np.minimum(lowest, label)[np.minimum(lowest, label)]
        if (lowest == label).all():
            break
        label = lowest
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of groups that arrive as consecutive rows (group, node, shingles); one group is held at a time."""

    def solved(tables: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(tables).combine_chunks()
        lists = rows.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        bounds = lists.offsets.to_numpy()
        values = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        a, b = _links(rows.column("node").to_numpy(), np.diff(bounds).astype(np.int64), values)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        for low, high in zip(cuts, cuts[1:]):
            if held and group[low] != last:
                yield solved(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = group[low]
    if held:
        yield solved(held)


def _links_of_groups(rows: DataFrame) -> DataFrame:
    """Links ``(a, b)`` within the groups of ``rows`` (group, node, shingles); in each group ``b`` is the smallest node that ``a`` reaches."""
    dealt = rows.repartition("group").sortWithinPartitions("group", "node")
    return dealt.select("group", "node", "shingles").mapInArrow(_group_links, "a long, b long")


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def link_similar(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach. Null, empty and wordless texts have no
    shingles and link with nothing. Equal texts always share a component. Rows that repeat a doc_id
    are answered row by row. A NULL doc_id gets a component only by equality with other texts.
    """
    stage = new_workspace(documents.sparkSession, "similar")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = _written(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"), f"{stage}/signatures"
    )
    # Every distinct shingle set is one node of the link search.
    same = ["n_shingles", "print_a", "print_b"]
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    sets = _written(sets.withColumn("node", F.monotonically_increasing_id()), f"{stage}/sets")

    keys = signed.join(sets, [*same, "doc_id"]).select("node", F.explode("keys").alias("key"))
    # Written before the join, so that Spark can split a key of very many documents over several tasks.
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    leaders = _written(leaders, f"{stage}/leaders")
    # Typical documents share their keys with many others.
    candidates = _written(
        keys.join(leaders.hint("shuffle_hash"), "key").groupBy("node", "leader").agg(F.sum("size").alias("weight")), f"{stage}/candidates"
    )
    drop_workspace(documents.sparkSession, f"{stage}/leaders")
    clusters = connected_components(candidates.select(F.col("node").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("component", "cluster")

    placed = clusters.join(sets.select("node", "doc_id", "print_a"), "node")
    members = _written(
        texts.join(placed, "doc_id").select("node", "cluster", "print_a", "text").mapInArrow(_shingle_rows, "node long, cluster long, shingles array<long>"),
        f"{stage}/members",
    )
    large = _written(clusters.groupBy("cluster").count().where(F.col("count") > GROUP).select("cluster"), f"{stage}/large")
    if large.isEmpty():
        links = _links_of_groups(members.withColumnRenamed("cluster", "group"))
    else:
        large = checked_broadcast(large)
        small = members.join(large, "cluster", "left_anti").withColumnRenamed("cluster", "group")
        weights = candidates.groupBy("node").agg(F.sum("weight").alias("weight"))
        links = _links_of_groups(small).unionByName(_matrix_links(members.join(large, "cluster", "left_semi").dropDuplicates(["node"]), weights, stage))
    links = _written(links, f"{stage}/links")

    # Each component goes by its smallest document.
    linked = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
    linked = linked.join(sets.select("node", "doc_id"), "node")
    names = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = sets.join(linked.join(names, "component").select("node", "component_id"), "node", "left").select(
        *same, F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return signed.drop("keys").join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _matrix_links(members: DataFrame, weights: DataFrame, stage: str) -> DataFrame:
    """Links ``(a, b)`` of large clusters, where ``b`` is the smallest node that ``a`` reaches; ``members`` has node, cluster and shingles."""
    lowest = members.select("node", "cluster", F.get("shingles", F.lit(0)).alias("lowest"))
    numbered = assign_consecutive_ids(lowest, [F.col("cluster"), F.col("lowest"), F.col("node")], 0, "number")
    parts = numbered.select("node", F.floor(F.col("number") / GROUP).alias("part"))
    members = _written(members.join(parts, "node"), f"{stage}/matrix")

    typical = members.join(weights, "node").groupBy("cluster").agg(F.max_by("node", F.struct("weight", "node")).alias("node"))
    everywhere = members.select("cluster", "part").distinct().join(
        members.join(typical.select("node"), "node", "left_semi").select("cluster", "node", "shingles"), "cluster"
    )
    group = F.xxhash64("cluster", "part").alias("group")
    within = members.select(group, "node", "shingles").unionByName(everywhere.select(group, "node", "shingles")).dropDuplicates(["group", "node"])
    links = connected_components(_written(_links_of_groups(within), f"{stage}/links_within"))

    labelled = members.join(links, "node", "left").withColumn("label", F.coalesce("component", "node"))
    main = labelled.groupBy("cluster", "label").count().groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    asking = labelled.join(main, "cluster").where("label != main").select("cluster", "part", "node", "shingles")
    opened = _opened_groups(members, asking, stage)

    # Askers go in blocks, so that no task holds more than a group and about as many askers.
    blocks = opened.groupBy("cluster", "part").agg(F.ceil(F.count(F.lit(1)) / F.lit(GROUP)).alias("blocks"))
    asks = (
        opened.join(blocks, ["cluster", "part"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .join(members.select("node", "shingles"), "node").select("cluster", "part", "block", "node", "shingles")
    )
    hosts = members.join(blocks, ["cluster", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = hosts.select(*asks.columns).unionByName(asks).select(F.xxhash64("cluster", "part", "block").alias("group"), "node", "shingles")
    across = _written(_links_of_groups(rows), f"{stage}/links_across")
    if not across.isEmpty():
        links = connected_components(across.unionByName(links.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return links.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def _opened_groups(members: DataFrame, asking: DataFrame, stage: str) -> DataFrame:
    """``(cluster, part, node)``: the groups whose union of shingles can hold a link of an asking document."""
    token = F.explode("shingles").alias("token")
    unions = _written(members.select("cluster", "part", token).distinct(), f"{stage}/unions")
    spread = _written(unions.groupBy("cluster", "token").agg(F.count(F.lit(1)).alias("groups")), f"{stage}/spread")
    enough = F.floor(F.size("found") * (100 - SIMILARITY) / 100).cast("int") + 1
    rarest = (
        asking.select("cluster", "part", "node", token).join(spread, ["cluster", "token"])
        .groupBy("cluster", "part", "node").agg(F.array_sort(F.collect_list(F.struct("groups", "token"))).alias("found"))
        .select("cluster", F.col("part").alias("own"), "node", F.explode(F.slice("found", F.lit(1), enough)).alias("x"))
        # A shingle that one group has is the document's own.
        .where("x.groups > 1").select("cluster", "own", "node", F.col("x.token").alias("token"))
    )
    return _written(
        rarest.join(unions, ["cluster", "token"]).where("part != own").select("cluster", "part", "node").distinct(), f"{stage}/opened"
    )
