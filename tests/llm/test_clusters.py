"""Clusters of embeddings against a plain version with Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from unbundler.llm import bit_planes
from unbundler.llm.tables import let_workers_import


def plain_clusters(vectors: dict, centroids: int, rounds: int) -> dict:
    """The same clusters by loops over components."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    means = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:centroids]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, m)), k) for k, m in enumerate(means)) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(means)):
            own = [points[i] for i in points if found[i][1] == k]
            means[k] = [sum(c) // len(own) for c in zip(*own)] if own else means[k]
    found = assign()
    total = sum(d for d, _ in found.values())
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    return {i: (k, d, sum(e for e, j in found.values() if j == k), total, digests[k]) for i, (d, k) in found.items()}


@pytest.mark.parametrize("spread", [0.3, 40.0])
def test_clusters_equal_a_plain_version(spark, spread):
    let_workers_import(spark)
    draw = random.Random(5)
    middles = [[draw.uniform(-spread, spread) for _ in range(64)] for _ in range(3)]
    # Single precision, as stored; three vectors are equal, and one is far smaller than the rest.
    vectors = {i: [float(np.float32(x + draw.gauss(0, spread / 4))) for x in middles[i % 3]] for i in range(150)}
    vectors |= {200: vectors[0], 201: vectors[0], 202: [0.0] * 64, 203: [-1e-5] * 64}
    left_out = [(300, None), (301, []), (302, [0.5] * 63), (303, [0.5] * 65), (304, [0.5] * 63 + [None]), (305, [float("nan")] * 64), (306, [float("inf")] + [0.0] * 63)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *left_out]], "vec_id long, embedding array<float>, cluster string")
    got = {r.vec_id: tuple(r)[1:] for r in bit_planes.cluster_vectors(rows.repartition(3), centroids=5, rounds=4).collect()}
    assert got == plain_clusters(vectors, 5, 4)


def test_few_and_no_vectors(spark):
    let_workers_import(spark)
    rows = spark.createDataFrame([(1, [0.25] * 64), (1, [0.25] * 64), (None, [0.75] * 64)], "vec_id long, embedding array<float>")
    got = bit_planes.cluster_vectors(rows).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0} and {r.inertia for r in got} == {0}
    assert bit_planes.cluster_vectors(rows.limit(0)).count() == 0


def test_too_large_components_are_an_error(spark):
    let_workers_import(spark)
    rows = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="components must be smaller than 131072"):
        bit_planes.cluster_vectors(rows)


def test_planes_round_trip():
    values = np.random.default_rng(1).integers(-500, 400, (20, 64))
    planes = bit_planes.to_planes(values, 10)
    assert (bit_planes.from_planes(planes) == values).all()
    assert (bit_planes.dot_products(planes, planes[3]) == values @ values[3]).all()
