"""Clusters from bit planes against plain whole-number arithmetic."""

import hashlib
import math
import random

import numpy as np
import pytest

from lanewise.llm.centroids import cluster, dot, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plainly(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c for j, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    sums = [sum(d for _, c, d in found if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sums[c], sum(sums), names[c]) for i, c, d in found)


def test_planes_give_exact_dot_products():
    r = np.random.default_rng(1)
    a, b = r.integers(0, 1 << 13, (50, 64)), r.integers(0, 1 << 13, (1, 64))
    assert (dot(to_planes(a, 13), to_planes(b, 13)) == (a * b).sum(axis=1)).all()


def test_clusters_match_plain_arithmetic(spark):
    r = random.Random(4)
    centres = [[r.uniform(-0.5, 0.5) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + r.gauss(0, 0.1) for x in centres[i % 5]]) for i in range(150)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # a hot vector
    rows += [(2000, None), (2001, [0.5] * 63), (2002, [None] + [0.1] * 63), (2003, [math.nan] * 64), (2004, [math.inf] + [0.0] * 63), (2005, [])]
    rows += [(7, rows[7][1])]
    table = spark.createDataFrame([(*x, "a") for x in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, cluster(table).collect())) == plainly(rows)
    few = rows[:3]
    assert sorted(map(tuple, cluster(spark.createDataFrame([(*x, "a") for x in few], SCHEMA)).collect())) == plainly(few)
    assert cluster(table.limit(0)).count() == 0


def test_components_too_far_apart_are_refused(spark):
    with pytest.raises(ValueError, match="span"):
        cluster(spark.createDataFrame([(1, [0.0] * 63 + [1e30], "a")], SCHEMA))
