"""Exact centroid clustering of whole-number vectors held as bit planes.

Every component is scaled, floored and shifted to a number from 0 up. Bit i of all 64 components then fills one
64-bit word, plane i, and the dot product of two vectors is the sum over pairs of planes of
2**(i+j) * popcount(plane_i & plane_j). Nothing is rounded, so results don't depend on partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.session import parked

WIDTH = 64
SCALE = 1024
#: Bits of a component beyond which a squared distance might not fit a 64-bit integer.
MOST_BITS = 28


def to_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """(rows, bits) words from (rows, 64) whole numbers from 0 up to 2**bits - 1."""
    places = np.arange(WIDTH, dtype=np.uint64)
    numbers = numbers.astype(np.uint64)
    return np.stack([np.bitwise_or.reduce(((numbers >> np.uint64(i)) & np.uint64(1)) << places, axis=1)
                     for i in range(bits)], axis=1)


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products of all rows with ``other``, one vector's planes or as many rows."""
    total = np.zeros(len(planes), np.int64)
    other = np.broadcast_to(other, planes.shape)
    for i in range(planes.shape[1]):
        for j in range(planes.shape[1]):
            total += np.bitwise_count(planes[:, i] & other[:, j]).astype(np.int64) << (i + j)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid for each row; ties go to the smaller number."""
    own = dot(planes, planes)
    far = np.stack([own + dot(c[None, :], c[None, :]) - 2 * dot(planes, c) for c in centroids], axis=1)
    found = far.argmin(axis=1)
    return found, far[np.arange(len(far)), found]


def _planes_of(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    joined = b"".join(batch.column("planes").to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, bits)


def _packed(vectors: DataFrame, low: int, bits: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            planes = [row.tobytes() for row in to_planes(numbers - low, bits)]
            yield pa.record_batch([batch.column("vec_id"), pa.array(planes, pa.binary())], ["vec_id", "planes"])

    return vectors.select("vec_id", "numbers").mapInArrow(pack, "vec_id long, planes binary")


def _sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each cluster with vectors their number and componentwise sums: at most 64 numbers a cluster."""
    bits = centroids.shape[1]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centroids)
        count, total = np.zeros(k, np.int64), np.zeros((k, WIDTH), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            planes = _planes_of(batch, bits)
            found, _ = nearest(planes, centroids)
            chosen = (found[None, :] == np.arange(k)[:, None]).astype(np.float64)
            count += chosen.sum(axis=1).astype(np.int64)
            for i in range(bits):
                ones = np.unpackbits(np.ascontiguousarray(planes[:, i]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                total += (chosen @ ones).astype(np.int64) << i
        yield pa.record_batch([pa.array(range(k), pa.int32()), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))],
                              ["cluster", "n", "total"])

    parts = packed.mapInArrow(add, "cluster int, n long, total array<long>").where("n > 0")
    places = parts.select("cluster", "n", F.posexplode("total").alias("place", "value"))
    rows = places.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    out: dict[int, tuple[int, list[int]]] = {}
    for row in rows.orderBy("cluster", "place").collect():
        out.setdefault(row.cluster, (row.n, []))[1].append(int(row.value))
    return out


def cluster(embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """Nearest of ``k`` centroids for every vector of ``embeddings`` (vec_id, embedding).

    Vectors without exactly 64 components, or with a null or non-finite one, are left out. A component x counts as
    floor(1024 * x). The first centroids are the vectors whose ``seed:vec_id`` has the least sha256; each round moves
    every centroid that has vectors to their mean, rounded down. Returns vec_id, cluster, distance (squared),
    cluster_inertia, inertia and centroid_sha256.

    Repeated rows count each; rows that share a vec_id are told apart by their components when centroids are chosen.
    With fewer than ``k`` vectors each starts a cluster; an empty table gives no rows. Other columns are ignored.
    Raises ValueError for components so far apart that a squared distance might not fit a long.
    """
    spark = embeddings.sparkSession
    x = F.col("embedding")
    sound = (F.size(x) == WIDTH) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = embeddings.where(sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("numbers"))
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    span = embeddings.where(sound).agg(F.min(F.array_min(x)).alias("low"), F.max(F.array_max(x)).alias("high")).first()
    if span.low is None:
        return spark.createDataFrame([], schema)
    low, high = (int(np.floor(float(v) * SCALE)) for v in span)
    bits = max(1, (high - low).bit_length())
    if bits > MOST_BITS:
        raise ValueError(f"components span {bits} bits; squared distances are exact up to {MOST_BITS}")

    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(name.alias("name"), "numbers").orderBy("name", "numbers").limit(k).collect()
    centroids = [[v - low for v in row.numbers] for row in first]
    packed = parked(_packed(vectors, low, bits), "bit-planes")
    for _ in range(rounds):
        moved = list(centroids)
        for number, (n, total) in _sums(packed, to_planes(np.array(centroids), bits)).items():
            moved[number] = [value // n for value in total]
        if moved == centroids:
            break  # further rounds would change nothing
        centroids = moved

    last = to_planes(np.array(centroids), bits)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distance = nearest(_planes_of(batch, bits), last)
                yield pa.record_batch([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                                      ["vec_id", "cluster", "distance"])

    assigned = parked(packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.s) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    names = [hashlib.sha256(",".join(str(v + low) for v in c).encode()).hexdigest() for c in centroids]
    facts = F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("s"), F.lit(names[i]).alias("name"))
                      for i in range(len(centroids))])[F.col("cluster")]
    return assigned.select("vec_id", "cluster", "distance", facts["s"].alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), facts["name"].alias("centroid_sha256"))
