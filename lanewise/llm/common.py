"""Helpers the text operators share: intermediate tables, checked broadcasts, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.session import parked

#: Rows of a few numbers each that may be broadcast; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000
#: Rows with whole texts that Python gets at a time.
ROWS_AT_ONCE = 2500


def light(df: DataFrame) -> DataFrame:
    """A broadcast hint for narrow rows, if there are few enough; else ``df`` as it is.

    ``df`` must be cheap to count, such as a parked table.
    """
    few = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(df) if few else df.hint("merge")


def hand_over_fewer(spark: SparkSession) -> None:
    """Let the session give Python at most ROWS_AT_ONCE rows at a time from now on.

    Spark's default suits narrow rows; as many whole texts would fill the memory of executors and their Python
    workers several times over. A lower setting stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_AT_ONCE:
        spark.conf.set(key, ROWS_AT_ONCE)


def deal(spark: SparkSession) -> int:
    """Partitions for work that Python does on whole partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def text_chunks(texts: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts as UTF-8, each of about ``limit`` bytes or one long text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    held, size, first = [], 0, 0
    for i in range(len(texts)):
        text = texts[i].as_buffer()
        held.append(text.to_pybytes() if text is not None else b"")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def text_slices(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose texts have about ``limit`` bytes, or one long text."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())).to_pylist()
    first = done = 0
    for i, end in enumerate(ends):
        if end - done >= limit or i == len(ends) - 1:
            yield batch.slice(first, i + 1 - first)
            first, done = i + 1, end
    pa.default_memory_pool().release_unused()


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of a stream sorted by ``keys``, as one table for each run of equal keys.

    Only for keys whose runs are bounded by construction.
    """
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        marks = list(zip(*columns))
        start = 0
        for i, mark in enumerate(marks):
            if mark != last:
                if i > start:
                    rest.append(batch.slice(start, i - start))
                if rest:
                    yield pa.Table.from_batches(rest)
                rest, start, last = [], i, mark
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for links (a, b); component is the least node that links reach.

    Every round hands each node the least label among its neighbours and then that
    label's own label, so long chains halve. Labels are parked after each round;
    nothing is gathered per node but a minimum.
    """
    both = parked(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), f"{name}-links")
    labels = parked(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), name)
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("least")))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        found = parked(lower.join(ahead, "via")
                       .select("node", F.least("via", "next").alias("component"),
                               (F.least("via", "next") < F.col("old")).alias("moved")), name)
        labels = found.select("node", "component")
        if found.where("moved").isEmpty():
            return labels
