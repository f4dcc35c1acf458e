"""All streaming metrics on one feed, started and supervised by one job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.streaming.landing import land
from lanewise.streaming.metrics import read_metric, start_metric

LIVE_METRICS = ("congestion", "junction_throughput", "density", "near_collisions")


class MetricFailed(RuntimeError):
    """One of the queries stopped with an error; the others were stopped."""


def supervise(queries: dict[str, StreamingQuery]) -> None:
    """Wait until all queries have ended. If one fails, stop the others and raise its error."""
    try:
        while any([q.isActive for q in queries.values()]):
            for name, query in queries.items():
                if query.exception() is not None:
                    break
                query.awaitTermination(1)
        failed = {name: q.exception() for name, q in queries.items() if q.exception() is not None}
    except Exception as error:  # awaitTermination raises the query's own error
        failed = {name: q.exception() or error for name, q in queries.items() if not q.isActive and q.exception() is not None} or {"": error}
    finally:
        for query in queries.values():
            query.stop()
    for name, error in failed.items():
        raise MetricFailed(f"{name}: {error}")


def run_live(feed: DataFrame, out_dir: str, once: bool = False, metrics: tuple[str, ...] = LIVE_METRICS) -> None:
    """Land ``feed`` and keep all metrics up to date until they are stopped, or with ``once`` until the feed ends.

    ``feed`` is any stream with the columns of a bus capture. Each metric has its own sink and checkpoint under
    ``out_dir``; the job can be stopped at any point and started again on the same folder.
    """
    spark = feed.sparkSession
    queries = {}
    landing = land(feed, os.path.join(out_dir, "landed"), once=once)
    if not once:
        queries["landing"] = landing
    for name in metrics:
        queries[name] = start_metric(spark, name, os.path.join(out_dir, "landed"), os.path.join(out_dir, "metrics"), once)
    supervise(queries)


def written(spark: SparkSession, out_dir: str, metrics: tuple[str, ...] = LIVE_METRICS) -> DataFrame:
    """One row per metric: rows and distinct captures in its sink, 0 if it has none."""
    counts = [read_metric(spark, name, os.path.join(out_dir, "metrics")).agg(
        F.lit(f"stream_{name}").alias("metric"), F.count(F.lit(1)).alias("rows"), F.count_distinct("capture_id").alias("captures"))
        for name in metrics]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
