"""Streaming metrics over the landed bus feed.

Each metric is a streaming query of its own, with its own checkpoint and sink, so it can be stopped and restarted
alone. Spark keeps one watermark for a whole query, which would drop the rows of a capture that runs behind another.
Here each capture closes its windows by its own event time instead: what is still open (partial sums, recent
positions, ticks and their commands) is a small table that every micro-batch reads, adds to and writes anew.

A micro-batch writes its results to ``batch_id=<n>`` and what is open to one of two folders in turn. A batch that is
retried, even after its first write, finds what the batch before it left and replaces its own results.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.sequence import carry_last_known
from lanewise.functions.stats import safe_ratio
from lanewise.operators.proximity import NEAR_COLLISION_M, near_pairs
from lanewise.operators.windows import (GRID_COLS, GRID_ROWS, SLIDE, WINDOW, WINDOW_SECONDS, WORLD_HEIGHT, WORLD_WIDTH,
                                        event_time, with_grid_cell)
from lanewise.streaming.landing import LATE_AFTER_MS, landed_schema
from lanewise.sources.files import make_folder
from lanewise.streaming.source import file_stream, run_to_end, trigger_kwargs

STALE_AFTER_MS = 250
#: Event time for which a tick can still be answered; a reply that comes later only counts for later ticks.
REPLIES_MS = 60_000
#: A capture that has sent nothing for so long, while others have, counts as over.
SILENT_S = 60
#: Batch id of the ticks that still wait when a feed has ended.
WAITING = 2_147_483_647


class Metric(NamedTuple):
    #: What a batch of landed messages adds to the open rows.
    new: Callable[[DataFrame], DataFrame]
    #: Results of the merged rows.
    results: Callable[[DataFrame], DataFrame]
    #: Open and new rows as one, with ``open``: whether later batches need the row.
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows.withColumn("open", F.lit(False))
    #: The table that all batches together make.
    read: Callable[[DataFrame], DataFrame] = lambda sink: sink.drop("batch_id")
    #: Results that a feed leaves when it ends.
    waiting: Callable[[DataFrame], DataFrame] | None = None


def _progress(rows: DataFrame) -> DataFrame:
    """Greatest event time of each capture."""
    return rows.groupBy(F.col("capture_id").alias("_capture")).agg(F.max("seen").alias("_latest"))


def _with_progress(rows: DataFrame, source: DataFrame) -> DataFrame:
    return (rows.join(_progress(source), F.col("capture_id") == F.col("_capture"))
            .withColumn("seen", F.col("_latest")).drop("_capture", "_latest"))


# ---------------------------------------------------------------- windows
def _window_sums(rows: DataFrame, landed: DataFrame, seen: str, keys: list[str], **sums: Column) -> DataFrame:
    """Partial windows of ``rows``, and for each capture a row without a window: how far it has come."""
    parts = rows.groupBy("capture_id", F.window(event_time(F.col("t")), WINDOW, SLIDE).alias("w"), *keys).agg(
        *[c.alias(name) for name, c in sums.items()])
    heard = landed.groupBy("capture_id").agg(F.max(seen).alias("seen"), F.max("ts").alias("heard")).withColumn("done", F.lit(None).cast("long"))
    return parts.unionByName(heard, allowMissingColumns=True)


def _merge_windows(keys: list[str], sums: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Add up partial windows; one is closed when its capture has come 10 s beyond its end.

    A capture that is over closes its last windows by the event time of the others. Should it go on after all,
    rows for those windows come too late.
    """

    def merge(rows: DataFrame) -> DataFrame:
        captures = rows.where("w is null").groupBy("capture_id").agg(*[F.max(c).alias(c) for c in ("seen", "heard", "done")])
        all_ = captures.agg(F.max("seen").alias("seen"), F.max("heard").alias("heard"))
        over = F.col("heard") < all_.select("heard").scalar() - SILENT_S
        captures = captures.select(F.col("capture_id").alias("_capture"), "heard", "done",
                                   F.when(over, all_.select("seen").scalar()).otherwise(F.col("seen")).alias("seen"))
        whole = rows.where("w is not null").groupBy("capture_id", "w", *keys).agg(*[F.sum(c).alias(c) for c in sums])
        end = F.unix_millis("w.end") + LATE_AFTER_MS
        whole = (whole.join(captures, F.col("capture_id") == F.col("_capture")).drop("_capture")
                 .where(F.col("done").isNull() | (end > F.col("done"))).withColumn("open", F.coalesce(end > F.col("seen"), F.lit(True))))
        reached = captures.select(F.col("_capture").alias("capture_id"), "seen", "heard", F.col("seen").alias("done"), F.lit(True).alias("open"))
        return whole.unionByName(reached, allowMissingColumns=True)

    return merge


def _closed(merged: DataFrame, *columns: str | Column) -> DataFrame:
    return merged.where("not open").select(
        "capture_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *columns)


def _speeds(landed: DataFrame) -> DataFrame:
    first = F.get("corridor", 0)
    rows = landed.where("valid_speed and not late_speed").select(
        "capture_id", "t", "speed", first["lane_id"].alias("lane_id"), first["speed_limit"].alias("speed_limit"))
    return _window_sums(rows.where("lane_id is not null and speed_limit > 0"), landed, "seen_speed", ["lane_id"],
                        n=F.count(F.lit(1)), speed=F.sum("speed"), speed_limit=F.sum("speed_limit"))


def _congestion(merged: DataFrame) -> DataFrame:
    speed, limit = F.col("speed") / F.col("n"), F.col("speed_limit") / F.col("n")
    return _closed(merged, "lane_id", "n", speed.alias("avg_speed"), limit.alias("avg_limit"),
                   (1.0 - safe_ratio(speed, limit)).alias("congestion_score"))


def _approaches(landed: DataFrame) -> DataFrame:
    rows = landed.where("valid_speed and not late_speed and has_junction and junction_at_edge <> ''").select(
        "capture_id", "t", F.col("junction_at_edge").alias("junction_edge"), "id")
    return _window_sums(rows, landed, "seen_speed", ["junction_edge", "id"], n=F.count(F.lit(1)))


def _throughput(merged: DataFrame) -> DataFrame:
    vehicles = merged.groupBy("capture_id", "w", "junction_edge", "open").agg(F.count("id").alias("vehicles"))
    return _closed(vehicles, "junction_edge", "vehicles", (F.col("vehicles") * 60.0 / WINDOW_SECONDS).alias("vehicles_per_min"))


def _samples(landed: DataFrame) -> DataFrame:
    vehicles = landed.where("valid_snap and not late_snap").select(
        "capture_id", "t", F.explode(F.arrays_zip(F.col("vehicles").alias("vehicle"), F.col("vehicle_xy_ok").alias("ok"))).alias("v"))
    rows = with_grid_cell(vehicles.where("v.ok").select("capture_id", "t", "v.vehicle.x", "v.vehicle.y"),
                          WORLD_WIDTH, WORLD_HEIGHT, GRID_COLS, GRID_ROWS)
    return _window_sums(rows, landed, "seen_snap", ["col", "row"], samples=F.count(F.lit(1)))


# ---------------------------------------------------------------- pairs
def _positions(landed: DataFrame) -> DataFrame:
    rows = landed.where("valid_pose and not late_pose")
    return rows.select("capture_id", "t", F.col("id").alias("vehicle_id"), "x", "y", F.get("corridor", 0)["lane_id"].alias("lane_id"),
                       "ts", "msg_id", F.col("seen_pose").alias("seen"), F.lit(True).alias("fresh")).where("lane_id is not null")


def _merge_positions(rows: DataFrame) -> DataFrame:
    """The earliest received copy of each position; positions stay while others of their tick can still come."""
    first = F.min(F.struct("ts", "msg_id", "x", "y", "lane_id", "fresh")).alias("first")
    once = rows.groupBy("capture_id", "t", "vehicle_id").agg(first).select("capture_id", "t", "vehicle_id", "first.*")
    return _with_progress(once, rows).withColumn("open", F.col("t") >= F.col("seen") - LATE_AFTER_MS)


def _near_collisions(merged: DataFrame) -> DataFrame:
    """Pairs with at least one new position, so that each pair is reported once and at once."""
    return near_pairs(merged, ["capture_id", "t", "lane_id"], NEAR_COLLISION_M, fresh="fresh").select(
        "capture_id", "t", "lane_id", "vehicle_a", "vehicle_b", "distance")


# ---------------------------------------------------------------- latest state
def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("capture_id", "vehicle_id").agg(
        F.max(F.struct("t", "msg_id", "x", "y", "heading", "speed")).alias("last")).select("capture_id", "vehicle_id", "last.*")


# ---------------------------------------------------------------- stale commands
def _ticks_and_commands(landed: DataFrame) -> DataFrame:
    """Ticks at even and commands at odd places, so that a command comes after the tick of its own time."""
    none = lambda kind: F.lit(None).cast(kind)
    both = landed.where("valid_tid and not late_tid or valid_cmd")
    command = F.when(F.col("valid_cmd"), F.struct("t", "msg_id", F.col("desired_accel").alias("accel"), F.col("desired_steer").alias("steer")))
    return both.select(
        "capture_id", F.col("id").alias("vehicle_id"), (F.col("t") * 2 + F.col("valid_cmd").cast("long")).alias("place"), "t",
        command.alias("command"), F.lit(False).alias("told"), none("long").alias("told_msg"),
        F.greatest("seen_tid", "seen_cmd").alias("seen"))


def _merge_commands(rows: DataFrame) -> DataFrame:
    """The command in force at each tick; a tick is told when its deadline has passed, and again if that command changes."""
    once = rows.groupBy("capture_id", "vehicle_id", "place", "t").agg(
        F.max_by("command", "command.msg_id").alias("command"), F.max("told").alias("told"), F.max("told_msg").alias("told_msg"))
    once = carry_last_known(once, ["capture_id", "vehicle_id"], "place", "command", "last", bucket=120_000)
    now = _with_progress(once, rows)
    tick, due = F.col("command").isNull(), F.col("t") <= F.col("seen") - STALE_AFTER_MS
    now = now.withColumn("news", tick & due & ~(F.col("told") & F.col("last.msg_id").eqNullSafe(F.col("told_msg"))))
    now = now.withColumn("waits", tick & ~due).withColumn("told", F.col("told") | (tick & due)).withColumn(
        "told_msg", F.when(F.col("told"), F.col("last.msg_id")))
    # of the commands that are too old to answer a tick, the last one stays in force
    old = F.col("t") < F.col("seen") - REPLIES_MS
    in_force = now.where(~tick & old).groupBy(F.col("capture_id").alias("_c"), F.col("vehicle_id").alias("_v")).agg(F.max("place").alias("_last"))
    return (now.join(in_force, (F.col("capture_id") == F.col("_c")) & (F.col("vehicle_id") == F.col("_v")), "left")
            .withColumn("open", ~old | F.coalesce(F.col("place") == F.col("_last"), F.lit(False))).drop("_c", "_v", "_last"))


def _applied(ticks: DataFrame) -> DataFrame:
    age = F.col("t") - F.col("last.t")
    stale = F.coalesce(age > STALE_AFTER_MS, F.lit(True))
    return ticks.select("capture_id", "vehicle_id", "t", age.alias("command_age_ms"), stale.alias("stale"),
                        F.when(stale, -2.0).otherwise(F.col("last.accel")).alias("applied_accel"),
                        F.when(stale, 0.0).otherwise(F.col("last.steer")).alias("applied_steer"))


def _last_told(sink: DataFrame) -> DataFrame:
    told = F.max_by(F.struct("command_age_ms", "stale", "applied_accel", "applied_steer"), "batch_id").alias("told")
    return sink.groupBy("capture_id", "vehicle_id", "t").agg(told).select("capture_id", "vehicle_id", "t", "told.*")


METRICS = {
    "congestion": Metric(_speeds, _congestion, _merge_windows(["lane_id"], ["n", "speed", "speed_limit"])),
    "junction_throughput": Metric(_approaches, _throughput, _merge_windows(["junction_edge", "id"], ["n"])),
    "density": Metric(_samples, lambda merged: _closed(merged, "col", "row", "samples"), _merge_windows(["col", "row"], ["samples"])),
    "near_collisions": Metric(_positions, _near_collisions, _merge_positions),
    "latest_state": Metric(
        lambda landed: _latest(landed.where("valid_full").withColumn("vehicle_id", F.col("id"))),
        lambda merged: merged.drop("open"), read=lambda sink: _latest(sink).drop("msg_id")),
    "stale_commands": Metric(_ticks_and_commands, lambda merged: _applied(merged.where("news")), _merge_commands, _last_told,
                             lambda merged: _applied(merged.where("waits"))),
}


def start_metric(spark: SparkSession, name: str, landed_dir: str, out_dir: str, once: bool = True) -> StreamingQuery:
    """Start one metric on the landed feed: results in ``out_dir/<name>``, its own checkpoint beside them.

    Reads a table with ``read_metric``. With ``once`` the query ends with the feed but is still running on return.
    """
    metric, sink = METRICS[name], os.path.join(out_dir, name)
    still_open = os.path.join(out_dir, "_open", name)
    make_folder(spark, os.path.join(landed_dir, "messages"))
    landed = file_stream(spark, os.path.join(landed_dir, "messages"), landed_schema(spark))

    def process(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{still_open}/{(batch_id + k) % 2}" for k in (1, 0))
        rows = metric.new(batch)
        if batch_id:
            kept = batch.sparkSession.read.parquet(before).where("open")
            if "fresh" in kept.columns:
                kept = kept.withColumn("fresh", F.lit(False))
            rows = rows.unionByName(kept.select(*rows.columns))
        # merging reads these rows several times; without a copy each time would read the whole batch again
        rows.write.mode("overwrite").parquet(f"{still_open}/merging")
        rows = batch.sparkSession.read.schema(rows.schema).parquet(f"{still_open}/merging")
        metric.merge(rows).write.mode("overwrite").parquet(after)
        merged = batch.sparkSession.read.parquet(after)
        metric.results(merged).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if metric.waiting:
            # a live feed reports these later; a batch that goes on from here replaces them
            waiting = metric.waiting(merged) if once else metric.waiting(merged).limit(0)
            waiting.write.mode("overwrite").parquet(f"{sink}/batch_id={WAITING}")

    return (landed.writeStream.foreachBatch(process).queryName(f"{name} {os.urandom(4).hex()}")
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name)).trigger(**trigger_kwargs(once)).start())


def run_metric(spark: SparkSession, name: str, landed_dir: str, out_dir: str) -> DataFrame:
    """Run one metric over everything landed so far and return its table."""
    run_to_end(start_metric(spark, name, landed_dir, out_dir))
    return read_metric(spark, name, out_dir)


def read_metric(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """A metric's results so far."""
    metric = METRICS[name]
    none = metric.results(metric.merge(metric.new(spark.createDataFrame([], landed_schema(spark)))))
    sink = os.path.join(out_dir, name)
    make_folder(spark, sink)
    return metric.read(spark.read.schema(none.withColumn("batch_id", F.lit(0)).schema).parquet(sink))


def recent_windows(congestion: DataFrame, k: int = 5) -> DataFrame:
    """Rows of the k latest closed windows per capture (by window end, event time)."""
    from pyspark.sql import Window

    ends = congestion.select("capture_id", "window_end").distinct()
    w = Window.partitionBy("capture_id").orderBy(F.col("window_end").desc())
    ranked = ends.withColumn("rank_from_latest", F.dense_rank().over(w).cast("int")).where(F.col("rank_from_latest") <= k)
    return congestion.join(ranked, ["capture_id", "window_end"]).select(
        "capture_id", "window_start", "window_end", "lane_id", "n", "avg_speed", "avg_limit", "congestion_score",
        "rank_from_latest",
    )
