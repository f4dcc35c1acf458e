"""Windowed traffic metrics over recorded telemetry (batch twins of the streaming metrics).

The same column logic feeds :mod:`lanewise.streaming.metrics`; here every row
counts (no lateness rule) and distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.geometry import grid_cell
from lanewise.functions.stats import safe_ratio
from lanewise.sources.recorded import blank_to_null, dedup_observations, dedup_snapshots, zero_to_null

WINDOW = "10 seconds"
SLIDE = "5 seconds"
WINDOW_SECONDS = 10

#: World extent (m) and density grid of the default map.
WORLD_WIDTH = 500.0
WORLD_HEIGHT = 281.0
GRID_COLS = 50
GRID_ROWS = 28


def event_time(t: Column) -> Column:
    """Epoch milliseconds -> UTC timestamp."""
    return F.timestamp_millis(t)


def sliding(ts: Column, window: str = WINDOW, slide: str = SLIDE) -> Column:
    """Epoch-aligned sliding window; a row belongs to every window covering it."""
    return F.window(ts, window, slide)


def congestion_columns(avg_speed: Column, avg_limit: Column) -> Column:
    """1 - avg_speed / avg_limit."""
    return F.lit(1.0) - safe_ratio(avg_speed, avg_limit)


def congestion_windows(obs: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Per (run_id, window, lane_id): n, avg speed, avg limit, congestion score."""
    d = dedup_observations(obs, ["speed", "lane_id", "speed_limit"])
    d = d.select(
        "run_id",
        event_time(F.col("t")).alias("event_time"),
        blank_to_null(F.col("lane_id")).alias("lane_id"),
        zero_to_null(F.col("speed_limit")).alias("speed_limit"),
        "speed",
    ).where(F.col("lane_id").isNotNull() & (F.col("speed_limit") > 0))
    agg = d.groupBy("run_id", sliding(F.col("event_time"), window, slide).alias("w"), "lane_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("speed").alias("avg_speed"),
        F.avg("speed_limit").alias("avg_limit"),
    )
    return agg.select(
        "run_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "lane_id",
        "n",
        "avg_speed",
        "avg_limit",
        congestion_columns(F.col("avg_speed"), F.col("avg_limit")).alias("congestion_score"),
    )


def _junction_ticks(obs: DataFrame) -> DataFrame:
    """Ticks with a fork ahead and a known approach lane (copies of a tick are harmless here)."""
    return obs.where(
        F.col("at_junction") & F.col("junction_edge").isNotNull() & (F.col("junction_edge") != "")
    ).select("run_id", "vehicle_id", "t", "junction_edge")


def junction_throughput_windows(obs: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Exact distinct vehicles per (run_id, sliding window, junction approach lane).

    Distinct (window, lane, vehicle) first, then a count: two partial aggregations,
    no per-group set in memory.
    """
    j = _junction_ticks(obs)
    per_vehicle = (
        j.groupBy("run_id", sliding(event_time(F.col("t")), window, slide).alias("w"), "junction_edge", "vehicle_id")
        .agg(F.count(F.lit(1)).alias("_ticks"))
    )
    agg = per_vehicle.groupBy("run_id", "w", "junction_edge").agg(F.count(F.lit(1)).alias("vehicles"))
    return agg.select(
        "run_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "junction_edge",
        "vehicles",
        (F.col("vehicles") * F.lit(60.0) / F.lit(float(WINDOW_SECONDS))).alias("vehicles_per_min"),
    )


def junction_throughput_minute(obs: DataFrame) -> DataFrame:
    """Distinct vehicles per (run_id, tumbling UTC minute, junction approach lane)."""
    j = _junction_ticks(obs).withColumn("minute_start", F.date_trunc("minute", event_time(F.col("t"))))
    per_vehicle = j.groupBy("run_id", "minute_start", "junction_edge", "vehicle_id").agg(
        F.count(F.lit(1)).alias("_ticks")
    )
    return per_vehicle.groupBy("run_id", "minute_start", "junction_edge").agg(
        F.count(F.lit(1)).alias("vehicles")
    )


def with_grid_cell(df: DataFrame, width: float, height: float, cols: int, rows: int) -> DataFrame:
    """Grid cell of (x, y); samples outside the grid are dropped."""
    out = df.withColumn("col", grid_cell(F.col("x"), width, cols)).withColumn(
        "row", grid_cell(F.col("y"), height, rows)
    )
    return out.where(F.col("col").between(0, cols - 1) & F.col("row").between(0, rows - 1))


def density_windows(
    snap: DataFrame,
    width: float = WORLD_WIDTH,
    height: float = WORLD_HEIGHT,
    cols: int = GRID_COLS,
    rows: int = GRID_ROWS,
    window: str = WINDOW,
    slide: str = SLIDE,
) -> DataFrame:
    """Vehicle-sample counts per (run_id, sliding window, grid cell) from snapshots."""
    d = dedup_snapshots(snap, ["x", "y"])
    g = with_grid_cell(d, width, height, cols, rows)
    agg = g.groupBy("run_id", sliding(event_time(F.col("t")), window, slide).alias("w"), "col", "row").agg(
        F.count(F.lit(1)).alias("samples")
    )
    return agg.select(
        "run_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "col",
        "row",
        "samples",
    )
