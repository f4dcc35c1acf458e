"""Batch reports over recorded runs.

Lateral deviation, speed profile, junction slowdown, dead-end (lost corridor)
incidents, run-to-run regression and message rate.  Each function takes the raw
recorded table(s) and returns a DataFrame; the deduplication rules of
:mod:`lanewise.sources.recorded` apply to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.corridor import nearest_distance, parse_corridor
from lanewise.functions.percentiles import summarise
from lanewise.functions.sequence import carry_last_known, with_neighbours
from lanewise.functions.stats import safe_ratio
from lanewise.sources.recorded import OBS_KEY, blank_to_null, dedup_observations

#: Vehicles at or below this speed (m/s) count as standing.
MOVING_SPEED = 0.1
DEVIATION_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def with_deviation(obs: DataFrame, extra: list[str]) -> DataFrame:
    """Deduplicated observations with ``dev`` = nearest corridor-point distance."""
    d = dedup_observations(obs, ["x", "y", "speed", "corridor_len", "corridor_json", *extra])
    corridor = parse_corridor(F.col("corridor_json"), ("x", "y"))
    return d.withColumn("dev", nearest_distance(corridor, F.col("x"), F.col("y")))


def moving_with_corridor(obs: DataFrame, extra: list[str]) -> DataFrame:
    """Moving ticks with a corridor and their deviation (NULL when it is unknown).

    Callers aggregate with NULL-ignoring functions and count ``dev`` rather than
    filtering on it: a filter on ``dev`` would be pushed below the projection and the
    corridor parsed twice.
    """
    d = dedup_observations(obs, ["x", "y", "speed", "corridor_len", "corridor_json", *extra])
    d = d.where((F.col("speed") > MOVING_SPEED) & (F.col("corridor_len") > 0))
    corridor = parse_corridor(F.col("corridor_json"), ("x", "y"))
    return d.withColumn("dev", nearest_distance(corridor, F.col("x"), F.col("y")))


def lateral_deviation_by_road(obs: DataFrame) -> DataFrame:
    """Per (run_id, road_id): n, nearest-rank p50/p95/p99, mean and max deviation."""
    d = moving_with_corridor(obs, ["road_id"]).withColumn("road_id", blank_to_null(F.col("road_id")))
    found = summarise(d.select("run_id", "road_id", "dev"), ["run_id", "road_id"], None, "dev", DEVIATION_PERCENTILES)
    return found.select("run_id", "road_id", "n", *DEVIATION_PERCENTILES, F.col("mean").alias("mean_dev"), F.col("max").alias("max_dev"))


def lateral_deviation_by_vehicle(obs: DataFrame) -> DataFrame:
    """Per (run_id, vehicle_id): n and nearest-rank p50/p95/p99 of deviation."""
    d = moving_with_corridor(obs, [])
    found = summarise(d.select("run_id", "vehicle_id", "dev"), ["run_id", "vehicle_id"], None, "dev", DEVIATION_PERCENTILES)
    return found.drop("mean", "max")


def deviation_histogram_by_road_type(
    obs: DataFrame, runs: DataFrame, maps: DataFrame, bin_width: float = 0.25
) -> DataFrame:
    """Fixed-width deviation histogram per road type (kind of the road in the run's map)."""
    from lanewise.sources.maps import with_road_type

    d = moving_with_corridor(obs, ["road_id"]).withColumn("road_id", blank_to_null(F.col("road_id")))
    typed = with_road_type(d, runs, maps)
    w = F.lit(float(bin_width))
    binned = typed.withColumn("bin_start", F.floor(F.col("dev") / w) * w)
    # NULL deviations form a NULL bin that is dropped after aggregating
    counts = binned.groupBy("road_type", "bin_start").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("bin_start").isNotNull())
    totals = counts.groupBy("road_type").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "road_type").select(
        "road_type", "bin_start", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def speed_profile(obs: DataFrame) -> DataFrame:
    """Per (run_id, point lane_id, 5-point corridor bin): vehicle speed against corridor limit."""
    d = dedup_observations(obs, ["speed", "corridor_json"]).where(F.col("speed") > MOVING_SPEED)
    items = d.select(
        "run_id", "speed", F.posexplode(parse_corridor(F.col("corridor_json"), ("speed_limit", "lane_id"))).alias("pos", "p")
    )
    items = items.select(
        "run_id",
        "speed",
        F.col("p.lane_id").alias("lane_id"),
        (F.floor(F.col("pos") / 5) * 5).cast("int").alias("bin"),
        F.col("p.speed_limit").alias("limit"),
    )
    agg = items.groupBy("run_id", "lane_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("speed").alias("avg_speed"),
        F.avg("limit").alias("avg_limit"),
    )
    return agg.withColumn("speed_ratio", safe_ratio(F.col("avg_speed"), F.col("avg_limit")))


def junction_slowdown(obs: DataFrame, ticks: int = 10) -> DataFrame:
    """Per (run_id, junction_edge): speed ``ticks`` rows before vs after ticks with a fork ahead.

    The neighbours are taken over all rows of the vehicle before any filter.
    """
    d = dedup_observations(obs, ["speed", "at_junction", "junction_edge"])
    n = with_neighbours(
        d,
        ["run_id", "vehicle_id"],
        "t",
        {-ticks: ["speed"], ticks: ["speed"]},
        prefix={-ticks: "approach_", ticks: "exit_"},
    )
    kept = n.where(
        F.col("at_junction")
        & F.col("junction_edge").isNotNull()
        & (F.col("junction_edge") != "")
        & F.col("approach_speed").isNotNull()
        & F.col("exit_speed").isNotNull()
    )
    return kept.groupBy("run_id", "junction_edge").agg(
        F.count(F.lit(1)).alias("crossing_count"),
        F.avg(F.col("approach_speed") - F.col("exit_speed")).alias("avg_slowdown"),
        F.avg("speed").alias("avg_speed_at_junction"),
        F.avg("approach_speed").alias("avg_approach_speed"),
        F.avg("exit_speed").alias("avg_exit_speed"),
    )


def dead_end_per_vehicle(obs: DataFrame) -> DataFrame:
    """Per (run_id, vehicle_id) with a lost corridor: incidents, first and last lost tick."""
    d = dedup_observations(obs, ["corridor_len"]).where(F.col("corridor_len") == 0)
    return d.groupBy("run_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )


def lost_ticks_with_last_lane(obs: DataFrame) -> DataFrame:
    """All deduplicated ticks with ``lost`` flag and ``last_lane_id`` = lane of the latest
    strictly earlier tick of the vehicle that had one."""
    d = dedup_observations(obs, ["corridor_len", "lane_id"]).withColumn(
        "lane_id", blank_to_null(F.col("lane_id"))
    )
    carried = carry_last_known(d, ["run_id", "vehicle_id"], "t", "lane_id", "last_lane_id")
    return carried.withColumn("lost", F.col("corridor_len") == 0)


def dead_end_per_edge(obs: DataFrame) -> DataFrame:
    """Per (run_id, last known lane): lost-corridor ticks and distinct vehicles."""
    c = lost_ticks_with_last_lane(obs).where(F.col("lost") & F.col("last_lane_id").isNotNull())
    return c.groupBy("run_id", "last_lane_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def dead_end_summary(obs: DataFrame) -> DataFrame:
    """Per run: lost ticks, vehicles affected and last-known lanes affected (one pass)."""
    c = lost_ticks_with_last_lane(obs)
    return c.groupBy("run_id").agg(
        F.count(F.when(F.col("lost"), F.lit(1))).alias("total_incidents"),
        F.count_distinct(F.when(F.col("lost"), F.col("vehicle_id"))).alias("vehicles_affected"),
        F.count_distinct(F.when(F.col("lost"), F.col("last_lane_id"))).alias("edges_affected"),
    )


def regression_report(obs: DataFrame, baseline_runs: DataFrame, candidate_runs: DataFrame) -> DataFrame:
    """p95 deviation of a candidate run set against a baseline run set; one row.

    ``baseline_runs`` / ``candidate_runs`` are DataFrames with a ``run_id`` column, so
    the run sets never pass through the driver.  A run in both sets counts on both sides.
    """
    d = with_deviation(obs, []).where(F.col("speed") > MOVING_SPEED)
    sides = baseline_runs.select("run_id", F.lit("baseline").alias("side")).union(
        candidate_runs.select("run_id", F.lit("candidate").alias("side"))).distinct()
    found = summarise(d.join(sides, "run_id").select("side", "dev"), ["side"], None, "dev", {"p95": 0.95})
    agg = found.agg(*[F.round(F.max(F.when(F.col("side") == side, F.col("p95"))), 4).alias(f"{side}_p95") for side in ("baseline", "candidate")])
    change = F.round(
        safe_ratio(F.col("candidate_p95") - F.col("baseline_p95"), F.col("baseline_p95")) * 100, 2
    )
    return agg.withColumn("change_pct", change).withColumn(
        "regressed", F.coalesce(F.col("change_pct") > 10, F.lit(False))
    )


def message_rate(obs: DataFrame, tick_ms: int = 50) -> DataFrame:
    """Per (run_id, vehicle_id) with >= 2 ticks: gap statistics against the nominal tick."""
    ticks = obs.select(*OBS_KEY).distinct()
    n = with_neighbours(ticks, ["run_id", "vehicle_id"], "t", {-1: ["t"]}, prefix={-1: "prev_"})
    n = n.withColumn("gap", F.col("t") - F.col("prev_t"))
    agg = n.groupBy("run_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("gap").alias("mean_gap_ms"),
        F.max("gap").alias("max_gap_ms"),
        F.sum(F.when(F.col("gap") > tick_ms, F.floor(F.col("gap") / tick_ms) - 1).otherwise(0))
        .cast("long")
        .alias("missed_ticks"),
    )
    return agg.where(F.col("ticks") >= 2).select(
        "run_id",
        "vehicle_id",
        "ticks",
        "mean_gap_ms",
        "max_gap_ms",
        (F.lit(1000.0) / F.col("mean_gap_ms")).alias("rate_hz"),
        "missed_ticks",
    )
