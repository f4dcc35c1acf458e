"""Experiment analysis: scenario arms, controller replay sweeps and arm comparisons.

Instead of re-running the fleet once per parameter set, the controller is replayed
over every recorded observation for every grid point: the per-observation work
(nearest corridor point, lateral and heading error, look-ahead limits) is computed
once, then the 35 parameter sets are generated per row with ``explode`` of a
literal array - no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.functions.corridor import nearest_distance, nearest_point, parse_corridor
from lanewise.functions.geometry import distance, wrap_angle
from lanewise.functions.sequence import with_neighbours
from lanewise.functions.percentiles import summarise
from lanewise.functions.stats import hash_unit, safe_ratio
from lanewise.operators.catalogue import scenario_type
from lanewise.session import parked
from lanewise.sources.recorded import OBS_KEY, dedup_observations

MOVING_SPEED = 0.1

# Controller constants (Stanley steering + pre-braking speed control).
SPEED_KP = 1.2
ACCEL_MIN, ACCEL_MAX = -4.0, 2.0
STEER_MIN, STEER_MAX = -0.5, 0.5
K_SOFT = 0.3
K_LAT_SPEED = 0.5
MIN_LAT_FACTOR = 0.4
SAFE_ACCEL, SAFE_STEER = -2.0, 0.0

# Sweep grid: k_lateral 1.0..4.0 step 0.5, prebrake_horizon 10..30 step 5.
K_LATERAL_GRID = [1.0 + 0.5 * i for i in range(7)]
HORIZON_GRID = [10 + 5 * i for i in range(5)]

# One bicycle-model step.
TICK_S = 0.05
WHEELBASE_SHARE = 0.6
DEFAULT_VEHICLE_LENGTH = 4.5


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _grid(k_values: list[float], horizons: list[int]) -> Column:
    return F.array(
        *[F.struct(F.lit(float(k)).alias("k_lateral"), F.lit(int(h)).alias("prebrake_horizon")) for k in k_values for h in horizons]
    )


def controller_inputs(obs: DataFrame, horizons: list[int] = HORIZON_GRID) -> DataFrame:
    """Per deduplicated observation: signed lateral error, heading error and the least
    speed limit over each look-ahead horizon (computed once per row)."""
    d = dedup_observations(obs, ["x", "y", "heading", "speed", "speed_limit", "corridor_json"])
    d = d.withColumn("corridor", parse_corridor(F.col("corridor_json"), ("x", "y", "heading", "speed_limit"))).drop("corridor_json")
    near = nearest_point(F.col("corridor"), F.col("x"), F.col("y"))
    d = d.withColumn("_np", near)
    dx = F.col("x") - F.col("_np.px")
    dy = F.col("y") - F.col("_np.py")
    limits = F.array(
        *[F.array_min(F.transform(F.slice(F.col("corridor"), 1, h), lambda p: p["speed_limit"])) for h in horizons]
    )
    return d.select(
        *OBS_KEY,
        "x", "y", "heading", "speed", "speed_limit", "corridor",
        (F.size(F.col("corridor")) > 0).alias("_has_corridor"),
        (dx * F.sin(F.col("_np.ph")) - dy * F.cos(F.col("_np.ph"))).alias("signed_lateral_m"),
        wrap_angle(F.col("_np.ph") - F.col("heading")).alias("heading_error"),
        limits.alias("_limits"),
    )


def steering(k: Column) -> Column:
    """Steer command of the controller with lateral gain ``k``."""
    return clamp(F.col("heading_error") + F.atan2(k * F.col("signed_lateral_m"), F.col("speed") + F.lit(K_SOFT)), STEER_MIN, STEER_MAX)


def replay_commands(inputs: DataFrame, k_values: list[float] = K_LATERAL_GRID, horizons: list[int] = HORIZON_GRID) -> DataFrame:
    """Expand controller inputs over the parameter grid and compute steer and accel."""
    g = inputs.withColumn("_p", F.explode(_grid(k_values, horizons)))
    k = F.col("_p.k_lateral")
    h = F.col("_p.prebrake_horizon")
    idx = F.array_position(F.array(*[F.lit(x) for x in horizons]), h).cast("int")
    e = F.col("signed_lateral_m")
    target = F.element_at(F.col("_limits"), idx) * F.greatest(F.lit(MIN_LAT_FACTOR), F.lit(1.0) - F.lit(K_LAT_SPEED) * F.abs(e))
    accel = clamp(F.lit(SPEED_KP) * (target - F.col("speed")), ACCEL_MIN, ACCEL_MAX)
    ok = F.coalesce(F.col("_has_corridor"), F.lit(False))
    return g.select(
        "*",
        k.alias("k_lateral"),
        h.alias("prebrake_horizon"),
        F.when(ok, steering(k)).otherwise(F.lit(SAFE_STEER)).alias("steer"),
        F.when(ok, accel).otherwise(F.lit(SAFE_ACCEL)).alias("accel"),
    ).drop("_p")


def policy_replay(obs: DataFrame) -> DataFrame:
    """The controller's command for every recorded observation under every sweep point."""
    r = replay_commands(controller_inputs(obs))
    return r.select(*OBS_KEY, "k_lateral", "prebrake_horizon", "signed_lateral_m", "heading_error", "steer", "accel")


def best_params(obs: DataFrame) -> DataFrame:
    """The sweep point with the least mean |lateral error| (ties: least mean |steer|, k, horizon).

    The recorded error is the same for every sweep point and the steer command depends on k alone, so one pass
    averages the error once and the steer for each k; rounding can't decide between equal points.
    """
    inputs = controller_inputs(obs, HORIZON_GRID[:1]).where("signed_lateral_m is not null")
    means = inputs.agg(F.avg(F.abs("signed_lateral_m")).alias("mean_abs_error"),
                       *[F.avg(F.abs(steering(F.lit(k)))).alias(f"steer_{i}") for i, k in enumerate(K_LATERAL_GRID)])
    points = [F.struct(F.col(f"steer_{i}").alias("mean_abs_steer"), F.lit(k).alias("k_lateral")) for i, k in enumerate(K_LATERAL_GRID)]
    return means.where("mean_abs_error is not null").withColumn("best", F.array_min(F.array(*points))).select(
        "best.k_lateral", F.lit(min(HORIZON_GRID)).alias("prebrake_horizon"), "mean_abs_error", "best.mean_abs_steer")


def replay_outcome(obs: DataFrame, vehicle_length: float = DEFAULT_VEHICLE_LENGTH) -> DataFrame:
    """One bicycle-model step (50 ms) per replayed command, its predicted deviation
    change against the current corridor, and the residual against the recorded next tick."""
    v = F.col("speed")
    hd = F.col("heading")
    # the step's end doesn't depend on the command, so the corridor is searched once for all sweep points
    inputs = controller_inputs(obs).select(
        "*", (F.col("x") + v * F.cos(hd) * F.lit(TICK_S)).alias("pred_x"), (F.col("y") + v * F.sin(hd) * F.lit(TICK_S)).alias("pred_y"))
    dev_now = nearest_distance(F.col("corridor"), F.col("x"), F.col("y"))
    dev_pred = nearest_distance(F.col("corridor"), F.col("pred_x"), F.col("pred_y"))
    inputs = parked(inputs.withColumn("pred_dev_change", dev_pred - dev_now).drop("corridor"), "replay-inputs")
    inputs = with_neighbours(
        inputs, ["run_id", "vehicle_id"], "t", {1: ["t", "x", "y", "heading", "speed"]}, prefix={1: "next_"}
    )
    r = replay_commands(inputs)
    wheelbase = F.lit(vehicle_length * WHEELBASE_SHARE)
    ph = hd + (v / wheelbase) * F.tan(clamp(F.col("steer"), STEER_MIN, STEER_MAX)) * F.lit(TICK_S)
    raw_speed = v + clamp(F.col("accel"), ACCEL_MIN, ACCEL_MAX) * F.lit(TICK_S)
    limit = F.when(F.col("speed_limit") > 0, F.col("speed_limit"))
    ps = F.greatest(F.lit(0.0), F.when(limit.isNotNull(), F.least(raw_speed, limit)).otherwise(raw_speed))
    r = r.select("*", ph.alias("pred_heading"), ps.alias("pred_speed"))
    return r.select(
        *OBS_KEY,
        "k_lateral", "prebrake_horizon", "steer", "accel",
        "pred_x", "pred_y", "pred_heading", "pred_speed",
        "pred_dev_change",
        "next_t",
        distance(F.col("next_x"), F.col("next_y"), F.col("pred_x"), F.col("pred_y")).alias("residual_m"),
        wrap_angle(F.col("next_heading") - F.col("pred_heading")).alias("residual_heading"),
        (F.col("next_speed") - F.col("pred_speed")).alias("residual_speed"),
    )


def _dev_rows(obs: DataFrame) -> DataFrame:
    d = dedup_observations(obs, ["x", "y", "speed", "speed_limit", "corridor_len", "corridor_json"])
    return d.withColumn("dev", nearest_distance(parse_corridor(F.col("corridor_json"), ("x", "y")), F.col("x"), F.col("y")))


def scenario_summary(obs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment arm (scenario_id): runs, moving ticks, speed and deviation percentiles,
    ranked by p95 (best first)."""
    arms = runs.where(F.col("scenario_id").isNotNull()).select("run_id", "scenario_id")
    d = _dev_rows(obs).where(F.col("speed") > MOVING_SPEED).join(arms, "run_id")
    figures = [F.count_distinct("run_id").alias("runs"), F.count("*").alias("n"), F.avg("speed").alias("avg_speed"), F.avg("dev").alias("dev_mean")]
    agg = summarise(d.select("scenario_id", "run_id", "speed", "dev"), ["scenario_id"], figures, "dev",
                    {"dev_p50": 0.5, "dev_p95": 0.95, "dev_p99": 0.99}).select(
        "scenario_id", "runs", "n", "avg_speed", "dev_p50", "dev_p95", "dev_p99", "dev_mean")
    # one row per arm: the ranking window sees only the (small) per-arm summary
    w = Window.orderBy(F.col("dev_p95").asc_nulls_last(), F.col("scenario_id"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def planned_arms(spark: SparkSession) -> DataFrame:
    """Every planned experiment arm with its parameters; robustness arms start up to 3 m beside their lane."""
    defaults = {"k_lateral": 2.5, "k_soft": K_SOFT, "prebrake_horizon": 20, "vehicle_count": 1, "duration_sec": 60}
    arms = [{"scenario_id": f"sweep_k{k:.1f}_h{h}", "k_lateral": k, "prebrake_horizon": h, "duration_sec": 90} for k in K_LATERAL_GRID for h in HORIZON_GRID]
    arms += [{"scenario_id": f"density_{n}v", "vehicle_count": n, "duration_sec": 120} for n in (5, 10, 15, 20)]
    arms += [{"scenario_id": f"ctrl_a_{i:03}"} for i in range(500)]
    arms += [{"scenario_id": f"ctrl_b_{i:03}", "k_lateral": 3.5, "prebrake_horizon": 15} for i in range(500)]
    arms += [{"scenario_id": f"robust_{i:03}"} for i in range(20)]
    schema = "scenario_id string, k_lateral double, k_soft double, prebrake_horizon int, vehicle_count int, duration_sec int"
    table = spark.createDataFrame([defaults | arm for arm in arms], schema)
    kind = scenario_type(F.col("scenario_id"))
    jitter = F.round(0.5 + 2.5 * hash_unit(F.col("scenario_id"), salt="start"), 2)
    return table.select("scenario_id", kind.alias("type"), *table.columns[1:], F.when(kind == "map_robustness", jitter).alias("start_jitter_m"))


def recorded_arms(plan: DataFrame, obs: DataFrame, runs: DataFrame) -> DataFrame:
    """The plan with each arm's recorded runs, and how much of its planned ticks the fullest of them has."""
    ticks = obs.select(*OBS_KEY).distinct().groupBy("run_id").agg(F.count("*").alias("ticks"))
    found = runs.select("run_id", "scenario_id").join(ticks, "run_id", "left").groupBy("scenario_id").agg(
        F.count("*").alias("runs"), F.max("ticks").alias("ticks"))
    planned = F.col("vehicle_count") * F.col("duration_sec") / TICK_S
    return plan.join(found, "scenario_id", "left").select(
        *plan.columns, F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce(F.col("ticks") / planned, F.lit(0.0)).alias("recorded_share"))


def arm_results(obs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per arm its summary, experiment type, and the parameters of its run with the least run_id."""
    first = runs.groupBy("scenario_id").agg(F.min_by(F.struct("k_lateral", "prebrake_horizon", "vehicle_count"), "run_id").alias("p"))
    return scenario_summary(obs, runs).drop("rank").join(first, "scenario_id").select(
        scenario_type(F.col("scenario_id")).alias("type"), "scenario_id", "runs", "n", "avg_speed", "dev_p50", "dev_p95", "dev_mean", "p.*")


def best_arms(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` arms of each type with the least p95 deviation; ties go by scenario_id."""
    order = Window.partitionBy("type").orderBy(F.col("dev_p95").asc_nulls_last(), "scenario_id")
    return results.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "type", "position", *[c for c in results.columns if c != "type"])


def ab_report(obs: DataFrame, runs: DataFrame, near: DataFrame) -> DataFrame:
    """Controller A against B: deviation distribution, limit adherence, near collisions per arm."""
    arm = F.when(F.col("scenario_id").startswith("ctrl_a_"), "A").when(F.col("scenario_id").startswith("ctrl_b_"), "B")
    arms = runs.select("run_id", arm.alias("arm")).where(F.col("arm").isNotNull())
    d = _dev_rows(obs).where(F.col("speed") > MOVING_SPEED).join(arms, "run_id")
    limited = F.col("speed_limit") > 0
    figures = [
        F.count("*").alias("n"),
        F.avg("dev").alias("dev_mean"),
        safe_ratio(
            F.count(F.when(limited & (F.col("speed") > F.col("speed_limit")), 1)).cast("double"),
            F.count(F.when(limited, 1)).cast("double"),
        ).alias("over_limit_share"),
    ]
    agg = summarise(d.select("arm", "speed", "speed_limit", "dev"), ["arm"], figures, "dev", {"dev_p50": 0.5, "dev_p95": 0.95})
    run_counts = arms.groupBy("arm").agg(F.count_distinct("run_id").alias("runs"))
    nc = near.join(arms, "run_id").groupBy("arm").agg(F.count(F.lit(1)).alias("near_collisions"))
    out = run_counts.join(agg, "arm", "left").join(nc, "arm", "left")
    return out.select(
        "arm", "runs", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "dev_mean", "dev_p50", "dev_p95",
        "over_limit_share", F.coalesce(F.col("near_collisions"), F.lit(0)).alias("near_collisions"),
    )


def density_report(throughput_minute: DataFrame, runs: DataFrame) -> DataFrame:
    """Junction throughput by fleet size, over runs of the density arms."""
    dens = runs.where(F.col("scenario_id").rlike(r"^density_[0-9]+v$")).select("run_id", "vehicle_count")
    rows = throughput_minute.join(dens, "run_id")
    return rows.groupBy("vehicle_count").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("junction_minutes"),
        F.avg("vehicles").alias("avg_vehicles"),
        F.max("vehicles").alias("max_vehicles"),
    )


def robustness_report(obs: DataFrame, runs: DataFrame) -> DataFrame:
    """Corridor loss under start-position jitter, per robustness arm."""
    rob = runs.where(F.col("scenario_id").startswith("robust_")).select(
        "run_id", "scenario_id",
        F.expr("try_cast(extra_env['START_JITTER_M'] AS DOUBLE)").alias("jitter_m"),
    )
    ticks = obs.select(*OBS_KEY, "corridor_len").groupBy(*OBS_KEY).agg(F.min("corridor_len").alias("corridor_len"))
    per_vehicle = ticks.join(rob.select("run_id"), "run_id").groupBy("run_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.count(F.when(F.col("corridor_len") == 0, 1)).alias("lost")
    )
    per_run = per_vehicle.groupBy("run_id").agg(
        F.sum("ticks").alias("ticks"), F.sum("lost").alias("lost"),
        F.count(F.lit(1)).alias("vehicles"), F.count(F.when(F.col("lost") > 0, 1)).alias("vehicles_lost"),
    )
    j = rob.join(per_run, "run_id", "left")
    agg = j.groupBy("scenario_id").agg(
        F.min(F.struct("run_id", "jitter_m"))["jitter_m"].alias("jitter_m"),
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("ticks"), F.lit(0)).alias("ticks"),
        safe_ratio(F.sum("lost").cast("double"), F.sum("ticks").cast("double")).alias("lost_share"),
        safe_ratio(F.sum("vehicles_lost").cast("double"), F.sum("vehicles").cast("double")).alias("vehicles_lost_share"),
    )
    return agg
