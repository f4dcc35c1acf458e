"""Commands against observations: the command in force at each tick (as-of join).

A vehicle applies its latest command if it is at most 250 ms old, otherwise the
safe command (brake -2 m/s2, no steer).  The as-of lookup is a union of ticks and
commands carried forward along time, without a per-vehicle sort of all its rows
(see :mod:`lanewise.functions.sequence`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.sequence import DEFAULT_BUCKET, carry_last_known
from lanewise.sources.recorded import OBS_KEY

STALE_AFTER_MS = 250
SAFE_ACCEL = -2.0
SAFE_STEER = 0.0


def unique_commands(commands: DataFrame) -> DataFrame:
    """One command per (run_id, vehicle_id, t): the least (desired_accel, desired_steer)."""
    return commands.groupBy(*OBS_KEY).agg(
        F.min(F.struct("desired_accel", "desired_steer")).alias("c")
    ).select(*OBS_KEY, F.col("c.desired_accel").alias("desired_accel"), F.col("c.desired_steer").alias("desired_steer"))


def command_in_force(
    ticks: DataFrame,
    commands: DataFrame,
    keys: list[str],
    tolerance_ms: int = STALE_AFTER_MS,
) -> DataFrame:
    """For each row of ``ticks`` (keys + t, unique), the latest command with t < tick t.

    ``commands`` has keys, t, desired_accel, desired_steer and is unique on keys + t.
    Returns keys, t, age_ms, stale, accel, steer.
    """
    # order: ticks sort before a command of the same t, so "strictly earlier" holds
    tk = ticks.select(*keys, "t", F.lit(None).cast("struct<t:bigint,a:double,s:double>").alias("cmd"),
                      (F.col("t") * 2).alias("_ord"), F.lit(True).alias("_is_tick"))
    cm = commands.select(
        *keys, "t",
        F.struct(F.col("t").alias("t"), F.col("desired_accel").alias("a"), F.col("desired_steer").alias("s")).alias("cmd"),
        (F.col("t") * 2 + 1).alias("_ord"), F.lit(False).alias("_is_tick"),
    )
    both = tk.unionByName(cm)
    carried = carry_last_known(both, keys, "_ord", "cmd", "_prev", bucket=2 * DEFAULT_BUCKET)
    out = carried.where(F.col("_is_tick"))
    age = F.col("t") - F.col("_prev.t")
    stale = F.col("_prev").isNull() | (age > tolerance_ms)
    return out.select(
        *keys,
        "t",
        age.alias("age_ms"),
        stale.alias("stale"),
        F.when(stale, F.lit(SAFE_ACCEL)).otherwise(F.col("_prev.a")).alias("accel"),
        F.when(stale, F.lit(SAFE_STEER)).otherwise(F.col("_prev.s")).alias("steer"),
    )


def commands_asof(obs: DataFrame, commands: DataFrame, tolerance_ms: int = STALE_AFTER_MS) -> DataFrame:
    """Command in force at every deduplicated observation tick, with age and stale flag."""
    ticks = obs.select(*OBS_KEY).distinct()
    return command_in_force(ticks, unique_commands(commands), ["run_id", "vehicle_id"], tolerance_ms)
