"""One log of what went wrong in recorded runs, with consecutive ticks joined into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.sequence import with_adjacent, with_sequence
from lanewise.operators.commands import commands_asof
from lanewise.operators.proximity import footprint_contacts, near_collisions
from lanewise.operators.spatial import off_road
from lanewise.session import parked
from lanewise.sources.recorded import OBS_KEY, dedup_observations, dedup_snapshots

TICK_MS = 50
SUBJECT = ["run_id", "kind", "vehicle_id", "other_id"]
#: Kinds whose position comes from the snapshots.
SEEN_IN_SNAPSHOTS = ("off_road", "contact")


def joined_ticks(ticks: DataFrame, keys: list[str], most_apart: int = TICK_MS) -> DataFrame:
    """One row for each run of ticks (``keys`` and t, unique) that are at most ``most_apart`` ms apart: start_t, end_t, ticks."""
    numbered = with_adjacent(with_adjacent(with_sequence(ticks, keys, "t"), keys, "t", ["t"], -1, "before_"), keys, "t", ["t"], 1, "after_")
    starts = F.coalesce(F.col("t") - F.col("before_t") > most_apart, F.lit(True))
    ends = F.coalesce(F.col("after_t") - F.col("t") > most_apart, F.lit(True))
    edges = numbered.select(*keys, "t", "seq", starts.alias("starts"), ends.alias("ends")).where("starts or ends")
    # after a first tick that isn't the last one, the next edge is the last one
    edges = with_adjacent(parked(edges, "incident-edges"), keys, "t", ["t", "seq"], 1, "last_", bucket=3_600_000).where("starts")
    return edges.select(*keys, F.col("t").alias("start_t"), F.when(F.col("ends"), F.col("t")).otherwise(F.col("last_t")).alias("end_t"),
                        F.when(F.col("ends"), 1).otherwise(F.col("last_seq") - F.col("seq") + 1).cast("long").alias("ticks"))


def incident_log(obs: DataFrame, snapshots: DataFrame, commands: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """Lost corridors, stale commands, driving off the road, near collisions and contacts, each with its place and length."""
    alone = lambda rows, kind: rows.select("run_id", F.lit(kind).alias("kind"), "vehicle_id", F.lit("").alias("other_id"), "t")
    pair = lambda rows, kind, a, b: rows.select("run_id", F.lit(kind).alias("kind"), F.least(a, b).alias("vehicle_id"), F.greatest(a, b).alias("other_id"), "t")
    # most kinds and all places come from these columns, so repeated ticks are sorted out once for all of them
    driven = parked(dedup_observations(obs, ["x", "y", "lane_id"]), "driven-ticks")
    seen = parked(dedup_snapshots(snapshots, ["x", "y", "heading", "length", "width"]), "seen-ticks")
    ticks = (
        alone(dedup_observations(obs, ["corridor_len"]).where("corridor_len = 0"), "lost_corridor")
        .union(alone(commands_asof(driven, commands).where("stale"), "stale_command"))
        .union(alone(off_road(snapshots, runs, maps, once=seen), "off_road"))
        .union(pair(near_collisions(obs, once=driven), "near_collision", "vehicle_a", "vehicle_b"))
        .union(pair(footprint_contacts(snapshots, once=seen), "contact", "vehicle_id", "other_id")))
    incidents = joined_ticks(parked(ticks.distinct(), "incident-ticks"), SUBJECT).withColumn("t", F.col("start_t"))
    from_snapshots = F.col("kind").isin(*SEEN_IN_SNAPSHOTS)
    placed = (incidents.where(from_snapshots).join(seen.select(*OBS_KEY, "x", "y"), OBS_KEY, "left")
              .unionByName(incidents.where(~from_snapshots).join(driven.select(*OBS_KEY, "x", "y"), OBS_KEY, "left")))
    return placed.select("run_id", "kind", "vehicle_id", F.when(F.col("other_id") != "", F.col("other_id")).alias("other_id"),
                         "start_t", "end_t", "ticks", "x", "y")
