"""What vehicles did at the ends of lanes: turns taken and the time spent in each lane."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.percentiles import summarise
from lanewise.functions.sequence import carry_last_known, with_adjacent
from lanewise.plans.lanegraph import lane_edge_profile, lane_links
from lanewise.session import parked
from lanewise.sources.recorded import blank_to_null, dedup_observations

VEHICLE = ["run_id", "vehicle_id"]
#: Lane changes are rare, so an hour of them is sorted together.
HOUR = 3_600_000


def lane_changes(obs: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """The first tick of each vehicle on a lane other than its last known one.

    Columns: map_id, run_id, vehicle_id, t, lane_id, from_lane, from_t and ``seen``: whether the tick before was on
    from_lane, so the vehicle crossed over there. Otherwise its lane was unknown in between.
    """
    known_runs = runs.select("run_id", "map_id").join(maps.select("map_id").distinct(), "map_id", "left_semi")
    ticks = dedup_observations(obs, ["lane_id"]).withColumn("lane_id", blank_to_null(F.col("lane_id")))
    ticks = with_adjacent(ticks, VEHICLE, "t", ["lane_id"], -1, "before_").where("lane_id is not null")
    ticks = with_adjacent(ticks, VEHICLE, "t", ["lane_id", "t"], -1, "from_").where("from_lane_id <> lane_id")
    return ticks.join(known_runs, "run_id").select(
        "map_id", *VEHICLE, "t", "lane_id", F.col("from_lane_id").alias("from_lane"), "from_t", F.col("before_lane_id").isNotNull().alias("seen"))


def turning_counts(obs: DataFrame, commands: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """How often vehicles drove from each lane to each next one, and how that compares with the choices commanded.

    Links of the lane graph that were never driven are listed too, as are turns that the graph lacks.
    """
    crossed = lane_changes(obs, runs, maps).where("seen").select(
        "map_id", *VEHICLE, F.col("from_lane").alias("src"), F.col("lane_id").alias("dst"), (F.col("from_t") * 2 + 1).alias("place"))
    choice = F.col("junction_choice")
    choices = commands.where(choice["at_edge"].isNotNull()).groupBy(*VEHICLE, choice["at_edge"].alias("src"), (F.col("t") * 2).alias("place")).agg(
        F.struct(F.min(choice["choice"]).alias("lane")).alias("choice"))
    # a command at the time of the last tick on the lane counts, so it comes first
    both = crossed.unionByName(choices, allowMissingColumns=True)
    driven = carry_last_known(both, [*VEHICLE, "src"], "place", "choice", "chosen", bucket=2 * HOUR).where("dst is not null")
    counts = driven.groupBy("map_id", "src", "dst").agg(
        F.count("*").alias("crossings"), F.count_distinct(*VEHICLE).alias("vehicles"),
        F.count_if(F.col("chosen.lane") == F.col("dst")).alias("followed"), F.count_if(F.col("chosen.lane") != F.col("dst")).alias("overridden"))
    links = lane_links(maps).select("map_id", "src", "dst").distinct().withColumn("linked", F.lit(True))
    return links.join(counts, ["map_id", "src", "dst"], "full").select(
        "map_id", "src", "dst", F.coalesce("linked", F.lit(False)).alias("linked"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("crossings", "vehicles", "followed", "overridden")])


def lane_travel_time(obs: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """Median and 95th percentile of the seconds that vehicles needed for each lane, against the time at its limit.

    Only whole visits count: the vehicle was seen crossing into the lane and out of it, and on no other in between.
    """
    changes = parked(lane_changes(obs, runs, maps), "lane-changes")
    visits = with_adjacent(changes, VEHICLE, "t", ["t", "seen"], 1, "out_", bucket=HOUR).where("seen and out_seen")
    times = visits.select("map_id", "lane_id", ((F.col("out_t") - F.col("t")) / 1000.0).alias("travel_s"))
    found = summarise(times, ["map_id", "lane_id"], [F.count("*").alias("visits")], "travel_s", {"p50_s": 0.5, "p95_s": 0.95})
    free = lane_edge_profile(maps).groupBy("map_id", "lane_id").agg(F.min(F.col("length_m") / F.col("speed_limit")).alias("free_flow_s"))
    return found.join(free, ["map_id", "lane_id"], "left").select(
        "map_id", "lane_id", "visits", "p50_s", "p95_s", "free_flow_s", F.try_divide("p50_s", "free_flow_s").alias("delay_ratio"))
