"""Same-tick vehicle proximity: near-collision pairs and footprint contacts.

Both are self-joins within one run and tick.  To avoid pairing every vehicle of a
busy lane with every other, positions are hashed into square cells at least as
large as the search radius; one side is expanded to its 3 x 3 neighbour cells and
the join is an equi-join on (run, tick, [lane,] cell).  Candidate pairs are then
bounded by local density, not by group size.

Who follows whom is told by the lane corridor: a corridor meets the vehicles in the cells it crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.corridor import parse_corridor
from lanewise.functions.geometry import cell_key, distance
from lanewise.session import parked
from lanewise.sources.recorded import blank_to_null, dedup_observations, dedup_snapshots

NEAR_COLLISION_M = 5.0
#: Side of the cells that corridors cross, wider than any real lane.
CORRIDOR_CELL_M = 16.0


def _neighbour_offsets() -> Column:
    return F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])


def expand_neighbour_cells(df: DataFrame, size: float | Column) -> DataFrame:
    """Add (cx, cy) of each of the 9 cells around the row's own cell."""
    own_x = cell_key(F.col("x"), size)
    own_y = cell_key(F.col("y"), size)
    e = df.withColumn("_n", F.explode(_neighbour_offsets()))
    return e.withColumn("cx", own_x + F.col("_n.di")).withColumn("cy", own_y + F.col("_n.dj")).drop("_n")


def with_cell(df: DataFrame, size: float | Column) -> DataFrame:
    return df.withColumn("cx", cell_key(F.col("x"), size)).withColumn("cy", cell_key(F.col("y"), size))


def near_pairs(points: DataFrame, keys: list[str], threshold: float, fresh: str | None = None) -> DataFrame:
    """Unordered pairs (vehicle_a < vehicle_b) with equal ``keys`` and distance < threshold.

    ``points`` has ``keys``, vehicle_id, x, y (one row per vehicle and key). With ``fresh``, a boolean
    column, only pairs in which it holds for one vehicle at least.
    """
    new = F.lit(True) if fresh is None else F.col(fresh)
    points = points.select(*keys, "vehicle_id", "x", "y", new.alias("new"))
    a = expand_neighbour_cells(points, threshold).select(
        *keys, "cx", "cy", F.col("vehicle_id").alias("vehicle_a"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("new").alias("a_new")
    )
    b = with_cell(points, threshold).select(
        *keys, "cx", "cy", F.col("vehicle_id").alias("vehicle_b"), F.col("x").alias("bx"), F.col("y").alias("by"), F.col("new").alias("b_new")
    )
    j = a.join(b, [*keys, "cx", "cy"]).where((F.col("vehicle_a") < F.col("vehicle_b")) & (F.col("a_new") | F.col("b_new")))
    j = j.withColumn("distance", distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")))
    return j.where(F.col("distance") < F.lit(threshold)).select(*keys, "vehicle_a", "vehicle_b", "distance")


def near_collisions(obs: DataFrame, threshold: float = NEAR_COLLISION_M, once: DataFrame | None = None) -> DataFrame:
    """Pairs of vehicles on the same lane in the same tick closer than ``threshold`` metres.

    ``once`` has the deduplicated x, y and lane_id of ``obs``, if the caller has them already.
    """
    d = dedup_observations(obs, ["x", "y", "lane_id"]) if once is None else once
    d = d.withColumn("lane_id", blank_to_null(F.col("lane_id")))
    d = d.where(F.col("lane_id").isNotNull())
    p = near_pairs(d, ["run_id", "t", "lane_id"], threshold)
    return p.select("run_id", "t", "lane_id", "vehicle_a", "vehicle_b", "distance")


def footprint_contacts(snap: DataFrame, once: DataFrame | None = None) -> DataFrame:
    """(a, b) in the same run and tick where b's centre lies inside a's oriented rectangle.

    The cell size is the largest footprint half-diagonal in the data (a scalar
    subquery evaluated once), so every contact lies in a neighbouring cell.
    ``once`` has the deduplicated poses and sizes of ``snap``, if the caller has them already.
    """
    d = dedup_snapshots(snap, ["x", "y", "heading", "length", "width"]) if once is None else once
    owners = d.where((F.col("length") > 0) & (F.col("width") > 0))
    half_diag = F.sqrt(F.pow(F.col("length") / 2, 2) + F.pow(F.col("width") / 2, 2))
    reach = owners.agg(F.greatest(F.max(half_diag), F.lit(1.0)).alias("r")).scalar()
    a = expand_neighbour_cells(owners, reach).select(
        "run_id", "t", "cx", "cy",
        F.col("vehicle_id"), F.col("x").alias("ax"), F.col("y").alias("ay"),
        F.col("heading").alias("h"), F.col("length").alias("L"), F.col("width").alias("W"),
    )
    b = with_cell(d.select("run_id", "t", "vehicle_id", "x", "y"), reach).select(
        "run_id", "t", "cx", "cy", F.col("vehicle_id").alias("other_id"), F.col("x").alias("bx"), F.col("y").alias("by")
    )
    j = a.join(b, ["run_id", "t", "cx", "cy"]).where(F.col("vehicle_id") != F.col("other_id"))
    dx = F.col("bx") - F.col("ax")
    dy = F.col("by") - F.col("ay")
    along = dx * F.cos("h") + dy * F.sin("h")
    across = -dx * F.sin("h") + dy * F.cos("h")
    j = j.withColumn("along", along).withColumn("across", across)
    inside = (F.abs("along") <= F.col("L") / 2) & (F.abs("across") <= F.col("W") / 2)
    return j.where(inside).select("run_id", "t", "vehicle_id", "other_id", "along", "across")


def _vehicles_near_corridors(ticks: DataFrame) -> DataFrame:
    """(run_id, t, vehicle_id, others): vehicles in the cells that a corridor's points reach into."""
    places = ticks.select("run_id", "t", "x", "y", F.struct(F.col("vehicle_id").alias("id"), "x", "y", "speed").alias("other"))
    egos = ticks.where(F.size("ahead") > 1).select("run_id", "t", "vehicle_id", "ahead")
    too_wide = F.exists("ahead", lambda p: p["width"] > CORRIDOR_CELL_M)

    def corners(p: Column) -> Column:
        return F.array(*[F.struct(cell_key(p["x"] + i * p["width"], CORRIDOR_CELL_M).alias("cx"), cell_key(p["y"] + j * p["width"], CORRIDOR_CELL_M).alias("cy"))
                         for i in (-0.5, 0.5) for j in (-0.5, 0.5)])

    crossed = egos.where(~too_wide).select("run_id", "t", "vehicle_id", F.inline(F.array_distinct(F.flatten(F.transform("ahead", corners)))))
    near = crossed.join(with_cell(places, CORRIDOR_CELL_M), ["run_id", "t", "cx", "cy"]).select("run_id", "t", "vehicle_id", "other")
    # a point wider than a cell reaches past its corners' cells; such recordings are broken, and rare
    anywhere = egos.where(too_wide).join(places, ["run_id", "t"]).select("run_id", "t", "vehicle_id", "other")
    return (near.union(anywhere).where(F.col("other.id") != F.col("vehicle_id"))
            .groupBy("run_id", "t", "vehicle_id").agg(F.collect_list("other").alias("others")))


def following_gaps(obs: DataFrame) -> DataFrame:
    """The next vehicle ahead in each vehicle's corridor: distance along it, time to cover that, and closing speed.

    A vehicle is in the corridor if it is less than half the width away from the corridor point nearest to it, and
    ahead if that isn't the first point. Points without x, y or width don't count.
    """
    complete = F.filter(parse_corridor(F.col("corridor_json"), ("x", "y", "width")),
                        lambda p: p["x"].isNotNull() & p["y"].isNotNull() & p["width"].isNotNull())
    ticks = parked(dedup_observations(obs, ["x", "y", "speed", "corridor_json"]).select(
        "run_id", "vehicle_id", "t", "x", "y", "speed", complete.alias("ahead")), "corridors")

    ahead = F.col("ahead")
    nearest = lambda o: F.array_min(F.transform(ahead, lambda p, i: F.struct(distance(p["x"], p["y"], o["x"], o["y"]).alias("off"), i.alias("place"))))
    along = lambda place: F.aggregate(F.sequence(F.lit(1), place), F.lit(0.0), lambda total, i: total + distance(
        F.get(ahead, i)["x"], F.get(ahead, i)["y"], F.get(ahead, i - 1)["x"], F.get(ahead, i - 1)["y"]))
    met = F.transform("others", lambda o: F.struct(nearest(o).alias("at"), o.alias("other")))
    inside = F.filter(met, lambda m: (m["at"]["place"] > 0) & (m["at"]["off"] < F.get(ahead, m["at"]["place"])["width"] / 2))
    found = ticks.join(_vehicles_near_corridors(ticks), ["run_id", "t", "vehicle_id"]).withColumn("inside", inside)
    leader = F.array_min(F.transform("inside", lambda m: F.struct(
        along(m["at"]["place"]).alias("gap"), m["other"]["id"].alias("id"), m["other"]["speed"].alias("speed"))))
    led = found.where(F.size("inside") > 0).withColumn("leader", leader)
    gap = F.col("leader.gap")
    return led.select("run_id", "vehicle_id", "t", F.col("leader.id").alias("leader_id"), gap.alias("gap_m"),
                      F.when(F.col("speed") > 0, gap / F.col("speed")).alias("headway_s"), (F.col("speed") - F.col("leader.speed")).alias("closing_speed"))
