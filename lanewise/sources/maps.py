"""Map documents -> flat tables (roads, junctions, map vehicles, connections).

A ``road_maps`` row is one whole map document; everything here explodes its lists
into keyed rows so later joins run on ``(map_id, ...)`` keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Default speed limits (m/s) when a road carries none: 20 km/h on lines, 10 km/h on arcs.
LINE_SPEED_LIMIT = 20.0 / 3.6
ARC_SPEED_LIMIT = 10.0 / 3.6


def effective_speed_limit(kind: Column, speed_limit: Column) -> Column:
    return F.coalesce(
        speed_limit,
        F.when(kind == "line", F.lit(LINE_SPEED_LIMIT)).when(kind == "arc", F.lit(ARC_SPEED_LIMIT)),
    )


def map_roads(maps: DataFrame) -> DataFrame:
    """One row per (map_id, position in the roads list) with flat geometry and limit."""
    r = maps.select("map_id", F.posexplode("roads").alias("ord", "r"))
    road = F.col("r")
    return r.select(
        "map_id",
        F.col("ord").cast("int").alias("ord"),
        road["id"].alias("road_id"),
        road["kind"].alias("kind"),
        road["lanes"]["left"].alias("left_lanes"),
        road["lanes"]["right"].alias("right_lanes"),
        road["lanes"]["laneWidth"].alias("lane_width"),
        road["start"]["x"].alias("start_x"),
        road["start"]["y"].alias("start_y"),
        road["end"]["x"].alias("end_x"),
        road["end"]["y"].alias("end_y"),
        road["center"]["x"].alias("center_x"),
        road["center"]["y"].alias("center_y"),
        road["radius"].alias("radius"),
        road["startAngle"].alias("start_angle"),
        road["endAngle"].alias("end_angle"),
        road["clockwise"].alias("clockwise"),
        effective_speed_limit(road["kind"], road["speedLimit"]).alias("speed_limit"),
    )


def map_junctions(maps: DataFrame) -> DataFrame:
    j = maps.select("map_id", F.posexplode("junctions").alias("ord", "j"))
    return j.select(
        "map_id",
        F.col("ord").cast("int").alias("ord"),
        F.col("j.id").alias("junction_id"),
        F.col("j.x").alias("x"),
        F.col("j.y").alias("y"),
        F.col("j.junctionType").alias("junction_type"),
        F.col("j.rotation").alias("rotation"),
        F.col("j.laneWidth").alias("lane_width"),
    )


def map_vehicles(maps: DataFrame) -> DataFrame:
    v = maps.select("map_id", F.posexplode("vehicles").alias("ord", "v"))
    return v.select(
        "map_id",
        F.col("ord").cast("int").alias("ord"),
        F.col("v.id").alias("vehicle_id"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
        F.col("v.heading").alias("heading"),
        F.col("v.length").alias("length"),
        F.col("v.width").alias("width"),
        F.col("v.color").alias("color"),
    )


def map_connections(maps: DataFrame) -> DataFrame:
    """One row per (map_id, from, to) pair named by the explicit connection lists."""
    c = maps.select("map_id", F.posexplode("connections").alias("ord", "c"))
    return c.select(
        "map_id",
        F.col("ord").cast("int").alias("ord"),
        F.col("c.from").alias("src"),
        F.explode("c.to").alias("dst"),
    )


def road_types(runs: DataFrame, maps: DataFrame) -> DataFrame:
    """(run_id, road_id, road_type): kind of each road of the run's map, first listed wins."""
    roads = map_roads(maps)
    first = roads.groupBy("map_id", "road_id").agg(F.min_by("kind", "ord").alias("road_type"))
    return runs.select("run_id", "map_id").join(first, "map_id").select("run_id", "road_id", "road_type")


def with_road_type(df: DataFrame, runs: DataFrame, maps: DataFrame) -> DataFrame:
    """Attach ``road_type`` (line/arc/...) by (run_id, road_id); 'unknown' when not found."""
    types = road_types(runs, maps)
    out = df.join(types, ["run_id", "road_id"], "left")
    return out.withColumn("road_type", F.coalesce(F.col("road_type"), F.lit("unknown")))
