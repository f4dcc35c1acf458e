"""Recorded telemetry: de-duplication and normalisation of the landed tables.

The recorder writes some rows twice (same tick, later ``minute``), older runs write
``""`` / ``0.0`` for absent values, and the corridor is JSON text.  Every report reads
through these functions so the rules live in one place:

* one row per ``(run_id, vehicle_id, t)``: the least ``minute``, then the least
  ``corridor_json`` (NULL last);
* ``""`` -> NULL for ids and ``t_iso``; ``speed_limit`` 0 -> NULL;
* the corridor parsed once into ``array<struct>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.corridor import parse_corridor
from lanewise.functions.geometry import wrap_angle
from lanewise.session import parked

OBS_KEY = ["run_id", "vehicle_id", "t"]
OBS_COLUMNS = [
    "run_id", "minute", "t", "t_iso", "vehicle_id", "x", "y", "heading", "speed",
    "corridor_len", "lane_id", "road_id", "speed_limit", "at_junction", "junction_edge",
    "corridor_json",
]
SNAPSHOT_COLUMNS = [
    "run_id", "minute", "t", "t_iso", "vehicle_id", "x", "y", "heading", "length", "width", "color",
]

#: Repeated ticks whose hashes may be sent to all tasks; with more, all rows are compared.
FEW_REPEATED = 2_000_000


def blank_to_null(c: Column) -> Column:
    """'' -> NULL."""
    return F.when(c != F.lit(""), c)


def zero_to_null(c: Column) -> Column:
    """0 -> NULL (absent speed limit in older recordings)."""
    return F.when(c != F.lit(0.0), c)


def _dedup(df: DataFrame, key: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is least (partial aggregation, no sort of a group).

    Few ticks are recorded twice. Their keys are found first, by hash, so only their rows are moved and compared;
    all other rows stay where they are read, with their long corridor texts.
    """
    payload = [c for c in cols if c not in key]
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]))

    def least(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col("_best")[c].alias(c) for c in payload])

    mark = F.xxhash64(*key).alias("_mark")
    repeated = parked(df.groupBy(mark).agg(F.count("*").alias("_n")).where("_n > 1").select("_mark"), "repeated-ticks")
    if repeated.limit(FEW_REPEATED + 1).count() > FEW_REPEATED:
        return least(df)
    marked, repeated = df.select("*", mark), F.broadcast(repeated)
    single = marked.join(repeated, "_mark", "left_anti").select(*key, *payload)
    return single.union(least(marked.join(repeated, "_mark", "left_semi")))


def dedup_observations(obs: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Recorded observations, one row per (run_id, vehicle_id, t).

    ``cols`` limits the carried columns (the scan then reads only those); the winner
    is always chosen by least minute, then least corridor_json (NULL last).
    """
    cols = list(cols) if cols is not None else list(OBS_COLUMNS)
    order = [
        F.col("minute"),
        F.col("corridor_json").isNull(),
        F.col("corridor_json"),
    ]
    keep = [c for c in OBS_COLUMNS if c in cols or c in OBS_KEY]
    return _dedup(obs, OBS_KEY, order, keep)


def keys_once(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols`` (for queries where any copy of a repeated tick will do)."""
    return df.select(*cols).distinct()


def dedup_snapshots(snap: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Recorded snapshots, one row per (run_id, vehicle_id, t): least minute, then least x."""
    cols = list(cols) if cols is not None else list(SNAPSHOT_COLUMNS)
    keep = [c for c in SNAPSHOT_COLUMNS if c in cols or c in OBS_KEY]
    return _dedup(snap, OBS_KEY, [F.col("minute"), F.col("x")], keep)


def normalize_observations(obs: DataFrame) -> DataFrame:
    """Clean observations: deduplicated, NULL for absent values, parsed corridor,
    heading wrapped to (-pi, pi], and ``event_time`` (UTC timestamp, ms)."""
    d = dedup_observations(obs)
    return d.select(
        "run_id",
        "vehicle_id",
        "t",
        F.timestamp_millis("t").alias("event_time"),
        blank_to_null(F.col("t_iso")).alias("t_iso"),
        "x",
        "y",
        wrap_angle(F.col("heading")).alias("heading"),
        "speed",
        "corridor_len",
        blank_to_null(F.col("lane_id")).alias("lane_id"),
        blank_to_null(F.col("road_id")).alias("road_id"),
        zero_to_null(F.col("speed_limit")).alias("speed_limit"),
        "at_junction",
        blank_to_null(F.col("junction_edge")).alias("junction_edge"),
        parse_corridor(F.col("corridor_json")).alias("corridor"),
    )
