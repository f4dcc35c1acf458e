"""Streaming recorder: land observation and snapshot messages as flat Parquet tables.

Observations go to a table partitioned by run (capture) and event-time minute,
snapshots one row per vehicle likewise, and malformed messages of both kinds to a
quarantine table with their msg_id.  Each output is a file sink with its own
checkpoint: a restart resumes from the last committed batch, without loss or repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources import bus as busdec
from lanewise.streaming.source import bus_stream, run_to_end, trigger_kwargs

MINUTE_FORMAT = "yyyyMMdd'T'HHmm"


def utc_minute(t: F.Column, session_tz: str) -> F.Column:
    """UTC wall-clock minute of epoch-ms ``t`` as yyyyMMddTHHmm, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(F.timestamp_millis(t), session_tz), MINUTE_FORMAT)


def recorded_observations(decoded: DataFrame) -> DataFrame:
    o = busdec.observation_fields(decoded.where(F.col("subject").startswith("sim.obs.")))
    valid = o.where(F.col("is_object") & F.col("t_ok") & F.col("xy_ok") & F.col("speed_ok") & F.col("id_ok"))
    corridor = F.coalesce(F.col("corridor"), F.array().cast(busdec.CORRIDOR))
    first = F.get(corridor, 0)
    return valid.select(
        F.col("capture_id").alias("run_id"),
        utc_minute(F.col("t"), decoded.sparkSession.conf.get("spark.sql.session.timeZone")).alias("minute"),
        "t",
        "t_iso",
        F.col("id").alias("vehicle_id"),
        "x", "y", "heading", "speed",
        F.size(corridor).alias("corridor_len"),
        first["lane_id"].alias("lane_id"),
        first["road_id"].alias("road_id"),
        first["speed_limit"].alias("speed_limit"),
        F.col("has_junction").alias("at_junction"),
        F.col("junction_at_edge").alias("junction_edge"),
        corridor.alias("corridor"),
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Observation and snapshot messages that can't be recorded, as they came."""
    raw = ["msg_id", "capture_id", "ts", "subject", "data"]
    v = F.col("v")
    obj, t_ok = busdec.is_object(F.col("data"), v), busdec.is_number(v, "$.t")
    sound_obs = obj & t_ok & busdec.is_number(v, "$.x") & busdec.is_number(v, "$.y") & busdec.is_number(v, "$.speed") & busdec.is_string(v, "$.id")
    sound_snapshot = obj & t_ok & F.coalesce(busdec.json_kind(v, "$.vehicles").startswith("ARRAY"), F.lit(False))
    bad = (F.col("subject").startswith("sim.obs.") & ~sound_obs) | ((F.col("subject") == "sim.snapshots") & ~sound_snapshot)
    return decoded.where(bad).select(*raw)


def recorded_snapshots(decoded: DataFrame) -> DataFrame:
    s = busdec.snapshot_fields(decoded.where(F.col("subject") == "sim.snapshots"))
    s = s.where(F.col("is_object") & F.col("t_ok") & F.col("vehicles_ok"))
    v = busdec.snapshot_vehicles(s)
    return v.select(
        F.col("capture_id").alias("run_id"),
        utc_minute(F.col("t"), decoded.sparkSession.conf.get("spark.sql.session.timeZone")).alias("minute"),
        "t", "t_iso", F.col("id").alias("vehicle_id"), "x", "y", "heading", "length", "width", "color",
    )


def record(spark: SparkSession, bus_path: str, out_dir: str, once: bool = True, max_files: int | None = None):
    """Start the three recorder sinks; returns their StreamingQuery objects."""
    decoded = busdec.decode(bus_stream(spark, bus_path, max_files))
    outputs = {
        "observations": (recorded_observations(decoded), ["run_id", "minute"]),
        "snapshots": (recorded_snapshots(decoded), ["run_id", "minute"]),
        "quarantine": (quarantined(decoded), ["capture_id"]),
    }
    queries = []
    for name, (df, parts) in outputs.items():
        q = (
            df.writeStream.format("parquet")
            .option("path", os.path.join(out_dir, name))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
            .partitionBy(*parts)
            .trigger(**trigger_kwargs(once))
            .start()
        )
        queries.append(q)
    if once:
        for q in queries:
            run_to_end(q)
    return queries


def recorded_observation_schema(spark: SparkSession):
    from lanewise.schemas import BUS_MESSAGE

    return recorded_observations(busdec.decode(spark.createDataFrame([], BUS_MESSAGE))).schema
