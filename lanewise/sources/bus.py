"""Bus capture decoding: subjects, JSON validity with exact type checks, typed payloads.

A capture row is (msg_id, capture_id, ts, subject, data).  ``data`` is parsed once
into a VARIANT; validity rules check JSON types exactly (a quoted "5.5" is not a
number), and typed fields are read from the variant by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.percentiles import summarise
from lanewise.schemas import CORRIDOR, SNAPSHOT_VEHICLE

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def subject_part(subject: Column, i: int) -> Column:
    """0-based dot-separated part of a subject, NULL when absent."""
    return F.get(F.split(subject, r"\."), i)


def json_kind(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` ('BIGINT', 'DOUBLE', 'STRING', 'VOID', ...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number(v: Column, path: str) -> Column:
    k = json_kind(v, path)
    return F.coalesce(k.isin(*NUMERIC_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def has_value(v: Column, path: str) -> Column:
    """Whether the path exists and isn't a JSON null."""
    return F.coalesce(json_kind(v, path) != "VOID", F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path) == "STRING", F.lit(False))


def is_object(data: Column, v: Column) -> Column:
    return F.coalesce(v.isNotNull() & F.ltrim(data).startswith("{"), F.lit(False))


def decode(bus: DataFrame) -> DataFrame:
    """Every message with kind ('obs', 'cmd', ...), subject vehicle and the parsed variant ``v``."""
    return bus.select(
        "msg_id",
        "capture_id",
        "ts",
        "subject",
        "data",
        subject_part(F.col("subject"), 1).alias("kind"),
        subject_part(F.col("subject"), 2).alias("subject_vehicle"),
        F.try_parse_json(F.col("data")).alias("v"),
    )


def observation_fields(d: DataFrame) -> DataFrame:
    """Typed observation payload plus validity flags (see :func:`decode`)."""
    v = F.col("v")
    return d.select(
        "msg_id", "capture_id", "ts", "subject", "subject_vehicle", "data",
        is_object(F.col("data"), v).alias("is_object"),
        is_number(v, "$.t").alias("t_ok"),
        is_number(v, "$.speed").alias("speed_ok"),
        (is_number(v, "$.x") & is_number(v, "$.y")).alias("xy_ok"),
        is_string(v, "$.id").alias("id_ok"),
        F.try_variant_get(v, "$.t", "bigint").alias("t"),
        F.try_variant_get(v, "$.t_iso", "string").alias("t_iso"),
        F.try_variant_get(v, "$.id", "string").alias("id"),
        F.try_variant_get(v, "$.x", "double").alias("x"),
        F.try_variant_get(v, "$.y", "double").alias("y"),
        F.try_variant_get(v, "$.heading", "double").alias("heading"),
        F.try_variant_get(v, "$.speed", "double").alias("speed"),
        F.try_variant_get(v, "$.lane_corridor", CORRIDOR.simpleString()).alias("corridor"),
        F.try_variant_get(v, "$.junction.at_edge", "string").alias("junction_at_edge"),
        has_value(v, "$.junction").alias("has_junction"),
    )


def command_fields(d: DataFrame) -> DataFrame:
    v = F.col("v")
    return d.select(
        "msg_id", "capture_id", "ts", "subject_vehicle",
        is_object(F.col("data"), v).alias("is_object"),
        (is_number(v, "$.t") & is_number(v, "$.desired_accel") & is_number(v, "$.desired_steer")).alias("cmd_ok"),
        is_number(v, "$.t").alias("t_ok"),
        is_string(v, "$.id").alias("id_ok"),
        F.try_variant_get(v, "$.t", "bigint").alias("t"),
        F.try_variant_get(v, "$.id", "string").alias("id"),
        F.try_variant_get(v, "$.desired_accel", "double").alias("desired_accel"),
        F.try_variant_get(v, "$.desired_steer", "double").alias("desired_steer"),
        F.try_variant_get(v, "$.junction_choice.at_edge", "string").alias("at_edge"),
        F.try_variant_get(v, "$.junction_choice.choice", "string").alias("choice"),
    )


def snapshot_fields(d: DataFrame) -> DataFrame:
    v = F.col("v")
    vehicles_ok = F.coalesce(F.startswith(json_kind(v, "$.vehicles"), F.lit("ARRAY")), F.lit(False))
    return d.select(
        "msg_id", "capture_id", "ts",
        is_object(F.col("data"), v).alias("is_object"),
        is_number(v, "$.t").alias("t_ok"),
        vehicles_ok.alias("vehicles_ok"),
        F.try_variant_get(v, "$.t", "bigint").alias("t"),
        F.try_variant_get(v, "$.t_iso", "string").alias("t_iso"),
        F.try_variant_get(v, "$.vehicles", "array<variant>").alias("vehicles_v"),
    )


def snapshot_vehicles(snap: DataFrame) -> DataFrame:
    """One row per vehicle of each snapshot message, with numeric-position flag."""
    e = snap.select("*", F.posexplode("vehicles_v").alias("vehicle_pos", "vv"))
    vv = F.col("vv")
    return e.select(
        "msg_id", "capture_id", "ts", "t", "t_iso", "vehicle_pos",
        (is_number(vv, "$.x") & is_number(vv, "$.y")).alias("xy_ok"),
        *[F.try_variant_get(vv, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in SNAPSHOT_VEHICLE.fields],
    ).drop("vehicles_v")


def valid_message(d: DataFrame) -> Column:
    """Whether a decoded message is sound.

    A JSON object with numeric t for obs, cmd and snapshots; obs and cmd also
    need a string id equal to the subject's vehicle; other kinds only need an object.
    """
    v, kind = F.col("v"), F.col("kind")
    obj, t_ok = is_object(F.col("data"), v), is_number(v, "$.t")
    id_match = is_string(v, "$.id") & (F.try_variant_get(v, "$.id", "string") == F.col("subject_vehicle"))
    return (F.when(kind.isin("obs", "cmd"), obj & t_ok & F.coalesce(id_match, F.lit(False)))
            .when(kind == "snapshots", obj & t_ok).otherwise(obj))


def bus_demux(bus: DataFrame) -> DataFrame:
    """One row per message: kind, subject vehicle, event time and validity."""
    d = decode(bus)
    d = d.withColumn("valid", valid_message(d))
    v, kind = F.col("v"), F.col("kind")
    return d.select(
        "msg_id", "capture_id", "kind",
        F.when(kind.isin("obs", "cmd"), F.col("subject_vehicle")).alias("vehicle_id"),
        F.when(F.col("valid") & is_number(v, "$.t"), F.try_variant_get(v, "$.t", "bigint")).alias("event_t"),
        "valid",
    )


def fleet_reconcile(bus: DataFrame) -> DataFrame:
    """Announced fleet (latest valid 'sim.vehicles' message per capture) against the
    vehicles seen in valid observations: create / remove / keep per vehicle."""
    d = decode(bus)
    v = F.col("v")
    fleet = d.where((F.col("subject") == "sim.vehicles") & is_object(F.col("data"), v))
    latest = fleet.groupBy("capture_id").agg(F.max_by(F.col("data"), F.struct("ts", "msg_id")).alias("m"))
    desired = latest.select(
        "capture_id",
        F.explode(F.try_variant_get(F.try_parse_json(F.col("m")), "$.vehicles", "array<variant>")).alias("vv"),
    ).select("capture_id", F.try_variant_get(F.col("vv"), "$.id", "string").alias("vehicle_id"))
    desired = desired.where(F.col("vehicle_id").isNotNull()).distinct().withColumn("_d", F.lit(True))
    running = (
        d.where(F.col("subject").startswith("sim.obs.") & is_object(F.col("data"), v) & is_string(v, "$.id"))
        .select("capture_id", F.try_variant_get(v, "$.id", "string").alias("vehicle_id"))
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    j = desired.join(running, ["capture_id", "vehicle_id"], "full_outer")
    action = F.when(F.col("_d").isNotNull() & F.col("_r").isNotNull(), "keep").when(F.col("_d").isNotNull(), "create").otherwise("remove")
    return j.select("capture_id", "vehicle_id", action.alias("action"))


def typed_tables(bus: DataFrame) -> dict[str, DataFrame]:
    """Observations, commands, snapshots (one row per vehicle) and the quarantine of invalid messages."""
    d = decode(bus)
    d = d.withColumn("valid", valid_message(d))
    of = lambda kind: d.where(F.col("valid") & (F.col("kind") == kind))
    return {
        "observations": observation_fields(of("obs")).drop("data"),
        "commands": command_fields(of("cmd")),
        "snapshots": snapshot_vehicles(snapshot_fields(of("snapshots"))),
        "quarantine": d.where("not valid").select("msg_id", "capture_id", "subject", "data"),
    }


def agent_latency(bus: DataFrame, target_ms: float = 30.0) -> DataFrame:
    """Per capture and vehicle the milliseconds from an observation to the command that answers it, against the target.

    Of repeated messages the first received counts.
    """
    d = decode(bus)
    v = F.col("v")
    sound = d.where(F.col("kind").isin("obs", "cmd") & F.col("subject").rlike("^sim[.](obs|cmd)[.]")
                    & is_object(F.col("data"), v) & is_number(v, "$.t") & is_string(v, "$.id"))
    # the exact time, as observation and command must agree on it
    sent = sound.select("capture_id", "kind", "ts", F.try_variant_get(v, "$.id", "string").alias("vehicle_id"), F.try_variant_get(v, "$.t", "double").alias("t"))
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("ts")))
    ticks = sent.groupBy("capture_id", "vehicle_id", "t").agg(first("obs").alias("asked"), first("cmd").alias("answered")).where("asked is not null")
    latency = ticks.select("capture_id", "vehicle_id", ((F.col("answered") - F.col("asked")) * 1000).alias("latency"))
    found = summarise(latency, ["capture_id", "vehicle_id"], [F.count("*").alias("observations"), F.count("latency").alias("answered")],
                      "latency", {"p50_ms": 0.5, "p95_ms": 0.95})
    return found.select("capture_id", "vehicle_id", "observations", "answered", "p50_ms", "p95_ms", (F.col("p95_ms") < target_ms).alias("on_target"))
