"""Landing of the bus feed: decode, validate and flag late messages, per micro-batch.

Lateness is judged per message: a message is late when its event time is more than
the allowed delay behind the greatest event time of earlier-received valid messages
of its capture.  Within a micro-batch this is a running maximum over receive order
(ts, msg_id); across batches the greatest times of each capture are kept in a small
table beside the landed one.  Captures never influence each other, so a feed that
carries one capture a minute behind another loses nothing.

Each batch becomes the folder ``batch_id=<n>``, published by one rename.  A retried
batch keeps a folder that is already there, so queries that have read it see the
same files as later readers.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.schemas import BUS_MESSAGE
from lanewise.sources import bus as busdec
from lanewise.sources.files import exists, make_folder
from lanewise.streaming.source import run_to_end, trigger_kwargs

LATE_AFTER_MS = 10_000
#: Seconds of receive time that are sorted together.
BUCKET = 60

#: Validity classes of the landed rows; each has its own running maximum.
CLASSES = {
    "speed": "kind = 'obs' AND t_ok AND speed_ok",
    "pose": "kind = 'obs' AND t_ok AND xy_ok AND id_ok",
    "tid": "kind = 'obs' AND t_ok AND id_ok",
    "full": "kind = 'obs' AND t_ok AND xy_ok AND speed_ok AND id_ok",
    "snap": "kind = 'snapshots' AND t_ok AND vehicles_ok",
    "cmd": "kind = 'cmd' AND t_ok AND cmd_ok AND id_ok",
}


def decoded(bus: DataFrame) -> DataFrame:
    """All message kinds in one wide frame (fields NULL where a kind lacks them)."""
    d = busdec.decode(bus)
    v = F.col("v")
    vehicles_kind = busdec.json_kind(v, "$.vehicles")
    return d.select(
        "msg_id", "capture_id", "ts", "subject", "kind", "subject_vehicle",
        busdec.is_object(F.col("data"), v).alias("is_object"),
        busdec.is_number(v, "$.t").alias("t_ok"),
        busdec.is_number(v, "$.speed").alias("speed_ok"),
        (busdec.is_number(v, "$.x") & busdec.is_number(v, "$.y")).alias("xy_ok"),
        busdec.is_string(v, "$.id").alias("id_ok"),
        (busdec.is_number(v, "$.desired_accel") & busdec.is_number(v, "$.desired_steer")).alias("cmd_ok"),
        F.coalesce(vehicles_kind.startswith("ARRAY"), F.lit(False)).alias("vehicles_ok"),
        F.try_variant_get(v, "$.t", "bigint").alias("t"),
        F.try_variant_get(v, "$.t_iso", "string").alias("t_iso"),
        F.try_variant_get(v, "$.id", "string").alias("id"),
        F.try_variant_get(v, "$.x", "double").alias("x"),
        F.try_variant_get(v, "$.y", "double").alias("y"),
        F.try_variant_get(v, "$.heading", "double").alias("heading"),
        F.try_variant_get(v, "$.speed", "double").alias("speed"),
        F.try_variant_get(v, "$.lane_corridor", busdec.CORRIDOR.simpleString()).alias("corridor"),
        busdec.has_value(v, "$.junction").alias("has_junction"),
        F.try_variant_get(v, "$.junction.at_edge", "string").alias("junction_at_edge"),
        F.try_variant_get(v, "$.desired_accel", "double").alias("desired_accel"),
        F.try_variant_get(v, "$.desired_steer", "double").alias("desired_steer"),
        F.try_variant_get(v, "$.vehicles", "array<struct<id:string,x:double,y:double,heading:double,length:double,width:double,color:string>>").alias("vehicles"),
        F.try_variant_get(v, "$.vehicles", "array<variant>").alias("_vv"),
    ).withColumn(
        # a snapshot vehicle counts as a sample only with numeric x and y
        "vehicle_xy_ok",
        F.transform(F.coalesce(F.col("_vv"), F.array().cast("array<variant>")),
                    lambda x: busdec.is_number(x, "$.x") & busdec.is_number(x, "$.y")),
    ).drop("_vv").withColumn("event_time", F.timestamp_millis(F.col("t")))


def _flag_batch(batch: DataFrame, prior: DataFrame | None, delay_ms: int) -> DataFrame:
    """Add valid_*, late_* and seen_* (greatest valid event time of the capture up to this batch) for each class.

    The running maximum is taken inside minutes of receive time, and the maxima of the minutes before are added
    from a table with one row a minute, so a busy capture isn't sorted by one task.
    """
    rows = batch.withColumn("_minute", F.floor(F.col("ts") / BUCKET))
    for name, cond in CLASSES.items():
        rows = rows.withColumn(f"valid_{name}", F.coalesce(F.expr(cond), F.lit(False)))
    valid_t = lambda name: F.when(F.col(f"valid_{name}"), F.col("t"))
    inside = Window.partitionBy("capture_id", "_minute").orderBy("ts", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("capture_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("capture_id", "_minute").agg(*[F.max(valid_t(n)).alias(f"_{n}") for n in CLASSES])
    if prior is None:
        prior = batch.select("capture_id").limit(0).select("capture_id", *[F.lit(None).cast("long").alias(f"prior_{n}") for n in CLASSES])
    minutes = minutes.join(prior, "capture_id", "left").select(
        F.col("capture_id").alias("_capture"), F.col("_minute").alias("_at"),
        *[F.greatest(F.max(f"_{n}").over(earlier), f"prior_{n}").alias(f"_before_{n}") for n in CLASSES],
        *[F.greatest(F.max(f"_{n}").over(Window.partitionBy("capture_id")), f"prior_{n}").alias(f"seen_{n}") for n in CLASSES])
    rows = rows.select("*", *[F.max(valid_t(n)).over(inside).alias(f"_inside_{n}") for n in CLASSES])
    rows = rows.join(minutes, F.col("capture_id").eqNullSafe(F.col("_capture")) & F.col("_minute").eqNullSafe(F.col("_at")))
    late = [F.coalesce(F.col(f"valid_{n}") & (F.col("t") < F.greatest(f"_inside_{n}", f"_before_{n}") - delay_ms), F.lit(False)).alias(f"late_{n}")
            for n in CLASSES]
    return rows.select(*batch.columns, *[f"valid_{n}" for n in CLASSES], *late, *[f"seen_{n}" for n in CLASSES])


def land(feed: DataFrame, out_dir: str, once: bool = True, delay_ms: int = LATE_AFTER_MS):
    """Start landing ``feed``, any stream with the columns msg_id, capture_id, ts, subject and data.

    Writes ``out_dir/messages``. Returns the streaming query, already finished when ``once``.
    """
    spark = feed.sparkSession
    messages, seen = os.path.join(out_dir, "messages"), os.path.join(out_dir, "_seen")
    make_folder(spark, messages)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # the two tables take turns, so a retried batch finds what the one before it left
        before, after = (f"{seen}/{(batch_id + k) % 2}" for k in (1, 0))
        prior = session.read.parquet(before) if batch_id else None
        if not exists(session, f"{messages}/batch_id={batch_id}"):
            # flagging reads the batch twice, and decoding it is most of the work
            batch.persist(StorageLevel.DISK_ONLY)
            try:
                (_flag_batch(batch, prior, delay_ms).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(messages))
            finally:
                batch.unpersist()
        landed = session.read.schema(landed_schema(session)).parquet(messages).where(F.col("batch_id") == batch_id)
        now = landed.select("capture_id", *[F.col(f"seen_{n}").alias(f"prior_{n}") for n in CLASSES])
        (now if prior is None else now.unionByName(prior)).groupBy("capture_id").agg(
            *[F.max(f"prior_{n}").alias(f"prior_{n}") for n in CLASSES]).write.mode("overwrite").parquet(after)

    query = (decoded(feed).writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(**trigger_kwargs(once)).start())
    if once:
        run_to_end(query)
    return query


def landed_schema(spark: SparkSession) -> StructType:
    """Schema of the landed message table (for starting readers before any data)."""
    empty = spark.createDataFrame([], BUS_MESSAGE)
    return _flag_batch(decoded(empty), None, LATE_AFTER_MS).withColumn("batch_id", F.lit(0)).schema
