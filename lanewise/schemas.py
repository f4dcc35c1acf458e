"""Schemas of the telemetry data model."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

#: One lane point of a corridor, about 1 m apart along the lane.
CORRIDOR_POINT = StructType(
    [
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("heading", DoubleType()),
        StructField("width", DoubleType()),
        StructField("speed_limit", DoubleType()),
        StructField("lane_id", StringType()),
        StructField("road_id", StringType()),
    ]
)
CORRIDOR = ArrayType(CORRIDOR_POINT)

SNAPSHOT_VEHICLE = StructType(
    [
        StructField("id", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("heading", DoubleType()),
        StructField("length", DoubleType()),
        StructField("width", DoubleType()),
        StructField("color", StringType()),
    ]
)

BUS_MESSAGE = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("capture_id", StringType()),
        StructField("ts", DoubleType()),
        StructField("subject", StringType()),
        StructField("data", StringType()),
    ]
)
