"""Locating and reading the telemetry tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("observations", "snapshots", "commands", "bus_messages", "road_maps", "runs")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (a ``<name>.parquet`` file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet footers give the schema, scans prune columns and push filters."""
    return spark.read.parquet(table_path(data_dir, name))
