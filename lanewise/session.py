"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "lanewise", checkpoint: str | None = None
) -> SparkSession:
    """A local session with the settings every job here assumes (UTC, ANSI, AQE)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return builder.getOrCreate()


_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that lineage cuts and stream checkpoints go to.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system path named by
    the cluster).  Only when the session leaves it unset - local development and
    tests - a fresh private folder is created and registered.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_FALLBACK.get(id(sc))
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="lanewise-ckpt-")
        _LOCAL_FALLBACK[id(sc)] = configured
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new sub folder of the checkpoint folder for one job's intermediate output."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{os.getpid()}-{os.urandom(4).hex()}")
    return path


def parked(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the checkpoint folder and read back.

    This cuts the lineage, fixes the rows for every later read, survives lost
    executors and lets later steps read single columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
