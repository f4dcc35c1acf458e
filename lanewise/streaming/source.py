"""Stream sources and query plumbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lanewise.schemas import BUS_MESSAGE
from lanewise.sources.files import file_system


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream (a single file is allowed too)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    files, target = file_system(spark, path)
    if files.getFileStatus(target).isFile():
        # a stream source needs a folder or a glob; this glob matches exactly the one file
        path = path[:-1] + "[" + path[-1] + "]"
    return r.parquet(path)


def bus_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The raw bus capture (msg_id, capture_id, ts, subject, data) as a stream."""
    return file_stream(spark, path, BUS_MESSAGE, max_files)


def trigger_kwargs(once: bool, interval: str = "5 seconds") -> dict:
    """``availableNow`` for backfills and tests, a processing-time trigger otherwise."""
    return {"availableNow": True} if once else {"processingTime": interval}


def run_to_end(query: StreamingQuery, timeout_s: int = 900) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
