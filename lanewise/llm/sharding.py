"""Shards of bounded size by extendible hashing.

Every document has a 64-bit key. The directory starts as one bucket; a bucket whose texts exceed the
limit is split on its next key bit, and only such buckets are. So data may grow without moving the
documents of shards that still fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.common import deal, light, parked
from lanewise.session import scratch_path

LIMIT = 32 << 20
#: Levels of the directory settled with one pass over the open rows.
LEVELS = 8
#: Shards that a task writes, on average, where there are many.
SHARDS_A_TASK = 4


def _prefix(key: str, bits: Column) -> Column:
    """The first ``bits`` bits of a 64-bit key."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col(key), (64 - bits).cast("int")))


def shard_keys(documents: DataFrame) -> DataFrame:
    """``n_bytes`` of the text, ``key`` and the whole row as ``document``.

    The key hashes id and text in its upper half, and so is the same in any layout; its lower half is 0.
    """
    return documents.select(
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftleft(F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "text"), F.lit(32)), 32).alias("key"), F.struct("*").alias("document"))


def _told_apart(rows: DataFrame, keys: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` and their ``keys``, where rows that share a key and are too large for one shard have keys of their own.

    Only such rows are written once more, as a second pass over the input might number them differently.
    """
    crowded = parked(keys.groupBy("key").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
                     .where((F.col("size") > limit) & (F.col("n") > 1)).select("key"), "crowded-keys")
    if crowded.isEmpty():
        return rows, keys
    low = F.call_function("shiftrightunsigned", F.xxhash64("place"), F.lit(32))
    own = parked(rows.join(light(crowded), "key", "left_semi").withColumn("place", F.monotonically_increasing_id())
                 .withColumn("key", F.col("key").bitwiseOR(low)).select(*rows.columns), "crowded-rows")
    return (rows.join(light(crowded), "key", "left_anti").unionByName(own),
            keys.join(light(crowded), "key", "left_anti").unionByName(own.select(*keys.columns)))


def _directories(open_rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """For each run of levels its last level and the bucket (bits, bucket) of each key prefix of that length that is settled there."""
    found = []
    for depth in range(0, 64, LEVELS):
        last = depth + LEVELS
        leaves = open_rows.groupBy(_prefix("key", F.lit(last)).alias("leaf")).agg(
            F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
        above = leaves.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(last)))).withColumn(
            "bucket", F.call_function("shiftrightunsigned", F.col("leaf"), F.lit(last) - F.col("bits")))
        fits = above.groupBy("bits", "bucket").agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("n")).where(
            (F.col("shard_bytes") <= limit) | (F.col("n") == 1) | (F.col("bits") == 64))
        directory = parked(above.select("leaf", "bits", "bucket").join(fits.select("bits", "bucket"), ["bits", "bucket"]).groupBy("leaf").agg(
            F.min(F.struct("bits", "bucket")).alias("bucket")), "directory")
        found.append((last, directory))
        rest = open_rows.withColumn("leaf", _prefix("key", F.lit(last))).join(light(directory), "leaf", "left_anti").select("n_bytes", "key")
        if rest.isEmpty():
            break
        open_rows = parked(rest, "keys")
    return found


def write_shards(documents: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Writes all rows and columns to the new folder ``path``, with a folder ``shard=...`` for each shard.

    ``shard`` is the bucket's key prefix as 0s and 1s, ``root`` for an undivided table; it replaces a column of that name. A
    shard holds at most ``limit`` bytes of text, unless it is a single longer text.
    """
    rows = shard_keys(documents)
    rows, keys = _told_apart(rows, parked(rows.select("n_bytes", "key"), "keys"), limit)
    buckets, shards = [], 0
    for last, directory in _directories(keys, limit):
        shards += directory.select("bucket").distinct().count()
        buckets.append(f"bucket{last}")
        rows = rows.withColumn("leaf", _prefix("key", F.lit(last))).join(
            light(directory).withColumnRenamed("bucket", buckets[-1]), "leaf", "left").drop("leaf")
    at = F.coalesce(*buckets)
    name = F.when(at["bits"] == 0, F.lit("root")).otherwise(F.substring(F.lpad(F.bin(at["bucket"]), 64, "0"), F.lit(65) - at["bits"], at["bits"]))
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c != "shard"]
    tasks = max(deal(documents.sparkSession), shards // SHARDS_A_TASK)
    rows.select(*columns, name.alias("shard")).repartition(tasks, "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """The rows that ``write_shards`` wrote for ``documents``, with ``shard``."""
    return spark.read.schema(documents.drop("shard").withColumn("shard", F.lit("")).schema).parquet(path)


def assign_shards(documents: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Writes the shards and tells what they hold: ``doc_id``, ``n_bytes``, ``shard``, ``shard_bits``, ``shard_bytes``.

    Null and empty texts have 0 bytes; an empty table has no shards.
    """
    path = scratch_path(documents.sparkSession, "shards")
    write_shards(documents, path, limit)
    held = read_shards(documents.sparkSession, path, documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    sizes = held.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    bits = F.when(F.col("shard") == "root", 0).otherwise(F.length("shard"))
    return held.join(sizes, "shard").select("doc_id", "n_bytes", "shard", bits.alias("shard_bits"), "shard_bytes")
