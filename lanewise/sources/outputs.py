"""Result tables that a later run replaces group by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.sources.files import partitions


def replace_groups(df: DataFrame, path: str, by: list[str], groups: DataFrame, spread: bool = True, format: str = "parquet",
                   order: Sequence[str] = (), **options: str) -> DataFrame:
    """Write ``df`` partitioned by ``by`` in place of all earlier rows of ``groups``, and read those groups back.

    ``groups`` has the values of ``by[0]``, such as run ids, that ``df`` was made from. A group that has no rows any
    more loses its earlier ones; other groups stay. The new files are complete before Spark swaps them in, one
    partition after the other. With ``spread`` small partitions share tasks and large ones are split; without, ``df``
    is written in its own order. ``order`` sorts the rows of each file; ``options`` go to the writer.
    """
    spark = df.sparkSession
    before = partitions(spark, path, len(by))
    rows = df.hint("rebalance", *by) if spread else df
    rows = rows.sortWithinPartitions(*by, *order) if order else rows
    rows.write.mode("overwrite").options(**options).option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(format).save(path)
    written = spark.read.schema(df.schema).format(format).load(path).select(*df.columns)
    if not before:
        return written
    known = list({value for value, _ in before.values()})
    keys = groups.select(F.col(by[0]).alias("_key")).distinct()
    replaced = {row[0] for row in keys.where(F.col("_key").isin(known)).collect()}
    after = partitions(spark, path, len(by))
    for folder, (value, files) in before.items():
        if value in replaced and after[folder][1] == files:
            df.limit(0).drop(*by).write.mode("overwrite").format(format).save(folder)
    return (spark.read.schema(df.schema).format(format).load(path).select(*df.columns)
            .join(keys, F.col(by[0]) == F.col("_key"), "left_semi"))
