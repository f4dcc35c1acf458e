"""Exact percentiles of groups of any size, beside ordinary aggregates.

Equal values are counted first. The distinct values are then dealt in ascending ranges over the partitions, the
counts of the ranges tell which one holds a rank, and only that range is ranked. No task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.session import parked


def summarise(
    rows: DataFrame, by: list[str], figures: list[Column] | None, value: str, percentiles: dict[str, float], interpolated: bool = False
) -> DataFrame:
    """One row per group: ``by``, the aggregates ``figures`` and the named ``percentiles`` of ``value``.

    Without ``figures`` the number, mean and greatest of the values are given as n, mean and max. They follow from the
    counted values, so the rows aren't stored; groups without values are left out then.

    A percentile q of n values is the least value with at least q * n values up to it or, if ``interpolated``, lies
    between the values nearest to position q * (n - 1). NULL values don't count; a group
    without others has NULL percentiles. NULL keys form groups of their own.
    """
    group = F.struct(*by).alias("_group")
    rows = parked(rows, "measured") if figures is not None else rows
    counts = parked(
        # counted before it is filtered, as a filter on the value itself would work it out twice
        rows.groupBy(group, F.col(value).alias("_value")).agg(F.count(value).alias("_n")).where("_n > 0")
        .repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()), "value-ranges")

    whole = Window.partitionBy("_group")
    ranges = counts.groupBy("_group", "_range").agg(F.sum("_n").alias("_n")).select(
        "_group", "_range", F.sum("_n").over(whole).alias("_all"),
        F.sum("_n").over(whole.orderBy("_range")).alias("_end"), "_n").withColumn("_start", F.col("_end") - F.col("_n"))

    def position(q: float) -> Column:
        """Rank from 1; a fraction lies between two ranks."""
        return F.lit(q) * (F.col("_all") - 1) + 1 if interpolated else F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_all")))

    ranks = F.array_distinct(F.array(*[f(position(q)).cast("long") for q in percentiles.values() for f in (F.floor, F.ceil)]))
    wanted = ranges.withColumn("_ranks", F.filter(ranks, lambda r: (r > F.col("_start")) & (r <= F.col("_end")))).where(F.size("_ranks") > 0)

    up_to = F.col("_start") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    found = (counts.join(wanted.drop("_end", "_n"), ["_group", "_range"]).withColumn("_up_to", up_to)
             .select("_group", "_all", "_value", F.explode(F.filter(
                 "_ranks", lambda r: (r > F.col("_up_to") - F.col("_n")) & (r <= F.col("_up_to")))).alias("_rank"))
             .groupBy("_group", "_all").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at")))

    def percentile(q: float) -> Column:
        low, high = (F.element_at("_at", f(position(q)).cast("long")) for f in (F.floor, F.ceil))
        return low + (high - low) * (position(q) - F.floor(position(q))) if interpolated else low

    if figures is None:
        figures = [F.sum("_n").alias("n"), (F.sum(F.col("_n") * F.col("_value")) / F.sum("_n")).alias("mean"), F.max("_value").alias("max")]
        rows, group = counts, F.col("_group")
    measured = found.select("_group", *[percentile(q).alias(name) for name, q in percentiles.items()])
    return rows.groupBy(group).agg(*figures).join(measured, "_group", "left").select("_group.*", "*").drop("_group")
