"""Ordered-neighbour access within a key (lead/lag/carry-forward) that survives skew.

A plain ``Window.partitionBy(run_id, vehicle_id).orderBy(t)`` sorts every tick of a
vehicle in one task; a single busy vehicle can hold a large share of all rows.  Here
the ordered sequence is split into time buckets: rows are numbered inside
``(key, bucket)`` (bounded tasks), bucket offsets come from a tiny per-bucket count
table, and neighbours are then found by an equi-join on ``(key, seq +/- k)``, which
hashes on a fine-grained key and spreads evenly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width of the ordering column (ms of event time: one minute holds
#: 1,200 ticks of one vehicle at 20 Hz).
DEFAULT_BUCKET = 60_000


def with_sequence(
    df: DataFrame, keys: list[str], order: str, bucket: int = DEFAULT_BUCKET, name: str = "seq"
) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside ``keys`` ordered by ``order``.

    ``order`` must be unique within ``keys`` (deduplicate first).
    """
    b = F.floor(F.col(order) / F.lit(bucket))
    df = df.withColumn("_bucket", b)
    counts = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    numbered = df.withColumn("_rn", F.row_number().over(inside))
    out = numbered.join(offsets, [*keys, "_bucket"])
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop(
        "_bucket", "_offset", "_rn"
    )


def with_adjacent(
    df: DataFrame,
    keys: list[str],
    order: str,
    cols: list[str],
    step: int,
    prefix: str,
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Columns of the next (``step`` = 1) or previous (``step`` = -1) row within ``keys``.

    ``lead``/``lag`` run inside (key, time bucket) windows; the last (first) row of a
    bucket takes its neighbour from the first (last) row of the next (previous)
    non-empty bucket, found in a per-bucket table that is tiny next to the data.
    The patch join is keyed like the window, so the data is shuffled only once.
    """
    assert step in (1, -1)
    x = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    shift = F.lead if step == 1 else F.lag
    x = x.select("*", shift(F.col(order)).over(w).alias("_nb_order"),
                 *[shift(F.col(c)).over(w).alias(f"_nb_{c}") for c in cols])
    payload = F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in cols])
    edge = F.min_by(payload, F.col(order)) if step == 1 else F.max_by(payload, F.col(order))
    per_bucket = x.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.select(*keys, "_bucket", shift(F.col("_edge")).over(across).alias("_patch"))
    j = x.join(per_bucket, [*keys, "_bucket"], "left")
    at_edge = F.col("_nb_order").isNull()
    out = j.select(
        *[F.col(c) for c in df.columns],
        *[F.when(at_edge, F.col("_patch")[c]).otherwise(F.col(f"_nb_{c}")).alias(prefix + c) for c in cols],
    )
    return out


def with_neighbours(
    df: DataFrame,
    keys: list[str],
    order: str,
    wanted: Mapping[int, Iterable[str]],
    bucket: int = DEFAULT_BUCKET,
    prefix: Mapping[int, str] | None = None,
) -> DataFrame:
    """Attach columns of the row ``k`` positions away (k > 0 later, k < 0 earlier).

    ``wanted`` maps an offset to the columns to fetch; they arrive as
    ``{prefix[k]}{col}`` (default ``next{k}_`` / ``prev{k}_``), NULL when the
    neighbour does not exist.
    """
    if set(wanted) <= {1, -1}:
        out = df
        for k, cols in wanted.items():
            p = (prefix or {}).get(k) or (f"next{k}_" if k > 0 else f"prev{-k}_")
            out = with_adjacent(out, keys, order, list(cols), k, p, bucket)
        return out
    seq = with_sequence(df, keys, order, bucket, name="_seq")
    out = seq
    for k, cols in wanted.items():
        p = (prefix or {}).get(k) or (f"next{k}_" if k > 0 else f"prev{-k}_")
        other = seq.select(
            *keys,
            (F.col("_seq") - F.lit(k)).alias("_seq"),
            *[F.col(c).alias(p + c) for c in cols],
        )
        out = out.join(other, [*keys, "_seq"], "left")
    return out.drop("_seq")


def carry_last_known(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out_col: str,
    bucket: int = DEFAULT_BUCKET,
) -> DataFrame:
    """``out_col`` = ``value`` of the latest strictly earlier row with ``value`` not NULL.

    Inside a bucket a bounded window carries the value forward; across buckets the
    last non-NULL value of every earlier bucket is carried over a tiny per-bucket table.
    """
    b = F.floor(F.col(order) / F.lit(bucket))
    df = df.withColumn("_bucket", b)
    last_in_bucket = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, "_bucket")
        .agg(F.max_by(F.col(value), F.col(order)).alias("_blast"))
    )
    # buckets without any non-NULL value still need the carry of the buckets before them
    all_buckets = df.select(*keys, "_bucket").distinct()
    bucket_carry = (
        all_buckets.join(last_in_bucket, [*keys, "_bucket"], "left")
        .select(
            *keys,
            "_bucket",
            F.last("_blast", ignorenulls=True)
            .over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )
    inside = (
        Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = df.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(inside))
    out = local.join(bucket_carry, [*keys, "_bucket"], "left")
    return out.withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_bucket", "_local", "_carry"
    )
