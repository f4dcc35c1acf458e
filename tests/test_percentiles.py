import math

import numpy as np
from pyspark.sql import functions as F

from lanewise.functions.percentiles import summarise

SHARES = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}


def _expected(values, q, interpolated):
    values = np.sort(values)
    return float(np.percentile(values, 100 * q)) if interpolated else float(values[max(1, math.ceil(q * len(values))) - 1])


def test_large_group_with_many_equal_values_matches_a_full_sort(spark):
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 7.0
    rows = spark.range(1_200_000).select(
        F.when(F.col("id") % 1000 != 0, "large").alias("part"), F.when(F.col("id") % 3 == 0, 50_000.0).otherwise(draw).alias("value"))
    held = rows.toPandas()
    for interpolated in (False, True):
        found = summarise(rows, ["part"], [F.count("*").alias("n")], "value", SHARES, interpolated).collect()
        assert {r.part for r in found} == {"large", None}
        for r in found:
            values = held[held.part == r.part if r.part else held.part.isna()].value.to_numpy()
            assert r.n == len(values)
            for name, q in SHARES.items():
                assert math.isclose(r[name], _expected(values, q, interpolated), rel_tol=1e-12), (r.part, name)


def test_missing_values_and_no_rows(spark):
    rows = spark.createDataFrame([("a", None), ("b", 2.0), ("b", None), ("b", 1.0)], "k string, v double")
    found = {r.k: (r.n, r.p50) for r in summarise(rows, ["k"], [F.count("*").alias("n")], "v", {"p50": 0.5}).collect()}
    assert found == {"a": (1, None), "b": (3, 1.0)}
    assert summarise(rows.limit(0), ["k"], [F.count("*").alias("n")], "v", {"p50": 0.5}).count() == 0
