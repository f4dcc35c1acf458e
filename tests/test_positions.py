"""Positions against roads and lanes, compared with plain loops."""

import math
import os

import pytest

from lanewise import jobs
from lanewise.reference_sql import reference_sql
from lanewise.sources.tables import read_table
from tests.compare import TABLES, compare_with_sql, duck


def test_positions_far_from_all_roads(spark, data_root, scratch):
    # made up for the test: vehicles thrown up to 100 km off their road
    folder = os.path.join(scratch, "thrown")
    os.makedirs(folder)
    con = duck(os.path.join(data_root, "sf0.001"))
    for name in TABLES:
        what = "SELECT * REPLACE (x + CASE t // 50 % 7 WHEN 0 THEN 30 WHEN 1 THEN -400 WHEN 2 THEN 100000 ELSE 0 END AS x) FROM snapshots" if name == "snapshots" else f"FROM {name}"
        con.execute(f"COPY ({what}) TO '{folder}/{name}.parquet'")
    found = jobs.off_road(spark, folder)
    assert found.where("excess > 50000").count() > 0
    compare_with_sql(found, folder, reference_sql("off_road"), rel=1e-6)
