"""Ticks that were recorded twice, and how little has to move for them. All rows are made up for the test."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lanewise.operators.experiments import replay_outcome
from lanewise.plans.bundle import compact_observations, write_compacted
from lanewise.sources import recorded
from lanewise.sources.recorded import OBS_COLUMNS, dedup_observations

SCHEMA = ("run_id string, minute long, t long, t_iso string, vehicle_id string, x double, y double, heading double, speed double, corridor_len long, "
          "lane_id string, road_id string, speed_limit double, at_junction boolean, junction_edge string, corridor_json string")


def tick(vehicle, t, minute=0, x=0.0, corridor='[{"x": 1.0, "y": 2.0, "heading": 0.0, "speed_limit": 9.0}]'):
    return ("r", minute, t, "", vehicle, x, 0.0, 0.0, 5.0, 1, "l", "a", 9.0, False, "", corridor)


ROWS = [tick(f"v{i % 3}", 50 * i) for i in range(40)] + [
    tick("v0", 0, minute=1, x=7.0), tick("w", 5, x=1.0, corridor=None), tick("w", 5, x=2.0, corridor="[]"), tick("w", 5, x=3.0, corridor="[1]"),
    tick(None, 5, minute=2, x=4.0), tick(None, 5, minute=1, x=5.0), tick(None, 6, x=6.0)]


def test_only_repeated_ticks_move(spark, monkeypatch):
    obs = spark.createDataFrame(ROWS, SCHEMA).repartition(4, "x", "t").withColumn("road_id", F.spark_partition_id().cast("string"))
    obs = recorded.parked(obs.select(*OBS_COLUMNS), "made-up-ticks")
    where = lambda df: {(r.vehicle_id, r.t): r.file for r in df.select("vehicle_id", "t", F.spark_partition_id().alias("file")).collect()}
    got = dedup_observations(obs)
    before, after = where(obs), where(got)
    single = [k for k in before if k not in (("v0", 0), ("w", 5), (None, 5))]
    assert all(before[k] == after[k] for k in single)
    rows = sorted(map(str, got.collect()))
    assert len(rows) == 43
    assert {(r.vehicle_id, r.t): r.x for r in got.where("x > 0").collect()} == {("w", 5): 3.0, (None, 5): 5.0, (None, 6): 6.0}
    monkeypatch.setattr(recorded, "FEW_REPEATED", 0)
    assert sorted(map(str, dedup_observations(obs).collect())) == rows


def test_replay_searches_the_corridor_once_for_all_sweep_points(spark):
    found = replay_outcome(spark.createDataFrame(ROWS[:3], SCHEMA))
    assert "corridor_json" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 3 * 35 and found.select("pred_dev_change").distinct().count() == 1


def test_compacted_files_keep_each_vehicle_together(spark, tmp_path):
    write_compacted(compact_observations(spark.createDataFrame(ROWS[:40], SCHEMA)), str(tmp_path / "ticks"))
    files = [pq.ParquetFile(f) for f in glob.glob(str(tmp_path / "ticks/*/*/*.parquet"))]
    assert files and all(f.metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
    for f in files:
        ticks = [(r["vehicle_id"], r["t"]) for r in f.read(["vehicle_id", "t"]).to_pylist()]
        assert ticks == sorted(ticks)
