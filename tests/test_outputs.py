"""Written tables, read back after a second run."""

import json
import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from lanewise import jobs
from lanewise.operators.experiments import arm_results, best_arms
from lanewise.plans import bundle
from lanewise.sources.outputs import replace_groups
from lanewise.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_groups_are_replaced_also_by_nothing(spark, scratch):
    path, schema = f"{scratch}/groups", "run_id string, part int, v double"
    table = lambda *r: spark.createDataFrame(list(r), schema)
    first = [("a/1: x", 1, 1.0), ("a/1: x", 2, 2.0), ("b", 1, 3.0), ("c", 1, 4.0)]
    assert rows(replace_groups(table(*first), path, ["run_id", "part"], table(*first))) == first
    # the first run has one part left, the second none, the third wasn't in this run
    again = replace_groups(table(("a/1: x", 2, 9.0)), path, ["run_id", "part"], table(*first[:3]))
    assert rows(again) == [("a/1: x", 2, 9.0)]
    assert rows(spark.read.schema(schema).parquet(path).select("run_id", "part", "v")) == [("a/1: x", 2, 9.0), ("c", 1, 4.0)]


def test_report_bundle_keeps_other_runs_and_lists_empty_reports(spark, data_root, scratch, monkeypatch):
    obs = read_table(spark, os.path.join(data_root, "sf0.01"), "observations")
    one, two = [r.run_id for r in obs.select("run_id").distinct().orderBy("run_id").collect()]
    out = f"{scratch}/reports"
    before = {r.report: r for r in bundle.report_bundle(spark, obs, one, out, two).collect()}
    assert all(r.status == "ok" for r in before.values())
    # made up for the test: the run's vehicles never moved, and one report can't be made
    still = obs.withColumn("speed", F.lit(0.0))
    monkeypatch.setitem(bundle.RUN_REPORTS, "speed_profile", lambda _: spark.table("missing"))
    bundle.report_bundle(spark, obs, two, out)
    after = {r.report: (r.status, r.rows) for r in bundle.report_bundle(spark, still, one, out).collect()}
    assert after["lateral_deviation_by_road"] == ("ok", 0)
    assert after["speed_profile"] == ("failed", None) and after["regression_report"] == ("skipped", None)
    left = spark.read.parquet(f"{out}/lateral_deviation_by_road").groupBy("run_id").count().collect()
    assert [r.run_id for r in left] == [two]


@pytest.mark.parametrize("job, tables", [
    (jobs.features, ["features"]), (jobs.dead_end_per_vehicle, ["dead_end_per_vehicle"]), (jobs.map_roads, ["map_roads", "map_junctions", "map_vehicles", "map_connections"]),
    (jobs.compact_recordings, ["observations", "snapshots"]), (jobs.bus_demux, ["observations", "commands", "snapshots", "quarantine"])])
def test_a_second_run_changes_nothing(spark, data_root, scratch, job, tables):
    source, out = os.path.join(data_root, "sf0.001"), f"{scratch}/{job.__name__}"
    once = rows(job(spark, source, out))
    counts = [spark.read.parquet(f"{out}/{t}").count() for t in tables]
    assert once and all(counts)
    assert rows(job(spark, source, out)) == once
    assert [spark.read.parquet(f"{out}/{t}").count() for t in tables] == counts


def test_dataset_files_keep_the_shuffle(spark, data_root, scratch):
    source, out = os.path.join(data_root, "sf0.001"), f"{scratch}/dataset-job"
    count = jobs.dataset_split(spark, source, out).count()
    assert jobs.dataset_split(spark, source, out).count() == count > 0
    quality = json.loads(open(glob(f"{out}/dataset_quality/*.json")[0]).read())
    assert quality["total_rows"] == count
    ticks = [r.t for r in spark.read.parquet(sorted(glob(f"{out}/dataset/split=train/*.parquet"))[0]).collect()]
    ups = sum(a < b for a, b in zip(ticks, ticks[1:]))
    assert 0.3 < ups / len(ticks) < 0.7


def test_graph_files(spark, data_root, scratch):
    source, out = os.path.join(data_root, "sf0.001"), f"{scratch}/graph"
    vertices = jobs.graph_export(spark, source, out).count()
    lines = [json.loads(line) for f in glob(f"{out}/vertices/map_id=*/*.json") for line in open(f)]
    assert len(lines) == vertices and {"lane_id", "out_degree"} <= set(lines[0])
    assert glob(f"{out}/edges/map_id=*/*.json")


def test_results_keep_one_row_per_arm(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    obs, runs = read_table(spark, d, "observations"), read_table(spark, d, "runs")
    first = runs.orderBy("run_id").first().asDict(recursive=True)
    # made up for the test: twelve arms of one type, each a copy of a run, with growing speed limits to tell them apart
    names = [f"density_{i}v" for i in range(12)] + ["robust_001", None]
    made = spark.createDataFrame([dict(first, run_id=f"run-{i}", scenario_id=n, vehicle_count=i) for i, n in enumerate(names)], runs.schema)
    ticks = (obs.where(F.col("run_id") == first["run_id"]).drop("run_id").crossJoin(made.select("run_id"))
             .withColumn("x", F.col("x") + F.substring_index("run_id", "-", -1).cast("int") * 0.01).select(*obs.columns))
    path = f"{scratch}/results"
    arms = arm_results(ticks, made)
    some = arms.where("vehicle_count < 5")
    replace_groups(some, path, ["scenario_id"], some)
    table = replace_groups(arms, path, ["scenario_id"], arms)
    assert table.count() == table.select("scenario_id").distinct().count() == 13
    best = best_arms(table).collect()
    order = sorted((r for r in table.collect() if r.type == "density_stress"), key=lambda r: (r.dev_p95, r.scenario_id))
    assert [r.scenario_id for r in best if r.type == "density_stress"] == [r.scenario_id for r in order[:10]]
    assert [(r.position, r.vehicle_count) for r in best if r.type == "map_robustness"] == [(1, 12)]
