"""Queries whose result has no SQL statement: held-out accuracy, exact round trips,
brute-force references and layout independence."""

import math
import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lanewise import jobs
from lanewise.operators import experiments, features as feat
from lanewise.sources.recorded import dedup_snapshots
from lanewise.sources.tables import read_table
from lanewise.streaming import recorder


def _dir(root, sf):
    return os.path.join(root, sf)


def test_command_quality_model_beats_majority(spark, data_root):
    d = _dir(data_root, "sf0.01")
    scored = jobs.command_quality_model(spark, d).select("label_good_cmd", "prediction").toPandas()
    assert len(scored) > 100
    acc = (scored.label_good_cmd == scored.prediction).mean()
    majority = max(scored.label_good_cmd.mean(), 1 - scored.label_good_cmd.mean())
    assert acc > majority


def test_dataset_split_is_layout_independent(spark, data_root):
    obs = read_table(spark, _dir(data_root, "sf0.001"), "observations")
    key = ["run_id", "vehicle_id", "t", "split"]
    one = {tuple(r) for r in feat.dataset_split(obs.repartition(1)).select(*key).collect()}
    many = {tuple(r) for r in feat.dataset_split(obs.repartition(16)).select(*key).collect()}
    assert one == many and len(one) > 0


def test_streams_report_the_last_ticks_on_any_path(spark, data_root):
    d = _dir(data_root, "sf0.001")
    stale = jobs.stream_stale_commands(spark, d)
    last = read_table(spark, d, "bus_messages").where("subject like 'sim.obs.%'").selectExpr("max(try_variant_get(try_parse_json(data), '$.t', 'long')) t").first().t
    assert stale.count() > 0
    assert stale.agg(F.max("t")).first()[0] > last - 10_000


def test_replay_outcome_bicycle_step(spark, data_root):
    d = _dir(data_root, "sf0.001")
    obs = read_table(spark, d, "observations")
    out = experiments.replay_outcome(obs).where(F.col("k_lateral") == 2.5).where(F.col("prebrake_horizon") == 20)
    rows = {(r.run_id, r.vehicle_id, r.t): r for r in out.collect()}
    inputs = {(r.run_id, r.vehicle_id, r.t): r for r in experiments.controller_inputs(obs).collect()}
    assert rows
    for k, r in list(rows.items())[:200]:
        i = inputs[k]
        wheelbase = 4.5 * 0.6
        assert math.isclose(r.pred_x, i.x + i.speed * math.cos(i.heading) * 0.05, abs_tol=1e-9)
        assert math.isclose(r.pred_y, i.y + i.speed * math.sin(i.heading) * 0.05, abs_tol=1e-9)
        steer = max(-0.5, min(0.5, r.steer))
        assert math.isclose(r.pred_heading, i.heading + (i.speed / wheelbase) * math.tan(steer) * 0.05, abs_tol=1e-9)


def test_recorder_survives_restart(spark, data_root, scratch):
    """Recording half of a capture, restarting, then the rest gives every valid
    observation exactly once."""
    src = os.path.join(data_root, "sf0.001", "bus_messages.parquet")
    table = pq.read_table(src)
    base = tempfile.mkdtemp(prefix="rec-", dir=scratch)
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(feed, "part-0.parquet"))
    out = os.path.join(base, "out")
    recorder.record(spark, feed, out, once=True)
    pq.write_table(table.slice(half), os.path.join(feed, "part-1.parquet"))
    recorder.record(spark, feed, out, once=True)
    restarted = spark.read.parquet(os.path.join(out, "observations"))
    whole = jobs.record_telemetry(spark, os.path.join(data_root, "sf0.001"))
    cols = ["run_id", "vehicle_id", "t", "x", "y", "speed", "corridor_len"]
    a = sorted(tuple(r) for r in restarted.select(*cols).collect())
    b = sorted(tuple(r) for r in whole.select(*cols).collect())
    assert a == b and len(a) > 0
    shutil.rmtree(base)


def test_report_bundle_rows_match_queries(spark, data_root):
    d = _dir(data_root, "sf0.01")
    res = {r.report: (r.status, r.rows) for r in jobs.report_bundle(spark, d).collect()}
    assert {s for s, _ in res.values()} <= {"ok", "skipped"}
    latest = jobs.run_catalogue(spark, d).where("is_latest").first().run_id
    n = jobs.lateral_deviation_by_road(spark, d).where(F.col("run_id") == latest).count()
    assert res["lateral_deviation_by_road"] == ("ok", n)
