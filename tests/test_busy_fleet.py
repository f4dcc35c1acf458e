"""Queries about arms, pairs and incidents on a fleet made up from recorded runs, so that each has rows to compare."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lanewise import jobs
from lanewise.operators import features as feat
from lanewise.operators.commands import commands_asof
from lanewise.operators.incidents import incident_log, joined_ticks
from lanewise.operators.proximity import footprint_contacts, near_collisions
from lanewise.sources import recorded
from lanewise.sources.tables import read_table
from tests.compare import TABLES, duck

ARMS = ["ctrl_a_000", "ctrl_a_001", "ctrl_b_000", "density_5v", "density_10v", "robust_000", "robust_001", None]


@pytest.fixture(scope="module")
def fleet(data_root, scratch):
    """One run for each arm, where every vehicle has a shadow close to it; made up for the test."""
    folder = os.path.join(scratch, "fleet")
    os.makedirs(folder)
    con = duck(os.path.join(data_root, "sf0.001"))
    arms = ", ".join(f"({i}, {'NULL' if a is None else repr(a)})" for i, a in enumerate(ARMS))
    con.execute(f"CREATE TABLE arms AS SELECT * FROM (VALUES {arms}) AS a(i, arm)")
    # the shadow drives 1 to 4.5 m beside, and each arm a little further from its lane
    moved = "SELECT t.* REPLACE ('run-' || i AS run_id, vehicle_id || shadow AS vehicle_id, x + i * 0.1 + len(shadow) * (1 + i / 2) AS x)"
    changed = {
        "observations": f"{moved} FROM observations t, arms, (VALUES (''), ('s')) AS s(shadow)",
        "snapshots": f"{moved} FROM snapshots t, arms, (VALUES (''), ('s')) AS s(shadow)",
        "commands": "SELECT t.* REPLACE ('run-' || i AS run_id) FROM commands t, arms",
        "runs": "SELECT t.* REPLACE ('run-' || i AS run_id, arm AS scenario_id) FROM (SELECT * FROM runs LIMIT 1) t, arms",
        "road_maps": """SELECT t.* REPLACE (list_concat(connections, [{'from': 'nowhere:left', 'to': [roads[1].id || ':right', 'gone:left']},
                        {'from': roads[1].id || ':right', 'to': ['gone:right']}]) AS connections) FROM road_maps t""",
    }
    for name in TABLES:
        con.execute(f"COPY ({changed.get(name, f'FROM {name}')}) TO '{folder}/{name}.parquet'")
    return folder


def test_incidents_hold_every_tick_once(spark, fleet):
    log = jobs.incident_log(spark, fleet).collect()
    assert {r.kind for r in log} >= {"near_collision", "contact", "stale_command"}
    pairs = jobs.near_collisions(spark, fleet).collect()
    ticks = defaultdict(list)
    for r in pairs:
        ticks[r.run_id, r.vehicle_a, r.vehicle_b].append(r.t)
    want = set()
    for (run, a, b), times in ticks.items():
        times.sort()
        start = 0
        for i, t in enumerate(times):
            if i + 1 == len(times) or times[i + 1] - t > 50:
                want.add((run, a, b, times[start], t, i + 1 - start))
                start = i + 1
    assert {(r.run_id, r.vehicle_id, r.other_id, r.start_t, r.end_t, r.ticks) for r in log if r.kind == "near_collision"} == want
    assert sum(r.ticks for r in log if r.kind == "off_road") == jobs.off_road(spark, fleet).count()
    assert all(r.x is not None for r in log if r.kind != "stale_command")


def test_ticks_are_joined_over_minutes(spark):
    times = [0, 50, 90, 141, 200, *range(59_000, 182_000, 50), 4_000_000]
    ticks = spark.createDataFrame([("a", t) for t in times] + [("b", 7)], "k string, t long")
    got = {tuple(r) for r in joined_ticks(ticks, ["k"]).collect()}
    assert got == {("a", 0, 90, 3), ("a", 141, 141, 1), ("a", 200, 200, 1), ("a", 59_000, 181_950, 2460), ("a", 4_000_000, 4_000_000, 1), ("b", 7, 7, 1)}


def test_policy_rows_are_answered_and_keep_their_split(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    policy = jobs.policy_dataset(spark, d)
    kept = jobs.balanced_by_road_type(spark, d).select("run_id", "vehicle_id", "t", "road_type")
    answered = jobs.state_action_triples(spark, d).where("desired_accel is not null")
    assert policy.count() == answered.join(kept, ["run_id", "vehicle_id", "t"]).count() > 0
    both = policy.join(jobs.dataset_split(spark, d).select("run_id", "vehicle_id", "t", F.col("split").alias("other")), ["run_id", "vehicle_id", "t"])
    assert both.where("split <> other").count() == 0 < both.count()


def test_policy_rows_share_one_feature_table(spark, data_root, monkeypatch):
    obs, commands, runs, maps = (read_table(spark, os.path.join(data_root, "sf0.001"), n) for n in ("observations", "commands", "runs", "road_maps"))
    # made up for the test: ticks recorded twice, without a vehicle, lane or corridor, and runs and commands listed twice
    odd = obs.where("t % 7 = 0").withColumns({"minute": F.concat("minute", F.lit("+")), "x": F.col("x") + 9})
    obs = obs.withColumns({"vehicle_id": F.expr("if(t % 11 = 0, null, vehicle_id)"), "road_id": F.expr("if(t % 13 = 0, null, road_id)"),
                           "corridor_json": F.expr("if(t % 17 = 0, null, corridor_json)")}).unionByName(odd)
    tables = obs, commands.unionByName(commands.withColumn("desired_accel", F.lit(-9.0))), runs.unionByName(runs), maps
    stored, store = [], feat.parked
    monkeypatch.setattr(feat, "parked", lambda df, name: stored.append(name) or store(df, name))
    rows = feat.policy_dataset(*tables).drop("split").collect()
    assert stored.count("tick-features") == 1
    kept = feat.balanced_by_road_type(tables[0], *tables[2:]).select("run_id", "vehicle_id", "t", "road_type")
    answered = feat.state_action_triples(*tables[:2]).where("desired_accel is not null").join(kept, ["run_id", "vehicle_id", "t"])
    want = answered.select(*[c for c in feat.POLICY_COLUMNS if c != "split"]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, want)) and rows
