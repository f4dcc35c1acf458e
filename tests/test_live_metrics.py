"""Live metrics on a made-up feed in several parts: two captures, one a minute behind the other, and a later one."""

import json
import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewise.reference_sql import reference_sql
from lanewise.streaming import live, metrics
from lanewise.streaming.landing import land
from lanewise.streaming.source import bus_stream

START = 1_772_000_000_000
NAMES = (*live.LIVE_METRICS, "latest_state", "stale_commands")


def messages():
    """40 s of three vehicles that drive close to each other in each capture."""
    r = random.Random(5)
    sent = []
    for capture, behind in (("ahead", 0), ("behind", 60_000)):
        for k in range(160):
            t = START + 250 * k - behind
            snapshot = []
            for v in range(3):
                x, lane = 3.0 * k % 180 + 4 * v, f"r-{k // 40}:right"
                point = {"x": x, "y": 1.0, "heading": 0.0, "width": 3.0, "speed_limit": 5.5, "lane_id": lane, "road_id": "r"}
                obs = {"t": t, "id": f"v-{v}", "x": x, "y": 1.0 + v, "heading": 0.0, "speed": 2.0 + v, "lane_corridor": [point]}
                if k % 3:
                    obs["junction"] = {"at_edge": lane, "choices": [], "current_choice": None}
                delay = r.choice([5, 10, 400, 9_000, 15_000]) if r.random() < 0.1 else 10
                if r.random() < 0.05:  # a broken message with the same tick and id comes first
                    sent.append((capture, t + behind, f"sim.obs.v-{v}", json.dumps(obs | {"x": "far"})))
                sent.append((capture, t + behind + delay, f"sim.obs.v-{v}", json.dumps(obs)))
                if r.random() < 0.05:
                    sent.append((capture, t + behind + delay + 700, f"sim.obs.v-{v}", json.dumps(obs | {"y": 40.0})))
                if k % 20 > 2:
                    command = {"t": t, "id": f"v-{v}", "desired_accel": r.random(), "desired_steer": 0.1}
                    sent.append((capture, t + behind + delay + r.choice([20, 20, 2_000]), f"sim.cmd.v-{v}", json.dumps(command)))
                snapshot.append({"id": f"v-{v}", "x": x, "y": 1.0 + v, "heading": 0.0, "length": 4.0, "width": 2.0, "color": "#ff0000"})
            sent.append((capture, t + behind, "sim.snapshots", json.dumps({"t": t, "vehicles": snapshot})))
    later = START + 200_000
    sent.append(("later", later, "sim.obs.v-0", json.dumps({"t": later, "id": "v-0", "x": 0.0, "y": 0.0, "speed": 0.0, "lane_corridor": []})))
    sent.append(("later", later, "sim.snapshots", json.dumps({"t": later, "vehicles": []})))
    sent.sort(key=lambda m: m[1])
    return [(i, capture, ts / 1000, subject, data) for i, (capture, ts, subject, data) in enumerate(sent)]


@pytest.fixture(scope="module")
def feed():
    names, types = ["msg_id", "capture_id", "ts", "subject", "data"], [pa.int64(), pa.string(), pa.float64(), pa.string(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*messages()), types)], names)


def expected(feed, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("bus_messages", feed)
    found = con.execute(reference_sql(f"stream_{name}"))
    columns = [c[0] for c in found.description]
    return found.fetchall(), columns


def add(feed, folder, part, parts=3):
    os.makedirs(folder, exist_ok=True)
    size = -(-feed.num_rows // parts)
    pq.write_table(feed.slice(part * size, size), f"{folder}/{part}.parquet")


def test_ticks_are_told_when_their_deadline_has_passed(spark, scratch):
    # made up for the test: ticks every 50 ms, answered until 200 ms
    observe = lambda k: json.dumps({"t": 1000 + 50 * k, "id": "v"})
    answer = lambda k: json.dumps({"t": 1000 + 50 * k, "id": "v", "desired_accel": 1.0, "desired_steer": 0.0})
    rows = [(2 * k, "c", 1.0 + 0.05 * k, "sim.obs.v", observe(k)) for k in range(20)]
    rows += [(2 * k + 1, "c", 1.02 + 0.05 * k, "sim.cmd.v", answer(k)) for k in range(5)]
    folder, out = f"{scratch}/ticks", f"{scratch}/told"
    spark.createDataFrame(rows, "msg_id long, capture_id string, ts double, subject string, data string").write.parquet(folder)
    land(bus_stream(spark, folder), out)
    query = metrics.start_metric(spark, "stale_commands", out, f"{out}/metrics", once=False)
    try:
        query.processAllAvailable()
        told = {r.t: r.command_age_ms for r in metrics.read_metric(spark, "stale_commands", f"{out}/metrics").collect()}
    finally:
        query.stop()
    # the last tick is at 1950
    assert told == {1000: None} | {1000 + 50 * k: 50 * max(1, k - 4) for k in range(1, 15)}
