"""Skew-safe neighbour helpers against a plain sort, with tiny buckets so that most
rows sit on a bucket boundary (made-up rows built by the test)."""

import random

from lanewise.functions.sequence import carry_last_known, with_neighbours, with_sequence


def _rows():
    rnd = random.Random(7)
    rows = []
    for key in ("a", "b", "c"):
        t = 0
        for _ in range(60):
            t += rnd.choice([1, 1, 2, 5, 13])
            lane = rnd.choice([None, "l1", "l2"])
            rows.append((key, t, float(rnd.randint(0, 9)), lane))
    rows.append(("solo", 5, 1.0, None))
    return rows


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return {k: sorted(v, key=lambda r: r[1]) for k, v in out.items()}


def test_sequence_and_neighbours(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v double, lane string")
    seq = {(r.k, r.t): r.seq for r in with_sequence(df, ["k"], "t", bucket=4).collect()}
    got = {
        (r.k, r.t): (r.next1_v, r.prev1_v, r.next3_v, r.prev3_v)
        for r in with_neighbours(df, ["k"], "t", {1: ["v"], -1: ["v"]}, bucket=4)
        .join(with_neighbours(df, ["k"], "t", {3: ["v"], -3: ["v"]}, bucket=4).select("k", "t", "next3_v", "prev3_v"), ["k", "t"])
        .collect()
    }
    for key, rs in _by_key(rows).items():
        for i, r in enumerate(rs):
            assert seq[(key, r[1])] == i + 1

            def at(j):
                return rs[j][2] if 0 <= j < len(rs) else None

            assert got[(key, r[1])] == (at(i + 1), at(i - 1), at(i + 3), at(i - 3))


def test_carry_last_known(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t long, v double, lane string")
    got = {(r.k, r.t): r.last_lane for r in carry_last_known(df, ["k"], "t", "lane", "last_lane", bucket=4).collect()}
    for key, rs in _by_key(rows).items():
        last = None
        for r in rs:
            assert got[(key, r[1])] == last
            if r[3] is not None:
                last = r[3]
