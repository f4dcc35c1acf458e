"""Conversation repair against an exhaustive search; all turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from lanewise.llm import dialogue


def by_search(rows):
    """Cheapest edits by uniform-cost search over (cost, edits): the first goal taken is also the least string."""
    marks, seen = [], set()
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        marks.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else ".")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, said, turns = heapq.heappop(heap)
        if i == len(rows) and (not said or (said.lstrip("s") and said[-1] == "a")):
            return cost, edits, list(turns), marks
        key = (i, "" if not said else "s" if said == "s" else said[-1])
        if key in done:
            continue
        done.add(key)
        expected = "assistant" if said and said[-1] == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", i, said + expected[0], (*turns, (expected, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, said, turns))
            if marks[i] in ".t":
                more, (role, text) = 3 * (marks[i] == "t"), rows[i]
                heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, said + expected[0], (*turns, (expected, text))))
                if role[:1] == expected[0] or role[:1] == "s" and not said:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, said + role[0], (*turns, (role, text))))


def made_up(seed, length):
    r = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", " ", "", "narrator"]
    texts = [f"Hello {i}." for i in range(60)] + ["", " \n", "Cut off", "Same.", "Same."]
    rows = [(r.choice(roles) if r.random() < 0.4 else ("user", "assistant")[i % 2], r.choice(texts)) for i in range(length)]
    return [x for row in rows for x in [row] * (1 + (r.random() < 0.1))]


def test_repairs_match_a_search(spark):
    talks = {i: made_up(i, i % 12) for i in range(120)} | {500: [("user", "Go on.")] * 1500 + [("assistant", f"Yes {i}.") for i in range(1200)]}
    rows = [(i, t, role, text, "extra") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(7)
    got = {r.conv_id: r for r in dialogue.report(table).collect()}
    assert set(got) == {i for i, talk in talks.items() if talk}
    for i, row in got.items():
        cost, edits, turns, marks = by_search(talks[i])
        assert (row.cost, row.audit) == (cost, edits), (i, talks[i])
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [marks.count(c) for c in "bdt"]
        initials = [role[:1] for role, _ in talks[i]]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_runs_equal_single_steps():
    costs = dialogue.END
    for length in range(1, 70):
        costs = dialogue._apply(dialogue._power("at", 0), costs)
        assert dialogue._before("at", length, dialogue.END) == costs


def test_odd_conversations(spark):
    rows = [(1, None, "user", "First?"), (1, 0, "assistant", "Yes."), (1, 4, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."),
            (2, None, "system", "x" * 300_000 + "."), (3, 5, "user", "A."), (3, 5, "assistant", "B.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in dialogue.report(table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].audit) == (3, 1, "KKD")
    assert (got[None].duplicate, got[None].audit, got[None].cost) == (1, "KDI", 7)
    assert (got[2].gaps, got[2].audit) == (0, "D")
    # turns with the same number are taken by role
    assert got[3].illegal == 0 and got[3].gaps == 0
    assert dialogue.report(table.limit(0)).count() == 0


@pytest.mark.parametrize("blocks", [["u.a.", "u.a."], ["u.a.u.a."]])
def test_blocks_do_not_change_edits(blocks):
    cost, edits = dialogue.cheapest_edits(blocks)
    assert cost == 0 and "".join(e for e, _ in edits) == "KKKK"
