"""Repair of conversations whose turns are missing, empty, cut off, repeated or given to the wrong speaker.

A repaired conversation may start with a system turn; user and assistant then take turns, the user first and the
assistant last. Each turn is kept, given to the other speaker, or deleted, and empty turns may be inserted. The
cheapest edits come from a dynamic programme over runs of turns with equal role and fault: a run is one min-plus
matrix raised to its length by cached binary powers, and only then are the choices inside it unrolled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.session import parked

SPACES = r"\x20\x09-\x0D"
#: Turns that are stored and shuffled together, and the longest stretch of a run that is unrolled at once.
BLOCK_BITS, STRETCH = 10, 1024
FAR = 1 << 60
#: What has been said so far: nothing, a system turn, a user's turn last, an assistant's turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The speaker whose turn may be inserted or reassigned in each state, and the state that follows.
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NEXT = tuple(AFTER[q, NEXT_ROLE[q]] for q in range(4))
INSERT = REROLE = CUT_OFF = 3
DELETE = 4

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(FAR, *(row[k] + b[k][j] for k in range(4))) for j in range(4)) for row in a)


def _apply(a: Matrix, v: Costs) -> Costs:
    return tuple(min(FAR, *(row[k] + v[k] for k in range(4))) for row in a)


def _matrix(steps: dict[tuple[int, int], int]) -> Matrix:
    return tuple(tuple(steps.get((i, j), FAR) for j in range(4)) for i in range(4))


#: Any number of insertions; two reach every state that insertions can reach.
_ONE = _matrix({(q, q): 0 for q in range(4)} | {(q, NEXT[q]): INSERT for q in range(4)})
INSERTIONS = _times(_times(_ONE, _ONE), _ONE)
END = _apply(INSERTIONS, (0, FAR, FAR, 0))


def _choices(mark: str, q: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn in state ``q``, in the order of the edits' initials.

    ``mark`` is the role's initial and the fault: b(lank), d(uplicate), t(runcated) or a dot.
    """
    if mark[1] in "bd":
        return [("D", DELETE, q)]
    more = CUT_OFF if mark[1] == "t" else 0
    kept = [("K", more, AFTER[q, mark[0]])] if (q, mark[0]) in AFTER else []
    return [("D", DELETE, q), *kept, ("R", REROLE + more, NEXT[q])]


@lru_cache(1024)
def _power(mark: str, k: int) -> Matrix:
    """Cheapest way through 2**k turns that all have this mark, with insertions before each."""
    if k:
        return _times(_power(mark, k - 1), _power(mark, k - 1))
    steps: dict[tuple[int, int], int] = {}
    for q in range(4):
        for _, cost, to in _choices(mark, q):
            steps[q, to] = min(cost, steps.get((q, to), FAR))
    return _times(INSERTIONS, _matrix(steps))


def _before(mark: str, length: int, costs: Costs) -> Costs:
    """Cost to the end from before a run, given that from after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = _apply(_power(mark, k), costs)
    return costs


@lru_cache(1 << 16)
def _unroll(mark: str, length: int, q: int, after: Costs) -> tuple[str, int]:
    """(edits, last state) through a run: the cheapest, and of these the least in string order."""
    costs = [after]
    for _ in range(length):
        costs.append(_apply(_power(mark, 0), costs[-1]))
    edits = []
    for i in range(length, 0, -1):
        while True:
            options = _choices(mark, q)
            options.insert(1, ("I", INSERT, NEXT[q]))
            edit, _, to = next(o for o in options if o[1] + costs[i if o[0] == "I" else i - 1][o[2]] == costs[i][q])
            edits.append(edit)
            q = to
            if edit != "I":
                break
    return "".join(edits), q


def cheapest_edits(blocks: list[str]) -> tuple[int, list[tuple[str, int]]]:
    """(cost, (edits, state before them) of each block) for one conversation.

    A block is a string with two characters a turn, see ``_choices``. Edits are D(elete), I(nsert), K(eep), R(erole).
    """
    runs: list[tuple[int, str, int]] = []
    for number, block in enumerate(blocks):
        for mark, same in groupby(block[i : i + 2] for i in range(0, len(block), 2)):
            length = sum(1 for _ in same)
            runs += [(number, mark, min(STRETCH, length - i)) for i in range(0, length, STRETCH)]
    costs = [END]
    for _, mark, length in reversed(runs):
        costs.append(_before(mark, length, costs[-1]))
    costs.reverse()
    q, out = START, [[[], None] for _ in blocks]
    for (number, mark, length), after in zip(runs, costs[1:]):
        least = min(after)
        if out[number][1] is None:
            out[number][1] = q
        edits, q = _unroll(mark, length, q, tuple(min(FAR, c - least) for c in after))
        out[number][0].append(edits)
    while q not in (START, ASSISTANT):
        out[-1][0].append("I")
        q = NEXT[q]
    return costs[0][START], [("".join(edits), START if state is None else state) for edits, state in out]


def apply_edits(edits: str, q: int, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """The repaired (role, text) turns of a block."""
    names = {"u": "user", "a": "assistant"}
    turns, i = [], 0
    for edit in edits:
        if edit == "K":
            turns.append((roles[i], texts[i]))
            q = AFTER[q, roles[i][0]]
        elif edit != "D":
            turns.append((names[NEXT_ROLE[q]], texts[i] if edit == "R" else ""))
            q = NEXT[q]
        i += edit != "I"
    return turns


SOLVED = "cost long, blank long, duplicate long, truncated long, illegal long, edits array<struct<edits: string, state: int>>"


def _solve(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for blocks in conversations:
        marks = "".join(blocks)
        roles, faults = marks[::2], marks[1::2]
        legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
        cost, edits = cheapest_edits(list(blocks))
        rows.append((cost, *(faults.count(c) for c in "bdt"), max(0, len(roles) - 1 - legal), edits))
    return pd.DataFrame(rows, columns=["cost", "blank", "duplicate", "truncated", "illegal", "edits"])


def _fault(text: Column, first: Column) -> Column:
    last = F.regexp_extract(text, f"([^{SPACES}])[{SPACES}]*\\z", 1)
    return (F.when(last == "", "b").when(~first, "d").when(~last.isin(".", "!", "?"), "t").otherwise("."))


class Repair:
    """Repaired conversations; see ``repair``."""

    def __init__(self, audits: DataFrame, turns: DataFrame):
        #: One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
        self.audits = audits
        #: The repaired turns in blocks of bounded length: conv_id, block, turns array<struct<role, text>>.
        self.turns = turns


def repair(conversations: DataFrame) -> Repair:
    """Find and mend faults in ``conversations`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; turns with the same number by role and text. A null role or
    text counts as one space, so such a text is blank; a null conv_id is a conversation of its own. Repeated rows are
    duplicates. Other columns are ignored, and an empty table gives no rows.

    A conversation of any length is sorted and stored by many tasks; one task sees only two characters for each of
    its turns, as the audit is a single string.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("same", F.unhex(F.md5(F.concat("role", F.lit("\n"), "text"))))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "same"]
    rows = parked(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
                  .withColumn("fault", _fault(F.col("text"), F.lit(True)))
                  .withColumn("initial", F.regexp_extract("role", "^[sua]", 0)), "turns")
    firsts = rows.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    mark = F.concat(F.when(F.col("initial") == "", "x").otherwise(F.col("initial")),
                    F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault")))
    block = F.shiftrightunsigned("at", BLOCK_BITS).alias("block")
    marks = (rows.select("conv_id", "at", "fault", "initial").join(firsts, "at", "left")
             .groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("at", mark.alias("mark")))).alias("marks"))
             .select("conv_id", "block", F.array_join("marks.mark", "").alias("marks")))
    solved = parked(marks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "marks"))).alias("blocks"))
                    .select("conv_id", F.col("blocks.block").alias("block"), F.pandas_udf(_solve, SOLVED)("blocks.marks").alias("found")), "audits")
    gaps = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    audits = (solved.select(F.col("conv_id").alias("c"), "found.*").join(gaps, F.col("c").eqNullSafe(F.col("conv_id")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                      F.array_join("edits.edits", "").alias("audit")))
    edits = (solved.select("conv_id", F.explode(F.arrays_zip("block", F.col("found.edits").alias("edits"))).alias("b"))
             .select(F.coalesce("conv_id", F.lit(0)).alias("k"), F.col("conv_id").isNull().alias("none"),
                     F.col("b.block").alias("block"), "b.edits.*"))
    texts = (rows.groupBy(F.coalesce("conv_id", F.lit(0)).alias("k"), F.col("conv_id").isNull().alias("none"), block)
             .agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    both = texts.join(edits, ["k", "none", "block"]).select(
        F.when(~F.col("none"), F.col("k")).alias("conv_id"), "block", "edits", "state", "turns.role", "turns.text")

    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                turns = apply_edits(*(row.column(c)[0].as_py() for c in ("edits", "state", "role", "text")))
                pairs = pa.array([[{"role": r, "text": t} for r, t in turns]],
                                 pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
                yield pa.record_batch([row.column("conv_id"), row.column("block"), pairs], ["conv_id", "block", "turns"])

    return Repair(audits, both.mapInArrow(mend, "conv_id long, block long, turns array<struct<role: string, text: string>>"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): sha256 of each conversation's ``role:text`` lines.

    A conversation's blocks pass one after the other through one hash, so they are never held together.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    blocks = (turns.where(F.size("turns") > 0).select("conv_id", "block", lines.alias("lines"))
              .repartition("conv_id").sortWithinPartitions("conv_id", "block"))

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        out = lambda: pa.record_batch([pa.array([current], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])
        for batch in batches:
            for conversation, text in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist()):
                if state is not None and conversation == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        yield out()
                    current, state = conversation, hashlib.sha256()
                state.update(text.encode())
        if state is not None:
            yield out()

    return blocks.mapInArrow(hash_lines, "conv_id long, repaired_sha256 string")


def report(conversations: DataFrame) -> DataFrame:
    """``repair``'s audits with the sha256 of each repaired conversation, that of an empty string if nothing is left."""
    found = repair(conversations)
    hashes = digests(found.turns).select(F.col("conv_id").alias("c"), "repaired_sha256")
    return (found.audits.join(hashes, F.col("c").eqNullSafe(F.col("conv_id")), "left").drop("c")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
