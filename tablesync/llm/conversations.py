"""Repair the structure of chat conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
in pairs.  Turns can be kept, given to the other speaker or deleted, and empty
turns can be put in; each edit has a price, and blank or repeated turns must
go.  The cheapest edits are found by dynamic programming over four states (what
the repaired turns end with).

A turn acts on the states as a min-plus matrix that depends only on its speaker
and its fault.  So equal consecutive turns form a run, and a run is passed by
binary powers of its matrix, which are kept for later runs.  The edits are then
read off from the first turn on.

Faults are found and turns are ordered without their texts.  The texts are
moved once, to be streamed past their conversation's edits; no task ever holds
the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.corpus import map_texts, saved

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
#: The state that a turn of each speaker leads to, from each state that allows it.
_NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
#: The same for the one speaker, user or assistant, that an inserted or re-assigned turn can have.
_TURN = (2, 2, 3, 2)
_ENDS = (0, 3)
_ROLE = {2: "user", 3: "assistant"}
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
_NEVER = 1 << 60

#: Faults of a turn; a run's symbol is its speaker's initial and one of these.
SOUND, BLANK, REPEATED, TRUNCATED = "", "b", "r", "t"
_BLACK = r"[^\x20\x09-\x0D]"


def _times(x: tuple, y: tuple) -> tuple:
    """Min-plus product of two matrices, or of a matrix and a column."""
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*y)) for row in x)


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, in the order of their initials: initial, cost and next state."""
    speaker, fault = symbol[0], symbol[1:]
    found = [("D", DELETE, state)]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF * (fault == TRUNCATED)
        if (speaker, state) in _NEXT:
            found.append(("K", extra, _NEXT[speaker, state]))
        found.append(("R", REROLE + extra, _TURN[state]))
    return found


_ONE = tuple(tuple(0 if i == j else _NEVER for j in _STATES) for i in _STATES)
_INSERT = tuple(tuple(0 if i == j else INSERT if _TURN[i] == j else _NEVER for j in _STATES) for i in _STATES)
_INSERTS = _times(_INSERT, _times(_INSERT, _INSERT))
_END = _times(_INSERTS, tuple((0 if i in _ENDS else _NEVER,) for i in _STATES))


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple:
    """The matrix of 2**k equal turns, each with the inserts before it."""
    if k:
        return _times(_power(symbol, k - 1), _power(symbol, k - 1))
    turn = tuple(tuple(min([c for _, c, n in _edits(symbol, i) if n == j], default=_NEVER) for j in _STATES) for i in _STATES)
    return _times(_INSERTS, turn)


def _before(symbol: str, n: int, costs: tuple) -> tuple:
    """The cheapest costs from each state before n equal turns, given those after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = _times(_power(symbol, k), costs)
    return costs


def _unrolled(symbol: str, n: int, costs: tuple, state: int, out: list) -> int:
    """Append the cheapest edits of n equal turns to ``out`` and return the state they lead to."""
    if n > 1:
        half = n // 2
        return _unrolled(symbol, half, costs, _unrolled(symbol, n - half, _before(symbol, half, costs), state, out), out)
    here = _times(_power(symbol, 0), costs)
    while True:
        choices = [(e, cost + costs[after][0], after) for e, cost, after in _edits(symbol, state)]
        choices.append(("I", INSERT + here[_TURN[state]][0], _TURN[state]))
        edit, _, state = min(c for c in choices if c[1] == here[state][0])
        out.append(edit)
        if edit != "I":
            return state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones the first in ASCII order.

    ``runs`` holds a symbol (speaker's initial and fault) and how many turns in a row have it.
    """
    costs = [_END]
    for symbol, n in reversed(runs):
        costs.append(_before(symbol, n, costs[-1]))
    out, state = [], 0
    for k, (symbol, n) in enumerate(runs):
        state = _unrolled(symbol, n, costs[-2 - k], state, out)
    while state not in _ENDS:
        out.append("I")
        state = _TURN[state]
    return costs[-1][0][0], "".join(out)


def _examined(turns: list, symbols: list, counts: list) -> tuple:
    """The figures of one conversation, from its groups of equal turns in order."""
    runs: list = []
    for symbol, n in zip(symbols, counts):
        if runs and runs[-1][0] == symbol:
            runs[-1] = (symbol, runs[-1][1] + n)
        elif n:
            runs.append((symbol, n))
    known = np.unique(np.array([t for t in turns if t is not None], np.int64))
    gaps = int(known[-1] - known[0]) + 1 - len(known) if len(known) else 0
    faults = {f: sum(n for s, n in runs if s[1:] == f) for f in (BLANK, REPEATED, TRUNCATED)}
    speakers = [(s[0], n) for s, n in runs]
    illegal = sum(n - 1 for _, n in speakers) + sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(speakers, speakers[1:]))
    return (gaps, *faults.values(), illegal, *cheapest_edits(runs))


def _text_id() -> Column:
    return F.unhex(F.md5("text"))


def _rows(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)


def examined(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for every conversation with turns.

    ``turns`` has the columns ``conv_id, turn, role, text``.  Turns are ordered by number, missing ones
    first; those of one number by role and a hash of the text.  A null role or text is read as one space.

    gaps: numbers missing between the first and the last turn.  blank, duplicate, truncated: turns by their
    first fault; a duplicate repeats an earlier turn's role and text, a truncated one has no final mark.
    illegal: neighbours whose speakers may not follow each other.  cost, audit: the cheapest edits.
    """
    last = F.regexp_extract("text", rf"({_BLACK})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    speaker = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    equal = _rows(turns).groupBy(
        "conv_id", "turn", "role", _text_id().alias("text_id"), speaker.alias("speaker"), fault.alias("fault")
    ).agg(F.count("*").cast("int").alias("n"))

    # The first of all equal turns keeps its fault; the others are duplicates, unless they are blank anyway.
    first = (F.row_number().over(Window.partitionBy("conv_id", "role", "text_id").orderBy("turn")) == 1) | (F.col("fault") == BLANK)
    copies = F.when(F.col("fault") == BLANK, 0).otherwise(F.col("n") - first.cast("int"))
    groups = equal.select(
        "conv_id", F.struct("turn", "role", "text_id", F.concat("speaker", "fault").alias("own"), (F.col("n") - copies).alias("n_own"),
                            F.concat("speaker", F.lit(REPEATED)).alias("copy"), copies.alias("n_copies")).alias("g"))
    ordered = groups.groupBy("conv_id").agg(F.array_sort(F.collect_list("g")).alias("g"))
    pairs = [F.flatten(F.transform("g", lambda g: F.array(g[a], g[b]))) for a, b in (("own", "copy"), ("n_own", "n_copies"))]
    return map_texts(
        ordered, ["conv_id"], "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
        lambda: lambda *columns: [_examined(*c) for c in zip(*columns)], [F.col("g.turn"), *pairs])


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Pass turns by their conversation's edits: ``(report, role, text)`` of every repaired turn.

    A conversation starts with its report, which is passed on with a null role and text.
    """
    edits, at, state, report = "", 0, 0, None

    def inserted():
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, _TURN[state]
            yield report, _ROLE[state], ""

    for row_report, role, text in rows:
        if row_report is not None:
            edits, at, state, report = row_report["audit"], 0, 0, row_report
            yield report, None, None
            yield from inserted()
            continue
        edit, at = edits[at], at + 1
        if edit == "R":
            state = _TURN[state]
            role = _ROLE[state]
        elif edit == "K":
            state = _NEXT[role[0], state]
        if edit != "D":
            yield report, role, text
        yield from inserted()


def _streamed(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``(report, role, text)``: each conversation's report, then its turns in order."""
    report = reports.select("conv_id", F.struct(*reports.columns).alias("report"))
    rows = _rows(turns).withColumn("text_id", _text_id()).unionByName(report, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), "turn", "role", "text_id").select(
        "report", "role", "text")


def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return _edited(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of the repaired conversations, turns numbered from 0."""
    reports = saved(examined(turns), "reports")
    schema = turns.select("conv_id", F.lit(0).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        rows, number = [], 0
        for report, role, text in _passed(batches):
            if role is None:
                number = 0
                continue
            rows.append({"conv_id": report["conv_id"], "turn": number, "role": role, "text": text})
            number += 1
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                rows = []
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return _streamed(turns, reports).mapInArrow(run, schema)


def repair_reports(turns: DataFrame) -> DataFrame:
    """The columns of ``examined`` and ``repaired_sha256``: a hash of the repaired ``role:text`` lines, newline-joined."""
    reports = saved(examined(turns), "reports")
    schema = reports.withColumn("repaired_sha256", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        rows, digest, gap = [], None, b""
        for report, role, text in _passed(batches):
            if role is None:
                if digest:
                    rows[-1]["repaired_sha256"] = digest.hexdigest()
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
                    rows = []
                digest, gap = hashlib.sha256(), b""
                rows.append(dict(report))
                continue
            digest.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
        if digest:
            rows[-1]["repaired_sha256"] = digest.hexdigest()
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return _streamed(turns, reports).mapInArrow(run, schema)
