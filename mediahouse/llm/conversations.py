"""Repairing the turns of conversations with as few changes as possible.

A whole conversation is an optional system turn, then pairs of a user's and an
assistant's turn.  Turns are kept, given another role or deleted, and missing ones are
inserted; each change has a cost, and the cheapest list of edits wins.

Spark brings the turns of a conversation together and sorts them.  A dynamic program
reads them as a stream.  Between two turns it holds no more than the best cost for each of
four states, so a conversation may be of any length.  For each turn it notes in one number
how every state was reached; these notes go to a spill file when a conversation is giant.
Every conversation comes by twice: first without its texts, to find the edits, then with
them, to apply the edits.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_OF_TURN = DELETE + KEEP + REROLE
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # of a turn that breaks off and stays

# What a turn suffers from, the first that applies.
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)

# States: nothing yet, after the system, after a user, after an assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_MISSING = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role that may follow, the system apart
_WHOLE = (0, 3)
_NAMES = {"u": "user", "a": "assistant"}

_START = ((0, 0), None, None, None)
_BLOCK = 1 << 16  # notes written or read at a time
_IN_MEMORY = 1 << 24  # bytes of notes kept in memory

_SPACE = " \t\n\v\f\r"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_OUT = f"conv_id string, place long, role string, text string, report struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>"


def _after_inserts(state: int) -> Iterator[tuple[int, int]]:
    """Number of turns inserted and the state they lead to.  More than two lead nowhere new."""
    for number in range(3):
        yield number, state
        state = _NEXT[state, _MISSING[state]]


@cache
def _step(states: tuple, initial: str, fault: int) -> tuple[tuple, int, int]:
    """States after a turn, the cost common to all of them, and the note on how each was reached.

    A state is its cost and the rank of its edits in the order of ASCII.  Edits that
    lead to different states after the same turn are never the beginning of one another,
    so what is added later doesn't change their order."""
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    best: dict[int, tuple] = {}
    for before, known in enumerate(states):
        if known is None:
            continue
        for inserted, at in _after_inserts(before):
            ways = [(DELETE, at, COST[DELETE])]
            if fault not in (BLANK, DUPLICATE):
                ways.append((REROLE, _NEXT[at, _MISSING[at]], COST[REROLE] + extra))
                if (at, initial) in _NEXT:
                    ways.append((KEEP, _NEXT[at, initial], COST[KEEP] + extra))
            for edit, to, cost in ways:
                way = (known[0] + inserted * COST[INSERT] + cost, (known[1], INSERT * inserted + edit), before)
                best[to] = min(best.get(to, way), way)
    common = min(way[0] for way in best.values())
    order = sorted({way[1] for way in best.values()})
    note = 0
    for to, (_, (_, edits), before) in best.items():
        code = before | (len(edits) - 1) << 2 | _OF_TURN.index(edits[-1]) << 4
        note |= code << 6 * to
    after = tuple((best[q][0] - common, order.index(best[q][1])) if q in best else None for q in range(4))
    return after, common, note


class Edits:
    """The cheapest edits of one conversation, found turn by turn."""

    def __init__(self) -> None:
        self._states, self._cost = _START, 0
        self._notes = array("I")
        self._file = None

    def add(self, initial: str, fault: int) -> None:
        self._states, cost, note = _step(self._states, initial, fault)
        self._cost += cost
        self._notes.append(note)
        if len(self._notes) == _BLOCK:
            if self._file is None:
                # Where Spark's own sorts spill; the file goes with the task.
                folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
                self._file = SpooledTemporaryFile(_IN_MEMORY, dir=folder)
            self._file.write(self._notes.tobytes())
            self._notes = array("I")

    def _backwards(self) -> Iterator[int]:
        yield from reversed(self._notes)
        if self._file is not None:
            size = _BLOCK * self._notes.itemsize
            for start in range(self._file.tell() - size, -1, -size):
                self._file.seek(start)
                yield from reversed(array("I", self._file.read(size)))
            self._file.close()

    def finish(self) -> tuple[int, str]:
        """Total cost, and one letter per edit in order."""
        ends = []
        for state, known in enumerate(self._states):
            for inserted, at in _after_inserts(state) if known else ():
                if at in _WHOLE:
                    ends.append((known[0] + inserted * COST[INSERT], known[1], inserted, state))
        cost, _, inserted, state = min(ends)
        audit = bytearray(INSERT.encode() * inserted)
        for note in self._backwards():
            code = note >> 6 * state & 63
            audit.append(ord(_OF_TURN[code >> 4]))
            audit += INSERT.encode() * (code >> 2 & 3)
            state = code & 3
        audit.reverse()
        return self._cost + cost, audit.decode()


class _Conversation:
    """Figures, edits and, once those are known, the place reached in applying them."""

    def __init__(self, name: str | None):
        self.name, self.edits = name, Edits()
        self.report = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.turn = self.initial = self.audit = None
        self.at = self.place = self.state = 0

    def read(self, turn: str | None, role: str, fault: int) -> None:
        if turn is not None:
            if self.turn is not None:
                self.report["gaps"] += max(0, int(turn) - self.turn - 1)
            self.turn = int(turn)
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.report["illegal"] += 1
        self.initial = initial
        if fault:
            self.report[("blank", "duplicate", "truncated")[fault - 1]] += 1
        self.edits.add(initial, fault)

    def _turn(self, role: str, text: str) -> tuple:
        self.state = _NEXT[self.state, role[:1]]
        self.place += 1
        return self.name, self.place - 1, role, text, None

    def _inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield self._turn(_NAMES[_MISSING[self.state]], "")

    def apply(self, role: str, text: str) -> Iterator[tuple]:
        """The repaired turns up to and including this one."""
        if self.audit is None:
            self.report["cost"], self.audit = self.edits.finish()
        yield from self._inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._turn(role if edit == KEEP else _NAMES[_MISSING[self.state]], text)

    def close(self) -> Iterator[tuple]:
        yield from self._inserted()
        yield self.name, None, None, None, self.report | {"audit": self.audit}


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None

    def frame(rows: list[tuple]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=["conv_id", "place", "role", "text", "report"], dtype=object)
        return made.astype({"place": "Int64"})

    for batch in batches:
        rows: list[tuple] = []
        columns = (batch[c].tolist() for c in ("conv_id", "turn", "role", "text", "fault", "second"))
        for name, turn, role, text, fault, second in zip(*columns):
            if current is None or current.name != name:
                if current is not None:
                    rows += current.close()
                current = _Conversation(name)
            if second:
                rows += current.apply(role, text)
            else:
                current.read(turn, role, fault)
        yield frame(rows)
    if current is not None:
        yield frame(list(current.close()))


def _fault(text: Column, copy: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1))
    return F.when(last == "", BLANK).when(copy > 1, DUPLICATE).when(~last.isin(*".!?"), TRUNCATED).otherwise(FINE)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of all conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, place, role, text, report``.  The turns of a conversation come in
    order, numbered by ``place`` from 0, with a null ``report``.  One row with nothing but
    the ``report`` closes every conversation: ``gaps`` (turn numbers missing), turns that
    are ``blank``, repeat an earlier one (``duplicate``) or break off (``truncated``),
    ``illegal`` changes of role, and the ``cost`` and letters (``audit``) of the edits.  These
    rows of a conversation lie in one partition, one after another.

    Null roles and texts count as one space.  Turns are sorted by number, nulls first, then
    by role and a checksum of the text, so repeated numbers and repeated rows have a fixed
    order.  A null ``conv_id`` is a conversation of its own.  An empty table gives no rows.
    """
    kind = turns.schema["conv_id"].dataType
    space = F.lit(" ")
    rows = turns.select(
        # As text, numbers with nulls among them stay exact in pandas.
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    ).withColumn("checksum", F.md5("text"))
    same = Window.partitionBy("conv_id", "role", "checksum").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    rows = rows.withColumn("fault", _fault(F.col("text"), F.col("copy")))
    # Each turn twice: without its text to find the edits, with it to apply them.
    passes = F.array(
        F.struct(F.lit(False).alias("second"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(True).alias("second"), F.col("text")),
    )
    ordered = (
        rows.withColumn("read", F.explode(passes))
        .select("conv_id", "turn", "role", "checksum", "copy", "fault", "read.second", "read.text")
        .sortWithinPartitions("conv_id", "second", "turn", "role", "checksum", "copy")
        .select("conv_id", F.col("turn").cast("string").alias("turn"), "role", "text", "fault", "second")
    )
    found = ordered.mapInPandas(_repaired, _OUT)
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
