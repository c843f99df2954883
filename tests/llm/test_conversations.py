import random
import re
from itertools import groupby, product

import pytest

from mediahouse.llm import conversations
from mediahouse.llm.conversations import BLANK, DUPLICATE, FINE, TRUNCATED, Edits, repair_conversations


def _cheapest(turns):
    """Every list of edits with up to one insertion per place, tried one after another."""
    found = []
    places = [[(), ("user",), ("assistant",)]] * (len(turns) + 1)
    for inserted in product(*places):
        for edits in product("DKR", repeat=len(turns)):
            roles, cost, audit = [], 0, ""
            for extra, edit, (role, fault) in zip(inserted, edits, turns):
                roles += extra
                audit += "I" * len(extra) + edit
                cost += 5 * len(extra) + {"D": 2, "K": 0, "R": 1}[edit]
                cost += 5 * (fault == TRUNCATED and edit != "D")
                cost += 1000 * (fault in (BLANK, DUPLICATE) and edit != "D")
                if edit != "D":
                    roles.append(role if edit == "K" else "?")
            roles += inserted[-1]
            audit += "I" * len(inserted[-1])
            cost += 5 * len(inserted[-1])
            initials = "".join(r[:1] or "-" for r in roles)
            for given in product("ua", repeat=initials.count("?")):
                chosen = iter(given)
                if re.fullmatch("(s?(ua)+)?", re.sub(r"\?", lambda _: next(chosen), initials)):
                    found.append((cost, audit))
                    break
    return min(found)


def test_edits_equal_brute_force():
    draw = random.Random(3)
    for _ in range(60):
        turns = [
            (draw.choice(["user", "user", "assistant", "assistant", "system", " "]), draw.choice([FINE, FINE, FINE, BLANK, DUPLICATE, TRUNCATED]))
            for _ in range(draw.choice([0, 1, 2, 3, 3, 3, 4]))
        ]
        edits = Edits()
        for role, fault in turns:
            edits.add(role[:1], fault)
        assert edits.finish() == _cheapest(turns), turns


def test_insertions_when_they_are_cheap(monkeypatch):
    monkeypatch.setitem(conversations.COST, "D", 20)
    conversations._step.cache_clear()
    edits = Edits()
    for role in "uuaa":
        edits.add(role, FINE)
    cost, audit = edits.finish()
    conversations._step.cache_clear()
    assert (cost, audit) == (2, "KRRK")
    monkeypatch.setitem(conversations.COST, "R", 20)
    edits = Edits()
    for role in "suuaa":
        edits.add(role, FINE)
    assert edits.finish() == (10, "KKIKKIK")
    conversations._step.cache_clear()


def test_notes_of_giant_conversations_are_spilled(monkeypatch):
    monkeypatch.setattr(conversations, "_BLOCK", 64)
    monkeypatch.setattr(conversations, "_IN_MEMORY", 1000)
    draw = random.Random(1)
    turns = [(draw.choice("uas"), draw.choice([FINE, FINE, BLANK, TRUNCATED])) for _ in range(5000)]
    spilled = Edits()
    for turn in turns:
        spilled.add(*turn)
    assert spilled._file._rolled
    found = spilled.finish()
    monkeypatch.setattr(conversations, "_BLOCK", 1 << 20)
    whole = Edits()
    for turn in turns:
        whole.add(*turn)
    assert found == whole.finish()


def _repaired(spark, rows, schema="conv_id bigint, turn bigint, role string, text string"):
    found = repair_conversations(spark.createDataFrame(rows, schema)).collect()
    assert all(r.report is None for r in found if r.role is not None)
    turns = {k: [(r.role, r.text) for r in g if r.role is not None] for k, g in groupby(found, lambda r: r.conv_id)}
    return turns, {r.conv_id: r.report for r in found if r.report is not None}


def test_repaired_turns_and_reports(spark):
    # Invented turns.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 3, "user", "Hello there."),
        (1, 4, "user", "Hello?"),
        (1, 7, "assistant", " \n"),
        (2, None, "user", "Why?"),
        (2, None, None, "Because."),
        (3, 5, "assistant", "It breaks o"),
        (None, 1, "user", None),
    ]
    turns, reports = _repaired(spark, rows)
    assert turns[1] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello there.")]
    assert reports[1].asDict() == {"gaps": 3, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 5, "audit": "KKRDD"}
    # The nameless role sorts first, so both turns get a new one.
    assert turns[2] == [("user", "Because."), ("assistant", "Why?")] and reports[2].gaps == 0 and reports[2].cost == 2
    assert turns[3] == [] and (reports[3].truncated, reports[3].audit) == (1, "D")
    assert turns[None] == [] and reports[None].blank == 1


def test_long_conversation_over_many_batches(spark):
    # One conversation holds nearly all turns.
    rows = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(25_000)] + [(8, 0, "user", "Alone.")]
    turns, reports = _repaired(spark, rows)
    assert turns[7] == [(role, text) for _, _, role, text in rows[:-1]]
    assert reports[7].cost == 0 and reports[7].audit == "K" * 25_000 and turns[8] == []


@pytest.mark.parametrize("extra", ["place", "report", "copy", "second"])
def test_clashing_columns_and_empty_tables(spark, extra):
    schema = f"conv_id string, turn int, role string, text string, {extra} int"
    turns, _ = _repaired(spark, [("a", 0, "user", "One."), ("a", 1, "assistant", "Two.")], "conv_id string, turn int, role string, text string")
    rows = spark.createDataFrame([("a", 0, "user", "One.", 1), ("a", 1, "assistant", "Two.", 2)], schema)
    assert [(r.role, r.text) for r in repair_conversations(rows).where("report is null").collect()] == turns["a"]
    assert repair_conversations(rows.limit(0)).count() == 0
