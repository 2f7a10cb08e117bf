"""Conversation repair against a search over all sequences of edits, on chats made up for these tests."""

import hashlib
import random
import re

import pytest

from starweave.llm import dialogues
from starweave.llm.dialogues import cheapest_edits, repair_reports, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """Smallest (cost, edits, roles) over every sequence of edits with at most two insertions in a row."""
    best = (3 * len(turns) + 1, "", "")

    def go(at, roles, edits, cost, added):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and SOUND.fullmatch(roles):
            best = min(best, (cost, edits, roles))
        if added < 2:
            for role in "ua":
                go(at, roles + role, edits + "I", cost + 2, added + 1)
        if at < len(turns):
            initial, gone, cut = turns[at]
            go(at + 1, roles, edits + "D", cost + 3, 0)
            for role in () if gone else {initial, "u", "a"}:
                go(at + 1, roles + (role or "?"), edits + "RK"[role == initial], cost + 2 * (role != initial) + cut, 0)

    go(0, "", "", 0, 0)
    return best


@pytest.fixture(params=[1, 3, 32])
def block_turns(request, monkeypatch):
    monkeypatch.setattr(dialogues, "BLOCK_TURNS", request.param)
    monkeypatch.setattr(dialogues, "LOW", 3 * (2 * request.param + 1))


def test_edits_are_the_cheapest_and_first(block_turns):
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice(["s", "u", "u", "a", "a", "x", ""]), draw.random() < 0.15, False) for _ in range(draw.randint(0, 5))]
        turns = [(role, gone, not gone and draw.random() < 0.3) for role, gone, _ in turns]
        assert cheapest_edits(turns) == all_edits(turns)[:2]


def test_long_conversations_do_not_depend_on_blocks(monkeypatch):
    draw = random.Random(6)
    turns = [(draw.choice("suaua"), draw.random() < 0.1, False) for _ in range(700)]
    want = cheapest_edits(turns)
    monkeypatch.setattr(dialogues, "BLOCK_TURNS", 701)
    monkeypatch.setattr(dialogues, "LOW", 3 * 1403)
    assert cheapest_edits(turns) == want


def plain_report(turns):
    seen, facts, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        facts.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits, roles = all_edits(facts)
    lines, rows, due = [], iter(turns), iter(roles)
    for edit in edits:
        row = None if edit == "I" else next(rows)
        if edit != "D":
            role = {"s": "system", "u": "user", "a": "assistant"}[next(due)]
            lines.append((role, row[2] if row else ""))
    numbers = {n for n, _, _ in turns if n is not None}
    pairs = [a[0] + b[0] for a, b in zip(facts, facts[1:])]
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest()
    return ((max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
             sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits, digest), lines)


def test_reports_and_repaired_turns_match_a_plain_version(spark):
    draw, rows = random.Random(7), []
    texts = ["Yes.", "No!", "why", "", " \n", None, "é?\n", "a.b", "long " * 30000]
    for chat in range(60):
        for _ in range(draw.randint(1, 5)):
            rows.append((chat or None, draw.choice([None, 0, 1, 2, 3, 7]), draw.choice(["system", "user", "user", "assistant", "assistant", None]),
                         draw.choice(texts), "x", 1))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, _id string, place int").repartition(7)
    chats = {}
    for chat, turn, role, text, _, _ in rows:
        chats.setdefault(chat, []).append((turn, " " if role is None else role, " " if text is None else text))
    want = {chat: plain_report(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))) for chat, turns in chats.items()}
    assert {r.conv_id: tuple(r)[1:] for r in repair_reports(frame).collect()} == {chat: report for chat, (report, _) in want.items()}
    repaired = {}
    for r in repaired_turns(frame).orderBy("place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {chat: lines for chat, (_, lines) in want.items() if lines}
    assert repair_reports(frame.limit(0)).count() == repaired_turns(frame.limit(0)).count() == 0
