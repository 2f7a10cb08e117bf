"""Repairing the turn order of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept (K), deleted (D) or given another
role (R), and empty ones inserted (I).  Of all sequences of edits that give a
sound conversation the cheapest is taken, and of those the first in ASCII order.

Both aims are one number: its high digits are the cost, its low digits the edits
in order, at fixed places and with zeros behind the last.  Working from the last
turn to the first, the smallest such number for each state of the conversation
decides.  So that numbers stay short, the edits are cut into blocks; one digit
then stands for everything behind the block, by its rank.

Two sequences of the same cost over the same turns never begin with one another
(the longer one would have more insertions, which cost), so cuts change nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS = ".DIKR"
DELETE, INSERT, ROLE, TRUNCATED = 3, 2, 2, 1
#: State after the empty conversation, a system, a user and an assistant turn.
EMPTY, SYSTEM, USER, DONE = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (DONE, "u"): USER, (USER, "a"): DONE}
NAMES = {"u": "user", "a": "assistant"}
#: What it takes to end in each state, as (cost, edits).
ENDINGS = {EMPTY: (0, ""), DONE: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}
BLOCK_TURNS = 32
#: Two edits for each turn of a block and the rank of what follows, three bits each.
LOW = 3 * (2 * BLOCK_TURNS + 1)
SAID, CLOSED = re.compile(r"[^\x20\x09-\x0D]"), re.compile(r"[.!?][\x20\x09-\x0D]*\Z")


def _before(weight: int, edit: str, cost: int) -> int:
    """The weight of a sequence with one more edit in front."""
    low = (weight & ((1 << LOW) - 1)) >> 3
    return ((weight >> LOW) + cost << LOW) + (EDITS.index(edit) << LOW - 3) + low


def _choices(turn: tuple[str, bool, bool], state: int, behind: list[int]) -> Iterator[int]:
    """Weights of all ways to go on from a state with a turn (initial, must go, truncated)."""
    initial, gone, truncated = turn
    yield _before(behind[state], "D", DELETE)
    for role in () if gone else {initial, "u", "a"}:
        edit, cost = ("K", truncated * TRUNCATED) if role == initial else ("R", ROLE + truncated * TRUNCATED)
        if (state, role) in NEXT:
            yield _before(behind[NEXT[state, role]], edit, cost)
        for added in "ua":  # an inserted turn makes room for this one
            between = NEXT.get((state, added))
            if (between, role) in NEXT:
                yield _before(_before(behind[NEXT[between, role]], edit, cost), "I", INSERT)


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits of the best repair of turns, given as (role's initial, must be deleted, truncated)."""
    ranks = sorted(set(ENDINGS.values()), key=lambda end: end[1])
    behind = [(cost << LOW) + (ranks.index((cost, edits)) + 1 << LOW - 3) for _, (cost, edits) in sorted(ENDINGS.items())]
    blocks = []
    for start in reversed(range(0, len(turns), BLOCK_TURNS)):
        for turn in reversed(turns[start:start + BLOCK_TURNS]):
            behind = [min(_choices(turn, state, behind)) for state in range(4)]
        blocks.append(behind)
        order = sorted(set(behind))
        behind = [((weight >> LOW) << LOW) + (order.index(weight) + 1 << LOW - 3) for weight in behind]
    cost, rank, edits = behind[EMPTY] >> LOW, None, []
    for weights in reversed(blocks):
        weight = weights[EMPTY] if rank is None else sorted(set(weights))[rank]
        digits = [weight >> LOW - 3 * (i + 1) & 7 for i in range(LOW // 3)]
        *own, last = digits[:max(i for i, digit in enumerate(digits) if digit) + 1]
        edits += [EDITS[digit] for digit in own]
        rank = last - 1
    return cost, "".join(edits) + ("" if rank is None else ranks[rank][1])


class _Conversation:
    """What is known of one conversation from a first look at its turns, in order."""

    def __init__(self):
        self.turns, self.seen, self.numbers = [], set(), []
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}

    def add(self, number: int | None, role: str, text: str) -> None:
        key = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not SAID.search(text) else "duplicate" if key in self.seen
                 else None if CLOSED.search(text) else "truncated")
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        if self.turns and self.turns[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        if number is not None and self.numbers[-1:] != [number]:
            self.numbers.append(number)

    def settle(self) -> None:
        self.gaps = self.numbers[-1] - self.numbers[0] + 1 - len(self.numbers) if self.numbers else 0
        self.cost, self.edits = cheapest_edits(self.turns)
        self.seen, self.at, self.state, self.place = set(), 0, EMPTY, 0

    def _say(self, role: str | None, text: str) -> tuple[int, str, str]:
        """The next repaired turn; without a role, with the one that is due."""
        role = role or ("assistant" if self.state == USER else "user")
        self.state, self.place = NEXT[self.state, role[:1]], self.place + 1
        return self.place, role, text

    def inserted(self) -> Iterator[tuple[int, str, str]]:
        while self.edits[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._say(None, "")

    def repaired(self, role: str, text: str) -> Iterator[tuple[int, str, str]]:
        """The repaired turns up to and with the next original one."""
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            yield self._say(role if edit == "K" else None, text)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Conversation, tuple[int, str, str] | None]]:
    """(id, conversation, repaired turn) in order; after the last turn of each conversation comes None.

    Every conversation arrives twice: first to find the repair, then to apply it.
    """
    name = held = None
    for batch in batches:
        for own, second, number, role, text in zip(*[batch[c].to_pylist() for c in ("_id", "_second", "_turn", "_role", "_text")]):
            if held is None or own != name:
                if held is not None:
                    yield from ((name, held, turn) for turn in [*held.inserted(), None])
                name, held = own, _Conversation()
            if not second:
                held.add(number, role, text)
                continue
            if not hasattr(held, "edits"):
                held.settle()
            yield from ((name, held, turn) for turn in held.repaired(role, text))
    if held is not None:
        yield from ((name, held, turn) for turn in [*held.inserted(), None])


def _twice(turns: DataFrame, id_col: str) -> DataFrame:
    """All turns two times, each conversation in one partition and in order, so that tasks can read it as a stream."""
    rows = turns.select(F.col(id_col).alias("_id"), F.explode(F.array(F.lit(False), F.lit(True))).alias("_second"),
                        F.col("turn").cast("long").alias("_turn"), F.coalesce("role", F.lit(" ")).alias("_role"),
                        F.coalesce("text", F.lit(" ")).alias("_text"))
    return rows.repartition("_id").sortWithinPartitions("_id", "_second", F.asc_nulls_first("_turn"), "_role", "_text")


def _told(rows: Iterator[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a thousand."""
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names=names)


def _id_types(turns: DataFrame, id_col: str) -> tuple[str, pa.DataType]:
    return turns.schema[id_col].dataType.simpleString(), turns.select(id_col).limit(0).toArrow().schema.types[0]


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of all conversations after their cheapest repair: (id, ``place`` from 1, ``role``, ``text``).

    Turns are taken by number (nulls first), then role and text.  Blank turns and
    those with the role and text of an earlier one are deleted.  A null role or
    text counts as one blank; rows without an id are one conversation.  Texts
    stream through the tasks; what a task holds of a conversation is about a
    hundred bytes for each turn.
    """
    kind, id_type = _id_types(turns, id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((name, *turn) for name, _, turn in _conversations(batches) if turn)
        yield from _told(rows, [id_type, pa.int64(), pa.string(), pa.string()], ["_id", "place", "role", "text"])

    found = _twice(turns, id_col).mapInArrow(run, f"_id {kind}, place long, role string, text string")
    return found.withColumnRenamed("_id", id_col)


def repair_reports(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults and repair of each conversation, one row for each id.

    ``gaps``: turn numbers missing between the smallest and the largest; ``blank``,
    ``duplicate``, ``truncated``: turns by their first fault; ``illegal``: adjacent
    roles that no sound conversation has; ``cost`` and ``audit``: the cheapest edits;
    ``repaired_sha256``: hash of the repaired ``role:text`` lines.  See
    ``repaired_turns`` for order and nulls.
    """
    kind, id_type = _id_types(turns, id_col)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for name, held, turn in _conversations(batches):
            if turn:
                place, role, text = turn
                digest.update(("\n" * (place > 1) + f"{role}:{text}").encode())
            else:
                yield name, held.gaps, *held.counts.values(), held.cost, held.edits, digest.hexdigest()
                digest = hashlib.sha256()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _told(reports(batches), [id_type, *[pa.int64()] * len(counts), pa.string(), pa.string()],
                         ["_id", *counts, "audit", "repaired_sha256"])

    columns = ", ".join(f"{name} long" for name in counts)
    found = _twice(turns, id_col).mapInArrow(run, f"_id {kind}, {columns}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("_id", id_col)
