"""Repair of broken conversations by the cheapest edits, found while the rows stream by.

A sound conversation may start with a system turn; after that, user and
assistant turns alternate, and it ends with an assistant turn. Rows that are
blank or repeat an earlier row must go. Any row can be kept (K), given the role
user or assistant (R, cost 1) or deleted (D, cost 2), and an empty turn
can be inserted anywhere (I, cost 5). A row left in place although its text
breaks off costs 5 more. Of equally cheap repairs, the one whose letters
come first in ASCII order is chosen.

This is a Viterbi search over four states: nothing kept yet, and a system, user or
assistant turn kept last. The survivors' edits form a tree of back pointers
with reference counts. As soon as all survivors share an ancestor, the edits
up to it are final and leave memory, so a conversation of any length is
repaired while only its undecided end is held.

Inserted turns stand right before a kept row or at the end: an insertion before
a deletion costs the same and comes later in ASCII order. So no survivor's
letters begin with those of another, and one order of all survivors settles
every tie that follows, however long ago they parted.

Null texts and roles are empty ones. Rows of one conversation are taken by turn
(nulls first), then by role and text. Rows without conv_id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it costs at most to go on from one state instead of another: how far the other may lag behind and still win.
DETOURS = {
    START: {SYSTEM: 0, ASSISTANT: 0, USER: INSERT},
    SYSTEM: {START: 2 * INSERT, ASSISTANT: 2 * INSERT, USER: INSERT},
    USER: {START: INSERT + DELETE, SYSTEM: INSERT, ASSISTANT: INSERT},
    ASSISTANT: {START: DELETE, SYSTEM: 0, USER: INSERT},
}
SETTLE_EVERY = 64
OUTPUT_ROWS = 1000


class Edit:
    """A node of the tree: one edit, and how many later edits or survivors build on it."""

    __slots__ = ("before", "letter", "role", "text", "references")

    def __init__(self, before: Edit | None, letter: str, role: str | None = None, text: str | None = None):
        self.before, self.letter, self.role, self.text, self.references = before, letter, role, text, 0
        if before is not None:
            before.references += 1


def _release(edit: Edit | None) -> None:
    """Give up one reference, and every edit that nothing else builds on."""
    while edit is not None:
        edit.references -= 1
        if edit.references:
            return
        edit = edit.before


def fault(text: str, repeats: bool) -> str | None:
    """The first fault of a row: blank, duplicate or truncated."""
    words = text.rstrip(BLANKS)
    if not words:
        return "blank"
    if repeats:
        return "duplicate"
    return None if words[-1] in ".!?" else "truncated"


class Repair:
    """The search over one conversation; both methods return the edits that became final."""

    def __init__(self) -> None:
        root = Edit(None, "")
        root.references = 1
        # Per state: cost, place in the order of all survivors' letters, and last edit.
        self.survivors: dict[int, tuple[int, int, Edit]] = {START: (0, 0, root)}
        self.rows, self.next_look, self.cost = 0, SETTLE_EVERY, 0

    def add(self, role: str, text: str, found: str | None) -> list[Edit]:
        best: dict[int, tuple[int, int, str, int]] = {}

        def offer(state: int, *way: int | str) -> None:
            if state not in best or way < best[state]:
                best[state] = way

        for state, (cost, place, _) in self.survivors.items():
            offer(state, cost + DELETE, place, "D", state)
            if found in ("blank", "duplicate"):
                continue
            left = cost + TRUNCATED * (found == "truncated")
            if state == START and role[:1] == "s":
                offer(SYSTEM, left, place, "K", state)
            for target, name in ROLES.items():
                follows = (state == USER) == (target == ASSISTANT)
                kept = role[:1] == name[0]
                price = left + REROLE * (not kept) + INSERT * (not follows)
                offer(target, price, place, "I" * (not follows) + ("K" if kept else "R"), state)

        alive = {s: way for s, way in best.items() if not any(self._beaten(way, other, DETOURS[o][s]) for o, other in best.items() if o != s)}
        order = sorted(alive, key=lambda s: alive[s][1:3])
        grown = {}
        for new, (cost, _, letters, state) in alive.items():
            last = self.survivors[state][2]
            if letters[0] == "I":
                last = Edit(last, "I", ROLES[ASSISTANT if state == USER else USER], "")
            kept_role = ROLES[new] if letters[-1] == "R" else role
            last = Edit(last, "D") if letters == "D" else Edit(last, letters[-1], kept_role, text)
            last.references += 1
            grown[new] = (cost, order.index(new), last)
        for _, _, last in self.survivors.values():
            _release(last)
        self.survivors = grown
        self.rows += 1
        return self._settle() if self.rows == self.next_look else []

    @staticmethod
    def _beaten(way: tuple, other: tuple, detour: int) -> bool:
        """Whether no continuation of ``way`` can win against one of ``other``."""
        return way[0] > other[0] + detour or (not detour and way[0] == other[0] and way[1:3] > other[1:3])

    def _settle(self) -> list[Edit]:
        path, edit = [], next(iter(self.survivors.values()))[2]
        while edit.before is not None:
            path.append(edit)
            edit = edit.before
        final = []
        for edit in reversed(path):
            if edit.before.references > 1:
                break
            final.append(edit)
            edit.before = None
        # Walking back takes as long as the undecided end, so the next look waits for as many rows.
        self.next_look = self.rows + max(SETTLE_EVERY, len(path) - len(final))
        return final

    def finish(self) -> list[Edit]:
        """Choose the best survivor that ends well, after inserting what it lacks."""
        missing = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}
        ends = [(cost + INSERT * len(missing[s]), place, s) for s, (cost, place, _) in self.survivors.items()]
        self.cost, _, state = min(ends)
        last = self.survivors[state][2]
        for role in missing[state]:
            last = Edit(last, "I", ROLES[role], "")
        path = []
        while last.before is not None:
            path.append(last)
            last = last.before
        return path[::-1]


def _ordered(turns: DataFrame) -> DataFrame:
    """Rows of each conversation together and in order, with ``repeats``: whether an earlier row says the same."""
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *said)
    turn = F.asc_nulls_first("turn")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn)) > 1
    rows = rows.withColumn("repeats", again)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", turn, "role", "text", "repeats")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Every conv_id with its rows (turn, role, text, repeats), which must be used up before the next."""
    columns = ("conv_id", "turn", "role", "text", "repeats")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        yield conv_id, (row[1:] for row in own)


def _written(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, OUTPUT_ROWS)):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*some, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in _conversations(batches):
        repair, places = Repair(), count(1)
        final = (repair.add(role, text, fault(text, repeats)) for _, role, text, repeats in rows)
        for edit in chain(chain.from_iterable(final), _last_edits(repair)):
            yield conv_id, next(places), edit.letter, edit.role, edit.text


def _last_edits(repair: Repair) -> Iterator[Edit]:
    """The edits left at the end, asked for only then."""
    yield from repair.finish()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, place, edit, role and text: the edits of every conversation in order, from conv_id, turn, role and text.

    A deletion has neither role nor text; the other rows are the repaired conversation.
    """
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()})
    return _ordered(turns).mapInArrow(
        lambda batches: _written(_edits(batches), schema), "conv_id long, place long, edit string, role string, text string"
    )


class Audit:
    """Counts over one conversation's rows, and what its repair gives."""

    def __init__(self) -> None:
        self.repair, self.faults, self.letters = Repair(), Counter(), []
        self.text, self.any_text = hashlib.sha256(), False
        self.first = self.last = self.role = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, repeats: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.turns += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        found = fault(text, repeats)
        self.faults[found] += 1
        self._take(self.repair.add(role, text, found))

    def _take(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.letters.append(edit.letter)
            if edit.letter != "D":
                self.text.update(("\n" * self.any_text + f"{edit.role}:{edit.text}").encode("utf-8", "replace"))
                self.any_text = True

    def row(self) -> tuple:
        self._take(self.repair.finish())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (self.faults[x] for x in ("blank", "duplicate", "truncated"))
        return gaps, *counts, self.illegal, self.repair.cost, "".join(self.letters), self.text.hexdigest()


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in _conversations(batches):
        audit = Audit()
        for row in rows:
            audit.add(*row)
        yield conv_id, *audit.row()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the letters and cost of its cheapest repair, and the result's digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``repaired_sha256`` is the SHA-256 of the repaired turns, "role:text" each, joined by line feeds. It is
    computed as the edits become final, so no conversation is ever held whole.
    """
    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    texts = ("audit", "repaired_sha256")
    schema = pa.schema([*((n, pa.int64()) for n in numbers), *((t, pa.string()) for t in texts)])
    columns = ", ".join([*(f"{n} long" for n in numbers), *(f"{t} string" for t in texts)])
    return _ordered(turns).mapInArrow(lambda batches: _written(_audits(batches), schema), columns)
