"""Repair the turns of chat conversations at the least cost, so that user and assistant alternate.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted, or inserted. The cheapest edits
are a shortest path over the turns (Viterbi): for each state, which is the role that came last,
one survivor holds the best edits that lead to it.

The survivors share a tree of edits in which every node counts who refers to it. What no
survivor leads through is dropped, and edits that all survivors have in common are final: they
are handed on at once. So only the part that is still open takes memory. It is a few turns, but for
conversations in which the first edit depends on the last turn, as when one role says
everything. Of equally cheap survivors, the edits since they parted are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Cost of a turn that stays though it breaks off.
TRUNCATED_COST = 5
NAMES = {"u": "user", "a": "assistant"}
#: States are initials of the last role; a conversation starts in ``""``. What must follow each of them:
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
#: What it costs at most to get by from the first state as well as from the second. A survivor
#: that trails another one by more can't win any more.
BEHIND = {("a", ""): 2, ("a", "s"): 0, ("a", "u"): 5, ("u", "a"): 5, ("u", "s"): 5, ("u", ""): 7, ("s", "u"): 5, ("", "u"): 5}
TURNS_TYPE = "conv_id {key}, place long, edit string, role string, text string"
AUDIT_TYPE = ("conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """A turn as it came in; ``fault`` is null, ``blank``, ``duplicate`` or ``truncated``."""

    number: int | None
    role: str
    text: str
    fault: str | None


class Step(NamedTuple):
    """A final edit; a deletion has no role and text."""

    kind: str
    role: str | None
    text: str | None


class Edit:
    """A node of the tree: one edit after those of its parent. ``holders`` counts its children and survivors.

    ``jump`` leads to an ancestor further up, equally far for nodes of equal depth, so that the
    place where two paths parted is found in few moves.
    """

    __slots__ = ("parent", "jump", "step", "depth", "children", "holders")

    def __init__(self, parent: Edit | None, *step: str | None):
        self.parent, self.step = parent, Step(*step) if step else None
        self.children: list[Edit] = []
        self.depth = self.holders = 0
        self.jump = self
        if parent:
            far = parent.jump
            self.depth = parent.depth + 1
            self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def before(self, other: Edit) -> bool:
        """Do the edits up to here come first in the alphabet? Equally cheap ones never start with each other."""
        a, b = self, other
        while a.depth != b.depth:
            if a.depth < b.depth:
                b = b.jump if b.jump.depth >= a.depth else b.parent
            else:
                a = a.jump if a.jump.depth >= b.depth else a.parent
        while a.parent is not b.parent:
            a, b = (a.parent, b.parent) if a.jump is b.jump else (a.jump, b.jump)
        return a.step.kind < b.step.kind


class Repair:
    """The survivors of one conversation. Edits come out of :meth:`add` and :meth:`close` as soon as they are final."""

    def __init__(self):
        self.settled = Edit(None)
        self.cost = 0
        self.survivors = self._with_inserts({"": (0, self.settled)})
        self._hold({})

    @staticmethod
    def _offer(best: dict, state: str, cost: int, edit: Edit) -> bool:
        held = best.get(state)
        if held is None or cost < held[0] or (cost == held[0] and edit.before(held[1])):
            best[state] = (cost, edit)
            return True
        return False

    def _with_inserts(self, best: dict) -> dict:
        """The survivors, also after turns inserted here."""
        open_states = list(best)
        while open_states:
            cost, edit = best[open_states[0]]
            role = NEXT[open_states.pop(0)]
            if self._offer(best, role, cost + COST[INSERT], Edit(edit, INSERT, NAMES[role], "")):
                open_states.append(role)
        return {state: held for state, held in best.items()
                if not any(best[other][0] + gap < held[0] for (other, behind), gap in BEHIND.items() if behind == state and other in best)}

    def _hold(self, former: dict) -> None:
        """Tie new survivors into the tree, then drop what only former ones led through."""
        for _, edit in self.survivors.values():
            edit.holders += 1
            while edit.parent and edit.holders == 1 and edit is not self.settled:
                edit.parent.children.append(edit)
                edit.parent.holders += 1
                edit = edit.parent
        for _, edit in former.values():
            edit.holders -= 1
            while edit.holders == 0 and edit is not self.settled:
                edit.parent.children.remove(edit)
                edit.parent.holders -= 1
                edit = edit.parent

    def _final(self) -> list[Step]:
        """Edits that all survivors have in common and that were not handed on before."""
        steps = []
        while self.settled.holders == 1 and self.settled.children:
            self.settled = self.settled.children.pop()
            steps.append(self.settled.step)
            self.settled.parent = self.settled.step = None
        return steps

    def add(self, turn: Turn) -> list[Step]:
        best: dict = {}
        for state, (cost, edit) in self.survivors.items():
            self._offer(best, state, cost + COST[DELETE], Edit(edit, DELETE, None, None))
            if turn.fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if turn.fault else 0
            role = NEXT[state]
            if turn.role[:1] == role:
                self._offer(best, role, cost + COST[KEEP], Edit(edit, KEEP, turn.role, turn.text))
            else:
                self._offer(best, role, cost + COST[REROLE], Edit(edit, REROLE, NAMES[role], turn.text))
            if state == "" and turn.role[:1] == "s":
                self._offer(best, "s", cost + COST[KEEP], Edit(edit, KEEP, turn.role, turn.text))
        former, self.survivors = self.survivors, self._with_inserts(best)
        self._hold(former)
        return self._final()

    def close(self) -> list[Step]:
        best: dict = {}
        for state in FINAL:
            if state in self.survivors:
                self._offer(best, "", *self.survivors[state])
        former, self.survivors = self.survivors, best
        self._hold(former)
        self.cost = best[""][0]
        return self._final()


def faults(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, each conversation in one partition and in order.

    A duplicate repeats the role and text of an earlier turn. Sorting finds it, so that no
    conversation has to fit into memory, and one shuffle serves this and the repair.
    """
    named = turns.select(F.col(key).alias("conv_id"), F.col(turn).cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("again") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (named.repartition("conv_id").withColumn("again", again).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "again").drop("again"))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Key and turns of one conversation after another, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[0]):
        yield key, (Turn(*row[1:]) for row in group)


def batched(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)


def _stream(found: DataFrame, rows, schema: str) -> DataFrame:
    """``rows`` of every conversation, made in the order in which its turns are read."""
    schema = schema.format(key=found.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field(0).type, *[pa.int64() if part.endswith(" long") else pa.string() for part in schema.split(", ")[1:]]]
        yield from batched((row for key, turns in conversations(chain([first], batches)) for row in rows(key, turns)), names, kinds)

    return found.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``place`` from 0, the ``edit`` that made them, ``role`` and ``text``.

    Turns are taken by number, null ones first, and those of one number by role and text. A null
    role or text counts as one space. Blank turns and repeated ones always go. Other columns of
    ``turns`` play no part. A conversation of which nothing is left has no rows.
    """

    def rows(conv: object, given: Iterator[Turn]):
        repair, place = Repair(), 0
        for item in chain(given, [None]):
            for step in repair.add(item) if item else repair.close():
                if step.role is not None:
                    yield conv, place, step.kind, step.role, step.text
                    place += 1

    return _stream(faults(turns, key, turn, role, text), rows, TURNS_TYPE)


def audit_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and the initials of the edits, and a digest of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the first and the last one, and
    ``illegal`` neighbouring turns whose roles can't follow each other. Turns are taken as in
    :func:`repaired_turns`. The digest covers ``role:text`` of all repaired turns, joined by
    line feeds, and is computed while they come, since they may not fit into memory.
    """

    def rows(conv: object, given: Iterator[Turn]):
        repair, digest, audit = Repair(), hashlib.sha256(), []
        count = {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal = distinct = kept = 0
        first = last = before = None

        def settle(edits: list[Step]) -> None:
            nonlocal kept
            for edit in edits:
                audit.append(edit.kind)
                if edit.role is not None:
                    digest.update(f"{'' if kept == 0 else chr(10)}{edit.role}:{edit.text}".encode())
                    kept += 1

        for item in given:
            if item.fault:
                count[item.fault] += 1
            if item.number is not None and item.number != last:
                first, last, distinct = item.number if first is None else first, item.number, distinct + 1
            illegal += before is not None and before + item.role[:1] not in ("su", "ua", "au")
            before = item.role[:1]
            settle(repair.add(item))
        settle(repair.close())
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv, gaps, *count.values(), illegal, repair.cost, "".join(audit), digest.hexdigest()

    return _stream(faults(turns, key, turn, role, text), rows, AUDIT_TYPE)
