"""Repair the structure of conversations at the least cost, with an audit of every edit.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  A dynamic program reads the turns in order and keeps,
for each place of that grammar, the cheapest way to get there.  The edits of a way
are a linked list that shares its beginning with the other ways, so a step costs the
same after ten turns as after a million.  Of two equally cheap ways the one whose
edits come first in ASCII order wins.  To compare them, ancestors 1, 2, 4, ... edits
back and hashes of everything up to there lead to the first edit in which they differ.

Edits are K (keep), R (change the role), D (delete) and I (insert an empty turn).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorframe.llm.turns import conversations, in_order, to_batches

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: Places in the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Where a turn leads that gets the only fitting one of the roles user and assistant.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

#: Waiting turns after which the edits that all ways share are settled and their memory is freed.
SETTLE = 2048

SPACE = " \t\n\x0b\x0c\r"
MODULUS, BASE = (1 << 61) - 1, 1_000_003

REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


class Edits:
    """A sequence of edits: the last one, and the sequences 1, 2, 4, ... edits shorter."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit = edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(edit)) % MODULUS if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = tuple(back)

    def cut(self, length: int) -> Edits:
        """The first `length` edits."""
        at, drop = self, self.length - length
        while drop:
            power = drop.bit_length() - 1
            at, drop = at.back[power], drop - (1 << power)
        return at

    def spelled(self, since: Edits) -> str:
        """The edits after `since`, with which this sequence begins."""
        out, at = [], self
        while at.length > since.length:
            out.append(at.edit)
            at = at.back[0]
        return "".join(reversed(out))


def same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of one length are equal.  Equal hashes are checked edit by edit, up to where the lists join."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def shared(a: Edits, b: Edits) -> tuple[Edits, Edits | None, Edits | None]:
    """The longest common beginning, and each sequence up to its first edit after that (None if it has none)."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if same(x, y):
        return x, a.cut(length + 1) if a.length > length else None, b.cut(length + 1) if b.length > length else None
    for power in reversed(range(len(x.back))):
        if power < len(x.back) and not same(x.back[power], y.back[power]):
            x, y = x.back[power], y.back[power]
    return x.back[0], x, y


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether a's edits come before b's in ASCII order."""
    _, x, y = shared(a, b)
    return y is not None and (x is None or x.edit < y.edit)


class Repair:
    """Reads one conversation's turns in order; gives its repaired turns and counts its faults."""

    def __init__(self) -> None:
        self.settled = Edits()
        self.place = START
        self.ways: dict[int, tuple[int, Edits]] = {START: (0, self.settled)}
        self.insert(self.ways)
        self.waiting: list[tuple[str, str]] = []
        self.most_waiting = SETTLE
        self.audit: list[str] = []
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.initial: str | None = None
        self.first = self.last = None

    @staticmethod
    def offer(ways: dict[int, tuple[int, Edits]], place: int, cost: int, before: Edits, edit: str) -> None:
        """Take a way to a place if it is cheaper than the known one, or as cheap and first in ASCII order."""
        known = ways.get(place)
        if known is None or cost < known[0]:
            ways[place] = cost, Edits(before, edit)
        elif cost == known[0] and comes_first(way := Edits(before, edit), known[1]):
            ways[place] = cost, way

    def insert(self, ways: dict[int, tuple[int, Edits]]) -> None:
        """Add the ways that go on by inserting turns.  User turns come first: an assistant turn may follow an inserted one."""
        for place in (START, SYSTEM, ASSISTANT, USER):
            if place in ways:
                cost, edits = ways[place]
                self.offer(ways, NEXT[place], cost + INSERT, edits, "I")

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a turn."""
        said = text.rstrip(SPACE)
        if not said:
            return "blank"
        key = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        if key in self.seen:
            return "duplicate"
        self.seen.add(key)
        return None if said[-1] in ".!?" else "truncated"

    def read(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str]]:
        """Take the next turn; give the repaired turns that are settled by now."""
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        fault = self.fault(role, text)
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        extra = CUT_OFF * (fault == "truncated")
        ways: dict[int, tuple[int, Edits]] = {}
        for place, (cost, edits) in self.ways.items():
            self.offer(ways, place, cost + DELETE, edits, "D")
            if fault in ("blank", "duplicate"):
                continue
            if (place, initial) in KEEP:
                self.offer(ways, KEEP[place, initial], cost + extra, edits, "K")
            self.offer(ways, NEXT[place], cost + REROLE + extra, edits, "R")
        self.insert(ways)
        self.ways = ways
        self.waiting.append((role, text))
        if len(self.waiting) >= self.most_waiting:
            yield from self.settle()
            self.most_waiting = max(SETTLE, 2 * len(self.waiting))

    def settle(self) -> Iterator[tuple[str, str]]:
        """Give the repaired turns on which all ways agree, and forget the edits up to there."""
        agreed, *others = (edits for _, edits in self.ways.values())
        for edits in others:
            agreed = shared(agreed, edits)[0]
        yield from self.apply(agreed)
        start = Edits()
        for place, (cost, edits) in self.ways.items():
            fresh = start
            for edit in edits.spelled(agreed):
                fresh = Edits(fresh, edit)
            self.ways[place] = cost, fresh
        self.settled = start

    def apply(self, edits: Edits) -> Iterator[tuple[str, str]]:
        """The repaired turns that the edits since the settled ones make of the waiting turns."""
        done = 0
        spelled = edits.spelled(self.settled)
        self.audit.append(spelled)
        for edit in spelled:
            role, text = ("", "") if edit == "I" else self.waiting[done]
            done += edit != "I"
            if edit == "D":
                continue
            self.place = KEEP[self.place, role[:1]] if edit == "K" else NEXT[self.place]
            yield (role if edit == "K" else ROLE[self.place]), text
        del self.waiting[:done]

    def finish(self) -> Iterator[tuple[str, str]]:
        """Choose the cheapest way to a sound end; give the rest of the repaired turns."""
        ends = [self.ways[place] for place in (START, ASSISTANT) if place in self.ways]
        self.cost, best = ends[0]
        for cost, edits in ends[1:]:
            if cost < self.cost or cost == self.cost and comes_first(edits, best):
                self.cost, best = cost, edits
        yield from self.apply(best)

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.turns


def repaired(said: Iterable[tuple], repair: Repair) -> Iterator[tuple[str, str]]:
    """Repaired (role, text) of one conversation's rows (conv_id, turn, role, text)."""
    for _, turn, role, text in said:
        yield from repair.read(turn, role or "", text or "")
    yield from repair.finish()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role and text of every turn after the repair.

    Null and blank texts are deleted; null roles fit nowhere and are changed or
    deleted; a turn that repeats an earlier one's role and text is deleted; rows
    without conv_id are one conversation; other columns are left out.  An empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, k, *turn) for conv_id, said in conversations(batches) for k, turn in enumerate(repaired(said, Repair())))
        return to_batches(rows, REPAIRED)

    return in_order(turns).mapInArrow(run, "conv_id long, position long, role string, text string")


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of what `repaired_turns` makes of it.

    ids: conversations (conv_id) to report on even if they have no turn.

    Returns conv_id; gaps, the turn numbers missing between the first and the last;
    blank, duplicate and truncated, the turns with that as their first fault;
    illegal, the neighbours whose roles may not follow each other; cost; audit, the
    edits in order; repaired_sha256 over role:text of the repaired turns, joined by
    newlines.  A conversation without turns has zeros and an empty audit.  Odd rows
    are treated as in `repaired_turns`.
    """
    turns = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("said"))
    if ids is not None:
        turns = turns.unionByName(ids.select("conv_id", F.lit(False).alias("said")).distinct(), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conv_id, said in conversations(batches):
                repair, digest, between = Repair(), hashlib.sha256(), ""
                for role, text in repaired((row[:4] for row in said if row[4]), repair):
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                counts = repair.gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost
                yield conv_id, *counts, "".join(repair.audit), digest.hexdigest()

        return to_batches(rows(), REPORT)

    kinds = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT)
    return in_order(turns, "said").mapInArrow(run, kinds)
