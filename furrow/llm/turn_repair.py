"""Repairing the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept (free), given the role user or assistant (2) or deleted
(3), and empty turns may be inserted (2); a turn that breaks off costs 1 unless it is deleted.
Blank and repeated turns must go.

What the rest of a conversation costs depends on what was written last: nothing, a system,
a user or an assistant turn. These four costs, less the smallest of them, take only a few
different values. So tables hold, for every value and every block of ``BLOCK`` turns, the
value before the block (the Four-Russians method). A conversation is looked up block by block
from its end; each block is then expanded backward, and read forward for the edits. Of
equally cheap repairs this finds the one whose edits come first in alphabetical order.

Deciding on edits needs one letter per turn, so texts are shuffled only once, to be rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.texts import batch, in_small_batches, saved

BLOCK = 3
_SPACE = " \t\n\x0b\f\r"
# Costs of changing the role, deleting and inserting a turn, and of keeping one that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What a turn is: 4 * role + fault.
_ROLES = "sua"  # initials; any other role is number 3
_FINE, _CUT, _BLANK, _AGAIN = range(4)
_KINDS = 16
# What was written last: nothing (0), a system (1), a user (2) or an assistant turn (3). NEXT is
# where the only user or assistant turn allowed there leads.
_NEXT = (2, 2, 3, 2)
_WHOLE = (0, 3)  # a conversation may end here
_LEGAL = {(0, 1), (1, 2), (2, 1)}

_PLAN = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("script", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_HASH = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)


def _inserted(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _options(kind: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int, str]]:
    """Ways to treat a turn: letter, cost from here to the end, state behind it, what is written."""
    role, fault = divmod(kind, 4)
    yield "D", DELETE + after[state], state, ""
    if fault in (_FINE, _CUT):
        extra = TRUNCATED * (fault == _CUT)
        if (role == 0 and state == 0) or (role in (1, 2) and role + 1 == _NEXT[state]):
            yield "K", extra + after[role + 1], role + 1, "K"
        yield "R", REROLE + extra + after[_NEXT[state]], _NEXT[state], "UA"[_NEXT[state] - 2]


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    return _inserted([min(o[1] for o in _options(kind, q, after)) for q in range(4)])


class Tables:
    """Every value of the four costs, and how turns and blocks of turns change it."""

    def __init__(self):
        self.values = [_inserted([0, 99, 99, 0])]
        steps = []
        for value in self.values:  # grows while new values turn up
            row = []
            for kind in range(_KINDS):
                costs = _before(kind, value)
                less = tuple(c - min(costs) for c in costs)
                if less not in self.values:
                    self.values.append(less)
                row.append((self.values.index(less), min(costs)))
            steps.append(row)
        self.step = np.array(steps)
        blocks = np.array(list(product(range(_KINDS), repeat=BLOCK)))
        at = np.repeat(np.arange(len(self.values))[:, None], len(blocks), 1)
        cost = np.zeros_like(at)
        for k in reversed(range(BLOCK)):
            at, more = np.moveaxis(self.step[at, blocks[:, k]], -1, 0)
            cost += more
        self.value_before, self.cost_of = at.tolist(), cost.tolist()
        self.edited = cache(self._edited)

    def _edited(self, kinds: bytes, value: int, state: int) -> tuple[str, tuple[str, ...], int]:
        """Edits of a few turns, what each writes, and the state behind them.

        ``value`` holds behind the turns. It is led backward through them first.
        """
        after = [self.values[value]]
        for kind in reversed(kinds):
            after.append(_before(kind, after[-1]))
        edits, written = "", []
        for kind, here, behind in zip(kinds, after[:0:-1], after[-2::-1]):
            own = ""
            while True:
                insert = ("I", INSERT + here[_NEXT[state]], _NEXT[state], "ua"[_NEXT[state] - 2])
                letter, _, state, text = min(o for o in [*_options(kind, state, behind), insert] if o[1] == here[state])
                edits, own = edits + letter, own + text
                if letter != "I":
                    break
            written.append(own)
        return edits, tuple(written), state

    def repair(self, kinds: bytes) -> tuple[int, str, list[str]]:
        """The cost, the edits' initials and what each turn of a conversation writes."""
        odd = len(kinds) % BLOCK
        parts = ([kinds[:odd]] if odd else []) + [kinds[i:i + BLOCK] for i in range(odd, len(kinds), BLOCK)]
        value, cost, behind = 0, 0, []
        for part in reversed(parts):
            behind.append(value)
            if len(part) == BLOCK:
                code = reduce(lambda a, b: a * _KINDS + b, part)
                value, cost = self.value_before[value][code], cost + self.cost_of[value][code]
            else:
                for kind in reversed(part):
                    value, more = self.step[value, kind].tolist()
                    cost += more
        cost += self.values[value][0]
        state, edits, written = 0, [], []
        for part, value in zip(parts, reversed(behind)):
            own, texts, state = self.edited(part, value, state)
            edits.append(own)
            written += texts
        while state not in _WHOLE:
            edits.append("I")
            state = _NEXT[state]
            written[-1] += "ua"[state - 2]
        return cost, "".join(edits), written


@cache
def tables() -> Tables:
    """The tables, built once in a Python worker."""
    return Tables()


def _plan(conv: int, turns: list[tuple]) -> tuple:
    """One conversation's row of ``_PLAN``. ``turns`` has (turn number, kind) in order."""
    kinds = bytes(kind for _, kind in turns)
    numbers = {turn for turn, _ in turns if turn is not None}
    faults, roles = [k % 4 for k in kinds], [k // 4 for k in kinds]
    cost, edits, written = tables().repair(kinds)
    return (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(_BLANK),
            faults.count(_AGAIN), faults.count(_CUT), sum(p not in _LEGAL for p in zip(roles, roles[1:])),
            cost, edits, ",".join(written))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, turns = None, []
    for rows in batches:
        out = []
        for own, turn, role, fault, first, copies in zip(*(rows.column(c).to_pylist() for c in (
                "conv_id", "turn", "role", "fault", "first", "copies"))):
            if own != conv:
                if turns:
                    out.append(_plan(conv, turns))
                conv, turns = own, []
            kind = 4 * (_ROLES.find(role[:1]) if role else -1) % _KINDS
            again = kind + (_BLANK if fault == _BLANK else _AGAIN)
            turns.append((turn, kind + fault if first else again))
            turns += [(turn, again)] * (copies - 1)
        yield batch(_PLAN, **dict(zip(_PLAN.names, zip(*out) if out else [[]] * len(_PLAN))))
    if turns:
        yield batch(_PLAN, **{n: [v] for n, v in zip(_PLAN.names, _plan(conv, turns))})


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. Each conversation's script comes before its turns."""
    position = 0
    for rows in batches:
        out = []
        for conv, script, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "script", "role", "text"))):
            if script is not None:
                written, position = iter(script.split(",")), 0
                continue
            for what in next(written):
                new = {"u": "user", "a": "assistant"}.get(what.lower(), role)
                out.append((conv, position, new, "" if what in "ua" else text))
                position += 1
        yield batch(_TURN, **dict(zip(_TURN.names, zip(*out) if out else [[]] * len(_TURN))))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, seen = None, None
    for rows in batches:
        out = []
        for own, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if own != conv:
                if seen:
                    out.append((conv, seen.hexdigest()))
                conv, seen = own, hashlib.sha256()
            else:
                seen.update(b"\n")
            seen.update(f"{role}:{text}".encode())
        yield batch(_HASH, conv_id=[o[0] for o in out], repaired_sha256=[o[1] for o in out])
    if seen:
        yield batch(_HASH, conv_id=[conv], repaired_sha256=[seen.hexdigest()])


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    return in_small_batches(conversations).where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(F.concat(role, F.lit("\n"), text)).alias("digest"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation (conv_id, turn, role, text).

    Turns are taken by number, nulls first, and those of equal number by role and a hash of
    their text. A turn's first fault counts: blank, duplicate of an earlier one, truncated
    (its last character ends no sentence). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles don't follow each other. ``audit`` holds the initials of the edits
    Keep, Rerole, Delete and Insert; ``script`` says what each turn writes.

    Null texts are blank and null roles unknown ones. Rows without conv_id are left out,
    repeated rows are duplicates, further columns are ignored, and an empty table gives an
    empty result. Equal turns are counted before they are dealt out; then a conversation
    passes through one task, which keeps a letter of each turn, as the audit does.
    """
    body = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(body == "", _BLANK).when(F.substring(body, -1, 1).isin(*".!?"), _FINE).otherwise(_CUT)
    # Turns without a number come before all others.
    place = F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)))
    facts = _turns(conversations).select("conv_id", "turn", "role", "digest", fault.alias("fault"), place.alias("place")).groupBy(
        "conv_id", "turn", "role", "digest", "fault", "place").agg(F.count("*").alias("copies"))
    first = facts.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    ordered = facts.join(first, ["conv_id", "digest", "place"], "left").withColumn(
        "first", F.coalesce("first", F.lit(False))).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "digest")
    return ordered.mapInArrow(_plans, _ddl(_PLAN))


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 0, role and text.

    Each conversation's turns lie in order in one partition; texts are streamed, not held.
    """
    turns = _turns(conversations).withColumn("script", F.lit(None).cast("string"))
    return turns.unionByName(plans.select("conv_id", "script"), allowMissingColumns=True).repartition(
        "conv_id").sortWithinPartitions("conv_id", F.col("script").isNull(), "turn", "role", "digest").mapInArrow(
        _rewritten, _ddl(_TURN))


def repair_report(conversations: DataFrame) -> DataFrame:
    """What ``plan_repairs`` found, with a hash of each repaired conversation's ``role:text`` lines."""
    plans = saved(plan_repairs(conversations), "turn-repairs")
    hashes = repaired_turns(conversations, plans).mapInArrow(_hashed, _ddl(_HASH))
    return plans.drop("script").join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
