"""Repair of damaged chat conversations by the cheapest edits of their messages.

A message may be kept (free), given the role of user or assistant (2) or deleted (3), and an empty message of the user or
assistant may be inserted anywhere (2). A sound conversation is empty, or has turns of user and then assistant, behind a system message
or not. Messages that are blank or repeat an earlier one must go; one whose text breaks off costs 1 more if it stays.

The edits form a lattice of places in the conversation and states of the role pattern. Two searches by least cost run through it, from
the start and from the end. Where they meet they finish all crossings of equal cost, and the least string of edits wins.

Conversations can have any length. Messages are sorted by conversation and turn over all tasks and cut into stretches of
STRETCH messages. Each stretch gives the cheapest edits between any two states at its ends, and these are joined to a whole.
What meets in one task for a conversation is one letter for each message, as in its result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.plans.warehouse import materialize

#: Messages in a stretch at most.
STRETCH = 64

#: States of the role pattern: nothing yet, after system, after user, after assistant; the first and the last may end a conversation.
STATES, ENDS = (0, 1, 2, 3), (0, 3)
#: The state after the message of a user or assistant that fits a state.
NEXT = (2, 2, 3, 2)
#: What a kept message leads to, by its role's initial: the states it fits, and the one that follows.
KEPT = {"s": ((0,), 1), "u": ((0, 1, 3), 2), "a": ((2,), 3), "x": ((), 0)}
#: Stands for a message that must go. Others are the role's initial (x: another role), a capital if the text breaks off.
GONE = "-"

#: (cost, edits): initials of Keep, Rerole, Delete and Insert.
Way = tuple[int, str]


class Repair(NamedTuple):
    """`summary` has a row for each conversation, `messages` the messages that it has after its repair."""

    summary: DataFrame
    messages: DataFrame


@cache
def _moves(code: str) -> tuple[list[list[tuple[int, int, str]]], list[list[tuple[int, int, str]]]]:
    """For each state, the (state, cost, edit) that a message of this code leads to, and the ones it may come from."""
    steps = [(state, state, 3, "D") for state in STATES]
    if code != GONE:
        extra = int(code.isupper())
        fits, after = KEPT[code.lower()]
        steps += [(state, NEXT[state], 2 + extra, "R") for state in STATES] + [(state, after, extra, "K") for state in fits]
    return [[(b, c, e) for a, b, c, e in steps if a == x] for x in STATES], [[(a, c, e) for a, b, c, e in steps if b == x] for x in STATES]


@lru_cache(1 << 16)
def cheapest(codes: str, entry: int = 0, ends: tuple[int, ...] = ENDS) -> Way | None:
    """The least (cost, edits) that lead messages with these codes from state `entry` to one of `ends`.

    Equal costs are settled in the order of places, so that a free step can't make a settled string of edits smaller.
    """
    size = len(codes)
    ahead: dict[tuple[int, int], Way] = {}
    behind: dict[tuple[int, int], Way] = {}
    forward = [(0, 0, "", entry)]
    reverse = [(0, -size, "", state) for state in ends]
    heapify(reverse)
    best: Way | None = None

    def cross(cost: int, start: str, end: str) -> None:
        nonlocal best
        if best is None or (cost, start + end) < best:
            best = cost, start + end

    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best[0]):
        if forward[0][0] <= reverse[0][0]:
            cost, place, edits, state = heappop(forward)
            if (place, state) in ahead:
                continue
            ahead[place, state] = cost, edits
            if met := behind.get((place, state)):
                cross(cost + met[0], edits, met[1])
            steps = [(place, NEXT[state], 2, "I")]
            if place < size:
                steps += [(place + 1, *x) for x in _moves(codes[place])[0][state]]
            for to, after, price, edit in steps:
                if met := behind.get((to, after)):
                    cross(cost + price + met[0], edits + edit, met[1])
                if (to, after) not in ahead:
                    heappush(forward, (cost + price, to, edits + edit, after))
        else:
            cost, place, edits, state = heappop(reverse)
            place = -place
            if (place, state) in behind:
                continue
            behind[place, state] = cost, edits
            if met := ahead.get((place, state)):
                cross(cost + met[0], met[1], edits)
            steps = [(place, x, 2, "I") for x in STATES if NEXT[x] == state]
            if place:
                steps += [(place - 1, *x) for x in _moves(codes[place - 1])[1][state]]
            for to, before, price, edit in steps:
                if met := ahead.get((to, before)):
                    cross(cost + price + met[0], met[1], edit + edits)
                if (to, before) not in behind:
                    heappush(reverse, (cost + price, -to, edit + edits, before))
    return best


def joined(tables: list[dict[tuple[int, int], Way]]) -> dict[tuple[int, int], Way]:
    """The least edits between states at both ends of several stretches in a row, halves first."""
    if len(tables) == 1:
        return tables[0]
    left, right = joined(tables[: len(tables) // 2]), joined(tables[len(tables) // 2 :])
    found: dict[tuple[int, int], Way] = {}
    for (entry, middle), (cost, edits) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                way = cost + more, edits + rest
                found[entry, end] = min(found.get((entry, end), way), way)
    return found


def _after(state: int, edit: str, code: str) -> int:
    return state if edit == "D" else KEPT[code.lower()][1] if edit == "K" else NEXT[state]


def parts(edits: str, stretches: list[str]) -> Iterator[tuple[int, str]]:
    """The state before each stretch and its share of the edits; what is inserted between two belongs to the later one."""
    state = at = 0
    for number, codes in enumerate(stretches):
        start, before, row = at, state, 0
        while at < len(edits) and (row < len(codes) or number == len(stretches) - 1):
            inserted = edits[at] == "I"
            state = _after(state, edits[at], "" if inserted else codes[row])
            at, row = at + 1, row + (not inserted)
        yield before, edits[start:at]


def _sorted(messages: DataFrame) -> DataFrame:
    """Messages in order over all tasks, with what can be told from each one alone."""
    own = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text")))
    trimmed = F.expr(r"trim(TRAILING ' \t\n\u000b\f\r' FROM text)")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    code = F.when(trimmed == "", GONE).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    told = own.withColumns({"code": code, "mark": F.xxhash64("role", "text"), "start": F.left("text", F.lit(64)), "copy": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "start", "mark", "copy"]  # copies may lie in several tasks
    return told.repartitionByRange(*order).sortWithinPartitions(*order).drop("start", "copy")


def _stretches(messages: DataFrame) -> DataFrame:
    """Up to STRETCH messages of one conversation in a row; `alone` if no other stretch can belong to it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[dict] = []
        first = True  # the stretch may go on from the task before

        def stretch(closed: bool) -> dict:
            nonlocal number
            number += 1
            turns = [x["turn"] for x in held if x["turn"] is not None]
            fields = {name: [x[name] for x in held] for name in ("role", "text", "mark")}
            roles = "".join(x["role"][:1] or " " for x in held)
            return fields | {"conv_id": held[0]["conv_id"], "stretch": number, "alone": closed and not first, "codes": "".join(x["code"] for x in held), "ends": roles[0] + roles[-1], "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "turns": len(set(turns))}

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if held and (row["conv_id"] != held[0]["conv_id"] or len(held) == STRETCH):
                    closed = row["conv_id"] != held[0]["conv_id"]
                    found.append(stretch(closed))
                    held, first = [], not closed
                held.append(row)
            if found:
                yield pa.RecordBatch.from_pylist(found, kinds)
        if held:
            yield pa.RecordBatch.from_pylist([stretch(False)], kinds)

    kind = messages.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, stretch long, alone boolean, codes string, ends string, illegal long, first_turn long, last_turn long, turns long, role array<string>, text array<string>, mark array<long>"
    kinds = messages.sparkSession.createDataFrame([], schema).toArrow().schema
    return _sorted(messages).mapInArrow(cut, schema)


def _seen_before(stretches: DataFrame) -> DataFrame:
    """(stretch, seen): the marks in a stretch that an earlier one of its conversation has."""
    marks = stretches.where("not alone").select("conv_id", "stretch", F.explode(F.array_distinct("mark")).alias("mark"))
    first = marks.groupBy("conv_id", "mark").agg(F.min("stretch").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.mark") == F.col("b.mark")) & (F.col("a.stretch") > F.col("b.first"))
    return marks.alias("a").join(first.alias("b"), same).groupBy("a.stretch").agg(F.collect_list("a.mark").alias("seen"))


def _ways(stretches: DataFrame) -> DataFrame:
    """Each stretch without its messages: counts of faults, final codes, and the least edits between the states at its ends."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                seen, codes, duplicate = set(row.pop("seen") or ()), [], 0
                for code, mark in zip(row["codes"], row.pop("mark"), strict=True):
                    repeated = code != GONE and mark in seen
                    duplicate += repeated
                    codes.append(GONE if repeated else code)
                    seen.add(mark)
                codes = "".join(codes)
                pairs = [(0, ENDS)] if row["alone"] else [(entry, (end,)) for entry in STATES for end in STATES]
                ways = [(entry, ends[-1], *way) for entry, ends in pairs if (way := cheapest(codes, entry, ends))]
                found.append(row | {"codes": codes, "blank": codes.count(GONE) - duplicate, "duplicate": duplicate, "truncated": sum(x.isupper() for x in codes), "ways": [dict(zip(("entry", "end", "cost", "edits"), x, strict=True)) for x in ways]})
            yield pa.RecordBatch.from_pylist(found, kinds)

    told = stretches.drop("role", "text").join(_seen_before(stretches), "stretch", "left")
    own = told.drop("mark", "seen")
    schema = ", ".join(f"{name} {kind}" for name, kind in own.dtypes) + ", blank long, duplicate long, truncated long, ways array<struct<entry:int,end:int,cost:long,edits:string>>"
    kinds = told.sparkSession.createDataFrame([], schema).toArrow().schema
    return told.mapInArrow(weigh, schema)


def _whole(rows: list[dict]) -> dict:
    """What all stretches of a conversation, in order, say together."""
    if rows[0]["alone"]:
        cost, edits = rows[0]["ways"][0]["cost"], rows[0]["ways"][0]["edits"]
    else:
        ways = joined([{(x["entry"], x["end"]): (x["cost"], x["edits"]) for x in row["ways"]} for row in rows])
        cost, edits = min(ways[0, end] for end in ENDS if (0, end) in ways)
    between = list(zip(rows, rows[1:]))
    dated = [x for x in rows if x["turns"]]
    turns = sum(x["turns"] for x in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
    gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns if dated else 0
    illegal = sum(x["illegal"] for x in rows) + sum(a["ends"][1] + b["ends"][0] not in ("su", "ua", "au") for a, b in between)
    shares = [{"stretch": row["stretch"], "state": state, "edits": part} for row, (state, part) in zip(rows, parts(edits, [x["codes"] for x in rows]), strict=True)]
    return {"gaps": gaps, "illegal": illegal, "cost": cost, "audit": edits, "shares": shares} | {x: sum(row[x] for row in rows) for x in ("blank", "duplicate", "truncated")}


def edited(roles: Iterable[str], texts: Iterable[str], state: int, edits: str) -> list[dict]:
    """Messages after their edits: role, text and edit (K, R or I)."""
    found, rows = [], zip(roles, texts, strict=True)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit in "IR":
            role = "user" if NEXT[state] == 2 else "assistant"
        if edit != "D":
            found.append({"role": role, "text": text, "edit": edit})
            state = _after(state, edit, role[0] if edit == "K" else "")
    return found


def repair(messages: DataFrame) -> Repair:
    """Repair conversations, given as messages (conv_id, turn, role, text) in any order; other columns aren't read.

    A conversation's messages count by turn, nulls first; equal turns by role and text. A null role or text counts as one space, which is
    a role that doesn't fit and a blank text. Repeated rows are duplicates. Each message counts for its first fault.

    `summary` has conv_id, gaps (missing turns between the least and greatest), blank, duplicate, truncated, illegal (neighbours whose
    roles don't follow each other), cost and audit (edits by their initials, of equal costs the ASCII-least). `messages`
    has conv_id, stretch, place (both rising along a conversation), role, text and edit. A conversation that loses all messages has none.
    """
    stretches = materialize(_stretches(messages))
    ways = _ways(stretches)
    rows = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("stretch", *(x for x in ways.columns if x not in ("conv_id", "stretch"))))).alias("rows"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": x["conv_id"]} | _whole(x["rows"]) for x in batch.to_pylist()], kinds)

    kind = messages.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, shares array<struct<stretch:long,state:int,edits:string>>"
    kinds = messages.sparkSession.createDataFrame([], schema).toArrow().schema
    whole = materialize(rows.mapInArrow(finish, schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"conv_id": x["conv_id"], "stretch": x["stretch"], "place": i} | y for x in batch.to_pylist() for i, y in enumerate(edited(x["role"], x["text"], x["state"], x["edits"]))]
            yield pa.RecordBatch.from_pylist(found, fields)

    form = f"conv_id {kind}, stretch long, place int, role string, text string, edit string"
    fields = messages.sparkSession.createDataFrame([], form).toArrow().schema
    shares = whole.select(F.inline("shares"))
    mended = stretches.select("conv_id", "stretch", "role", "text").join(shares, "stretch").mapInArrow(apply, form)
    return Repair(whole.drop("shares"), mended)


def digests(messages: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's `role:text`, joined by newlines, from a Repair's messages.

    A digest needs its text in order. Each task reads its sorted rows once and holds no conversation, however long.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, last, state = [], None, None
        for batch in batches:
            for number, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "role", "text")), strict=True):
                if state is None or number != last:
                    if state:
                        found.append({"conv_id": last, "sha256": state.hexdigest()})
                    last, state = number, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(found, kinds)
            found = []
        if state:
            yield pa.RecordBatch.from_pylist([{"conv_id": last, "sha256": state.hexdigest()}], kinds)

    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, sha256 string"
    kinds = messages.sparkSession.createDataFrame([], schema).toArrow().schema
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "place").mapInArrow(digest, schema)
