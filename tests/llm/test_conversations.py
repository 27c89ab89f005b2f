"""Conversation repair against all edits of small made-up conversations, damaged on purpose."""

import hashlib
import random
import re
from functools import cache

import pytest

from hourwise.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, stretch string"
FAULTS = ("blank", "duplicate", "truncated")


def brute(rows):
    """What a conversation's repair must give, by trying all edits in order of places."""
    rows = sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or " ", x[2] or " "))
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at, roles):
        """Least (cost, edits, messages) from here on; `roles` is what the pattern still knows of those before."""
        done = [(0, "", ())] if at == len(rows) and roles in ("", "a") else []
        new = "assistant" if roles == "u" else "user"
        steps = []
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((3, "D", (), at + 1, roles))
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] == "truncated")
                steps.append((2 + extra, "R", ((new, text),), at + 1, new[0]))
                if roles + role[:1] in ("s", "u", "su", "ua", "au"):
                    steps.append((extra, "K", ((role, text),), at + 1, role[:1]))
        for cost, edit, out, to, after in steps:
            more = best(to, after)
            done.append((cost + more[0], edit + more[1], out + more[2]))
        return min(done) if done and at == len(rows) else min([*done, *inserted(at, roles)])

    def inserted(at, roles):
        """One or two inserted messages, then another edit; more of them never pay."""
        found = []
        for count in (1, 2):
            state, out = roles, ()
            for _ in range(count):
                state = "a" if state == "u" else "u"
                out += ({"u": "user", "a": "assistant"}[state], ""),
            if at == len(rows):
                if state == "a":
                    found.append((2 * count, "I" * count, out))
                continue
            _, role, text = rows[at]
            extra = int(faults[at] == "truncated")
            steps = [(3, "D", (), state)]
            if faults[at] in ("", "truncated"):
                new = "assistant" if state == "u" else "user"
                steps.append((2 + extra, "R", ((new, text),), new[0]))
                if state + role[:1] in ("ua", "au"):
                    steps.append((extra, "K", ((role, text),), role[:1]))
            for cost, edit, more_out, after in steps:
                more = best(at + 1, after)
                found.append((2 * count + cost + more[0], "I" * count + edit + more[1], out + more_out + more[2]))
        return found

    final = best(0, "") if rows else (0, "", ())
    if final[0] is not None and not rows:
        return None
    turns = {x[0] for x in rows} - {None}
    initials = [x[1][:1] or " " for x in rows]
    told = {x: faults.count(x) for x in FAULTS} | {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": final[0], "audit": final[1]}
    return told, hashlib.sha256("\n".join(f"{a}:{b}" for a, b in final[2]).encode()).hexdigest()


def _rows(count, longest, seed):
    """Made-up conversations with wrong roles, repeated and lost turns, blank and cut texts, and nulls."""
    draw = random.Random(seed)
    rows = []
    for number in range(count):
        turn = draw.randint(0, 2)
        for _ in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice([f"Say {draw.randint(0, 5)}.", f"{draw.randint(0, 10**9)}! \n", f"cut {draw.randint(0, 9)}", f"é{draw.randint(0, 99)}?", "", " \t", None])
            rows.append((number, draw.choice([turn, turn, turn, None]), role, text, "own"))
            turn += draw.choice([0, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize(("count", "longest", "stretch"), [(300, 9, 64), (60, 40, 7)])
def test_repairs_equal_brute_force(spark, monkeypatch, count, longest, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rows = _rows(count, longest, longest)
    found = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    sums = {x.conv_id: x.sha256 for x in conversations.digests(found.messages).collect()}
    summary = {x.conv_id: x.asDict() for x in found.summary.collect()}
    assert len(summary) == count
    for number, told in summary.items():
        want, digest = brute([x[1:4] for x in rows if x[0] == number])
        assert {x: told[x] for x in want} == want, number
        assert sums.get(number, hashlib.sha256(b"").hexdigest()) == digest, number


def test_long_conversations_are_repaired_in_stretches(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(3000) if i != 1500]  # made up
    turns += [(None, 0, "assistant", "No start.", ""), (None, 0, "assistant", "No start.", "")]
    found = conversations.repair(spark.createDataFrame(turns, SCHEMA))
    summary = {x.conv_id: x for x in found.summary.collect()}
    assert (summary[1].gaps, summary[1].illegal, summary[1].cost, summary[1].audit.replace("K", "")) == (1, 1, 2, "I")
    assert (summary[None].duplicate, summary[None].cost, summary[None].audit) == (1, 5, "IKD")
    assert found.messages.where("conv_id = 1").count() == 3000


def test_no_messages_give_no_conversations(spark):
    found = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert found.summary.isEmpty() and found.messages.isEmpty() and conversations.digests(found.messages).isEmpty()
