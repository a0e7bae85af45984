"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ledgerworks.llm.conversation_repair import SEGMENT, cheapest_edits, conversation_faults, repaired_conversations
from ledgerworks.llm.texts import share_package

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain(turns):
    """Cheapest edits, first by letters, of (role, text, fault) turns: cost, letters and repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        new = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", at, new[0], (*out, (new, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost, edits + "K", at + 1, role[:1], (*out, (role, text))))
                heapq.heappush(heap, (cost + 1, edits + "R", at + 1, new[0], (*out, (new, text))))


def judged(turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (
        r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    seen, found = set(), []
    for _, role, text in turns:
        body = re.findall("[^\x20\x09-\x0D]", text)
        found.append((role, text, "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""))
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    cost, edits, out = plain(found)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(f[2] == k for f in found) for k in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(found, found[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


@pytest.fixture(scope="module")
def conversations():
    rng, found = random.Random(8), {None: [(1, "user", "Who?"), (None, None, None)], -1: [(None, "assistant", "Me.")]}
    for i in range(150):
        length = rng.choice([1, 2, 5, 9]) if i > 8 else rng.choice([SEGMENT - 1, SEGMENT, SEGMENT + 1, 3 * SEGMENT + 5])
        turns = [(0, "system", "Be kind.")] * rng.randint(0, 1) + [(t + 1, "assistant" if t % 2 else "user", f"Turn {t}.") for t in range(length)]
        for at in range(len(turns)):
            turn, role, text = turns[at]
            turns[at] = rng.choice([(turn, role, text)] * 9 + [(turn + 3, role, text), (turn, rng.choice(["user", "tool", "", None]), text), (
                turn, role, rng.choice([None, "", "cut", "Turn 1.", "ends\x85", "Fine! \n"])), (None, role, text)])
        found[i] = turns + rng.sample(turns, rng.randint(0, 1))
    return found


def test_repairs_match_a_plain_search(spark, conversations):
    share_package(spark)
    rows = [(c, *turn, "x", 1) for c, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string, segment int").repartition(4)
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_faults(table).collect()}
    assert found == {c: judged(turns)[0] for c, turns in conversations.items()}
    repaired = {}
    for r in repaired_conversations(table).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert repaired == {c: list(out) for c, turns in conversations.items() if (out := judged(turns)[1])}


def test_no_conversations(spark):
    assert conversation_faults(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_edits_between_states():
    assert cheapest_edits("") == (0, "")
    assert cheapest_edits("u") == (2, "D")
    assert cheapest_edits("uu") == (1, "KR")
    assert cheapest_edits("ub", goal=1) is None
    assert cheapest_edits("sua", entry=3, goal=3) == (2, "DKK")
