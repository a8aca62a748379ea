"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from revlens.llm import repairs
from revlens.llm.repairs import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"


def searched(turns):
    """Faults, cost, edits and repaired text of one conversation, by trying every edit at every turn."""
    turns = sorted(((t is not None, t or 0, t, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    faults, seen = [], set()
    for *_, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, kept, inserted=0):
        """Cheapest edits from turn ``i`` on, after a kept turn with the initial ``kept`` and some inserted ones."""
        ways = [(0, "", ())] if i == len(turns) and kept in ("", "a") else []
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[kept]
        role = {"u": "user", "a": "assistant"}[follows]

        def way(price, edit, rest, *line):
            cost, edits, lines = rest
            ways.append((price + cost, edit + edits, (*line, *lines)))
        if inserted < 3:
            way(2, "I", best(i, follows, inserted + 1), f"{role}:")
        if i < len(turns):
            initial, text, extra = turns[i][3][:1], turns[i][4], faults[i] == "truncated"
            way(3, "D", best(i + 1, kept))
            if faults[i] not in ("blank", "duplicate"):
                if initial == follows or (initial == "s" and kept == ""):
                    way(extra, "K", best(i + 1, initial), f"{turns[i][3]}:{text}")
                way(2 + extra, "R", best(i + 1, follows), f"{role}:{text}")
        return min(ways, default=(10**9, "", ()))

    cost, edits, lines = best(0, "")
    numbers = [t[2] for t in turns if t[2] is not None]
    initials = [t[3][:1] for t in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, most):
    """Damaged chat turns, made up for the test."""
    rng = random.Random(seed)
    texts = ["Hello.", "Hello", "Why?", "Because it is so", "Fine!", "", " \n", None, "ok.", "é…", "No. "]
    return {conv: [(rng.choice([None, *range(8)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rng.choice(texts))
                   for _ in range(rng.randint(1, most))] for conv in range(400)}


@pytest.mark.parametrize("held", [3, repairs.HELD])
def test_edits_equal_those_of_a_search(held, monkeypatch):
    monkeypatch.setattr(repairs, "HELD", held)
    for turns in made_up(3, 9).values():
        repair, seen = repairs._Repair(), set()
        for t, r, x in sorted(((t, r or ("" if r == "" else " "), " " if x is None else x) for t, r, x in turns), key=lambda v: (v[0] is not None, v[0] or 0, v[1:])):
            repair.add(t, r, x, (r, x) in seen)
            seen.add((r, x))
        assert repair.result() == searched(turns)


def test_conversations_as_a_table(spark):
    made = made_up(5, 7)
    rows = [(None if conv == 0 else conv, t, r, x, "clashing name") for conv, turns in made.items() for t, r, x in turns]
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {conv or None: searched(turns) for conv, turns in made.items()}
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversation_and_one_shuffle(spark):
    # A made-up dialogue longer than the part that is held, with very long turns.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}, " + "x" * (200_000 if i == 5 else 3) + ".", "") for i in range(8001)]
    df = repair_conversations(spark.createDataFrame(rows, TURNS))
    result = df.first()
    assert (result.cost, result.audit) == (2, "K" * 8001 + "I")
    lines = [f"{r[2]}:{r[3]}" for r in rows] + ["assistant:"]
    assert result.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert df._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
