"""Conversation repair against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tessera.llm import conversations

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _cheapest(turns):
    """Faults and cheapest edits of (turn, role, text) rows in order; of equal ones the first in the alphabet."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append("blank" if not text.split() else "duplicate" if (role, text) in seen
                      else "truncated" if text.split()[-1][-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            break
        moves = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, lines))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                moves += [("K", extra, 1, own, text), *[("R", extra + 3, 1, role, text) for role in ("user", "assistant")]]
        for edit, more, step, role, text in moves:
            if role[:1] in AFTER[state]:
                heapq.heappush(heap, (cost + more, audit + edit, i + step, AFTER[state][role[:1]], (*lines, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    speakers = [role[:1] for _, role, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("segment", [3, 65_536])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, segment):
    monkeypatch.setattr(conversations, "SEGMENT_TURNS", segment)
    draw = random.Random(5)
    lengths = [*[draw.randint(1, 12) for _ in range(150)], 400]  # the last conversation holds a third of all turns
    rows = [(c if c else None, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "tool", "", None]),
             draw.choice(["a.", "b!", "c", "d?\n", " ", None, f"é {c}."]), "x") for c, n in enumerate(lengths) for _ in range(n)]
    got = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string"))
    turns = {}
    for c, turn, role, text, _ in rows:
        turns.setdefault(c, []).append((turn, " " if role is None else role, " " if text is None else text))
    order = lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode())
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {c: _cheapest(sorted(t, key=order)) for c, t in turns.items()}


def test_no_conversations(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
