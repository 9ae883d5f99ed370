"""Conversation repair against a search over all edits, whole and cut into chunks.

All turns here are made up for the test.
"""

import hashlib
import heapq
import random

import pytest

from margenta.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def cheapest(turns):
    """Least (cost, initials) and its lines, by always extending the cheapest edits so far."""
    seen, must_go, cut = set(), [], []
    for role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        must_go.append(not bare or (role, text) in seen)
        cut.append(bare[-1:] not in (".", "!", "?"))
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    open_edits, done = [(0, "", 0, "", ())], set()
    while open_edits:
        cost, audit, at, last, lines = heapq.heappop(open_edits)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        ways = [("I", 2, at, r, r + ":") for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            ways.append(("D", 3, at + 1, None, None))
            if not must_go[at]:
                ways.append(("K", cut[at], at + 1, role, f"{role}:{text}"))
                ways += [("R", 2 + cut[at], at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for edit, price, then, role, line in ways:
            if role is None:
                heapq.heappush(open_edits, (cost + price, audit + edit, then, last, lines))
            elif role[:1] and role[:1] in follows[last]:
                heapq.heappush(open_edits, (cost + price, audit + edit, then, role[:1], (*lines, line)))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    turns = [(r[2] or " ", r[3] if r[3] is not None else " ") for r in rows]
    numbers = [r[1] for r in rows if r[1] is not None]
    blank = duplicate = truncated = 0
    for i, (_, text) in enumerate(turns):
        if not text.strip(" \t\n\v\f\r"):
            blank += 1
        elif turns[i] in turns[:i]:
            duplicate += 1
        elif text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            truncated += 1
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return gaps, blank, duplicate, truncated, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations():
    pick = random.Random(7)
    rows = []
    for conversation in [None, *range(60)]:
        roles = pick.choice([["user", "assistant"], ["user"], ["user", "assistant", "system", None, "tool"], ["tool"]])
        turn = 0
        for _ in range(pick.choice([1, 3, 8, 8, 40])):
            turn += pick.choice([0, 1, 1, 1, 2])
            text = pick.choice(["Yes.", "No!", "cut off", "", None, " \t", f"Word {turn}?\n", f"word {turn} é 🙂."])
            rows.append((conversation, pick.choice([turn, turn, turn, None]), pick.choice(roles), text, "other"))
    return rows + rows[-5:]


@pytest.mark.parametrize("chunk_turns", [1 << 16, 3, 1])
def test_repairs_are_the_cheapest(spark, chunk_turns):
    rows = conversations()
    got = repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(5), chunk_turns).collect()
    want = {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert len(got) == len(want)
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user", "a" * 50_000 + f" {i}.", "") for i in range(300)]
    (got,) = repair_conversations(spark.createDataFrame(rows, COLUMNS), 100).collect()
    assert (got.conv_id, *got[1:]) == (1, *expected(rows))
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).collect() == []
