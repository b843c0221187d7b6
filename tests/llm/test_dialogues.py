"""Repairs of conversations against an exhaustive search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from labelkit.llm.common import digest_in_order
from labelkit.llm.dialogues import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, at long, letter string, block int"


def cheapest(rows: list[tuple]) -> tuple:
    """Try edits in order of cost and spelling until every turn is read and the roles are whole."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = re.findall(r"[^ \t-\r]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    open_ends, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, turns = heapq.heappop(open_ends)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, edits, list(turns)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:], len(roles) > 1) in visited:
            continue
        visited.add((at, roles[-1:], len(roles) > 1))
        steps = [(3, "I", 0, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            _, own, text = rows[at]
            steps.append((4, "D", 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                steps += [(3 + more, "R", 1, role, text) for role in ("user", "assistant")]
                steps += [(more, "K", 1, own, text)] if own[:1] in tuple("sua") else []
        for more, edit, taken, role, text in steps:
            added = ((role, text),) if role else ()
            heapq.heappush(open_ends, (cost + more, edits + edit, at + taken, roles + (role or "")[:1], turns + added))


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_repairs_are_the_cheapest(spark, block):
    """Made-up turns with all faults, missing values and repeated rows."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "Ends. \n", "", " \t", None, "é.", "long " * 500 + "."]
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None]
    rows = [(draw.choice([None, *range(40)]), draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(260)]
    rows += [(77, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30) if i != 7]
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, " " if role is None else role, " " if text is None else text))
    repair = repair_conversations(spark.createDataFrame([(*r, 1, "x", 2) for r in rows], TURNS), block=block)
    report = {r["conv_id"]: r for r in repair.report.collect()}
    repaired = defaultdict(list)
    for r in sorted(repair.turns.collect(), key=lambda r: tuple(r["place"])):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert report.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults, cost, edits, expected = cheapest(turns)
        found = report[conv]
        assert (found["cost"], found["audit"], repaired[conv]) == (cost, edits, expected)
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert found["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        numbers = {t[0] for t in turns} - {None}
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], TURNS))
    assert repair.report.count() == 0 and repair.turns.count() == 0


def test_digest_in_order(spark):
    import hashlib

    rows = [(k, i, f"line {i}\n") for k in (1, 2, None) for i in (3, 1, 2)]
    df = spark.createDataFrame(rows, "name long, i int, text string")
    found = {r["name"]: r["sha256"] for r in digest_in_order(df, "name", "i", df["text"]).collect()}
    expected = hashlib.sha256(b"line 1\n\nline 2\n\nline 3\n").hexdigest()
    assert found == {1: expected, 2: expected, None: expected}
