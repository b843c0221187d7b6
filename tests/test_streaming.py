"""Streams that stop, start again and get rows twice end with the same tables as batch jobs."""

from __future__ import annotations

import math
import random

import pytest

from labelkit.operators import metrics
from labelkit.streaming.stop_state import StopRecord


def plain_stop(losses: dict[int, float | None], patience: int, least: int) -> tuple:
    improving, lowest = [], None
    for r in sorted(losses):
        if losses[r] is not None and (lowest is None or losses[r] < lowest):
            improving.append(r)
            lowest = losses[r]
    stop = next((r for r in sorted(losses) if r >= least and not any(r - patience < i <= r for i in improving)), None)
    best = max((r for r in improving if stop is None or r <= stop), default=None)
    return len(losses), stop, best, losses.get(best)


@pytest.mark.parametrize("seed", range(60))
def test_stop_record_takes_rounds_in_any_order(seed):
    draw = random.Random(seed)
    losses = {r: draw.choice([None, round(draw.random() + 9 / (r + 1), 1)]) for r in draw.sample(range(60), draw.randint(1, 60))}
    order = list(losses) + draw.choices(list(losses), k=10)
    draw.shuffle(order)
    record, seen = StopRecord(), {}
    for r in order:
        record = StopRecord(record.starts, record.ends, record.rounds, record.losses)
        record.add(r, losses[r])
        seen[r] = losses[r]
        assert record.summary(5, 8) == plain_stop(seen, 5, 8)


def test_stop_record_ranks_nan_above_numbers():
    record = StopRecord()
    for r, loss in [(3, 2.0), (1, math.nan), (2, math.nan)]:
        record.add(r, loss)
    assert record.rounds == [1, 3]


# Invented word files. "plain" never changes its format; the others do when late lines arrive.
WORD_FILES = {
    "plain.csv": [b"id,word", b"1,apple", b"2,pear", b"3,plum", b"4,fig,more", b"", b"5,quince"],
    "late-header.csv": [b"word;id", b"apple,x;1", b"pear,y;2", b"plum;3"],
    "late-latin.csv": [b"word", "é".encode() + b"clair", b"caf\xe9", b"tea"],
    "late-letter.csv": [b"code,word", b"7,one", b"x8,two", b"9,three"],
}
