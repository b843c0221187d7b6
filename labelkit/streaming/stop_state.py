"""Early stopping of a training run from a short record that takes its rounds in any order.

The record holds the round numbers seen, as spans of consecutive ones, and the rounds that improve:
those whose loss is below that of every earlier round. A round that doesn't improve never will, as
late rounds can only lower what came before it, so its loss needn't be kept.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd

RECORD = "starts array<int>, ends array<int>, rounds array<int>, losses array<double>"
SUMMARY = "run_id string, rounds int, stop_round int, best_round int, best_val_loss double"


def _below(a: float, b: float) -> bool:
    """Whether ``a`` is the smaller loss; as in Spark, NaN is above all numbers."""
    return a < b or (math.isnan(b) and not math.isnan(a))


class StopRecord:
    def __init__(self, starts=(), ends=(), rounds=(), losses=()):
        self.starts, self.ends, self.rounds, self.losses = list(starts), list(ends), list(rounds), list(losses)

    def add(self, number: int, loss: float | None) -> None:
        """Take one round; one that was taken before changes nothing."""
        at = bisect_right(self.starts, number)
        if at and number <= self.ends[at - 1]:
            return
        joins_left = at > 0 and self.ends[at - 1] == number - 1
        joins_right = at < len(self.starts) and self.starts[at] == number + 1
        if joins_left and joins_right:
            self.ends[at - 1] = self.ends.pop(at)
            self.starts.pop(at)
        elif joins_left:
            self.ends[at - 1] = number
        elif joins_right:
            self.starts[at] = number
        else:
            self.starts.insert(at, number)
            self.ends.insert(at, number)
        if loss is None:
            return
        at = bisect_left(self.rounds, number)
        if at == 0 or _below(loss, self.losses[at - 1]):
            after = at
            while after < len(self.rounds) and not _below(self.losses[after], loss):
                after += 1
            self.rounds[at:after], self.losses[at:after] = [number], [loss]

    def stop_round(self, patience: int, min_round: int) -> int | None:
        """The first round from ``min_round`` on with no improvement in the last ``patience`` rounds."""
        quiet_from = [-math.inf, *(r + patience for r in self.rounds)]
        quiet_to = [*(r - 1 for r in self.rounds), math.inf]
        for low, high in zip(quiet_from, quiet_to):
            at = bisect_left(self.ends, max(low, min_round))
            if at < len(self.ends) and max(self.starts[at], low, min_round) <= high:
                return int(max(self.starts[at], low, min_round))
        return None

    def summary(self, patience: int, min_round: int) -> tuple:
        """Number of rounds, stop round, and the best round up to it with its loss."""
        stop = self.stop_round(patience, min_round)
        upto = len(self.rounds) if stop is None else bisect_right(self.rounds, stop)
        best = (self.rounds[upto - 1], self.losses[upto - 1]) if upto else (None, None)
        return (sum(self.ends) - sum(self.starts) + len(self.starts), stop, *best)


def updater(patience: int, min_round: int) -> Callable:
    """The state function: folds a batch's rows of one run into its record and gives the new summary.

    ``has_loss`` tells a missing loss from NaN, which pandas doesn't.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        record = StopRecord(*state.get) if state.exists else StopRecord()
        for batch in batches:
            for number, loss, given in zip(*(batch[name].tolist() for name in ("round", "val_loss", "has_loss"))):
                record.add(number, loss if given else None)
        state.update((record.starts, record.ends, record.rounds, record.losses))
        rounds, stop, best, loss = record.summary(patience, min_round)
        yield pd.DataFrame({
            "run_id": [key[0]], "rounds": [rounds], "stop_round": pd.array([stop], "Int32"),
            "best_round": pd.array([best], "Int32"), "best_val_loss": pd.array([loss], "Float64")})

    return update
