"""Scoring metrics against plain-Python formulas on small built score tables."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest

from labelkit.operators import metrics
from labelkit.operators.calibration import calibration


def brute_mcc(pairs, k):
    cm = [[0] * k for _ in range(k)]
    for t, p in pairs:
        cm[t][p] += 1
    s = len(pairs)
    c = sum(cm[i][i] for i in range(k))
    t = [sum(cm[i]) for i in range(k)]
    p = [sum(cm[i][j] for i in range(k)) for j in range(k)]
    num = c * s - sum(pk * tk for pk, tk in zip(p, t))
    den = math.sqrt((s * s - sum(x * x for x in p)) * (s * s - sum(x * x for x in t)))
    return c / s, (num / den if den else 0.0)


def score_table(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    for run, k in (("a", 5), ("b", 3), ("c", 2)):
        for ex in range(60 if run != "c" else 4):
            label = min(int(rng.expovariate(1.0)), k - 1)
            logits = [rng.gauss(0, 2) for _ in range(k)]
            if rng.random() < 0.5:
                logits[label] += 3
            pred = max(range(k), key=lambda i: (logits[i], -i))
            rows.append((run, ex, label, pred, logits))
    # run c always predicts one class: MCC is defined as 0 there
    rows = [(r, e, l, 0 if r == "c" else p, lg) for r, e, l, p, lg in rows]
    df = spark.createDataFrame(rows, "run_id string, example_id long, label_id int, prediction int, logits array<double>")
    return rows, df


def test_accuracy_and_mcc_match_the_confusion_matrix_formula(spark):
    rows, df = score_table(spark)
    got = {r["run_id"]: (r["accuracy"], r["mcc"]) for r in metrics.accuracy_mcc(df).collect()}
    for run, k in (("a", 5), ("b", 3), ("c", 2)):
        acc, mcc = brute_mcc([(l, p) for r, _, l, p, _ in rows if r == run], k)
        assert math.isclose(got[run][0], acc, abs_tol=1e-12)
        assert math.isclose(got[run][1], mcc, abs_tol=1e-12)
    assert got["c"][1] == 0.0


def test_cross_entropy_focal_and_mixed_losses(spark):
    rows, df = score_table(spark)
    ce = {r["run_id"]: r for r in metrics.cross_entropy(df).collect()}
    fo = {r["run_id"]: r for r in metrics.focal_loss(df).collect()}
    mx = {r["run_id"]: r["mixed"] for r in metrics.mixed_loss(df).collect()}
    for run in ("a", "b"):
        mine = [(l, lg) for r, _, l, _, lg in rows if r == run]
        losses, smooth, focal = [], [], []
        for label, lg in mine:
            m = max(lg)
            lse = m + math.log(sum(math.exp(x - m) for x in lg))
            nll = lse - lg[label]
            losses.append(nll)
            smooth.append(0.9 * nll + 0.1 * (lse - sum(lg) / len(lg)))
            focal.append((1 - math.exp(-nll)) ** 2 * nll)
        assert math.isclose(ce[run]["plain"], sum(losses) / len(losses), rel_tol=1e-9)
        assert math.isclose(ce[run]["smoothed"], sum(smooth) / len(smooth), rel_tol=1e-9)
        assert math.isclose(fo[run]["sum_focal"], sum(focal), rel_tol=1e-9)
        expected_mixed = 0.7 * sum(focal) / len(focal) + 0.3 * sum(smooth) / len(smooth)
        assert math.isclose(mx[run], expected_mixed, rel_tol=1e-9)


def test_tempered_probabilities_sum_to_one_and_keep_the_argmax(spark):
    rows, df = score_table(spark)
    out = metrics.tempered_probabilities(df).collect()
    for r in out:
        assert math.isclose(sum(r["probabilities"]), 1.0, rel_tol=1e-9)
        best = max(range(len(r["logits"])), key=lambda i: (r["logits"][i], -i))
        assert r["top_class"] == best


def test_time_for_probabilities_grows_with_the_classes_not_their_cube(spark):
    scores = [math.sin(i) for i in range(2000)]
    started = time.monotonic()
    row = metrics.tempered_probabilities(spark.createDataFrame([(scores,)], "logits array<double>"), temperature=0.5).first()
    assert time.monotonic() - started < 60
    total = sum(math.exp(s / 0.5) for s in scores)
    assert all(math.isclose(p, math.exp(s / 0.5) / total, rel_tol=1e-9) for p, s in zip(row["probabilities"], scores))


def brute_early_stop(losses, patience=20, min_round=32):
    best_so_far, improves = None, {}
    for rnd in sorted(losses):
        v = losses[rnd]
        improves[rnd] = v is not None and (best_so_far is None or v < best_so_far)
        if v is not None:
            best_so_far = v if best_so_far is None else min(best_so_far, v)
    stop = None
    for rnd in sorted(losses):
        recent = [r for r in improves if rnd - patience < r <= rnd and improves[r]]
        if rnd >= min_round and not recent:
            stop = rnd
            break
    upto = [r for r in improves if improves[r] and (stop is None or r <= stop)]
    best = max(upto) if upto else None
    return stop, best


def test_early_stopping_matches_a_round_by_round_scan(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for run in range(6):
        n = rng.choice([10, 40, 90, 150])
        losses = {}
        for rnd in range(1, n + 1):
            losses[rnd] = None if rng.random() < 0.2 else 1.0 / rnd + rng.random() * (0.3 if run % 2 else 0.01)
        expected[f"r{run}"] = brute_early_stop(losses)
        rows += [(f"r{run}", rnd, v) for rnd, v in losses.items()]
    df = spark.createDataFrame(rows, "run_id string, round int, val_loss double")
    got = {r["run_id"]: (r["stop_round"], r["best_round"]) for r in metrics.early_stopping(df).collect()}
    assert got == expected


def plain_calibration(rows, temperature):
    """Mean loss and calibration error at one temperature."""
    losses, bins = [], [0.0] * 10
    for _, _, label, prediction, logits in rows:
        scaled = np.array(logits) / temperature
        p = np.exp(scaled - scaled.max())
        p /= p.sum()
        losses.append(-math.log(p[label]))
        bins[sum(p.max() > i / 10 for i in range(1, 10))] += (label == prediction) - p.max()
    return sum(losses) / len(rows), sum(map(abs, bins)) / len(rows)


def test_calibration_finds_the_temperature_of_least_loss(spark):
    rows, df = score_table(spark)
    sure = [("sure", i, i % 2, i % 2, [900.0 * (1 - i % 2), 900.0 * (i % 2)]) for i in range(6)]
    worst = [("worst", i, 0, 1, [0.0, 1.0]) for i in range(5)]
    level = [("level", i, 0, 0, [0.5, 0.5]) for i in range(3)]
    extra = spark.createDataFrame(sure + worst + level, df.schema)
    found = {r["run_id"]: r for r in calibration(df.unionByName(extra)).collect()}
    assert set(found) == {"a", "b", "c", "sure", "worst", "level"}
    for run in ("sure", "worst", "level"):
        assert found[run]["temperature"] is found[run]["loss_after"] is found[run]["error_after"] is None
    for run in ("a", "b"):
        own, row = [r for r in rows if r[0] == run], found[run]
        tried = np.exp(np.linspace(-2, 2, 8001))
        best = tried[np.argmin([plain_calibration(own, t)[0] for t in tried])]
        assert row["temperature"] == pytest.approx(best, rel=1e-3) and row["loss_after"] <= row["loss_before"]
        for when, t in (("before", 1.0), ("after", row["temperature"])):
            assert (row[f"loss_{when}"], row[f"error_{when}"]) == pytest.approx(plain_calibration(own, t))
