"""Label review, the language stream and the comparison of context sizes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from labelkit.functions.core import uniform
from labelkit.operators.charmodel import compare_context_sizes
from labelkit.operators.sampling import deal_folds
from labelkit.plans import  label_review
from labelkit.sources.tables import read_table

ALPHABET = 4


def chances(seen: dict, history: tuple) -> list[float]:
    """Shares after this history, mixed with those after its shorter ones."""
    parent = chances(seen, history[1:]) if history else [1 / ALPHABET] * ALPHABET
    counts = seen[history]
    total, kinds = sum(counts.values()), len(counts)
    return [(counts[i] + kinds * p) / (total + kinds) for i, p in enumerate(parent)] if total else parent


def test_context_sizes_match_plain_counting(spark):
    rows = [([a, b, c, (a + b) % 3], (a * b + c) % ALPHABET, (a + 2 * b + c) % 5 == 0, 1 + a)
            for a in range(3) for b in range(4) for c in range(4)]
    windows = spark.createDataFrame(rows, "context array<int>, target int, held_out boolean, n long")
    found = {r["context_size"]: r for r in compare_context_sizes(windows, ALPHABET).collect()}
    tested = sum(n for *_, held, n in rows if held)
    losses = {}
    for k in (1, 2, 4):
        seen = defaultdict(Counter)
        for context, target, held, n in rows:
            for order in range(k + 1):
                if not held:
                    seen[tuple(context[4 - order :])][target] += n
        loss = right = 0
        for context, target, held, n in rows:
            if held:
                p = chances(seen, tuple(context[4 - k :]))
                assert math.isclose(sum(p), 1)
                loss -= n * math.log(p[target])
                right += n * (p.index(max(p)) == target)
        losses[k] = loss / tested
        assert found[k]["cross_entropy"] == pytest.approx(losses[k])
        assert found[k]["accuracy"] == pytest.approx(right / tested)
        assert found[k]["test_targets"] == tested and found[k]["fit_targets"] == sum(r[3] for r in rows) - tested
    assert [k for k, r in found.items() if r["chosen"]] == [min(losses, key=lambda k: (losses[k], k))]
    assert compare_context_sizes(windows.limit(0), ALPHABET).count() == 0


def test_folds_share_every_class_evenly(spark):
    sizes = {"a": 52, "b": 7, "c": 1, "d": 13}
    df = spark.createDataFrame([(f"{k}{i}", k) for k, n in sizes.items() for i in range(n)], "id string, label string")
    dealt = deal_folds(df.repartition(5).withColumn("_u", uniform(1, "folds", "id")), "label", "_u", ["id"]).collect()
    assert len(dealt) == sum(sizes.values())
    for rows in (dealt, *([r for r in dealt if r["label"] == k] for k in sizes)):
        counts = Counter(r["fold"] for r in rows)
        assert max(counts[i] for i in range(5)) - min(counts[i] for i in range(5)) <= 1


def test_label_review_judges_every_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = label_review.family_label_review(spark, folder).orderBy("rank").collect()
    largest = max(Counter(r["family_glottocode"] for r in rows).values()) / len(rows)
    languages = spark.read.parquet(f"{folder}/signal_segments.parquet").select("glottocode").distinct().count()
    assert len(rows) == len({r["glottocode"] for r in rows}) == languages
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    doubt = [(r["label_probability"], r["glottocode"].encode()) for r in rows]
    assert doubt == sorted(doubt) and all(r["label_probability"] <= r["prediction_probability"] for r in rows)
    assert sum(r["prediction"] == r["family_glottocode"] for r in rows) / len(rows) > largest
