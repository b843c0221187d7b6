"""The next-character model against a plain search, and the feature histogram against numpy."""

from __future__ import annotations

from collections import Counter

import numpy as np

from labelkit.operators.charmodel import NextCharModel
from labelkit.operators.profile import feature_histogram

ALPHABET = {"^": 0, "$": 1, "<UNK>": 2, "t": 3, "a": 4, "n": 5}
WORDS = ["tan", "tata", "nat", "ant", "tat", "tan"]


def windows_of(words, k=2):
    found = []
    for word in words:
        ids = [0] * k + [ALPHABET[c] for c in word] + [1]
        found += [(ids[i : i + k], ids[i + k]) for i in range(len(ids) - k)]
    return [(i, context, target) for i, (context, target) in enumerate(found)]


def test_prediction_backs_off_to_the_longest_known_history(spark):
    schema = "id long, context array<int>, target int"
    train = windows_of(WORDS)
    model = NextCharModel.fit(spark.createDataFrame(train, schema), ALPHABET, 2)
    asked = train + [(100, [2, 2], 3), (101, [2, 3], 3)]  # the first was never seen, not even in part
    found = {r["id"]: r["prediction"] for r in model.predict(spark.createDataFrame(asked, schema), ["id"]).collect()}

    def expected(context):
        for n in (2, 1, 0):
            seen = Counter(t for _, c, t in train if c[2 - n :] == context[2 - n :])
            if seen:
                return min(seen, key=lambda t: (-seen[t], t))

    assert found == {i: expected(context) for i, context, _ in asked}


def test_generation_finishes_every_word_within_its_limit(spark):
    model = NextCharModel.fit(spark.createDataFrame(windows_of(WORDS), "id long, context array<int>, target int"), ALPHABET, 2)
    prompts = spark.createDataFrame(
        [(1, "t", 6, 1.0, 4), (2, "", 400, 0.5, 3), (3, "tatatata", 4, 1.0, 2)],
        "prompt_id long, prefix string, max_length int, temperature double, n_words int")
    words = model.generate(prompts).collect()
    assert Counter(r["prompt_id"] for r in words) == {1: 4, 2: 3, 3: 2}
    assert all(r["word"].startswith("t") and len(r["word"]) <= 5 for r in words if r["prompt_id"] == 1)
    assert {r["word"] for r in words if r["prompt_id"] == 3} == {"tat"}
    assert all(set(r["word"]) <= set("tan") for r in words)


def test_feature_histogram_counts_every_cell_in_its_bin(spark):
    values = np.random.default_rng(3).integers(0, 50, (300, 2)) / 7.0
    values[:, 1] = 2.0
    df = spark.createDataFrame([("train", row.tolist()) for row in values], "split string, features array<double>")
    rows = feature_histogram(df, "split", "features", ["spread", "constant"], bins=20).collect()
    for at, name in enumerate(["spread", "constant"]):
        found = [r["rows"] for r in sorted((r for r in rows if r["feature"] == name), key=lambda r: r["bin"])]
        low, high = values[:, at].min(), values[:, at].max()
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        bins = np.clip(np.floor((values[:, at] - low) / ((high - low) / 20)), 0, 19).astype(int)
        assert found == np.bincount(bins, minlength=20).tolist()
