"""Exact quotas, resampling sizes and SMOTE geometry on small built tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from labelkit.functions.core import uniform
from labelkit.operators import sampling

SIZES = {0: 1000, 1: 7, 2: 5, 3: 49, 4: 50, 5: 2, 6: 23}


def labelled(spark, sizes=SIZES):
    rows, rid = [], 0
    for label, n in sizes.items():
        for j in range(n):
            rows.append((rid, label, [float(label), float(j % 5), float((j * 7) % 3)]))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, label_id int, features array<double>")


def test_split_within_group_gives_floor_share_per_group(spark):
    df = labelled(spark).withColumn("_u", uniform(42, "s", "row_id"))
    out = sampling.split_within_group(df, "label_id", "_u", ["row_id"], 0.2)
    tests = Counter(r["label_id"] for r in out.where(F.col("split") == "test").collect())
    for label, n in SIZES.items():
        assert tests.get(label, 0) == (n * 2) // 10
    assert out.count() == sum(SIZES.values())


def test_stratified_split_is_exact_disjoint_and_partition_independent(spark):
    df = labelled(spark).withColumn("_u", uniform(42, "s", "row_id"))
    a = sampling.split_stratified(df, "label_id", "_u", ["row_id"], 0.2, 42)
    b = sampling.split_stratified(df.repartition(3), "label_id", "_u", ["row_id"], 0.2, 42)
    sa = {r["row_id"]: r["split"] for r in a.collect()}
    sb = {r["row_id"]: r["split"] for r in b.collect()}
    assert sa == sb
    total = sum(SIZES.values())
    assert len(sa) == total
    assert sum(1 for v in sa.values() if v == "test") == -(-total * 2 // 10)
    per = Counter(r["label_id"] for r in a.where(F.col("split") == "test").collect())
    for label, n in SIZES.items():
        assert per.get(label, 0) in ((n * 2) // 10, (n * 2) // 10 + 1)


def test_random_oversample_matches_the_largest_class_and_keeps_originals(spark):
    df = labelled(spark).select("row_id", "label_id")
    out = sampling.oversample_random(df, "label_id", ["row_id"], 42)
    rows = out.collect()
    sizes = Counter(r["label_id"] for r in rows)
    assert set(sizes.values()) == {max(SIZES.values())}
    originals = [r["row_id"] for r in rows if r["copy"] == 0]
    assert sorted(originals) == sorted(r["row_id"] for r in df.collect())
    label_of = {r["row_id"]: r["label_id"] for r in df.collect()}
    assert all(label_of[r["row_id"]] == r["label_id"] for r in rows)


def test_rows_of_tiny_classes_are_drawn_in_full_when_dealt_over_repeats(spark, monkeypatch):
    df = labelled(spark, {0: 900, 1: 1, 2: 3}).select("row_id", "label_id")
    columns = ["row_id", "label_id", "copy"]
    whole = sampling.oversample_random(df, "label_id", ["row_id"], 42).select(columns).collect()
    drawn = sampling.resample_weighted(df, "label_id", ["row_id"], 42).select("draw", "row_id").collect()
    monkeypatch.setattr(sampling, "CHUNK", 10)
    dealt = sampling.oversample_random(df, "label_id", ["row_id"], 42).select(columns).collect()
    assert sorted(dealt) == sorted(whole)
    assert Counter(r["label_id"] for r in dealt) == {0: 900, 1: 900, 2: 900}
    assert sorted(r["copy"] for r in dealt if r["label_id"] == 1) == list(range(900))
    again = sampling.resample_weighted(df, "label_id", ["row_id"], 42).select("draw", "row_id").collect()
    assert sorted(again) == sorted(drawn)
    assert sorted(r["draw"] for r in again) == list(range(1, 905))


def test_copies_are_drawn_from_all_blocks_of_a_class_and_never_shuffled(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BLOCK", 20)
    monkeypatch.setattr(sampling, "DRAWS", 50)
    out = sampling.oversample_random(labelled(spark, {0: 5000, 1: 200, 2: 1}), "label_id", ["row_id"], 42)
    rows = out.collect()
    assert Counter(r["label_id"] for r in rows) == {0: 5000, 1: 5000, 2: 5000}
    assert sorted(r["copy"] for r in rows if r["label_id"] == 1 and r["copy"]) == list(range(1, 4801))
    times = Counter(r["row_id"] for r in rows if r["label_id"] == 1)
    # 24 copies of each row are expected, with a standard deviation of 5
    assert len(times) == 200 and 3 < min(times.values()) and max(times.values()) < 55
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_draw") < plan.index("RepartitionByExpression")


def test_copies_are_counted_without_being_made(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BLOCK", 20)
    df = labelled(spark, {0: 3000, 1: 200, 2: 1, 3: 3000}).unionByName(spark.createDataFrame([(9000, None, [0.0])], "row_id long, label_id int, features array<double>"))
    counted = sampling.oversampled_counts(df, "label_id", ["row_id"], 42)
    copies = Counter(r["row_id"] for r in sampling.oversample_random(df, "label_id", ["row_id"], 42).collect())
    rows = counted.collect()
    assert {r["row_id"]: r["copies"] for r in rows} == copies and len(rows) == 6202
    # copies are counted by their place in a block, and no block gathers its rows for them
    assert "collect_list" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_weighted_resample_draws_as_many_rows_and_balances_classes(spark):
    df = labelled(spark).select("row_id", "label_id")
    out = sampling.resample_weighted(df, "label_id", ["row_id"], 42).collect()
    assert len(out) == df.count()
    assert sorted(r["draw"] for r in out) == list(range(1, len(out) + 1))
    per_class = Counter(r["label_id"] for r in out)
    expected = len(out) / len(SIZES)
    assert all(abs(n - expected) < 0.5 * expected for n in per_class.values())


def test_smote_raises_small_classes_to_fifty_between_class_members(spark):
    df = labelled(spark)
    out = sampling.smote(df, "features", "label_id", ["row_id"], target=50, min_rows=5, k=4, seed=42)
    sizes = Counter(r["label_id"] for r in out.collect())
    for label, n in SIZES.items():
        assert sizes[label] == (50 if 5 <= n < 50 else n)
    bounds = {}
    for r in df.collect():
        lo, hi = bounds.get(r["label_id"], (r["features"], r["features"]))
        bounds[r["label_id"]] = ([min(a, b) for a, b in zip(lo, r["features"])],
                                 [max(a, b) for a, b in zip(hi, r["features"])])
    for r in out.where("synthetic").collect():
        lo, hi = bounds[r["label_id"]]
        assert r["row_id"] is None
        assert all(a - 1e-9 <= x <= b + 1e-9 for a, x, b in zip(lo, r["features"], hi))


def test_class_weights_inverse_square_root_are_capped_and_scaled(spark):
    counts = spark.createDataFrame([(0, 400), (1, 4), (2, 1)], "label_id int, n long")
    w = {r["label_id"]: r["weight"] for r in sampling.class_weights_inv_sqrt(counts, "label_id", "n").collect()}
    raw = {0: 1 / 20, 1: 1 / 2, 2: 1.0}
    scale = 3 / sum(raw.values())
    for k, v in raw.items():
        assert abs(w[k] - min(v * scale, 5.0)) < 1e-9


def test_sample_per_class_takes_at_most_k_distinct_rows(spark):
    df = labelled(spark).select("row_id", "label_id")
    out = sampling.sample_per_class(df, "label_id", ["row_id"], 10, 42).collect()
    sizes = Counter(r["label_id"] for r in out)
    for label, n in SIZES.items():
        assert sizes[label] == min(n, 10)
    assert len({r["row_id"] for r in out}) == len(out)
