"""Binarisation truth tables, hashed draws and skew-proof exact ranks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from labelkit.functions.core import binarize, uniform
from labelkit.operators.ranking import rank_within

# Raw feature cells as they appear in the sound tables, junk included.
CELLS = ["+", "-", "0", "1", "+,-", "-,+", "-,+,-", "", " +", "+ ", "?", None]

EXPECTED = {
    "strict": [1.0, 0.0, 0.0, 1.0, None, None, None, None, None, None, None, None],
    "leading_sign": [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, None, 0.0, 1.0, 0.0, None],
    "coerce": [1.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0],
}


@pytest.mark.parametrize("rule", sorted(EXPECTED))
def test_binarize_truth_table(spark, rule):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "i int, c string")
    got = [r["v"] for r in df.select("i", binarize("c", rule).alias("v")).orderBy("i").collect()]
    assert got == EXPECTED[rule]


def test_unknown_rule_is_rejected():
    with pytest.raises(ValueError):
        binarize("c", "lenient")


def test_uniform_depends_only_on_the_row(spark):
    df = spark.range(2000).withColumn("u", uniform(42, "t", "id"))
    a = {r["id"]: r["u"] for r in df.collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).collect()}
    assert a == b
    assert all(0.0 < v < 1.0 for v in a.values())
    assert len(set(a.values())) > 1990
    other = {r["id"]: r["u"] for r in spark.range(2000).withColumn("u", uniform(42, "other", "id")).collect()}
    assert other != a


def brute_force_ranks(rows, group_of, draw_of, id_of):
    by_group = {}
    for r in rows:
        by_group.setdefault(group_of(r), []).append(r)
    out = {}
    for members in by_group.values():
        for pos, r in enumerate(sorted(members, key=lambda r: (draw_of(r), id_of(r))), start=1):
            out[id_of(r)] = (pos, len(members))
    return out


def test_rank_within_equals_a_plain_sort_under_skew_and_ties(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one group holds a third of the rows; null is a group of its own; draws repeat
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rng.randrange(40)}")
        rows.append((i, g, rng.randrange(50) / 50.0))
    df = spark.createDataFrame(rows, "id long, g string, u double")
    expected = brute_force_ranks(rows, lambda r: r[1], lambda r: r[2], lambda r: r[0])
    for parts in (1, 5):
        got = rank_within(df.repartition(parts), ["g"], "u", ["id"], rank_col="rank", size_col="size", buckets=16)
        assert {r["id"]: (r["rank"], r["size"]) for r in got.collect()} == expected


def test_rank_without_groups_is_a_global_permutation(spark):
    df = spark.range(500).withColumn("u", uniform(1, "perm", "id"))
    got = sorted(r["rank"] for r in rank_within(df, [], "u", ["id"], rank_col="rank").collect())
    assert got == list(range(1, 501))


def test_ordered_positions_equal_a_plain_sort(spark):
    from labelkit.operators.ranking import ordered_positions

    rng = random.Random(5)
    keys = [f"k{rng.randrange(10**6):07d}" for _ in range(1500)]
    keys = sorted(set(keys))
    shuffled = keys[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(k,) for k in shuffled], "key string")
    expected = {k: i for i, k in enumerate(keys)}
    for parts in (1, 3, 7):
        got = ordered_positions(df.repartition(parts), ["key"], "pos", partitions=parts)
        assert {r["key"]: r["pos"] for r in got.collect()} == expected


def test_positions_are_complete_with_a_payload(spark):
    from pyspark.sql import functions as F

    from labelkit.operators.ranking import ordered_positions

    rows = spark.range(0, 400_000, numPartitions=9).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("payload"), (F.col("id") % 7).cast("int")).alias("payload"))
    placed = ordered_positions(rows, ["key"], "position", partitions=8)
    found = placed.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (400_000, 0, 399_999)


def test_numbers_with_type_suffixes_are_no_numbers(spark):
    from labelkit.functions.core import binarize_coerce

    cells = {"1d": 0.0, "1.5f": 0.0, "1": 1.0, " 2.5e1 ": 25.0, "-.5": -0.5, "NaN": 0.0, "+": 1.0, "-": 0.0, "": 0.0, None: 0.0}
    table = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert {r[0]: r[1] for r in table.select("cell", binarize_coerce("cell")).collect()} == cells


def test_bags_keep_row_order_when_inventories_interleave(spark):
    from labelkit.operators.profile import token_bags

    rows = [(1, "l", "a", 1), (2, "l", "b", 2), (3, "l", "c", 1), (4, "l", "d", 2)]
    table = spark.createDataFrame(rows, "row_id long, language string, phoneme string, inventory long").selectExpr("*", "'f' AS family")
    bags = token_bags(table, "language", "phoneme", "family", "row_id", part="inventory").first()
    assert bags["phonemes"] == ["a", "b", "c", "d"]
