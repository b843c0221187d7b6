"""Nearest neighbours against brute force, and the laws of the source mix."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelkit.llm import mixing, neighbours


@pytest.mark.parametrize("block_queries", [5, 20_000])
def test_neighbours_match_brute_force(spark, block_queries):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=8).tolist() for i in range(0, 600)}
    vectors |= {i: [0.5] * 8 for i in range(600, 700)}  # ties
    vectors |= {700: None, 701: [math.nan] * 8, 702: [None, 1.0], 703: [math.inf], 704: [1.0], 705: [], 710: [90.0] * 8}
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<float>, cell string")
    scaled = neighbours.scaled_vectors(table.repartition(5))
    found = neighbours.nearest_neighbours(scaled, F.col("vec_id") % 50 == 0, k=5, block_rows=40, block_queries=block_queries).collect()
    whole = {}
    for i, v in vectors.items():
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = np.zeros(8, np.int64)
            whole[i][: len(v)] = np.floor(256 * np.array(v, np.float32).astype(float))
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(neighbours.scaled_vectors(table), F.lit(True)).orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(1, 1, 2), (2, 1, 1), (2, 2, 1)]
    assert neighbours.nearest_neighbours(neighbours.scaled_vectors(table.limit(0)), F.lit(True)).count() == 0


def expected_targets(sizes: dict, total: float) -> dict:
    """Share the total by weight, cap and share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, rest, free = {}, total * sum(sizes.values()), set(names)
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_reaches_its_targets(corpus):
    draw = random.Random(6)
    sources = draw.choices(["a", "b", "é", "Z", None, "tiny"], [60, 5, 10, 10, 10, 1], k=3000)
    texts = [None if i % 97 == 0 else "w " * int(draw.lognormvariate(4, 1)) for i in range(3000)]
    docs = corpus(texts, sources=sources)
    columns = ("row.doc_id", "row.source", F.col("size").alias("words"), "source_size", "target", "copies")
    rows = mixing.plan_mix(docs).select(*columns).collect()
    size = {s: 0 for s in set(sources)}
    taken = dict(size)
    for r in rows:
        assert r["words"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 2
        size[r["source"]] += r["words"]
        taken[r["source"]] += r["words"] * r["copies"]
    target = expected_targets(size, 1.5)
    largest = max(r["words"] for r in rows)
    for r in rows:
        assert r["source_size"] == size[r["source"]] and math.isclose(r["target"], target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 2 * largest for s in size)
    again = mixing.plan_mix(docs.repartition(7)).select("row.doc_id", "copies").collect()
    assert {(r["doc_id"], r["copies"]) for r in rows} == {tuple(r) for r in again}


def test_rows_without_an_id_mix_alike_in_any_order(corpus):
    texts = [f"{i % 50} {i} word" for i in range(400)]
    docs = corpus(texts, ids=[None] * 200 + [7] * 200)
    runs = [{tuple(r) for r in mixing.plan_mix(d, total_share=0.5).select("row.text", "copies").collect()}
            for d in (docs, docs.orderBy(F.desc("text")).repartition(5))]
    assert runs[0] == runs[1] and {copies for _, copies in runs[0]} == {0, 1}


def test_mixed_rows_keep_all_columns(corpus):
    docs = corpus(["a b c", "d", None, "e f"], [1, 1, None, 3])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() >= 4
    assert mixing.mix_documents(corpus([])).count() == 0
