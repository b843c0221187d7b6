"""Exact nearest neighbours by inner product: a Voronoi join.

Pivots, which are vectors of the table themselves, divide it into cells. Each cell is summarised by
its pivot and its radius. The summaries alone give every query a score that it is sure to reach, and
every cell a bound that none of its vectors exceeds for that query; a query is sent only to the
cells whose bound reaches its sure score. Cells and queries are cut into blocks of bounded size, each pair
of blocks is solved on its own, and the best of all blocks are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.common import stored

MATCHES = "query_id long, vec_id long, score long"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled with zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    found = np.zeros((len(lengths), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = values
    return found


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is exact, and faster, while sums stay below 2**53."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if reach < 2**53 else a @ b.T


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out, and so are rows
    without a ``vec_id``.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & whole)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("v"))
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, most_pivots: int = 256, block_rows: int = 4_000, block_queries: int = 20_000,
) -> DataFrame:
    """Each query's ``k`` highest inner products among all other vectors of ``vectors``.

    ``vectors`` holds ``vec_id`` and ``v`` (array<long>, see :func:`scaled_vectors`), and
    ``is_query`` tells which rows are queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``; fewer rows if there are fewer vectors. Rows
    with the query's own ``vec_id`` are no candidates; other rows that share one are, each for itself.
    Query rows that share a ``vec_id`` are one query, with the smallest of their vectors. Of vectors of
    different lengths, the shorter count as filled up with zeros. Scores must fit 64 bits. An
    empty table gives no rows.

    ``most_pivots`` bounds the pivots, drawn by hash, and so all that is broadcast. A task holds about
    ``block_rows`` vectors and ``block_queries`` queries at once, however many there are.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "v", is_query.alias("is_query")), "vectors")
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.count_if("is_query").alias("queries")).first()
    n, width, parts = size["n"], size["width"] or 0, max(1, -(-size["queries"] // block_queries))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "v").select("vec_id", "v").limit(min(most_pivots, max(1, round(n**0.5)))).collect()
    pivots, pivot_ids = np.zeros((max(1, len(drawn)), width)), np.array([row["vec_id"] for row in drawn], np.int64)
    for i, row in enumerate(drawn):
        pivots[i, : len(row["v"])] = row["v"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width).astype(float)
            apart = np.maximum((x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1), 0)
            cell = apart.argmin(1)
            radius = np.sqrt(((x - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(radius)], names=["vec_id", "v", "is_query", "cell", "radius"])

    celled = stored(vectors.mapInArrow(assign, "vec_id long, v array<long>, is_query boolean, cell int, radius double"), "cells")
    summary = {r["cell"]: r for r in celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).collect()}
    cells = np.array(sorted(summary), int)
    radii = np.array([summary[c]["radius"] for c in cells])
    blocks = np.array([-(-summary[c]["n"] // block_rows) for c in cells], int)

    longest = np.sqrt((pivots**2).sum(1))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("v"), width).astype(float)
            if not len(ids):
                continue
            sure = x @ pivots.T
            sure[ids[:, None] == pivot_ids] = -np.inf
            least = np.sort(sure, axis=1)[:, -k] if len(pivot_ids) >= k else np.full(len(ids), -np.inf)
            norms = np.sqrt((x**2).sum(1))[:, None]
            most = x @ pivots[cells].T + norms * radii
            slack = 1e-9 * (norms * (longest.max() + radii) + 1)  # for the rounding of products and bounds
            query, cell = np.nonzero(most + slack >= least[:, None])
            times = blocks[cell]
            query, cell = np.repeat(query, times), np.repeat(cell, times)
            block = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[cell], pa.int32()), pa.array(block, pa.int32()), batch.column("vec_id").take(pa.array(query)), batch.column("v").take(pa.array(query))],
                names=["cell", "block", "vec_id", "v"])

    def solve(key: tuple, queries: pa.Table, data: pa.Table) -> pa.Table:
        ids, queried = data.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, found = ids[order], []
        if len(ids) and len(queried):
            x = _matrix(data.column("v").combine_chunks(), width)[order]
            q = _matrix(queries.column("v").combine_chunks(), width)
            for at in range(0, len(q), 500):
                scores = _scores(q[at : at + 500], x)
                scores[queried[at : at + 500, None] == ids] = np.iinfo(np.int64).min + 1  # its negative exists
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties stay in the order of ids
                found.append(pd.DataFrame({
                    "query_id": np.repeat(queried[at : at + 500], best.shape[1]), "vec_id": ids[best].ravel(),
                    "score": np.take_along_axis(scores, best, 1).ravel()}))
        rows = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pa.Table.from_pandas(rows[rows["query_id"] != rows["vec_id"]], preserve_index=False)

    most_blocks = spark.createDataFrame([(int(c), int(b)) for c, b in zip(cells, blocks)], "cell int, blocks int")
    data = celled.join(F.broadcast(most_blocks), "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id", "v"), F.col("blocks")).cast("int").alias("block"), "vec_id", "v",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = celled.where("is_query").groupBy("vec_id").agg(F.min("v").alias("v")).mapInArrow(route, "cell int, block int, vec_id long, v array<long>")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    blocked = ("cell", "block", "part")
    found = queries.groupBy(*blocked).cogroup(data.groupBy(*blocked)).applyInArrow(solve, MATCHES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
