"""Mixes the sources of a corpus to target weights by systematic sampling.

Every document of a source gets the same expected number of copies. Running sums of these numbers
along the source, plus one random offset, are points on a line, and a document is taken once for
each whole number that its own stretch crosses. As a source is ordered by size, the words taken
come very near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.common import join_small, stored, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the ``weights`` in turn, ordered by code point with null last, and share
    ``total_share`` times all sizes. No target exceeds ``most_copies`` times its source's size;
    what is over is shared among the others by weight, until none is above. That is the same as
    one common level (words per weight) with the full sources left out, so sources are ordered by
    the level at which each is full.
    """
    everything = Window.partitionBy()  # one row per source
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_turn = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(total_share)) - full_before) / weight_left
    return (
        sizes.withColumn("weight", by_turn)
        .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .drop("weight", "most", "full_at", "level")
    )


def plan_mix(
    docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    total_share: float = 1.5, most_copies: float = 2.0, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (a struct of all the input's columns, so that none can clash), ``size``,
    ``source_size``, ``target`` and ``copies``, from 0 to ``most_copies`` rounded up. ``size``
    defaults to the number of words in ``text``, 0 for null. Null is a source like any other.
    Rows that share a ``doc_id`` are documents of their own. The same rows, weights and seed give
    the same mix. An empty table gives no rows.
    """
    # drawn by all columns, so that only equal rows can tie and rows without an id are spread as well
    whole = F.struct("*")
    if "map<" in docs.schema.simpleString():
        whole = F.to_json(whole)  # maps have no hash
    # cells of about equal size, however many documents a source has
    buckets = max(1, round(docs.count() ** 0.5 / 4))
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
        (word_count(F.col("text")) if size is None else size.cast("long")).alias("size"),
        F.xxhash64(whole, F.lit(seed)).alias("draw"),
    ).withColumn("size_class", F.floor(2 * F.log2(F.col("size") + 1)).cast("int")).withColumn(
        "cell", F.to_json(F.struct("source", "size_class", F.pmod("draw", F.lit(buckets)).alias("bucket"))))

    cells = stored(rows.groupBy("cell", "source", "size_class").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(source_targets(sizes, weights, total_share, most_copies), "mix-targets")
    before = Window.partitionBy("source").orderBy("size_class", "cell").rowsBetween(Window.unboundedPreceding, -1)
    ahead = cells.select("cell", F.col("source").alias("of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    placed = ahead.join(targets, F.col("of").eqNullSafe(F.col("source"))).select("cell", "ahead", "source_size", "target")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed), F.lit("offset")), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("cell").orderBy("size", "draw"))
    return (
        join_small(rows, stored(placed, "mix-places"), ["cell"])
        .withColumn("place", place)
        .withColumn("copies", F.floor(F.col("place") * expected + offset) - F.floor((F.col("place") - 1) * expected + offset))
        .select("row", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each row as often as :func:`plan_mix` takes it, with all its columns."""
    planned = plan_mix(docs, **settings).where(F.col("copies") > 0)
    return planned.select("row", F.explode(F.expr("array_repeat(0, copies)")).alias("copy")).select("row.*")
