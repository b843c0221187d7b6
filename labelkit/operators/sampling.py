"""Exact, repeatable splits, shards, rebalancing and class weights.

Randomness is a hash of each row's identity (:func:`labelkit.functions.uniform`), so results
do not depend on partitioning or retries. Quotas are computed on class-sized tables and
applied through the skew-proof ranks of :mod:`labelkit.operators.ranking`.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.functions.core import uniform
from labelkit.operators.ranking import null_safe_keys, ordered_positions, rank_within

CHUNK = 4096
BOUND_SLICES = 256
BLOCK = 1024  # rows that copies are drawn from together
DRAWS = 65_536  # copies made from one shuffled block


def _fraction(test_fraction: float) -> Fraction:
    return Fraction(str(test_fraction)).limit_denominator(10**6)


def _floor_share(n: Column, frac: Fraction) -> Column:
    """Exact ``floor(frac * n)`` in integer arithmetic."""
    return F.floor((n * F.lit(frac.numerator)) / F.lit(frac.denominator)).cast("long")


def _ceil_share(n: Column, frac: Fraction) -> Column:
    return F.floor((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def first_share_bounds(df: DataFrame, group: str, draw: str, ties: Sequence[str], share: float = 0.2,
                       rows: str | None = None) -> DataFrame:
    """Where the first ``floor(share * n)`` rows of each group end, in the order of ``draw`` and ``ties``.

    ``rows`` says how many equal rows a row stands for (one by default). One row per group that has such
    rows: ``_bound`` is the last of them, ``_left`` how many of the rows equal to it belong to them and
    ``_peers`` how many input rows are equal to it. Rows are counted by slices of the draw first, and only
    the slice that holds the bound is sorted. ``draw`` must hold values in [0, 1).
    """
    n = F.col(rows) if rows else F.lit(1)
    narrow = df.select(F.col(group).alias("_of"), F.struct(draw, *ties).alias("_at"), n.cast("long").alias("_n"),
                       F.floor(F.col(draw) * BOUND_SLICES).cast("int").alias("_slice"))
    counts = narrow.groupBy("_of", "_slice").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy("_of")
    counts = counts.withColumn("_quota", _floor_share(F.sum("_n").over(whole), _fraction(share))).withColumn(
        "_before", F.sum("_n").over(whole.orderBy("_slice")) - F.col("_n"))
    holds_bound = (F.col("_before") < F.col("_quota")) & (F.col("_quota") <= F.col("_before") + F.col("_n"))
    slices = counts.where(holds_bound).select(F.col("_of").alias("_g"), F.col("_slice").alias("_s"), "_quota", "_before")
    items = narrow.join(slices, F.col("_of").eqNullSafe(F.col("_g")) & (F.col("_slice") == F.col("_s"))).groupBy("_of", "_at").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_peers"), F.first("_quota").alias("_quota"), F.first("_before").alias("_before"))
    items = items.withColumn("_before", F.col("_before") + F.sum("_n").over(whole.orderBy("_at")) - F.col("_n"))
    return items.where(holds_bound).select(
        F.col("_of").alias("_group"), F.col("_at").alias("_bound"), (F.col("_quota") - F.col("_before")).alias("_left"), "_peers")


def take_first_share(df: DataFrame, bounds: DataFrame, group: str, draw: str, ties: Sequence[str],
                     rows: str | None = None, taken: str = "taken", repeated: bool = True) -> DataFrame:
    """Add ``taken``: how many of the rows that a row stands for lie within the ``bounds`` of its group.

    Each row is compared with its group's bound, so nothing is ranked. Only input rows equal to a bound are
    numbered, and not even these with ``repeated`` false, which says that every bound has one such row.
    """
    n, at = F.col(rows) if rows else F.lit(1), F.struct(draw, *ties)
    marked = df.join(bounds, F.col(group).eqNullSafe(F.col("_group")), "left")
    helpers = ("_group", "_bound", "_left", "_peers")
    inside = F.when(F.col("_bound").isNull() | (at > F.col("_bound")), F.lit(0)).when(at < F.col("_bound"), n)
    if not repeated:
        return marked.withColumn(taken, inside.otherwise(F.col("_left")).cast("long")).drop(*helpers)
    at_bound = F.coalesce(at == F.col("_bound"), F.lit(False))
    others = marked.where(~at_bound).withColumn(taken, inside.cast("long"))
    before = (F.row_number().over(Window.partitionBy(group).orderBy(*ties)) - 1) * n
    equal = marked.where(at_bound).withColumn(taken, F.greatest(F.lit(0), F.least(n, F.col("_left") - before)).cast("long"))
    return others.unionByName(equal).drop(*helpers)


def split_within_group(df: DataFrame, group: str, draw: str, ties: Sequence[str],
                       test_fraction: float = 0.2, split_col: str = "split") -> DataFrame:
    """Exactly ``floor(test_fraction * n)`` rows of each group (null is a group) are 'test'."""
    taken = take_first_share(df, first_share_bounds(df, group, draw, ties, test_fraction), group, draw, ties, taken="_test")
    return taken.withColumn(split_col, F.when(F.col("_test") > 0, F.lit("test")).otherwise(F.lit("train"))).drop("_test", draw)


def stratified_quotas(class_counts: DataFrame, label: str, count_col: str, test_fraction: float,
                      seed: int, check: bool = True) -> DataFrame:
    """Test rows per class: ``ceil(f N)`` in total, ``floor(f n_c)`` each, and one more for the
    classes with the largest fractional parts (ties broken by a hash of the label).

    With ``check``, evaluating the quota raises when a class has a single row, or when either
    side would get fewer rows than there are classes.
    """
    frac = _fraction(test_fraction)
    everything = Window.partitionBy()
    n = F.col(count_col)
    q = class_counts.withColumn("_floor", _floor_share(n, frac)).withColumn(
        "_rem", (n * F.lit(frac.numerator)) % F.lit(frac.denominator))
    q = q.withColumn("_total", F.sum(n).over(everything)).withColumn("_classes", F.count(F.lit(1)).over(everything))
    q = q.withColumn("_target", _ceil_share(F.col("_total"), frac))
    q = q.withColumn("_left", F.col("_target") - F.sum("_floor").over(everything))
    order = Window.orderBy(F.col("_rem").desc(), uniform(seed, "quota_tie", label), F.col(label))
    q = q.withColumn("_extra", F.when((F.row_number().over(order) <= F.col("_left")) & (F.col("_rem") > 0), 1).otherwise(0))
    quota = F.col("_floor") + F.col("_extra")
    if check:
        smallest = F.min(n).over(everything)
        bad = (smallest < 2) | (F.col("_target") < F.col("_classes")) | (
            (F.col("_total") - F.col("_target")) < F.col("_classes"))
        quota = F.when(bad, F.raise_error(F.lit(
            "stratified split impossible: a class has one row or a side has fewer rows than classes"
        )).cast("long")).otherwise(quota)
    return q.select(label, count_col, quota.alias("test_quota"))


def split_stratified(df: DataFrame, label: str, draw: str, ties: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42, split_col: str = "split", check: bool = True) -> DataFrame:
    """Stratified split with exact largest-remainder quotas per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quotas = stratified_quotas(counts, label, "_n", test_fraction, seed, check).drop("_n")
    ranked = rank_within(df, [label], draw, ties, rank_col="_rank")
    keyed, keys = null_safe_keys(ranked, [label], prefix="_sq")
    qk, _ = null_safe_keys(quotas, [label], prefix="_sq")
    joined = keyed.join(qk.drop(label), keys, "inner")
    return joined.withColumn(
        split_col, F.when(F.col("_rank") <= F.col("test_quota"), F.lit("test")).otherwise(F.lit("train"))
    ).drop(*keys, "_rank", "test_quota", draw)


def split_random(df: DataFrame, draw: str, ties: Sequence[str], test_fraction: float = 0.2,
                 split_col: str = "split") -> DataFrame:
    """``ceil(test_fraction * N)`` rows with the smallest draws are 'test'."""
    frac = _fraction(test_fraction)
    ranked = rank_within(df, [], draw, ties, rank_col="_rank", size_col="_size")
    test = F.col("_rank") <= _ceil_share(F.col("_size"), frac)
    return ranked.withColumn(split_col, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_size", draw)


def split_entities(df: DataFrame, label: str, draw: str, ties: Sequence[str], test_fraction: float = 0.2,
                   seed: int = 42, split_col: str = "split") -> DataFrame:
    """Stratified by ``label`` when every class has two or more rows, else plain random.

    The choice needs one boolean from an aggregate over the class counts.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    all_pairs = counts.select((F.min("_n") >= 2).alias("ok")).first()["ok"]
    if all_pairs:
        return split_stratified(df, label, draw, ties, test_fraction, seed, split_col, check=False)
    return split_random(df, draw, ties, test_fraction, split_col)


def deal_folds(df: DataFrame, label: str, draw: str, ties: Sequence[str], folds: int = 5, fold_col: str = "fold") -> DataFrame:
    """Deal rows into folds 0 to ``folds - 1``, so that the folds' sizes, and each class's counts in them, differ
    by at most one: all rows in order of class and draw are dealt out in turn."""
    dealt = ordered_positions(df, [label, draw, *ties], "_position")
    return dealt.withColumn(fold_col, (F.col("_position") % folds).cast("int")).drop("_position", draw)


def permuted(numbers: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Where a seeded permutation of 0 to ``total - 1`` puts each of ``numbers``.

    A Feistel network permutes the next power of four; numbers that leave the range are permuted again until
    they are back, which keeps it a permutation. Each number is placed by itself, so nothing is sorted.
    """
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 2**63, size=6, dtype=np.uint64)
    placed, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = placed[outside] >> half, placed[outside] & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        placed[outside] = (left << half) | right
        outside = outside[placed[outside] >= total]
    return placed.astype(np.int64)


def shuffle_batches(df: DataFrame, number: str, total: int, size: int, seed: int = 42) -> DataFrame:
    """Seeded permutation positions 0..T-1 and ``batch = position // size``, from a ``number`` 0..T-1 of each row."""
    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    return df.withColumn("position", place(number)).withColumn("batch", F.floor(F.col("position") / size).cast("int")).drop(number)


def _slots(classes: DataFrame, label: str, extra: str) -> DataFrame:
    """One row per (class, slot 1..extra), generated in chunks of at most ``CHUNK`` slots."""
    chunks = classes.where(F.col(extra) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(extra) - 1) / CHUNK).cast("int"))))
    chunks = chunks.repartition("_chunk", label)
    lo = F.col("_chunk") * CHUNK + 1
    hi = F.least(F.col(extra), F.col("_chunk") * CHUNK + CHUNK)
    return chunks.withColumn("slot", F.explode(F.sequence(lo.cast("long"), hi.cast("long")))).drop("_chunk")


def _join_drawn(draws: DataFrame, ranked: DataFrame, label: str, draw_id: str, class_draws: Column) -> DataFrame:
    """The rows of ``ranked`` that ``draws`` name by class and ``_rank``; both hold the class size ``_n``.

    Each class is drawn about ``class_draws`` times, which in a small class can all fall on one
    row. Rows are therefore repeated once for every ``CHUNK`` draws they can expect, and the draws
    are dealt over the repeats, so that no join key grows with the data.
    """
    repeats = F.greatest(F.ceil(class_draws / (F.col("_n") * CHUNK)), F.lit(1)).cast("int")
    dealt = draws.withColumn("_repeat", F.pmod(F.col(draw_id), repeats).cast("int")).drop("_n")
    repeated = ranked.withColumn("_repeat", F.explode(F.sequence(F.lit(0), repeats - 1))).drop("_n")
    return dealt.join(repeated, [label, "_rank", "_repeat"], "inner").drop("_rank", "_repeat")


def _dealt_draws(blocks: DataFrame, label: str, seed: int) -> DataFrame:
    """Deal each class's ``_extra`` draws over its ``_block``s by chance, in proportion to their ``_rows``.
    ``_draws`` is a block's number of draws, ``_first`` how many the blocks before it have."""
    def deal(sizes):
        sizes = sizes.sort_values("_block")
        rng = np.random.default_rng([seed, zlib.crc32(str(sizes[label].iloc[0]).encode())])
        draws = rng.multinomial(int(sizes["_extra"].iloc[0]), sizes["_rows"] / sizes["_rows"].sum())
        return sizes[[label, "_block"]].assign(_draws=draws, _first=draws.cumsum() - draws)

    schema = blocks.select(label, "_block", F.col("_rows").alias("_draws"), F.col("_rows").alias("_first")).schema
    return blocks.groupBy(label).applyInPandas(deal, schema)


def _blocked(train: DataFrame, label: str, id_cols: Sequence[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """The rows of each class that needs copies, cut into blocks of about ``BLOCK`` rows, and one row per block:
    its ``_rows``, the ``_draws`` made from it and how many draws of its class come ``_first``."""
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.withColumn("_extra", F.max("_n").over(Window.partitionBy()) - F.col("_n")).where(F.col("_extra") > 0)
    block = F.floor(uniform(seed, "oversample_block", *id_cols) * F.ceil(F.col("_n") / BLOCK)).cast("int")
    rows = train.join(F.broadcast(classes), label).withColumn("_block", block)
    sizes = rows.groupBy(label, "_block").agg(F.count(F.lit(1)).alias("_rows"), F.first("_extra").alias("_extra"))
    dealt = sizes.drop("_extra").join(_dealt_draws(sizes, label, seed), [label, "_block"]).where(F.col("_draws") > 0)
    return rows.drop("_n", "_extra"), dealt


def _copies(blocks: DataFrame, label: str, seed: int, copy_col: str) -> DataFrame:
    """One row per copy with the columns of its block, its number in the class and which row of the block it repeats
    (``_pick``, from 0)."""
    parts = blocks.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_draws") - 1) / DRAWS))))
    parts = parts.repartition(4 * blocks.sparkSession.sparkContext.defaultParallelism, label, "_block", "_part")
    start, end = F.col("_part") * DRAWS + 1, F.least(F.col("_draws"), (F.col("_part") + 1) * DRAWS)
    copies = parts.withColumn("_draw", F.explode(F.sequence(start, end))).withColumn(copy_col, (F.col("_first") + F.col("_draw")).cast("int"))
    return copies.withColumn("_pick", F.floor(uniform(seed, "oversample_pick", label, copy_col) * F.col("_rows")).cast("int"))


def _members(train: DataFrame, label: str, id_cols: Sequence[str]) -> Column:
    """A row without its class; rows of a block are numbered in this order."""
    return F.struct(*id_cols, *(c for c in train.columns if c not in id_cols and c != label))


def oversample_random(train: DataFrame, label: str, id_cols: Sequence[str], seed: int = 42,
                      copy_col: str = "copy") -> DataFrame:
    """All rows once (copy 0) plus, for each class of n rows, L - n draws with replacement from
    the class (copy 1, 2, ... numbered per class), L the largest class size.

    Classes are cut into blocks of about ``BLOCK`` rows, and a class's draws are dealt over its blocks
    first. Copies are then made where a block lies, so only blocks are shuffled and never the copies,
    which can be many times as many as the rows.
    """
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.withColumn("_extra", F.max("_n").over(Window.partitionBy()) - F.col("_n")).where(F.col("_extra") > 0)
    block = F.floor(uniform(seed, "oversample_block", *id_cols) * F.ceil(F.col("_n") / BLOCK)).cast("int")
    rows = train.join(F.broadcast(classes), label).withColumn("_block", block)
    sizes = rows.groupBy(label, "_block").agg(F.count(F.lit(1)).alias("_rows"), F.first("_extra").alias("_extra"))
    others = [c for c in train.columns if c not in id_cols and c != label]
    blocks = rows.groupBy(label, "_block").agg(F.array_sort(F.collect_list(F.struct(*id_cols, *others))).alias("_members"))
    drawn = blocks.join(F.broadcast(_dealt_draws(sizes, label, seed)), [label, "_block"]).where(F.col("_draws") > 0)
    parts = drawn.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_draws") - 1) / DRAWS))))
    parts = parts.repartition(4 * train.sparkSession.sparkContext.defaultParallelism, label, "_block", "_part")
    start, end = F.col("_part") * DRAWS + 1, F.least(F.col("_draws"), (F.col("_part") + 1) * DRAWS)
    copies = parts.select(label, "_members", "_first", F.explode(F.sequence(start, end)).alias("_draw"))
    copies = copies.withColumn(copy_col, (F.col("_first") + F.col("_draw")).cast("int"))
    pick = F.floor(uniform(seed, "oversample_pick", label, copy_col) * F.size("_members")).cast("int")
    return train.withColumn(copy_col, F.lit(0)).unionByName(
        copies.withColumn("_row", F.get("_members", pick)).select(label, copy_col, "_row.*"))


def oversampled_counts(train: DataFrame, label: str, id_cols: Sequence[str], seed: int = 42, count_col: str = "copies") -> DataFrame:
    """Every row once, with how many rows of :func:`oversample_random` are equal to it, itself included.

    The same draws are made, but they are counted by their place in a block, so that no copy carries its row.
    """
    rows, dealt = _blocked(train, label, id_cols, seed)
    drawn = _copies(dealt, label, seed, "_copy").groupBy(label, "_block", "_pick").agg(F.count(F.lit(1)).alias("_drawn"))
    in_block = Window.partitionBy(label, "_block").orderBy(_members(train, label, id_cols))
    numbered = rows.withColumn("_pick", F.row_number().over(in_block) - 1).join(drawn, [label, "_block", "_pick"], "left")
    raised = numbered.select(*train.columns, (F.coalesce("_drawn", F.lit(0)) + 1).alias(count_col))
    whole = train.join(F.broadcast(dealt.select(label).distinct()), label, "left_anti").withColumn(count_col, F.lit(1).cast("long"))
    return whole.select(raised.columns).unionByName(raised)


def resample_weighted(train: DataFrame, label: str, id_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """T draws with replacement at row weight ``1 / n_class``: every class equally likely.

    Draw d picks its class by a hashed index into the class table, then a row by a hashed rank
    within that class, so the draws are exact, repeatable and independent of partitioning.
    """
    u = uniform(seed, "resample_position", *id_cols)
    positioned = rank_within(train.withColumn("_u", u), [], "_u", list(id_cols), rank_col="draw").drop("_u")
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    classes = counts.withColumn("_class_index", (F.row_number().over(Window.orderBy(label)) - 1).cast("long")
                                ).withColumn("_classes", F.count(F.lit(1)).over(Window.partitionBy()))
    n_classes = counts.select(F.count(F.lit(1))).scalar()
    draws = positioned.select("draw").withColumn(
        "_class_index", F.floor(uniform(seed, "resample_class", "draw") * n_classes).cast("long"))
    draws = draws.join(classes.drop("_classes"), "_class_index", "inner")
    draws = draws.withColumn("_rank", (F.floor(uniform(seed, "resample_row", "draw") * F.col("_n")) + 1).cast("long"))
    ranked = rank_within(train.withColumn("_u", uniform(seed, "resample_rank", *id_cols)), [label], "_u",
                         list(id_cols), rank_col="_rank", size_col="_n").drop("_u")
    per_class = counts.select(F.sum("_n") / F.count(F.lit(1))).scalar()
    return _join_drawn(draws.select("draw", label, "_rank", "_n"), ranked, label, "draw", per_class)


def sample_per_class(df: DataFrame, label: str, id_cols: Sequence[str], k: int, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows per class, uniformly without replacement.

    ``row_number() <= k`` over a class window is planned as a group limit that runs before the
    shuffle too, so a hot class sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(label).orderBy(uniform(seed, "class_sample", *id_cols), *[F.col(c) for c in id_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def class_weights_inv_sqrt(classes: DataFrame, label: str, count_col: str, cap: float = 5.0) -> DataFrame:
    """``1 / sqrt(n)`` (1 for an absent class), scaled to sum to the class count, then capped."""
    raw = F.when(F.col(count_col) > 0, 1.0 / F.sqrt(F.col(count_col))).otherwise(F.lit(1.0))
    everything = Window.partitionBy()
    w = classes.withColumn("_raw", raw)
    scaled = F.col("_raw") * F.count(F.lit(1)).over(everything) / F.sum("_raw").over(everything)
    return w.withColumn("weight", F.least(scaled, F.lit(cap))).drop("_raw")


def class_weights_effective(classes: DataFrame, label: str, count_col: str, beta: float = 0.9999,
                            cap: float = 15.0) -> DataFrame:
    """``(1 - beta) / (1 - beta^n)`` (0 for an absent class), capped, then scaled to sum to the class count."""
    n = F.col(count_col)
    raw = F.when(n > 0, F.lit(1.0 - beta) / (F.lit(1.0) - F.pow(F.lit(beta), n))).otherwise(F.lit(0.0))
    everything = Window.partitionBy()
    w = classes.withColumn("_raw", F.least(raw, F.lit(cap)))
    total = F.sum("_raw").over(everything)
    scaled = F.when(total > 0, F.col("_raw") * F.count(F.lit(1)).over(everything) / total).otherwise(F.lit(0.0))
    return w.withColumn("weight", scaled).drop("_raw")


def smote(train: DataFrame, features: str, label: str, id_cols: Sequence[str], target: int = 50,
          min_rows: int = 5, k: int = 4, seed: int = 42) -> DataFrame:
    """Raise classes of ``min_rows`` to ``target - 1`` rows to ``target`` with synthetic rows.

    A synthetic row is ``x + g * (y - x)``: x a hashed pick from the class, y one of x's ``k``
    nearest other rows of the class (Euclidean, ties by the id columns), g a hashed gap in
    [0, 1). Only eligible classes are self-joined, and they hold fewer than ``target`` rows,
    so the neighbour search is bounded by ``target^2`` pairs per class whatever the data size.
    Output: originals with ``synthetic`` false, then synthetic rows with null ids.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    eligible = counts.where((F.col("_n") >= min_rows) & (F.col("_n") < target))
    small = train.join(F.broadcast(eligible), label, "left_semi")
    u = uniform(seed, "smote_rank", *id_cols)
    ranked = rank_within(small.withColumn("_u", u), [label], "_u", list(id_cols), rank_col="_rank").drop("_u")

    a = ranked.select(label, F.col("_rank").alias("_x"), F.col(features).alias("_fx"))
    b = ranked.select(label, F.col("_rank").alias("_y"), F.col(features).alias("_fy"),
                      *[F.col(c).alias(f"_y_{c}") for c in id_cols])
    pairs = a.join(b, label, "inner").where(F.col("_x") != F.col("_y"))
    dist = F.aggregate(F.zip_with("_fx", "_fy", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v)
    near = Window.partitionBy(label, "_x").orderBy(dist, *[F.col(f"_y_{c}") for c in id_cols])
    neighbours = pairs.withColumn("_j", F.row_number().over(near)).where(F.col("_j") <= k).select(
        label, "_x", "_j", "_fy")

    slots = _slots(eligible.withColumn("_extra", F.lit(target) - F.col("_n")), label, "_extra")
    slots = slots.withColumn("_x", (F.floor(uniform(seed, "smote_x", label, "slot") * F.col("_n")) + 1).cast("long"))
    slots = slots.withColumn("_kk", F.least(F.lit(k), F.col("_n") - 1)).withColumn(
        "_j", (F.floor(uniform(seed, "smote_neighbour", label, "slot") * F.col("_kk")) + 1).cast("int")
    ).withColumn("_gap", uniform(seed, "smote_gap", label, "slot") - F.lit(0.5) / F.lit(4294967296.0))
    picked = slots.join(a, [label, "_x"], "inner").join(neighbours, [label, "_x", "_j"], "inner")
    synthetic = picked.select(
        *[F.lit(None).cast(train.schema[c].dataType).alias(c) for c in id_cols],
        label,
        F.zip_with("_fx", "_fy", lambda p, q: p + F.col("_gap") * (q - p)).alias(features),
        F.lit(True).alias("synthetic"),
    )
    originals = train.select(*id_cols, label, features, F.lit(False).alias("synthetic"))
    return originals.unionByName(synthetic)
