"""Equi-joins of observations to entities, and comparisons of their key sets.

Keys compare as exact text. Skew: one key can hold a large share of the observations; the
entity side of a lookup has one row per key, so adaptive execution may broadcast it (its size
is measured at run time) or split the hot partition of the observation side (skew join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def join_labels(obs: DataFrame, entities: DataFrame, key: str, null_safe: bool = False,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Inner join on ``key``; repeated entity keys multiply rows.

    With ``null_safe``, a null key on one side matches every null key on the other. The null
    part is a product of the two null sets, so it is spread over ``salts`` tasks: each null
    observation gets one salt from its own hash and each null entity row is copied once per
    salt, instead of every pair landing in the single task of the null key.
    """
    plain = obs.where(F.col(key).isNotNull()).join(entities.where(F.col(key).isNotNull()), key, "inner")
    if not null_safe:
        return plain
    obs_null = obs.where(F.col(key).isNull()).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in obs.columns]), F.lit(salts)).cast("int"))
    ent_null = entities.where(F.col(key).isNull()).drop(key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    nulls = obs_null.join(ent_null, "_salt", "inner").drop("_salt")
    return plain.unionByName(nulls)


def last_label_per_key(entities: DataFrame, key: str, label: str, order: str) -> DataFrame:
    """One row per key: the label of the row with the highest ``order`` value."""
    return entities.groupBy(key).agg(F.max_by(F.col(label), F.col(order)).alias(label))


def lookup_label(obs: DataFrame, entities: DataFrame, key: str, label: str, order: str,
                 how: str = "left") -> DataFrame:
    """Attach the last entity row's label per key; rows never multiply."""
    return obs.join(last_label_per_key(entities, key, label, order), key, how)


def restrict_to_common_keys(a: DataFrame, b: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both tables filtered to the keys they share (two semi-joins on distinct keys)."""
    a_keys = a.select(key).where(F.col(key).isNotNull()).distinct()
    b_keys = b.select(key).where(F.col(key).isNotNull()).distinct()
    return a.join(b_keys, key, "left_semi"), b.join(a_keys, key, "left_semi")


def _key_sides(a: DataFrame, b: DataFrame, a_key: str, b_key: str) -> DataFrame:
    left = a.select(F.col(a_key).alias("key")).where(F.col("key").isNotNull()).distinct().withColumn("in_a", F.lit(True))
    right = b.select(F.col(b_key).alias("key")).where(F.col("key").isNotNull()).distinct().withColumn("in_b", F.lit(True))
    return left.join(right, "key", "full_outer").select(
        "key", F.coalesce("in_a", F.lit(False)).alias("in_a"), F.coalesce("in_b", F.lit(False)).alias("in_b"))


def key_overlap(a: DataFrame, b: DataFrame, a_key: str, b_key: str) -> DataFrame:
    """One row: distinct non-null keys per side, shared keys, and subset flags."""
    sides = _key_sides(a, b, a_key, b_key)
    return sides.agg(
        F.count_if("in_a").alias("left_keys"),
        F.count_if("in_b").alias("right_keys"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("shared_keys"),
        (F.count_if(F.col("in_a") & ~F.col("in_b")) == 0).alias("left_in_right"),
        (F.count_if(F.col("in_b") & ~F.col("in_a")) == 0).alias("right_in_left"),
    )


def key_difference(a: DataFrame, b: DataFrame, a_key: str, b_key: str,
                   a_name: str = "left_only", b_name: str = "right_only", out_key: str = "key") -> DataFrame:
    """The distinct non-null keys found on one side only, tagged with that side."""
    sides = _key_sides(a, b, a_key, b_key)
    return sides.where(F.col("in_a") != F.col("in_b")).select(
        F.col("key").alias(out_key), F.when(F.col("in_a"), F.lit(a_name)).otherwise(F.lit(b_name)).alias("side"))


def join_fanout(obs: DataFrame, entities: DataFrame, key: str, obs_id: Sequence[str]) -> DataFrame:
    """How repeated entity keys multiply observation rows, for the plain and null-safe joins.

    Computed from per-key counts instead of materialising the join: an observation with key k
    matches ``m_k`` entity rows, so it yields ``m_k`` joined rows.
    """
    ent_counts = entities.groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    obs_counts = obs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    per_key = obs_counts.join(ent_counts, obs_counts[key].eqNullSafe(ent_counts[key]), "left").select(
        obs_counts[key].alias("key"), "n", F.coalesce("m", F.lit(0)).alias("m"))
    total = obs.select(F.count(F.lit(1))).scalar()
    rows = []
    for variant, usable in (("plain", F.col("key").isNotNull()), ("null_safe", F.lit(True))):
        m = F.when(usable, F.col("m")).otherwise(F.lit(0))
        rows.append(per_key.agg(
            F.lit(variant).alias("variant"),
            total.alias("segments_rows"),
            F.coalesce(F.sum(F.col("n") * m), F.lit(0)).cast("long").alias("joined_rows"),
            F.coalesce(F.sum(F.when(m > 0, F.col("n"))), F.lit(0)).cast("long").alias("matched_rows"),
            F.coalesce(F.sum(F.when(m > 1, F.col("n"))), F.lit(0)).cast("long").alias("multiplied_rows"),
            F.count_if(m > 1).cast("long").alias("repeated_keys"),
        ))
    return rows[0].unionByName(rows[1])


def label_changes(entities: DataFrame, key: str, label: str, order: str) -> DataFrame:
    """One row per change of a key's label in ``order``: from where to where it held (``valid_to`` is null
    for the present one) and the label that it replaced. A line that repeats the label is no change."""
    by_line = Window.partitionBy(key).orderBy(order)
    lines = entities.withColumn("_before", F.lag(label).over(by_line))
    changes = lines.where(F.col("_before").isNull() | (F.col("_before") != F.col(label)))
    return changes.select(key, F.col(order).alias("valid_from"), F.lead(order).over(by_line).alias("valid_to"), label,
                          F.col("_before").alias("previous"))
