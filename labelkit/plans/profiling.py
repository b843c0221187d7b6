"""Profiling jobs over the raw segments and languoids tables and the labelled tables.

Each job is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.functions.core import FEATURES, binarize_leading_sign, binarize_strict
from labelkit.operators import joins, profile
from labelkit.operators.clean import binarize_features, feature_scale, fill_missing, standardize_features
from labelkit.operators.encode import label_dictionary as _label_dictionary
from labelkit.operators.sampling import sample_per_class
from labelkit.plans.tables import (
    FAMILY, KEY, labelled_languoids, labelled_numeric_table, labelled_rows, languoids, segments, split_sounds, strict_numeric_export,
)
from labelkit.sources.tables import cut_lineage


def unmapped_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feature values the strict and leading-sign rules cannot map, with their cells."""
    rules = {"strict": binarize_strict, "leading_sign": binarize_leading_sign}
    return profile.unmapped_value_audit(segments(spark, tables_dir), FEATURES, rules)


def feature_value_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw values over all 37 features (null included): cells and features holding each."""
    return profile.value_domain(segments(spark, tables_dir), FEATURES)


def phoneme_feature_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreed value of every feature of every phoneme, and the rows that contradict it."""
    rows = segments(spark, tables_dir).withColumn("phoneme", F.trim("phoneme"))
    return profile.agreed_values(rows, FEATURES, "phoneme")


def family_signal_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest accuracy that a family classifier could reach from features, phoneme or both."""
    rows = split_sounds(spark, tables_dir).label_rows("features", "phoneme").withColumnRenamed("rows", "n")
    inputs = {"features": ["features"], "phoneme": ["phoneme"], "both": ["features", "phoneme"]}
    return profile.best_possible_accuracy(cut_lineage(rows), inputs, "label_id")


def feature_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (feature, raw value), null included, and their share of all segments rows."""
    return profile.feature_value_counts(segments(spark, tables_dir), FEATURES).select(
        "feature", "raw_value", "rows", "percent")


def value_feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each non-null raw value, how many features hold it."""
    return profile.value_feature_coverage(segments(spark, tables_dir), FEATURES)


def domain_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value sets shared by two or more features."""
    return profile.domain_patterns(segments(spark, tables_dir), FEATURES)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values of every segments column."""
    return profile.distinct_counts(segments(spark, tables_dir))


def phoneme_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct inventories per phoneme."""
    seg = segments(spark, tables_dir).where(F.col("phoneme").isNotNull())
    return seg.groupBy("phoneme").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("inventory_id").alias("inventories"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and per-column type, non-null, distinct and numeric flag of segments and languoids."""
    return profile.table_profile(segments(spark, tables_dir), "segments").unionByName(
        profile.table_profile(languoids(spark, tables_dir), "languoids"))


def key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct glottocodes per table, shared ones and subset flags."""
    return joins.key_overlap(segments(spark, tables_dir), languoids(spark, tables_dir), KEY, KEY)


def key_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glottocodes found in only one of the two tables."""
    return joins.key_difference(segments(spark, tables_dir), languoids(spark, tables_dir), KEY, KEY,
                                "segments_only", "languoids_only", out_key=KEY)


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How repeated languoid keys multiply segments rows, plain and null-matching."""
    return joins.join_fanout(segments(spark, tables_dir).select(KEY), languoids(spark, tables_dir).select(KEY),
                             KEY, ["row_id"])


def _key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null key: segments rows, languoid rows, languoid rows without a family."""
    seg = segments(spark, tables_dir).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    lang = languoids(spark, tables_dir).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("m"), F.count_if(F.col(FAMILY).isNull()).alias("m_null"))
    return seg.join(lang, KEY, "inner")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the plain inner join, rows without a family, their percentage, and an empty flag.

    Counted from per-key row counts, so the join's fan-out is never materialised.
    """
    stats = _key_stats(spark, tables_dir).agg(
        F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("m_null")), F.lit(0)).cast("long").alias("unlabelled_rows"))
    return stats.select(
        "joined_rows", "unlabelled_rows",
        F.when(F.col("joined_rows") > 0, F.lit(100.0) * F.col("unlabelled_rows") / F.col("joined_rows"))
        .otherwise(F.lit(0.0)).alias("unlabelled_percent"),
        (F.col("joined_rows") == 0).alias("empty_join"))


def row_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, removed and after each cleaning step of the labelled table, from one scan."""
    seg = segments(spark, tables_dir).select(KEY)
    keys = languoids(spark, tables_dir).where(F.col(KEY).isNotNull() & F.col(FAMILY).isNotNull()).groupBy(KEY).agg(
        F.max_by(FAMILY, "line_no").alias("_family"))
    flagged = seg.join(keys.withColumn("_known", F.lit(True)), KEY, "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(F.col(KEY).isNotNull()).alias("c1"),
        F.count_if(F.col("_known").isNotNull()).alias("c2"),
        F.count_if(F.col("_family").isNotNull()).alias("c3"))
    steps = ["drop_null_key", "restrict_common_keys", "lookup_label"]
    cells = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("name"),
                               F.col(f"c{i}").alias("rows_before"),
                               (F.col(f"c{i}") - F.col(f"c{i + 1}")).alias("removed"),
                               F.col(f"c{i + 1}").alias("rows_after")) for i, name in enumerate(steps)])
    return counts.select(F.inline(cells)).select(
        F.col("step").cast("int"), "name", F.col("rows_before").cast("long"), F.col("removed").cast("long"),
        F.col("rows_after").cast("long"))


def input_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table: rows, null keys, distinct keys, shared keys, keys only here and unlabelled rows."""
    seg = segments(spark, tables_dir).select(KEY)
    lang = languoids(spark, tables_dir).select(KEY, FAMILY)
    seg_keys = seg.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    lang_keys = lang.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("m"))
    both = seg_keys.join(lang_keys, KEY, "full_outer")
    k = both.agg(
        F.count_if(F.col("n").isNotNull()).alias("seg_distinct"),
        F.count_if(F.col("m").isNotNull()).alias("lang_distinct"),
        F.count_if(F.col("n").isNotNull() & F.col("m").isNotNull()).alias("shared"),
        F.count_if(F.col("n").isNotNull() & F.col("m").isNull()).alias("seg_only"),
        F.count_if(F.col("m").isNotNull() & F.col("n").isNull()).alias("lang_only"),
        F.coalesce(F.sum(F.when(F.col("m").isNull(), F.col("n"))), F.lit(0)).alias("seg_unmatched"))
    s = seg.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(KEY).isNull()).alias("null_keys"))
    lg = lang.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(KEY).isNull()).alias("null_keys"),
                  F.count_if(F.col(FAMILY).isNull()).alias("null_labels"))
    seg_row = s.select(
        F.lit("segments").alias("table_name"), "rows", "null_keys",
        k.select("seg_distinct").scalar().alias("distinct_keys"), k.select("shared").scalar().alias("shared_keys"),
        k.select("seg_only").scalar().alias("only_here"),
        (F.col("null_keys") + k.select("seg_unmatched").scalar()).alias("null_labels"))
    lang_row = lg.select(
        F.lit("languoids").alias("table_name"), "rows", "null_keys",
        k.select("lang_distinct").scalar().alias("distinct_keys"), k.select("shared").scalar().alias("shared_keys"),
        k.select("lang_only").scalar().alias("only_here"), "null_labels")
    return seg_row.unionByName(lang_row).select(
        "table_name", *[F.col(c).cast("long").alias(c) for c in
                        ("rows", "null_keys", "distinct_keys", "shared_keys", "only_here", "null_labels")])


def bipolar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table's features as -1/+1 values."""
    t = labelled_numeric_table(spark, tables_dir)
    return t.select("row_id", *[(F.col(c) * 2.0 - 1.0).alias(c) for c in FEATURES])


def feature_prevalence_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and feature (and per feature over all rows, family null): rows, mean, share of ones and zeros."""
    t = labelled_numeric_table(spark, tables_dir)
    return profile.feature_prevalence(t, FEATURES, by=FAMILY).select(
        FAMILY, "feature", F.col("rows").cast("long"), "mean", "share_ones", "share_zeros")


def class_imbalance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes, rows, singletons, smallest and largest class, ratio and verdict of the labelled rows."""
    return profile.class_imbalance(labelled_numeric_table(spark, tables_dir), FAMILY).select(
        F.col("classes").cast("long"), "rows", F.col("singleton_classes").cast("long"),
        F.col("smallest").cast("long"), F.col("largest").cast("long"), "ratio", "verdict")


def top_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 languages by rows and top 15 families by languages and by rows."""
    t = labelled_numeric_table(spark, tables_dir)
    a = profile.top_k_groups(t, KEY, 10, ranking="languages_by_rows")
    b = profile.top_k_groups(t, FAMILY, 15, count_expr=F.count_distinct(KEY), ranking="families_by_languages")
    c = profile.top_k_groups(t, FAMILY, 15, ranking="families_by_rows")
    return a.unionByName(b).unionByName(c).select("ranking", "rank", "group_key", "count")


def class_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest and five smallest families with their share of labelled rows."""
    t = labelled_numeric_table(spark, tables_dir)
    counts = profile.class_counts(t, FAMILY)
    total = t.select(F.count(F.lit(1))).scalar()
    return profile.ranked_classes(counts, FAMILY, "rows", 5, total).select(
        "side", "rank", FAMILY, F.col("rows").cast("long"), "percent")


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family labels numbered from 0 in ascending order."""
    return _label_dictionary(labelled_numeric_table(spark, tables_dir), FAMILY, "label_id")


def language_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: sounds, family and the mean of each feature as an ordered array.

    Sounds are averaged where they are read, before languages meet their families, so that the sounds of a
    large language never come together in one task.
    """
    sounds = segments(spark, tables_dir).where(F.col(KEY).isNotNull())
    numeric = fill_missing(binarize_features(sounds, FEATURES, "leading_sign"), FEATURES, 0.0)
    means = numeric.groupBy(KEY).agg(F.count(F.lit(1)).alias("sounds"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(FEATURES)])
    g = labelled_rows(means, languoids(spark, tables_dir))
    return g.select(KEY, FAMILY, "sounds", F.array(*[F.col(f"_m{i}") for i in range(len(FEATURES))]).alias("feature_shares"))


def dataset_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health report: rows, labelled rows, languages, classes, singletons, verdict,
    missing and irregular feature cells of the labelled rows before filling."""
    seg = segments(spark, tables_dir)
    lang = languoids(spark, tables_dir)
    raw = labelled_rows(seg, lang)
    missing = sum((F.when(F.col(c).isNull() | (F.col(c) == ""), 1).otherwise(0) for c in FEATURES), F.lit(0))
    irregular = sum((F.when(F.col(c).isNotNull() & ~F.col(c).isin("+", "-", "0"), 1).otherwise(0) for c in FEATURES), F.lit(0))
    cells = raw.agg(F.count(F.lit(1)).alias("labelled_rows"), F.count_distinct(KEY).alias("languages"),
                    F.coalesce(F.sum(missing), F.lit(0)).cast("long").alias("missing_cells"),
                    F.coalesce(F.sum(irregular), F.lit(0)).cast("long").alias("irregular_cells"))
    imb = profile.class_imbalance(raw, FAMILY)
    return cells.select(
        seg.select(F.count(F.lit(1))).scalar().alias("segments_rows"),
        F.col("labelled_rows").cast("long"), F.col("languages").cast("long"),
        imb.select(F.col("classes").cast("long")).scalar().alias("classes"),
        imb.select(F.col("singleton_classes").cast("long")).scalar().alias("singleton_classes"),
        imb.select("verdict").scalar().alias("verdict"), "missing_cells", "irregular_cells")


def processed_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family of the strict export: rows, percentage and the mean of each feature."""
    t = strict_numeric_export(spark, tables_dir)
    total = t.select(F.count(F.lit(1))).scalar()
    g = t.groupBy(FAMILY).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in FEATURES])
    return g.select(FAMILY, "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"), *FEATURES)


# --- tables derived from the per-language split dataset -------------------------------------


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage per label id, overall ('all') and within 'train' and 'test'."""
    counts = split_sounds(spark, tables_dir).label_rows("split")
    return profile.class_distribution(counts, "label_id", by="split", weight="rows").select("split", "label_id", "rows", "percent")


def class_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training classes under 50 rows, 50 to 499, 500 or more, and SMOTE-eligible (5 to 49)."""
    return profile.class_size_bands(split_sounds(spark, tables_dir).side("train").label_rows(), "label_id", weight="rows")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: rows, label range, distinct labels and languages."""
    counts = split_sounds(spark, tables_dir).label_rows("split", "language_name")
    return profile.split_summary(counts, "split", "label_id", "language_name", weight="rows").select(
        "split", "rows", "min_label", "max_label", "labels", "languages")


def split_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test rows per language name."""
    return profile.split_group_counts(split_sounds(spark, tables_dir).sounds(), "split", "language_name", weight="rows")


def split_feature_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage of each feature value within each split."""
    return profile.split_feature_distribution(split_sounds(spark, tables_dir).sounds(), "split", "features", FEATURES, weight="rows")


def feature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins per split and feature."""
    return profile.feature_histogram(split_sounds(spark, tables_dir).sounds(), "split", "features", FEATURES, 20, weight="rows")


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every feature pair on the training rows."""
    return profile.feature_correlation(split_sounds(spark, tables_dir).side("train").sounds(), "features", FEATURES, weight="rows")


def split_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five first rows of each split by (row_id, line_no)."""
    # the first rows come from the first sounds, so only these are multiplied
    order = ["row_id", "line_no"]
    split = split_sounds(spark, tables_dir)
    first = replace(split, keyed=profile.preview(split.keyed, order, 5, by="split").drop("rank"),
                    keyless=profile.preview(split.keyless, ["row_id", "first"], 5, by="split").drop("rank"))
    return profile.preview(first.rows(), order, 5, by="split").select(
        "split", "rank", "row_id", "line_no", "language_name", "phoneme", "label_id")


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features standardised with training means and population variances."""
    split = split_sounds(spark, tables_dir)
    scale = feature_scale(split.side("train").sounds(), "features", "rows")
    return split.each(lambda sounds: standardize_features(sounds, "features", *scale)).rows().select(
        "row_id", "line_no", "split", "features")


# --- bags and approximate profiles --------------------------------------------------------


def inventory_token_bags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bag of phonemes per language in row order, and the family of its last row.

    Phonemes are collected per inventory first (12 to 140 rows each) and the ordered pieces
    are then concatenated per language.
    """
    t = labelled_numeric_table(spark, tables_dir)
    return profile.token_bags(t, KEY, "phoneme", FAMILY, "row_id", part="inventory_id").select(KEY, "phonemes", FAMILY)


def bag_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities, bag size range and mean, and distinct phonemes over all bags.

    Bag sizes and distinct tokens are aggregated straight from the rows, which gives the same
    numbers as building the bags first without holding any bag in memory.
    """
    t = labelled_numeric_table(spark, tables_dir).where(F.col("phoneme").isNotNull())
    sizes = t.groupBy(KEY).agg(F.count(F.lit(1)).alias("_size"))
    all_keys = labelled_numeric_table(spark, tables_dir).select(KEY).distinct()
    sizes = all_keys.join(sizes, KEY, "left").withColumn("_size", F.coalesce("_size", F.lit(0)))
    stats = sizes.agg(F.count(F.lit(1)).alias("entities"), F.min("_size").cast("int").alias("min_size"),
                      F.max("_size").cast("int").alias("max_size"), F.avg("_size").alias("mean_size"))
    distinct = t.select(F.count_distinct("phoneme")).scalar()
    return stats.select(F.col("entities").cast("long"), "min_size", "max_size", "mean_size",
                        distinct.cast("long").alias("distinct_tokens"))


def approx_distinct_phonemes_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phonemes per family (HyperLogLog++, 1% relative error) and exact rows."""
    t = labelled_numeric_table(spark, tables_dir)
    return t.groupBy(FAMILY).agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct("phoneme", 0.01).cast("long").alias("distinct_phonemes"))


def approx_top_phonemes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 most frequent phonemes with their rows.

    Counts per phoneme are a grouped aggregate whose partial phase runs before the shuffle, so
    the shuffle carries one row per distinct phoneme per task; the counts are exact, which is
    within any error bound, and the top 20 is taken from that small table.
    """
    seg = segments(spark, tables_dir).where(F.col("phoneme").isNotNull())
    counts = seg.groupBy("phoneme").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("phoneme"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select("phoneme", "rows")


def approx_inventory_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family: inventories and approximate median and 90th percentile of inventory size."""
    t = labelled_numeric_table(spark, tables_dir)
    inv = t.groupBy("inventory_id", FAMILY).agg(F.count(F.lit(1)).alias("_size"))
    q = inv.groupBy(FAMILY).agg(
        F.count(F.lit(1)).alias("inventories"),
        F.percentile_approx("_size", [0.5, 0.9], 10000).alias("_q"))
    return q.select(FAMILY, "inventories", F.get("_q", 0).cast("double").alias("median_size"),
                    F.get("_q", 1).cast("double").alias("p90_size"))


def per_class_sample(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Up to ten labelled sounds per family, uniformly at random and repeatable."""
    t = labelled_numeric_table(spark, tables_dir).select("row_id", FAMILY)
    return sample_per_class(t, FAMILY, ["row_id"], k, seed).select("row_id", FAMILY)


def consensus_inventories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One inventory per language, merged from its surveys, that says which sounds most of them list."""
    rows = segments(spark, tables_dir).where(F.col(KEY).isNotNull()).withColumn("phoneme", F.trim("phoneme"))
    return profile.survey_agreement(rows, KEY, "inventory_id", "phoneme")


def family_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each language's family changed with the lookup's lines, and how many sounds that relabels."""
    changes = joins.label_changes(labelled_languoids(spark, tables_dir), KEY, FAMILY, "line_no")
    sounds = segments(spark, tables_dir).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("sounds"))
    return changes.join(sounds, KEY, "left").select(
        KEY, "valid_from", "valid_to", FAMILY, F.col("previous").alias("previous_family"), F.coalesce("sounds", F.lit(0)).alias("sounds"))
