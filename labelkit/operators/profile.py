"""Profiles of raw and labelled tables: counts, domains, prevalence, class balance, splits.

Per-feature statistics are computed in one pass: either one wide aggregate over all feature
columns, or one ``unpivot`` feeding a single grouped aggregate whose partial phase runs before
the shuffle. Catalyst does not merge separate actions, so nothing here loops over features
with one job each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\u0000null"


def long_values(df: DataFrame, cols: Sequence[str], name: str = "feature", value: str = "raw_value",
                ids: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature): the unpivoted cells, nulls kept."""
    return df.select(*ids, *cols).unpivot(list(ids), list(cols), name, value)


def _distinct_per_column(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-null values per column position ``_i``.

    Every cell becomes a (position, value as text) pair; ``distinct`` on the pairs has a
    map-side partial phase, so each task ships only its own distinct pairs and the shuffle
    grows with the number of distinct values rather than with rows times columns (one
    aggregate of many ``count_distinct`` calls would copy every row once per column instead).
    Text keeps values of every atomic type apart; negative zero is folded into zero first,
    as grouping does.
    """
    def as_text(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(c)
        return c.cast("string")

    fields = {f.name: f for f in df.schema.fields}
    cells = F.array(*[F.struct(F.lit(i).alias("_i"), as_text(fields[c]).alias("_v")) for i, c in enumerate(cols)])
    pairs = df.select(F.inline(cells)).where(F.col("_v").isNotNull()).distinct()
    return pairs.groupBy("_i").agg(F.count(F.lit(1)).alias("_distinct"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table rows, position, type, non-null and distinct non-null counts, numeric flag.

    Rows and non-null counts come from one plain aggregate; distinct counts from one
    unpivot-and-deduplicate pass (see :func:`_distinct_per_column`).
    """
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    numeric_types = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("_i"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("type_name"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            F.lit(isinstance(f.dataType, numeric_types)).alias("numeric"),
        )
        for i, f in enumerate(fields)
    ])
    per_column = wide.select(F.col("_rows").alias("rows"), F.inline(rows))
    distinct = _distinct_per_column(df, [f.name for f in fields])
    return per_column.join(distinct, "_i", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "position", "rows", "type_name",
        "non_null", F.coalesce(F.col("_distinct"), F.lit(0)).cast("long").alias("distinct_values"), "numeric")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (see :func:`_distinct_per_column`)."""
    cols = list(cols or df.columns)
    names = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name")) for i, c in enumerate(cols)])
    all_cols = df.sparkSession.range(1).select(F.inline(names))
    return all_cols.join(_distinct_per_column(df, cols), "_i", "left").select(
        "column_name", F.coalesce(F.col("_distinct"), F.lit(0)).cast("long").alias("distinct_values"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def feature_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (feature, raw value), null as its own value, with the percentage of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = long_values(df, cols).groupBy("feature", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("percent", F.lit(100.0) * F.col("rows") / total)


def agreed_values(df: DataFrame, cols: Sequence[str], entity: str) -> DataFrame:
    """Per entity and feature: the most frequent non-empty raw ``value`` (ties to the first in binary
    order) and how many rows agree with it, conflict with it or have none."""
    cells = long_values(df, cols, ids=[entity]).groupBy(entity, "feature", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    given = F.when(F.col("raw_value") != "", F.col("n"))
    best = F.min(F.when(given.isNotNull(), F.struct((-F.col("n")).alias("less"), F.col("raw_value").alias("value"))))
    found = cells.groupBy(entity, "feature").agg(
        best.alias("_best"), F.sum("n").alias("rows"), F.coalesce(F.sum(given), F.lit(0)).alias("_given"))
    agreeing = F.coalesce(-F.col("_best.less"), F.lit(0))
    return found.select(entity, "feature", "_best.value", "rows", agreeing.alias("agreeing"),
                        (F.col("_given") - agreeing).alias("conflicting"), (F.col("rows") - F.col("_given")).alias("missing"))


def best_possible_accuracy(df: DataFrame, inputs: dict[str, Sequence[str]], label: str) -> DataFrame:
    """For each named set of input columns, the accuracy that no classifier can exceed: every distinct
    input gets its most frequent label. ``df`` holds one row per combination, ``n`` times."""
    most = df.groupBy(label).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0]
    found = None
    for name, cols in inputs.items():
        best = df.groupBy(*cols, label).agg(F.sum("n").alias("n")).groupBy(*cols).agg(F.max("n").alias("right"), F.sum("n").alias("n"))
        one = best.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_inputs"), F.sum("right").alias("right")).where("rows > 0")
        one = one.select(F.lit(name).alias("input"), "rows", "distinct_inputs",
                         (F.lit(most).cast("long") / F.col("rows")).alias("majority_share"), (F.col("right") / F.col("rows")).alias("ceiling"))
        found = one if found is None else found.unionByName(one)
    return found


def feature_cell_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cells per (feature, raw value), null included; the shared first step of the domain profiles."""
    return long_values(df, cols).groupBy("feature", "raw_value").agg(F.count(F.lit(1)).alias("cells"))


def value_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct raw values over all features (null included) with their cells and features."""
    return feature_cell_counts(df, cols).groupBy("raw_value").agg(
        F.sum("cells").cast("long").alias("cells"), F.count(F.lit(1)).cast("int").alias("features"))


def value_feature_coverage(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """For each non-null raw value, the number of features holding it at least once."""
    return feature_cell_counts(df, cols).where(F.col("raw_value").isNotNull()).groupBy("raw_value").agg(
        F.count(F.lit(1)).cast("int").alias("features"))


def domain_patterns(df: DataFrame, cols: Sequence[str], min_features: int = 2) -> DataFrame:
    """Features grouped by their sorted set of distinct non-null values, joined with ``|``;
    sets shared by ``min_features`` or more features, with the sorted feature names."""
    cells = feature_cell_counts(df, cols).where(F.col("raw_value").isNotNull())
    sets = cells.groupBy("feature").agg(F.array_join(F.array_sort(F.collect_list("raw_value")), "|").alias("value_set"))
    # features with no non-null value have the empty set
    all_features = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    sets = all_features.join(sets, "feature", "left").withColumn("value_set", F.coalesce("value_set", F.lit("")))
    grouped = sets.groupBy("value_set").agg(
        F.count(F.lit(1)).cast("int").alias("features"),
        F.array_join(F.array_sort(F.collect_list("feature")), ",").alias("feature_names"))
    return grouped.where(F.col("features") >= min_features)


def unmapped_value_audit(df: DataFrame, cols: Sequence[str], rules: dict) -> DataFrame:
    """Per (rule, feature, raw value): cells a binarisation rule leaves missing.

    ``rules`` maps a rule name to a function from a raw column to its binarised column.
    The raw cell counts are computed once and each rule is applied to the distinct values.
    """
    cells = feature_cell_counts(df, cols)
    parts = []
    for name, rule in rules.items():
        parts.append(cells.where(rule(F.col("raw_value")).isNull()).select(
            F.lit(name).alias("rule"), "feature", "raw_value", F.col("cells").cast("long").alias("cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_prevalence(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Rows, mean, share of 1.0 and share of 0.0 per feature, per ``by`` group and overall.

    The overall rows have a null group. Both levels come from one ``rollup`` aggregate.
    """
    agg = []
    for i, c in enumerate(cols):
        agg += [F.avg(c).alias(f"_m{i}"), F.avg(F.when(F.col(c) == 1.0, 1.0).otherwise(0.0)).alias(f"_o{i}"),
                F.avg(F.when(F.col(c) == 0.0, 1.0).otherwise(0.0)).alias(f"_z{i}")]
    agg.append(F.count(F.lit(1)).alias("rows"))
    if by:
        wide = df.rollup(by).agg(*agg, F.grouping(by).alias("_level"))
        wide = wide.where((F.col("_level") == 1) | F.col(by).isNotNull())
    else:
        wide = df.agg(*agg)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"),
                               F.col(f"_o{i}").alias("share_ones"), F.col(f"_z{i}").alias("share_zeros"))
                      for i, c in enumerate(cols)])
    keep = [by] if by else []
    return wide.select(*keep, "rows", F.inline(cells)).select(*keep, "feature", "rows", "mean", "share_ones", "share_zeros")


def _rows(weight: str | None, condition: Column | None = None) -> Column:
    """Number of rows (that meet ``condition``); ``weight`` names how many equal rows each one stands for."""
    one = F.col(weight) if weight else F.lit(1)
    return F.coalesce(F.sum(one if condition is None else F.when(condition, one)), F.lit(0)).cast("long")


def class_counts(df: DataFrame, label: str, weight: str | None = None) -> DataFrame:
    return df.groupBy(label).agg(_rows(weight).alias("rows"))


def class_imbalance(df: DataFrame, label: str, weight: str | None = None) -> DataFrame:
    """Classes, rows, singleton classes, smallest and largest size, ratio and a verdict."""
    counts = class_counts(df, label, weight)
    s = counts.agg(
        F.count(F.lit(1)).alias("classes"), F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("rows") == 1).alias("singleton_classes"),
        F.min("rows").alias("smallest"), F.max("rows").alias("largest"))
    ratio = F.try_divide(F.col("largest").cast("double"), F.col("smallest").cast("double"))
    return s.withColumn("ratio", ratio).withColumn(
        "verdict", F.when(F.col("ratio") > 10, "significant").when(F.col("ratio") > 3, "moderate").otherwise("balanced"))


def class_size_bands(df: DataFrame, label: str, cuts: tuple[int, int] = (50, 500),
                     eligible: tuple[int, int] = (5, 49), weight: str | None = None) -> DataFrame:
    """Classes and rows in the bands below ``cuts[0]``, up to ``cuts[1]``, above, and SMOTE-eligible."""
    lo, hi = cuts
    e_lo, e_hi = eligible
    counts = class_counts(df, label, weight)
    bands = [
        (f"under_{lo}", F.col("rows") < lo),
        (f"{lo}_to_{hi - 1}", (F.col("rows") >= lo) & (F.col("rows") < hi)),
        (f"{hi}_plus", F.col("rows") >= hi),
        ("smote_eligible", (F.col("rows") >= e_lo) & (F.col("rows") <= e_hi)),
    ]
    agg = []
    for i, (_, cond) in enumerate(bands):
        agg += [F.count_if(cond).alias(f"_c{i}"), F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).alias(f"_r{i}")]
    wide = counts.agg(*agg)
    cells = F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"_c{i}").cast("long").alias("classes"),
                               F.col(f"_r{i}").cast("long").alias("rows")) for i, (name, _) in enumerate(bands)])
    return wide.select(F.inline(cells))


def class_distribution(df: DataFrame, label: str, by: str | None = None, all_name: str = "all",
                       weight: str | None = None) -> DataFrame:
    """Rows and percentage per class overall (``by`` = ``all_name``) and within each ``by`` value."""
    if by is None:
        counts = class_counts(df, label, weight)
        return counts.withColumn("percent", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy()))
    per = df.groupBy(by, label).agg(_rows(weight).alias("rows"))
    overall = per.groupBy(label).agg(F.sum("rows").cast("long").alias("rows")).withColumn(by, F.lit(all_name))
    both = per.unionByName(overall)
    return both.withColumn("percent", F.lit(100.0) * F.col("rows") / F.sum("rows").over(Window.partitionBy(by)))


def ranked_classes(counts: DataFrame, label: str, count_col: str, k: int, total) -> DataFrame:
    """The ``k`` largest and ``k`` smallest classes with ranks (ties by class ascending)."""
    big = Window.orderBy(F.col(count_col).desc(), F.col(label).asc())
    small = Window.orderBy(F.col(count_col).asc(), F.col(label).asc())
    largest = counts.withColumn("rank", F.row_number().over(big)).where(F.col("rank") <= k).withColumn("side", F.lit("largest"))
    smallest = counts.withColumn("rank", F.row_number().over(small)).where(F.col("rank") <= k).withColumn("side", F.lit("smallest"))
    out = largest.unionByName(smallest)
    if total is not None:
        out = out.withColumn("percent", F.lit(100.0) * F.col(count_col) / total)
    return out.withColumn("rank", F.col("rank").cast("int"))


def top_k_groups(df: DataFrame, col: str, k: int, count_expr=None, ranking: str | None = None) -> DataFrame:
    """Top ``k`` values of ``col`` by rows (or by ``count_expr``), ties by value ascending."""
    value = count_expr if count_expr is not None else F.count(F.lit(1))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(value.cast("long").alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col(col).asc())
    out = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    out = out.select(F.col("rank"), F.col(col).cast("string").alias("group_key"), "count")
    if ranking:
        out = out.withColumn("ranking", F.lit(ranking))
    return out


def split_summary(df: DataFrame, split: str, label: str, group: str, weight: str | None = None) -> DataFrame:
    """Per split: rows, lowest and highest label, distinct labels, distinct groups (null not counted)."""
    return df.groupBy(split).agg(
        _rows(weight).alias("rows"), F.min(label).alias("min_label"), F.max(label).alias("max_label"),
        F.count_distinct(label).alias("labels"), F.count_distinct(group).alias("languages"))


def split_group_counts(df: DataFrame, split: str, group: str, train: str = "train", test: str = "test",
                       weight: str | None = None) -> DataFrame:
    """Train and test rows per group (null is a group)."""
    return df.groupBy(group).agg(
        _rows(weight, F.col(split) == train).alias("train_rows"), _rows(weight, F.col(split) == test).alias("test_rows"))


def split_feature_distribution(df: DataFrame, split: str, features: str, names: Sequence[str],
                               weight: str | None = None) -> DataFrame:
    """Rows and percentage of each (feature, value) within each split, from the features array."""
    cells = df.select(split, *([weight] if weight else []), F.posexplode(features).alias("_pos", "value"))
    counts = cells.groupBy(split, "_pos", "value").agg(_rows(weight).alias("rows"))
    split_rows = df.groupBy(split).agg(_rows(weight).alias("_split_rows"))
    names_arr = F.array(*[F.lit(n) for n in names])
    return counts.join(split_rows, split, "inner").select(
        split, F.get(names_arr, F.col("_pos")).alias("feature"), "value", "rows",
        (F.lit(100.0) * F.col("rows") / F.col("_split_rows")).alias("percent"))


def feature_histogram(df: DataFrame, split: str, features: str, names: Sequence[str], bins: int = 20,
                      weight: str | None = None) -> DataFrame:
    """Equal-width bins per (split, feature) over that split's own range; empty bins included.

    The range is widened to ``lo ± 0.5`` for a constant feature, and the maximum goes to the
    last bin. Equal cells are counted first, so only distinct values are joined with the table of
    ranges, which has one row per split and feature.
    """
    cells = df.select(split, *([weight] if weight else []), F.posexplode(features).alias("_pos", "_x"))
    cells = cells.groupBy(split, "_pos", "_x").agg(_rows(weight).alias("_cells"))
    ranges = cells.groupBy(split, "_pos").agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    ranges = ranges.withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0"))) \
        .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0"))) \
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = cells.join(ranges.select(split, "_pos", "_lo", "_w"), [split, "_pos"], "inner").withColumn(
        "bin", F.least(F.greatest(F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")), F.lit(0)), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(split, "_pos", "bin").agg(F.sum("_cells").alias("rows"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    names_arr = F.array(*[F.lit(n) for n in names])
    out = grid.join(counts, [split, "_pos", "bin"], "left")
    return out.select(
        split, F.get(names_arr, F.col("_pos")).alias("feature"), "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def feature_correlation(df: DataFrame, features: str, names: Sequence[str], weight: str | None = None) -> DataFrame:
    """Pearson correlation of every feature pair (a before b), null when either is constant.

    Each task sums the products of all feature pairs of its rows as one matrix, and Spark adds the
    matrices up; only the sum (``d x d``, ``d`` the number of features) comes back to the driver.
    """
    import numpy as np
    import pyarrow as pa

    d = len(names)

    def products(batches):
        total, low, high = np.zeros((d + 1, d + 1)), np.full(d, np.inf), np.full(d, -np.inf)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
                low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
                x = np.column_stack([np.ones(len(x)), x])
                total += x.T @ (x * batch.column(1).to_numpy(zero_copy_only=False)[:, None])
        cells = [*total.ravel(), *low, *high]
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(len(cells)), pa.int32()), "value": pa.array(cells, pa.float64())})

    one = F.col(weight) if weight else F.lit(1)
    sums = df.select(features, one.cast("double")).mapInArrow(products, "cell int, value double").groupBy("cell").agg(
        F.sum("value").alias("sum"), F.min("value").alias("low"), F.max("value").alias("high"))
    found = {r["cell"]: r for r in sums.collect()}
    size = (d + 1) ** 2
    constant = [not found or found[size + i]["low"] >= found[size + d + i]["high"] for i in range(d)]
    rows = []
    if found:
        total = np.array([found[i]["sum"] for i in range(size)]).reshape(d + 1, d + 1)
        n, sums = total[0, 0], total[0, 1:]
        shared = n * total[1:, 1:] - np.outer(sums, sums)
    for i in range(d):
        for j in range(i + 1, d):
            r = None if constant[i] or constant[j] else float(shared[i, j] / np.sqrt(shared[i, i]) / np.sqrt(shared[j, j]))
            rows.append((names[i], names[j], None if r is None or r != r else max(-1.0, min(1.0, r))))
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, correlation double")


def token_bags(df: DataFrame, key: str, token: str, label: str, order: str,
               part: str | None = None) -> DataFrame:
    """One row per key: tokens ordered by ``order`` (duplicates kept, nulls skipped) and the label
    of the row with the highest ``order``.

    With ``part`` (a column that splits a key into bounded pieces, such as an inventory id),
    each piece is collected first, so the first aggregation never holds more than one piece; the
    pieces of a key are then sorted together, as their rows may interleave.
    """
    rows = df.select(key, token, label, order, *([part] if part else []))
    if part:
        pieces = rows.groupBy(key, part).agg(
            F.array_sort(F.collect_list(F.when(F.col(token).isNotNull(), F.struct(order, token)))).alias("_toks"),
            F.max_by(label, order).alias("_label"), F.max(order).alias("_last"))
        bags = pieces.groupBy(key).agg(
            F.array_sort(F.flatten(F.collect_list("_toks"))).alias("_pairs"),
            F.max_by("_label", "_last").alias(label))
    else:
        bags = rows.groupBy(key).agg(
            F.array_sort(F.collect_list(F.when(F.col(token).isNotNull(), F.struct(order, token)))).alias("_pairs"),
            F.max_by(label, order).alias(label))
    return bags.select(key, F.transform("_pairs", lambda s: s[token]).alias("phonemes"), label)


def bag_size_stats(bags: DataFrame, tokens: str) -> DataFrame:
    """Entities, smallest, largest and mean bag size, and distinct tokens over all bags."""
    sizes = bags.agg(F.count(F.lit(1)).alias("entities"), F.min(F.size(tokens)).cast("int").alias("min_size"),
                     F.max(F.size(tokens)).cast("int").alias("max_size"), F.avg(F.size(tokens)).alias("mean_size"))
    distinct = bags.select(F.explode(tokens).alias("_t")).agg(F.count_distinct("_t").alias("distinct_tokens"))
    return sizes.select("entities", "min_size", "max_size", "mean_size", distinct.select("distinct_tokens").scalar().alias("distinct_tokens"))


def preview(df: DataFrame, order: Sequence[str], n: int = 5, by: str | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``, per ``by`` group; planned as a group limit."""
    w = (Window.partitionBy(by) if by else Window.partitionBy()).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def survey_agreement(rows: DataFrame, entity: str, survey: str, item: str) -> DataFrame:
    """Per entity and item: the entity's surveys, those that list the item, their share, and whether
    they are more than half. Repeated rows count once."""
    listed = rows.select(entity, survey, item).distinct()
    surveys = rows.select(entity, survey).distinct().groupBy(entity).agg(F.count(F.lit(1)).alias("surveys"))
    items = listed.groupBy(entity, item).agg(F.count(F.lit(1)).alias("listed_in"))
    return items.join(surveys, entity).select(
        entity, item, "surveys", "listed_in", (F.col("listed_in") / F.col("surveys")).alias("share"),
        (2 * F.col("listed_in") > F.col("surveys")).alias("agreed"))
