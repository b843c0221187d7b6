"""Quality rules: robust multivariate outliers among documents of one language and source.

Counts over each whole text become a vector of transformed rates. For every language and source
the minimum-covariance-determinant method estimates the vectors' centre and covariance from the
half of the documents that lie closest together, starting from medians, so that junk may fill almost
half of a group. Documents far from the centre by Mahalanobis distance are rejected. Everything runs
as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import SPACES, WHITE_SPACE, join_small, stored

SYMBOLS = "#*$%&|<>"
RATES = ("word_length", "symbols", "dup_lines", "repeats")
# The squared distance that 1 in 100,000 normal vectors of four values exceeds.
FAR = 28.5
# The covariance of the nearest half of normal vectors of four values, times this, is that of all.
NEAR_SHARE, CONSISTENCY = 0.5, 2.109
# The median deviation from the median of normal values, times this, is their standard deviation.
DEVIATION = 1.4826


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over every row's whole text, beside ``doc_id``, ``lang`` and ``source``.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_dup_lines`` (lines with
    a word that equal an earlier line); ``n_repeat_words`` (words inside three-word windows that
    occur twice or more in the text). All are 0 for null and empty texts.

    Repeated windows are found by sorting their 64-bit hashes, each with its place. Even among ten
    million words two different windows share a hash in about one text of 400,000.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    with_words = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    marked = """
        CASE WHEN size(words) < 3 THEN CAST(array() AS array<struct<hash: bigint, place: int>>) ELSE
        sort_array(transform(sequence(0, size(words) - 3), i ->
            named_struct('hash', xxhash64(words[i], words[i + 1], words[i + 2]), 'place', i))) END
    """
    same = "w.hash = {}.hash"
    repeated = f"""
        sort_array(transform(
            filter(windows, (w, i) -> (i > 0 AND {same.format('windows[greatest(i - 1, 0)]')})
                OR (i < size(windows) - 1 AND {same.format('windows[least(i + 1, size(windows) - 1)]')})),
            w -> CAST(w.place AS bigint)))
    """
    covered = "aggregate(repeated, named_struct('n', 0L, 'next', 0L), (a, at) -> named_struct(" \
              "'n', a.n + at + 3 - greatest(at, a.next), 'next', at + 3), a -> a.n)"
    return (
        with_words
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            lines.alias("lines"), F.expr(marked).alias("windows"))
        .select("*", F.expr(repeated).alias("repeated"))
        .select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.expr(covered).alias("n_repeat_words"))
    )


def rate_vector() -> dict[str, Column]:
    """Transformed rates; all grow slowly, so that ordinary documents are close to normal."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        # as if every text had 100 more words of five letters, as the mean of a few words says little
        "word_length": F.log((F.col("word_chars") + 500) / (words + 100)),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")) / F.log1p(words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _squared_distance() -> Column:
    """Mahalanobis distance by forward substitution with the Cholesky factor's columns."""
    solved: list[Column] = []
    for i, name in enumerate(RATES):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _estimates(rows: DataFrame, scale: float, least_spread: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance per ``group``.

    ``least_spread`` is added to each standard deviation's square, so that a rate which hardly
    varies in a group, or not at all, rejects no document for a small difference.
    """
    found = rows.groupBy("group").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in RATES),
        *(F.covar_pop(RATES[i], RATES[j]).alias(f"c{i}{j}") for i in range(len(RATES)) for j in range(i + 1)))
    for i in range(len(RATES)):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * scale + (least_spread**2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"l{j}{j}"))
    return found.drop(*(f"c{i}{j}" for i in range(len(RATES)) for j in range(i + 1)))


def _first_estimates(rows: DataFrame, least_spread: float) -> DataFrame:
    """Like :func:`_estimates`, from each rate's median and median deviation alone, which junk in
    under half of a group cannot move far."""
    centres = stored(rows.groupBy("group").agg(
        *(F.percentile_approx(name, 0.5, 1000).alias(f"mean_{name}") for name in RATES)), "quality-medians")
    apart = join_small(rows, centres, ["group"]).groupBy("group").agg(
        *(F.percentile_approx(F.abs(F.col(name) - F.col(f"mean_{name}")), 0.5, 1000).alias(f"apart_{name}") for name in RATES))
    factor = [
        (F.sqrt((F.col(f"apart_{name}") * DEVIATION) ** 2 + least_spread**2) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
        for i, name in enumerate(RATES) for j in range(i + 1)]
    return join_small(apart, centres, ["group"]).select("group", *(f"mean_{name}" for name in RATES), *factor)


def judge_quality(
    docs: DataFrame, rounds: int = 3, far: float = FAR, least_group: int = 50, least_spread: float = 0.1,
) -> DataFrame:
    """:func:`text_counts` with ``distance`` (squared) and ``outlier`` for every row.

    Sources of a language with fewer than ``least_group`` documents are judged together; where
    these are still too few, nothing is an outlier and the distance is null. Null is a language or
    source like any other. Rows that share a ``doc_id`` are judged each for itself; other columns
    are ignored; an empty table gives no rows.
    """
    vectors = rate_vector()
    counted = stored(text_counts(docs).select("*", *(vectors[name].alias(name) for name in RATES)), "quality-counts")

    groups = counted.groupBy("lang", "source").agg(F.count("*").alias("n"))
    key = F.to_json(F.struct("lang", F.when(F.col("n") >= least_group, F.struct("source"))))
    groups = groups.select("lang", "source", "n", key.alias("group"))
    large = groups.groupBy("group").agg(F.sum("n").alias("in_group"))
    groups = groups.join(large, "group").select(
        F.to_json(F.struct("lang", "source")).alias("own"), "group", (F.col("in_group") >= least_group).alias("judged"))
    rows = join_small(counted.withColumn("own", F.to_json(F.struct("lang", "source"))), stored(groups, "quality-groups"), ["own"])

    # start from the medians, then keep to the nearest half of the last estimate
    estimates = stored(_first_estimates(rows, least_spread), "quality-estimates")
    for _ in range(rounds):
        placed = join_small(rows, estimates, ["group"]).withColumn("distance", _squared_distance())
        reach = stored(placed.groupBy("group").agg(F.percentile_approx("distance", NEAR_SHARE, 1000).alias("reach")), "quality-reach")
        near = join_small(placed, reach, ["group"]).where(F.col("distance") <= F.col("reach"))
        estimates = stored(_estimates(near, CONSISTENCY, least_spread), "quality-estimates")
    distance = F.when(F.col("judged"), _squared_distance())
    return join_small(rows, estimates, ["group"]).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        distance.alias("distance"), F.coalesce(distance > far, F.lit(False)).alias("outlier"))
