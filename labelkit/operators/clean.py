"""Projections, filters and feature transforms on observation tables.

Every operator takes the feature columns as a parameter, so it works on any table whose
features are named; the segments table's 37 features are :data:`labelkit.functions.FEATURES`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.functions.core import binarize_all


def select_features(df: DataFrame, first: str | None = None, last: str | None = None,
                    exclude: Sequence[str] = ()) -> list[str]:
    """Feature names by inclusive name range ``first`` to ``last`` in table order.

    Without a range, every numeric column not in ``exclude``.
    """
    names = df.columns
    if first is not None or last is not None:
        lo = names.index(first) if first is not None else 0
        hi = names.index(last) if last is not None else len(names) - 1
        return names[lo:hi + 1]
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint", "decimal"}
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString().split("(")[0] in numeric and f.name not in set(exclude)]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where every listed key (or label) is present. The filter reaches the scan."""
    return df.dropna(how="any", subset=list(keys))


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with every listed column present."""
    return df.dropna(how="any", subset=list(cols))


def binarize_features(df: DataFrame, cols: Sequence[str], rule: str) -> DataFrame:
    """Replace each raw text feature by its 0.0/1.0 value under ``rule``."""
    return df.withColumn("_values", binarize_all(cols, rule)).withColumns(
        {c: F.get("_values", i) for i, c in enumerate(cols)}).drop("_values")


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace missing feature cells by a constant; other columns keep their nulls."""
    return df.fillna(value, subset=list(cols))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the ordered feature columns into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def rescale_bipolar(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``2x - 1`` for each feature, turning 0/1 into -1/+1."""
    return df.withColumns({c: F.col(c) * 2.0 - 1.0 for c in cols})


def feature_scale(df: DataFrame, features: str, weight: str | None = None) -> tuple[list[float], list[float]]:
    """Mean and population variance per array position, in one aggregate pass; ``weight`` names how many
    equal rows each one stands for. Only these numbers reach the driver."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    w = (F.col(weight) if weight else F.lit(1)).cast("double")
    found = df.select(array_to_vector(F.col(features)).alias("_v"), w.alias("_w")).agg(
        Summarizer.metrics("mean", "variance").summary(F.col("_v"), F.col("_w")).alias("s"),
        F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("_w")).alias("squares")).first()
    # the summarizer divides the squared distances by n - squares / n
    share = 1.0 - found["squares"] / found["n"] ** 2 if found["n"] else 0.0
    return found["s"]["mean"].toArray().tolist(), (found["s"]["variance"].toArray() * share).tolist()


def standardize_features(df: DataFrame, features: str, means: Sequence[float], variances: Sequence[float],
                         epsilon: float = 1e-5, out: str | None = None) -> DataFrame:
    """``(x - mean) / sqrt(variance + epsilon)`` per array position, with the numbers of :func:`feature_scale`."""
    z = F.array(*[(F.get(F.col(features), i) - F.lit(float(mean))) / F.lit(float(variance + epsilon) ** 0.5)
                  for i, (mean, variance) in enumerate(zip(means, variances))])
    return df.withColumn(out or features, z)
