"""Jobs over the 37 feature columns: same values as cell by cell, in plans that suit large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from labelkit.functions.core import binarize, binarize_all
from labelkit.plans import sampling

JIT_LIMIT = 8000  # bytes of a method above which the JVM only interprets it


def longest_method(df) -> int:
    debug = getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package")
    code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code))


@pytest.mark.parametrize("rule", ["strict", "coerce", "leading_sign"])
def test_many_columns_at_once_give_the_values_of_each(spark, rule):
    cells = ["+", "-", "0", "1", "+,-", "", " 1", "2.5", "1d", "NaN", None]
    df = spark.createDataFrame([(a, b) for a in cells for b in cells], "a string, b string")
    each = df.select(F.array(binarize("a", rule), binarize("b", rule)).alias("one"), binarize_all(["a", "b"], rule).alias("other"))
    assert each.where(~F.col("one").eqNullSafe(F.col("other"))).isEmpty()


def test_phoneme_vectors_are_not_shuffled(spark, small_dir):
    plan = sampling.pooled_bag_embeddings(spark, small_dir, dim=4)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("BroadcastHashJoin")]
