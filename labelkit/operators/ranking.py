"""Exact ranks within groups that stay balanced when one group holds a third of the rows.

A plain ``row_number().over(Window.partitionBy(group))`` sorts each whole group in one task.
Here rows are first spread over ``buckets`` sub-ranges of a uniform draw in [0, 1): a small
count table of (group, bucket) gives each bucket's running offset within its group, and rows
are numbered only within their (group, bucket). The rank is offset plus the number within the
bucket, which equals the rank of the plain window (ordered by the draw, then the tie columns),
but the largest sort is a group divided by ``buckets``.

The join back to the offsets is keyed on the same columns as the window, so the large side is
not shuffled a second time; the offset table has at most one row per non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelkit.sources.tables import cut_lineage

DEFAULT_BUCKETS = 1024


def null_safe_keys(df: DataFrame, cols: Sequence[str], prefix: str = "_g") -> tuple[DataFrame, list[str]]:
    """Replace possibly-null group columns by non-null (is-null flag, value) pairs.

    Equality on the pairs equals null-safe equality on the originals, and plain equi-joins on
    them keep the partitioning of a window over the same columns.
    """
    keys: list[str] = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(cols):
        dtype = fields[c]
        if isinstance(dtype, T.StringType):
            default: Column = F.lit("")
        elif isinstance(dtype, (T.BooleanType,)):
            default = F.lit(False)
        else:
            default = F.lit(0).cast(dtype)
        flag, value = f"{prefix}{i}_null", f"{prefix}{i}_value"
        df = df.withColumn(flag, F.col(c).isNull()).withColumn(value, F.coalesce(F.col(c), default))
        keys += [flag, value]
    return df, keys


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    draw_col: str,
    tie_cols: Sequence[str],
    rank_col: str = "rank",
    size_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``rank_col``: the 1-based rank of each row in its group by ``(draw_col, *tie_cols)``.

    ``draw_col`` must hold values in [0, 1), such as :func:`labelkit.functions.uniform`.
    Groups may be empty (one global ranking) and may contain nulls (null is one group).
    With ``size_col``, also add the group's row count.
    """
    keyed, keys = null_safe_keys(df, group_cols, prefix="_rk")
    keyed = keyed.withColumn("_rk_bucket", F.least(F.floor(F.col(draw_col) * buckets), F.lit(buckets - 1)).cast("int"))
    bucket_keys = keys + ["_rk_bucket"]

    counts = keyed.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_rk_n"))
    running = Window.partitionBy(*keys).orderBy("_rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rk_offset", F.coalesce(F.sum("_rk_n").over(running), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn("_rk_size", F.sum("_rk_n").over(Window.partitionBy(*keys)))
    offsets = offsets.drop("_rk_n")

    within = Window.partitionBy(*bucket_keys).orderBy(F.col(draw_col), *[F.col(c) for c in tie_cols])
    ranked = keyed.withColumn("_rk_local", F.row_number().over(within))
    out = ranked.join(offsets, on=bucket_keys, how="inner").withColumn(
        rank_col, (F.col("_rk_offset") + F.col("_rk_local")).cast("long")
    )
    if size_col:
        out = out.withColumnRenamed("_rk_size", size_col)
    return out.drop(*bucket_keys, "_rk_local", "_rk_offset")


def ordered_positions(df: DataFrame, order_cols: Sequence[str], pos_col: str = "position",
                      partitions: int | None = None, rows: str | None = None) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ascending order of ``order_cols``
    (which should identify a row, so that positions are unique).

    An unpartitioned window would sort every row in one task. Here a range partitioning cuts
    the order into ``partitions`` contiguous slices of similar size; each slice is numbered
    locally, and a table of one row per slice gives its running offset. That table's size is
    the partition count, so it is broadcast whatever the data size. The slices are written out
    before they are counted, as a second run of the partitioning could cut them elsewhere.

    ``rows`` says how many positions a row takes (one by default); it gets the first of them.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols).withColumn("_op_part", F.spark_partition_id()))
    counts = ranged.groupBy("_op_part").agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("_op_n"))
    before = Window.orderBy("_op_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_op_part", F.coalesce(F.sum("_op_n").over(before), F.lit(0)).alias("_op_offset"))
    within = Window.partitionBy("_op_part").orderBy(*[F.col(c) for c in order_cols])
    local = F.sum(rows).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(rows) + 1 if rows else F.row_number().over(within)
    local = ranged.withColumn("_op_local", local)
    return local.join(F.broadcast(offsets), "_op_part", "inner").withColumn(
        pos_col, (F.col("_op_offset") + F.col("_op_local") - 1).cast("long")).drop("_op_part", "_op_offset", "_op_local")
