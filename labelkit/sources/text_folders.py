"""Folders of plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_files(lines: DataFrame, path: str, file_col: str = "file_name", order: str = "line_no", raw: str = "raw") -> None:
    """Write raw lines as text files, one per ``file_col``, in ``order`` and each followed by a line break.

    Bytes stay as they are. As Spark names its files itself, each gets a folder that carries its name
    (``file_name=...``), which :func:`scan_text_files` reads back. A file is written in one task, line by line.
    """
    rows = lines.select(file_col, order, F.col(raw).cast("string").alias("value"))
    rows = rows.repartition(file_col).sortWithinPartitions(file_col, order).select(file_col, "value")
    rows.write.partitionBy(file_col).option("lineSep", "\n").text(path)


def scan_text_files(spark: SparkSession, path: str, endings: Sequence[str] = (".txt", ".csv"), file_col: str = "file_name") -> DataFrame:
    """``file_col`` and ``value`` of every line of the text files in a folder whose names end in ``endings``
    (exact case). Reads plain files as well as those of :func:`write_text_files`."""
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col(file_col).cast("string") if file_col in lines.columns else F.col("_metadata.file_name")
    lines = lines.select(name.alias(file_col), "value")
    return lines.where(F.col(file_col).rlike("(" + "|".join(e.replace(".", "[.]") for e in endings) + r")\z"))
