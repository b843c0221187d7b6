"""Reading the input tables and finding the shared working folder of the session."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The input tables this library understands, one Parquet file or folder each.
TABLES = ("segments", "languoids", "word_lines", "scored_rows", "training_log", "prompts", "signal_segments", "signal_languoids")


@dataclass(frozen=True)
class RenamedTables:
    """A folder of tables in which some stand in for others: ``names`` maps the name that a job asks
    for to the one that it gets. Jobs take it in place of the folder's path."""

    folder: str
    names: dict[str, str]


def table_path(tables_dir: str | RenamedTables, name: str) -> str:
    if isinstance(tables_dir, RenamedTables):
        return table_path(tables_dir.folder, tables_dir.names.get(name, name))
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | RenamedTables, name: str) -> DataFrame:
    """Read one input table. Column pruning and filter pushdown reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system. Only a local session without
    the setting gets a fresh temporary folder of its own, which is also registered as the
    session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    path = tempfile.mkdtemp(prefix="labelkit-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one job's intermediate output."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and continue from there.

    A reliable checkpoint survives executor loss, unlike a local one, and keeps iterative
    plans (generation steps, training rounds) from growing without bound.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new scratch folder and read from there: it is computed once, and later joins
    know its size, so that they broadcast it if it is small and never move the other side for it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
