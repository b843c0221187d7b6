"""Small helpers that several corpus operators share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.sources.tables import scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t-\\r]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and continue from the files.

    Later steps then reread the files, so a lost executor costs no more than its own tasks.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, but the new folder is deleted at the end of the block, by when all that
    reads it must have run. For what should not stay, such as credentials found in texts."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def text_rows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every row, about to go to Python.

    By default Spark sends 10,000 rows at once, which for whole texts can fill an executor's
    memory. A session that still has the default is set to 500.
    """
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if docs.sparkSession.conf.get(batch) == "10000":
        docs.sparkSession.conf.set(batch, "500")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def map_rows(df: DataFrame, schema: str, make: Callable[[], Callable[..., tuple | None]]) -> DataFrame:
    """Apply one Python function to every row, in Arrow batches.

    ``make`` runs once per task and returns the function, so that automata and tables are built
    once. The function takes the row's columns in order and returns the output row.
    """
    target = df.sparkSession.createDataFrame([], schema).schema
    kinds = [(f.name, f.dataType) for f in target.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        arrow = pa.schema([(name, to_arrow_type(kind)) for name, kind in kinds])
        row_of = make()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = list(map(row_of, *(column.to_pylist() for column in part.columns)))
                columns = zip(*rows) if rows else ([] for _ in kinds)
                arrays = [pa.array(column, field.type) for column, field in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, target)


def digest_in_order(df: DataFrame, key: str, order: str, line: Column) -> DataFrame:
    """``key`` and ``sha256``: the digest of each key's lines in ``order``, joined by line breaks.

    A digest depends on all that came before, so each key is read in one task, but line by line.
    """
    rows = df.select(F.col(key).alias("key"), F.col(order).alias("place"), line.alias("line"))
    rows = rows.repartition("key").sortWithinPartitions("key", "place").select("key", "line")
    target = df.sparkSession.createDataFrame([], f"{key} {df.schema[key].dataType.simpleString()}, sha256 string").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, done = batch[0].to_pylist(), []
            for name, text in zip(keys, batch[1].to_pylist()):
                if digest is None or name != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            yield _batch(done, batch.schema.field(0).type)
        if digest:
            yield _batch([(current, digest.hexdigest())], batch.schema.field(0).type)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], [key, "sha256"])

    return rows.mapInArrow(run, target)


def join_small(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner", most_rows: int = 100_000) -> DataFrame:
    """Join with a stored lookup table of a few short columns: broadcast if it is counted to be
    small, else a shuffled join, whose hot keys adaptive execution splits."""
    return df.join(F.broadcast(lookup) if lookup.count() <= most_rows else lookup, on, how)


def join_uneven(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    """Left join of a stored table with a stored lookup of one row per key, however unevenly the
    keys are spread over ``df``.

    Keys that hold over a thousandth of all rows, a thousand at most, are looked up once and
    broadcast. Only the rows of the other keys are shuffled, so no task gets a large group.
    """
    at_least = df.count() // 1000
    frequent = df.groupBy(*on).count().where(F.col("count") > at_least).select(*on)
    known = stored(frequent.join(lookup, on, "left"), "frequent-keys")
    apart = df.join(F.broadcast(known), on)
    others = df.join(F.broadcast(known.select(*on)), on, "left_anti").join(lookup, on, "left")
    return apart.unionByName(others)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.coalesce(F.size(F.split(trimmed, SPACES)), F.lit(0))).cast("long")
