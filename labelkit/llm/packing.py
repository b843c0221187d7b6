"""Training sequences by power-of-two decomposition.

Every document's token ids are cut into pieces whose lengths are powers of two: as many of the
longest as fit, then the binary digits of the rest, longest first. Each piece is a sequence of
its own, so no sequence crosses documents and none needs padding; a trainer draws every batch
from the sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.common import text_rows
from labelkit.llm.encoding import text_encoder

PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"
SEQUENCES = f"{PIECES}, sequence_id long"


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """``longest`` must be a power of two. 0 tokens give no piece."""
    whole, rest = divmod(n_tokens, longest)
    digits = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return [longest] * whole + digits


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048) -> DataFrame:
    """One row per sequence: its document, where it starts there, its ids and its number.

    ``ids`` are little-endian unsigned 32-bit integers. Each document ends with ``end_id``. A null
    text counts as empty and gives the end id alone; rows that share a ``doc_id``, or have none,
    are packed each for itself. Other columns are ignored. An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((doc_id, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                        start += length
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = text_rows(docs)
    return rows.mapInArrow(cut, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def write_sequences(packed: DataFrame, path: str) -> None:
    """Store the sequences in one folder per length, which is what a batch is drawn from."""
    packed.write.partitionBy("length").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEQUENCES).parquet(path)
