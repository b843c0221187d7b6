"""Token ids on disk: every id takes the fewest bits that its vocabulary needs.

A store is a folder of Parquet files whose rows are blocks. A block holds whole documents in
ascending ``doc_id`` order, at least ``BLOCK_IDS`` ids if there are as many, packed back to back:

``shard``, ``first_id``      the file part, and how many ids of that part come before the block
``width``                    bits per id
``doc_ids``, ``doc_tokens``  the documents and how many ids each has
``packed``                   the ids, least significant bit first

The documents' lengths give every document's bit offset, so one document, or any range, can be
unpacked with numpy without touching the rest of the block, and Parquet's statistics on
``least_doc`` and ``greatest_doc`` skip the blocks that a lookup doesn't need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.llm.common import text_rows
from labelkit.llm.encoding import text_encoder

BLOCK_IDS = 1 << 16

BLOCKS = (
    "shard int, first_id long, width int, least_doc long, greatest_doc long,"
    " doc_ids array<long>, doc_tokens array<int>, packed binary"
)
_ARROW_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("first_id", pa.int64()), ("width", pa.int32()), ("least_doc", pa.int64()),
    ("greatest_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())),
    ("packed", pa.binary()),
])


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``width`` bits per id, least significant first."""
    if not len(ids):
        return b""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` of a block; only their own bytes are read."""
    if stop <= start:
        return np.empty(0, "<u4")
    first = start * width // 8
    held = np.frombuffer(packed, np.uint8, (stop * width + 7) // 8 - first, first)
    skip = start * width - 8 * first
    bits = np.unpackbits(held, bitorder="little")[skip : skip + (stop - start) * width].reshape(-1, width)
    whole = np.zeros((stop - start, 4), np.uint8)
    whole[:, : (width + 7) // 8] = np.packbits(bits, axis=1, bitorder="little")
    return whole.view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode the whole ``text`` of every row, append ``end_id`` and write the store.

    A null text counts as empty. Rows without a ``doc_id`` come first; rows that share one are
    all written. Other columns are ignored. An empty table gives a store without blocks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        width = max(1, (max(encoder.vocabulary_size - 1, end_id)).bit_length())
        shard, written = TaskContext.get().partitionId(), 0
        end = np.asarray([end_id], "<u4").tobytes()
        names: list[int | None] = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal written
            ids = np.frombuffer(b"".join(parts), "<u4")
            known = [n for n in names if n is not None]
            row = [shard, written, width, min(known, default=None), max(known, default=None), list(names),
                   [len(p) // 4 for p in parts], pack_ids(ids, width)]
            written += len(ids)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_BLOCKS)], schema=_ARROW_BLOCKS)

        held = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                names.append(name)
                parts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    names, parts, held = [], [], 0
        if names:
            yield block()

    rows = text_rows(docs)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(path)


def read_token_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The token ids of a few documents: ``doc_id``, ``ids`` array<long>.

    Only blocks whose range of documents holds one of them are read.
    """
    wanted = sorted(set(doc_ids))
    near = F.lit(False)
    for doc_id in wanted:
        near = near | F.lit(doc_id).between(F.col("least_doc"), F.col("greatest_doc"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ends = np.cumsum(b["doc_tokens"])
                found = [(d, unpack_ids(b["packed"], b["width"], int(e - n), int(e)).tolist())
                         for d, n, e in zip(b["doc_ids"], b["doc_tokens"], ends) if d in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()), pa.array([i for _, i in found], pa.list_(pa.int64()))],
                    names=["doc_id", "ids"])

    return read_blocks(spark, path).where(near).mapInArrow(pick, "doc_id long, ids array<long>")


def store_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every block back: per document its place among all ids, its length and a checksum.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` over
    the ids as little-endian unsigned 32-bit integers.
    """
    blocks = read_blocks(spark, path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(doc_tokens, 0L, (a, n) -> a + n)")).alias("ids"))
    # one row per file part, so both the single-task running sum and the broadcast stay small
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, width, doc_ids, doc_tokens, packed in zip(*(c.to_pylist() for c in batch.columns)):
                lengths = np.asarray(doc_tokens, np.int64)
                ends = np.cumsum(lengths)
                ids = memoryview(unpack_ids(packed, width, 0, int(ends[-1])).tobytes())
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for n, e in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = blocks.join(F.broadcast(starts), "shard").select(
        (F.col("first_id") + F.col("shard_start")).alias("first_id"), "width", "doc_ids", "doc_tokens", "packed")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
