"""Near-duplicate documents by MinHash signatures, banding and confirmed links.

1. Each distinct set of word shingles gets a signature of hash minima. Equal sets are one text from
   here on, however many copies there are.
2. Bands of the signature put similar texts into common buckets. Every text is compared with its
   bucket's first one, by signature and then by the full sets, which joins nearly all groups.
3. Where a bucket still holds texts of different groups, the rest of its pairs are settled in
   blocks of bounded size. No bucket is cut or skipped, and none is spread out into all its pairs.
4. Groups are the connected components of the confirmed links.

Two texts with a similarity of 0.75 share no bucket in about 5 of a million cases, and texts more
alike far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import join_small, stored, text_rows
from labelkit.llm.components import connected_components
from labelkit.llm.shingles import MinHasher, ShingleHasher

BANDS, ROWS = 32, 4
# Signatures of 128 minima of texts with similarity 0.75 agree in fewer places once in a million.
LEAST_AGREEMENT = 0.56
# Up to so many ids (8 MB) go to every task to pick texts; beyond, texts are shuffled to the ids.
MOST_SENT_IDS = 1_000_000


def signatures(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``signature`` of whole texts.

    The last two are null for texts without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingles, minima = ShingleHasher(width), MinHasher(BANDS * ROWS)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles.hashes(text.as_py()) for text in part.column(1)]
                rows = iter(minima.signatures([s for s in sets if len(s)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, sets), pa.int64()),
                     pa.array([xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "same", "signature"])

    rows = text_rows(docs)
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, same binary, signature binary")


def _shingle_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles`` (sorted 64-bit hashes) of the documents named in ``ids``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleHasher(width)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingles.hashes(t.as_py()).tobytes() for t in part.column(1)], pa.binary())],
                    names=["id", "shingles"])

    rows = text_rows(docs).withColumnRenamed("doc_id", "id")
    named = join_small(rows, stored(ids, "wanted-ids"), ["id"], "left_semi", MOST_SENT_IDS)
    return named.mapInArrow(hashed, "id long, shingles binary")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _keep_pairs(pairs: DataFrame, test) -> DataFrame:
    """The pairs ``a``, ``b`` whose two binary columns pass ``test``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [test(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Join ``column`` of ``values`` (keyed by ``id``) to both ends of each pair."""
    first = values.select(F.col("id").alias("a"), F.col(column).alias("of_a"))
    second = values.select(F.col("id").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "of_a", "of_b")


def _settle_block(percent: int):
    """Links between texts of one block that belong to different groups; one link for each union."""

    def settle(table: pa.Table) -> pa.Table:
        ids, groups = table.column("id").to_numpy(), table.column("grouped").to_numpy().copy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        lengths = np.array([len(s) for s in sets])
        starts = np.cumsum(lengths) - lengths
        names, dense = np.unique(np.concatenate(sets), return_inverse=True)
        mark = np.zeros(len(names), np.int32)
        links = []
        largest = np.unique(groups, return_counts=True)
        largest = largest[0][largest[1].argmax()]
        for i in np.flatnonzero(groups != largest):
            own = dense[starts[i] : starts[i] + lengths[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[dense], starts)
            mark[own] = 0
            near = (100 * common >= percent * (lengths + lengths[i] - common)) & (groups != groups[i])
            for other in np.unique(groups[near]):
                links.append((ids[i], ids[np.flatnonzero(near & (groups == other))[0]]))
            groups[near | np.isin(groups, groups[near])] = groups[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return settle


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75, block_shingles: int = 2_000_000) -> DataFrame:
    """The group of near duplicates of each document.

    Documents are linked if the intersection of their sets of ``width``-word shingles is at least
    ``percent`` of the union. Returns for every row ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to, itself included.

    Null and empty texts, and texts of white space alone, have no shingles and no links. Rows that
    share a ``doc_id`` are one document with several texts. Rows without a ``doc_id`` have no
    links and a null ``component_id``. Other columns are ignored. An empty table gives no rows.
    """
    signed = stored(signatures(docs, width), "signatures")
    with_text = signed.where(F.col("doc_id").isNotNull() & F.col("same").isNotNull())
    firsts = stored(with_text.groupBy("same").agg(F.min("doc_id").alias("id")), "distinct-texts")
    texts = with_text.join(firsts.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "n_shingles", "signature")

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring("signature", i * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    members = texts.select("id", "n_shingles", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    centres = stored(shared.where(F.col("first") != F.col("last")).select("bucket", "first"), "buckets")
    placed = stored(members.join(centres, "bucket").where(F.col("id") != F.col("first")), "bucket-members")

    def agree(a: bytes, b: bytes) -> bool:
        return np.mean(np.frombuffer(a, np.uint32) == np.frombuffer(b, np.uint32)) >= LEAST_AGREEMENT

    pairs = placed.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    likely = stored(_keep_pairs(_with_both(pairs, texts, "signature"), agree), "likely-pairs")
    sets = _shingle_sets(docs, likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), width)
    confirmed = _keep_pairs(_with_both(likely, sets, "shingles"),
                            lambda a, b: _similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent))
    links = stored(confirmed, "links")
    groups = connected_components(links)

    # pairs of a bucket that were not compared: both ends differ from the first and are in different groups
    grouped = placed.join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "id", "n_shingles", F.coalesce("component", "id").alias("grouped"))
    open_buckets = (
        grouped.groupBy("bucket").agg(
            F.min("grouped").alias("least"), F.max("grouped").alias("greatest"), F.sum("n_shingles").alias("shingles"),
            F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
        .where(F.col("least") != F.col("greatest"))
        .groupBy("members").agg(F.min("bucket").alias("bucket"), F.max("shingles").alias("shingles"))  # once if bands agree
        .select("bucket", F.ceil(F.col("shingles") / block_shingles).cast("int").alias("blocks"))
    )
    rest = stored(grouped.join(open_buckets, "bucket"), "open-buckets")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = rest.select("bucket", "id", "grouped", block.alias("own"), met.alias("other")).select(
        "bucket", "id", "grouped", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    sets = _shingle_sets(docs, rest.select("id").distinct(), width)
    settled = blocked.join(sets, "id").groupBy("bucket", "x", "y").applyInArrow(_settle_block(percent), "a long, b long")
    more = stored(settled.distinct(), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    groups = stored(groups, "groups")
    of_text = firsts.join(groups, F.col("id") == F.col("node"), "left").select("same", F.coalesce("component", "id").alias("component_id"))
    return signed.join(of_text, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group of near duplicates, with all its columns unchanged.

    The document with the smallest ``doc_id`` stays; of rows that share it, one. Rows without a
    ``doc_id`` all stay.
    """
    groups = stored(near_duplicate_groups(docs, **settings), "duplicate-groups")
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"))
    kept = join_small(rows, stored(dropped, "dropped-ids"), ["id"], "left_anti", MOST_SENT_IDS)
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.where(F.col("id").isNotNull()).groupBy("id").agg(F.first("row").alias("row")).select("row")
    return once.union(kept.where(F.col("id").isNull()).select("row")).select("row.*")
