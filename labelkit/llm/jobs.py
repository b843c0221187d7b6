"""Corpus jobs over the tables ``documents``, ``document_edits``, ``labels``, ``embeddings`` and ``pages``.

Each is a function ``(spark, tables_dir) -> DataFrame`` that applies one operator with production
parameters to the whole table and reports one row per document (or match, or piece).
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.common import stored, word_count
from labelkit.llm.licenses import find_licenses
from labelkit.llm.mixing import plan_mix
from labelkit.llm.near_duplicates import near_duplicate_groups
from labelkit.llm.neighbours import nearest_neighbours, scaled_vectors
from labelkit.llm.packing import pack_documents, read_sequences, write_sequences
from labelkit.llm.phrases import collocations
from labelkit.llm.quality import judge_quality
from labelkit.llm.secrets import KINDS, credential_formats, find_secrets
from labelkit.llm.token_counts import count_tokens, recount_tokens
from labelkit.llm.token_files import store_index, write_token_store
from labelkit.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from labelkit.llm.warc import assemble_captures, read_archives, write_archives
from labelkit.sources.tables import read_table, scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches, by inner product of components in 256ths, of every fiftieth vector."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents; the first of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read each one's place and checksum back."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return store_index(spark, path)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by known patterns and by learned formats."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, credential_formats(docs))
    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *(_number_of(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_joined_spans(known), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as training sequences of at most 2048 tokens and report every piece."""
    path = scratch_path(spark, "sequences")
    docs = read_table(spark, tables_dir, "documents")
    write_sequences(pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, longest=2048), path)
    return read_sequences(spark, path).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, and the heaviest duty among them as its score."""
    places = F.col("places.word")
    return find_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("duty").alias("score"))


def learned_toxicity(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """The lexicon learned from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return learn_toxicity(docs, labels)


def edited_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count before and after the edits that writers made to it, and how
    many characters had to be encoded again."""
    docs, file = read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    edits = read_table(spark, tables_dir, "document_edits").select(
        "doc_id", F.col("edit_id").alias("step"), F.col("position").alias("start"), F.col("removed").alias("length"), F.col("inserted").alias("new"))
    counts = stored(count_tokens(docs, file), "token-counts")
    after = recount_tokens(docs, counts, edits, file)
    return counts.select("doc_id", F.col("n_tokens").alias("n_before")).join(after.select("doc_id", "n_tokens", "n_encoded"), "doc_id", "left").select(
        "doc_id", "n_before", F.coalesce("n_tokens", "n_before").alias("n_tokens"), F.coalesce("n_encoded", F.lit(0)).alias("n_encoded"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, with the verdict at 0.5."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(docs, learned_toxicity(spark, tables_dir, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every document and whether it is kept: long enough, not mostly repetition, and
    no outlier in its language and source."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at one and a half times the
    corpus and at most twice any source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return plan_mix(docs, size=F.col("size")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture: its page, the size and
    digest of the full payload, and for a revisit the page that holds that payload."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    revisit, payload = F.col("type") == "revisit", F.col("payload")
    # a revisit stores no payload; its records state the size and digest of the one it repeats
    records = read_archives(spark, path).select(
        "record_id", "type", "concurrent_to",
        F.when(revisit, F.regexp_extract("http_head", "(?i)content-length: *([0-9]+)", 1).cast("long"))
        .otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("declared_digest", ":", -1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
        F.when(F.col("type") == "metadata", payload.cast("string")).alias("fields"))
    captures = assemble_captures(stored(records, "archive-records"))

    def field(name: str) -> Column:
        found = F.regexp_extract(F.col("metadata")[0]["fields"], f"(?m)^{name}: (-?[0-9]+)", 1)
        return F.when(found != "", found).cast("long")

    return captures.select(
        field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), field("original-page-id").alias("refers_to"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that hold together best."""
    return collocations(read_table(spark, tables_dir, "documents"), longest=3, least=10, top=2000)
