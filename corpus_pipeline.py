"""Prepares a corpus for training: toxic documents go, one of each group of near duplicates stays,
secrets are masked, sources are mixed to their target weights, and the rest is packed into
sequences of token ids.

Every stage takes the session, the documents that the stage before kept, and the folder of input
tables. Each result is written as Parquet and read again, so a lost executor never costs more than
the stage that is running. All but the last are deleted at the end.

Null and empty texts pass the first four stages; rows that share a ``doc_id`` are one document to the second,
which keeps one of them, and rows without one all stay. Further columns are kept up to the last
stage, whatever their names. Without documents the result is empty.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from labelkit.llm.common import briefly_stored, stored
from labelkit.llm.jobs import learned_toxicity, tokenizer_file
from labelkit.llm.mixing import mix_documents
from labelkit.llm.near_duplicates import drop_near_duplicates
from labelkit.llm.packing import pack_documents
from labelkit.llm.secrets import credential_formats, mask_secrets
from labelkit.llm.toxicity import drop_toxic
from labelkit.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon scores below 0.5."""
    return drop_toxic(docs, learned_toxicity(spark, sf_dir, docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return mask_secrets(docs, credential_formats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a repeated document is a repeated row."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, longest=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    *earlier, (_, last) = STAGES
    with ExitStack() as between:
        for name, stage in earlier:
            docs = between.enter_context(briefly_stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}"))
        return stored(last(spark, docs, sf_dir), "corpus-sequences")
