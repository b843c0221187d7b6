"""Label dictionaries, token vocabularies and id encodings.

Dictionaries are one row per distinct label or token, numbered in ascending binary text
order. Numbering happens on the distinct table, whose size is the number of classes or
tokens, never on the observation rows; encoding is then an equi-join that adaptive execution
turns into a broadcast when the dictionary is measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.operators.ranking import ordered_positions

PAD, UNK = "<PAD>", "<UNK>"


def label_dictionary(df: DataFrame, label: str, id_col: str = "label_id") -> DataFrame:
    """Distinct non-null labels with consecutive ids from 0 in ascending order."""
    distinct = df.select(label).where(F.col(label).isNotNull()).distinct()
    return distinct.withColumn(id_col, (F.row_number().over(Window.orderBy(label)) - 1).cast("int"))


def encode_labels(df: DataFrame, label: str, id_col: str = "label_id",
                  dictionary: DataFrame | None = None) -> DataFrame:
    """Attach each row's label id (null labels get a null id)."""
    dictionary = dictionary if dictionary is not None else label_dictionary(df, label, id_col)
    return df.join(dictionary, label, "left")


def decode_ids(df: DataFrame, id_col: str, dictionary: DataFrame, dict_id: str, dict_label: str,
               out: str) -> DataFrame:
    """Turn ids back into labels with a left join to the dictionary."""
    d = dictionary.select(F.col(dict_id).alias("_dec_id"), F.col(dict_label).alias(out))
    return df.join(d, df[id_col] == d["_dec_id"], "left").drop("_dec_id")


def build_vocabulary(tokens: DataFrame, token: str, specials: tuple[str, ...] = (PAD, UNK),
                     token_col: str = "token", id_col: str = "token_id") -> DataFrame:
    """Specials first (``<PAD>`` 0, ``<UNK>`` 1), then distinct tokens in ascending order."""
    distinct = tokens.select(F.col(token).alias(token_col)).where(F.col(token_col).isNotNull()).distinct()
    numbered = distinct.withColumn(
        id_col, (F.row_number().over(Window.orderBy(token_col)) - 1 + len(specials)).cast("int"))
    spark = tokens.sparkSession
    head = spark.createDataFrame([(s, i) for i, s in enumerate(specials)], f"{token_col} string, {id_col} int")
    return head.unionByName(numbered)


def encode_bags(bags: DataFrame, tokens: str, vocab: DataFrame, out: str = "token_ids",
                token_col: str = "token", id_col: str = "token_id", unk_id: int = 1,
                key_cols: tuple[str, ...] = ()) -> DataFrame:
    """Map each token of an array column to its vocabulary id, unknown tokens to ``unk_id``.

    Bags are exploded with their positions, joined to the vocabulary and regrouped in position
    order; the regrouping keys are ``key_cols`` (they must identify a bag).
    """
    exploded = bags.select(*key_cols, F.posexplode(tokens).alias("_pos", "_tok"))
    v = vocab.select(F.col(token_col).alias("_tok"), F.col(id_col).alias("_id"))
    ids = exploded.join(v, "_tok", "left").withColumn("_id", F.coalesce("_id", F.lit(unk_id)))
    regrouped = ids.groupBy(*key_cols).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_id"))), lambda s: s["_id"]).alias(out))
    empty = bags.where(F.coalesce(F.size(tokens), F.lit(0)) <= 0).select(
        *key_cols, F.array().cast("array<int>").alias(out))
    others = bags.drop(tokens)
    return others.join(regrouped.unionByName(empty), list(key_cols), "inner")


def pad_batches(df: DataFrame, ids: str, order: str, size: int, pad: int = 0) -> DataFrame:
    """Cut rows, in ``order``, into batches of ``size`` and right-pad ``ids`` to each batch's longest.

    Adds ``batch``, ``padded_ids`` and ``length``. Positions in ``order`` come from a range
    partitioning (:func:`labelkit.operators.ranking.ordered_positions`), so no task sorts all
    bags; the longest bag is then found per batch.
    """
    with_pos = ordered_positions(df, [order], "_pos").withColumn(
        "batch", F.floor(F.col("_pos") / size).cast("int")).withColumn("length", F.size(ids).cast("int"))
    longest = F.max("length").over(Window.partitionBy("batch"))
    return with_pos.withColumn(
        "padded_ids",
        F.concat(F.col(ids), F.array_repeat(F.lit(pad), (longest - F.col("length")).cast("int"))),
    ).drop("_pos")
