"""Split, shard, rebalance, weight and encode jobs over the labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.core import FEATURES, uniform
from labelkit.operators import encode, profile, sampling
from labelkit.plans.tables import FAMILY, KEY, SEED, labelled_numeric_table, split_sounds, strict_numeric_export
from labelkit.sources.tables import cut_lineage, stored

IDS = ["row_id", "line_no"]


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_sounds(spark, tables_dir).side("train").rows()


def entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per labelled language with the family of its last row."""
    t = labelled_numeric_table(spark, tables_dir)
    return t.groupBy(KEY).agg(F.max_by(FAMILY, "row_id").alias(FAMILY))


def entity_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Whole languages split 80/20, stratified by family unless a family has one language."""
    e = entities(spark, tables_dir).withColumn("_u", uniform(seed, "entity_split", KEY))
    return sampling.split_entities(e, FAMILY, "_u", [KEY], 0.2, seed).select(KEY, FAMILY, "split")


def training_shards(spark: SparkSession, tables_dir: str, size: int = 128, seed: int = SEED) -> DataFrame:
    """Training rows at seeded permutation positions, cut into batches of 128."""
    rows, total = split_sounds(spark, tables_dir).side("train").numbered_rows()
    return sampling.shuffle_batches(rows, "number", total, size, seed).select(*IDS, "position", "batch")


def smote_rebalance(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training classes of 5 to 49 rows raised to 50 with synthetic rows."""
    t = _train(spark, tables_dir).select(*IDS, "label_id", "features")
    return sampling.smote(t, "features", "label_id", IDS, target=50, min_rows=5, k=4, seed=seed).select(
        *IDS, "label_id", "features", "synthetic")


def _class_train_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = F.when(F.col("split") == "train", F.col("rows"))
    return split_sounds(spark, tables_dir).label_rows("split").groupBy("label_id").agg(
        F.coalesce(F.sum(train), F.lit(0)).cast("long").alias("train_rows"))


def class_weights_inv_sqrt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: training rows and its inverse-square-root weight."""
    return sampling.class_weights_inv_sqrt(_class_train_counts(spark, tables_dir), "label_id", "train_rows").select(
        "label_id", "train_rows", "weight")


def class_weights_effective(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: training rows and its effective-number weight."""
    return sampling.class_weights_effective(_class_train_counts(spark, tables_dir), "label_id", "train_rows").select(
        "label_id", "train_rows", "weight")


def weighted_resample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """As many draws as training rows, with replacement, every class equally likely."""
    t = _train(spark, tables_dir).select(*IDS, "label_id")
    return sampling.resample_weighted(t, "label_id", IDS, seed).select(F.col("draw").cast("long"), *IDS, "label_id")


def random_oversample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows once, plus same-class copies until every class matches the largest."""
    t = _train(spark, tables_dir).select(*IDS, "label_id")
    return sampling.oversample_random(t, "label_id", IDS, seed).select(*IDS, "copy", "label_id")


def stratified_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Strict export rows with label id, feature vector and side of an exact stratified 80/20 split.
    Fails when a class has one row or a side is too small."""
    rows = stored(strict_numeric_export(spark, tables_dir).select(*IDS, F.array(*FEATURES).alias("features"), FAMILY), "strict-export")
    rows = cut_lineage(encode.encode_labels(rows, FAMILY, "label_id").withColumn("_u", uniform(seed, "stratified_split", *IDS)))
    return sampling.split_stratified(rows, "label_id", "_u", IDS, 0.2, seed).select(*IDS, "features", FAMILY, "label_id", "split")


def oversampled_rows(split: DataFrame, seed: int = SEED) -> DataFrame:
    """Both sides of a split, the training side raised to its largest class by numbered copies."""
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").withColumn("copy", F.lit(0))
    return sampling.oversample_random(train, "label_id", IDS, seed).withColumn("split", F.lit("train")).unionByName(test)


def oversampled_counts(split: DataFrame, seed: int = SEED) -> DataFrame:
    """Each row of a split once, with how many ``copies`` of it :func:`oversampled_rows` holds."""
    split = stored(split, "split-rows")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").withColumn("copies", F.lit(1).cast("long"))
    return sampling.oversampled_counts(train, "label_id", IDS, seed).withColumn("split", F.lit("train")).unionByName(test)


def prepared_training_set(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Strict export rows: label ids, an exact stratified 80/20 split, and the training side
    oversampled to the largest class. Fails when a class has one row or a side is too small."""
    split = stratified_rows(spark, tables_dir, seed).select(*IDS, "label_id", "split")
    return oversampled_rows(split, seed).select(*IDS, "copy", "label_id", "split")


def _training_entities(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return entity_split(spark, tables_dir, seed).where(F.col("split") == "train").select(KEY)


def phoneme_vocabulary(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """``<PAD>`` 0, ``<UNK>`` 1, then the training languages' distinct phonemes from 2."""
    t = labelled_numeric_table(spark, tables_dir).join(_training_entities(spark, tables_dir, seed), KEY, "left_semi")
    return encode.build_vocabulary(t, "phoneme")


def encoded_bags(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each language's phonemes as vocabulary ids in bag order, unknown ones as 1, with its label id.

    Phonemes are mapped to ids row by row (a join with the vocabulary) and collected per
    inventory, then per language, so no bag is exploded and regrouped.
    """
    t = labelled_numeric_table(spark, tables_dir).where(F.col("phoneme").isNotNull())
    vocab = phoneme_vocabulary(spark, tables_dir, seed).select(F.col("token").alias("phoneme"), "token_id")
    ids = t.join(vocab, "phoneme", "left").withColumn("token_id", F.coalesce("token_id", F.lit(1)))
    bags = profile.token_bags(ids, KEY, "token_id", FAMILY, "row_id", part="inventory_id")
    all_keys = labelled_numeric_table(spark, tables_dir).groupBy(KEY).agg(F.max_by(FAMILY, "row_id").alias(FAMILY))
    bags = all_keys.join(bags.drop(FAMILY), KEY, "left").withColumn(
        "phonemes", F.coalesce("phonemes", F.array().cast("array<int>")))
    labels = encode.label_dictionary(labelled_numeric_table(spark, tables_dir), FAMILY, "label_id")
    return bags.join(labels, FAMILY, "left").select(KEY, F.col("phonemes").alias("token_ids"), "label_id")


def padded_batches(spark: SparkSession, tables_dir: str, size: int = 64, seed: int = SEED) -> DataFrame:
    """Encoded bags in glottocode order, cut into batches of 64 and right-padded with 0."""
    bags = encoded_bags(spark, tables_dir, seed)
    return encode.pad_batches(bags, "token_ids", KEY, size).select(KEY, "batch", "padded_ids", "length")


def oov_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows, test rows whose phoneme is missing from the training rows, and their share."""
    rows = F.col("rows")
    phonemes = split_sounds(spark, tables_dir).sounds().groupBy("phoneme").agg(
        F.coalesce(F.sum(F.when(F.col("split") == "test", rows)), F.lit(0)).alias("_test"), F.count_if(F.col("split") == "train").alias("_train"))
    unseen = F.col("phoneme").isNull() | (F.col("_train") == 0)
    counts = phonemes.agg(F.coalesce(F.sum("_test"), F.lit(0)).alias("test_rows"),
                          F.coalesce(F.sum(F.when(unseen, F.col("_test"))), F.lit(0)).alias("oov_rows"))
    return counts.withColumn(
        "oov_percent", F.when(F.col("test_rows") > 0, F.lit(100.0) * F.col("oov_rows") / F.col("test_rows")).otherwise(F.lit(0.0)))


def pooled_bag_embeddings(spark: SparkSession, tables_dir: str, dim: int = 64, seed: int = SEED) -> DataFrame:
    """Mean of learned phoneme vectors per language, padding and unknown phonemes excluded.

    The vectors are a Word2Vec embedding learned on the training languages' inventories
    (one sentence per inventory, phonemes in row order), trained on as many partitions as the
    cluster has cores. Pooling counts each language's phonemes and brings the counts of a
    language together before they meet their vectors, so that vectors are never shuffled.
    """
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.stat import Summarizer

    t = labelled_numeric_table(spark, tables_dir).where(F.col("phoneme").isNotNull())
    train = t.join(_training_entities(spark, tables_dir, seed), KEY, "left_semi")
    sentences = train.groupBy("inventory_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_id", "phoneme"))), lambda s: s["phoneme"]).alias("tokens"))
    # one training partition per core: the default of one would put every sentence through one task
    w2v = Word2Vec(vectorSize=dim, minCount=1, seed=seed, inputCol="tokens", outputCol="_v", windowSize=5, maxIter=1,
                   numPartitions=max(1, spark.sparkContext.defaultParallelism))
    vectors = w2v.fit(sentences).getVectors().select(F.col("word").alias("phoneme"), F.col("vector"))
    counts = t.groupBy(KEY, FAMILY, "phoneme").agg(F.count(F.lit(1)).alias("_n")).repartition(KEY)
    pooled = counts.join(F.broadcast(vectors), "phoneme").groupBy(KEY, FAMILY).agg(
        F.sum("_n").alias("tokens"), Summarizer.mean(F.col("vector"), F.col("_n").cast("double")).alias("_mean"))
    from pyspark.ml.functions import vector_to_array
    return pooled.select(KEY, FAMILY, "tokens", vector_to_array("_mean").alias("embedding"))
