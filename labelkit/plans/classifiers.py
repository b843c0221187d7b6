"""Family classifiers: from one phoneme, from a sound's 37 features, from a language's bag of
sounds, and from the strict table; plus saving, reloading and batch scoring.

Models are MLlib estimators fitted on the training side only. Each job returns the held-out
predictions; fitted models, round histories and metric tables are written under a run folder
in the session's shared folder (``spark.checkpoint.dir``), or under ``out_dir`` when given.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer, OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.core import FEATURES, uniform
from labelkit.operators import encode, metrics, sampling
from labelkit.operators.models import scored
from labelkit.operators.networks import fit_network
from labelkit.plans.sampling import IDS, entity_split, oversampled_counts, stratified_rows
from labelkit.plans.tables import (
    FAMILY, KEY, SEED, SplitSounds, labelled_numeric_table, languoids, segments, split_sounds,
)
from labelkit.sources.tables import cut_lineage, scratch_path, stored

LR_ROUNDS = (10, 25, 50, 100)
MLP_ROUND_ITERATIONS = 10
MLP_ROUNDS = 10
SMOTE_LEAST, SMOTE_TARGET = 5, 50


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def evaluation_tables(pred: DataFrame, label: str = "label_id", prediction: str = "prediction") -> dict[str, DataFrame]:
    """Accuracy and MCC, and accuracy by class size, of a prediction table."""
    p = pred.select(F.lit("model").alias("run_id"), F.col(label).alias("label_id"), F.col(prediction).alias("prediction"))
    return {"accuracy_mcc": metrics.accuracy_mcc(p),
            "accuracy_by_class_size": metrics.accuracy_by_class_size(metrics.per_class_accuracy(p))}


def write_reports(out: str, tables: dict[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))


def phoneme_token_classifier(spark: SparkSession, tables_dir: str, prior_weight: float = 100.0) -> DataFrame:
    """Family label from the phoneme alone, with a count-table classifier fitted on train rows.

    For one categorical input the learned model is a table: each training token scores the
    classes by ``count(token, class) + prior_weight * share(class)`` (a Dirichlet prior toward
    the class shares), and the best class wins, ties to the smaller id. Unknown and missing
    phonemes share one unknown entry, which scores by the prior alone. Fitting is one grouped
    count; scoring is an equi-join on the token, so every test row is scored alone.
    """
    split = split_sounds(spark, tables_dir)
    counts = stored(split.side("train").label_rows("phoneme"), "phoneme-labels")
    total = counts.select(F.sum("rows")).scalar()
    prior = counts.groupBy("label_id").agg((F.sum("rows") / total).alias("_share"))
    # the prior's best class is one row, read once and used as a constant
    best_prior = prior.orderBy(F.col("_share").desc(), "label_id").select("label_id", "_share").first()
    if best_prior is None:
        return split.rows().select(*IDS, "label_id", F.lit(None).cast("int").alias("prediction")).limit(0)
    # every token is scored against the classes it was seen with, plus the prior's best class
    known = counts.where(F.col("phoneme").isNotNull())
    seen = known.join(F.broadcast(prior), "label_id").select(
        "phoneme", "label_id", (F.col("rows") + prior_weight * F.col("_share")).alias("score"))
    fallback = known.select("phoneme", F.lit(best_prior["label_id"]).cast("int").alias("label_id"),
                            F.lit(prior_weight * best_prior["_share"]).alias("score"))
    best = F.min_by("label_id", F.struct((-F.col("score")).alias("s"), F.col("label_id").alias("l")))
    table = stored(seen.unionByName(fallback).groupBy("phoneme").agg(best.alias("prediction")), "phoneme-families")
    # sounds are scored before those without a key are multiplied
    scored_sounds = split.side("test").each(lambda sounds: sounds.drop("features").join(table, "phoneme", "left").fillna(
        best_prior["label_id"], ["prediction"]))
    return scored_sounds.rows().select(*IDS, "label_id", F.col("prediction").cast("int").alias("prediction"))


def _predicted(model, sounds: DataFrame) -> DataFrame:
    """Sounds with the model's ``prediction`` and without vectors, so that they stay small when they are multiplied."""
    columns = [c for c in sounds.columns if c not in ("_x", "features")]
    return scored(model, sounds).select(*columns, "prediction")


def _classes(split: SplitSounds) -> int:
    return split.labels.agg(F.max("label_id")).first()[0] + 1


def _scored_rows(model, split: SplitSounds) -> DataFrame:
    """True and predicted label of every test row. Sounds are scored once, before those without a key are multiplied."""
    scored_sounds = split.side("test").each(lambda sounds: stored(_predicted(model, sounds.withColumn("_x", array_to_vector("features"))), "scored-sounds"))
    return scored_sounds.rows().select(*IDS, "label_id", "prediction")


def feature_classifier(spark: SparkSession, tables_dir: str, seed: int = SEED, hidden: tuple[int, ...] = (64,),
                       max_iter: int = 100) -> DataFrame:
    """Family from the 37-value feature vector with a multilayer perceptron, no rebalancing."""
    split = split_sounds(spark, tables_dir)
    layers = [len(FEATURES), *hidden, _classes(split)]
    return _scored_rows(fit_network(split.side("train").label_rows("features"), layers, [max_iter], seed=seed).model, split)


def _segment_rows(d: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Rows to fit on and to choose the round with.

    A hashed tenth of the training rows is set aside before SMOTE, so that no synthetic row is made
    from a row that later judges the model; each class keeps a row to fit on. The size of the whole
    training class decides whether SMOTE raises it.
    """
    train = d.where(F.col("split") == "train").select(*IDS, "label_id", "features").withColumn("_u", uniform(seed, "validation", *IDS))
    train = cut_lineage(train)
    classes = train.groupBy("label_id").agg(F.count(F.lit(1)).alias("_n"), F.max("_u").alias("_last"))
    valid, rare = (F.col("_u") < 0.1) & (F.col("_u") < F.col("_last")), F.col("_n").between(SMOTE_LEAST, SMOTE_TARGET - 1)
    train = cut_lineage(train.join(classes, "label_id").select(*IDS, "label_id", "features", valid.alias("_valid"), rare.alias("_rare")))
    rare, others = (train.where(~F.col("_valid") & which).drop("_valid", "_rare") for which in (F.col("_rare"), ~F.col("_rare")))
    raised = sampling.smote(rare, "features", "label_id", IDS, target=SMOTE_TARGET, min_rows=2, seed=seed)
    others = others.withColumn("synthetic", F.lit(False))
    return cut_lineage(raised.unionByName(others)), train.where(F.col("_valid")).select(*IDS, "label_id", "features")


def _counted_segment_rows(split: SplitSounds, seed: int) -> tuple[DataFrame, DataFrame]:
    """The rows to fit on and to choose the round with, counted by features and label.

    Only classes that SMOTE may raise are taken row by row. In the others a hashed tenth of the sounds
    is set aside, with all their rows.
    """
    train = split.side("train")
    held_out = uniform(seed, "validation", "row_id") < 0.1
    counts = stored(train.each(lambda sounds: sounds.withColumn("_valid", held_out)).label_rows("features", "_valid"), "segment-features")
    sizes = stored(counts.groupBy("label_id").agg(F.sum("rows").alias("_n"), F.every("_valid").alias("_all_valid")), "class-sizes")
    small = F.col("_n") < SMOTE_TARGET
    rows = _segment_rows(train.of_labels(sizes.where(small).select("label_id")).rows(), seed)
    large = counts.join(F.broadcast(sizes.where(~small)), "label_id")
    valid = F.col("_valid") & ~F.col("_all_valid")
    columns = ["features", "label_id", "rows"]
    return tuple(few.withColumn("rows", F.lit(1).cast("long")).select(columns).unionByName(large.where(side).select(columns))
                 for few, side in zip(rows, (~valid, valid)))


def family_from_segment_features(spark: SparkSession, tables_dir: str, seed: int = SEED,
                                 out_dir: str | None = None) -> DataFrame:
    """Train on SMOTE-balanced, class-weighted single-sound features; score held-out sounds.

    The model is a multinomial logistic regression. It, its ``label_dictionary`` (ids and family names),
    the history of rounds and the metric tables are saved in the run's folder.
    """
    out = _out(spark, out_dir, "segment-features-model")
    split = split_sounds(spark, tables_dir)
    fit_rows, valid_rows = _counted_segment_rows(split, seed)
    sizes = fit_rows.groupBy("label_id").agg(F.sum("rows").alias("n"))
    weights = {r["label_id"]: r["weight"] for r in sampling.class_weights_inv_sqrt(sizes, "label_id", "n").collect()}
    classes = _classes(split)
    result = fit_network(fit_rows, [len(FEATURES), classes], LR_ROUNDS, valid_rows, [weights.get(c, 0.0) for c in range(classes)],
                         penalty=1e-4, seed=seed)
    result.history.write.mode("overwrite").parquet(os.path.join(out, "history"))
    PipelineModel(stages=[result.model]).write().overwrite().save(os.path.join(out, "model"))
    split.labels.write.mode("overwrite").parquet(os.path.join(out, "label_dictionary"))
    pred = _scored_rows(result.model, split)
    write_reports(out, evaluation_tables(pred))
    return pred


def score_with_saved_model(rows: DataFrame, model_dir: str) -> DataFrame:
    """Add ``prediction`` and its ``family_name`` to rows with ``features``, from the folder that
    :func:`family_from_segment_features` saved."""
    model = PipelineModel.load(os.path.join(model_dir, "model"))
    names = rows.sparkSession.read.parquet(os.path.join(model_dir, "label_dictionary"))
    pred = scored(model, rows.withColumn("_x", array_to_vector("features")))
    return pred.join(names.withColumnRenamed("label_id", "prediction"), "prediction", "left")


def saved_model_batch_scoring(spark: SparkSession, tables_dir: str, seed: int = SEED,
                              model_dir: str | None = None) -> DataFrame:
    """Score every row with the saved segment-feature model in ``model_dir``; without one, the
    model is trained and saved first."""
    if model_dir is None:
        model_dir = scratch_path(spark, "segment-features-model")
        family_from_segment_features(spark, tables_dir, seed, model_dir)
    split = split_sounds(spark, tables_dir).each(lambda sounds: score_with_saved_model(sounds, model_dir).drop("_x", "features", "family_name"))
    return split.rows().select(*IDS, "prediction")


def bag_vectors(rows: DataFrame, vocab: list[str]) -> DataFrame:
    """Mean one-hot vector of each language's phonemes (the mean of its token vectors).

    Tokens are counted per inventory (a bounded bag), vectorised, summed per language and
    normalised to sum 1, so no language's bag is ever collected whole.
    """
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="_tokens", outputCol="_counts")
    inv = rows.groupBy(KEY, "inventory_id").agg(F.collect_list("_token").alias("_tokens"))
    counted = cv.transform(inv)
    summed = counted.groupBy(KEY).agg(Summarizer.sum(F.col("_counts")).alias("_sum"))
    return Normalizer(inputCol="_sum", outputCol="_x", p=1.0).transform(summed).select(KEY, "_x")


def counted_bag_vectors(counts: DataFrame, vocab: list[str]) -> DataFrame:
    """The vectors of :func:`bag_vectors`, from ``n`` sounds for each language and ``_token``."""
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="_tokens", outputCol="_counts")
    counted = cv.transform(counts.select(KEY, F.array("_token").alias("_tokens"), F.col("n").cast("double").alias("n")))
    summed = counted.groupBy(KEY).agg(Summarizer.sum(F.col("_counts"), F.col("n")).alias("_sum"))
    return Normalizer(inputCol="_sum", outputCol="_x", p=1.0).transform(summed).select(KEY, "_x")


def known_tokens(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``_token``: the phoneme, or ``<UNK>`` if it is missing or outside the vocabulary."""
    known = vocabulary.select(F.col("token").alias("phoneme"), F.col("token").alias("_token"))
    return rows.join(known, "phoneme", "left").fillna(encode.UNK, ["_token"])


def fit_bags(train: DataFrame) -> PipelineModel:
    """Class-weighted multinomial logistic regression from bag vectors (``_x``) to families."""
    indexer = StringIndexer(inputCol=FAMILY, outputCol="_label", stringOrderType="alphabetAsc").fit(train)
    train = indexer.transform(train)
    counts = train.groupBy("_label").agg(F.count(F.lit(1)).alias("n"))
    w = sampling.class_weights_inv_sqrt(counts, "_label", "n").select("_label", "weight")
    train = cut_lineage(train.join(w, "_label", "inner"))
    regression = LogisticRegression(featuresCol="_x", labelCol="_label", weightCol="weight", family="multinomial",
                                    maxIter=50, regParam=1e-3)
    return PipelineModel(stages=[indexer, regression.fit(train)])


def family_from_inventory_bags(spark: SparkSession, tables_dir: str, seed: int = SEED,
                               out_dir: str | None = None) -> DataFrame:
    """A language's family from its bag of sounds: entities split 80/20, vocabulary from the
    training languages (unknown tokens as ``<UNK>``), and a class-weighted multinomial logistic
    regression over the mean of the bag's one-hot token vectors."""
    out = _out(spark, out_dir, "inventory-bags-model")
    split = entity_split(spark, tables_dir, seed)
    t = labelled_numeric_table(spark, tables_dir).where(F.col("phoneme").isNotNull()).select(KEY, "inventory_id", "phoneme")
    t = t.join(split.select(KEY, "split"), KEY, "inner")
    vocab_df = encode.build_vocabulary(t.where(F.col("split") == "train"), "phoneme")
    vocab_df.write.mode("overwrite").parquet(os.path.join(out, "vocabulary"))
    vocab = [r["token"] for r in vocab_df.orderBy("token_id").collect()]
    known = vocab_df.select(F.col("token").alias("phoneme"), F.lit(True).alias("_known"))
    t = t.join(known, "phoneme", "left").withColumn(
        "_token", F.when(F.col("_known"), F.col("phoneme")).otherwise(F.lit(encode.UNK)))
    oov = t.where(F.col("split") == "test").agg(F.count(F.lit(1)).alias("test_rows"),
                                                F.count_if(F.col("_known").isNull()).alias("oov_rows"))
    oov.write.mode("overwrite").parquet(os.path.join(out, "oov_test_rows"))

    vectors = bag_vectors(t, vocab).join(split, KEY, "inner")
    model = fit_bags(vectors.where(F.col("split") == "train"))
    indexer = model.stages[0]
    model.write().overwrite().save(os.path.join(out, "model"))
    # the true family may be one that no training language has, so the model doesn't see it
    test = vectors.where(F.col("split") == "test").withColumnRenamed(FAMILY, "_true")
    label_names = F.array(*[F.lit(s) for s in indexer.labels])
    pred = cut_lineage(scored(model, test).select(
        KEY, F.col("_true").alias(FAMILY), F.get(label_names, F.col("prediction")).alias("prediction")))
    ids = pred.select(F.col(FAMILY).alias("_t"), F.col("prediction").alias("_p"))
    lookup = {s: i for i, s in enumerate(indexer.labels)}
    mapping = F.create_map(*[x for s, i in lookup.items() for x in (F.lit(s), F.lit(i))])
    numeric = ids.select(F.coalesce(F.element_at(mapping, F.col("_t")), F.lit(-1)).alias("label_id"),
                         F.element_at(mapping, F.col("_p")).alias("prediction"))
    write_reports(out, evaluation_tables(numeric))
    return pred


def unlabelled_language_families(spark: SparkSession, tables_dir: str, seed: int = SEED,
                                 model_dir: str | None = None) -> DataFrame:
    """The likeliest family of every language that has sounds but no family label.

    Scored with the bag classifier saved in ``model_dir``; without one, it is trained and saved
    first. Sounds outside its vocabulary, and missing ones, count as unknown.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "inventory-bags-model")
        family_from_inventory_bags(spark, tables_dir, seed, model_dir)
    model = PipelineModel.load(os.path.join(model_dir, "model"))
    vocabulary = spark.read.parquet(os.path.join(model_dir, "vocabulary"))
    tokens = [r["token"] for r in vocabulary.orderBy("token_id").collect()]

    lang = languoids(spark, tables_dir).where(F.col(FAMILY).isNotNull())
    rows = segments(spark, tables_dir).where(F.col(KEY).isNotNull()).select(KEY, "inventory_id", "phoneme")
    rows = rows.join(lang.select(KEY), KEY, "left_anti")
    rows = known_tokens(rows, vocabulary)
    pred = scored(model, bag_vectors(rows, tokens)).select(
        KEY, F.get(F.array(*map(F.lit, model.stages[0].labels)), "prediction").alias(FAMILY),
        F.get("scores", "prediction").alias("probability"))
    names = lang.where(F.col("family_name").isNotNull()).groupBy(FAMILY).agg(F.max_by("family_name", "line_no").alias("family_name"))
    sounds = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("sounds"))
    return pred.join(sounds, KEY).join(names, FAMILY, "left").select(KEY, "sounds", FAMILY, "family_name", "probability")


def strict_table_classifier(spark: SparkSession, tables_dir: str, seed: int = SEED, hidden: tuple[int, ...] = (64,),
                            out_dir: str | None = None, patience: int = 2) -> DataFrame:
    """A multilayer perceptron on the oversampled strict training set, up to 100 iterations in
    rounds of 10, keeping the round with the lowest validation loss; evaluated on the test side.

    The validation rows are a hashed tenth of the original training rows, together with all their
    oversampled copies, so no copy of a validation row is fitted on. Fitting ends after ``patience``
    rounds without a lower validation loss.
    """
    out = _out(spark, out_dir, "strict-table-model")
    split = stored(stratified_rows(spark, tables_dir, seed).select(*IDS, "features", "label_id", "split"), "strict-rows")
    marked = split.withColumn("_valid", uniform(seed, "validation", *IDS) < 0.1)
    train = oversampled_counts(marked, seed).where(F.col("split") == "train")
    train = stored(train.groupBy("features", "_valid", "label_id").agg(F.sum("copies").alias("rows")), "strict-inputs")
    layers = [len(FEATURES), *hidden, split.agg(F.max("label_id")).first()[0] + 1]
    rounds = [MLP_ROUND_ITERATIONS * (i + 1) for i in range(MLP_ROUNDS)]
    result = fit_network(train.where(~F.col("_valid")), layers, rounds, train.where("_valid"), seed=seed, patience=patience)
    result.history.write.mode("overwrite").parquet(os.path.join(out, "history"))
    PipelineModel(stages=[result.model]).write().overwrite().save(os.path.join(out, "model"))
    test = split.where(F.col("split") == "test").withColumn("_x", array_to_vector("features"))
    pred = stored(scored(result.model, test).select(*IDS, "label_id", "prediction"), "strict-predictions")
    write_reports(out, evaluation_tables(pred))
    return pred
