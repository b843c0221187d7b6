"""Which family labels deserve a second look, by models that never saw the language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.core import uniform
from labelkit.operators import encode, sampling
from labelkit.operators.models import scored
from labelkit.operators.ranking import ordered_positions
from labelkit.plans.classifiers import bag_vectors, evaluation_tables, fit_bags, known_tokens, write_reports
from labelkit.plans.sampling import entities
from labelkit.plans.signal import SIGNAL_TABLES
from labelkit.plans.tables import FAMILY, KEY, SEED, labelled_numeric_table
from labelkit.sources.tables import RenamedTables, cut_lineage, scratch_path


def family_label_review(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Every language's label, judged by a bag classifier fitted on the other folds, most doubtful first.

    Vocabulary, class weights and model are made anew for each fold. A label that no training
    language has gets probability 0. Accuracy, MCC and accuracy by class size over all languages are
    written to the run's folder.
    """
    tables = RenamedTables(tables_dir, SIGNAL_TABLES)
    languages = entities(spark, tables).withColumn("_u", uniform(seed, "review_folds", KEY))
    languages = cut_lineage(sampling.deal_folds(languages, FAMILY, "_u", [KEY], folds))
    sounds = labelled_numeric_table(spark, tables).select(KEY, "inventory_id", "phoneme")
    sounds = cut_lineage(sounds.join(languages.select(KEY, "fold"), KEY))

    judged = []
    for fold in range(folds):
        vocabulary = cut_lineage(encode.build_vocabulary(sounds.where(F.col("fold") != fold), "phoneme"))
        tokens = [r["token"] for r in vocabulary.orderBy("token_id").collect()]
        vectors = cut_lineage(bag_vectors(known_tokens(sounds, vocabulary), tokens).join(languages, KEY))
        train, test = vectors.where(F.col("fold") != fold), vectors.where(F.col("fold") == fold)
        if train.isEmpty() or test.isEmpty():
            continue
        model = fit_bags(train)
        families = F.array(*map(F.lit, model.stages[0].labels))
        place = F.array_position(families, F.col("_label_name")).cast("int")
        # the label may be one that no training language has, so the model doesn't see it
        pred = scored(model, test.withColumnRenamed(FAMILY, "_label_name"))
        judged.append(cut_lineage(pred.select(
            KEY, "fold", F.col("_label_name").alias(FAMILY),
            F.when(place > 0, F.get("scores", place - 1)).otherwise(0.0).alias("label_probability"),
            F.get(families, "prediction").alias("prediction"), F.get("scores", "prediction").alias("prediction_probability"))))
    if not judged:
        raise ValueError("too few labelled languages to judge one by the others")
    review = reduce(DataFrame.unionByName, judged)
    ranked = cut_lineage(ordered_positions(review, ["label_probability", KEY], "rank").withColumn("rank", F.col("rank") + 1))

    ids = encode.label_dictionary(ranked.select(FAMILY).union(ranked.select("prediction")), FAMILY, "label_id")
    numbered = ranked.join(ids, FAMILY).join(
        ids.select(F.col(FAMILY).alias("prediction"), F.col("label_id").alias("_predicted")), "prediction")
    write_reports(out_dir or scratch_path(spark, "family-label-review"), evaluation_tables(numbered, prediction="_predicted"))
    return ranked.select(KEY, "fold", FAMILY, "label_probability", "prediction", "prediction_probability", "rank")
