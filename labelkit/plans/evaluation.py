"""Evaluation jobs over scoring runs and training logs.

Scored rows may be delivered twice; every job first keeps one row per (run, example).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelkit.operators import metrics
from labelkit.operators.calibration import calibration
from labelkit.sources.tables import read_table


def scored_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.one_per_example(read_table(spark, tables_dir, "scored_rows"))


def run_accuracy_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples, correct, accuracy and multiclass MCC per run."""
    return metrics.accuracy_mcc(scored_examples(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per run and class."""
    return metrics.classification_report(scored_examples(spark, tables_dir))


def class_confusion_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the pairs of true and predicted class that are confused, most frequent first."""
    return metrics.confusion_pairs(scored_examples(spark, tables_dir))


def report_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and weighted averages of the per-class report, over all and over seen classes."""
    return metrics.report_averages(metrics.classification_report(scored_examples(spark, tables_dir))).select(
        "run_id", "scope", "macro_precision", "macro_recall", "macro_f1", "weighted_f1")


def per_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, correct and accuracy per run and true class."""
    return metrics.per_class_accuracy(scored_examples(spark, tables_dir)).select(
        "run_id", "label_id", "total", "correct", "accuracy")


def accuracy_by_class_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-class accuracy of rare, medium and frequent classes per run."""
    return metrics.accuracy_by_class_size(metrics.per_class_accuracy(scored_examples(spark, tables_dir)))


def extreme_class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support and accuracy of the five smallest and five largest classes per run."""
    return metrics.extreme_class_accuracy(metrics.per_class_accuracy(scored_examples(spark, tables_dir)))


def cross_entropy_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain, weighted and smoothed cross-entropy per run."""
    return metrics.cross_entropy(scored_examples(spark, tables_dir))


def focal_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Focal loss (gamma 2) per run: examples, mean and sum."""
    return metrics.focal_loss(scored_examples(spark, tables_dir))


def mixed_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0.7 focal plus 0.3 smoothed cross-entropy per run."""
    return metrics.mixed_loss(scored_examples(spark, tables_dir))


def tempered_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities at temperature 0.8 and the top class of every example."""
    return metrics.tempered_probabilities(scored_examples(spark, tables_dir)).select(
        "run_id", "example_id", "probabilities", "top_class")


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs ranked by MCC (ties by run id) with accuracy and macro F1 over all classes."""
    ex = scored_examples(spark, tables_dir)
    am = metrics.accuracy_mcc(ex).select("run_id", "accuracy", "mcc")
    f1 = metrics.report_averages(metrics.classification_report(ex)).where(F.col("scope") == "all").select(
        "run_id", "macro_f1")
    j = am.join(f1, "run_id", "inner")
    return j.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mcc").desc(), F.col("run_id"))).cast("int"))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per run and round with its losses and accuracies."""
    log = read_table(spark, tables_dir, "training_log")
    return metrics.clean_history(log).select("run_id", "round", "train_loss", "train_acc", "val_loss", "val_acc")


def early_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rounds, early-stop round (patience 20, not before round 32) and best round."""
    return metrics.early_stopping(training_history(spark, tables_dir))


def run_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the temperature at which its probabilities are most honest, and what it changes."""
    return calibration(scored_examples(spark, tables_dir))
