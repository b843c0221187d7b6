"""Classification metrics and losses of scored tables, and early stopping over run logs.

Metrics derive from one ``groupBy(run, label, prediction).count()`` confusion table, whose
size is runs times classes squared at most; losses are one aggregate over per-row score math.
A run's classes are ``0..K-1`` with ``K`` the length of its score arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelkit.functions.scores import argmax_first, logsumexp, softmax


def one_per_example(scored: DataFrame, run: str = "run_id", example: str = "example_id") -> DataFrame:
    """Drop repeated deliveries: one row per (run, example)."""
    return scored.dropDuplicates([run, example])


def confusion(pred: DataFrame, run: str, label: str, prediction: str) -> DataFrame:
    return pred.groupBy(run, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def confusion_pairs(pred: DataFrame, run: str = "run_id", label: str = "label_id", prediction: str = "prediction") -> DataFrame:
    """Wrong (label, prediction) pairs ranked by ``errors`` within their run, with their share of
    the run's errors and of the true class. Windows see one row per pair, not per example."""
    of_class = Window.partitionBy(run, label)
    pairs = confusion(pred, run, label, prediction).withColumn("_class", F.sum("n").over(of_class))
    wrong = pairs.where(F.col(label) != F.col(prediction))
    return wrong.select(
        run, label, prediction, F.col("n").alias("errors"),
        (F.col("n") / F.sum("n").over(Window.partitionBy(run))).alias("error_share"),
        (F.col("n") / F.col("_class")).alias("class_share"),
        F.row_number().over(Window.partitionBy(run).orderBy(F.desc("n"), label, prediction)).alias("rank"))


def run_classes(pred: DataFrame, run: str, scores: str) -> DataFrame:
    """One row per (run, class 0..K-1)."""
    k = pred.groupBy(run).agg(F.max(F.size(scores)).alias("_k"))
    return k.select(run, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("class_id"))


def accuracy_mcc(pred: DataFrame, run: str = "run_id", label: str = "label_id",
                 prediction: str = "prediction") -> DataFrame:
    """Examples, correct, accuracy and multiclass Matthews correlation per run."""
    cm = confusion(pred, run, label, prediction)
    t = cm.groupBy(run, F.col(label).alias("k")).agg(F.sum("n").alias("t"))
    p = cm.groupBy(run, F.col(prediction).alias("k")).agg(F.sum("n").alias("p"))
    marg = t.join(p, [run, "k"], "full_outer").select(run, F.coalesce("t", F.lit(0)).cast("double").alias("t"),
                                                      F.coalesce("p", F.lit(0)).cast("double").alias("p"))
    m = marg.groupBy(run).agg(F.sum(F.col("p") * F.col("t")).alias("pt"), F.sum(F.col("p") * F.col("p")).alias("pp"),
                              F.sum(F.col("t") * F.col("t")).alias("tt"))
    c = cm.groupBy(run).agg(F.sum("n").cast("long").alias("examples"),
                            F.coalesce(F.sum(F.when(F.col(label) == F.col(prediction), F.col("n"))), F.lit(0)).cast("long").alias("correct"))
    j = c.join(m, run, "inner")
    s = F.col("examples").cast("double")
    cc = F.col("correct").cast("double")
    den = F.sqrt((s * s - F.col("pp")) * (s * s - F.col("tt")))
    mcc = F.when(den > 0, (cc * s - F.col("pt")) / den).otherwise(F.lit(0.0))
    return j.select(run, "examples", "correct", (cc / s).alias("accuracy"), mcc.alias("mcc"))


def classification_report(pred: DataFrame, run: str = "run_id", label: str = "label_id",
                          prediction: str = "prediction", scores: str = "logits") -> DataFrame:
    """Support, predicted count, precision, recall and F1 per (run, class), absent classes included."""
    cm = confusion(pred, run, label, prediction)
    t = cm.groupBy(run, F.col(label).alias("class_id")).agg(F.sum("n").alias("support"))
    p = cm.groupBy(run, F.col(prediction).alias("class_id")).agg(F.sum("n").alias("predicted"))
    tp = cm.where(F.col(label) == F.col(prediction)).select(run, F.col(label).alias("class_id"), F.col("n").alias("tp"))
    classes = run_classes(pred, run, scores)
    r = classes.join(t, [run, "class_id"], "left").join(p, [run, "class_id"], "left").join(tp, [run, "class_id"], "left")
    r = r.select(run, F.col("class_id").cast("int"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                       for c in ("support", "predicted", "tp")])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    r = r.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return r.withColumn("f1", f1).select(run, "class_id", "support", "predicted", "precision", "recall", "f1")


def report_averages(report: DataFrame, run: str = "run_id") -> DataFrame:
    """Macro precision, recall, F1 and support-weighted F1 over all classes and over seen ones."""
    def avgs(df, scope):
        return df.groupBy(run).agg(
            F.lit(scope).alias("scope"), F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
            F.avg("f1").alias("macro_f1"),
            F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support").cast("double")), F.lit(0.0)).alias("weighted_f1"))
    seen = report.where((F.col("support") > 0) | (F.col("predicted") > 0))
    return avgs(report, "all").unionByName(avgs(seen, "seen"))


def per_class_accuracy(pred: DataFrame, run: str = "run_id", label: str = "label_id",
                       prediction: str = "prediction") -> DataFrame:
    """Total, correct and accuracy per (run, true class)."""
    return pred.groupBy(run, label).agg(F.count(F.lit(1)).alias("total"),
                                        F.count_if(F.col(label) == F.col(prediction)).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("total"))


BANDS = (("under_10", None, 10), ("10_to_49", 10, 50), ("50_plus", 50, None))


def accuracy_by_class_size(per_class: DataFrame, run: str = "run_id", bands=BANDS) -> DataFrame:
    """Classes and unweighted mean accuracy per support band; an empty band reports 0 and 0."""
    aggs = []
    for i, (_, lo, hi) in enumerate(bands):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("total") >= lo)
        if hi is not None:
            cond = cond & (F.col("total") < hi)
        aggs += [F.count_if(cond).alias(f"_c{i}"), F.avg(F.when(cond, F.col("accuracy"))).alias(f"_a{i}")]
    wide = per_class.groupBy(run).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(name).alias("band"), F.col(f"_c{i}").cast("long").alias("classes"),
                               F.coalesce(F.col(f"_a{i}"), F.lit(0.0)).alias("mean_accuracy"))
                      for i, (name, _, _) in enumerate(bands)])
    return wide.select(run, F.inline(cells))


def extreme_class_accuracy(per_class: DataFrame, run: str = "run_id", label: str = "label_id", k: int = 5) -> DataFrame:
    """The ``k`` smallest and largest true classes of each run by support, ties by class id."""
    small = Window.partitionBy(run).orderBy(F.col("total").asc(), F.col(label).asc())
    big = Window.partitionBy(run).orderBy(F.col("total").desc(), F.col(label).asc())
    a = per_class.withColumn("rank", F.row_number().over(small)).where(F.col("rank") <= k).withColumn("side", F.lit("smallest"))
    b = per_class.withColumn("rank", F.row_number().over(big)).where(F.col("rank") <= k).withColumn("side", F.lit("largest"))
    return a.unionByName(b).select(run, "side", F.col("rank").cast("int"), label,
                                   F.col("total").cast("long").alias("support"), "accuracy")


def with_losses(pred: DataFrame, scores: str = "logits", label: str = "label_id") -> DataFrame:
    """Add per-row ``_loss = -ln p_y``, ``_mean_nll = mean_k(-ln p_k)`` and ``_p_y``."""
    lse = logsumexp(scores)
    mean_score = F.aggregate(F.col(scores), F.lit(0.0), lambda a, x: a + x) / F.size(scores)
    return pred.withColumn("_lse", lse).withColumn("_loss", F.col("_lse") - F.get(F.col(scores), F.col(label))) \
        .withColumn("_mean_nll", F.col("_lse") - mean_score).withColumn("_p_y", F.exp(-F.col("_loss")))


def inv_sqrt_weights_per_run(pred: DataFrame, run: str, label: str, scores: str, cap: float = 5.0) -> DataFrame:
    """``w_k = 1/sqrt(n_k)`` (1 if absent) per run and class, scaled to sum to K, then capped."""
    classes = run_classes(pred, run, scores)
    counts = pred.groupBy(run, F.col(label).alias("class_id")).agg(F.count(F.lit(1)).alias("_n"))
    w = classes.join(counts, [run, "class_id"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    raw = F.when(F.col("_n") > 0, 1.0 / F.sqrt(F.col("_n"))).otherwise(F.lit(1.0))
    per_run = Window.partitionBy(run)
    w = w.withColumn("_raw", raw)
    scaled = F.col("_raw") * F.count(F.lit(1)).over(per_run) / F.sum("_raw").over(per_run)
    return w.select(run, F.col("class_id").alias(label), F.least(scaled, F.lit(cap)).alias("_w"))


def cross_entropy(pred: DataFrame, run: str = "run_id", label: str = "label_id", scores: str = "logits",
                  smoothing: float = 0.1) -> DataFrame:
    """Plain, class-weighted (inverse square root, capped at 5) and label-smoothed cross-entropy per run."""
    rows = with_losses(pred, scores, label)
    weights = inv_sqrt_weights_per_run(pred, run, label, scores)
    rows = rows.join(weights, [run, label], "left")
    return rows.groupBy(run).agg(
        F.avg("_loss").alias("plain"),
        (F.sum(F.col("_w") * F.col("_loss")) / F.sum("_w")).alias("weighted"),
        F.avg((1.0 - smoothing) * F.col("_loss") + smoothing * F.col("_mean_nll")).alias("smoothed"))


def focal_loss(pred: DataFrame, run: str = "run_id", label: str = "label_id", scores: str = "logits",
               gamma: float = 2.0) -> DataFrame:
    """Examples, mean and sum of ``-(1 - p_y)^gamma ln p_y`` per run."""
    rows = with_losses(pred, scores, label).withColumn("_f", F.pow(1.0 - F.col("_p_y"), gamma) * F.col("_loss"))
    return rows.groupBy(run).agg(F.count(F.lit(1)).alias("examples"), F.avg("_f").alias("mean_focal"),
                                 F.sum("_f").alias("sum_focal"))


def mixed_loss(pred: DataFrame, run: str = "run_id", label: str = "label_id", scores: str = "logits",
               focal_share: float = 0.7, gamma: float = 2.0, smoothing: float = 0.1) -> DataFrame:
    """``focal_share`` times mean focal loss plus the rest times smoothed cross-entropy, per run."""
    rows = with_losses(pred, scores, label).withColumn("_f", F.pow(1.0 - F.col("_p_y"), gamma) * F.col("_loss"))
    smoothed = (1.0 - smoothing) * F.col("_loss") + smoothing * F.col("_mean_nll")
    return rows.groupBy(run).agg((focal_share * F.avg("_f") + (1.0 - focal_share) * F.avg(smoothed)).alias("mixed"))


def tempered_probabilities(pred: DataFrame, scores: str = "logits", temperature: float = 0.8) -> DataFrame:
    """``softmax(scores / temperature)`` and the class with the highest score, which rounded
    probabilities could tie."""
    return pred.withColumn("probabilities", softmax(scores, temperature)).withColumn(
        "top_class", argmax_first(scores))


def clean_history(log: DataFrame, run: str = "run_id", round_col: str = "round") -> DataFrame:
    """One record per (run, round); repeated reports are identical copies."""
    return log.dropDuplicates([run, round_col])


def early_stopping(history: DataFrame, run: str = "run_id", round_col: str = "round", loss: str = "val_loss",
                   patience: int = 20, min_round: int = 32) -> DataFrame:
    """Per run: rounds, the early-stop round and the best round up to it with its loss.

    A round improves when its loss is strictly below every earlier non-null loss. The stop
    round is the first round at or after ``min_round`` whose last ``patience`` rounds (by round
    number) hold no improvement. A run has at most a few hundred rounds, so the per-run window
    is bounded.
    """
    by_round = Window.partitionBy(run).orderBy(round_col)
    earlier = by_round.rowsBetween(Window.unboundedPreceding, -1)
    h = history.withColumn("_prev_min", F.min(loss).over(earlier))
    h = h.withColumn("_improves", F.col(loss).isNotNull() & (F.col("_prev_min").isNull() | (F.col(loss) < F.col("_prev_min"))))
    recent = Window.partitionBy(run).orderBy(round_col).rangeBetween(-(patience - 1), 0)
    h = h.withColumn("_recent", F.count_if("_improves").over(recent))
    h = h.withColumn("_stops", (F.col(round_col) >= min_round) & (F.col("_recent") == 0))
    stop = h.groupBy(run).agg(F.count(F.lit(1)).cast("int").alias("rounds"),
                              F.min(F.when(F.col("_stops"), F.col(round_col))).cast("int").alias("stop_round"))
    h = h.join(stop, run, "inner")
    upto = F.col("_improves") & (F.col("stop_round").isNull() | (F.col(round_col) <= F.col("stop_round")))
    best = h.groupBy(run).agg(
        F.first("rounds").alias("rounds"), F.first("stop_round").alias("stop_round"),
        F.max(F.when(upto, F.col(round_col))).cast("int").alias("best_round"),
        F.max_by(F.when(upto, F.col(loss)), F.when(upto, F.col(round_col))).alias("best_val_loss"))
    return best.select(run, "rounds", "stop_round", "best_round", "best_val_loss")
