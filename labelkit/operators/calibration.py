"""How honest a classifier's probabilities are, and the temperature that makes them most so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelkit.sources.tables import cut_lineage

BINS = 10
# Temperatures tried in one pass over the examples, and how near both ends must come to each other.
TRIED = 8
NEAR_ENOUGH = 1.0003


def _weights(b: Column) -> Column:
    """``exp(b * lead)``, scaled so that the largest is 1."""
    return F.transform("lead", lambda x: F.exp(b * (x - F.col("most"))))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _slope(b: Column) -> Column:
    """Derivative of an example's loss by the inverse temperature ``b``."""
    weights = _weights(b)
    return _total(F.zip_with("lead", weights, lambda x, w: x * w)) / _total(weights)


def _loss(b: Column) -> Column:
    return b * F.col("most") + F.ln(_total(_weights(b)))


def best_temperature(leads: DataFrame, run: str) -> DataFrame:
    """``b`` per run: the inverse temperature with the lowest mean loss, null if none has it.

    The loss is convex in ``b``, so its slope changes sign once. Each pass tries several values
    between the ends known so far, for all runs at once, and moves the ends together.
    """
    flat, steep = _total(F.col("lead")) / F.size("lead"), F.col("most")
    spread = F.greatest(F.col("most"), -F.array_min("lead"))
    ends = leads.groupBy(run).agg(F.avg(flat).alias("flat"), F.avg(steep).alias("steep"), F.max(spread).alias("spread"))
    ends = ends.where((F.col("flat") < 0) & (F.col("steep") > 0)).select(
        run, (F.lit(2.0**-40) / F.col("spread")).alias("low"), (F.lit(2.0**40) / F.col("spread")).alias("high"))
    ends = cut_lineage(ends)
    while not ends.where(F.col("high") > F.col("low") * NEAR_ENOUGH).isEmpty():
        tried = [F.col("low") * F.pow(F.col("high") / F.col("low"), F.lit(i / (TRIED + 1))) for i in range(TRIED + 2)]
        slopes = leads.join(ends, run).groupBy(run, "low", "high").agg(
            *(F.sum(_slope(b)).alias(f"s{i}") for i, b in enumerate(tried[1:-1], 1)))
        falling = [F.when(F.col(f"s{i}") < 0, tried[i]) for i in range(1, TRIED + 1)]
        rising = [F.when(F.col(f"s{i}") >= 0, tried[i]) for i in range(1, TRIED + 1)]
        ends = cut_lineage(slopes.select(run, F.greatest("low", *falling).alias("low"), F.least("high", *rising).alias("high")))
    middle = F.sqrt(F.col("low") * F.col("high"))
    # next to 1, 1 itself is as good and never worse than before
    return ends.select(run, F.when(F.abs(F.ln(middle)) < 2 * (NEAR_ENOUGH - 1), 1.0).otherwise(middle).alias("b"))


def calibration(examples: DataFrame, run: str = "run_id", label: str = "label_id", prediction: str = "prediction",
                scores: str = "logits") -> DataFrame:
    """Per run: the temperature with the lowest mean loss, and loss and calibration error at
    temperature 1 and there.

    The error sorts examples into ten bins by their highest probability and adds up how far the
    number of right ones is from the sum of these probabilities, per example. Runs without a
    single best temperature, such as those that are always right, have nulls.
    """
    rows = examples.select(
        run, (F.col(label) == F.col(prediction)).cast("int").alias("right"),
        F.transform(scores, lambda x: x - F.get(F.col(scores), F.col(label))).alias("lead"))
    rows = cut_lineage(rows.withColumn("most", F.array_max("lead")))
    known = rows.join(best_temperature(rows, run), run, "left")

    sums = [F.count(F.lit(1)).alias("examples"), F.first("b").alias("b")]
    for when, b in (("before", F.lit(1.0)), ("after", F.col("b"))):
        known = known.withColumn(f"p_{when}", 1 / _total(_weights(b))).withColumn(f"loss_{when}", _loss(b))
        # compared with each bound as it is written, so that a probability of 0.3 falls below it
        known = known.withColumn(f"bin_{when}", sum((F.col(f"p_{when}") > i / BINS).cast("int") for i in range(1, BINS)))
        sums.append(F.avg(f"loss_{when}").alias(f"loss_{when}"))
        sums += [F.sum(F.when(F.col(f"bin_{when}") == i, F.col("right") - F.col(f"p_{when}"))).alias(f"{when}_{i}") for i in range(BINS)]

    def error(when: str) -> Column:
        return sum(F.coalesce(F.abs(F.col(f"{when}_{i}")), F.lit(0.0)) for i in range(BINS)) / F.col("examples")

    return known.groupBy(run).agg(*sums).select(
        run, "examples", (1 / F.col("b")).alias("temperature"), "loss_before", "loss_after",
        error("before").alias("error_before"), F.when(F.col("b").isNotNull(), error("after")).alias("error_after"))
