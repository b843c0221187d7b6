"""A next-character model fitted by aggregation, and table-wide word generation with it.

The model counts, over the training windows, how often each character follows each history:
the full context of ``k`` ids and its shorter suffixes (down to the empty history), plus the
start-anchored prefixes of first windows (``^``, ``^t``, ``^ta``...). Scores are log counts,
so ``softmax(score / T)`` is ``count^(1/T)`` normalised. Prediction backs off to the longest
history seen in training. Fitting is one explode and one grouped count, so it scales with the
window table; each history's distribution is bounded by the alphabet.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.core import uniform
from labelkit.functions.scores import argmax_first
from labelkit.sources.tables import cut_lineage

START, END, UNKNOWN = "^", "$", "<UNK>"


def _key(ids: Column) -> Column:
    return F.concat_ws(",", F.transform(ids, lambda x: x.cast("string")))


def _histories(context: Column, k: int) -> Column:
    """Suffixes of the context, longest first, as (order, key) structs."""
    return F.array(*[F.struct(F.lit(j).alias("order"), _key(F.slice(context, k - j + 1, j) if j > 0 else F.array().cast("array<int>")).alias("key"))
                     for j in range(k, -1, -1)])


def fit_counts(windows: DataFrame, k: int, start_id: int, context: str = "context", target: str = "target") -> DataFrame:
    """``(key, order, target, count)`` over all histories of the training windows."""
    suffixes = windows.select(F.explode(_histories(F.col(context), k)).alias("h"), F.col(target).alias("target"))
    suffixes = suffixes.select(F.col("h.key").alias("key"), F.col("h.order").alias("order"), "target")
    first = windows.where(F.get(F.col(context), 0) == start_id)
    prefixes = first.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(k - 1)),
        lambda j: F.struct(j.alias("order"), _key(F.slice(F.col(context), 1, j)).alias("key"),
                           F.get(F.col(context), j).alias("target")))).alias("p")) if k > 1 else None
    events = suffixes
    if prefixes is not None:
        events = events.unionByName(prefixes.select(F.col("p.key").alias("key"), F.col("p.order").alias("order"),
                                                    F.col("p.target").alias("target")))
    return events.groupBy("key", "order", "target").agg(F.count(F.lit(1)).alias("count"))


def mixed_distributions(contexts: DataFrame, k: int, size: int) -> dict[int, DataFrame]:
    """For each order 0 to ``k``, the probability of every next character after the last characters of a context.

    ``contexts`` counts each ``context`` of ``k`` ids and ``target`` (``n``, which may be 0, as contexts
    that were never fitted on are given a distribution too). The longer history's shares are mixed with
    the next shorter one's, which weighs as much as the history has different successors, and in the
    end with an equal chance for all ``size`` characters, so no probability is 0. Tables hold one row
    per distinct history, and the shorter ones are summed from the longest.
    """
    counts = contexts.select(F.col("context").alias("history"), "target", "n")
    tallies = {}
    for order in range(k, -1, -1):
        if order < k:
            shorter = F.slice("history", 2, order) if order else F.array().cast("array<int>")
            counts = counts.select(shorter.alias("history"), "target", "n")
        counts = cut_lineage(counts.groupBy("history", "target").agg(F.sum("n").alias("n")))
        tallies[order] = counts.groupBy("history").agg(
            F.map_from_entries(F.collect_list(F.struct("target", "n"))).alias("seen"),
            F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("kinds"))
    found: dict[int, DataFrame] = {}
    for order in range(k + 1):
        if order:
            parents = found[order - 1].select(F.col("history").alias("shorter"), F.col("chances").alias("parent"))
            shorter = F.slice("history", 2, order - 1) if order > 1 else F.array().cast("array<int>")
            rows = tallies[order].withColumn("shorter", shorter).join(parents, "shorter")
        else:
            rows = tallies[0].withColumn("parent", F.array_repeat(F.lit(1.0 / size), size))
        mixed = F.transform("parent", lambda p, i: (
            F.coalesce(F.element_at("seen", i), F.lit(0)) + F.col("kinds") * p) / (F.col("total") + F.col("kinds")))
        found[order] = cut_lineage(rows.select("history", F.when(F.col("total") > 0, mixed).otherwise(F.col("parent")).alias("chances")))
    return found


def compare_context_sizes(windows: DataFrame, size: int, k: int = 4, candidates: tuple[int, ...] = (1, 2, 4)) -> DataFrame:
    """How well models that see only the last 1, 2 or 4 characters predict the targets set aside.

    ``windows`` holds ``context`` (``k`` ids), ``target``, ``held_out`` and how often the window occurs
    (``n``); ``size`` is the alphabet's. All models are fitted and judged on the same targets. One row
    per candidate with the cross-entropy and accuracy; ``chosen`` marks the lowest cross-entropy, of
    equal ones the smallest size. Without windows there are no rows.
    """
    counts = cut_lineage(windows.groupBy("context", "target").agg(
        F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n"))).alias("n"),
        F.sum(F.when(F.col("held_out"), F.col("n")).otherwise(0)).alias("tested")))
    chances, reports = mixed_distributions(counts, k, size), []
    fitted = counts.agg(F.sum("n")).scalar()
    for order in candidates:
        asked = counts.where("tested > 0").select(F.slice("context", k - order + 1, order).alias("history"), "target", "tested")
        asked = asked.groupBy("history", "target").agg(F.sum("tested").alias("tested")).join(chances[order], "history")
        right = argmax_first("chances") == F.col("target")
        reports.append(asked.agg(
            F.lit(order).alias("context_size"), fitted.alias("fit_targets"), F.sum("tested").alias("test_targets"),
            (-F.sum(F.col("tested") * F.log(F.get("chances", "target"))) / F.sum("tested")).alias("cross_entropy"),
            (F.sum(F.when(right, F.col("tested")).otherwise(0)) / F.sum("tested")).alias("accuracy")))
    report = cut_lineage(reduce(DataFrame.unionByName, reports).where("test_targets > 0"))
    best = report.agg(F.min(F.struct("cross_entropy", "context_size"))["context_size"]).scalar()
    return report.withColumn("chosen", F.col("context_size") == best)


def distributions(counts: DataFrame, masked: list[int]) -> DataFrame:
    """Per history: ``(key, order, dist)`` with ``dist`` the sorted (target, count) pairs, masked
    targets removed, and the best target (highest count, ties to the smaller id)."""
    c = counts.where(~F.col("target").isin(*masked)) if masked else counts
    return c.groupBy("key", "order").agg(
        F.array_sort(F.collect_list(F.struct("target", "count"))).alias("dist"),
        F.min_by("target", F.struct((-F.col("count")).alias("c"), F.col("target").alias("t"))).alias("best"))


def predict(windows: DataFrame, dist: DataFrame, k: int, keys, context: str = "context") -> DataFrame:
    """Add ``prediction``: the best target of the longest training history matching the context.

    Every context matches the empty history, so that one is looked up once and not joined.
    """
    h = windows.select(*keys, F.explode(_histories(F.col(context), k)).alias("h")).where("h.order > 0")
    h = h.select(*keys, F.col("h.key").alias("key"), F.col("h.order").alias("order"))
    matched = h.join(dist.select("key", "order", "best"), ["key", "order"], "inner")
    best = matched.groupBy(*keys).agg(F.max_by("best", "order").alias("prediction"))
    anywhere = dist.where("order = 0").select("best").scalar()
    return windows.join(best, list(keys), "left").withColumn("prediction", F.coalesce("prediction", anywhere).cast("int"))


class NextCharModel:
    """A fitted next-character model: the alphabet, the context size and the history table."""

    def __init__(self, alphabet: dict[str, int], k: int, dist: DataFrame):
        self.alphabet, self.k, self.dist = alphabet, k, dist
        self.masked = [alphabet[START], alphabet[UNKNOWN]]

    @classmethod
    def fit(cls, windows: DataFrame, alphabet: dict[str, int], k: int) -> "NextCharModel":
        counts = fit_counts(windows, k, alphabet[START])
        masked = [alphabet[START], alphabet[UNKNOWN]]
        return cls(alphabet, k, cut_lineage(distributions(counts, masked)))

    def predict(self, windows: DataFrame, keys) -> DataFrame:
        return predict(windows, self.dist, self.k, keys)

    def save(self, path: str) -> None:
        """Write the history table as Parquet and the alphabet and context size beside it."""
        self.dist.write.mode("overwrite").parquet(os.path.join(path, "histories"))
        spark = self.dist.sparkSession
        meta = json.dumps({"k": self.k, "alphabet": self.alphabet}, ensure_ascii=False)
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NextCharModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return cls(meta["alphabet"], int(meta["k"]), spark.read.parquet(os.path.join(path, "histories")))

    def generate(self, prompts: DataFrame, seed: int = 42, prompt_id: str = "prompt_id", prefix: str = "prefix",
                 max_length: str = "max_length", temperature: str = "temperature", n_words: str = "n_words") -> DataFrame:
        """``n_words`` samples per prompt: ``(prompt_id, sample, word)``.

        The lower-cased prefix (characters outside the alphabet dropped) is left-padded with
        ``^`` to the context size; characters are drawn from ``count^(1/T)`` of the longest
        matching history, with ``^`` and ``<UNK>`` masked, until ``$`` or until the word plus
        one start mark reaches ``max_length`` symbols. Every round is one join of the open
        samples with the history table, and the lineage is cut after each round. It ends early
        when no sample is open.
        """
        a = self.alphabet
        lookup = F.create_map(*[x for s, i in sorted(a.items()) for x in (F.lit(s), F.lit(i))])
        inverse = F.create_map(*[x for s, i in sorted(a.items()) for x in (F.lit(i), F.lit(s))])
        end_id, start_id = a[END], a[START]
        chars = F.regexp_extract_all(F.lower(F.col(prefix)), F.lit("(?s)(.)"), 1)
        known = F.filter(F.transform(chars, lambda c: F.element_at(lookup, c)), lambda i: i.isNotNull())
        limit = F.greatest(F.col(max_length) - 1, F.lit(0))
        # a sequence down from 1 would not be empty
        state = prompts.where(F.col(n_words) >= 1).select(
            prompt_id, max_length, temperature,
            F.explode(F.sequence(F.lit(1), F.col(n_words))).alias("sample"),
            F.slice(known, 1, limit).alias("word"))
        state = state.withColumn("done", F.size("word") >= limit)
        spark = prompts.sparkSession
        rounds = prompts.agg(F.max(max_length)).first()[0] or 0
        anywhere = self.dist.where("order = 0").select("dist").scalar()
        finished = None
        for step in range(int(rounds)):
            open_ = state.where(~F.col("done"))
            closed = state.where(F.col("done"))
            finished = closed if finished is None else finished.unionByName(closed)
            if open_.isEmpty():
                state = open_
                break
            hist = F.concat(F.array_repeat(F.lit(start_id), F.lit(self.k)), F.array(F.lit(start_id)), F.col("word"))
            ctx = F.slice(hist, -self.k, self.k)
            cand = open_.withColumn("_ctx", ctx).withColumn("_h", F.explode(self._lookup_keys(F.col("_ctx"), start_id))).where("_h.order > 0")
            cand = cand.select(*open_.columns, F.col("_h.key").alias("key"), F.col("_h.order").alias("order"))
            matched = cand.join(self.dist.select("key", "order", "dist"), ["key", "order"], "inner")
            best = matched.groupBy(prompt_id, "sample").agg(F.max_by("dist", "order").alias("dist"))
            step_rows = open_.join(best, [prompt_id, "sample"], "left").withColumn("dist", F.coalesce("dist", anywhere))
            weights = F.transform("dist", lambda e: F.pow(e["count"].cast("double"), 1.0 / F.col(temperature)))
            total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
            cum = F.transform(weights, lambda w, i: F.aggregate(F.slice(weights, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x))
            u = uniform(seed, f"generate_step_{step}", prompt_id, "sample") * total
            pick_pos = F.array_position(F.transform(cum, lambda c: c >= u), True)
            pick = F.when(pick_pos > 0, F.get(F.col("dist"), (pick_pos - 1).cast("int"))["target"]).otherwise(F.lit(end_id))
            step_rows = step_rows.withColumn("_next", F.when(F.col("dist").isNull(), F.lit(end_id)).otherwise(pick))
            step_rows = step_rows.withColumn("word", F.when(F.col("_next") == end_id, F.col("word")).otherwise(
                F.concat(F.col("word"), F.array(F.col("_next")))))
            step_rows = step_rows.withColumn("done", (F.col("_next") == end_id) | (F.size("word") >= F.greatest(F.col(max_length) - 1, F.lit(0))))
            state = cut_lineage(step_rows.select(*open_.columns))
        finished = state if finished is None else finished.unionByName(state)
        word = F.array_join(F.transform("word", lambda i: F.element_at(inverse, i)), "")
        return finished.select(prompt_id, F.col("sample").cast("int"), word.alias("word"))

    def _lookup_keys(self, ctx: Column, start_id: int) -> Column:
        """History keys for a generation context: drop the padding before its last ``^``, then
        all suffixes (longest first) of what remains."""
        k = self.k
        last_start = F.aggregate(F.sequence(F.lit(1), F.lit(k)), F.lit(0),
                                 lambda acc, i: F.when(F.get(ctx, i - 1) == start_id, i).otherwise(acc))
        anchored = F.when(last_start > 0, F.slice(ctx, last_start, k - last_start + 1)).otherwise(ctx)
        n = F.size(anchored)
        return F.transform(F.sequence(n, F.lit(0), F.lit(-1)), lambda j: F.struct(
            j.alias("order"),
            _key(F.when(j > 0, F.slice(anchored, n - j + 1, j)).otherwise(F.array().cast("array<int>"))).alias("key")))
