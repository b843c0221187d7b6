"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and digits or signs that
stand for letters become plain letters. An Aho-Corasick automaton then finds every lexicon entry
in one pass. An entry is the start of a word; it adds its weight unless it lies in an exception
phrase, and the sum is normalised by the text's length.

The lexicon is learned from labelled documents. An entry's weight is the log-odds of the contexts
it stands in, each context (the word before it) counted once: a word that is frequent only because
one toxic document was copied many times has few contexts and earns no weight.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import join_small, map_rows, stored, text_rows

# Letters of other alphabets that look like Latin ones, and digits and signs used as letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "ј": "j", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
    "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOK_ALIKES)
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """The text's words in plain letters, with one blank before each and one at the end."""
    return f" {_NOT_LETTERS.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class ToxicityModel:
    """``entries``: word start to weight. ``exceptions``: phrases in which entries don't count."""

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 4.0
    offset: float = -3.0


def _evidence(model: ToxicityModel):
    """A function from text to its summed weight, normalised by length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in model.entries.items():
        automaton.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in model.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    automaton.make_automaton()

    def of(text: str | None) -> float:
        folded = fold(text)
        if not automaton:
            return 0.0
        hits: dict[int, float] = {}
        spared: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, weight))
        if spared:
            inside = np.zeros(len(folded) + 1, np.int32)
            for start, end in spared:
                inside[start] += 1
                inside[end] -= 1
            covered = np.cumsum(inside) > 0
            hits = {at: w for at, w in hits.items() if not covered[at]}
        return float(np.log1p(sum(hits.values()) / np.sqrt(max(1, folded.count(" ") - 1))))

    return of


def _scorer(model: ToxicityModel):
    evidence = _evidence(model)
    return lambda text: float(1 / (1 + np.exp(-(model.slope * evidence(text) + model.offset))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from its whole text alone.

    Null and empty texts get the score of a text without hits. Repeated rows are scored each for
    itself; other columns are ignored; an empty table gives no rows.
    """
    rows = text_rows(docs)
    return map_rows(rows, "doc_id long, score double",
                    lambda: (lambda score: lambda doc_id, text: (doc_id, score(text)))(_scorer(model)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns unchanged."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = _scorer(model)
        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype=float)

    return docs.where(score(F.col("text").cast("string")) < threshold)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 8_000, least_contexts: int = 8, least_weight: float = 2.5,
    most_entries: int = 5_000,
) -> ToxicityModel:
    """Learn entries, exceptions and the score's scale from ``docs`` and their ``labels``.

    A phrase of a word and an entry is an exception if ``least_contexts`` places hold it and none of
    them is toxic. ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). The fit uses about
    ``most_rows`` of its rows, drawn by a hash of ``doc_id``, and the whole texts of these; rows
    without a label, id or text are left out. Without a toxic row the model has no entries and scores every text low.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, most_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = stored(join_small(text_rows(docs), stored(known, "labels"), ["doc_id"]).dropna(), "labelled")

    folded = F.lower("text")
    folded = F.translate(folded, "".join(LOOK_ALIKES), "".join(LOOK_ALIKES.values()))
    words = F.filter(F.split(F.regexp_replace(folded, r"[^\p{L}]+", " "), " "), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(
        F.when(i > 0, F.element_at(F.col("words"), i)).otherwise("").alias("before"), w.alias("word")))
    contexts = stored(
        rows.select("toxic", words.alias("words"))
        .select("toxic", F.explode(pairs).alias("p"))
        .groupBy("toxic", "p.before", "p.word").agg(F.count("*").alias("times")), "toxic-contexts")
    by_word = contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    starts = F.transform(F.sequence(F.lit(3), F.least(F.greatest(F.length("word"), F.lit(3)), F.lit(10))),
                         lambda n: F.substring("word", F.lit(1), n))
    by_start = (
        by_word.select(F.explode(F.array_distinct(starts)).alias("entry"), "bad", "good")
        .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    sums = contexts.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    if not sums["bad"] or sums["bad"] == sums["all"]:
        return ToxicityModel({}, ())
    weight = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) - F.log(F.lit(sums["bad"] / (sums["all"] - sums["bad"])))
    found = (
        by_start.withColumn("weight", weight)
        .where((F.col("bad") >= least_contexts) & (F.col("weight") >= least_weight))
        .orderBy(F.desc("bad"), "entry").limit(most_entries).collect()
    )
    contexts_of = {row["entry"]: row["bad"] for row in found}
    # "tra" says no more than "trash" if nearly all words that start so are the same
    vague = {entry[:-1] for entry, n in contexts_of.items() if n >= 0.9 * contexts_of.get(entry[:-1], n + n)}
    entries: dict[str, float] = {}
    for row in sorted((r for r in found if r["entry"] not in vague), key=lambda r: len(r["entry"])):
        # a longer start adds nothing where a shorter one is as telling
        shorter = max((entries.get(row["entry"][:n], 0.0) for n in range(3, len(row["entry"]))), default=0.0)
        if row["weight"] > shorter + 1:
            entries[row["entry"]] = float(row["weight"])

    hit = F.lit(False)
    if entries:
        hit = F.col("word").rlike("^(" + "|".join(map(re.escape, sorted(entries))) + ")")
    spared = (
        contexts.where(hit & (F.col("before") != ""))
        .groupBy("before", "word").agg(F.max("toxic").alias("bad"), F.sum("times").alias("times"))
        .where((F.col("bad") == 0) & (F.col("times") >= least_contexts)).orderBy("before", "word").limit(most_entries).collect()
    )
    model = ToxicityModel(entries, tuple(f"{r['before']} {r['word']}" for r in spared))

    evidence = map_rows(rows.select("text", "toxic"), "x double, toxic int",
                        lambda: (lambda of: lambda text, toxic: (of(text), toxic))(_evidence(model)))
    pairs_seen = evidence.collect()  # two numbers for each of the sampled rows
    slope, offset = _fit_scale(np.array([r["x"] for r in pairs_seen]), np.array([r["toxic"] for r in pairs_seen], float))
    return ToxicityModel(model.entries, model.exceptions, slope, offset)


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression with one variable and a slight pull to 0, by Newton's method."""
    design, theta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (p - y) + 1e-3 * theta
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), gradient)
        theta = theta - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])
