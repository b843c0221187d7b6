"""Next-character modelling and word generation jobs over the raw word files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.functions.core import uniform
from labelkit.operators import text
from labelkit.operators.charmodel import NextCharModel, compare_context_sizes
from labelkit.operators.sampling import split_random
from labelkit.plans.words import word_lines
from labelkit.sources.tables import cut_lineage, read_table, scratch_path

SEED = 42
WINDOW_KEYS = ("file_name", "line_no", "position")


def _fit_windows(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = SEED):
    words = text.extract_words(word_lines(spark, tables_dir))
    alphabet = text.alphabet_map(text.char_vocabulary(words))
    windows = text.context_windows(words, alphabet, k)
    windows = windows.withColumn("_held_out", uniform(seed, "next_char_holdout", *WINDOW_KEYS) >= 0.9)
    return alphabet, windows


def next_char_model(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """Fit on 90% of the windows (hashed choice) and predict the next character of the rest."""
    alphabet, windows = _fit_windows(spark, tables_dir, k, seed)
    model = NextCharModel.fit(windows.where(~F.col("_held_out")), alphabet, k)
    held = windows.where(F.col("_held_out")).drop("_held_out")
    return model.predict(held, list(WINDOW_KEYS)).select(*WINDOW_KEYS, "target", "prediction")


def prompted_word_generation(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """``n_words`` generated words for every prompt, from a model fitted on the word files."""
    alphabet, windows = _fit_windows(spark, tables_dir, k, seed)
    model = NextCharModel.fit(windows.where(~F.col("_held_out")), alphabet, k)
    prompts = read_table(spark, tables_dir, "prompts")
    return model.generate(prompts, seed)


def generation_temperature_report(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """How original the generated words are at each temperature: how many there are, how many distinct
    ones, how many the word files already hold, and their mean length.

    Equal words are counted before they meet the distinct words of the corpus.
    """
    prompts = read_table(spark, tables_dir, "prompts").select("prompt_id", "temperature")
    made = cut_lineage(prompted_word_generation(spark, tables_dir, seed=seed)).join(prompts, "prompt_id")
    made = made.groupBy("temperature", "word").agg(F.count(F.lit(1)).alias("n"))
    corpus = text.extract_words(word_lines(spark, tables_dir)).where(F.col("word") != "").select("word").distinct()
    made = made.join(corpus.withColumn("known", F.lit(True)), "word", "left")
    report = made.groupBy("temperature").agg(
        F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words"), F.sum(F.when(F.col("known"), F.col("n"))).alias("known_words"),
        (F.sum(F.col("n") * F.length("word")) / F.sum("n")).alias("mean_length"))
    asked = prompts.groupBy("temperature").agg(F.count(F.lit(1)).alias("prompts"))
    return asked.join(report, "temperature", "left").fillna(0, ["words", "distinct_words", "known_words"]).select(
        "temperature", "prompts", "words", "distinct_words", "known_words", "mean_length")


def context_size_comparison(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Which context size predicts unseen words best: 1, 2 or 4 characters.

    A tenth of the distinct words that are long enough for a window is set aside, with all their
    occurrences. Equal words are counted first and cut into windows once.
    """
    words = cut_lineage(text.extract_words(word_lines(spark, tables_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    alphabet = text.alphabet_map(text.char_vocabulary(words))
    long_enough = words.where(F.length("word") > 4).withColumn("_u", uniform(seed, "context_size_words", "word"))
    split = split_random(long_enough, "_u", ["word"], 0.1).withColumn("held_out", F.col("split") == "test")
    windows = text.context_windows(split, alphabet, 4, keys=("held_out", "n"))
    return compare_context_sizes(windows, len(alphabet))


def word_generation(spark: SparkSession, tables_dir: str, start: str = "t", samples: int = 5,
                    max_length: int = 10, temperature: float = 0.8, seed: int = SEED,
                    model_path: str | None = None) -> DataFrame:
    """Five words from one word file, starting with ``t``, of at most nine characters.

    The file is the first (by name) whose format has a word column. The context size is 4,
    or 2 or 1 when no word is long enough. The fitted model is saved with its alphabet and
    reloaded before sampling.
    """
    lines = word_lines(spark, tables_dir)
    formats = text.file_formats(lines).where(F.col("word_column").isNotNull())
    chosen = formats.agg(F.min("file_name")).first()[0]
    if chosen is None:
        raise ValueError("no word file has a word column")
    words = text.extract_words(lines.where(F.col("file_name") == chosen))
    k = text.choose_context_size(words).first()["context_size"]
    if k is None:
        raise ValueError(f"no word of {chosen!r} is long enough for any context size")
    alphabet = text.alphabet_map(text.char_vocabulary(words))
    model = NextCharModel.fit(text.context_windows(words, alphabet, k), alphabet, k)
    path = model_path or scratch_path(spark, "next-char-model")
    model.save(path)
    model = NextCharModel.load(spark, path)
    prompt = spark.createDataFrame([(1, start, max_length, temperature, samples)],
                                   "prompt_id long, prefix string, max_length int, temperature double, n_words int")
    return model.generate(prompt, seed).select("sample", "word")
