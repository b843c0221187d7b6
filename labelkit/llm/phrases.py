"""Phrases whose words occur together more often than their parts would alone.

Only the longest windows are counted: at every word, that word and the ones that follow it in its
piece of text, padded at the piece's end. Summing these counts by ever shorter prefixes of the
window gives the counts of all shorter phrases and of single words, which are never counted apart.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.llm.common import join_small, join_uneven, stored

# A-Z become a-z, tabs blanks, and the marks that end a piece a byte that no UTF-8 text holds.
MARKS, END = b".,;:!?\n\x0b\x0c\r", b"\xff"
FOLD = bytes.maketrans(MARKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(MARKS) + b" abcdefghijklmnopqrstuvwxyz")
COUNT = "decimal(13,0)"  # a million times the square of such a count still fits Spark's widest decimal


class _Numbers(dict):
    """Numbers words in order of appearance; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_windows(docs: DataFrame, longest: int, frequent: set[tuple[str, str]] = frozenset(), chunk_words: int = 600_000) -> DataFrame:
    """Counted windows of up to ``longest`` words that begin with one word: ``first`` names this word and
    its language (null: ``und``), and ``rest`` has one line per window, with its count and then its
    other words, each after a blank.

    Each task counts only the longest windows, about ``chunk_words`` words at a time, and sums them
    by ever shorter prefixes; a window can so come up several times. Windows that begin with a word
    in ``frequent`` are dealt to many values of ``first``, by their second word.
    """
    columns = [f"w{k}" for k in range(1, longest + 1)]

    def count(langs: list[tuple[str, int]], numbers: _Numbers, ids: array) -> Iterator[pa.RecordBatch]:
        names = sorted({lang for lang, _ in langs})
        of_text = np.array([names.index(lang) for lang, _ in langs], np.int32)
        table = {"lang": np.repeat(of_text, np.diff([end for _, end in langs], prepend=0))}
        lead = first = np.frombuffer(ids, np.int32)
        for k, name in enumerate(columns):
            table[name] = lead
            lead = np.where(lead == 0, 0, np.append(first[k + 1 :], np.zeros(k + 1, np.int32)))
        table = pa.table({**table, "f": np.ones(len(first), np.int64)}).filter(pa.array(first != 0))

        spread = np.zeros((len(names), len(numbers)), bool)
        for lang, word in frequent:
            if lang in names and word.encode() in numbers:
                spread[names.index(lang), numbers[word.encode()]] = True
        deal = np.array([0, *(zlib.crc32(word) % 1024 for word in list(numbers)[1:])], np.int32)
        words = pa.array([b"", *list(numbers)[1:]], pa.binary()).cast(pa.string())
        keys, lines = [], []
        for length in range(longest, 0, -1):
            prefix = columns[:length]
            table = table.group_by(["lang", *prefix], use_threads=False).aggregate([("f", "sum")]).rename_columns(["lang", *prefix, "f"])
            whole = table.filter(pa.array(table[prefix[-1]].to_numpy() != 0))  # padded ones only count for shorter ones
            part = np.where(spread[whole["lang"], whole["w1"]], deal[whole["w2"]], 0) if length > 1 else np.zeros(len(whole), np.int32)
            keys.append(pa.table({"lang": whole["lang"], "w1": whole["w1"], "part": part.astype(np.int32)}))
            lines.append(pc.binary_join_element_wise(whole["f"].combine_chunks().cast(pa.string()),
                                                     *(words.take(whole[c].combine_chunks()) for c in prefix[1:]), " "))
        keys = pa.concat_tables(keys)
        order = np.lexsort([keys[name].to_numpy() for name in ("part", "w1", "lang")])
        keys, lines = keys.take(order), pa.concat_arrays(lines).take(pa.array(order))
        starts = np.flatnonzero(np.append(True, np.logical_or.reduce([np.diff(key) != 0 for key in keys.columns])))
        rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines), "\n")
        lang, word, part = (key.combine_chunks().take(pa.array(starts)) for key in keys.columns)
        first = pc.binary_join_element_wise(words.take(word), part.cast(pa.string()), pa.array(names).take(lang), " ")
        yield from pa.table([first, rest], names=["first", "rest"]).to_batches(max_chunksize=10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, numbers, ids = [], _Numbers({END: 0}), array("i")
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                text, start = text.as_buffer().to_pybytes().translate(FOLD), 0
                while start < len(text):
                    stop = text.find(END, start + 4_000_000) + 1 or len(text)  # very long texts in parts
                    words = text[start:stop].replace(END, b" \xff ").split()
                    ids.extend(map(numbers.__getitem__, words))
                    ids.append(0)
                    langs.append((lang, len(ids)))
                    start = stop
                    if len(ids) >= chunk_words:
                        yield from count(langs, numbers, ids)
                        langs, numbers, ids = [], _Numbers({END: 0}), array("i")
        if len(numbers) > 1:
            yield from count(langs, numbers, ids)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "first string, rest string")


def _opened(windows: DataFrame) -> DataFrame:
    """One row per line of ``rest``: ``words`` (each after a blank) and the count ``f``."""
    lines = windows.select("first", F.explode(F.split("rest", "\n")).alias("line"))
    number = F.substring_index("line", " ", 1)
    return lines.select("first", F.substr("line", F.length(number) + 1).alias("words"), number.cast("long").alias("f"))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` (words joined by a blank), ``length`` and ``f`` of every phrase of up to
    ``longest`` words that occurs ``least`` times, and each language's word count as the phrase of length 0.

    Windows are dealt by their first word, so the sums over all longer prefixes are complete where
    they are made, and only frequent phrases travel on. First words of over a thousandth of a sample's
    words, a thousand at most, are also dealt by the second word; the sample decides nothing else.
    """
    name = F.split("first", " ", 3)
    key = [name[2].alias("lang"), name[0].alias("w1")]
    sample = _opened(word_windows(docs.sample(0.01, seed=1), 1)).groupBy(*key).agg(F.sum("f").alias("f"))
    sample = stored(sample, "sampled-words")
    at_least = (sample.agg(F.sum("f")).first()[0] or 0) // 1000
    frequent = {(row["lang"], row["w1"]) for row in sample.where(F.col("f") > at_least).collect()}

    windows = _opened(word_windows(docs, longest, frequent).repartition("first"))
    sums = windows.groupBy("first", "words").agg(F.sum("f").alias("f")).where((F.col("words") == "") | (F.col("f") >= least))
    phrases = sums.select(key[0], F.concat(name[0], "words").alias("phrase"), "f")
    counts = phrases.rollup("lang", "phrase").agg(F.sum("f").alias("f"), F.sum(F.when(~F.contains("phrase", F.lit(" ")), F.col("f"))).alias("n"))
    length = F.coalesce(F.size(F.split("phrase", " ")), F.lit(0))
    return counts.where(F.col("lang").isNotNull()).select(
        "lang", F.coalesce("phrase", F.lit("")).alias("phrase"), F.when(F.col("phrase").isNull(), 0).otherwise(length).alias("length"),
        F.when(F.col("phrase").isNull(), F.col("n")).otherwise(F.col("f")).alias("f")).where((F.col("f") >= least) | (F.col("length") == 0))


def _words(phrase: Column, first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def floored_score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole * whole / (left * right)), exact for counts of up to 13 digits."""
    a, b, c = (count.cast(COUNT) for count in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, b * c)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words that occur ``least`` times or more.

    A phrase cut in two scores floor(1,000,000 * a * a / (l * r)), from the occurrences of the whole
    (``a``) and of both parts (``l``, ``r``); its lowest-scoring cut counts, of equal ones the first.
    Phrases that lie within a longer frequent one at least half of the time are left out. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; equal scores rank by ``a``, then by phrase.

    Words end at blanks and tabs, pieces at punctuation and line breaks; A-Z count as lower case. Null
    texts have no words, a null ``lang`` counts as ``und``, repeated rows count each time, other columns
    are ignored, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    candidates = counts.where("length > 1")
    parts = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), "f")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = stored(cuts.select("lang", "phrase", "cut", F.col("f").alias("a"), _words(F.col("phrase"), F.lit(1), F.col("cut")).alias("left"),
                              _words(F.col("phrase"), F.col("cut") + 1, F.col("length")).alias("right")), "phrase-cuts")
    cuts = stored(join_uneven(cuts, parts.withColumnsRenamed({"part": "left", "f": "l"}), ["lang", "left"]), "phrase-cuts")
    cuts = join_uneven(cuts, parts.withColumnsRenamed({"part": "right", "f": "r"}), ["lang", "right"])
    score = floored_score(F.col("a"), F.col("l"), F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    # a phrase lies within a longer one wherever one of that one's shorter runs of words equals it
    inner = candidates.where("length > 2").select("lang", F.col("f").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("length") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("length") - n + 1), lambda i: _words(F.col("phrase"), i, n))))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))
    kept = kept.select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    # the best of each of many parts first, so that no task sorts a whole language
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    rank = F.row_number()
    kept = kept.withColumn("part", part).withColumn("rank", rank.over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", rank.over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = stored(counts.where("length = 0").select("lang", F.col("f").alias("n")), "word-totals")
    return join_small(kept, totals, ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
