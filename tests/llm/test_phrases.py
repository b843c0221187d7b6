"""Phrases that hold together, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from labelkit.llm.phrases import collocations


def ranked(texts, langs, longest, least, top):
    f, n, found = Counter(), Counter(), set()
    for text, lang in zip(texts, langs):
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    by_lang = defaultdict(list)
    for (lang, words), a in frequent.items():
        covered = any(g == lang and len(w) > len(words) and 100 * b >= 50 * a and f" {' '.join(words)} " in f" {' '.join(w)} "
                      for (g, w), b in frequent.items())
        if not covered:
            score, k = min((10**6 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words)))
            by_lang[lang].append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    for lang, rows in by_lang.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return found


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 3, 40), (2, 2, 5)])
def test_phrases_match_plain_counting(corpus, odd_texts, longest, least, top):
    draw = random.Random(8)
    words = ["the", "The", "new", "york", "times", "é", "of", "a\x1cb", "x" * 400]
    texts = [" ".join(draw.choices(words, weights=[9, 3, 4, 4, 4, 2, 6, 1, 1], k=draw.randint(0, 30))) + draw.choice(".;\n\t ") for _ in range(150)]
    texts = [t + "new york times, " * draw.randint(0, 2) for t in texts] + odd_texts
    langs = [draw.choice(["en", "de", None, "und"]) for _ in texts]
    found = collocations(corpus(texts, langs=langs), longest, least, top).collect()
    assert {tuple(r) for r in found} == ranked(texts, langs, longest, least, top)


def test_large_counts_stay_exact(spark):
    """Products of counts beyond 64 bits."""
    from pyspark.sql import functions as F

    from labelkit.llm.phrases import floored_score

    a, left, right = 8_999_999_999_989, 9_000_000_000_011, 8_999_999_999_999
    row = spark.range(1).select(floored_score(F.lit(a), F.lit(left), F.lit(right)).alias("score")).first()
    assert row["score"] == 10**6 * a * a // (left * right)


def test_no_documents(corpus):
    assert collocations(corpus([])).count() == 0
