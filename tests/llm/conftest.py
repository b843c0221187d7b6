"""Small corpora with the odd rows that every corpus operator must take."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, cell int, score double"


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a table of documents from texts, with further columns whose names operators use too."""

    def make(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        ids, langs, sources = ids or range(n), langs or ["en"] * n, sources or ["web"] * n
        rows = [(i, t, g, s, len(t or ""), 7, "x", 3, 0.5) for i, t, g, s in zip(ids, texts, langs, sources)]
        return spark.createDataFrame(rows, DOCS)

    return make


# Invented texts: null, empty, white space of all kinds, signs, other scripts and very long ones.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "Word word WORD", "a  b \n\n c\r\n d", "tabs\tand\x0bmore\x0c end ", "don't 'S it's",
    "é é ÀÉ Σς ΑΣ ΑΣ", "\x1cunit\x1d sep", "日本語 テキスト\n中文", "🙂🙂 🙂!", "no break　wide", "### $$$ !!! ...",
    "<|endoftext|> in text", "x" * 3000, "long text, " * 3000, "word", "\x00 zero \x00",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
