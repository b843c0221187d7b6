"""Finds licences in texts: notice phrases and identifier tags.

One Aho-Corasick automaton finds the phrases, as consecutive words, and the places of identifier
tags. What follows a tag is a licence expression; a shunting-yard parser orders its operators and
the expression is then evaluated: ``or`` leaves the choice, so it counts the lightest duty, ``and``
the heaviest, and ``with`` names an exception, which halves it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import map_rows, text_rows

# Phrases that mark a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further phrases, each with its label.
MORE_PHRASES = {
    "affero general public license": "agpl", "lesser general public license": "lgpl", "bsd license": "bsd",
    "mozilla public license": "mpl", "eclipse public license": "epl", "isc license": "isc",
    "cc by": "cc-by", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How much a licence asks of those who use the text, from 0 (nothing) to 1 (may not be used).
DUTIES = {
    "cc0": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "apache": 0.25, "cc-by": 0.3, "mpl": 0.5, "epl": 0.5,
    "lgpl": 0.6, "cc-by-sa": 0.7, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 0.9, "proprietary": 1.0,
}
UNKNOWN_DUTY = 0.5
OPERATORS = {"or": 1, "and": 2, "with": 3}

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_TAG_IN_TEXT = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_VERSION = re.compile(r"[ -]?v?[0-9][0-9.]*\+?$|-.*")


def label_of(identifier: str) -> str | None:
    """``GPL-3.0-or-later`` and ``GPLv3`` give ``gpl``, and a ``LicenseRef-`` name stays as it is.
    Other words name no licence and give None."""
    name = identifier.lower()
    if name.startswith("licenseref-"):
        return name
    known = (label for label in sorted(DUTIES, key=len, reverse=True) if name.startswith(label))
    return next((label for label in known if name == label or _VERSION.fullmatch(name, len(label))), None)


def _is_exception(name: str) -> bool:
    return "-exception" in name.lower() or name.lower().endswith("-note")


def to_postfix(expression: str) -> list[str]:
    """The expression's names and operators in evaluation order (shunting yard).

    Reading ends where the text stops being an expression, as prose may follow it on the line.
    """
    output: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        token = token.rstrip(".")  # the end of a sentence
        word = token.lower()
        if token == "(" and operand_next:
            stack.append(token)
        elif token == ")" and not operand_next and "(" in stack:
            while (top := stack.pop()) != "(":
                output.append(top)
        elif word in OPERATORS and not operand_next:
            while stack and stack[-1] != "(" and OPERATORS[stack[-1]] >= OPERATORS[word]:
                output.append(stack.pop())
            stack.append(word)
            operand_next = True
        elif operand_next and (_is_exception(token) if stack and stack[-1] == "with" else label_of(token)):
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next:  # an operator at the end has nothing to work on
        while stack and stack.pop() == "(":
            pass
    return output + [s for s in reversed(stack) if s != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The labels that the expression names, and the duty that it leaves."""
    labels: set[str] = set()
    values: list[tuple[str, float]] = []
    for token in to_postfix(expression):
        if token in OPERATORS:
            (right, b), (left, a) = values.pop(), values.pop()
            values.append((left, {"or": min(a, b), "and": max(a, b), "with": a / 2}[token]))
            if token == "with":
                labels.discard(right)
        else:
            label = label_of(token) or token.lower()
            labels.add(label)
            values.append((label, DUTIES.get(label, UNKNOWN_DUTY)))
    return labels, max((v for _, v in values), default=0.0)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document, from its whole text.

    ``n_words``, ``places`` (label and first word of each of :data:`PHRASES`, words from 0, in
    order), ``labels`` (all that was found, sorted) and ``duty`` (the heaviest, 0 without a find). A
    phrase inside a longer one, as in "lesser general public license", adds no duty of its own.
    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z in
    lower case. Null texts count as empty; repeated rows are searched each for itself; other
    columns are ignored; an empty table gives no rows.
    """

    def make():
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for phrase in [*PHRASES, *MORE_PHRASES, TAG]:
            automaton.add_word(f" {phrase} ", phrase)
        automaton.make_automaton()

        def find(doc_id: int | None, text: str | None) -> tuple:
            words = (text or "").encode().translate(_WORDS).split()
            joined = f" {b' '.join(words).decode()} "
            places, labels, duties, word, counted = [], set(), [0.0], 0, 0
            tagged = False
            # of phrases that start together, the longest comes first
            hits = sorted((end - len(phrase) - 1, -end, phrase) for end, phrase in automaton.iter(joined))
            covered = 0
            for start, before, phrase in hits:
                word += joined.count(" ", counted, start)
                counted = start
                if phrase == TAG:
                    tagged = True
                    continue
                label = PHRASES.get(phrase) or MORE_PHRASES[phrase]
                part_of_longer, covered = -before <= covered, max(covered, -before)
                if phrase in PHRASES:
                    places.append((label, word))
                    labels.add(label)
                if not part_of_longer:
                    labels.add(label)
                    duties.append(DUTIES[label])
            for m in _TAG_IN_TEXT.finditer(text) if tagged else ():
                named, duty = evaluate(m[1])
                labels |= named
                duties.append(duty)
            return doc_id, len(words), places, sorted(labels), max(duties)

        return find

    rows = text_rows(docs)
    return map_rows(rows, "doc_id long, n_words long, places array<struct<label:string,word:long>>,"
                          " labels array<string>, duty double", make)
