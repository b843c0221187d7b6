"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments between words, and a segment tree holds each segment's characters and
tokens with their sums above. An edit finds its segments by the character sums; only these are
encoded again, joined with a neighbour where the edit leaves no safe cut between them, and the sums
on the way to the root are corrected.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import map_rows, text_rows
from labelkit.llm.encoding import CHUNK, text_encoder

TREE = "chars array<int>, tokens array<int>"


def _safe_cut(before: str, after: str) -> bool:
    """Tokens never reach from a visible character over following white space."""
    return bool(before) and bool(after) and not before[-1].isspace() and after[0] in " \n\t"


class TokenTree:
    """Sums over the segments of one text; node 1 is the root and node i has 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, encoder, segment: int = 512) -> TokenTree:
        words = CHUNK.findall(text)
        ids = encoder.chunk_ids(words)
        if ids is None:  # with unusual white space only some cuts are safe
            words = re.split(r"(?<=\S)(?=[ \n\t])", text)
        ends = np.cumsum(list(map(len, words)) or [0])
        starts = [0]  # of the segments, as numbers of words
        while (following := int(np.searchsorted(ends, segment + (ends[starts[-1] - 1] if starts[-1] else 0))) + 1) < len(words):
            starts.append(following)
        parts = np.diff(ends[[*(i - 1 for i in starts[1:]), -1]], prepend=0)
        if ids is None:
            counts = [len(encoder.encode("".join(words[a:b]))) // 4 for a, b in zip(starts, [*starts[1:], None])]
        else:
            counts = np.add.reduceat(np.array(list(map(len, ids)) or [0]) // 4, starts)
        leaves = 1 << (len(parts) - 1).bit_length()
        chars, tokens = np.zeros(2 * leaves, np.int32), np.zeros(2 * leaves, np.int32)
        chars[leaves : leaves + len(parts)], tokens[leaves : leaves + len(parts)] = parts, counts
        for i in range(leaves - 1, 0, -1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node - self.leaves, start

    def put(self, segment: int, chars: int, tokens: int) -> None:
        node = segment + self.leaves
        more_chars, more_tokens = chars - int(self.chars[node]), tokens - int(self.tokens[node])
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, length: int, new: str, encoder) -> tuple[str, int]:
        """Replace ``length`` characters of ``text`` from ``start``; returns the text and how many
        characters were encoded again."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(length, 0), len(text))
        after = text[:start] + new + text[stop:]
        first, left = self.find(start)
        last, right = self.find(max(stop - 1, start))
        right += int(self.chars[last + self.leaves])
        grown = len(after) - len(text)
        while left > 0 and not _safe_cut(after[left - 1 : left], after[left : left + 1]):
            first, left = self.find(left - 1)
        while right < len(text) and not _safe_cut(after[right + grown - 1 : right + grown], after[right + grown : right + grown + 1]):
            last, begins = self.find(right)
            right = begins + int(self.chars[last + self.leaves])
        region = after[left : right + grown]
        for segment in range(first + 1, last + 1):
            if self.chars[segment + self.leaves] or self.tokens[segment + self.leaves]:
                self.put(segment, 0, 0)
        self.put(first, len(region), len(encoder.encode(region)) // 4)
        return after, len(region)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the segment tree (``chars``, ``tokens``) of every whole text.

    Null texts count as empty. Repeated rows are counted each for itself; other columns are
    ignored; an empty table gives no rows.
    """

    def make():
        encoder = text_encoder(tokenizer_file)

        def count(doc_id: int | None, text: str | None) -> tuple:
            tree = TokenTree.of(text or "", encoder)
            return doc_id, int(tree.tokens[1]), tree.chars, tree.tokens

        return count

    rows = text_rows(docs)
    return map_rows(rows, f"doc_id long, n_tokens long, {TREE}", make)


def recount_tokens(docs: DataFrame, counts: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Counts after ``edits``, from the trees in ``counts`` and the unedited ``docs``.

    ``edits`` holds ``doc_id``, ``step`` (order within the document), ``start`` and ``length`` in
    characters of the text as the steps before left it, and ``new``, the text to put there (null:
    nothing). Places beyond the end mean the end; edits of unknown documents are ignored.

    Returns per edited document ``doc_id``, ``n_tokens``, ``n_encoded`` (characters that were
    encoded again) and the new tree. ``doc_id`` must be unique in ``docs`` and ``counts``; rows
    without one are left out. The edits of one document are applied together in one task.
    """

    def make():
        encoder = text_encoder(tokenizer_file)

        def recount(doc_id: int, text: str | None, chars: list[int], tokens: list[int], steps: list[dict]) -> tuple:
            text, tree, encoded = text or "", TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32)), 0
            for step in steps:
                text, n = tree.edit(text, step["start"] or 0, step["length"] or 0, step["new"] or "", encoder)
                encoded += n
            return doc_id, int(tree.tokens[1]), encoded, tree.chars, tree.tokens

        return recount

    places = (F.least(F.col(c).cast("long"), F.lit(2**31 - 1)).cast("int").alias(c) for c in ("start", "length"))
    step = F.struct("step", *places, "new")
    by_doc = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.array_sort(F.collect_list(step)).alias("steps"))
    texts = text_rows(docs)
    rows = texts.join(counts.select("doc_id", "chars", "tokens"), "doc_id").join(by_doc, "doc_id")
    return map_rows(rows.select("doc_id", "text", "chars", "tokens", "steps"),
                    f"doc_id long, n_tokens long, n_encoded long, {TREE}", make)
