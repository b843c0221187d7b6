"""Fast exact encoding of whole texts with a saved tokenizer.

Both kinds of tokenizer used here (byte-level pairs and word-end pairs) never join text across
the start of a run of white space. A text is therefore the sum of its chunks, each an optional
run of white space and the word after it. Most chunks repeat, so each task keeps the ids of the
chunks that it has met and only hands new ones to the tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np

CHUNK = re.compile(r"[ \n\t]*[^ \n\t]+|[ \n\t]+")
# White space of any other kind can join with a neighbouring blank; such texts are encoded whole.
OTHER_SPACE = re.compile(r"[\r\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]")


class TextEncoder:
    """Turns texts into token ids, as little-endian unsigned 32-bit integers in one ``bytes``.

    Chunks met lately are known; those not met again while half of ``most_chunks`` others came are
    forgotten. The ids do not depend on it.
    """

    def __init__(self, tokenizer_file: str, most_chunks: int = 400_000, longest_chunk: int = 64):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.most_chunks, self.longest_chunk = most_chunks, longest_chunk
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # a token is spelled with one letter per byte, and maybe the mark of a word's end
        self.drops_space = any(token.endswith("</w>") for token in vocabulary)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token.removesuffix("</w>") if self.drops_space else token)

    def encode(self, text: str) -> bytes:
        ids = self.chunk_ids(CHUNK.findall(text))
        return self._ids([text])[0] if ids is None else b"".join(ids)

    def chunk_ids(self, chunks: list[str]) -> list[bytes] | None:
        """The ids of each chunk of a text, or None if the text must be encoded whole."""
        ids = list(map(self.known.get, chunks))
        if None not in ids:
            return ids
        missing = {chunk for chunk, known in zip(chunks, ids) if known is None}
        found = {chunk: self.older[chunk] for chunk in missing if chunk in self.older}
        fresh = missing.difference(found)
        if any(map(OTHER_SPACE.search, fresh)):
            return None
        found |= self._learn(fresh)
        if len(self.known) + len(found) > self.most_chunks // 2:
            self.known, self.older = {}, self.known
        self.known.update((chunk, known) for chunk, known in found.items() if len(chunk) <= self.longest_chunk)
        return [found[chunk] if known is None else known for chunk, known in zip(chunks, ids)]

    def _learn(self, fresh: set[str]) -> dict[str, bytes]:
        """A full stop or comma after a letter is always a token run of its own, so "word" serves
        "word," too."""
        stems = {c: c[:-1] for c in fresh if c[-1] in ".," and len(c) > 1 and c[-2].isascii() and c[-2].isalpha()}
        new = fresh.difference(stems).union(stems.values())
        found = {c: known for c in new if (known := self.known.get(c) or self.older.get(c))}
        new = list(new.difference(found).union(".,"))
        # chunks that begin with a blank can stand behind one another and are encoded as one text
        row = [c for c in new if c[0] in " \n\t" and "<|" not in c and not c.isspace()]
        for at in range(0, len(row), 500):
            found |= self._together(row[at : at + 500])
        single = [c for c in new if c not in found]
        found.update(zip(single, self._ids(single)))
        found.update([(c, found[s] + found[c[-1]]) for c, s in stems.items()])
        return found

    def _together(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of chunks encoded as one text and cut apart by the bytes that each id stands for;
        nothing where a chunk doesn't end with an id."""
        ids = np.asarray(self.tokenizer.encode_batch_fast(["".join(chunks)], add_special_tokens=False)[0].ids, "<u4")
        spelled = [c.strip().lower() for c in chunks] if self.drops_space else chunks
        ends = np.cumsum([len(c.encode()) for c in spelled])
        reached = np.cumsum(self.token_bytes[ids])
        stops = np.searchsorted(reached, ends)
        if not len(ids) or reached[-1] != ends[-1] or (reached[stops] != ends).any():
            return {}
        data, stops = ids.tobytes(), [0, *(4 * (stops + 1)).tolist()]
        return {c: data[a:b] for c, a, b in zip(chunks, stops, stops[1:])}

    def _ids(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(ids), dtype="<u4").tobytes()
        ends = list(accumulate((4 * len(i) for i in ids), initial=0))
        return [joined[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=4)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker and file; workers are reused from task to task."""
    return TextEncoder(tokenizer_file)
