"""Finds credentials in texts: known patterns first, then strings of the same make.

The patterns' finds are labelled credentials. For each kind a probabilistic automaton is inferred
from them: their prefix tree, whose states are merged while their counts are statistically
compatible (the Hoeffding bound). Every other word of six or more characters is then scored by how much
likelier it is under one of the automata than as ordinary text, whose characters are counted over
all other words of the corpus.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelkit.llm.common import briefly_stored, map_rows, text_rows

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# As long as the shortest credential that the patterns take, without the signs that end a sentence.
WORD = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{5,}[A-Za-z0-9+/_]")
NAMES = ("passw", "secret", "token", "api")
SPAN = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Finds of the patterns: kind, start, end (code points, end exclusive) and the credential."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]


LIKE = str.maketrans({c: "0" if c.isdigit() else "a" if "a" <= c <= "f" else "z" if c.islower() else "A"
                      for c in string.ascii_letters + string.digits})


def shape(credential: str) -> str:
    """The credential with like characters made equal: digits, a-f, other small letters, capitals."""
    return credential.translate(LIKE)


# Natural log of how many characters each sign of a shape stands for; other signs stand for themselves.
SPREAD = [(symbol, math.log(n)) for symbol, n in {"0": 10, "a": 6, "z": 20, "A": 26}.items()]


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of example strings."""

    END = ""

    def __init__(self, examples: Counter[str], alpha: float = 0.01):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter[str]] = [Counter()]
        for word, times in sorted(examples.items()):
            at = 0
            for symbol in word:
                self.count[at][symbol] += times
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                at = self.next[at][symbol]
            self.count[at][self.END] += times
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self.steps = self._scored_steps()

    def _merge_states(self) -> None:
        """Settle the states from the root on: merge each new one into a compatible settled one."""
        settled, seen = [0], {0}
        waiting = [(0, s) for s in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in seen:
                continue
            into = next((s for s in settled if self._compatible(s, state)), None)
            if into is None:
                settled.append(state)
                seen.add(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = into
                self._fold(into, state)
                waiting += [(s, x) for s in settled for x in sorted(self.next[s]) if self.next[s][x] not in seen and (s, x) not in waiting]

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.count[a].total(), self.count[b].total()
            if not n or not m:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a][s] / n - self.count[b][s] / m) > limit for s in self.count[a].keys() | self.count[b].keys()):
                return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[b] if s in self.next[a]]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree at ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            if into == state:
                continue
            self.count[into] += self.count[state]
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _scored_steps(self) -> dict[int, tuple[dict[str, tuple[float, int]], float]]:
        """For each state the log probability and target of its symbols, and that of any other symbol."""
        steps, waiting = {}, [0]
        while waiting:
            at = waiting.pop()
            if at not in steps:
                n = self.count[at].total() - self.count[at][self.END]
                # half a count more for each of the ten symbols, which weighs much where examples are few
                steps[at] = ({s: (math.log((self.count[at][s] + 0.5) / (n + 5)), to) for s, to in self.next[at].items()},
                             math.log(0.5 / (n + 5)))
                waiting += self.next[at].values()
        return steps

    def log_probability(self, made: str) -> float:
        """Natural log of the probability of a shape of this length; after an unseen symbol it starts anew."""
        at, total = 0, 0.0
        for symbol in made:
            known, unseen = self.steps[at]
            score, at = known.get(symbol, (unseen, 0))
            total += score
        return total

    def likelihood(self, word: str) -> float:
        """Mean natural log of the probability of each symbol, smoothed for unseen ones."""
        return self.log_probability(word) / max(1, len(word))


def _style(word: str) -> str:
    return "lower" if word == word.lower() else "upper" if word == word.upper() else "title" if word.istitle() else "mixed"


class OrdinaryWords:
    """A character model of ordinary words: each character given the two before it, and the use of capitals.

    ``counts`` holds, over distinct words, every three characters in a row (small letters, with two
    spaces before the word) and every style. One count of each is set aside for characters not seen
    there, so that a word which alone has some characters in a row is no evidence for itself.
    """

    SIGNS = "abcdefghijklmnopqrstuvwxyz0123456789+/_.=-"

    def __init__(self, counts: dict[str, int]):
        styles = {style: counts.get(style, 0) + 1 for style in ("lower", "upper", "title", "mixed")}
        self.words = sum(styles.values())
        self.styles = {style: math.log(n / self.words) for style, n in styles.items()}
        shorter: list[Counter[str]] = [Counter(), Counter(), Counter({g: n for g, n in counts.items() if len(g) == 3})]
        for gram, n in shorter[2].items():
            shorter[1][gram[1:]] += n
            shorter[0][gram[2:]] += n
        chances = {sign: 1 / len(self.SIGNS) for sign in self.SIGNS}
        for length, grams in enumerate(shorter, 1):
            seen, kinds = Counter(), Counter()
            for gram, n in grams.items():
                seen[gram[:-1]] += n
                kinds[gram[:-1]] += 1
            before = {"": [""], " ": [" ", *self.SIGNS]}["" if length == 1 else " "]
            if length == 3:
                before = [a + b for a in before for b in before if b != " " or a == " "]
            chances = {
                b + sign: (max(0, grams[b + sign] - 1) + kinds[b] * chances[(b + sign)[1:] if length > 1 else sign]) / seen[b]
                if seen[b] else chances[(b + sign)[1:] if length > 1 else sign]
                for b in before for sign in self.SIGNS}
        self.logs = {gram: math.log(chance) for gram, chance in chances.items()}

    @staticmethod
    def grams(word: str) -> Iterator[str]:
        padded = "  " + word.lower()
        return map("".join, zip(padded, padded[1:], padded[2:]))

    def log_probability(self, word: str) -> float:
        """Natural log of the probability of a word of this length."""
        style = _style(word)
        free = sum(c.isalpha() for c in word) * math.log(2) if style == "mixed" else 0.0
        return sum(map(self.logs.__getitem__, self.grams(word))) + self.styles[style] - free


class CredentialFormats:
    """Automata by kind, each with its number of distinct credentials, and the model of ordinary words."""

    def __init__(self, automata: dict[str, tuple[FormatAutomaton, int]], ordinary: OrdinaryWords):
        self.automata, self.ordinary = automata, ordinary

    def likelier(self, word: str) -> bool:
        """Whether the word is likelier a credential of some kind than an ordinary word, both as
        common as in the corpus."""
        made = shape(word)
        needed = self.ordinary.log_probability(word) + math.log(self.ordinary.words)
        needed += sum(made.count(symbol) * spread for symbol, spread in SPREAD)
        # no shape has a probability above one, which settles most ordinary words
        return any(math.log(n) > needed and automaton.log_probability(made) + math.log(n) > needed
                   for automaton, n in self.automata.values())


def _credentials_and_words(text: str | None) -> tuple[list[tuple[str, str]]]:
    """Kind and string of the patterns' finds, and as kind ``word`` all words outside of them."""
    known = known_spans(text or "")
    found = {(kind, credential) for kind, _, _, credential in known}
    for m in WORD.finditer(text or ""):
        if not any(a < m.end() and m.start() < b for _, a, b, _ in known):
            found.add(("word", m[0]))
    return (list(found),)


def _ordinary_words(words: DataFrame) -> OrdinaryWords:
    """Count the characters of distinct words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for word in batch["credential"]:
                counts[_style(word)] += 1
                counts.update(OrdinaryWords.grams(word))
        yield pd.DataFrame({"gram": list(counts), "n": list(counts.values())}).astype({"gram": object, "n": "int64"})

    grams = words.select("credential").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return OrdinaryWords({r["gram"]: r["n"] for r in grams.collect()})


def credential_formats(docs: DataFrame, most_examples: int = 1_000, piece: int = 256) -> CredentialFormats:
    """Infer one automaton for each kind of credential, and count the characters of ordinary words.

    All texts are searched; of the distinct credentials found, each kind's automaton learns from
    ``most_examples``, drawn by hash. Longer credentials than ``piece`` characters teach in pieces of
    that length, each an example. A single example is enough: the fewer there are, the more states merge
    and the less certain each symbol is. The credentials found are deleted from storage at the end.
    """
    finds = map_rows(text_rows(docs).select("text"), "found array<struct<kind:string,credential:string>>",
                     lambda: _credentials_and_words)
    found = finds.where(F.size("found") > 0).select(F.inline("found"))
    starts = F.sequence(F.lit(1), F.length("credential"), F.lit(piece))
    pieces = F.explode(F.transform(starts, lambda at: F.substring("credential", at, F.lit(piece)))).alias("example")
    automata = {}
    with briefly_stored(found.distinct(), "credentials") as distinct:
        sizes = {r["kind"]: r["count"] for r in distinct.where("kind != 'word'").groupBy("kind").count().collect()}
        for kind in KINDS[:3]:
            if kind in sizes:
                examples = distinct.where(F.col("kind") == kind).select(pieces)
                drawn = examples.orderBy(F.xxhash64("example"), "example").limit(most_examples).collect()
                automata[kind] = (FormatAutomaton(Counter(shape(r["example"]) for r in drawn)), sizes[kind])
        return CredentialFormats(automata, _ordinary_words(distinct.where("kind = 'word'")))


def _span_finder(formats: CredentialFormats):
    order = {kind: i for i, kind in enumerate(KINDS)}
    likelier = lru_cache(100_000)(formats.likelier)

    def find(text: str | None) -> list[tuple[str, int, int]]:
        known = [(k, a, b) for k, a, b, _ in known_spans(text or "")]
        for m in WORD.finditer(text or "") if formats.automata else ():
            if likelier(m[0]) and not any(a < m.end() and m.start() < b for _, a, b in known):
                known.append(("format", *m.span()))
        return sorted(known, key=lambda s: (s[1], order[s[0]]))

    return find


def find_secrets(docs: DataFrame, formats: CredentialFormats) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) for every row's whole text.

    ``format`` marks finds of the automata; they never overlap the patterns' finds. Null texts
    count as empty and give no spans; repeated rows are searched each for itself; other columns
    are ignored; an empty table gives no rows.
    """
    rows = text_rows(docs)
    return map_rows(rows, f"doc_id long, spans {SPAN}",
                    lambda: (lambda find: lambda doc_id, text: (doc_id, find(text)))(_span_finder(formats)))


def mask_secrets(docs: DataFrame, formats: CredentialFormats, mask: str = "[secret]") -> DataFrame:
    """All rows and columns, with every secret in ``text`` replaced by ``mask``. Null stays null."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _span_finder(formats)

        def clean(text: str | None) -> str | None:
            kept, at = [], 0
            for _, start, end in find(text):
                if start >= at:
                    kept += [text[at:start], mask]
                at = max(at, end)
            return "".join(kept) + text[at:] if kept else text

        for texts in batches:
            yield pd.Series([clean(text) for text in texts], dtype=object)

    return docs.withColumn("text", masked(F.col("text").cast("string")))
