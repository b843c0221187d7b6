"""Near duplicates, secrets, licences, toxicity and quality against plain Python on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest

from labelkit.llm import licenses, near_duplicates, quality, secrets, toxicity


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts: list) -> list[int]:
    sets, parent = list(map(shingles, texts)), list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    return parent


def edited_copies(draw: random.Random, n: int, most_edits: int) -> list[str]:
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    copies = []
    for _ in range(n):
        words = list(base)
        for _ in range(draw.randint(0, most_edits)):
            words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("block_shingles", [2_000_000, 700])
def test_duplicate_groups_match_all_pairs(corpus, odd_texts, block_shingles):
    draw = random.Random(11)
    texts = odd_texts + edited_copies(draw, 40, 9) + edited_copies(draw, 12, 2) + ["Same Words here"] * 3 + ["same words HERE"]
    draw.shuffle(texts)
    found = near_duplicates.near_duplicate_groups(corpus(texts), block_shingles=block_shingles).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == brute_components(texts)
    assert [r["n_shingles"] for r in found] == [len(shingles(t)) for t in texts]


def test_duplicates_with_repeated_and_missing_ids(corpus):
    docs = corpus(["one two three"] * 3 + ["other", None, None], [4, 4, 7, None, None, 9])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(f'{r["doc_id"]} {r["text"]}' for r in kept.collect()) == ["4 one two three", "9 None", "None None", "None other"]
    assert near_duplicates.near_duplicate_groups(corpus([])).count() == 0


def made_up_credential(draw: random.Random) -> str:
    """Random characters; no real credential."""
    return "".join(draw.choices("0123456789abcdef", k=40))


def test_secrets_by_pattern_and_by_format(corpus, odd_texts):
    draw = random.Random(2)
    texts = [f'é my {draw.choice(["token", "API_KEY"])} = "{made_up_credential(draw)}" ends' for _ in range(60)]
    # the same format, broken up so that no pattern takes it: made up for this test
    hidden = "see " + "-".join(made_up_credential(draw)[:20] for _ in range(2)) + " there"
    clean = "an ordinary_sentence-with-many-hyphens and a/path/of/some/length.txt password: x"
    docs = corpus(odd_texts + texts + [hidden, clean])
    formats = secrets.credential_formats(docs)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs, formats).collect()}
    for i, text in enumerate(texts, len(odd_texts)):
        assign = re.search(r'(token|API_KEY) = "[0-9a-f]+', text).span()
        assert found[i] == [("assign", *assign), ("hex", assign[1] - 40, assign[1])]
    assert found[len(found) - 1] == [] and all(found[i] == [] for i in range(len(odd_texts)))
    masked = secrets.mask_secrets(docs, formats)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    again = secrets.find_secrets(masked, formats).where("size(spans) > 0").count()
    assert again == 0 and masked.where("text is null").count() == 1


def test_formats_weigh_a_word_against_ordinary_ones():
    # the credentials are made up: random small letters, which only the ordinary words' characters tell apart
    draw = random.Random(4)
    words = ["".join(draw.choices(["ta", "ne", "ri", "so"], k=5)) for _ in range(900)]
    keys = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(60)]
    counts = Counter(gram for word in set(words) for gram in [*secrets.OrdinaryWords.grams(word), "lower"])
    automaton = secrets.FormatAutomaton(Counter(map(secrets.shape, keys[:50])))
    formats = secrets.CredentialFormats({"assign": (automaton, 50)}, secrets.OrdinaryWords(counts))
    assert all(map(formats.likelier, keys)) and not any(map(formats.likelier, words))


def test_short_credentials_and_ones_of_few_digits_are_found(corpus):
    # the credentials are made up: random letters and digits
    draw = random.Random(6)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    prose = [" ".join("".join(draw.choices(["ta", "ne", "ri", "so"], k=draw.randint(3, 6))) for _ in range(40)) for _ in range(60)]
    known = [f'token = "{"".join(draw.choices(signs, k=20))}"' for _ in range(60)]
    hidden = ["".join(draw.choices(signs[:n], k=k)) for n, k in [(52, 20), (52, 32), (62, 12), (62, 15), (62, 40)]]
    docs = corpus(prose + known + [f"see {key}. There" for key in hidden])
    found = [r["spans"] for r in secrets.find_secrets(docs, secrets.credential_formats(docs)).orderBy("doc_id").collect()]
    assert [[tuple(s) for s in spans] for spans in found[120:]] == [[("format", 4, 4 + len(key))] for key in hidden]
    assert not any(found[:60])


def test_few_credentials_teach_a_format(corpus):
    # the credentials are made up: random capitals and digits
    draw = random.Random(7)
    key = lambda: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
    prose = [" ".join("".join(draw.choices(["ta", "ne", "ri", "so"], k=draw.randint(3, 6))) for _ in range(40)) for _ in range(20)]
    docs = corpus(prose + [f"token = {key()}", f"token = {key()}", f"see {key()} there"])
    found = [r["spans"] for r in secrets.find_secrets(docs, secrets.credential_formats(docs)).orderBy("doc_id").collect()]
    assert [tuple(s) for s in found[-1]] == [("format", 4, 28)] and not any(found[:20])


def test_long_credentials_teach_and_none_stays_stored(spark, corpus):
    # the credentials are made up: random capitals and digits, longer than one piece
    draw = random.Random(8)
    key = lambda n: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    prose = [" ".join("".join(draw.choices(["ta", "ne", "ri", "so"], k=draw.randint(3, 6))) for _ in range(40)) for _ in range(20)]
    docs = corpus(prose + [f"token = {key(600)}" for _ in range(5)] + [f"see {key(300)} there"])
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("credentials-*"))
    found = [r["spans"] for r in secrets.find_secrets(docs, secrets.credential_formats(docs)).orderBy("doc_id").collect()]
    assert [tuple(s) for s in found[-1]] == [("format", 4, 304)] and not any(found[:20])
    assert set(folder.glob("credentials-*")) == before


def test_automaton_prefers_its_own_format():
    automaton = secrets.FormatAutomaton(Counter({"A0A0A0A0": 50, "A0A0": 50}))
    assert len(automaton.next[0]) == 1
    assert automaton.likelihood("A0A0A0") > automaton.likelihood("AAAAAA") + 1
    assert secrets.credential_formats


@pytest.mark.parametrize("expression, postfix, labels, duty", [
    ("MIT OR Apache-2.0", ["MIT", "Apache-2.0", "or"], {"mit", "apache"}, 0.2),
    ("MIT AND (GPL-3.0-only OR BSD-3-Clause)", ["MIT", "GPL-3.0-only", "BSD-3-Clause", "or", "and"], {"mit", "gpl", "bsd"}, 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", ["GPL-2.0", "Classpath-exception-2.0", "with", "MIT", "and"], {"gpl", "mit"}, 0.4),
    ("MIT and then prose", ["MIT"], {"mit"}, 0.2),
    ("MIT. And more", ["MIT"], {"mit"}, 0.2),
    ("GPLv3+ or LicenseRef-Own-1", ["GPLv3+", "LicenseRef-Own-1", "or"], {"gpl", "licenseref-own-1"}, 0.5),
    ("GPL-2.0 with care", ["GPL-2.0"], {"gpl"}, 0.8),
    ("mitigation of risks", [], set(), 0.0),
    ("ISC AND (", ["ISC"], {"isc"}, 0.2),
    ("ISC AND (MIT OR ((", ["ISC", "MIT", "and"], {"isc", "mit"}, 0.2),
    ("MIT or", ["MIT"], {"mit"}, 0.2),
    ("", [], set(), 0.0),
    (") OR", [], set(), 0.0),
    ("((MIT", ["MIT"], {"mit"}, 0.2),
])
def test_license_expressions(expression, postfix, labels, duty):
    assert licenses.to_postfix(expression) == postfix
    assert licenses.evaluate(expression) == (labels, duty)


def test_license_places_match_a_search_by_words(corpus, odd_texts):
    texts = odd_texts + ["The MIT-License. mit license mit license", "GNU General\nPublic  LICENSE v3", "submit license", "éMIT license",
                         "x\n// SPDX-License-Identifier: ISC OR GPL-2.0\nrest"]
    rows = licenses.find_licenses(corpus(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(label, i) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], [tuple(p) for p in row["places"]]) == (len(words), places)
    assert rows[-1]["labels"] == ["gpl", "isc"] and rows[-1]["duty"] == 0.2


def test_phrase_inside_a_longer_one_adds_no_duty(corpus):
    texts = ["GNU Lesser General Public License", "under CC BY-SA", "Lesser General Public License, then the General Public License"]
    rows = licenses.find_licenses(corpus(texts)).orderBy("doc_id").collect()
    assert [(r["labels"], r["duty"]) for r in rows] == [(["gpl", "lgpl"], 0.6), (["cc-by-sa"], 0.7), (["gpl", "lgpl"], 0.8)]


def test_toxicity_is_learned_and_sees_through_disguise(spark, corpus, odd_texts):
    draw = random.Random(4)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts, labels = list(odd_texts), []
    for i in range(400):
        words = draw.choices(plain, k=draw.randint(5, 200))
        if i % 5 == 0:  # an invented insult
            for _ in range(1 + len(words) // 30):
                words.insert(draw.randrange(len(words)), "grobnik")
        labels.append((len(texts), int(i % 5 == 0)))
        texts.append(" ".join(words))
    disguised = len(texts)
    texts.append("worda GR0BN1K wordb grоbnik")  # digits and a Cyrillic letter
    docs = corpus(texts)
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labelled)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels)
    assert scores[disguised] >= 0.5 and all(scores[i] < 0.5 for i in range(len(odd_texts)))
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 81
    assert toxicity.learn_toxicity(docs, labelled.limit(0)).entries == {}


def test_exception_phrases_spare_an_entry(corpus):
    model = toxicity.ToxicityModel({"ass": 9.0}, ("jenny ass",))
    scores = toxicity.score_toxicity(corpus(["a jenny ass ate", "an ass ate"]), model).orderBy("doc_id").collect()
    assert scores[0]["score"] < 0.5 < scores[1]["score"]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_outliers(corpus, odd_texts):
    draw = random.Random(8)
    texts = odd_texts + ["a b c a b c a b", "x\nx\n x\n\n\nx", "one two three four one two three"]
    texts += [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(150)) for _ in range(120)]
    texts += [" ".join(w + "###" for w in texts[-1].split())]
    found = quality.judge_quality(corpus(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[3:8] for r in found] == list(map(plain_counts, texts))
    assert found[-1]["outlier"] and not any(r["outlier"] for r in found[-121:-1])
    few = quality.judge_quality(corpus(["some text"] * 3, [1, 1, None], [None] * 3, [None, "a", None])).collect()
    assert [r["outlier"] for r in few] == [False] * 3
    assert quality.judge_quality(corpus([])).count() == 0


def test_quality_rejects_junk_that_fills_nearly_half_a_group(corpus):
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(150)) for _ in range(200)]
    for i in range(90):  # made-up junk: signs in many words, and a passage said again and again
        words = texts[i].split()
        texts[i] = " ".join([w + "##" * draw.randint(0, 2) for w in words[:100]] + words[:5] * draw.randint(8, 12))
    found = quality.judge_quality(corpus(texts)).orderBy("doc_id").collect()
    assert [r["outlier"] for r in found] == [True] * 90 + [False] * 110


def test_repeated_words_of_a_very_long_text(corpus):
    # the first and last three words differ, but the lower 44 bits of their hashes are equal
    text = "a4236559 b c " + "x " * 530_000 + "a4779771 b c"
    assert quality.text_counts(corpus([text])).first()["n_repeat_words"] == 530_000
