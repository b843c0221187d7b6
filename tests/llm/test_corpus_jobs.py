"""The corpus jobs and the pipeline over whole tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from labelkit.llm import jobs
from tests.llm.test_search_and_mix import expected_targets

SMALL_LETTERS = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows_of(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def encode(tokenizer):
    def load(name: str, end: int):
        model = Tokenizer.from_file(tokenizer(name))
        return lambda text: np.array(model.encode(text or "", add_special_tokens=False).ids + [end], "<u4")

    return load


def test_secret_spans(spark, folder):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = Counter()
    for doc in table(folder, "documents"):
        text = doc["text"] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        kinds = Counter(s[2] for s in spans)
        expected[doc["doc_id"], kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(joined.encode()).hexdigest()] += 1
    assert rows_of(jobs.secret_spans(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_license_notices(spark, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = Counter()
    for doc in table(folder, "documents"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc["text"] or "").translate(SMALL_LETTERS))
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        at = [i for i, _ in places] or [None]
        expected[doc["doc_id"], len(words), len(places), min(at), max(at), ",".join(sorted({label for _, label in places}))] += 1
    found = jobs.license_notices(spark, folder)
    assert rows_of(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert found.where("score < 0 or score > 1 or score is null or labels is null").count() == 0


def test_quality_verdicts(spark, folder):
    expected = Counter()
    for doc in table(folder, "documents"):
        text = doc["text"] or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({at for i, w in enumerate(windows) if often[w] > 1 for at in (i, i + 1, i + 2)})
        expected[doc["doc_id"], len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
                 repeated, len(words) < 50 or 100 * repeated > 50 * len(words)] += 1
    found = jobs.quality_verdicts(spark, folder)
    assert rows_of(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert found.where("(base_failed and kept) or kept is null").count() == 0


def test_near_duplicates(spark, small_dir):
    sets = {}
    for doc in table(small_dir, "documents"):
        words = WORDS.findall((doc["text"] or "").translate(SMALL_LETTERS))
        sets[doc["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                least, other = sorted((group[a], group[b]))
                group = {i: least if g == other else g for i, g in group.items()}
    expected = Counter((i, len(s), group[i], group[i] == i) for i, s in sets.items())
    assert rows_of(jobs.near_duplicates(spark, small_dir), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_token_store(spark, small_dir, encode):
    ids_of, start, expected = encode("byte_bpe_50k.json", 2), 0, Counter()
    for doc in sorted(table(small_dir, "documents"), key=lambda d: d["doc_id"]):
        ids = ids_of(doc["text"])
        expected[doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())] += 1
        start += len(ids)
    assert rows_of(jobs.token_store(spark, small_dir), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_packed_sequences(spark, small_dir, encode):
    ids_of = encode("word_bpe_49k.json", 1)
    ids = {doc["doc_id"]: ids_of(doc["text"]) for doc in table(small_dir, "documents")}
    ends, sequences = defaultdict(int), set()
    for r in jobs.packed_sequences(spark, small_dir).orderBy("doc_id", "start").collect():
        own = ids[r["doc_id"]]
        assert r["start"] == ends[r["doc_id"]] and r["doc_tokens"] == len(own) and r["offset"] == 0
        assert r["length"] <= 2048 and r["length"] & (r["length"] - 1) == 0
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        ends[r["doc_id"]] += r["length"]
        assert r["sequence_id"] not in sequences
        sequences.add(r["sequence_id"])
    assert ends == {i: len(own) for i, own in ids.items()}


def test_edited_token_counts(spark, small_dir, encode):
    ids_of = encode("byte_bpe_50k.json", 2)
    texts = {doc["doc_id"]: doc["text"] or "" for doc in table(small_dir, "documents")}
    before = {i: len(ids_of(text)) - 1 for i, text in texts.items()}
    for e in sorted(table(small_dir, "document_edits"), key=lambda e: e["edit_id"]):
        if e["doc_id"] in texts:
            text = texts[e["doc_id"]]
            texts[e["doc_id"]] = text[: e["position"]] + e["inserted"] + text[e["position"] + e["removed"] :]
    expected = Counter((i, before[i], len(ids_of(text)) - 1) for i, text in texts.items())
    assert rows_of(jobs.edited_token_counts(spark, small_dir), "doc_id", "n_before", "n_tokens") == expected


def test_source_mix(spark, small_dir):
    docs = {doc["doc_id"]: (doc["source"], len(WORDS.findall(doc["text"] or ""))) for doc in table(small_dir, "documents")}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    target, taken = expected_targets(sizes, 1.5), Counter()
    rows = jobs.source_mix(spark, small_dir).collect()
    for r in rows:
        source, size = docs[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * size
        taken[source] += r["taken"]
    largest = max(size for _, size in docs.values())
    assert len(rows) == len(docs) and all(abs(taken[s] - target[s]) <= 2 * largest for s in sizes)


def test_toxicity_scores(spark, data_root):
    folder = f"{data_root}/sf0.01"
    toxic = {r["doc_id"]: r["toxic"] for r in table(folder, "labels")}
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert len(rows) == len(table(folder, "documents"))
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    judged = [(toxic[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and toxic.get(r["doc_id"]) is not None]
    hits = Counter(judged)
    assert hits[1, 1] >= 0.8 * (hits[1, 1] + hits[1, 0]) and hits[0, 1] <= 0.05 * (hits[0, 1] + hits[0, 0])


def test_pipeline(spark, folder):
    """Packed sequences hold no toxic document and one of each group; the texts that are mixed hold no known secret."""
    texts = defaultdict(set)
    for doc in table(folder, "documents"):
        texts[doc["doc_id"]].add(doc["text"])
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id", "start", "length", "doc_tokens", "ids").collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= texts.keys() and len(kept) > len(texts) / 4
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] + r["length"] <= r["doc_tokens"]
    groups = {r["doc_id"]: r["component_id"] for r in jobs.near_duplicates(spark, folder).collect()}
    assert len({groups[i] for i in kept}) == len(kept)
    predicted = defaultdict(set)
    for r in jobs.toxicity_scores(spark, folder).collect():
        predicted[r["doc_id"]].add(r["predicted"])
    assert {1} in predicted.values() and not any(predicted[i] == {1} for i in kept)
    # a made-up credential after every third text
    planted = F.when(F.col("doc_id") % 3 == 0, F.concat(F.lit(" token = "), F.md5(F.col("doc_id").cast("string")))).otherwise("")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("text", F.concat("text", planted))
    masked = corpus_pipeline.remove_secrets(spark, docs, folder)
    known = F.col("text").rlike("AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    assert docs.where(known).count() > 0 and masked.where(known).count() == 0 and masked.count() == docs.count()
