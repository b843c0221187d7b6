"""Token stores, sequences and counts agree with encoding each whole text at once."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from labelkit.llm import packing, token_counts, token_files
from labelkit.llm.encoding import TextEncoder


def plain_ids(file: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(file)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_texts(tokenizer, odd_texts, name):
    encoder = TextEncoder(tokenizer(name), most_chunks=20)
    texts = [t or "" for t in odd_texts] * 2
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == plain_ids(tokenizer(name), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(tokenizer, name):
    """Made-up words, many at once, with letters whose lower case or composed form has another length."""
    encoder, draw = TextEncoder(tokenizer(name), most_chunks=3000), random.Random(4)
    letters = "abcdeéßİÅσΣΩ\u0301ñ日🙂'.,-19<|"
    texts = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 8))) for _ in range(900)) for _ in range(8)]
    texts += ["a <|endoftext|> b<|startoftext|>c", *texts[:2]]
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == plain_ids(tokenizer(name), texts)


def test_random_mixtures_of_signs_and_space(tokenizer):
    encoder, draw = TextEncoder(tokenizer("byte_bpe_50k.json")), random.Random(5)
    texts = ["".join(draw.choices("ab, .'s\n\t\r  1é!", k=30)) for _ in range(400)]
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == plain_ids(tokenizer("byte_bpe_50k.json"), texts)


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 32])
def test_bit_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, stop in ((0, 1001), (3, 3), (5, 6), (500, 1001)):
        assert (token_files.unpack_ids(packed, width, start, stop) == ids[start:stop]).all()


def test_token_store_round_trip(spark, corpus, tokenizer, odd_texts, tmp_path):
    file = tokenizer("byte_bpe_50k.json")
    ids = list(range(len(odd_texts), 0, -1))
    token_files.write_token_store(corpus(odd_texts, ids).repartition(3), str(tmp_path / "s"), file, end_id=2)
    found = {r["doc_id"]: r for r in token_files.store_index(spark, str(tmp_path / "s")).collect()}
    start = 0
    for doc_id, expected in sorted(zip(ids, plain_ids(file, odd_texts))):
        expected = [*expected, 2]
        assert found[doc_id][1:] == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    picked = token_files.read_token_ids(spark, str(tmp_path / "s"), [5, 9]).collect()
    assert {r["doc_id"]: r["ids"] for r in picked} == {d: [*i, 2] for d, i in zip(ids, plain_ids(file, odd_texts)) if d in (5, 9)}


def test_empty_table_gives_an_empty_store(spark, corpus, tokenizer, tmp_path):
    token_files.write_token_store(corpus([]), str(tmp_path / "s"), tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_files.store_index(spark, str(tmp_path / "s")).count() == 0


def test_pieces_are_powers_of_two_and_rebuild_the_documents(spark, corpus, tokenizer, odd_texts, tmp_path):
    file = tokenizer("word_bpe_49k.json")
    ids = [None, *range(1, len(odd_texts))]
    packing.write_sequences(packing.pack_documents(corpus(odd_texts, ids), file, end_id=1, longest=256), str(tmp_path / "p"))
    rows = packing.read_sequences(spark, str(tmp_path / "p")).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for doc_id, expected in zip(ids, plain_ids(file, odd_texts)):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        lengths = [r["length"] for r in pieces]
        assert all(n & (n - 1) == 0 and n <= 256 for n in lengths) and lengths == sorted(lengths, reverse=True)
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == [*expected, 1]
        assert {r["doc_tokens"] for r in pieces} == {len(expected) + 1}
    assert packing.pack_documents(corpus([]), file, end_id=1).count() == 0


def test_edited_counts_match_a_fresh_count(spark, corpus, tokenizer, odd_texts):
    file, draw = tokenizer("byte_bpe_50k.json"), random.Random(3)
    texts = odd_texts + [" ".join(draw.choices(["some", "words,", "and", "it's", "\n", "more"], k=900)) for _ in range(12)]
    edits, after = [], []
    for doc_id, text in enumerate(texts):
        text = text or ""
        for step in range(4):
            start, length = draw.randint(0, len(text) + 2), draw.choice([0, 1, 30, 700])
            new = draw.choice(["", " ", "x", " new words ", "\n\n", "é"])
            edits.append((doc_id, step, start, length, new))
            start = min(start, len(text))
            text = text[:start] + new + text[start + length :]
        after.append(text)
    table = spark.createDataFrame(edits, "doc_id long, step int, start int, length int, new string")
    docs = corpus(texts)
    counts = token_counts.count_tokens(docs, file)
    assert [r["n_tokens"] for r in counts.orderBy("doc_id").collect()] == [len(i) for i in plain_ids(file, texts)]
    found = token_counts.recount_tokens(docs, counts, table, file).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(i) for i in plain_ids(file, after)]
    assert found[-1]["n_encoded"] < 4 * 2500
