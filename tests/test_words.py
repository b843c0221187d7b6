"""Folders of word files and generated words against plain Python."""

from __future__ import annotations

import unicodedata
from collections import Counter

from labelkit.plans import generation
from labelkit.sources.text_folders import scan_text_files

LINES = "line_id long, file_name string, line_no long, raw binary"


def words_of(data: bytes) -> Counter:
    letters = ("".join(c for c in piece if unicodedata.category(c)[0] == "L") for piece in data.decode().split())
    return Counter(word.lower() for word in letters if len(word) > 1)


def test_scan_of_plain_files(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"a\r\nb")
    (tmp_path / "two.md").write_bytes(b"c")
    assert [tuple(r) for r in scan_text_files(spark, str(tmp_path)).collect()] == [("one.txt", "a\r"), ("one.txt", "b")]


def test_prompts_for_no_words_give_none(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/word_lines.parquet").write.parquet(str(tmp_path / "word_lines.parquet"))
    prompts = [(1, "a", 5, 0.5, 0), (2, "a", 5, 0.5, 2), (3, "b", 5, 0.7, -1)]
    spark.createDataFrame(prompts, "prompt_id long, prefix string, max_length int, temperature double, n_words int").write.parquet(
        str(tmp_path / "prompts.parquet"))
    found = generation.generation_temperature_report(spark, str(tmp_path)).orderBy("temperature").collect()
    assert tuple(found[0])[:3] == (0.5, 2, 2) and tuple(found[1]) == (0.7, 1, 0, 0, 0, None)
