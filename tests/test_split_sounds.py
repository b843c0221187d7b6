"""The split dataset where sounds and languoids without a key multiply, against its plain definition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelkit.functions.core import FEATURES
from labelkit.operators.sampling import permuted
from labelkit.plans.sampling import training_shards

KEYLESS_SOUNDS, KEYLESS_LINES = 23, 11


@pytest.fixture(scope="module")
def keyless_dir(spark, tmp_path_factory):
    """Sounds and languoids made up for these tests; many have no key, one sound is listed twice."""
    path = tmp_path_factory.mktemp("keyless")
    sounds = [(i, None if i < KEYLESS_SOUNDS else f"lang{i % 7}", "ab"[i % 2] if i % 5 else None, "ptk"[i % 3]) for i in range(90)]
    sounds.append(sounds[40])
    cells = [F.lit("+" if i % 2 else "-").alias(c) if i else F.when(F.col("row_id") % 3 == 0, "+").otherwise("2").alias(c)
             for i, c in enumerate(FEATURES)]
    spark.createDataFrame(sounds, "row_id long, glottocode string, language_name string, phoneme string").select(
        "*", *cells).write.parquet(f"{path}/segments.parquet")
    lines = [(i, None if i < KEYLESS_LINES else f"lang{i % 6}", f"Family {i % 4}") for i in range(20)] + [(99, "lang1", None)]
    spark.createDataFrame(lines, "line_no long, glottocode string, family_name string").write.parquet(f"{path}/languoids.parquet")
    return str(path)


def test_every_size_is_permuted():
    for total in (1, 2, 3, 17, 1000, 4097):
        placed = permuted(np.arange(total), total, 42)
        assert sorted(placed) == list(range(total))
    assert abs(np.corrcoef(np.arange(4097), placed)[0, 1]) < 0.1
