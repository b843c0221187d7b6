"""Laws of the model, generation and streaming jobs on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labelkit.functions.core import FEATURES
from labelkit.plans import classifiers, generation, sampling


def accuracy(pred):
    r = pred.agg(F.avg((F.col("label_id") == F.col("prediction")).cast("double")).alias("a")).first()
    return r["a"]


@pytest.fixture(scope="module")
def learnable_dir(spark, small_dir, tmp_path_factory):
    """A copy of the smallest sound tables, made up for the test, in which a sound's features
    and phoneme are a fixed code of its language's family, so a model can learn the family.

    Languoids keep one row per key (the last), so every sound has exactly one family.
    """
    out = str(tmp_path_factory.mktemp("learnable"))
    lang = spark.read.parquet(f"{small_dir}/languoids.parquet")
    last = lang.groupBy("glottocode").agg(F.max("line_no").alias("line_no"))
    lang = lang.join(last, ["glottocode", "line_no"], "inner")
    family = lang.where(F.col("glottocode").isNotNull()).select("glottocode", F.coalesce("family_name", F.lit("none")).alias("_fam"))
    seg = spark.read.parquet(f"{small_dir}/segments.parquet")
    columns = seg.columns
    seg = seg.join(family, "glottocode", "left").withColumn("_fam", F.coalesce("_fam", F.lit("none")))
    for i, c in enumerate(FEATURES):
        bit = F.conv(F.substring(F.md5(F.concat_ws("|", "_fam", F.lit(str(i)))), 1, 2), 16, 10).cast("int") % 2
        seg = seg.withColumn(c, F.when(bit == 1, F.lit("+")).otherwise(F.lit("-")))
    seg = seg.withColumn("phoneme", F.concat(F.lit("p"), F.substring(F.md5("_fam"), 1, 6)))
    seg.select(*columns).write.parquet(f"{out}/segments.parquet")
    lang.select(*spark.read.parquet(f"{small_dir}/languoids.parquet").columns).write.parquet(f"{out}/languoids.parquet")
    return out


@pytest.fixture(scope="module")
def segment_predictions(spark, small_dir):
    return classifiers.family_from_segment_features(spark, small_dir).collect()


def test_synthetic_rows_follow_the_whole_training_class(spark):
    sizes = {0: 1, 1: 4, 2: 5, 3: 49, 4: 50, 5: 52, 6: 400}
    rows = [(1000 * c + i, 0, c, [float(i % 7), float(c)], "train") for c, n in sizes.items() for i in range(n)]
    split = spark.createDataFrame(rows, "row_id long, line_no long, label_id int, features array<double>, split string")
    fit, valid = (df.groupBy("label_id").count().collect() for df in classifiers._segment_rows(split, seed=1))
    fit, valid = ({r["label_id"]: r["count"] for r in rows} for rows in (fit, valid))
    assert fit.pop(2) == fit.pop(3) == 50 and valid[6] > 10 and valid[3] > 0
    assert {c: n + valid.get(c, 0) for c, n in fit.items()} == {0: 1, 1: 4, 4: 50, 5: 52, 6: 400}


def test_random_oversample_job_balances_the_training_side(spark, small_dir):
    out = sampling.random_oversample(spark, small_dir)
    sizes = [r["count"] for r in out.groupBy("label_id").count().collect()]
    assert len(set(sizes)) == 1


def test_prompted_generation_gives_n_words_per_prompt(spark, small_dir):
    out = generation.prompted_word_generation(spark, small_dir)
    prompts = {r["prompt_id"]: r for r in spark.read.parquet(f"{small_dir}/prompts.parquet").collect()}
    got = {}
    for r in out.collect():
        got.setdefault(r["prompt_id"], []).append(r)
        assert len(r["word"]) <= prompts[r["prompt_id"]]["max_length"] - 1
        assert not any(m in r["word"] for m in ("^", "$", "<UNK>"))
    assert {p: len(v) for p, v in got.items()} == {p: r["n_words"] for p, r in prompts.items()}


def test_no_synthetic_sound_is_made_from_a_validation_row(spark):
    # one class of 20 rows, each with its row number as the only feature value
    d = spark.range(20).select(F.col("id").alias("row_id"), F.lit(1).cast("long").alias("line_no"), F.lit(0).alias("label_id"),
                               F.array(F.col("id").cast("double"), F.pow(F.lit(2.0), F.col("id"))).alias("features"), F.lit("train").alias("split"))
    fit, valid = classifiers._segment_rows(d, 42)
    points = [r["features"] for r in fit.where("not synthetic").collect()]
    assert 0 < valid.count() and len(points) + valid.count() == 20 and fit.count() == 50
    for r in fit.where("synthetic").collect():
        x = r["features"]
        assert any(a[0] <= x[0] <= b[0] and (x[0] - a[0]) * (b[1] - a[1]) == pytest.approx((x[1] - a[1]) * (b[0] - a[0]))
                   for a in points for b in points if a[0] < b[0])


def test_every_unlabelled_language_gets_a_trained_family(spark, small_dir):
    lang = spark.read.parquet(f"{small_dir}/languoids.parquet").where("family_glottocode is not null")
    seg = spark.read.parquet(f"{small_dir}/segments.parquet").where("glottocode is not null")
    expected = {r[0]: r[1] for r in seg.join(lang, "glottocode", "left_anti").groupBy("glottocode").count().collect()}
    found = classifiers.unlabelled_language_families(spark, small_dir).collect()
    assert {r["glottocode"]: r["sounds"] for r in found} == expected and len(found) == len(expected)
    families = {r[0] for r in lang.select("family_glottocode").collect()}
    assert all(r["family_glottocode"] in families and 0 < r["probability"] <= 1 for r in found)
