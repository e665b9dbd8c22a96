"""Held-out accuracy of the trained models, the source mix, and the pipeline as a whole."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tillroll.llm import language_id, mixing, quality_classifier

WORDS = {
    "en": "the and of to with house water through morning light which there strength".split(),
    "de": "der und von zu mit haus wasser durch morgen licht welche dort stärke".split(),
    "es": "el y de que con casa agua por mañana luz cual allí fuerza".split(),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose in three languages; every fifth text is junk."""
    rng, rows = random.Random(4), []
    for i in range(360):
        lang = list(WORDS)[i % 3]
        words = rng.choices(WORDS[lang], k=rng.randint(30, 90))
        junk = i % 5 == 0
        text = " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words).capitalize() + "."
        rows.append((i, text, lang, int(not junk)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4).cache()


def test_languages_of_held_out_texts(spark, corpus):
    model = language_id.train_languages(corpus.filter("doc_id % 4 <> 0"))
    held_out = corpus.filter("doc_id % 4 = 0")
    found = held_out.select("lang", language_id.identify_language(F.col("text"), model).alias("found"))
    assert found.filter("lang = found.lang").count() >= 0.98 * held_out.count()
    odd = documents(spark, [*ODD_TEXTS, "123 !?"])
    rows = odd.select("doc_id", language_id.identify_language(odd["text"], model).alias("found")).collect()
    assert [r.doc_id for r in rows if r.found.lang == "und"] == [0, 1, 2, 8, 10]
    assert all(0 <= r.found.score <= 1 for r in rows)


def test_language_without_examples(spark, corpus):
    model = language_id.train_languages(corpus.limit(0))
    assert corpus.select(language_id.identify_language(F.col("text"), model)["lang"]).distinct().collect() == [("und",)]


def test_codewords_are_far_apart():
    import numpy as np

    code = language_id.codewords(4, np.random.default_rng(0))
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 7


def test_quality_of_held_out_texts(spark, corpus):
    training = corpus.filter("doc_id % 4 <> 1")
    model = quality_classifier.train_quality(training, training.filter("quality = 1 and doc_id % 2 = 0").select("doc_id"))
    assert 0.7 < model.prior < 0.9
    rows = corpus.filter("doc_id % 4 = 1").select("quality", quality_classifier.quality_score(F.col("text"), model).alias("s")).collect()
    good, bad = ([r.s for r in rows if r.quality == q] for q in (1, 0))
    assert min(good) > max(bad) and min(good) >= 0.3
    odd = documents(spark, ODD_TEXTS)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_classifier.quality_score(odd["text"], model)).collect())


def test_quality_without_trusted_documents(spark, corpus):
    model = quality_classifier.train_quality(corpus, corpus.select("doc_id").limit(0))
    assert corpus.select(quality_classifier.quality_score(F.col("text"), model)).distinct().collect() == [(0.5,)]


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90), ("d", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # Weights a 3, b 1, c 2, d 3, null 1; 450 words. Sources a and d stop at 20 and 0, then c at 200.
    assert found == pytest.approx({"a": 20, "b": 115, "c": 200, "d": 0, None: 115})


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    texts = ["w " * (i % 7 + 1) for i in range(3000)] + [None, ""]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 5 > 0, F.col("source")))
    rows = mixing.plan_mix(docs).select("source", "mix.*").collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert r.copies <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) < 0.05 * t for s, t in targets.items())
    emitted = mixing.emit_mix(docs)
    assert emitted.columns == docs.columns
    again = mixing.emit_mix(docs.repartition(7))
    assert emitted.exceptAll(again).count() == again.exceptAll(emitted).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tmp_dir):
    import corpus_pipeline
    from tests.llm.rows import PROSE

    rng = random.Random(6)
    texts = [" ".join(rng.sample(PROSE.split() * 3, 50)) for _ in range(40)]
    docs = documents(spark, [*texts, texts[0], None]).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, tmp_dir)
    assert mixed.columns == docs.columns
    ids = {r.doc_id for r in mixed.collect() if r.text}  # the copy has lost its only line
    assert 3 not in ids and 40 not in ids and len(ids) > 25
