"""Stages of the corpus pipeline on odd rows (the texts are made up)."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_words int, target string, language string, size string, copies string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(80, 200))) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", " \n", "short", " ".join(rng.choices(vocabulary, k=60_000))]
    rows = [(k, t, "en", f"s{k % 3}" if k % 5 else None, 1, "mine", 7, "mine", "mine", "mine", "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], COLUMNS).repartition(3).cache()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_of_documents(spark, docs, stage):
    found = stage(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    before, after = set(docs.collect()), found.collect()
    assert set(after) <= before and len({r.doc_id for r in after}) >= 40
    assert stage(spark, docs.limit(0), "").count() == 0


def test_what_each_stage_drops(spark, docs):
    languages, quality, copies, _ = (f for _, f in corpus_pipeline.STAGES[:-1])
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {k for k in texts if not (texts[k] or "").strip()} == texts.keys() - {r.doc_id for r in languages(spark, docs, "").collect()}
    assert {k for k in texts if len((texts[k] or "").split()) < 50} <= texts.keys() - {r.doc_id for r in quality(spark, docs, "").collect()}
    kept = [r.doc_id for r in copies(spark, docs, "").collect()]
    assert sorted(kept) == sorted(texts.keys() - {60, 61})
