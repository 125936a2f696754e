"""Keyed stores, resumable loads, JDBC round trips, name matching and model
enrichment (the model here is a made-up stand-in written for the tests)."""

from __future__ import annotations

import os
import time
import uuid

import pandas as pd
from pyspark.sql import functions as F
from atheneum.operators import enrich, names
from atheneum.sources.keyed import load_new_rows, read_loaded, upsert


def test_patent_load_resumes_after_the_largest_text_key(spark, sf001, scratch_dir):
    from atheneum.operators.documents import patent_documents

    src = spark.read.parquet(f"{sf001}/patents.parquet")
    assert load_new_rows(src, scratch_dir, "patent_id", patent_documents, limit=100)
    assert load_new_rows(src, scratch_dir, "patent_id", patent_documents)
    assert not load_new_rows(src, scratch_dir, "patent_id", patent_documents)
    loaded = read_loaded(spark, scratch_dir)
    assert loaded.count() == src.count() == loaded.select("patent_id").distinct().count()
    assert spark.read.parquet(f"{scratch_dir}/rows/batch=0").count() == 100


def test_stopped_load_is_done_again(spark, scratch_dir):
    src = spark.createDataFrame([(k, f"v{k}") for k in range(1, 10)] + [(None, "lost")], "id long, v string")
    load_new_rows(src, scratch_dir, "id", lambda df: df, limit=4)
    # a later load stopped after some of its files, the largest key among them
    src.where("id = 9").write.parquet(f"{scratch_dir}/rows/batch=1")
    os.remove(f"{scratch_dir}/rows/batch=1/_SUCCESS")
    assert load_new_rows(src, scratch_dir, "id", lambda df: df)
    assert sorted(r.id for r in read_loaded(spark, scratch_dir).collect()) == list(range(1, 10))
    rejects = spark.read.parquet(f"{scratch_dir}/rejects").collect()
    assert [(r.error_type, r.row) for r in rejects] == [("missing_key", '{"v":"lost"}')]


def test_upsert_leaves_untouched_buckets_alone(spark, scratch_dir):
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch_dir}/t") for f in names if f.endswith(".parquet")}

    upsert(spark.range(1000).selectExpr("id", "'old' as v", "0 as at"), f"{scratch_dir}/t", "id")
    before = files()
    change = spark.createDataFrame([(5, "new", 1), (5, "newest", 2), (None, "none", 0)], "id long, v string, at int")
    for _ in range(2):
        found = {r.id: r.v for r in upsert(change, f"{scratch_dir}/t", "id", ["at"]).collect()}
        assert (len(found), found[5], found[None], found[6]) == (1001, "newest", "none", "old")
    assert len(before - files()) <= 2 < len(before)


def test_name_grades_worked_example(spark):
    rows = [("Wang Lei", "WANG LEI"), ("Wang Lei", "L. Wang"), ("Wang Lei", "Zhao Min"),
            ("王 磊", "王磊"), ("王 磊", "磊王")]
    df = spark.createDataFrame(rows, "a string, b string")
    allnames = df.select(F.col("a").alias("n")).unionByName(df.select(F.col("b").alias("n")))
    v = names.name_variant_table(allnames, "n").groupBy("name").agg(F.collect_set("variant").alias("vs"))
    g = (df.join(v.withColumnRenamed("name", "a").withColumnRenamed("vs", "va"), "a", "left")
         .join(v.withColumnRenamed("name", "b").withColumnRenamed("vs", "vb"), "b", "left")
         .select("a", "b", names.grade_names("a", "b", "va", "vb").alias("g")))
    got = {(r.a, r.b): r.g for r in g.collect()}
    assert [got[r] for r in rows] == [1, 2, 0, 1, 0]


def test_name_match_join_is_an_equi_join(spark):
    left = spark.createDataFrame([("Wang, Lei", "acme"), ("Chen, Y", "beta")], "author string, org string")
    right = spark.createDataFrame([("Lei Wang", "acme"), ("Lei Wang", "beta")], "name string, org string")
    out = names.name_match_join(left, right, "author", "name", "org")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert {tuple(r) for r in out.collect()} == {("Wang, Lei", "Lei Wang", "acme")}


def _counting_model(log_dir):
    def model(prompts):
        with open(os.path.join(log_dir, f"{uuid.uuid4().hex}.log"), "w") as fh:
            fh.write("\n".join(prompts))
        out = []
        for p in prompts:
            if "boom" in p:
                raise RuntimeError("model failure")
            out.append(p.upper())
        return out
    return model


def test_batch_infer_caches_and_isolates_failures(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "calls")
    os.makedirs(log_dir)
    cache = os.path.join(scratch_dir, "cache")
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "boom")], "id int, p string")
    model = _counting_model(log_dir)
    out = enrich.batch_infer(df, "p", model, cache_path=cache, tasks=2, retries=1, backoff=0.0)
    got = {r.id: (r.response, r.model_error is not None) for r in out.collect()}
    assert got[1] == ("A", False) and got[2] == ("A", False) and got[3] == ("B", False)
    assert got[4][0] is None and got[4][1]
    calls_before = len(os.listdir(log_dir))
    again = enrich.batch_infer(df.where("id < 4"), "p", model, cache_path=cache, tasks=2)
    assert {r.id: r.response for r in again.collect()} == {1: "A", 2: "A", 3: "B"}
    assert len(os.listdir(log_dir)) == calls_before


def test_exact_verdicts(spark):
    df = spark.createDataFrame([("Yes",), ("no.",), ("不是",), ("是",), ("yes, but",), (None,)], "r string")
    got = [r[0] for r in df.select(enrich.exact_verdict("r")).collect()]
    assert got == [True, False, False, True, None, None]


def test_first_json_object(spark):
    replies = ['Sure: {"is_profile": true, "name": "A"} and {"x": 1}', 'x {"a": {"b": 1}} y', "no json", None]
    df = spark.createDataFrame([(r,) for r in replies], "r string")
    got = [r[0] for r in df.select(enrich.first_json_object("r")).collect()]
    assert got == ['{"is_profile": true, "name": "A"}', '{"a": {"b": 1}}', "", None]


def _flaky_model(prompts):
    """A made-up model: fails on prompts mentioning 'fail', answers others."""
    if any("fail" in p for p in prompts):
        raise RuntimeError("model unavailable")
    out = []
    for p in prompts:
        if "translate" in p:
            out.append("<t>" + p.rsplit("Text: ", 1)[-1].upper() + "</t>")
        elif "labels" in p:
            out.append('{"relevant": true, "labels": ["Energy", "Unlisted"]}')
        else:
            out.append("yes")
    return out


def test_enrichment_failures_fall_back_per_row(spark):
    df = spark.createDataFrame([(1, "hello", "x"), (2, "fail here", ""), (3, None, "y")], "id int, a string, b string")
    tr = {r.id: (r.a_translated, r.b_translated) for r in enrich.translate_values(
        df, ["a", "b"], _flaky_model, "Task: translate\nText: %s", retries=1, backoff=0.0).collect()}
    assert tr == {1: ("HELLO", "X"), 2: ("fail here", ""), 3: (None, "Y")}
    tags = {r.id: (r.relevant, r.labels) for r in enrich.tag_with_labels(
        df, F.concat(F.lit("labels "), F.coalesce("a", F.lit(""))), ["Energy", "Medicine"], _flaky_model,
        retries=1, backoff=0.0).collect()}
    assert tags == {1: (True, ["Energy"]), 2: (False, []), 3: (True, ["Energy"])}
    kept = {r.id for r in enrich.classify_filter(df, F.coalesce("a", F.lit("")), _flaky_model,
                                                 retries=1, backoff=0.0).collect()}
    assert kept == {1, 3}


def test_retries_keep_to_the_rate():
    calls = []

    def failing(prompts):
        calls.append((time.monotonic(), len(prompts)))
        raise RuntimeError("no answer")

    call = enrich._caller(failing, batch_size=4, retries=1, backoff=0.0, per_task_rate=100.0)
    list(call(iter([pd.DataFrame({"key": list("abcd"), "prompt": list("abcd")})])))
    assert len(calls) == 10
    for (before, _), (at, n) in zip(calls, calls[1:]):
        assert at - before >= n / 100.0 - 1e-3


def test_a_shared_preamble_reaches_the_model_with_every_prompt(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, p string")
    out = enrich.batch_infer(rows, "p", lambda prompts: [x.upper() for x in prompts], preamble="say ", tasks=1)
    assert {r.id: r.response for r in out.collect()} == {1: "SAY A", 2: "SAY B", 3: None}


def test_few_prompts_are_held_at_a_time(spark, monkeypatch):
    """Prompts can be whole pages, so a task's Python must not take thousands at once."""
    def caller(*_):
        def call(frames):
            for f in frames:
                yield pd.DataFrame({"key": f["key"], "response": str(len(f)), "error": None, "attempts": 1})

        return call

    monkeypatch.setattr(enrich, "_caller", caller)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    out = enrich.batch_infer(spark.range(3000).selectExpr("string(id) AS p"), "p", None, tasks=1, batch_size=4).collect()
    assert len(out) == 3000 and max(int(r.response) for r in out) == 4 * enrich.CALLS_HELD
    assert spark.conf.get(name) == before
