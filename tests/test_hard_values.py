"""Values that are long, malformed or outside Latin script, with expected results written by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from atheneum.functions.markup import html_skeleton, strip_markup
from atheneum.functions.names import remove_brackets
from atheneum.functions.names import normalise_name
from atheneum.functions.text import is_json
from atheneum.operators import cleaning, mutate, profiles, reports, search
from atheneum.streaming import messages, runners


def _column(spark, values, expr):
    rows = [(k, v) for k, v in enumerate(values)]
    found = spark.createDataFrame(rows, "k int, v string").select("k", expr.alias("x")).collect()
    return [x for _, x in sorted((r.k, r.x) for r in found)]


def test_only_one_complete_json_value_is_valid(spark):
    good = ['{"a": 1}', "[1, 2]", ' {"a": {"b": [null]}} ', '{"a": 1, "a": 2}', "3"]
    # made up to be almost JSON
    bad = ['{"a": 1} junk', '{"a": 1}}', "[1] [2]", "1, 2", '1, "w": 2', "[1", "", "junk"]
    assert _column(spark, good, is_json("v")) == [True] * len(good)
    assert _column(spark, bad, is_json("v")) == [False] * len(bad)


def test_text_after_a_json_value_is_malformed_everywhere(spark):
    section = '[{"title": "X"}] junk'
    assert _column(spark, [section], profiles.compact_section("v", "projects")) == [""]
    queue = spark.createDataFrame([('{"message_id": 5} junk',), ('{"message_id": 5}',)], "body string").select(
        "body", F.lit("r").alias("routing_key"), F.current_timestamp().alias("enqueued_at"), F.current_timestamp().alias("delivered_at")
    )
    assert {r.outcome for r in messages.message_outcomes(queue).collect()} == {"malformed", "processed"}


def test_long_values_do_not_overflow_the_regex_engine(spark):
    items = "[" + ", ".join(f"'w{k}'" for k in range(50_000)) + "]"
    (joined,) = _column(spark, [items], cleaning.flatten_list_literals("v"))
    assert joined.startswith("w0, w1, ") and joined.endswith(", w49999")
    (found,) = _column(spark, ["x" * 200_000 + " 王a"], search.tokens(F.col("v")))
    assert [len(t) for t in found] == [200_000, 1, 1]
    assert _column(spark, ["<p>" * 20_000 + "hi"], strip_markup("v")) == ["hi"]
    quoted = ['<p title="a>b">hi</p>', "<p title = 'a>b<c'>hi", '<p title="x>hi', "1 < 2 <b>hi</b>"]
    assert _column(spark, quoted, strip_markup("v")) == ["hi", "hi", "hi", "1 < 2 \nhi"]


def test_long_bracketed_names(spark):
    values = ["Ann (née " + "b" * 100_000 + ") Lee", "a" * 100_000 + "(" * 50, "x) (y（z) w）v", "()" * 50_000 + "Bo"]
    assert _column(spark, values, remove_brackets("v")) == ["Ann  Lee", "a" * 100_000, "x) v", "Bo"]


def test_ids_keep_every_digit(spark):
    values = ["12.0", "0012", "1.2e1", "12.000000001", "9" * 33, "-7", "-0", "1e3", "0.5", ".", "x", "120e-1", "+5", " 8 "]
    expected = ["12", "12", "12", None, "9" * 33, "-7", "0", "1000", None, None, None, "12", "5", "8"]
    rows = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    found = {r.k: r.x for r in rows.select("k", cleaning.normalise_id_text("v").alias("x")).collect()}
    assert [found[k] for k in range(len(values))] == expected


def test_accents_go_in_every_script_and_vowel_signs_stay(spark):
    assert _column(spark, ["й Ά é ế", "राम", "é"], normalise_name("v")) == ["и Α e e", "राम", "e"]


def test_deep_taxonomies_are_walked_to_the_end(spark):
    chain = [(f"n{k}", f"name {k}", f"n{k - 1}" if k else None, k) for k in range(80)]
    walk = reports.taxonomy_walk(spark.createDataFrame(chain, "id string, name string, parent string, sort int"))
    assert sorted(r.depth for r in walk.collect()) == list(range(80))


def test_unmatched_patch_keys_with_a_blank_last_patch_are_reported(spark):
    target = spark.createDataFrame([("a", "old")], "k string, email string")
    patches = spark.createDataFrame([("a", "new", 1), ("z", "", 1), (None, "x", 1)], "k string, email string, n int")
    patched, unmatched = mutate.patch_from_table(target, patches, "k", "email", ["n"])
    assert [r.email for r in patched.collect()] == ["new"] and [r.k for r in unmatched.collect()] == ["z"]


def test_late_log_segments_are_kept_by_the_stream(spark, sf0001, scratch_dir):
    entry = spark.read.parquet(f"{sf0001}/binlog_entries.parquet").where("event_type = 'INSERT' AND size(rows) = 1").limit(1)
    source, sink, marks = (os.path.join(scratch_dir, x) for x in ("in", "out", "marks"))
    for position in (50_000_000, 1000, 60_000_000):
        entry.withColumn("seq", F.lit(position).cast("long")).coalesce(1).write.mode("append").parquet(source)
        runners.run_normalise(spark, source, sink, marks)
    assert sorted(r.seq for r in spark.read.parquet(sink).collect()) == [1000, 50_000_000, 60_000_000]


def test_quoted_attributes_may_hold_angle_brackets(spark):
    pages = ['<p title="a>b">hi</p>', "<P data-x='<i>' >x</P>", "<a href=it's>y</a> don't", '<b t="open>z</b>', "<p " + "k='v' " * 50_000 + ">w</p>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "k int, html string")
    found = [r[0] for r in rows.orderBy("k").select(html_skeleton("html")).collect()]
    assert found == ["<p>hi</p>", "<p>x</p>", "<a>y</a> don't", "<b>z</b>", "<p>w</p>"]
