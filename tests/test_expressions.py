"""Worked examples for the shared expressions, on small rows built here (names,
pages and ids are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from atheneum.functions.markup import html_skeleton, strip_markup
from atheneum.functions.names import normalise_name
from atheneum.functions.text import json_string_array, lower_keys, ranking_bound, split_list
from atheneum.operators import cleaning
from atheneum.operators.patents import applicant_pieces


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_list_trims_drops_blanks_keeps_repeats(spark):
    assert one_col(spark, [" A ; ;B;A", None, "　x\t;", ""], split_list) == [["A", "B", "A"], [], ["x"], []]


def test_lower_keys_once_per_row_in_first_seen_order(spark):
    assert one_col(spark, ["Acme; ACME; Beta", "b;a;B"], lower_keys) == [["acme", "beta"], ["b", "a"]]


def test_ranking_bound(spark):
    got = one_col(spark, ["101-150", "50", "1001+", "-5", None, "", " 7 ", "n/a"], ranking_bound)
    assert got == [101, 50, 999999, 999999, 999999, 999999, 7, 999999]


def test_json_string_array_strict(spark):
    got = one_col(spark, ['["a","b"]', "['a', 'b']", "[a, b", "", None, '{"a": 1}', "[1, 2]"], json_string_array)
    assert got == [["a", "b"], [], [], [], [], [], ["1", "2"]]


def test_mixed_lists(spark):
    got = one_col(spark, ['["a","b"]', "a, b", "[a, b", None, "x; y"], cleaning.parse_mixed_lists)
    assert got == [["a", "b"], ["a", "b"], ["[a", "b"], [], ["x", "y"]]


def test_flatten_list_literals(spark):
    got = one_col(spark, ["['a', 'b']", "[1, 2]", "[]", None, ' ["x", \'y\'] ', "plain "], cleaning.flatten_list_literals)
    assert got == ["a, b", "[1, 2]", "", None, "x, y", "plain"]


def test_recode_flag(spark):
    got = one_col(spark, ["1", "1.0", "0", "0.0", "yes", "", None], cleaning.recode_flag)
    assert got == ["yes", "yes", "no", "no", "yes", "", None]


def test_split_person_names(spark):
    df = spark.createDataFrame([("Ann B. Cole",), ("Ann",), (None,), ("  ",)], "n string")
    first, last = cleaning.split_person_names("n")
    assert [tuple(r) for r in df.select(first, last).collect()] == [
        ("Ann B.", "Cole"), ("Ann", ""), ("", ""), ("", "")]


def test_strip_markup(spark):
    got = one_col(spark, ["<p>a&amp;b</p><p>c</p>", "&amp;lt;", None, "a\x01b\n\n\n\nc"], strip_markup)
    assert got == ["a&b\n\nc", "&lt;", "", "ab\n\nc"]


def test_html_skeleton(spark):
    page = '<DIV id="x"><p> </p><p>Hi<br></p><script>f("</p>")</script>tail<!-- c --></DIV>'
    assert one_col(spark, [page, None, "error"], html_skeleton) == ["<div><p></p><p>Hi<br></p>tail</div>", "", ""]


def test_html_skeleton_pruned(spark):
    page = '<div id="x"><p> </p><p>Hi<br></p><script>f()</script></div>'
    got = one_col(spark, [page, None], lambda c: html_skeleton(c, prune=True))
    assert got == ["<div><p>Hi<br></p></div>", ""]


def test_normalise_name(spark):
    got = one_col(spark, ["a (b (c) d) e", "a (b", "José  Núñez", "王（小）磊", None], normalise_name)
    assert got == ["a e", "a", "Jose Nunez", "王磊", None]


def test_applicant_pieces(spark):
    got = one_col(spark, ["Acme Co., Ltd., Beta", "Acme, Inc., Beta", "Foo LLC, Bar"], lambda c: applicant_pieces("v"))
    assert got == [["Acme Co., Ltd.", "Beta"], ["Acme", "Inc.", "Beta"], ["Foo LLC, Bar"]]


def test_normalised_export_ids(spark):
    got = one_col(spark, ["12.0", "0012", "1.2e1", "12.5", "x", "", None, "278582790902040"],
                  cleaning.normalise_id_text)
    assert got == ["12", "12", "12", None, None, None, None, "278582790902040"]
