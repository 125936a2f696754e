"""Operators on small rows built in the tests (names, companies and
addresses here are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from atheneum.operators import biblio, mutate, reports, search
from atheneum.operators.ranking import number_rows

PAPER_COLS = "id bigint, title string, paper_source string, author_list string, affiliations string, " \
             "addresses string, addr_affi_mapping string"


def papers(spark, rows):
    return spark.createDataFrame(rows, PAPER_COLS)


def test_company_attribution_worked_example(spark):
    p = papers(spark, [(1, "T", "J", "Wu, A; Li, B", "Acme Ltd; Uni",
                        "[Wu, A; Li, B] Acme Ltd, X; [Li, B] Uni, Y", '{"Acme Ltd, X": "ACME LTD"}')])
    got = {(r.author, r.company_addresses, r.other_addresses)
           for r in biblio.company_authors(p, ["acme ltd"]).collect()}
    assert got == {("Wu, A", "Acme Ltd, X", ""), ("Li, B", "Acme Ltd, X", "Uni, Y")}


def test_company_attribution_needs_listed_affiliation_and_good_map(spark):
    p = papers(spark, [
        (1, "T", "J", "Wu, A", "Other Co", "[Wu, A] Acme Ltd, X", '{"Acme Ltd, X": "acme ltd"}'),
        (2, "T", "J", "Wu, A", "Acme Ltd", "[Wu, A] Acme Ltd, X", '{"Acme Ltd, X": "acme'),
        (3, "T", "J", "Wu, A", "Acme Ltd", "Acme Ltd, X", '{"Acme Ltd, X": "acme ltd"}'),
    ])
    assert biblio.company_authors(p, ["acme ltd"]).count() == 0


def test_company_attribution_joins_rows_of_one_id(spark):
    """Repeats stay in block order, and rows that share an id, or have none, count as one paper."""
    to_acme = '{"Acme Ltd, X": "acme ltd", "Acme Ltd, Z": "Acme Ltd"}'
    p = papers(spark, [
        (1, None, None, None, "Acme Ltd", "[Wu, A] Uni, Y; [Wu, A; Li, B; Wu, A] Acme Ltd, X; [Wu, A] Acme Ltd, Z", to_acme),
        (2, "T", "J", None, "Acme Ltd", "[Wu, A] Uni, Y; [Li, B] Lab, V", None),
        (2, "T", "J", None, "Acme Ltd; Beta Inc.", "[Wu, A] Acme Ltd, X; [] Acme Ltd, Z", to_acme),
        (None, "T", "J", None, "Acme Ltd", "[Wu, A] Acme Ltd, X", to_acme),
        (None, "T", "J", None, "Acme Ltd", "[Wu, A] Uni, Y", "{}"),
        (3, "T", "J", None, "Acme Ltd", None, to_acme),
        (4, "T", "J", None, None, "[Wu, A] Acme Ltd, X", to_acme),
    ])
    got = sorted(map(tuple, biblio.company_authors(p).collect()), key=repr)
    assert got == sorted([
        ("acme ltd", 1, "Wu, A", "Acme Ltd, X; Acme Ltd, X; Acme Ltd, Z", "Uni, Y", None, None),
        ("acme ltd", 1, "Li, B", "Acme Ltd, X", "", None, None),
        ("acme ltd", 2, "Wu, A", "Acme Ltd, X", "Uni, Y", "T", "J"),
        ("acme ltd", None, "Wu, A", "Acme Ltd, X", "Uni, Y", "T", "J"),
    ], key=repr)


def test_align_authors_worked_example(spark):
    p = papers(spark, [
        (1, "", "", "A;B", "Acme", None, None),
        (2, "", "", "A;B", "Acme;Uni", None, None),
        (3, "", "", "A;B", "Acme;Uni;Lab", None, None),
        (4, "", "", None, "Acme", None, None),
    ])
    got = {(r.paper_id, r.position, r.author, r.outcome, r.reason)
           for r in biblio.align_authors_affiliations(p, "acme").collect()}
    assert got == {(1, 1, "A", "paired", None), (1, 2, "B", "paired", None), (2, 1, "A", "paired", None),
                   (3, 0, None, "skipped", "count_mismatch"), (4, 0, None, "skipped", "empty_list")}


def test_affiliation_counts_worked_example(spark):
    p = papers(spark, [(1, "", "", "", "Acme; ACME; Beta", None, None), (2, "", "", "", "acme", None, None)])
    got = {(r.affiliation, r.paper_count) for r in biblio.affiliation_counts(p).collect()}
    assert got == {("acme", 2), ("beta", 1)}


def test_non_academic_filter_worked_example(spark):
    p = papers(spark, [(1, "", "", "", "north university; acme; international widgets", None, None)])
    got = [(r.rank, r.affiliation) for r in biblio.non_academic_affiliations(p).collect()]
    assert got == [(1, "acme")]


def test_number_rows_equals_a_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).alias("g"), F.col("id").alias("k")).repartition(5)
    order = (F.col("g").desc(), F.col("k").asc())
    want = {(r.k, r.n) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert {(r.k, r.n) for r in number_rows(df, order, "n").collect()} == want


def test_keyword_year_matrix_worked_example(spark):
    t = spark.createDataFrame([
        ("s", 1, "k1", 1, 2020, 2), ("s", 1, "k1", 2, 2021, 1),
        ("s", 2, "k2", 1, 2021, 4), ("s", 2, "k2", 2, 2022, 9),
    ], "teacher_id string, keyword_pos int, keyword string, entry_pos int, year int, count bigint")
    got = sorted((r.year, r.keyword_pos, r["count"]) for r in reports.keyword_year_matrix(t).collect())
    assert got == [(2020, 1, 2), (2020, 2, 0), (2021, 1, 1), (2021, 2, 4)]


def test_patch_last_blank_patch_changes_nothing(spark):
    target = spark.createDataFrame([(1, "k", "old@x.org")], "id bigint, teacher_id string, email string")
    patches = spark.createDataFrame([("k", "new@x.org", "f", 1), ("k", " ", "f", 2), ("z", "a@b.c", "f", 3)],
                                    "teacher_id string, email string, source_file string, row_num int")
    patched, unmatched = mutate.patch_from_table(target, patches, "teacher_id", "email", ["source_file", "row_num"])
    assert [(r.email, r.patched) for r in patched.collect()] == [("old@x.org", False)]
    assert [r.teacher_id for r in unmatched.collect()] == ["z"]


def test_upsert_is_idempotent_and_last_write_wins(spark):
    schema = "k string, v int, ts timestamp"
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([("a", 1, t0), ("b", 2, t0), (None, 3, t0)], schema)
    batch = spark.createDataFrame([("a", 10, t0 + dt.timedelta(1)), ("a", 11, t0 + dt.timedelta(2)),
                                   ("c", 5, t0), (None, 7, t0)], schema)
    once = mutate.upsert_by_key(target, batch, ["k"], ["ts"])
    twice = mutate.upsert_by_key(once, batch, ["k"], ["ts"])
    assert sorted(map(tuple, once.select("k", "v").collect()), key=repr) == \
        sorted([("a", 11), ("b", 2), ("c", 5), (None, 7)], key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_suggestion_terms_worked_example(spark):
    df = spark.createDataFrame([(1, "Li Wei"), (2, "Li"), (3, None)], "id bigint, n string")
    got = {(r.id, r.term) for r in search.suggestion_terms(df, "id", "n").collect()}
    assert got == {(1, "li wei"), (1, "wei"), (1, "li"), (1, "li "), (1, "li w"), (1, "li we"), (2, "li")}


def test_dedupe_keep_best_worked_example(spark):
    from atheneum.operators import cleaning

    df = spark.createDataFrame([("n", "10", 1), ("n", "9", 2), ("n", "x", 3)], "name string, index string, r int")
    idx = cleaning.numeric_text("index")
    got = cleaning.dedupe_keep_best(df, ["name"], [idx.isNull(), idx, F.col("r")]).collect()
    assert [r["index"] for r in got] == ["9"]


def test_parse_json_columns_with_camel_case_keys(spark):
    from atheneum.operators import cleaning

    df = spark.createDataFrame([('{"school_name": "A", "rank_list": [{"year_x": 1}]}',), ("{bad",), ("",)], "j string")
    out = cleaning.parse_json_columns(df, {"j": "struct<school_name:string,rank_list:array<struct<year_x:int>>>"},
                                      camel=True)
    assert out.schema["j"].dataType.simpleString() == "struct<schoolName:string,rankList:array<struct<yearX:int>>>"
    got = [r.j for r in out.collect()]
    assert got[0].schoolName == "A" and got[0].rankList[0].yearX == 1 and got[1] is None and got[2] is None


def test_employment_history(spark):
    from atheneum.operators import cleaning

    df = spark.createDataFrame([("Acme, Engineer；Beta Labs; ",), (None,)], "e string")
    got = [[tuple(x) for x in r[0]] for r in df.select(cleaning.employment_history("e")).collect()]
    assert got == [[("Acme", "Engineer"), ("Beta Labs", None)], []]


def test_skip_processed_and_first_accepted(spark):
    from atheneum.operators import cleaning

    rows = spark.createDataFrame([(1, "a", 2, True), (1, "a", 1, False), (2, "b", 5, True), (3, "c", 1, None)],
                                 "paper int, author string, rnk int, ok boolean")
    ledger = spark.createDataFrame([(2, "b")], "paper int, author string")
    left = cleaning.skip_processed(rows, ledger, ["paper", "author"])
    assert sorted(r.paper for r in left.collect()) == [1, 1, 3]
    chosen = reports.first_accepted(rows, "paper", [F.col("rnk")], F.col("ok"))
    assert sorted((r.paper, r.rnk) for r in chosen.collect()) == [(1, 2), (2, 5)]
    assert [r.paper for r in cleaning.distinct_keys(rows, "paper").orderBy("paper").collect()] == [1, 2, 3]


def test_skip_processed_with_missing_and_repeated_keys(spark):
    from atheneum.operators import cleaning

    keys = "paper int, author string"
    rows = spark.createDataFrame([(1, None), (1, "a"), (1, "a"), (None, "a"), (None, None), (2, ""), (2, "b"), (0, "")], keys)
    ledger = spark.createDataFrame([(1, None), (1, None), (None, "a"), (2, "b"), (2, "b"), (None, "")], keys)
    left = cleaning.skip_processed(rows, ledger, ["paper", "author"])
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [(1, "a"), (1, "a"), (None, None), (2, ""), (0, "")], key=repr)
    assert cleaning.skip_processed(rows, ledger.limit(0), ["paper", "author"]).count() == 8


def test_export_partitioned_writes_one_folder_per_value(spark, scratch_dir):
    import os

    from atheneum.sources.files import export_partitioned

    df = spark.createDataFrame([("acme", 1), ("beta", 2), ("acme", 3)], "org string, n int")
    path = os.path.join(scratch_dir, "out")
    export_partitioned(df, path, "csv", by=["org"])
    assert sorted(d for d in os.listdir(path) if d.startswith("org=")) == ["org=acme", "org=beta"]
    back = spark.read.option("header", "true").csv(path)
    assert sorted((r.org, int(r.n)) for r in back.collect()) == [("acme", 1), ("acme", 3), ("beta", 2)]


def test_validation_worked_example(spark):
    from atheneum.operators import cleaning

    rows = spark.createDataFrame([(0, "Ann", "S", "a@b.c"), (1, "Ann", "S", None), (2, "Ann", "S", ""),
                                  (3, "Ann", "S", "a@bc")], "id bigint, name string, school string, email string")
    out = rows.select("id", cleaning.failed_rules(["id", "name", "school"], "email").alias("f"))
    got = {r.id: r.f for r in out.collect()}
    assert got == {0: ["missing_id"], 1: [], 2: ["invalid_email"], 3: ["invalid_email"]}


def test_routing_worked_example(spark):
    from atheneum.plans import changes
    from atheneum.streaming import cdc

    def img(**kv):
        return [(k, v) for k, v in kv.items()]

    entries = spark.createDataFrame([
        (1, "ROWDATA", "scholar_db", changes.BASE, "UPDATE",
         [(img(id="7", email="a@x.org"), img(id="7", email="b@x.org"))], None),
        (2, "ROWDATA", "scholar_db", changes.BASE, "UPDATE",
         [(img(id="8", school_name="A"), img(id="8", school_name="B"))], None),
        (3, "ROWDATA", "scholar_db", changes.PROFILES, "UPDATE",
         [(img(teacher_id="t", city="X"), img(teacher_id="t", city="Y"))], None),
        (4, "TRANSACTIONEND", "scholar_db", None, None, [], None),
    ], cdc.ENTRY_SCHEMA)
    routed = cdc.route(cdc.normalise(entries), changes.SCHOLAR_RULES, changes.KEY_FIELDS, changes.DATABASE)
    got = sorted((r.seq, r.action, r.priority, r.record_key) for r in routed.collect())
    assert got == [(1, "reindex", "high", "7"), (2, "reindex", "normal", "8")]


def test_xml_to_records_keeps_repeated_children(spark):
    from atheneum.operators.extract import xml_to_records

    # A made-up order document with attributes and repeated children.
    doc = '<order id="7"><line sku="a">2</line><line sku="b">3</line><note>x</note></order>'
    df = spark.createDataFrame([(doc,), ("<order id='8'><line sku='c'>1</line><line sku='d'>4</line></order>",),
                                ("<order id='9'><line sku='e'>1</line><gift>y</gift></order>",)], "x string")
    schema = "_id long, line array<struct<_VALUE:string,_sku:string>>, note string, gift string"
    out = xml_to_records(df, "x", schema).select("record").collect()
    first = out[0].record
    assert first._id == 7 and [ln._sku for ln in first.line] == ["a", "b"] and first.note == "x"
    assert [ln._sku for ln in out[1].record.line] == ["c", "d"]
    assert [ln._sku for ln in out[2].record.line] == ["e"] and out[2].record.gift == "y"


def test_run_metrics_and_faceted_search(spark):
    import datetime as dt

    from atheneum.operators import search

    t0 = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([
        ("load", "ok", t0, t0 + dt.timedelta(seconds=10)),
        ("load", "failed", t0, t0 + dt.timedelta(seconds=20)),
        ("sync", "ok", t0, t0 + dt.timedelta(seconds=4)),
    ], "job string, status string, started timestamp, finished timestamp")
    got = {r.job: (r.runs, r.successes, r.failures, r.success_pct, r.mean_seconds)
           for r in reports.run_metrics(log, "job", F.col("status") == "ok", "started", "finished").collect()}
    assert got == {"load": (2, 1, 1, 50.0, 15.0), "sync": (1, 1, 0, 100.0, 4.0)}

    rows = spark.createDataFrame([("USA", "a,b"), ("USA", "c"), ("Japan", "a"), (None, "a")], "region string, tags string")
    from atheneum.functions.text import split_list

    out = search.faceted_search(rows, {"region": ["USA", "Japan"]},
                                {"region": search.as_facet(F.col("region"))},
                                {"tags": (split_list("tags", ","), ["a"])})
    assert {(r.facet, r.value, r.row_count) for r in out.collect()} == {("region", "USA", 1), ("region", "Japan", 1)}


def test_keyword_filters_and_truthy_flags(spark):
    from atheneum.operators import cleaning

    df = spark.createDataFrame([("Professor of X", "Acme Hospital", 1, "yes"), ("professor", None, 0, ""),
                                ("Lecturer", "Uni", None, None)], "title string, school string, n int, s string")
    inc = cleaning.include_by_keywords(df, {"title": ("any", ["Professor", "Lecturer"]), "missing": ("any", ["x"]),
                                           "school": ("all", [])})
    assert sorted(r.title for r in inc.collect()) == ["Lecturer", "Professor of X"]
    both = cleaning.include_by_keywords(df, {"title": ("all", ["Prof", "X"])})
    assert [r.title for r in both.collect()] == ["Professor of X"]
    exc = cleaning.exclude_by_keywords(df, {"school": ("any", ["Hospital"]), "n": ("any", ["^0$"])})
    assert [r.title for r in exc.collect()] == ["Lecturer"]
    flags = df.select(cleaning.truthy(df, "n").alias("n"), cleaning.truthy(df, "s").alias("s")).collect()
    assert [(r.n, r.s) for r in flags] == [(True, True), (False, False), (False, False)]


def test_publish_any_rows_under_a_routing_key(spark):
    import json

    from atheneum.streaming import cdc

    df = spark.createDataFrame([(1, "a", 2.5)], "id bigint, name string, score double")
    out = cdc.publish_json(df, "scores.updated", fields=("id", "name", "score")).collect()
    assert out[0].routing_key == "scores.updated" and json.loads(out[0].body) == {"id": 1, "name": "a", "score": 2.5}


def test_reshape_and_union_sources(spark):
    import pytest

    from atheneum.operators import cleaning

    df = spark.createDataFrame([(1, "a", "x")], "id int, name string, tmp string")
    out = cleaning.reshape_columns(df, drop=["tmp", "absent"], rename={"name": "full_name", "nope": "z"})
    assert out.columns == ["id", "full_name"]
    with pytest.raises(ValueError):
        cleaning.reshape_columns(df, rename={"name": "id"})
    a = spark.createDataFrame([(1, "a")], "id int, name string")
    b = spark.createDataFrame([("b", 2, "x")], "name string, id int, extra string")
    u = cleaning.union_sources({"first": a, "second": b})
    assert sorted((r.source, r.id, r.name, r.extra) for r in u.collect()) == [("first", 1, "a", None),
                                                                             ("second", 2, "b", "x")]
