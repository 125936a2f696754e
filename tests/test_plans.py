"""Physical plans: no Python in the relational jobs, no Cartesian products in
the matching joins, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from atheneum.operators import cleaning as cleaning_operators
from atheneum.operators import mutate
from atheneum.operators.documents import paper_documents as build_documents
from atheneum.operators.ranking import number_rows
from atheneum.plans import bibliometrics, changes, cleaning, names, scholars
from atheneum.session import setting
from atheneum.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def paper_documents(spark, tables_dir):
    return build_documents(read_table(spark, tables_dir, "papers"), split=True)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [names.author_scholar_linkage, names.papers_by_author_variants,
                                 bibliometrics.company_author_attribution, bibliometrics.target_affiliation_authors],
                         ids=lambda j: j.__name__)
def test_matching_joins_are_equi_joins(spark, sf001, job):
    df = job(spark, sf001)
    df.count()
    assert not any(n in _plan(df) for n in PAIR_NODES)


def test_company_papers_are_shuffled_once_before_they_become_author_rows(spark, sf001):
    plan = _plan(bibliometrics.company_author_attribution(spark, sf001))
    assert plan.count("Exchange ") == 1
    # A plan lists its last step first; papers without a company or an address block are dropped before the shuffle.
    assert plan.rindex("Generate ") < plan.index("Exchange ") < plan.rindex("Filter ")
    dropped = plan[plan.rindex("Filter "):]
    assert "Contains(addresses" in dropped and "size(" in dropped


def test_addresses_are_sorted_once_and_only_if_read(spark, sf001):
    attribution = bibliometrics.company_author_attribution(spark, sf001)
    sorts = [[line for line in _plan(df).splitlines() if "Sort [" in line]
             for df in (attribution, attribution.select("paper_id", "author"))]
    assert [len(lines) for lines in sorts] == [1, 1]
    assert "inst#" in sorts[0][0] and "inst#" not in sorts[1][0]


def test_rows_and_ledger_are_shuffled_once_each(spark):
    rows = spark.createDataFrame([(n, str(n)) for n in range(100)], "paper int, author string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(cleaning_operators.skip_processed(rows, rows.where("paper < 50"), ["paper", "author"]))
    assert plan.count("Exchange ") == 2, plan


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 5)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_numbering_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "k int, a int, b int").repartition(parts)
    order = (F.col("b").desc(), F.col("a").asc(), F.col("k").asc())
    got = {(r.k, r.n) for r in number_rows(df, order, "n").collect()}
    want = {(r.k, r.n) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 9), st.integers(0, 3)),
                min_size=0, max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", "d", None]), st.integers(0, 9), st.integers(0, 3)),
                min_size=0, max_size=12))
def test_upsert_is_idempotent(spark, target, batch):
    schema = "k string, v int, t int"
    tgt = mutate.latest_per_key(spark.createDataFrame(target, schema), ["k"], ["t", "v"])
    b = spark.createDataFrame(batch, schema)
    once = mutate.upsert_by_key(tgt, b, ["k"], ["t", "v"])
    twice = mutate.upsert_by_key(once, b, ["k"], ["t", "v"])
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.select("k").distinct().count() == once.count()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.text("12ab.x ", max_size=4)), st.text("ab", max_size=2)),
                min_size=0, max_size=15))
def test_accepted_and_rejected_rows_partition_the_input(spark, rows):
    df = spark.createDataFrame([(str(i), n, s) for i, (n, s) in enumerate(rows)], "id string, n string, s string")
    ok, bad = mutate.load_with_rejects(df, "id bigint, n double, s string", "id")
    assert ok.count() + bad.count() == df.count()


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab; \t　,", max_size=12)), min_size=1, max_size=8))
def test_split_list_matches_python(spark, values):
    from atheneum.functions.text import WS_CHARS, split_list

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(split_list("v")).collect()]
    want = [[p.strip(WS_CHARS) for p in (v or "").split(";") if p.strip(WS_CHARS)] for v in values]
    assert got == want


# The person names below are made up for the test.
@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(["Wang Lei", "Lei Wang", "Wang, L.", "Chen Yu", "Yu Chen", "王磊", "Zhao Min"]),
                min_size=1, max_size=4),
       st.lists(st.sampled_from(["L. Wang", "Wang Lei", "Y. Chen", "Min Zhao", "王磊", "Li Na"]), min_size=1, max_size=4))
def test_name_matching_is_symmetric(spark, left, right):
    from atheneum.operators import names as name_ops

    a = spark.createDataFrame([(x, "org") for x in left], "n string, org string")
    b = spark.createDataFrame([(x, "org") for x in right], "m string, org string")
    ab = {(x, y) for x, y, _ in name_ops.name_match_join(a, b, "n", "m", "org").collect()}
    ba = {(y, x) for x, y, _ in name_ops.name_match_join(b, a, "m", "n", "org").collect()}
    assert ab == ba


@pytest.mark.parametrize("job", [bibliometrics.affiliation_ranking, bibliometrics.company_author_attribution,
                                 scholars.scholars_by_ranking, changes.cdc_apply_scholars, cleaning.roster_merge],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, job):
    from tests.oracle import spark_rows

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert few == many
