"""Outputs written by the jobs read back equal to the job results."""

from __future__ import annotations

import json
import os

from atheneum.plans import bibliometrics, changes, cleaning, scholars
from atheneum.streaming import cdc, runners
from tests.oracle import rows_of


def test_ranked_report_round_trip(spark, sf001, scratch_dir):
    ranked = bibliometrics.nonacademic_affiliation_ranking(spark, sf001)
    path = os.path.join(scratch_dir, "report")
    bibliometrics.write_ranked_report(ranked, path)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    ranks = []
    for f in parts:
        with open(os.path.join(path, f)) as fh:
            ranks += [int(line.split(",")[0]) for line in fh.read().splitlines()[1:] if line]
    assert ranks == list(range(1, ranked.count() + 1))


def test_company_folders_and_journal_folders(spark, sf001, scratch_dir):
    attribution = bibliometrics.company_author_attribution(spark, sf001)
    out = os.path.join(scratch_dir, "by_company")
    bibliometrics.write_by_company(attribution, out)
    companies = {r.company for r in attribution.select("company").distinct().collect()}
    assert len([d for d in os.listdir(out) if d.startswith("company=")]) == len(companies)
    back = spark.read.parquet(out).select(*attribution.columns)
    assert rows_of(back.collect()) == rows_of(attribution.collect())
    sel = bibliometrics.journal_paper_selection(spark, sf001)
    jpath = os.path.join(scratch_dir, "by_journal")
    bibliometrics.write_by_journal(sel, jpath)
    assert spark.read.parquet(jpath).count() == sel.count()


def test_skipped_papers_written_apart(spark, sf001, scratch_dir):
    result = bibliometrics.target_affiliation_authors(spark, sf001)
    path = os.path.join(scratch_dir, "aligned")
    bibliometrics.write_alignment(result, path)
    assert spark.read.parquet(f"{path}/paired").count() + spark.read.parquet(f"{path}/skipped").count() \
        == result.count()


def test_taxonomy_json_trees(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "trees")
    scholars.write_taxonomy_trees(spark, sf001, path)
    trees = [json.loads(line) for f in os.listdir(path) if f.startswith("part-")
             for line in open(os.path.join(path, f)) if line.strip()]
    walk = {r.id: r for r in scholars.taxonomy_tree_export(spark, sf001).collect()}

    def visit(node, depth):
        assert walk[node["id"]].depth == depth
        kids = node.get("children")
        assert (kids is None) == walk[node["id"]].is_leaf
        return 1 + sum(visit(k, depth + 1) for k in kids or [])

    assert sum(visit(t, 0) for t in trees) == len(walk)


def test_record_cleaning_report_counts(spark, sf001, scratch_dir):
    report = cleaning.record_cleaning_report(spark, sf001, os.path.join(scratch_dir, "records"))
    valid = cleaning.record_cleaning_run(spark, sf001).count()
    fetched = spark.read.parquet(f"{sf001}/scholars.parquet").count()
    assert report == {"fetched": fetched, "valid": valid, "stored": valid}


def test_publish_stream_bodies_parse(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    spark.read.parquet(f"{sf001}/binlog_entries.parquet").write.parquet(src)
    sink = os.path.join(scratch_dir, "msgs")
    runners.run_publish(spark, src, sink, os.path.join(scratch_dir, "ckpt"),
                        changes.SCHOLAR_RULES, changes.KEY_FIELDS, changes.DATABASE)
    msgs = spark.read.json(sink)
    batch = cdc.publish_json(changes.routed_actions(spark, sf001))
    got = sorted((r.routing_key, json.dumps(json.loads(r.body), sort_keys=True)) for r in msgs.collect())
    want = sorted((r.routing_key, json.dumps(json.loads(r.body), sort_keys=True)) for r in batch.collect())
    assert got == want
    assert all(isinstance(json.loads(b)["seq"], int) for _, b in got[:5])


def test_all_company_reports_from_one_pass(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "company_reports")
    counts = bibliometrics.write_company_reports_all(spark, sf001, out)
    assert counts == {
        "attribution": bibliometrics.company_author_attribution(spark, sf001).count(),
        "journals": bibliometrics.company_journal_counts(spark, sf001).count(),
        "frequent": bibliometrics.frequent_company_organisations(spark, sf001).count(),
    }


def test_dossier_rows_without_id_are_reported(spark, sf001):
    assert scholars.scholar_dossier_failures(spark, sf001).count() == \
        spark.read.parquet(f"{sf001}/scholars.parquet").where("id IS NULL").count()


def test_a_dominant_journal_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, concat('j', id % 7), 'hot') as paper_source", "sha2(string(id), 256) as title")
    path = os.path.join(scratch_dir, "hot_journal")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        bibliometrics.write_by_journal(rows, path)
    finally:
        spark.conf.set(key, before)
    assert len([f for f in os.listdir(os.path.join(path, "paper_source=hot")) if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(path).count() == 200_000
