"""Name linkage against brute force: all pairs compared in Python at sf0.01."""

from __future__ import annotations

import pytest
from atheneum.operators import names
from atheneum.plans import names as name_jobs


def test_every_reading_links(spark):
    pairs = [("王行", "Wang Hang"), ("王行", "Wang Xing"), ("王行", "Xing, Wang"), ("王乐", "Wang, Y."), ("王乐", "L. Wang"),
             ("单行", "Shan Hang"), ("曾乐行", "Zeng Yue-Xing"), ("王" + "行" * 30, "Wang Hang"), ("王" + "行乐" * 6, "Wang Xing")]
    others = [("王行", "Wang Lei"), ("王行", "Li Hang"), ("王" + "行" * 30, "Wang Lei")]
    rows = [(a, b, k) for k, (a, b) in enumerate(pairs + others)]
    table = spark.createDataFrame(rows, "han string, latin string, k int")
    found = names.name_match_join(table.select("han", "k"), table.select("latin", "k"), "han", "latin", "k").collect()
    assert sorted((r.han, r.latin) for r in found) == sorted(pairs)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_variant_search_finds_every_exact_name_occurrence(spark, data_root, folder):
    import os

    import pandas as pd

    path = os.path.join(data_root, folder)
    got = {tuple(r) for r in name_jobs.papers_by_author_variants(spark, path).collect()}
    papers = pd.read_parquet(f"{path}/papers.parquet")
    scholars = pd.read_parquet(f"{path}/scholars.parquet")

    def parts(t):
        return [x.strip() for x in (t or "").split(";") if x.strip()]

    by_name = {}
    for _, s in scholars.iterrows():
        if s.derived_teacher_name and s.derived_teacher_name.strip():
            affs = {x.strip().lower() for x in (s.school_name_en, s.school_name) if x is not None}
            by_name.setdefault(s.derived_teacher_name.strip(), []).append((s.id, affs))
    exact = set()
    for _, p in papers.iterrows():
        paper_affs = {a.lower() for a in parts(p.affiliations)}
        for a in parts(p.author_list):
            for sid, affs in by_name.get(a, []):
                if affs & paper_affs:
                    exact.add((sid, p.id))
    assert exact and exact <= got


def test_expanded_names_are_never_broadcast(spark, scratch_dir):
    """Estimates see one short name where there are dozens of variants, so a large table would fill the driver."""
    people = [(k, f"Wei Li{k}", "Norvale University", None) for k in range(300)]
    spark.createDataFrame(people, "id long, derived_teacher_name string, school_name_en string, school_name string") \
        .write.parquet(f"{scratch_dir}/scholars.parquet")
    papers = [(k, f"Ada Moor; Li{k}, W.", "Elsewhere; NORVALE University" if k % 2 else "Elsewhere") for k in range(300)]
    spark.createDataFrame(papers, "id long, author_list string, affiliations string").write.parquet(f"{scratch_dir}/papers.parquet")
    found = name_jobs.papers_by_author_variants(spark, scratch_dir)
    assert sorted(map(tuple, found.collect())) == [(k, k) for k in range(1, 300, 2)]
    scholars = spark.read.parquet(f"{scratch_dir}/scholars.parquet")
    for expanded in (names.name_variant_table, names.name_key_table):
        joined = scholars.join(expanded(scholars, "derived_teacher_name").withColumnRenamed("name", "derived_teacher_name"), "derived_teacher_name")
        assert "BroadcastExchange" not in joined._jdf.queryExecution().executedPlan().toString()
