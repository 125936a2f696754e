"""Centrality scores against a direct solution of their equations."""

from __future__ import annotations

import os

import numpy as np
import pytest

from atheneum.operators.centrality import centrality
from atheneum.plans.scholars import scholar_network_centrality


def solved(links: dict[tuple[str, str], float]) -> dict[str, float]:
    names = sorted({x for pair in links for x in pair})
    at = {x: k for k, x in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for (a, b), w in links.items():
        weights[at[a], at[b]] = weights[at[b], at[a]] = w
    passed = weights / weights.sum(0)
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores, strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_equal_the_solution(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    links: dict[tuple[str, str], float] = {}
    for r in spark.read.parquet(f"{path}/coauthors.parquet").collect():
        if r.partner_id is not None and r.partner_id != r.teacher_id and (r.num_cooperation or 0) > 0:
            pair = tuple(sorted((r.teacher_id, r.partner_id)))
            links[pair] = max(links.get(pair, 0), r.num_cooperation)
    expected = solved(links)
    found = {r.person_id: r for r in scholar_network_centrality(spark, path).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k].score / expected[k] - 1) < 1e-4 for k in expected)
    assert all(found[k].link_count == sum(k in pair for pair in links) for k in list(expected)[:50])


def test_a_hub_a_chain_and_no_links(spark):
    links = {("hub", f"x{k}"): 1.0 + k % 3 for k in range(400)} | {(f"c{k:02}", f"c{k + 1:02}"): 1.0 for k in range(60)}
    rows = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "a string, b string, weight double")
    expected = solved(links)
    found = {r.node: r.score for r in centrality(rows).collect()}
    assert all(abs(found[k] / expected[k] - 1) < 1e-4 for k in expected) and abs(sum(found.values()) - 1) < 1e-6
    assert centrality(rows.limit(0)).count() == 0
