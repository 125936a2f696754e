"""Ranked search against scores of every text, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from atheneum.llm import ranked

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(texts: dict, query: str | None) -> dict:
    counted = {key: Counter(terms(x)) for key, x in texts.items()}
    n_texts, n_terms = sum(map(bool, counted.values())), sum(c.total() for c in counted.values())
    out: dict = Counter()
    for term in set(terms(query)):
        held_by = sum(term in c for c in counted.values())
        weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held_by + 1)))
        for key, c in counted.items():
            if c[term]:
                spread = 100 - 50 + 50 * c.total() * n_texts // n_terms
                out[key] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * spread))
    return {key: score for key, score in out.items() if score > 0}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeÉé漢9", k=rng.randint(1, 4))) for _ in range(300)]
    share = [1 / (k + 1) for k in range(300)]
    out: list[str | None] = [None, "", " .,", "ONE", "x" * 50_000]
    out += [rng.choice(" -_").join(rng.choices(vocabulary, share, k=rng.randint(1, 200))) for _ in range(900)]
    # copies, so that many scores tie
    return dict(enumerate(out + out[10:12] * 40))


@pytest.mark.parametrize("k", [1, 7, 50])
def test_ranks_equal_scores_of_all_texts(spark, texts, k):
    asked = {1: texts[10], 2: texts[40], 3: "one", 4: None, 5: "nowhere", 6: " ".join(x for x in list(texts.values())[100:110]), 7: texts[11]}
    docs = spark.createDataFrame([(a, b, 0) for a, b in texts.items()], "doc_id long, text string, score int").repartition(4)
    queries = spark.createDataFrame([(a, b, "r") for a, b in asked.items()], "item_id long, text string, rank string")
    found = ranked.search(docs, queries, k).collect()
    expected = []
    for item, query in asked.items():
        best = sorted(all_scores(texts, query).items(), key=lambda x: (-x[1], x[0]))[:k]
        expected += [(item, rank, key, score) for rank, (key, score) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_queries_in_blocks(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    queries = spark.createDataFrame([(k, texts[k]) for k in range(10, 30)], "item_id long, text string")
    whole = ranked.search(docs, queries, 5).collect()
    monkeypatch.setattr(ranked, "QUERY_BYTES", 2000)
    assert sorted(ranked.search(docs, queries, 5).collect()) == sorted(whole)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (2, "red fox"), (2, "red fox"), (1, "hen")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "fox"), (1, "red"), (1, "red")], "item_id long, text string")
    found = ranked.search(docs, queries, 2).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in found) == [(0, 1, 0), (0, 2, 2), (1, 1, 0), (1, 1, 0), (1, 2, 2), (1, 2, 2)]
    assert ranked.search(docs.limit(0), queries).count() == 0
    assert ranked.search(docs, queries.limit(0)).count() == 0


def test_frequent_terms_open_no_accumulators():
    rare = (np.array([3, 4]), np.array([900, 800]))
    frequent = (np.arange(1000), np.full(1000, 10))
    total = ranked.best_rows([rare, frequent], 1000, 2, 0)
    assert np.flatnonzero(total).tolist() == [3, 4] and total[[3, 4]].tolist() == [910, 810]
