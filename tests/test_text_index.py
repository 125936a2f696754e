"""Search of an index for many queries against scores of every row (made-up words)."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from atheneum.operators import text_index
from atheneum.operators.text_index import build_index, search_index


def test_searches_equal_scores_of_all_rows(spark, scratch_dir):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(200)]
    share = [1 / (k + 1) for k in range(200)]
    rows = {k: rng.choices(words, share, k=rng.randint(0, 12)) for k in range(1500)}
    queries = [rng.choices(words, share, k=rng.randint(0, 6)) for _ in range(150)]
    queries += [["w0"], ["w0", "w1"], ["w199", "W0", "w0"], ["nowhere"], queries[0][::-1]]
    name = f"idx_{os.path.basename(scratch_dir).replace('-', '_')}"
    table = spark.createDataFrame([(k, " ".join(x) or None) for k, x in rows.items()], "key long, said string")
    build_index(table, "key", "said", name, scratch_dir, buckets=8)
    asked = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(queries)], "n long, q string")
    found: dict[int, list] = {}
    for r in search_index(asked, "q", name, 4).orderBy("position").collect():
        found.setdefault(r.n, []).append((r.position, r.id, r.score))
    mean = sum(map(len, rows.values())) / len(rows)
    held_by = Counter(w for x in rows.values() for w in set(x))
    for k, query in enumerate(queries):
        scores = {}
        for key, x in rows.items():
            counts = Counter(x)
            scores[key] = round(sum(
                math.log(1 + (len(rows) - held_by[w] + 0.5) / (held_by[w] + 0.5)) * counts[w] * 2.2 / (counts[w] + 1.2 * (0.25 + 0.75 * len(x) / mean))
                for w in {w.lower() for w in query}), 6)
        best = sorted((-s, key) for key, s in scores.items() if s > 0)[:4]
        assert [(p, key) for p, key, _ in found.get(k, [])] == [(p, key) for p, (_, key) in enumerate(best, 1)]
        assert all(abs(s + t) < 2e-6 for (_, _, s), (t, _) in zip(found.get(k, []), best, strict=True))
    one = spark.table(f"{name}_words").where(F.col("word") == "w7").groupBy("word").count()
    plan = one._jdf.queryExecution().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan and "Exchange" not in plan


def test_rows_below_the_score_to_beat_are_not_kept(spark, scratch_dir):
    """Frequent words find a large share of all rows, which would all be sorted otherwise."""
    rows = [(k, "common rare" if k < 7 else "common") for k in range(500)]
    name = f"idx_{os.path.basename(scratch_dir).replace('-', '_')}"
    build_index(spark.createDataFrame(rows, "key long, said string"), "key", "said", name, scratch_dir, buckets=2)
    asked = spark.createDataFrame([("q", ["common", "rare"], 1.0)], "query string, query_words array<string>, reached double")
    words = spark.createDataFrame([("q", "common")], "query string, word string")
    assert sorted(r.id for r in text_index._scored(asked, words, spark, name).collect()) == list(range(7))
    found = search_index(spark.createDataFrame([("rare common",)], "q string"), "q", name, 9).orderBy("position").collect()
    assert [r.id for r in found] == list(range(9))
