"""Periodic runs of words against a brute-force search, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from atheneum.llm import periods


def longest_lyndon(symbols: list[int], at: int) -> int:
    """By definition: smaller than all of its own later suffixes."""
    best = 1
    for end in range(at + 1, len(symbols) + 1):
        word = symbols[at:end]
        if all(word < word[k:] for k in range(1, len(word))):
            best = len(word)
    return best


def all_runs(symbols: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    n = len(symbols)
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and symbols[end] == symbols[end - period]:
                end += 1
            if end - start >= max(least, times * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, length, p) for (s, length), p in found.items())


def test_lyndon_words_equal_their_definition():
    rng = random.Random(2)
    for size in range(1, 40):
        for letters in (1, 2, 3):
            symbols = [rng.randint(0, letters) for _ in range(size)]
            assert periods.lyndon_words(symbols)[0].tolist() == [longest_lyndon(symbols, k) for k in range(size)]


@pytest.mark.parametrize(("least", "times"), [(3, 3), (6, 3), (24, 3), (24, 4)])
def test_runs_equal_brute_force(least, times):
    rng = random.Random(3)
    for _ in range(300):
        symbols: list[int] = []
        while len(symbols) < rng.randint(0, 120):
            part = [rng.randint(0, 2) for _ in range(rng.randint(1, 9))]
            symbols += (part * rng.randint(1, 9))[: rng.randint(1, 60)]
        expected = all_runs(symbols, least, times)
        assert list(map(tuple, periods.periodic_runs(np.array(symbols, np.int64), least, times).tolist())) == expected


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one", "la " * 5000, "a b " * 12, "a b " * 11 + "a", "É é漢 " * 9]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts += [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(0, 60))]
            line = [f"v{rng.randint(0, 3)}" for _ in range(rng.randint(1, 12))]
            parts += (line * 12)[: rng.randint(1, 100)]
        texts.append("".join(x + rng.choice([" ", "\n", " \t"]) for x in parts))
    return texts + texts[10:12]


def test_collapsed_texts_equal_brute_force(spark):
    texts = made_up_texts()
    # a column that clashes with a result's name
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    rows = {r.doc_id: r for r in periods.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, x in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", x or "")
        runs = all_runs(found, 24, 3)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in rows[k].runs] == runs
        assert rows[k].collapsed == " ".join(w for at, w in enumerate(found) if at not in dropped)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
