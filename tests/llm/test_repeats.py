"""Removal of repeated passages against a brute-force version, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from atheneum.llm import repeats

LENGTH = 40


def removed(texts: list[str | None], length: int) -> list[list[list[int]]]:
    """Ranges covered by strings of ``length`` bytes that start more than once."""
    data = [(x or "").encode() for x in texts]
    starts = Counter(x[k : k + length] for x in data for k in range(len(x) - length + 1))
    out = []
    for x in data:
        ranges: list[list[int]] = []
        for k in range(len(x) - length + 1):
            if starts[x[k : k + length]] > 1:
                if ranges and k <= ranges[-1][1]:
                    ranges[-1][1] = k + length
                else:
                    ranges.append([k, k + length])
        out.append(ranges)
    return out


def made_up_texts() -> list[str | None]:
    """Invented texts with copies, shared passages of many lengths, periods and odd bytes."""
    rng = random.Random(5)

    def prose(n: int) -> str:
        return "".join(rng.choices("ab é漢\n\0", k=n))

    passages = [prose(n) for n in (20, 37, 38, 39, 40, 41, 60, 90, 200)]
    texts: list[str | None] = [None, "", "short", "x" * 39, "y" * 40, "z" * 41, "z" * 300, "ab" * 200, "\0" * 100, prose(5000)]
    for _ in range(60):
        texts.append("".join(prose(rng.randint(0, 50)) + rng.choice(passages) for _ in range(rng.randint(1, 5))))
    texts += [texts[20], texts[20], texts[21] + "!", "!" + texts[21]]
    # a line in most texts, each time between other words
    texts += [prose(30) + passages[5] + prose(30) for _ in range(200)]
    return texts


@pytest.mark.parametrize("length", [32, LENGTH])
def test_removed_ranges_equal_brute_force(spark, length):
    texts = made_up_texts()
    rows = [(k, x, "a", 1) for k, x in enumerate(texts)]
    # columns that clash with names used inside and in the result
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string, n_spans int").repartition(5)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    expected = removed(texts, length)
    assert {k: r.spans for k, r in found.items()} == dict(enumerate(expected))
    for k, x in enumerate(texts):
        data = (x or "").encode()
        gone = {b for low, high in expected[k] for b in range(low, high)}
        assert bytes(found[k].kept) == bytes(b for at, b in enumerate(data) if at not in gone)
        assert (found[k].n_bytes, found[k].n_removed, found[k].n_spans) == (len(data), len(gone), len(expected[k]))


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = "one passage that stands twice in this table, as two rows"
    rows = [(None, text), (None, text), (3, None), (None, "another text that has nothing in common with it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, LENGTH).collect())
    assert found == [(0, 0), (0, 0), (56, 1), (56, 1)]
    assert repeats.remove_repeats(docs.limit(0), LENGTH).count() == 0


def test_merged_shards_equal_one_sort():
    rng = np.random.default_rng(7)
    strings = [rng.integers(1, 4, rng.integers(0, 12)).tolist() for _ in range(60)]
    shards = []
    for low in range(0, 60, 20):
        part = strings[low : low + 20]
        symbols = np.array([x for s in part for x in [*s, 0]])
        string = np.repeat(np.arange(20), [len(s) + 1 for s in part])
        shards.append((low, symbols, string, *repeats.transform(symbols)))
    block, common = repeats.merge_transforms([x[3] for x in shards], 4)
    suffixes = []
    for low, symbols, string, _, order in shards:
        for at in order.tolist():
            end = at + int(np.flatnonzero(symbols[at:] == 0)[0])
            # closing symbols sort first, each different
            suffixes.append([*((1, x) for x in symbols[at:end].tolist()), (0, low + int(string[at]))][:4])
    ordered = sorted(suffixes)
    assert [ordered.index(s) for s in suffixes] == block.tolist()
    shared = [next((k for k in range(4) if k >= len(a) or k >= len(b) or a[k] != b[k]), 4) for a, b in zip(ordered[:-1], ordered[1:], strict=True)]
    assert common.tolist() == [0, *shared]
