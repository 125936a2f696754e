"""Ranked lexical search: many queries against all texts, term at a time with a limited set of accumulators.

Every task indexes its own texts for the terms of the queries.  For each query it
adds up scores term by term, the rarest first.  Once the terms that remain can't
lift a new text to the k-th best partial score, no more accumulators are opened;
those that exist are still updated in full.  So frequent words, which are in most
texts, only touch the few texts that rarer words have found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atheneum.llm import words

# Queries are answered in blocks of about this much text, which every task holds.
QUERY_BYTES = 4 << 20


@dataclass
class Query:
    """Terms of a query as places in the vocabulary, rarest first."""

    number: int
    terms: np.ndarray


def text_terms(column: pa.Array) -> Iterator[tuple[words.Block, np.ndarray, np.ndarray]]:
    """Blocks of a text column with the hash of every term and the row it is in."""
    for block in words.blocks(column):
        starts, ends, row = words.spans(block, words.NON_WORD)
        yield block, words.hashes(block.data, starts, ends), row


def postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of every text, and for each term of the ascending vocabulary the texts with it: term, row, count."""
    size, found = np.zeros(len(column), np.int64), [np.zeros(0, np.int64)]
    for block, terms, row in text_terms(column):
        size[block.first : block.last] = np.bincount(row, minlength=block.rows)
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[at] == terms
        found.append(at[known] * len(column) + row[known] + block.first)
    pairs, count = np.unique(np.concatenate(found), return_counts=True)
    return size, pairs // max(1, len(column)), pairs % max(1, len(column)), count


def best_rows(terms: list[tuple[np.ndarray, np.ndarray]], rows: int, k: int, floor: int) -> np.ndarray:
    """Scores of all texts that may be among the ``k`` best; others are 0 or too low.

    ``terms`` gives rows and gains of each term, rarest first.  ``floor`` is a score
    that ``k`` other texts are known to have reached.
    """
    total = np.zeros(rows, np.int64)
    left = np.cumsum([0, *(gain.max(initial=0) for _, gain in reversed(terms))])[::-1]
    opening = True
    for (at, gain), after in zip(terms, left[1:].tolist(), strict=True):
        if not opening:
            held = total[at] > 0
            at, gain = at[held], gain[held]
        total[at] += gain
        if opening:
            reached = floor if rows < k else max(floor, int(np.partition(total, rows - k)[rows - k]))
            opening = after >= reached
    return total


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``k`` best texts for every row of ``queries``: its id, ``rank`` from 1, the text's id and ``score``.

    Terms are letters and digits of ASCII and all other characters, in lower case
    (A-Z only).  A term weighs floor(1000 ln((2N+2)/(2df+1))) and saturates with its
    count and the text's length; sums are integers, so results are exact.  Ties go
    to the smaller id, a NULL id first.  NULL and empty texts are never found, and
    queries without a term that occurs find nothing.  Repeated rows count and rank
    as texts, or queries, of their own.
    """
    chosen = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("asked"), F.col(text).alias("text"))
    volume = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-volume // QUERY_BYTES))
    part = F.pmod(F.xxhash64("asked", "text"), F.lit(blocks))
    found = [_search_block(chosen, asked.where(part == k_).toArrow(), k) for k_ in range(blocks)]
    return reduce(DataFrame.unionAll, found).select(
        F.col("asked").alias(query_id), "rank", F.col("doc").alias(id_column), "score"
    )


def _search_block(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """Answer queries that fit every task."""
    spark = docs.sparkSession
    terms = [np.zeros(0, np.uint64) for _ in range(len(asked))]
    for block, found, row in text_terms(asked["text"]):
        cuts = np.searchsorted(row, np.arange(block.rows + 1))
        terms[block.first : block.last] = [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*terms, [np.uint64(0)]]))
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size + 2, np.int64)
        for batch in batches:
            length, term, _, _ = postings(batch.column(0), vocabulary)
            n[:size] += np.bincount(term, minlength=size)
            n[size:] += (length > 0).sum(), length.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(n)], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 2, np.int64)
    counts[counted["term"].to_numpy()] = counted["n"].to_numpy()
    held_by, texts, all_terms = counts[:size], int(counts[size]), int(counts[size + 1])
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    places = [np.searchsorted(vocabulary, x) for x in terms]
    plan = [Query(number, at[np.argsort(held_by[at], kind="stable")]) for number, at in enumerate(places) if len(at)]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.zeros(len(asked), np.int64)
        for batch in batches:
            rows = batch.num_rows
            length, term, row, often = postings(batch.column("text"), vocabulary)
            spread = 50 + 50 * length * texts // max(1, all_terms)
            gain = weight[term] * (1_000_000_000 * often // (1000 * often + 20 * spread[row]))
            cuts = np.searchsorted(term, np.arange(size + 1))
            lists = {t: (row[cuts[t] : cuts[t + 1]], gain[cuts[t] : cuts[t + 1]]) for t in range(size) if cuts[t] < cuts[t + 1]}
            for query in plan:
                own = [lists[t] for t in query.terms.tolist() if t in lists]
                total = best_rows(own, rows, k, int(floor[query.number]))
                least = max(1, int(floor[query.number]), int(np.partition(total, rows - k)[rows - k]) if rows >= k else 1)
                at = np.flatnonzero(total >= least)
                if not len(at):
                    continue
                best = pa.table({"doc": batch.column("doc").take(pa.array(at)), "score": total[at]})
                order = pc.sort_indices(best, [("score", "descending"), ("doc", "ascending")], null_placement="at_start")
                best = best.take(order[:k]).combine_chunks()
                if len(best) == k:
                    floor[query.number] = max(least, best["score"][k - 1].as_py())
                number = pa.array(np.full(len(best), query.number))
                yield pa.RecordBatch.from_arrays([number, *(c.chunk(0) for c in best.columns)], ["number", "doc", "score"])

    kind = docs.schema["doc"].dataType.simpleString()
    scored = docs.mapInArrow(rank, f"number long, doc {kind}, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc("doc"))
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    numbers = pa.table({"number": pa.array(np.arange(len(asked))), "asked": asked["asked"]})
    return best.join(spark.createDataFrame(numbers), "number").select("asked", "rank", "doc", "score")
