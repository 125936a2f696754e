"""Approximate nearest neighbours: a neighbour graph by NN-descent, searched greedily.

Equal vectors are one node, so a common vector can't crowd its copies' lists.  The
graph starts from random blocks around pivots and improves by comparing neighbours of
neighbours; queries walk the graph from their entry nodes, all at once, as joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atheneum.llm.graph import saved

DEGREE = 28
ROUNDS = 2
BEAM = 48
SEARCH_STEPS = 3
# The graph starts from blocks around random pivots, one for so many nodes; every node joins its nearest few.
PIVOT_NODES, MOST_PIVOTS, HOMES = 800, 4096, 8
BLOCK_ROWS = 8192
# Share of new neighbours below which the graph is settled.
SETTLED = 0.005
# Rows of neighbour lists that one task compares at a time.
BIN_ROWS = 100_000


def _usable(column: str) -> F.Column:
    """Whether all components are finite and one of them is not zero."""
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(good & F.exists(column, lambda x: x != 0), F.lit(False))


def _top(pairs: DataFrame, owner: str, n: int) -> DataFrame:
    order = Window.partitionBy(owner).orderBy(F.desc("near"), "node")
    return pairs.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= n).drop("__place")


def _decoded(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stored vectors, each divided by its largest component, and that component."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return data[:, 4:].copy().view(np.float16).astype(np.float32), data[:, :4].copy().view(np.float32)[:, 0]


def _coded(nodes: DataFrame) -> DataFrame:
    """(node, code): vectors as a scale and half floats, precise enough to find neighbours, which are ranked exactly later."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vector = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                largest = np.abs(vector).max(axis=1)
                scale = np.clip(largest, 1e-30, 1e30).astype(np.float32)
                unit = (vector / largest[:, None]).astype(np.float16)
                code = [a.tobytes() + b.tobytes() for a, b in zip(scale, unit, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code, pa.binary())], ["node", "code"])

    return nodes.select("node", "vector").mapInArrow(run, "node long, code binary")


def _compare_lists(lists: DataFrame, nodes: DataFrame, keep: int) -> DataFrame:
    """Nearness of nodes that share a list: for each node the best ``keep`` of each list above its floor.

    Nearness is the inner product over the owner's own scale, which leaves its order as it is.

    ``lists`` has (list, node); every list is short.  ``nodes`` has ``code`` and
    ``floor``, the nearness that a new neighbour must exceed.  Returns (owner, node, near).
    """
    bins = max(1, -(-lists.count() // BIN_ROWS))
    rows = lists.join(nodes, "node").select(F.pmod(F.xxhash64("list"), F.lit(bins)).alias("bin"), "list", "node", "code", "floor")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list").combine_chunks()
        group, node, floor = (table[c].to_numpy() for c in ("list", "node", "floor"))
        unit, scale = _decoded(table["code"])
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        owners, others, nears = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            n = min(keep, high - low - 1)
            if n < 1:
                continue
            for at in range(low, high, 1024):
                rows_here = np.arange(at, min(at + 1024, high))
                near = unit[rows_here] @ unit[low:high].T * scale[low:high]
                near[np.arange(len(rows_here)), rows_here - low] = -np.inf
                best = np.argpartition(-near, n - 1, axis=1)[:, :n]
                value = np.take_along_axis(near, best, 1)
                owner, place = np.nonzero(value > floor[rows_here, None])
                owners.append(node[rows_here[owner]])
                others.append(node[low + best[owner, place]])
                nears.append(value[owner, place])
        return pa.table(
            {"owner": np.concatenate(owners), "node": np.concatenate(others), "near": np.concatenate(nears).astype(np.float64)}
        )

    found = rows.groupBy("bin").applyInArrow(compare, "owner long, node long, near double")
    return found.groupBy("owner", "node").agg(F.max("near").alias("near"))


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """(owner, node, near): each node's nearest others by inner product, found by NN-descent.

    ``nodes`` has ``node`` and ``code``.  The graph starts from blocks of nodes that
    share one of their nearest pivots, which are random nodes.  In every round each node
    introduces its neighbours, and those it is a neighbour of, to one another.  The
    latter can be many for a hub, so a random half ``degree`` of them meet in a round.
    """
    n_nodes = nodes.count()
    n_pivots = min(MOST_PIVOTS, max(2 * HOMES, n_nodes // PIVOT_NODES))
    chosen = nodes.orderBy(F.xxhash64("node")).limit(n_pivots).select("code").toArrow()["code"]
    pivots = np.multiply(*(x.T for x in _decoded(chosen))) if len(chosen) else np.zeros((0, 0), np.float32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = np.argsort(-(_decoded(batch.column(1))[0] @ pivots), axis=1)[:, :HOMES]
                for k in range(best.shape[1]):
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best[:, k].copy())], ["node", "pivot"])

    placed = saved(nodes.select("node", "code").mapInArrow(place, "node long, pivot long"))
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    blocks = placed.join(F.broadcast(parts), "pivot").select(
        F.xxhash64("pivot", F.pmod(F.xxhash64("node", "pivot"), F.col("parts"))).alias("list"), "node"
    )
    anything = F.lit(float("-inf"))
    graph = saved(_top(_compare_lists(blocks, nodes.withColumn("floor", anything), degree), "owner", degree))
    for _ in range(rounds):
        mine = graph.select(F.col("owner").alias("list"), "node")
        back = graph.select(F.col("node").alias("list"), F.col("owner").alias("node"), F.xxhash64("owner", "node").alias("near"))
        itself = nodes.select(F.col("node").alias("list"), "node")
        lists = saved(mine.union(_top(back, "list", degree // 2).select("list", "node")).union(itself).distinct())
        full = graph.groupBy("owner").agg(F.when(F.count("*") >= degree, F.min("near")).alias("floor"))
        floors = nodes.join(full.withColumnRenamed("owner", "node"), "node", "left").withColumn("floor", F.coalesce("floor", anything))
        found = _compare_lists(lists, floors, degree)
        both = graph.union(found).groupBy("owner", "node").agg(F.max("near").alias("near"))
        better = saved(_top(both, "owner", degree))
        changed = better.join(graph, ["owner", "node"], "left_anti").count()
        graph = better
        if changed <= SETTLED * degree * n_nodes:
            break
    return graph


def nearest(
    vectors: DataFrame,
    queries: F.Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    beam: int = BEAM,
) -> DataFrame:
    """The ``k`` nearest rows found for every row that ``queries`` selects, itself left out.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the inner product in
    double precision; ties go to the smaller id.  Rows without an id and vectors that are
    NULL, zero or hold a NULL or non-finite component take no part; all others must
    have the same length.  A query stops when its best ``beam`` nodes bring nothing new.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & _usable(vector)).select(
        F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks")
    )
    rows = saved(rows)
    # of equal vectors, only the k + 1 smallest ids can be among a query's k nearest
    first = _smallest_ids(rows, k + 1)
    nodes = saved(first.groupBy("vector").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids")))
    codes = saved(_coded(nodes))
    graph = neighbour_graph(codes)
    asked = saved(
        rows.where("asks")
        .select(F.col("id").alias("query"), "vector")
        .dropDuplicates(["query"])
        .join(nodes.select("node", "vector"), "vector")
        .select("query", "node", "vector")
    )
    own = saved(asked.join(codes, "node").select("query", F.col("code").alias("asked")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                (unit, scale), (asking, _) = _decoded(batch.column(2)), _decoded(batch.column(3))
                near = (np.einsum("ij,ij->i", unit, asking) * scale).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(near)], ["query", "node", "near"])

    def measured(pairs: DataFrame) -> DataFrame:
        coded = pairs.join(codes, "node").join(own, "query").select("query", "node", "code", "asked")
        return coded.mapInArrow(multiply, "query long, node long, near double")

    best = saved(measured(asked.select("query", "node")).withColumn("done", F.lit(False)))
    for _ in range(SEARCH_STEPS):
        reached = best.where("not done").join(graph.select(F.col("owner").alias("node"), F.col("node").alias("next")), "node")
        new = reached.select("query", F.col("next").alias("node")).distinct().join(best.select("query", "node"), ["query", "node"], "left_anti")
        merged = best.withColumn("done", F.lit(True)).union(measured(new).withColumn("done", F.lit(False)))
        best = saved(_top(merged, "query", max(beam, k + 1)))
        if not best.where("not done").take(1):
            break
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    exact = best.select("query", "node").join(nodes, "node").join(asked.select("query", F.col("vector").alias("asked")), "query")
    found = exact.select("query", product.alias("near"), F.explode("ids").alias("id")).where("query <> id")
    order = Window.partitionBy("query").orderBy(F.desc("near"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), F.col("near").alias("score"))
    )


def _smallest_ids(rows: DataFrame, n: int) -> DataFrame:
    order = Window.partitionBy("vector").orderBy("id")
    return rows.select("id", "vector").distinct().withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= n).drop("__n")
