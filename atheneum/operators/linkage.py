"""Connected groups over links between rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """Label connected nodes: ``edges`` (a, b) of one sortable type give rows (node, label).

    The label is the smallest node of the component.  Every round ties each
    node's neighbours to the smallest of them, first over larger, then over
    smaller neighbours, which at least halves long chains; it ends when no edge
    changes.  Nodes with no edge to another node have no row.  Hot nodes cost
    one partial minimum per task, never a list of neighbours.
    """
    checkpoint_dir(edges.sparkSession)
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = linked.union(linked.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        linked = small.union(down.toDF("a", "b")).distinct().checkpoint()
        now = linked.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = linked.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.union(labels.select("label", "label")).distinct()


def link_by_shared_keys(rows: DataFrame, node: Column, keys: Sequence[Column]) -> DataFrame:
    """Links (a, b) that tie every row to the smallest row with the same value in one of ``keys``.

    A NULL key links nothing.  A key shared by many rows gives one link for each, not one
    for each pair.
    """
    def tied(key: Column) -> DataFrame:
        held = rows.select(node.alias("a"), key.alias("key")).where("key is not null")
        return held.join(held.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b")

    return reduce(DataFrame.union, [tied(key) for key in keys])
