"""Which positions of a change log have been handled, kept as intervals.

A log is delivered in segments that may come late, in any order and more than once.
Positions are remembered in blocks: a row for each stretch of handled positions in a
block.  A block without gaps is one row, so a log of a billion entries takes about a
thousand rows, and a late or repeated segment is still told apart exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 20
SCHEMA = "block long, first long, last long"


def _block(position: str) -> Column:
    return F.floor(F.col(position) / BLOCK)


def unhandled(entries: DataFrame, handled: DataFrame, position: str = "seq") -> DataFrame:
    """Entries, once for each position, that lie in no handled interval."""
    known = handled.toDF("__block", "__first", "__last")
    inside = (_block(position) == F.col("__block")) & F.col(position).between(F.col("__first"), F.col("__last"))
    return entries.dropDuplicates([position]).join(known, inside, "left_anti")


def extended(handled: DataFrame, entries: DataFrame, position: str = "seq") -> DataFrame:
    """The handled intervals with the positions of ``entries`` added; neighbours in a block are joined."""
    at = F.col(position).alias("first")
    new = entries.where(F.col(position).isNotNull()).select(_block(position).alias("block"), at, at.alias("last")).distinct()
    order = Window.partitionBy("block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    stretch = handled.unionByName(new).withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(order))
    return stretch.groupBy("block", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("stretch")
