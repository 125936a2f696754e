"""Global row numbering without funnelling all rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  ``number_rows`` instead range-sorts the frame across the
cluster, saves the sorted result with a reliable checkpoint (so recomputation
after a lost executor cannot shift partition boundaries), counts the rows
of each sorted partition, and adds the running offset of the preceding
partitions.  Only one row per partition reaches the offset table, so the
broadcast it needs is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atheneum.session import checkpoint_dir

_PID = "__part"
_MID = "__mid"


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order.

    Ties must already be broken in ``order`` (for example by a unique key);
    otherwise the numbering among equal rows is unspecified.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = df.orderBy(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    ).checkpoint(eager=True)
    # (partition id, rows) is one row per sorted partition.
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID,
        "__first",
        F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("__offset") + F.col(_MID) - F.col("__first") + 1).cast(dtype)
    )
    return numbered.drop(_PID, _MID, "__first", "__offset")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n (TakeOrderedAndProject).

    Each task keeps only its own n best rows, so the single final task sees
    at most n rows per input partition.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
