"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  Its documents' rates stay as near to
one as the target allows (least relative entropy), which makes them exponential in
the document's size; Newton steps on the convex dual find each source's tilt.  The
rates are then rounded to whole copies, from long to short documents, so that the
rounding error of a source ends below the size of its short documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atheneum.llm.graph import saved
from atheneum.operators.ranking import number_rows

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
NEWTON_STEPS = 40
TOLERANCE = 1e-6
# Parts into which documents of one source and size are dealt for the choice of extra copies.
PARTS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets of sources (``key``, ``source``, ``source_size``) that share all words by weight.

    Weights repeat over the sources in code point order, NULL last.  No target is
    above ``most`` times its source's size; what is cut off goes to the others by
    weight.  Adds ``target``.
    """
    ordered = number_rows(sizes, [F.col("source").isNull(), F.col("source")], "place")
    which = F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1
    ranked = saved(ordered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), which.cast("int"))))
    total, share = ranked.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    cap = F.col("source_size") * most
    full = -1
    while total:
        at_cap = cap <= F.col("weight") * F.lit(float(share))
        n, held, weight = ranked.agg(
            F.count(F.when(at_cap, 1)), F.sum(F.when(at_cap, cap).otherwise(0)), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        full, share = n, (total - held) / weight
    return ranked.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(share or 0))))


def _tilts(histogram: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(key, tilt, unit): a document of size x has the rate min(most, exp(tilt * x / unit)).

    Newton's method on the logarithm of each source's words, all sources at once;
    a step that leaves the bracket found so far is replaced by its middle.
    """
    state = saved(
        targets.where("source_size > 0").select(
            "key", "target", (F.col("source_size") / F.col("documents")).alias("unit"),
            F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"), F.lit(False).alias("done"),
        )
    )
    for _ in range(NEWTON_STEPS):
        x = F.col("size") / F.col("unit")
        rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * x))
        words = F.col("n") * F.col("size") * rate
        sums = histogram.join(state, "key").groupBy("key").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * x).otherwise(0.0)).alias("slope")
        )
        over = F.col("words") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        inside = step.isNotNull() & (step > low) & (step < high)
        state = saved(
            state.join(sums, "key").select(
                "key", "target", "unit",
                F.when(F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"), F.col("tilt"))
                .when(inside, step).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"),
                (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target")).alias("done"),
            )
        )
        if not state.where("not done").take(1):
            break
    return state.select("key", "tilt", "unit")


def _rounded(table: pa.Table, most: int) -> pa.Table:
    """Whole copies for each size of one source, long documents first; the error moves on to the next size."""
    table = table.sort_by([("size", "descending")])
    size, n, rate = (table[c].to_numpy() for c in ("size", "n", "rate"))
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for k, (x, count, r) in enumerate(zip(size.tolist(), n.tolist(), rate.tolist(), strict=True)):
        owed += x * count * r
        copies[k] = min(most * count, max(0, round(owed / x)))
        owed -= x * int(copies[k])
    return pa.table({"key": table["key"], "size": size, "copies": copies})


def balanced_copies(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    order: tuple[str, ...] = ("doc_id",),
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_COPIES,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``docs``.

    ``size`` holds each row's words.  Sources share all words by ``weights`` (see
    ``source_targets``); NULL is a source of its own.  ``copies`` says how often the
    mix takes the row, from 0 to ``most``; rows of size 0 are taken once.  Among
    rows of one source and size, ``order`` decides who gets one copy more, so a
    rerun gives the same mix; rows equal in it are interchangeable.
    """
    names = ["source_size", "target", "copies"]
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS))
    rows = docs.drop(*names).withColumns({"__key": key, "__part": part})
    cells = saved(
        rows.groupBy(F.col("__key").alias("key"), F.col(size).cast("long").alias("size"), F.col("__part").alias("part"))
        .agg(F.count("*").alias("n"))
    )
    histogram = saved(cells.groupBy("key", "size").agg(F.sum("n").alias("n")))
    sources = histogram.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("documents"))
    named = sources.withColumn("source", F.when(F.col("key") != "", F.substr("key", F.lit(2))))
    targets = saved(source_targets(named, weights, most).select("key", "source_size", "documents", "target"))
    rated = histogram.where("size > 0").join(_tilts(histogram, targets, most), "key").withColumn(
        "rate", F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size") / F.col("unit")))
    )
    rounded = rated.select("key", "size", "n", "rate").groupBy("key").applyInArrow(
        lambda table: _rounded(table, most), "key string, size long, copies long"
    )
    # every document gets the whole part of copies / n, and the first ones in order one more
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        cells.join(histogram.withColumnRenamed("n", "all"), ["key", "size"])
        .join(rounded, ["key", "size"], "left")
        .withColumn("copies", F.coalesce("copies", "all"))
        .withColumn("extra", F.expr("copies % all") - F.coalesce(F.sum("n").over(before), F.lit(0)))
        .select("key", "size", "part", F.expr("copies div all").alias("each"), "extra")
        .join(targets.select("key", "source_size", "target"), "key")
        .toDF("__key", "__size", "__part", "__each", "__extra", "source_size", "target")
    )
    place = F.row_number().over(Window.partitionBy("__key", "__size", "__part").orderBy(*order))
    return (
        rows.withColumn("__size", F.col(size).cast("long"))
        .withColumn("__place", place)
        .join(dealt, ["__key", "__size", "__part"])
        .withColumn("copies", F.col("__each") + (F.col("__place") <= F.col("__extra")).cast("long"))
        .drop("__key", "__size", "__part", "__place", "__each", "__extra")
        .select(*docs.drop(*names).columns, *names)
    )
