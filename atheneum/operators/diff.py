"""Differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.operators.common import all_of


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str], flag: str | None = None) -> DataFrame:
    """(key, change) rows: 'added', 'removed', 'changed', and for changed rows
    whose ``flag`` flips, an extra 'enabled' or 'disabled'.

    One full outer join on the key; columns are compared NULL-safe, so equal
    rows give nothing.
    """
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in cols]).withColumn("o_present", F.lit(True))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in cols]).withColumn("n_present", F.lit(True))
    j = o.join(n, key, "full_outer")
    same = all_of(F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols)
    base = (
        F.when(F.col("o_present").isNull(), F.lit("added"))
        .when(F.col("n_present").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    kinds = [base]
    if flag:
        was, now = F.col(f"o_{flag}"), F.col(f"n_{flag}")
        kinds.append(F.when(base == "changed", F.when((was == F.lit(False)) & (now == F.lit(True)), F.lit("enabled"))
                            .when((was == F.lit(True)) & (now == F.lit(False)), F.lit("disabled"))))
    return j.select(key, F.explode(F.array_compact(F.array(*kinds))).alias("change"))
