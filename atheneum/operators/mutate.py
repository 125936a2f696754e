"""Changes to keyed tables as pure functions from the old table to the new.

Saving the result is the caller's choice (``sources.keyed`` rewrites the touched
buckets of a table); these functions only describe the new rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import utrim
from atheneum.operators.common import all_of


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (last write wins).

    ``max_by`` over a struct of all columns aggregates partially on each
    task, so a hot key sends one row per task through the shuffle.
    """
    cols = [c for c in rows.columns]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), order_struct).alias("__row"))
    return picked.select("__row.*")


def upsert_by_key(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[Column | str] | None = None
) -> DataFrame:
    """Insert new keys and replace whole rows for existing ones (a NULL key is
    one key like any other).

    With ``order`` the batch is first reduced to its latest row per key.
    Applying the same batch twice gives the same table.
    """
    batch = latest_per_key(rows, key, order) if order else rows
    batch = batch.select(*target.columns)
    keys = batch.select(*[F.col(k).alias(f"__k_{k}") for k in key])
    cond = all_of(target[k].eqNullSafe(keys[f"__k_{k}"]) for k in key)
    return target.join(keys, cond, "left_anti").unionByName(batch)


def patch_from_table(
    target: DataFrame, patches: DataFrame, key: str, col: str, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply the last patch per key to ``col``; blank last patches are skipped.

    Returns the patched table (with a ``patched`` flag) and the distinct
    patch keys that match no row.  Unmatched keys are never inserted.
    """
    last = (
        patches.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.nullif(utrim(F.max_by(F.col(col), F.struct(*order))), F.lit("")).alias("__new"))
    )
    joined = target.join(last, key, "left")
    new_val = F.coalesce(F.col("__new"), F.col(col))
    patched = joined.select(
        *[new_val.alias(c) if c == col else F.col(c) for c in target.columns],
        (F.col("__new").isNotNull() & ~F.col("__new").eqNullSafe(F.col(col))).alias("patched"),
    )
    unmatched = last.select(key).join(target.select(key), key, "left_anti").distinct()
    return patched, unmatched


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` holds (NULL counts as false).

    New columns are NULL on the other rows.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({
        name: F.when(hit, value).otherwise(F.col(name)) if name in df.columns else F.when(hit, value)
        for name, value in assignments.items()
    })


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` holds; rows where it is NULL stay.

    Written as ``cond IS NULL OR NOT cond`` so that simple conditions reach
    the Parquet scan as pushed filters.
    """
    return df.where(cond.isNull() | ~cond)


def purge_invalid(target: DataFrame, source: DataFrame, key: str, flag: str = "is_valid") -> DataFrame:
    """Remove target rows whose source row has ``flag = false`` (NULL is kept)."""
    invalid = source.where(F.col(flag) == F.lit(False)).select(key).distinct()
    return target.join(invalid, key, "left_anti")


def load_with_rejects(rows: DataFrame, schema: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that conform to ``schema`` (typed) and rejects.

    A field fails when its value is present but does not cast to the
    declared type; a row without a key fails too.  Rejects carry
    (id, error_type, reason).  Accepted and rejected rows partition the input.
    """
    from pyspark.sql.types import _parse_datatype_string

    fields = _parse_datatype_string(schema).fields
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in fields}
    problems = [F.when(F.col(key).isNull() | (F.col(key).cast("string") == ""), F.lit("missing_key"))]
    problems += [
        F.when(F.col(f.name).isNotNull() & typed[f.name].isNull(), F.lit(f"bad_{f.name}"))
        for f in fields if f.name in rows.columns
    ]
    checked = rows.withColumn("__problems", F.array_compact(F.array(*problems)))
    accepted = checked.where(F.size("__problems") == 0).select(
        *[typed[f.name].alias(f.name) for f in fields if f.name in rows.columns])
    rejects = checked.where(F.size("__problems") > 0).select(
        F.col(key).cast("string").alias("id"),
        F.element_at("__problems", 1).alias("error_type"),
        F.array_join("__problems", ", ").alias("reason"),
    )
    return accepted, rejects
