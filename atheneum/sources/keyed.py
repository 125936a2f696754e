"""Keyed tables on plain Parquet: upserts that rewrite only touched buckets, and loads that resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.operators import mutate
from atheneum.session import checkpoint_dir
from atheneum.sources.tables import path_exists

BUCKETS = 16


def read_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("bucket")


def upsert(batch: DataFrame, folder: str, key: str, order: Sequence[str] = (), buckets: int = BUCKETS) -> DataFrame:
    """Insert ``batch`` into the table in ``folder``, replacing rows of the same ``key``; returns the table.

    Keys are dealt into ``buckets`` folders, and only those that the batch touches are
    rewritten.  Choose a number that gives buckets of a few hundred MB, and keep it for
    all calls.  Of several rows of the batch with one key, the last in ``order`` wins.
    Applying a batch again changes nothing.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = mutate.latest_per_key(batch, [key], list(order)) if order else batch
    exists = path_exists(spark, f"{folder}/_SUCCESS")
    if exists:
        touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        current = spark.read.parquet(folder).where(F.col("bucket").isin(touched)).drop("bucket")
        # the files that are read here are about to be replaced
        rows = mutate.upsert_by_key(current, rows, [key], list(order)).checkpoint()
    dealt = rows.withColumn("bucket", bucket).repartition(buckets, "bucket")
    extent = "dynamic" if exists else "static"
    dealt.write.mode("overwrite").option("partitionOverwriteMode", extent).partitionBy("bucket").parquet(folder)
    return read_keyed(spark, folder)


def load_new_rows(
    source: DataFrame, folder: str, key: str, shape: Callable[[DataFrame], DataFrame], limit: int | None = None
) -> bool:
    """Append the rows of ``source`` whose key exceeds all loaded ones; False if there are none.

    Every load writes ``<folder>/rows/batch=<n>``, and rows without a key to
    ``<folder>/rejects/batch=<n>`` with the reason.  A load that stopped half-way left
    no ``_SUCCESS`` file and is done again in its place.  With ``limit``, a load takes
    only that many of the smallest new keys.
    """
    spark = source.sparkSession
    number = 0
    while path_exists(spark, f"{folder}/rows/batch={number}/_SUCCESS"):
        number += 1
    todo = source.where(F.col(key).isNotNull())
    if number:
        loaded = spark.read.parquet(f"{folder}/rows").where(F.col("batch") < number)
        todo = todo.where(F.col(key) > F.lit(loaded.agg(F.max(key)).first()[0]))
    else:
        missing = source.where(F.col(key).isNull()).select(
            F.lit("missing_key").alias("error_type"), F.lit(f"{key} is NULL").alias("reason"), F.to_json(F.struct("*")).alias("row")
        )
        missing.write.mode("overwrite").parquet(f"{folder}/rejects/batch=0")
    if limit is not None:
        todo = todo.orderBy(key).limit(limit)
    if number and todo.isEmpty():
        return False
    shape(todo).write.mode("overwrite").parquet(f"{folder}/rows/batch={number}")
    return True


def read_loaded(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/rows").drop("batch")
