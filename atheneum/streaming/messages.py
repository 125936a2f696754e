"""Queue messages: outcomes with a dead-letter split, and per-key metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import is_json, utrim
from atheneum.operators.reports import run_metrics

PROCESSED = "processed"


def wait_seconds() -> Column:
    return (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("enqueued_at"))) / F.lit(1e6)


def message_outcomes(messages: DataFrame, ttl_minutes: int = 30, reject_divisor: int = 3) -> DataFrame:
    """Judge every queue row on its own: expired, malformed, rejected or processed.

    A body must be a JSON object with an integer ``message_id``; strings,
    fractions and overflowing numbers count as malformed.
    """
    body = F.col("body")
    is_object = is_json(body) & utrim(body).startswith("{")
    mid = F.when(is_object, F.from_json(body, "message_id bigint")["message_id"])
    outcome = (
        F.when(wait_seconds() > ttl_minutes * 60, F.lit("expired"))
        .when(mid.isNull(), F.lit("malformed"))
        .when(mid % reject_divisor == 0, F.lit("rejected"))
        .otherwise(F.lit(PROCESSED))
    )
    return messages.select(
        mid.alias("message_id"), "routing_key", "enqueued_at", "delivered_at", outcome.alias("outcome")
    )


def outcome_metrics(outcomes: DataFrame, by: str = "routing_key") -> DataFrame:
    """Per group: rows, successes, dead letters, success share, mean wait and
    latest delivery (run metrics of the queue as a run log)."""
    m = run_metrics(outcomes, by, F.col("outcome") == PROCESSED, "enqueued_at", "delivered_at")
    return m.select(
        by, F.col("runs").alias("messages"), F.col("successes").alias("processed"),
        F.col("failures").alias("dead_lettered"), "success_pct",
        F.col("mean_seconds").alias("mean_wait_seconds"), F.col("latest").alias("latest_delivery"),
    )
