"""Streaming drivers for the change and message jobs.

Each runner reads a folder of Parquet files as a stream, applies the same
transform as the batch job, and writes to a checkpointed sink.  With
``available_now`` the query processes what is there and stops, which is
how scheduled incremental runs work; without it the query keeps running.
Offsets live in ``checkpoint``, so a restarted query neither loses nor
repeats input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from atheneum.streaming import cdc, messages, positions


def read_entries(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The change-log folder as a stream; ``max_files`` bounds the files taken
    per micro-batch, so a large backlog is worked off in steady batches."""
    reader = spark.readStream.schema(cdc.ENTRY_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def write_batch(df: DataFrame, folder: str, batch_id: int, parts: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Write a micro-batch to a folder of its own; a batch redone after a stop replaces what it had written."""
    df.write.mode("overwrite").partitionBy(*parts).format(fmt).save(f"{folder}/batch={batch_id}")


def _run_once_each(
    spark: SparkSession, source_dir: str, checkpoint: str, handle: Callable[[DataFrame, int], None],
    available_now: bool, interval: str,
) -> StreamingQuery:
    """Hand every log entry to ``handle`` once, however often it is delivered.

    Handled positions lie beside the stream's offsets, as intervals, one small
    folder for each micro-batch.
    """
    folder = f"{checkpoint}/positions"

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = session.read.schema(positions.SCHEMA).parquet(f"{folder}/batch={batch_id - 1}") if batch_id else None
        handled = session.createDataFrame([], positions.SCHEMA) if before is None else before
        batch.persist()
        handle(positions.unhandled(batch, handled), batch_id)
        write_batch(positions.extended(handled, batch), folder, batch_id)
        batch.unpersist()

    writer = read_entries(spark, source_dir).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def run_normalise(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Binlog entries to normalised events, in a folder for each micro-batch under ``sink_dir``."""

    def handle(entries: DataFrame, batch_id: int) -> None:
        write_batch(cdc.normalise(entries, dedupe=False), sink_dir, batch_id)

    return _run_once_each(spark, source_dir, checkpoint, handle, available_now, interval)


def run_routing(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    rules: Sequence[cdc.Rule], key_fields: dict, database: str | None = None,
    available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Routed actions, in a folder for each micro-batch, divided by priority."""

    def handle(entries: DataFrame, batch_id: int) -> None:
        actions = cdc.route(cdc.normalise(entries, dedupe=False), rules, key_fields, database)
        write_batch(actions, sink_dir, batch_id, ["priority"])

    return _run_once_each(spark, source_dir, checkpoint, handle, available_now, interval)


def run_publish(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    rules: Sequence[cdc.Rule], key_fields: dict, database: str | None = None,
    available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Routed actions published as JSON messages, in a folder for each micro-batch."""

    def handle(entries: DataFrame, batch_id: int) -> None:
        actions = cdc.route(cdc.normalise(entries, dedupe=False), rules, key_fields, database)
        write_batch(cdc.publish_json(actions), sink_dir, batch_id, fmt="json")

    return _run_once_each(spark, source_dir, checkpoint, handle, available_now, interval)


def run_apply(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    event_filter: Callable[[DataFrame], DataFrame], key_field: str,
    available_now: bool = True, interval: str = "10 seconds", max_files: int | None = None,
) -> StreamingQuery:
    """Keep a keyed table current: every micro-batch writes the latest change of its
    own keys, deletes included.  ``cdc.latest_decisions`` over the whole folder gives
    the table; repeated and late entries don't change it."""
    events = event_filter(cdc.normalise(read_entries(spark, source_dir, max_files), dedupe=False))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(cdc.keyed_decisions(batch, key_field), sink_dir, batch_id)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def run_dead_letter(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
    schema, available_now: bool = True, interval: str = "10 seconds",
) -> StreamingQuery:
    """Message outcomes: processed rows to ``<sink>/processed``, the rest to
    ``<sink>/dead_letter``.  Each micro-batch writes its own folder, so the two
    outputs stay exact after a restart."""
    outcomes = messages.message_outcomes(spark.readStream.schema(schema).parquet(source_dir))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(batch.outcome == messages.PROCESSED), f"{sink_dir}/processed", batch_id)
        write_batch(batch.where(batch.outcome != messages.PROCESSED), f"{sink_dir}/dead_letter", batch_id)
        batch.unpersist()

    writer = outcomes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)
