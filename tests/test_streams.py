"""Streaming runs equal the batch jobs across several micro-batches, a
restart and a replayed file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from atheneum.plans import changes
from atheneum.streaming import cdc, messages, positions, runners
from tests.oracle import rows_of


def _split_into_files(spark, df, folder, key, parts):
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))


def _deliver(staged, name, src):
    """Move one staged file into the source folder, as a new arrival."""
    folder = os.path.join(staged, name)
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            os.rename(os.path.join(folder, f), os.path.join(src, f"{name.replace('=', '-')}.parquet"))


def _flat(df):
    return rows_of([[x if not isinstance(x, dict) else dict(x) for x in r] for r in df.collect()])


def test_normalise_stream_equals_batch_after_restart_and_replay(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/binlog_entries.parquet")
    src = os.path.join(scratch_dir, "src")
    staged = os.path.join(scratch_dir, "staged")
    _split_into_files(spark, entries, staged, "seq", 3)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    os.makedirs(src)
    for i in range(3):
        _deliver(staged, f"part={i}", src)
        runners.run_normalise(spark, src, sink, ckpt)          # a fresh query each time: a restart
    # A replayed delivery of the first entries must not add events.
    entries.where(F.col("seq") < entries.agg(F.min("seq")).first()[0] + 5).coalesce(1) \
        .write.parquet(os.path.join(staged, "replay"))
    _deliver(staged, "replay", src)
    runners.run_normalise(spark, src, sink, ckpt)
    streamed = spark.read.parquet(sink)
    batch = cdc.normalise(entries)
    assert streamed.count() == batch.count()
    assert _flat(streamed.select(*batch.columns)) == _flat(batch)


def test_apply_stream_keeps_tombstones_and_equals_batch(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/binlog_entries.parquet")
    src = os.path.join(scratch_dir, "src")
    staged = os.path.join(scratch_dir, "staged")
    _split_into_files(spark, entries, staged, "seq", 3)
    os.makedirs(src)
    store_root, ckpt = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ckpt")
    # Files arrive newest first, so older events come after newer ones.
    for i in (2, 0, 1):
        _deliver(staged, f"part={i}", src)
        runners.run_apply(spark, src, store_root, ckpt, changes.base_table_events, "id", max_files=1)
    changed = spark.read.parquet(store_root).drop("batch")
    live = cdc.live_rows(cdc.latest_decisions(changed), "id", changes.APPLIED_FIELDS)
    batch = changes.applied_changes(spark, sf001)
    assert _flat(live) == _flat(batch)


def _log(spark, *stretches):
    rows = [(k,) for low, high in stretches for k in range(low, high)]
    return spark.createDataFrame(rows, "seq long").select(
        "seq", F.lit("ROWDATA").alias("entry_type"), F.lit("d").alias("db_name"), F.lit("t").alias("table_name"),
        F.lit("DELETE").alias("event_type"),
        F.expr("array(struct(array(struct('id' as name, string(seq) as value)) as before, array() as after))").cast(
            cdc.ENTRY_SCHEMA["rows"].dataType).alias("rows"),
        F.current_timestamp().alias("executed_at"),
    )


def test_late_and_replayed_segments_with_little_state(spark, scratch_dir):
    edge = positions.BLOCK
    deliveries = [
        [(edge - 3000, edge - 2000)],
        [(edge - 1000, edge + 500)],
        [(edge - 2500, edge - 1500), (edge + 100, edge + 600)],
        # the late segment closes the gap, and all comes once more
        [(edge - 2000, edge - 1000), (edge - 3000, edge + 600)],
    ]
    src, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "sink", "ckpt"))
    os.makedirs(src)
    for k, stretches in enumerate(deliveries):
        _log(spark, *stretches).coalesce(1).write.parquet(os.path.join(scratch_dir, f"staged/part={k}"))
        _deliver(os.path.join(scratch_dir, "staged"), f"part={k}", src)
        runners.run_normalise(spark, src, sink, ckpt)
    found = sorted(r.seq for r in spark.read.parquet(sink).select("seq").collect())
    assert found == list(range(edge - 3000, edge + 600))
    kept = spark.read.parquet(f"{ckpt}/positions/batch=3").collect()
    assert sorted((r.block, r.first, r.last) for r in kept) == [(0, edge - 3000, edge - 1), (1, edge, edge + 599)]


def test_dead_letter_stream_partitions_every_message(spark, sf001, scratch_dir):
    msgs = spark.read.parquet(f"{sf001}/queue_messages.parquet")
    src = os.path.join(scratch_dir, "src")
    msgs.repartition(3).write.parquet(src)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    schema = msgs.schema
    runners.run_dead_letter(spark, src, sink, ckpt, schema)
    runners.run_dead_letter(spark, src, sink, ckpt, schema)   # restart with nothing new
    ok = spark.read.parquet(os.path.join(sink, "processed")).drop("batch")
    bad = spark.read.parquet(os.path.join(sink, "dead_letter")).drop("batch")
    assert set(r.outcome for r in ok.select("outcome").distinct().collect()) <= {"processed"}
    assert "processed" not in {r.outcome for r in bad.select("outcome").distinct().collect()}
    batch = messages.message_outcomes(msgs)
    assert _flat(ok.unionByName(bad)) == _flat(batch)
    assert ok.count() + bad.count() == msgs.count()


def test_routing_stream_writes_by_priority(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/binlog_entries.parquet")
    src = os.path.join(scratch_dir, "src")
    entries.repartition(2).write.parquet(src)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    runners.run_routing(spark, src, sink, ckpt, changes.SCHOLAR_RULES, changes.KEY_FIELDS, changes.DATABASE)
    assert {d.split("=")[1] for d in os.listdir(f"{sink}/batch=0") if d.startswith("priority=")} == {"high", "normal", "low"}
    streamed = spark.read.parquet(sink)
    batch = changes.routed_actions(spark, sf001)
    assert _flat(streamed.select(*batch.columns)) == _flat(batch)


def test_routing_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch_dir):
    entries = spark.read.parquet(f"{sf001}/binlog_entries.parquet")
    src, staged = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "staged")
    _split_into_files(spark, entries, staged, "seq", 2)
    os.makedirs(src)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    for i in range(2):
        _deliver(staged, f"part={i}", src)
        runners.run_routing(spark, src, sink, ckpt, changes.SCHOLAR_RULES, changes.KEY_FIELDS, changes.DATABASE)
    runners.run_routing(spark, src, sink, ckpt, changes.SCHOLAR_RULES, changes.KEY_FIELDS, changes.DATABASE)
    streamed = spark.read.parquet(sink)
    batch = changes.routed_actions(spark, sf001)
    assert streamed.count() == batch.count()
    assert _flat(streamed.select(*batch.columns)) == _flat(batch)


def test_dead_letter_stream_across_two_deliveries(spark, sf001, scratch_dir):
    msgs = spark.read.parquet(f"{sf001}/queue_messages.parquet").withColumn("__n", F.monotonically_increasing_id())
    src, staged = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "staged")
    _split_into_files(spark, msgs, staged, "__n", 2)
    os.makedirs(src)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    schema = msgs.drop("__n").schema
    for i in range(2):
        _deliver(staged, f"part={i}", src)
        runners.run_dead_letter(spark, src, sink, ckpt, schema)
    out = spark.read.parquet(os.path.join(sink, "processed")).drop("batch").unionByName(
        spark.read.parquet(os.path.join(sink, "dead_letter")).drop("batch"))
    assert _flat(out) == _flat(messages.message_outcomes(msgs.drop("__n")))
