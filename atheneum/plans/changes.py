"""Named change-data-capture and queue jobs over the scholar platform.

The jobs of the change log and the queue read their tables as streams to the end,
write to a fresh folder under the session's checkpoint folder, and return what is
there.  ``change_events`` and ``routed_actions`` give the same rows as batch plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.operators.diff import snapshot_diff
from atheneum.session import fresh_folder
from atheneum.sources.tables import read_table
from atheneum.streaming import cdc, messages, runners

DATABASE = "scholar_db"
BASE = "derived_intl_teacher_data"
WIDE = "data_intl_wide_view"
PROFILES = "person_profiles"

WATCHED = (
    "email", "status", "certification_status", "subject_areas", "school_name", "derived_teacher_name",
    "resume", "education", "experience", "skills", "bio",
)
URGENT_FIELDS = ("email", "status", "certification_status", "subject_areas")
PROFILE_FIELDS = ("resume", "education", "experience", "skills", "bio")

SCHOLAR_RULES = (
    cdc.Rule(BASE, ("INSERT",), (("process", "normal"), ("index", "normal"))),
    cdc.Rule(BASE, ("UPDATE",), (("reindex", "high"),), URGENT_FIELDS, (("reindex", "normal"),)),
    cdc.Rule(BASE, ("DELETE",), (("delete_index", "high"),)),
    cdc.Rule(WIDE, ("INSERT", "UPDATE"), (("analyse", "normal"),)),
    cdc.Rule(PROFILES, ("UPDATE",), (("reindex_profile", "normal"), ("reanalyse", "low")), PROFILE_FIELDS),
)
KEY_FIELDS = {BASE: ("id", "teacher_id"), WIDE: ("teacher_id", "id"), PROFILES: ("teacher_id", "id")}

CONSUMERS = (
    cdc.Subscription("teacher", [(DATABASE, BASE, None), (DATABASE, WIDE, ("INSERT", "UPDATE")),
                                 (DATABASE, PROFILES, ("UPDATE",))]),
    cdc.Subscription("audit", []),
    cdc.Subscription("archive", [], enabled=False),
)

APPLIED_FIELDS = ("teacher_id", "school_name", "derived_teacher_name", "email", "status")


def change_events(spark: SparkSession, tables_dir: str, database: str | None = None, table: str | None = None,
            dedupe: bool = True) -> DataFrame:
    """Normalised events, optionally of one database (and table) only.  The
    filter runs on the raw entries, before de-duplication and decoding;
    replayed copies share these columns, so nothing else changes."""
    entries = read_table(spark, tables_dir, "binlog_entries")
    if database is not None:
        entries = entries.where(F.col("db_name") == database)
    if table is not None:
        entries = entries.where(F.col("table_name") == table)
    return cdc.normalise(entries, dedupe)


def _source(tables_dir: str, table: str = "binlog_entries") -> str:
    """The files of a table, as a pattern: a stream takes a table of one file only that way."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _written(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """What all micro-batches of a stream have written, with the columns of ``like``."""
    return spark.read.schema(like.schema).parquet(folder).select(like.columns)


def cdc_normalised_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per changed row of the change log."""
    folder = fresh_folder(spark, "change-events")
    runners.run_normalise(spark, _source(tables_dir), f"{folder}/events", f"{folder}/offsets")
    return _written(spark, f"{folder}/events", change_events(spark, tables_dir))


CDC_NORMALISED_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (seq) * FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
r AS (
  SELECT seq, db_name, table_name, event_type, executed_at,
         unnest(rows) AS r, CAST(generate_subscripts(rows, 1) AS INTEGER) AS row_pos FROM e
)
SELECT seq, row_pos, db_name, table_name, event_type,
  CASE WHEN event_type = 'INSERT' THEN MAP {}::MAP(VARCHAR, VARCHAR) ELSE map_from_entries(list_transform(
    list_filter(coalesce(r.before, []), lambda x, i: x.name IS NOT NULL AND NOT list_contains(
      list_transform(coalesce(r.before, [])[i + 1:], lambda y: y.name), x.name)),
    lambda x: {'key': x.name, 'value': x.value})) END AS before,
  CASE WHEN event_type = 'DELETE' THEN MAP {}::MAP(VARCHAR, VARCHAR) ELSE map_from_entries(list_transform(
    list_filter(coalesce(r.after, []), lambda x, i: x.name IS NOT NULL AND NOT list_contains(
      list_transform(coalesce(r.after, [])[i + 1:], lambda y: y.name), x.name)),
    lambda x: {'key': x.name, 'value': x.value})) END AS after,
  executed_at
FROM r
"""


def cdc_consumer_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events handed to each enabled consumer whose filters match."""
    return cdc.fan_out(change_events(spark, tables_dir), CONSUMERS)


def cdc_changed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched fields that differ between the before and after images."""
    return cdc.changed_fields(change_events(spark, tables_dir), WATCHED)


def routed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.route(change_events(spark, tables_dir, DATABASE), SCHOLAR_RULES, KEY_FIELDS, DATABASE)


def cdc_action_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prioritised follow-up actions for scholar change events."""
    folder = fresh_folder(spark, "change-actions")
    runners.run_routing(spark, _source(tables_dir), f"{folder}/actions", f"{folder}/offsets", SCHOLAR_RULES, KEY_FIELDS, DATABASE)
    return _written(spark, f"{folder}/actions", routed_actions(spark, tables_dir))


def action_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed actions as JSON messages under 'plugin.<action>'."""
    folder = fresh_folder(spark, "action-messages")
    runners.run_publish(spark, _source(tables_dir), f"{folder}/messages", f"{folder}/offsets", SCHOLAR_RULES, KEY_FIELDS, DATABASE)
    return spark.read.schema("routing_key string, body string").json(f"{folder}/messages").select("routing_key", "body")


def base_table_events(events: DataFrame) -> DataFrame:
    return events.where((F.col("db_name") == DATABASE) & (F.col("table_name") == BASE))


def cdc_apply_scholars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scholar base table rebuilt from the whole change stream."""
    folder = fresh_folder(spark, "scholar-changes")
    runners.run_apply(spark, _source(tables_dir), f"{folder}/changes", f"{folder}/offsets", base_table_events, "id")
    like = cdc.keyed_decisions(change_events(spark, tables_dir), "id")
    return cdc.live_rows(cdc.latest_decisions(_written(spark, f"{folder}/changes", like)), "id", APPLIED_FIELDS)


def applied_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same table in one batch; the latest change of a key wins, so replayed copies need no removal."""
    events = change_events(spark, tables_dir, DATABASE, BASE, dedupe=False)
    return cdc.live_rows(cdc.keyed_decisions(events, "id"), "id", APPLIED_FIELDS)


def scholar_change_poll(
    spark: SparkSession, tables_dir: str,
    since: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    until: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Change events for valid scholar rows updated in (since, until]."""
    s = read_table(spark, tables_dir, "scholars")
    fields = ("teacher_id", "school_name", "derived_teacher_name", "email")
    return cdc.poll_changes(s, "id", "updated_at", since, until, {"is_valid": True}, fields, BASE)


def message_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queue row with its outcome: processed or a dead-letter reason."""
    folder, queue = fresh_folder(spark, "message-outcomes"), read_table(spark, tables_dir, "queue_messages")
    runners.run_dead_letter(spark, _source(tables_dir, "queue_messages"), folder, f"{folder}/offsets", queue.schema)
    like = messages.message_outcomes(queue)
    parts = [spark.read.schema(like.schema).parquet(f"{folder}/{part}/*") for part in ("processed", "dead_letter")]
    return parts[0].union(parts[1])


MESSAGE_DEAD_LETTER_SQL = """
WITH m AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$.message_id') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(body, '$.message_id') AS BIGINT) END AS message_id
  FROM queue_messages
)
SELECT message_id, routing_key, enqueued_at, delivered_at,
       CASE WHEN epoch_us(delivered_at) - epoch_us(enqueued_at) > 30 * 60 * 1000000 THEN 'expired'
            WHEN message_id IS NULL THEN 'malformed'
            WHEN message_id % 3 = 0 THEN 'rejected' ELSE 'processed' END AS outcome
FROM m
"""


def message_outcome_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routing key: messages handled, successes, dead letters and waits."""
    return messages.outcome_metrics(messages.message_outcomes(read_table(spark, tables_dir, "queue_messages")))


MESSAGE_OUTCOME_METRICS_SQL = f"""
SELECT routing_key, count(*) AS messages,
       count(*) FILTER (WHERE outcome = 'processed') AS processed,
       count(*) FILTER (WHERE outcome <> 'processed') AS dead_lettered,
       100.0 * count(*) FILTER (WHERE outcome = 'processed') / count(*) AS success_pct,
       avg((epoch_us(delivered_at) - epoch_us(enqueued_at)) / 1e6) AS mean_wait_seconds,
       max(delivered_at) AS latest_delivery
FROM ({MESSAGE_DEAD_LETTER_SQL}) GROUP BY routing_key
"""


def scholar_snapshot_diff_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed, changed, enabled and disabled scholars between versions."""
    return snapshot_diff(old, new, "id", ["email", "school_name", "is_valid"], "is_valid")


def _map_get(m: str, k: str) -> str:
    return f"map_extract_value({m}, '{k}')"


CDC_CHANGED_FIELDS_SQL = f"""
WITH ev AS ({CDC_NORMALISED_EVENTS_SQL})
SELECT seq, row_pos,
       list_filter([{", ".join(f"'{w}'" for w in WATCHED)}],
                   lambda f: map_extract_value(before, f) IS DISTINCT FROM map_extract_value(after, f)) AS changed
FROM ev WHERE event_type = 'UPDATE'
"""

CDC_CONSUMER_FANOUT_SQL = f"""
WITH ev AS ({CDC_NORMALISED_EVENTS_SQL})
SELECT seq, row_pos, 'teacher' AS consumer FROM ev
WHERE db_name = '{DATABASE}' AND (table_name = '{BASE}'
   OR (table_name = '{WIDE}' AND event_type IN ('INSERT', 'UPDATE'))
   OR (table_name = '{PROFILES}' AND event_type = 'UPDATE'))
UNION ALL
SELECT seq, row_pos, 'audit' FROM ev
"""

CDC_APPLY_SCHOLARS_SQL = f"""
WITH ev AS ({CDC_NORMALISED_EVENTS_SQL}),
k AS (
  SELECT *, CASE WHEN event_type = 'DELETE' THEN {_map_get('before', 'id')} ELSE {_map_get('after', 'id')} END AS key
  FROM ev WHERE db_name = '{DATABASE}' AND table_name = '{BASE}'
),
d AS (
  SELECT key, arg_max_null(event_type, (seq, row_pos)) AS et, arg_max_null(after, (seq, row_pos)) AS af,
         max(seq) AS last_seq
  FROM k WHERE key IS NOT NULL AND (event_type = 'DELETE' OR cardinality(after) > 0) GROUP BY key
)
SELECT key AS id, {", ".join(f"{_map_get('af', f)} AS {f}" for f in APPLIED_FIELDS)}, last_seq
FROM d WHERE et <> 'DELETE'
"""

SCHOLAR_CHANGE_POLL_SQL = f"""
SELECT id AS record_id, '{BASE}' AS table_name, 'UPDATE' AS event_type,
       MAP {{'teacher_id': teacher_id, 'school_name': school_name,
             'derived_teacher_name': derived_teacher_name, 'email': email}} AS new_data,
       updated_at AS changed_at
FROM scholars
WHERE updated_at > TIMESTAMPTZ '2025-01-01 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND is_valid
"""


def _changed_any(fields) -> str:
    listed = ", ".join(f"'{f}'" for f in fields)
    return (f"len(list_filter([{listed}], lambda f: map_extract_value(before, f) "
            f"IS DISTINCT FROM map_extract_value(after, f))) > 0")


CDC_ACTION_ROUTING_SQL = f"""
WITH ev AS ({CDC_NORMALISED_EVENTS_SQL}),
b AS (SELECT *, CASE WHEN event_type = 'DELETE' THEN before ELSE after END AS img FROM ev WHERE db_name = '{DATABASE}'),
k AS (
  SELECT *,
    CASE table_name
      WHEN '{BASE}' THEN coalesce(map_extract_value(img, 'id'), map_extract_value(img, 'teacher_id'))
      WHEN '{WIDE}' THEN coalesce(map_extract_value(img, 'teacher_id'), map_extract_value(img, 'id'))
      WHEN '{PROFILES}' THEN coalesce(map_extract_value(img, 'teacher_id'), map_extract_value(img, 'id'))
    END AS record_key,
    {_changed_any(URGENT_FIELDS)} AS urgent,
    {_changed_any(PROFILE_FIELDS)} AS profile_changed
  FROM b
),
a AS (
  SELECT seq, row_pos, table_name, record_key, 'process' AS action, 'normal' AS priority FROM k
    WHERE table_name = '{BASE}' AND event_type = 'INSERT'
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'index', 'normal' FROM k
    WHERE table_name = '{BASE}' AND event_type = 'INSERT'
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'reindex', CASE WHEN urgent THEN 'high' ELSE 'normal' END
    FROM k WHERE table_name = '{BASE}' AND event_type = 'UPDATE'
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'delete_index', 'high' FROM k
    WHERE table_name = '{BASE}' AND event_type = 'DELETE'
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'analyse', 'normal' FROM k
    WHERE table_name = '{WIDE}' AND event_type IN ('INSERT', 'UPDATE')
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'reindex_profile', 'normal' FROM k
    WHERE table_name = '{PROFILES}' AND event_type = 'UPDATE' AND profile_changed
  UNION ALL SELECT seq, row_pos, table_name, record_key, 'reanalyse', 'low' FROM k
    WHERE table_name = '{PROFILES}' AND event_type = 'UPDATE' AND profile_changed
)
SELECT seq, row_pos, table_name AS target, action, priority, record_key FROM a WHERE record_key IS NOT NULL
"""

ACTION_MESSAGE_PUBLISH_SQL = f"""
SELECT 'plugin.' || action AS routing_key,
       CAST(json_object('seq', seq, 'row_pos', row_pos, 'target', target, 'action', action,
                        'priority', priority, 'record_key', record_key) AS VARCHAR) AS body
FROM ({CDC_ACTION_ROUTING_SQL})
"""
