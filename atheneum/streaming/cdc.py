"""Change-data-capture over decoded binlog entries.

``normalise``, ``fan_out``, ``changed_fields`` and ``route`` are stateless
column work, so the same function serves a batch table and a stream.
``keyed_decisions`` finds the latest change of every key, tombstones included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_TYPES = ("INSERT", "UPDATE", "DELETE")

IMAGE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))
ENTRY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", IMAGE), T.StructField("after", IMAGE),
    ]))),
    T.StructField("executed_at", T.TimestampType()),
])


def image_map(image: Column) -> Column:
    """Name/value pairs as a map; a repeated name keeps its last value and
    pairs without a name are dropped."""
    named = F.filter(F.coalesce(image, F.array().cast(IMAGE)), lambda e: e["name"].isNotNull())
    rev = F.reverse(named)
    names = F.transform(rev, lambda e: e["name"])
    last = F.filter(rev, lambda e, i: F.array_position(names, e["name"]) == i + 1)
    return F.map_from_entries(F.reverse(last))


def normalise(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """One event per changed row: (seq, row_pos, db_name, table_name,
    event_type, before, after, executed_at).

    Transaction markers and unknown event types are dropped and a replayed
    entry (same ``seq``) counts once.  With ``dedupe=False`` replays pass through:
    for consumers that take the latest change of a key, and for streams, whose
    ``runners`` remember handled positions as intervals.
    """
    rows = entries.where((F.col("entry_type") == "ROWDATA") & F.col("event_type").isin(*ROW_TYPES))
    if dedupe:
        rows = rows.dropDuplicates(["seq"])
    exploded = rows.select(
        "seq", "db_name", "table_name", "event_type", "executed_at",
        F.posexplode("rows").alias("p", "r"),
    )
    empty = F.create_map().cast("map<string,string>")
    return exploded.select(
        "seq",
        (F.col("p") + 1).cast("int").alias("row_pos"),
        "db_name", "table_name", "event_type",
        F.when(F.col("event_type") == "INSERT", empty).otherwise(image_map(F.col("r.before"))).alias("before"),
        F.when(F.col("event_type") == "DELETE", empty).otherwise(image_map(F.col("r.after"))).alias("after"),
        "executed_at",
    )


@dataclass
class Subscription:
    """A consumer and its (database, table, types) filters; no filters means
    every event."""

    name: str
    filters: Sequence[tuple[str, str, Sequence[str] | None]] = field(default_factory=list)
    enabled: bool = True

    def condition(self) -> Column:
        if not self.filters:
            return F.lit(True)
        out = F.lit(False)
        for db, table, types in self.filters:
            c = (F.col("db_name") == db) & (F.col("table_name") == table)
            if types:
                c = c & F.col("event_type").isin(*types)
            out = out | F.coalesce(c, F.lit(False))
        return out


def fan_out(events: DataFrame, subscriptions: Sequence[Subscription]) -> DataFrame:
    """(seq, row_pos, consumer): each enabled consumer gets a matching event once."""
    names = F.array_compact(F.array(*[
        F.when(s.condition(), F.lit(s.name)) for s in subscriptions if s.enabled
    ] or [F.lit(None).cast("string")]))
    return events.select("seq", "row_pos", F.explode(names).alias("consumer"))


def changed(watched: Sequence[str]) -> Column:
    """Watched field names whose before and after values differ (NULL-safe,
    an absent field counts as NULL), in list order."""
    return F.filter(
        F.array(*[F.lit(w) for w in watched]),
        lambda f: ~F.try_element_at(F.col("before"), f).eqNullSafe(F.try_element_at(F.col("after"), f)),
    )


def changed_fields(events: DataFrame, watched: Sequence[str]) -> DataFrame:
    return events.where(F.col("event_type") == "UPDATE").select(
        "seq", "row_pos", changed(watched).alias("changed")
    )


@dataclass
class Rule:
    """Actions for events of one table and type.  With ``when_changed`` the
    rule fires only if one of those fields changed (``otherwise`` then gives
    the actions for the remaining events)."""

    table: str
    types: Sequence[str]
    actions: Sequence[tuple[str, str]]
    when_changed: Sequence[str] = ()
    otherwise: Sequence[tuple[str, str]] = ()


def _actions(pairs: Sequence[tuple[str, str]]) -> Column:
    return F.array(*[
        F.named_struct(F.lit("action"), F.lit(a), F.lit("priority"), F.lit(p)) for a, p in pairs
    ]) if pairs else F.array().cast("array<struct<action:string,priority:string>>")


def route(
    events: DataFrame, rules: Sequence[Rule], key_fields: Mapping[str, Sequence[str]],
    database: str | None = None,
) -> DataFrame:
    """Turn each event into zero or more (target, action, priority, record_key).

    The key comes from the after image (before for DELETE), trying the
    table's ``key_fields`` in order; keyless events are dropped.
    """
    ev = events if database is None else events.where(F.col("db_name") == database)
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))

    key = F.lit(None).cast("string")
    for table, fields in key_fields.items():
        k = F.coalesce(*[F.try_element_at(image, F.lit(f)) for f in fields])
        key = F.when(F.col("table_name") == table, k).otherwise(key)

    acts = F.array().cast("array<struct<action:string,priority:string>>")
    for r in reversed(rules):
        hit = (F.col("table_name") == r.table) & F.col("event_type").isin(*r.types)
        if r.when_changed:
            fired = F.size(changed(r.when_changed)) > 0
            chosen = F.when(fired, _actions(r.actions)).otherwise(_actions(r.otherwise))
        else:
            chosen = _actions(r.actions)
        acts = F.when(hit, chosen).otherwise(acts)

    keyed = ev.select("seq", "row_pos", F.col("table_name").alias("target"),
                      key.alias("record_key"), acts.alias("acts")).where(F.col("record_key").isNotNull())
    return keyed.select("seq", "row_pos", "target", F.explode("acts").alias("a"), "record_key").select(
        "seq", "row_pos", "target", F.col("a.action").alias("action"),
        F.col("a.priority").alias("priority"), "record_key",
    )


def publish_json(
    rows: DataFrame, routing_key: Column | str | None = None, prefix: str = "plugin.",
    fields: Sequence[str] = ("seq", "row_pos", "target", "action", "priority", "record_key"),
) -> DataFrame:
    """One UTF-8 JSON message per row: (routing_key, body).

    By default the rows are routed actions keyed by '<prefix><action>';
    pass ``routing_key`` (a fixed text or a column) and ``fields`` to publish
    any other rows.  Numbers stay JSON numbers.
    """
    body = F.to_json(F.struct(*fields))
    if routing_key is None:
        key = F.concat(F.lit(prefix), F.col("action"))
    else:
        key = F.lit(routing_key) if isinstance(routing_key, str) else routing_key
    return rows.select(key.alias("routing_key"), body.alias("body"))


# -- applying changes --------------------------------------------------------

def keyed_changes(events: DataFrame, key_field: str) -> DataFrame:
    """(key, seq, row_pos, event_type, after) of deletes and of upserts that carry data."""
    image = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    keyed = events.select(
        F.try_element_at(image, F.lit(key_field)).alias("key"),
        "seq", "row_pos", "event_type", "after",
    ).where(F.col("key").isNotNull())
    return keyed.where((F.col("event_type") == "DELETE") | (F.size("after") > 0))


def keyed_decisions(events: DataFrame, key_field: str) -> DataFrame:
    """Per key, the deciding event: the largest (seq, row_pos) among deletes
    and upserts that carry data.  Keeps deletes as tombstones."""
    useful = keyed_changes(events, key_field)
    return useful.groupBy("key").agg(
        F.max_by(F.struct("seq", "row_pos", "event_type", "after"), F.struct("seq", "row_pos")).alias("d")
    ).select(
        "key", F.col("d.seq").alias("last_seq"), F.col("d.row_pos").alias("last_pos"),
        (F.col("d.event_type") == "DELETE").alias("deleted"), F.col("d.after").alias("after"),
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Keep, per key, the decision with the largest (seq, row_pos); an older
    event can never revive a tombstone."""
    return decisions.groupBy("key").agg(
        F.max_by(F.struct(*decisions.columns), F.struct("last_seq", "last_pos")).alias("d")
    ).select("d.*")


def live_rows(decisions: DataFrame, key_name: str, fields: Sequence[str]) -> DataFrame:
    return decisions.where(~F.col("deleted")).select(
        F.col("key").alias(key_name),
        *[F.try_element_at(F.col("after"), F.lit(f)).alias(f) for f in fields],
        "last_seq",
    )


def poll_changes(
    table: DataFrame, key: str, updated_col: str, since, until, conditions: Mapping[str, object],
    fields: Sequence[str], table_name: str,
) -> DataFrame:
    """Change events for rows updated in (since, until] that meet equality
    conditions, in the (record_id, table_name, event_type, new_data,
    changed_at) envelope.  The time range and the conditions are plain
    comparisons, so they reach the Parquet scan."""
    cond = (F.col(updated_col) > F.lit(since)) & (F.col(updated_col) <= F.lit(until))
    for c, v in conditions.items():
        cond = cond & (F.col(c) == F.lit(v))
    return table.where(cond).select(
        F.col(key).alias("record_id"),
        F.lit(table_name).alias("table_name"),
        F.lit("UPDATE").alias("event_type"),
        F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f).cast("string"))]).alias("new_data"),
        F.col(updated_col).alias("changed_at"),
    )
