"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Values are normalised by the Spark schema of the result, so a struct is a
tuple of its fields in order on both sides, a map is its sorted pairs, and
doubles compare after rounding.  Row order is ignored.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import types as T


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def norm(v, dtype: T.DataType | None):
    """A comparable, hashable form of ``v`` read as ``dtype``."""
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if _missing(v):
        return None
    if isinstance(dtype, T.StructType):
        if isinstance(v, dict):
            vals = [v.get(f.name) for f in dtype.fields]
        else:
            vals = list(v)
        return tuple(norm(x, f.dataType) for x, f in zip(vals, dtype.fields))
    if isinstance(dtype, T.MapType):
        items = v.items() if isinstance(v, dict) else v
        return tuple(sorted(((k, norm(x, dtype.valueType)) for k, x in items), key=repr))
    if isinstance(dtype, T.ArrayType):
        return tuple(norm(x, dtype.elementType) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(records, schema: T.StructType | None = None) -> list[tuple]:
    out = []
    for r in records:
        vals = list(r)
        types = [f.dataType for f in schema.fields] if schema else [None] * len(vals)
        out.append(tuple(norm(x, t) for x, t in zip(vals, types)))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect(), df.schema)


def duck_rows(tables_dir: str, sql: str, schema: T.StructType) -> list[tuple]:
    frame = duckdb_frame(tables_dir, sql)[[f.name for f in schema.fields]]
    return rows_of(frame.itertuples(index=False), schema)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql, df.schema)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
