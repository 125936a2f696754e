"""Rename the keys of JSON text without a schema."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from atheneum.functions.text import col_of, is_json

# Strings of JSON text, keys with their colon, and what lies between.
_JSON_PARTS = r'''"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++'''


def _camel_name(name: Column) -> Column:
    """Drop underscores between other characters and put the next one in upper case."""
    first = F.split(name, "(?<=[^_])_+(?=[^_])")
    rest = F.transform(F.slice(first, 2, F.size(first)), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.concat(F.get(first, F.lit(0)), F.array_join(rest, ""))


@F.pandas_udf(StringType())
def _last_values(texts: pd.Series) -> pd.Series:
    """JSON texts in which each object keeps the last value of a repeated key."""
    return texts.map(lambda t: None if t is None else json.dumps(json.loads(t), ensure_ascii=False))


def camel_json(c: Column | str) -> Column:
    """JSON text with the keys of all objects at every depth in camel case; NULL for anything but one JSON value.

    No schema is needed and nothing else changes: unknown fields, numbers and the order
    of arrays stay as written.  If keys become equal, the last one's value stays; only
    such texts are read in Python.
    """
    src = col_of(c)

    def renamed(part: Column) -> Column:
        key = F.regexp_extract(part, r'(?s)^"(.*)"\s*:$', 1)
        plain = F.concat(F.lit('"'), _camel_name(key), F.lit('":'))
        read = F.get(F.from_json(F.concat(F.lit('["'), key, F.lit('"]')), "array<string>"), F.lit(0))
        escaped = F.regexp_extract(F.to_json(F.array(_camel_name(read))), r"(?s)^\[(.*)\]$", 1)
        is_key = part.startswith('"') & part.endswith(":")
        return F.when(is_key & F.contains(key, F.lit("\\")), F.concat(escaped, F.lit(":"))).when(is_key, plain).otherwise(part)

    text = F.when(is_json(src), F.array_join(F.transform(F.regexp_extract_all(src, F.lit(_JSON_PARTS), 0), renamed), ""))
    repeated = text.isNotNull() & F.try_parse_json(text).isNull()
    return F.coalesce(_last_values(F.when(repeated, text)), text)
