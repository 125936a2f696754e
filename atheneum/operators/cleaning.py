"""Record and roster cleaning: reshape, filter, de-duplicate, validate, recode.

All built from column expressions; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atheneum.functions.text import WS_CLASS, col_of, is_blank, is_json, split_list, utrim
from atheneum.operators.common import all_of, any_of


# -- columns ---------------------------------------------------------------

def reshape_columns(df: DataFrame, drop: Sequence[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Drop and rename the listed columns that exist; ignore the others."""
    out = df.drop(*[c for c in drop if c in df.columns])
    ren = {k: v for k, v in (rename or {}).items() if k in out.columns}
    names = [ren.get(c, c) for c in out.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return out.withColumnsRenamed(ren) if ren else out


def union_sources(frames: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """UNION ALL by column name; missing columns become NULL and each row
    records the name of its source."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to union")
    return out


# -- names -----------------------------------------------------------------

def split_person_names(c: Column | str) -> tuple[Column, Column]:
    """(first_name, last_name): the last word is the last name, the rest the
    first name; one word is a first name only; NULL or blank gives ''."""
    words = F.filter(F.split(F.coalesce(utrim(c), F.lit("")), f"{WS_CLASS}+"), lambda w: w != "")
    n = F.size(words)
    first = F.when(n <= 1, F.coalesce(F.element_at(words, 1), F.lit(""))) \
        .otherwise(F.array_join(F.slice(words, 1, n - 1), " "))
    first = F.when(n == 0, F.lit("")).otherwise(first)
    last = F.when(n >= 2, F.element_at(words, -1)).otherwise(F.lit(""))
    return first, last


# -- keyword filters -------------------------------------------------------

def keyword_condition(conditions: Mapping[str, tuple[str, Sequence[str]]], columns: Sequence[str],
                      as_text: bool = False) -> list[Column]:
    """Per column, ``any`` or ``all`` of case-sensitive regexes; NULL fails.

    Unknown columns and empty pattern lists are ignored.
    """
    out = []
    for col, (mode, patterns) in conditions.items():
        if col not in columns or not patterns:
            continue
        value = F.col(col).cast("string") if as_text else F.col(col)
        tests = [F.coalesce(value.rlike(p), F.lit(False)) for p in patterns]
        out.append(any_of(tests) if mode == "any" else all_of(tests))
    return out


def include_by_keywords(df: DataFrame, conditions: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Keep rows meeting every column's condition."""
    return df.where(all_of(keyword_condition(conditions, df.columns)))


def exclude_by_keywords(df: DataFrame, conditions: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """Drop rows where any one column's condition holds (NULL never matches)."""
    conds = keyword_condition(conditions, df.columns, as_text=True)
    return df.where(~any_of(conds)) if conds else df


def dedupe_keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the smallest ``order``.  NULL keys form one group.

    ``min_by`` aggregates partially on each task, so one hot name cannot
    gather its rows into a single task.
    """
    cols = df.columns
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("__r"))
    return picked.select("__r.*")


def numeric_text(c: Column | str) -> Column:
    """Text read as a number ('12.0' is 12); unparsable gives NULL."""
    return utrim(c).try_cast("double")


# -- list literals and flags -------------------------------------------------

# Possessive repeats, for the regex engine would recurse once for each item of a long list.
_QUOTED_LIST = r"""^\[\s*(?:"[^"]*+"|'[^']*+')(?:\s*+,\s*+(?:"[^"]*+"|'[^']*+'))*+\s*\]$"""


def flatten_list_literals(c: Column | str) -> Column:
    """A bracketed list of quoted strings becomes its items joined by ', ';
    '[]' becomes ''; anything else is only trimmed; NULL stays NULL."""
    t = utrim(c)
    items = F.from_json(t, "array<string>", {"allowSingleQuotes": "true"})
    return (
        F.when(t.rlike(r"^\[\s*\]$"), F.lit(""))
        .when(t.rlike(_QUOTED_LIST), F.array_join(items, ", "))
        .otherwise(t)
    )


def recode_flag(c: Column | str, yes: str = "yes", no: str = "no") -> Column:
    """'1' / '1.0' and '0' / '0.0' become labels; anything else passes through."""
    v = col_of(c)
    return F.when(v.isin("1", "1.0"), F.lit(yes)).when(v.isin("0", "0.0"), F.lit(no)).otherwise(v)


def parse_mixed_lists(c: Column | str) -> Column:
    """Text starting with '[' that is a JSON array gives its items; other text
    (or bad JSON) is split on ',' or ';'; NULL gives []."""
    src = col_of(c)
    t = utrim(src)
    arr = F.from_json(t, "array<string>", {"allowSingleQuotes": "false"})
    listed = t.startswith("[") & is_json(t) & arr.isNotNull()
    return F.when(src.isNull(), F.array().cast("array<string>")) \
        .when(listed, arr).otherwise(split_list(src, "[,;]"))


def enrich_first_match(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Left lookup taking one match per key (the smallest ``order``), so rows
    never multiply; NULL keys find nothing."""
    first = dim.where(F.col(on).isNotNull()).groupBy(on).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("__d")
    ).select(on, *[F.col(f"__d.{c}").alias(c) for c in cols])
    return df.join(first, on, "left")


# -- record pipeline ---------------------------------------------------------

def clean_records(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim Unicode white space in all (or the named) string columns."""
    targets = set(cols) if cols else {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[utrim(f.name).alias(f.name) if f.name in targets else F.col(f.name) for f in df.schema.fields])


def failed_rules(required: Sequence[str], email_col: str | None = "email", key: str = "id") -> Column:
    """Names of the validation rules a row breaks (empty when valid)."""
    rules = []
    for r in required:
        bad = is_blank(r) if r != key else (F.col(r).isNull() | (F.col(r) == 0))
        rules.append(F.when(bad, F.lit(f"missing_{r}")))
    if email_col:
        e = F.col(email_col)
        bad_email = e.isNotNull() & ~(F.instr(e, "@") > 0) | e.isNotNull() & ~(F.instr(e, ".") > 0)
        rules.append(F.when(bad_email, F.lit(f"invalid_{email_col}")))
    return F.array_compact(F.array(*rules))


def truthy(df: DataFrame, col: str) -> Column:
    """A flag by truthiness: booleans as they are, numbers when not 0, text
    when not empty; NULL is false."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.BooleanType):
        value = c
    elif isinstance(dtype, T.StringType):
        value = c != F.lit("")
    elif isinstance(dtype, T.NumericType):
        value = c != F.lit(0)
    else:
        value = c.isNotNull()
    return F.coalesce(value, F.lit(False))


def derive_record_fields(df: DataFrame, name_col: str, as_of: Column, flags: Sequence[str] = ("is_valid",)) -> DataFrame:
    """Add name length, version 1 and the processing time; coerce each flag
    column to boolean by truthiness."""
    return df.withColumns({
        "name_length": F.length(name_col).cast("int"),
        "version": F.lit(1).cast("int"),
        "processed_at": as_of,
        **{f: truthy(df, f) for f in flags},
    })


# -- ids ---------------------------------------------------------------------

# Sign, digits before and after the point, exponent (of up to four digits).
_NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]{1,4}))?$"


def normalise_id_text(c: Column | str) -> Column:
    """Numeric id text as its exact integer text ('12.0', '0012', '1.2e1' give
    '12', '-7' stays); fractional, non-numeric, blank or NULL give NULL.

    The decimal point is moved within the text, so no digit of an id of any
    length is rounded."""
    t = utrim(c)
    part = lambda k: F.regexp_extract(t, _NUMBER, k)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + F.coalesce(part(4).try_cast("int"), F.lit(0))
    size = F.greatest(point, F.lit(0))
    whole = F.ltrim(F.rpad(F.substr(digits, F.lit(1), size), size, F.lit("0")), F.lit("0"))
    rest = F.when(point > 0, F.substr(digits, point + 1)).otherwise(digits)
    text = F.when(whole == "", F.lit("0")).otherwise(F.concat(F.when(part(1) == "-", F.lit("-")).otherwise(F.lit("")), whole))
    return F.when(t.rlike(_NUMBER) & ~rest.rlike("[1-9]"), text)


# -- small reusable steps -----------------------------------------------------

def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col``."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def filter_category_or_blank(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose category is allowed, NULL or empty."""
    return df.where(F.col(col).isin(list(allowed)) | F.col(col).isNull() | (F.col(col) == ""))


def skip_processed(df: DataFrame, ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (one or several columns, compared column by column) is
    not in the ledger yet.  NULL equals NULL, and a key may be in the ledger twice."""
    done = ledger.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(done, same, "left_anti")


def _camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def _camel_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(_camel(f.name), _camel_type(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_camel_type(dtype.elementType), dtype.containsNull)
    return dtype


def parse_json_columns(df: DataFrame, schemas: Mapping[str, str], camel: bool = False) -> DataFrame:
    """Parse JSON text columns with the given schemas; blank or malformed text
    gives NULL.  With ``camel`` the struct field names become camelCase (a
    struct cast, no data copied through Python)."""
    from pyspark.sql.types import _parse_datatype_string

    out = {}
    for col, schema in schemas.items():
        dtype = _parse_datatype_string(schema)
        t = utrim(col)
        parsed = F.when(is_json(t),
                        F.from_json(t, dtype, {"allowSingleQuotes": "false"}))
        out[col] = parsed.cast(_camel_type(dtype)) if camel else parsed
    return df.withColumns(out)


def employment_history(c: Column | str) -> Column:
    """Employer text split on ';' or the full-width '；' into structs of
    (employer, position) — position is the part after the last ',' when
    there is one."""
    pieces = split_list(c, "[;；]")
    return F.transform(pieces, lambda p: F.struct(
        F.when(F.instr(p, ",") > 0, utrim(F.regexp_extract(p, r"^(.*),[^,]*$", 1))).otherwise(p).alias("employer"),
        F.when(F.instr(p, ",") > 0, utrim(F.regexp_extract(p, r",([^,]*)$", 1))).alias("position"),
    ))


def validate_records(df: DataFrame, required: Sequence[str], email_col: str | None = "email",
                     key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with their ``failed_rules``); the two
    partition the input."""
    checked = df.withColumn("failed_rules", failed_rules(required, email_col, key))
    return (checked.where(F.size("failed_rules") == 0).drop("failed_rules"),
            checked.where(F.size("failed_rules") > 0))


def reconcile_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row: distinct ``left`` keys, how many ``right`` has and how many it
    lacks (total = found + missing), from one left join."""
    ids = left.select(key).where(F.col(key).isNotNull()).distinct()
    known = right.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__found", F.lit(True))
    flagged = ids.join(known, key, "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("total_ids"),
        F.count_if(F.col("__found").isNotNull()).alias("found_ids"),
        F.count_if(F.col("__found").isNull()).alias("missing_ids"),
    )


def missing_ids_by_file(files: DataFrame, known: DataFrame, key: str, file_col: str = "source_file") -> DataFrame:
    """(file, key) for every distinct key of a file that ``known`` lacks."""
    return files.select(file_col, key).where(F.col(key).isNotNull()).distinct() \
        .join(known.select(key).distinct(), key, "left_anti").select(file_col, key)


def merge_rosters(rows: DataFrame, include: Mapping[str, tuple[str, Sequence[str]]],
                  exclude: Mapping[str, tuple[str, Sequence[str]]],
                  name_col: str = "teacher_name", index_col: str = "index",
                  arrival: Sequence[str] = ("source_file", "row_num")) -> DataFrame:
    """Merged roster: first and last names added, include and exclude filters
    applied before de-duplication, then the best row per name (smallest
    numeric index, unparsable last, then arrival order)."""
    first, last = split_person_names(name_col)
    rows = rows.withColumns({"first_name": first, "last_name": last})
    rows = exclude_by_keywords(include_by_keywords(rows, include), exclude)
    idx = numeric_text(index_col)
    return dedupe_keep_best(rows, [name_col], [idx.isNull(), idx, *[F.col(a) for a in arrival]])
