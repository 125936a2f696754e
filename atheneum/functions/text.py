"""Text expressions: Unicode trim, blank tests, delimited and JSON lists.

Everything here builds a ``Column`` from built-in functions, so it stays in
whole-stage code generation (higher-order array functions are interpreted
but still JVM-side).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written so that both Java regex and RE2
# accept the class (used by the SQL checks too).
WS_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# The same white-space characters as one string, for character-set trimming.
WS_CHARS = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (``trim`` alone leaves tabs and U+3000).

    A character-set trim, not a regex, so it stays cheap inside the
    per-element lambdas of list splitting."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or white space only; never NULL itself."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def split_list(c: Column | str, sep_regex: str = ";") -> Column:
    """Split, trim each piece, drop blanks; keeps order and repeats.

    NULL or blank input gives an empty array, never NULL.
    """
    parts = F.split(F.coalesce(col_of(c), F.lit("")), sep_regex)
    return F.filter(F.transform(parts, lambda x: utrim(x)), lambda x: x != F.lit(""))


def lower_keys(c: Column | str, sep_regex: str = ";") -> Column:
    """Lower-cased list elements, each once, in first-seen order."""
    return F.array_distinct(F.transform(split_list(c, sep_regex), lambda x: F.lower(x)))


def contains_element_ci(c: Column | str, value: Column | str, sep_regex: str = ";") -> Column:
    """True when one whole list element equals ``value`` ignoring case."""
    v = F.lower(F.lit(value) if isinstance(value, str) else value)
    return F.exists(split_list(c, sep_regex), lambda x: F.lower(x) == v)


def is_json(c: Column | str) -> Column:
    """True for exactly one complete JSON value; never NULL.

    Spark's parsers stop after the first value, so the text is also read as the only
    element of an array and as the only member of an object: nothing can follow it.
    """
    src = col_of(c)
    one = F.json_array_length(F.concat(F.lit("["), src, F.lit("]"))) == 1
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), src, F.lit("}")))
    return F.coalesce(one & (keys == F.array(F.lit("v"))), F.lit(False))


def json_string_array(c: Column | str) -> Column:
    """Strict JSON array of strings: double quotes only; else an empty array.

    Malformed text, blanks, objects and scalars all give ``[]``; numbers in
    the array are kept as their text.
    """
    src = col_of(c)
    parsed = F.from_json(
        src, "array<string>", {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
    )
    valid = is_json(src) & F.startswith(utrim(src), F.lit("["))
    return F.when(valid & parsed.isNotNull(), parsed).otherwise(F.array().cast("array<string>"))


def ranking_bound(c: Column | str, missing: int = 999999) -> Column:
    """Lower bound of a ranking: ``101-150`` gives 101, ``50`` gives 50.

    Blank, negative or unparsable values (``1001+``, ``n/a``) give ``missing``.
    """
    t = utrim(c)
    head = F.when(t.rlike(r"^[0-9]+-[0-9]+$"), F.substring_index(t, "-", 1)).when(
        t.rlike(r"^[0-9]+$"), t
    )
    return F.coalesce(head.try_cast("int"), F.lit(missing))
