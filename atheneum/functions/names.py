"""Person-name expressions: bracket removal, accent folding, script flags."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from atheneum.functions.text import WS_CLASS, col_of, utrim


def _accent_table() -> tuple[str, str]:
    """Characters of all scripts whose canonical decomposition is one base letter
    plus accents, mapped to that letter (derived from Unicode NFD).  The accents
    themselves come last, with no partner, so a translation drops them; marks
    that aren't accents, such as vowel signs, stay."""
    src, dst, accents = [], [], []
    for cp in range(0x00C0, 0x20000):
        ch = chr(cp)
        if unicodedata.combining(ch):
            accents.append(ch)
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src + accents), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()
OPENERS = ("(", "（")
CLOSERS = (")", "）")


def remove_brackets(c: Column | str) -> Column:
    """Drop every parenthesised part (ASCII or full-width) with its content.

    Nesting is respected and an unclosed '(' removes the rest of the text.
    A fold over the brackets and the pieces between them tracks the depth, so any
    nesting works and long texts take time in proportion.
    """
    pieces = F.regexp_extract_all(col_of(c), F.lit("[(（)）]|[^(（)）]++"), 0)
    init = F.named_struct(F.lit("d"), F.lit(0), F.lit("o"), F.array().cast("array<string>"))

    def step(acc: Column, piece: Column) -> Column:
        d = acc["d"]
        opens = piece.isin(*OPENERS)
        closes = piece.isin(*CLOSERS) & (d > 0)
        new_d = F.when(opens, d + 1).when(closes, d - 1).otherwise(d)
        keep = ~opens & ~closes & (d == 0)
        new_o = F.when(keep, F.array_append(acc["o"], piece)).otherwise(acc["o"])
        return F.named_struct(F.lit("d"), new_d, F.lit("o"), new_o)

    folded = F.aggregate(pieces, init, step, lambda acc: F.array_join(acc["o"], ""))
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(folded)


def fold_accents(c: Column | str) -> Column:
    """Remove combining accents after canonical decomposition."""
    return F.translate(col_of(c), ACCENTED, UNACCENTED)


def normalise_name(c: Column | str) -> Column:
    t = fold_accents(remove_brackets(c))
    return utrim(F.regexp_replace(t, f"{WS_CLASS}+", " "))


def has_han(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike(r"[\x{4E00}-\x{9FFF}]"), F.lit(False))


def has_latin(c: Column | str) -> Column:
    return F.coalesce(col_of(c).rlike(r"[A-Za-z]"), F.lit(False))
