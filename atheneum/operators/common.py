"""Small relational helpers used across operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def contains_any(c: Column, terms: Iterable[str]) -> Column:
    """True when ``c`` contains any of ``terms`` as a plain substring."""
    return any_of(F.instr(c, t) > 0 for t in terms)
