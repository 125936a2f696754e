"""Every named job that states its result as DuckDB SQL matches it at sf0.01."""

from __future__ import annotations

import pytest

from atheneum.plans import bibliometrics
from tests.oracle import assert_same


def test_complete_journal_selection(spark, sf001):
    df = bibliometrics.journal_paper_selection(spark, sf001, complete=True)
    sql = bibliometrics.JOURNAL_PAPER_SELECTION_SQL + f"""
      AND coalesce(regexp_replace(author_list, '{bibliometrics._T}', '', 'g'), '') <> ''
      AND coalesce(regexp_replace(affiliations, '{bibliometrics._T}', '', 'g'), '') <> ''
    """
    assert_same(df, sf001, sql)
    assert df.count() < bibliometrics.journal_paper_selection(spark, sf001).count()
