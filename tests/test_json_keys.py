"""JSON text keeps everything but the case of its keys (the values are made up)."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from atheneum.functions.json_keys import camel_json
from atheneum.operators.biblio import lower_median
from atheneum.plans import publishing


def camel(value):
    if isinstance(value, list):
        return [camel(x) for x in value]
    if isinstance(value, dict):
        return {re.sub("(?<=[^_])_+([^_])", lambda m: m[1].upper(), k): camel(x) for k, x in value.items()}
    return value


def read(text: str | None):
    def refuse(name: str):
        raise ValueError(name)

    try:
        return json.loads(text or "", parse_constant=refuse)
    except ValueError:
        return None


TEXTS = [
    '{"start_date": "a_b: \\"c_d\\":", "x": [{"deep_er__key": {"a_b_c": null}}]}',
    '{"_a_b_": 1, "__": 2, "a_": 3, "ABC_dEF": 4, "é_é": 5, "a_1": 6, "a b_c": 7, "": 8}',
    '{"a_b": 1, "aB": 2, "c": {"x_y": [1], "xY": [2, 3]}}',
    '{"a\\u005fb": "\\u00e9\\n", "q\\"_x": 1, "t\\\\_n": 2}',
    ' [1.50, 12345678901234567890123, 1e-7, true, "a_b"] ', '"a_b":', '"a_b"', "7", "null", "{}", "[]",
    '{"a_b": 1} x', '{"a_b": 1', "", "  ", None, '{"a": "' + "x_y" * 50_000 + '"}',
]


def test_only_keys_change(spark):
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(TEXTS)], "k int, v string")
    found = {r.k: r.text for r in rows.select("k", camel_json("v").alias("text")).collect()}
    for k, text in enumerate(TEXTS):
        assert read(found[k]) == camel(read(text)), text
    assert "12345678901234567890123" in found[4] and "1.50" in found[4]
    assert found[2].count("aB") == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_documents_hold_every_section(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    columns = list(publishing.JSON_SECTIONS.values())
    profiles = spark.read.parquet(f"{path}/profiles.parquet").select("source_file", "profile_url", *columns).collect()
    expected = [(r.source_file, r.profile_url, json.dumps({n: camel(read(r[c])) for n, c in publishing.JSON_SECTIONS.items()}, sort_keys=True)) for r in profiles]
    found = [(r.source_file, r.profile_url, json.dumps(json.loads(r.document), sort_keys=True)) for r in publishing.profile_full_documents(spark, path).collect()]
    assert sorted(found) == sorted(expected)
    broken = [(r.source_file, r.profile_url, c) for r in profiles for c in columns if (r[c] or "").strip() and r[c] != "null" and read(r[c]) is None]
    assert sorted(map(tuple, publishing.malformed_profile_sections(spark, path).collect())) == sorted(broken)


def test_median_of_any_integers(spark):
    big = 2**63 - 1
    for values in ([], [None], [5], [1, 2], [3, 3, 3, 9], [-big, 0, big, big], [*range(0, 90_000, 7), None]):
        known = sorted(v for v in values if v is not None)
        rows = spark.createDataFrame([(v,) for v in values], "v long")
        assert lower_median(rows, "v", bins=16) == (known[(len(known) - 1) // 2] if known else None)
    assert lower_median(rows.where(F.lit(False)), "v") is None
