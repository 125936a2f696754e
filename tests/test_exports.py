"""Exports with differing headers and broken files (all names and values are made up for the test)."""

from __future__ import annotations

import gzip
import os

import pytest

from atheneum.sources.catalog import create_table, publish, replace_part
from atheneum.sources.exports import read_exports


def test_values_and_files_with_problems(spark, scratch_dir):
    def put(name: str, data: str | bytes) -> None:
        os.makedirs(os.path.dirname(os.path.join(scratch_dir, name)) or ".", exist_ok=True)
        with open(os.path.join(scratch_dir, name), "wb") as out:
            out.write(data.encode() if isinstance(data, str) else data)

    long = gzip.compress("id,name\n".encode() + os.urandom(40_000).hex().encode())
    put("in/plain.csv", '\ufeffid,name,about\n0012,Ann,"two\r\nlines, ""quoted"" \\"\n12.0, Bo ,\n')
    put("in/a [1] +%20é.csv", "name,id\n\\,7\n\"\",8\n")
    put("in/a 1 +%20é.csv", "name,id\nother,9\n")
    put("in/repeated.csv", "id,name,name,\n1,x,y,z\n")
    put("in/packed.csv.gz", gzip.compress(b"id,name\n5,") + gzip.compress(b"Cy\n"))
    put("in/cut.csv.gz", long[: len(long) // 2])
    put("in/wrong.csv.gz", b"not an archive")
    put("in/empty.csv", "")
    put("in/latin.csv", "id,name\n1,é\n".encode("latin-1"))
    put("in/open.csv", 'id,"na\nme"\n1,x\n')
    rows, problems = read_exports(spark, os.path.join(scratch_dir, "in", "*"))
    found = sorted((r.source_file, r.id, r.name, r.about) for r in rows.collect())
    assert found == [
        ("a 1 +%20é.csv", "9", "other", None),
        ("a [1] +%20é.csv", "7", "\\", None),
        ("a [1] +%20é.csv", "8", None, None),
        ("packed.csv.gz", "5", "Cy", None),
        ("plain.csv", "0012", "Ann", 'two\r\nlines, "quoted" \\'),
        ("plain.csv", "12.0", " Bo ", None),
        ("repeated.csv", "1", None, None),
    ]
    assert [(r.name_1, r.name_2, r._3) for r in rows.where("source_file = 'repeated.csv'").collect()] == [("x", "y", "z")]
    assert sorted(map(tuple, problems.collect())) == [
        ("cut.csv.gz", "damaged"),
        ("empty.csv", "empty"),
        ("latin.csv", "not text"),
        ("open.csv", "header"),
        ("wrong.csv.gz", "damaged"),
    ]


def test_only_unreadable_files_give_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "none.csv")
    open(path, "w").close()
    rows, problems = read_exports(spark, path)
    assert rows.count() == 0 and problems.count() == 1


@pytest.fixture()
def table(spark, scratch_dir):
    name = f"parts_{os.path.basename(scratch_dir).replace('-', '_')}"
    create_table(spark, name, "a int, note string, kind string", os.path.join(scratch_dir, "it's a table"), ["kind"])
    return name, os.path.join(scratch_dir, "it's a table")


def test_replacing_a_part_leaves_other_files_alone(spark, table):
    name, folder = table

    def files() -> dict[str, float]:
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs if f.endswith("parquet")}

    publish(spark.createDataFrame([(1, "x"), (2, "x"), (3, "it's/ö"), (4, None)], "a long, kind string"), name)
    before = files()
    replace_part(spark.createDataFrame([("new", 9)], "note string, a int"), name, "kind", "it's/ö")
    rows = sorted((r.a, r.note, r.kind) for r in spark.table(name).collect())
    assert rows == [(1, None, "x"), (2, None, "x"), (4, None, None), (9, "new", "it's/ö")]
    assert {p: t for p, t in before.items() if "it%27s" not in p.replace(folder, "")}.items() <= files().items()
    replace_part(spark.createDataFrame([], "note string, a int"), name, "kind", "x")
    assert sorted(r.a for r in spark.table(name).collect()) == [4, 9]
    publish(spark.createDataFrame([(5, "y")], "a int, kind string"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(5, None, "y")]
