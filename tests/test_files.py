"""File sources and typed loads on small files written by the tests (the
names, ids and pages in them are made up for the tests)."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F

from atheneum.operators.mutate import load_with_rejects
from atheneum.sources.files import (
    decode_pages,
    ingest_files,
    ingest_workbooks,
    rebuild_table,
    scan_term_list,
)


def test_csv_ingest_keeps_ids_as_text_and_records_file(spark, scratch_dir):
    d = os.path.join(scratch_dir, "exports")
    os.makedirs(d)
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write('id,name,about\n0012,Ann,"two\nlines"\n12.0,"Bo ""B""",x\n')
    with open(os.path.join(d, "b.csv"), "w") as fh:
        fh.write("id,name,about\n7,Cy,\n")
    df = ingest_files(spark, d, "csv")
    got = sorted((r.source_file, r.id, r.name, r.about) for r in df.collect())
    assert got == [("a.csv", "0012", "Ann", "two\nlines"), ("a.csv", "12.0", 'Bo "B"', "x"),
                   ("b.csv", "7", "Cy", None)]


def test_term_list(spark, scratch_dir):
    p = os.path.join(scratch_dir, "terms.txt")
    with open(p, "w") as fh:
        fh.write("01 Materials\n\n  02 Energy  \n   \n")
    assert [r.term for r in scan_term_list(spark, p, drop_prefix=3).collect()] == ["Materials", "Energy"]


def _xlsx(path, sheet_name, rows):
    """A minimal workbook with one sheet of inline strings."""
    cells = []
    for i, row in enumerate(rows, start=1):
        cs = "".join(f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for j, v in enumerate(row) if v is not None)
        cells.append(f'<row r="{i}">{cs}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{sheet_name}" sheetId="1" '
                                      f'r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')


def test_workbooks_fall_back_per_file_and_skip_missing_columns(spark, scratch_dir):
    d = os.path.join(scratch_dir, "books")
    os.makedirs(d)
    _xlsx(os.path.join(d, "one.xlsx"), "Roster", [["index", "teacher_name"], ["1", "Ann"], ["2", None]])
    _xlsx(os.path.join(d, "two.xlsx"), "Other", [["index", "teacher_name"], ["x", "Bo"]])
    _xlsx(os.path.join(d, "three.xlsx"), "Roster", [["index"], ["3"]])
    with open(os.path.join(d, "broken.xlsx"), "wb") as fh:
        fh.write(b"not a zip")
    df = ingest_workbooks(spark, os.path.join(d, "*.xlsx"), sheet="Roster", required=["teacher_name"])
    got = sorted((r.source_file, r.sheet_name, r.row_num, r["values"]["teacher_name"]) for r in df.collect())
    assert got == [("one.xlsx", "Roster", 1, "Ann"), ("one.xlsx", "Roster", 2, ""), ("two.xlsx", "Other", 1, "Bo")]


def test_decode_pages(spark):
    rows = [(1, "héllo".encode("utf-8"), 200), (2, "王磊".encode("gb2312"), 200), (3, b"\xff\xfe\xfd", 200),
            (4, b"x", 404), (5, None, 200), (6, b"\xff", None), (7, b"", 200)]
    df = spark.createDataFrame(rows, "id int, body binary, status int")
    got = {r.id: (r.text, r.outcome, r.encoding) for r in decode_pages(df, "body", "status").collect()}
    assert got == {1: ("héllo", "ok", "UTF-8"), 2: ("王磊", "ok", "GB2312"), 3: (None, "undecodable", None),
                   4: (None, "error", None), 5: (None, "error", None), 6: (None, "error", None), 7: ("", "ok", "UTF-8")}


def test_load_with_rejects_partitions_rows(spark):
    rows = spark.createDataFrame([("1", "5", "a"), ("2", "x", "b"), (None, "3", "c"), ("4", None, "d")],
                                 "id string, n string, s string")
    ok, bad = load_with_rejects(rows, "id bigint, n int, s string", "id")
    assert sorted(tuple(r) for r in ok.collect()) == [(1, 5, "a"), (4, None, "d")]
    assert sorted(((r.id, r.error_type) for r in bad.collect()), key=repr) == [("2", "bad_n"), (None, "missing_key")]
    assert ok.count() + bad.count() == rows.count()


def test_rebuild_table_replace_or_keep(spark, scratch_dir):
    p = os.path.join(scratch_dir, "t")
    rebuild_table(spark.createDataFrame([(1,)], "a int"), p, "a bigint", if_exists="replace")
    rebuild_table(spark.createDataFrame([(2,)], "a int"), p, "a bigint", if_exists="keep")
    back = spark.read.parquet(p)
    assert back.schema.simpleString() == "struct<a:bigint>" and [r.a for r in back.collect()] == [1]
    rebuild_table(spark.createDataFrame([(3,)], "a int"), p, "a bigint", if_exists="replace")
    assert [r.a for r in spark.read.parquet(p).select(F.col("a")).collect()] == [3]


def test_profile_exports_consolidated_from_files(spark, scratch_dir):
    from atheneum.plans.cleaning import consolidate_profile_exports

    d = os.path.join(scratch_dir, "profiles")
    os.makedirs(d)
    # Made-up export rows; the second file repeats a URL with other values.
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write('profile_url,name,education\n'
                 'u1,Ann,"[{""title"": ""Wexmoor University"", ""start_year"": ""2001"", ""end_year"": """"}]"\n'
                 'u2,Bo,[]\n')
    with open(os.path.join(d, "b.csv"), "w") as fh:
        fh.write("profile_url,name,position\nu1,Ann Later,Engineer\nu3,Cy,\n")
    got = {r.profile_url: (r.name, r.position, r.education_text)
           for r in consolidate_profile_exports(spark, os.path.join(d, "*.csv")).collect()}
    assert got == {"u1": ("Ann", None, "School: Wexmoor University\nYears: 2001 - to date"),
                   "u2": ("Bo", None, ""), "u3": ("Cy", None, "")}


def test_embedded_ids_from_binary_files(spark, scratch_dir):
    from atheneum.operators.extract import embedded_ids, read_binary_files

    d = os.path.join(scratch_dir, "resumes")
    os.makedirs(d)
    # Made-up resume bytes: one file has two links (the first wins), one none, one an upper-case id.
    files = {
        "a.pdf": b"%PDF-1.4\n\xe2\xe3 Name\nhttps://p.example.org/u/0f8fad5b-d9cb-469f-a165-70867728950e x "
                 b"https://p.example.org/u/7c9e6679-7425-40de-944b-e07fc1f90ae7\n%%EOF",
        "b.pdf": b"%PDF-1.4\nno link here\n%%EOF",
        "c.pdf": b"\x00\x01https://p.example.org/u/16FD2706-8BAF-433B-82EB-8C7FADA847DA\xff",
    }
    for name, data in files.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(data)
    got = {os.path.basename(r.path): r.profile_id
           for r in embedded_ids(read_binary_files(spark, os.path.join(d, "*.pdf")), "https://p.example.org/u/")
           .collect()}
    assert got == {"a.pdf": "0f8fad5b-d9cb-469f-a165-70867728950e", "c.pdf": "16fd2706-8baf-433b-82eb-8c7fada847da"}
