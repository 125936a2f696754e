"""File sources: delimited and JSON exports, term lists, workbooks, pages.

Every reader records each row's source file and keeps identifiers as text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.text import utrim


def ingest_files(
    spark: SparkSession, paths: str | Sequence[str], fmt: str = "csv", schema: str | None = None,
) -> DataFrame:
    """Read CSV or JSON exports; each row records ``source_file``.

    CSV is read with every column as text (no inference, so ids such as
    '0012' keep their digits), quoted multi-line fields and doubled quotes.
    Unreadable files are skipped; ``sources.exports.read_exports`` names them, and
    reads exports whose headers differ.
    """
    reader = spark.read.option("ignoreCorruptFiles", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        df = reader.option("header", "true").option("multiLine", "true").option("escape", '"').csv(paths)
    elif fmt == "json":
        df = reader.option("multiLine", "false").json(paths)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def scan_term_list(spark: SparkSession, path: str, drop_prefix: int = 0) -> DataFrame:
    """One term per non-blank line, trimmed; optionally drop a fixed prefix."""
    lines = spark.read.text(path).select(utrim("value").alias("term")).where(F.col("term") != "")
    if drop_prefix:
        lines = lines.select(utrim(F.substring("term", drop_prefix + 1, 1 << 30)).alias("term"))
    return lines.where(F.col("term") != "")


def rebuild_table(df: DataFrame, path: str, schema: str, if_exists: str = "fail") -> None:
    """Write ``df`` with a declared schema.  An existing table makes the call
    fail, unless the caller asks to replace it (``if_exists='replace'``) or to
    leave it alone (``if_exists='keep'``)."""
    from pyspark.sql.types import _parse_datatype_string

    typed = df.to(_parse_datatype_string(schema))
    mode = {"fail": "errorifexists", "replace": "overwrite", "keep": "ignore"}[if_exists]
    typed.write.mode(mode).parquet(path)


# -- workbooks -------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_rows(data: bytes, sheet: str | int) -> tuple[str, list[list[str]]]:
    """(sheet name, rows of cell text) of one sheet; an unknown sheet falls
    back to the first."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(_REL)) for s in wb.find("m:sheets", _NS)]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        chosen = next((s for s in sheets if s[0] == sheet), None) if isinstance(sheet, str) else \
            (sheets[sheet] if 0 <= sheet < len(sheets) else None)
        name, rid = chosen or sheets[0]
        target = targets[rid].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(z.read(target))
        rows = []
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str] = {}
            for c in row.findall("m:c", _NS):
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                elif v is None:
                    text = ""
                elif kind == "s":
                    text = shared[int(v.text)]
                else:
                    text = v.text or ""
                cells[_col_index(c.get("r"))] = text
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i, "") for i in range(width)])
        return name, rows


def ingest_workbooks(
    spark: SparkSession, pattern: str, sheet: str | int = 0, required: Sequence[str] = (),
) -> DataFrame:
    """Rows of many ``.xlsx`` files as (source_file, sheet_name, row_num, values map).

    Files are parsed in parallel, one task per file group, with the standard
    library's ZIP and XML readers.  The first row is the header; an unknown
    sheet falls back to the first, per file; a file lacking a ``required``
    column, or one that cannot be read, yields no rows.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    name, rows = _sheet_rows(bytes(content), sheet)
                except Exception:
                    continue
                if not rows:
                    continue
                header = [h.strip() for h in rows[0]]
                if any(r not in header for r in required):
                    continue
                for i, r in enumerate(rows[1:], start=1):
                    values = {h: (r[j] if j < len(r) else "") for j, h in enumerate(header) if h}
                    out.append((path.rsplit("/", 1)[-1], name, i, values))
            yield pd.DataFrame(out, columns=["source_file", "sheet_name", "row_num", "values"])

    return files.mapInPandas(parse, "source_file string, sheet_name string, row_num int, values map<string,string>")


# -- crawled pages ----------------------------------------------------------------

def decode_pages(df: DataFrame, bytes_col: str, status_col: str, fallback: str = "GB2312") -> DataFrame:
    """Decode page bytes strictly as UTF-8, else as ``fallback``.

    Adds ``outcome`` ('ok', 'error' for a failed fetch, 'undecodable'), ``encoding`` (the
    one that fits) and ``text``.  Valid UTF-8 is decoded in the JVM; only other pages
    are sent to Python.
    """
    def one(page: bytes | None) -> str | None:
        try:
            return None if page is None else bytes(page).decode(fallback)
        except UnicodeDecodeError:
            return None

    @F.pandas_udf("string")
    def decode_other(pages: pd.Series) -> pd.Series:
        return pages.map(one)

    fetched = F.coalesce(F.col(status_col).between(200, 299), F.lit(False)) & F.col(bytes_col).isNotNull()
    read = df.withColumn("__utf8", F.when(fetched, F.try_validate_utf8(F.col(bytes_col).cast("string"))))
    read = read.withColumn("__other", decode_other(F.when(fetched & F.col("__utf8").isNull(), F.col(bytes_col))))
    return read.withColumns({
        "outcome": F.when(~fetched, "error").when(F.coalesce("__utf8", "__other").isNull(), "undecodable").otherwise("ok"),
        "encoding": F.when(F.col("__utf8").isNotNull(), "UTF-8").when(F.col("__other").isNotNull(), fallback),
        "text": F.coalesce("__utf8", "__other"),
    }).drop("__utf8", "__other")


def export_partitioned(df: DataFrame, path: str, fmt: str = "csv", by: Sequence[str] = (),
                       mode: str = "errorifexists") -> None:
    """Write CSV (with a header), JSON or Parquet, optionally one folder per
    value of ``by`` (each report sheet or organisation becomes a dataset).
    A value with many rows is split over several tasks and files."""
    data = df.hint("rebalance", *map(F.col, by)) if by else df
    writer = data.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
