"""Tables and values recovered from raw documents held in table columns.

A bad document gives an error value or no rows; it never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atheneum.functions.text import utrim

UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"

# Words that mark a header line of an admission list.
HEADER_WORDS = ("name", "school", "major", "score", "number", "nation", "segment", "balance", "id",
                "姓名", "学校", "专业", "成绩", "编号")


# -- binary files -------------------------------------------------------------

def read_binary_files(spark, pattern: str) -> DataFrame:
    """Files matching ``pattern`` as (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").load(pattern)


def embedded_ids(files: DataFrame, prefix: str, content: str = "content", path: str = "path") -> DataFrame:
    """(path, profile_id): the first UUID directly after ``prefix`` in each
    file's bytes; files without one are dropped.  Bytes are read as
    ISO-8859-1, which maps every byte to one character."""
    text = F.decode(F.col(content), "ISO-8859-1")
    pat = _quote(prefix) + f"({UUID})"
    found = F.regexp_extract(text, pat, 1)
    return files.select(F.col(path).alias("path"), F.lower(found).alias("profile_id")).where(F.col("profile_id") != "")


def _quote(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


# -- page-layout XML ----------------------------------------------------------

LINE_SCHEMA = "T array<struct<_b:string,_h:double,_VALUE:string>>"


def layout_lines(docs: DataFrame, data: str = "data") -> DataFrame:
    """(doc_id, page_pos, line_pos, text, bold, height) from page XML holding
    ``<T b=".." h="..">text</T>`` lines; a malformed page gives no lines."""
    pages = docs.select("doc_id", F.posexplode(data).alias("page_pos", "xml"))
    parsed = pages.select("doc_id", "page_pos", F.from_xml("xml", LINE_SCHEMA).alias("p"))
    lines = parsed.select("doc_id", "page_pos", F.posexplode(F.coalesce(F.col("p.T"), F.array())).alias("line_pos", "t"))
    return lines.select(
        "doc_id", "page_pos", "line_pos",
        utrim(F.col("t._VALUE")).alias("text"),
        (F.col("t._b") == "1").alias("bold"),
        F.col("t._h").alias("height"),
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))


def layout_records(docs: DataFrame, header_words: Sequence[str] = HEADER_WORDS, data: str = "data") -> DataFrame:
    """Recover (doc_id, title, header, record_pos, record) from layout pages.

    A title is bold or taller than 15 and has fewer than five words; a header
    is a non-title line of three or more words holding a header word; other
    lines of three or more words are records.  The first title and header of
    a document win; records are padded with '' to the widest, and numbered
    headers are made when there is none.
    """
    lines = layout_lines(docs, data)
    words = F.size(F.split("text", r"\s+"))
    is_title = (F.coalesce(F.col("bold"), F.lit(False)) | (F.coalesce(F.col("height"), F.lit(0.0)) > 15)) & (words < 5)
    tokens = F.split(F.lower("text"), r"[\s,;:|]+")
    has_header_word = F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in header_words])), F.lit(False))
    kind = F.when(is_title, F.lit("title")).when((words >= 3) & has_header_word, F.lit("header")) \
        .when(words >= 3, F.lit("record"))
    typed = lines.withColumn("kind", kind).where(F.col("kind").isNotNull()).withColumn(
        "cells", F.split(F.col("text"), r"\s{2,}|\t"))
    order = F.struct("page_pos", "line_pos")
    firsts = typed.groupBy("doc_id").agg(
        F.min_by(F.when(F.col("kind") == "title", F.col("text")),
                 F.when(F.col("kind") == "title", order)).alias("title"),
        F.min_by(F.when(F.col("kind") == "header", F.col("cells")),
                 F.when(F.col("kind") == "header", order)).alias("header"),
    )
    records = typed.where(F.col("kind") == "record")
    width = F.max(F.size("cells")).over(Window.partitionBy("doc_id"))
    pos = F.row_number().over(Window.partitionBy("doc_id").orderBy("page_pos", "line_pos"))
    recs = records.select("doc_id", "cells", width.alias("width"), pos.alias("record_pos"))
    padded = F.concat(F.col("cells"), F.array_repeat(F.lit(""), F.col("width") - F.size("cells")))
    out = recs.join(firsts, "doc_id", "left").select(
        "doc_id", "title",
        F.coalesce(F.col("header"), F.transform(F.sequence(F.lit(1), F.col("width")),
                                                lambda i: F.concat(F.lit("column_"), i.cast("string")))).alias("header"),
        F.col("record_pos").cast("int"), padded.alias("record"),
    )
    return out


# -- spreadsheet web exports ----------------------------------------------------

def _class_cells(html: Column, cls: str, closing: str) -> Column:
    pat = rf'(?s)<[a-zA-Z]+[^>]*class="[^"]*\b(?:{cls})\b[^"]*"[^>]*>(.*?)</{closing}>'
    return F.transform(F.regexp_extract_all(html, F.lit(pat), 1), lambda x: utrim(F.regexp_replace(x, "<[^>]*>", "")))


def grid_rows(docs: DataFrame, data: str = "data") -> DataFrame:
    """Rows of spreadsheet web exports: (doc_id, block_pos, row_pos, cells, header).

    Each block is XML whose ``Json`` element holds JSON with
    ``Result.Content.GridHtml`` and ``ColumnHeaderHtml``.  Rows have class
    ``ewr-nglr`` and cells ``ewr-ca``; headers ``ewr-chc`` or ``ewr-cchc``.
    Rows are padded with '' to the widest row of the document; the header
    applies only when its count equals that width.  Blocks keep their order.
    """
    blocks = docs.select("doc_id", F.posexplode(data).alias("block_pos", "xml"))
    payload = F.from_xml("xml", "Json string")["Json"]
    grid = blocks.select(
        "doc_id", "block_pos",
        F.get_json_object(payload, "$.Result.Content.GridHtml").alias("grid"),
        F.get_json_object(payload, "$.Result.Content.ColumnHeaderHtml").alias("head"),
    )
    head_cells = _class_cells(F.col("head"), "ewr-chc|ewr-cchc", "t[dh]")
    rows = grid.select(
        "doc_id", "block_pos", head_cells.alias("header"),
        F.posexplode(_class_rows(F.col("grid"))).alias("row_pos", "row_html"),
    ).select("doc_id", "block_pos", "row_pos", "header", _class_cells(F.col("row_html"), "ewr-ca", "t[dh]").alias("cells"))
    width = F.max(F.size("cells")).over(Window.partitionBy("doc_id"))
    widened = rows.withColumn("width", width)
    padded = F.concat(F.col("cells"), F.array_repeat(F.lit(""), F.col("width") - F.size("cells")))
    return widened.select(
        "doc_id", F.col("block_pos").cast("int"), (F.col("row_pos") + 1).cast("int").alias("row_pos"),
        padded.alias("cells"),
        F.when(F.size("header") == F.col("width"), F.col("header")).alias("header"),
    )


def _class_rows(html: Column) -> Column:
    pat = r'(?s)<tr[^>]*class="[^"]*\bewr-nglr\b[^"]*"[^>]*>(.*?)</tr>'
    return F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pat), 1)


# -- XML to records --------------------------------------------------------------

def xml_to_records(df: DataFrame, col: str, schema: str) -> DataFrame:
    """XML text to nested records in ``record``: attributes are ``_name``
    fields of ``schema``, and repeated children arrays."""
    return df.withColumn("record", F.from_xml(col, schema))
