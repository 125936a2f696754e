"""Read delimited exports whose headers differ into one table, and name the files that can't be read."""

from __future__ import annotations

import csv
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CHUNK = 1 << 20


def export_name(path: str = "path") -> Column:
    """The file's name; for a part that Spark wrote, that of its folder, without the ``key=`` of a partition."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    part = F.regexp_extract(decoded, r"([^/]+)/part-[^/]*$", 1)
    return F.when(part != "", F.regexp_replace(part, "^[^=]*=", "")).otherwise(F.regexp_extract(decoded, "([^/]+)$", 1))


def damaged_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """``path`` of every gzip file that breaks off or fails its checksum; Spark itself would skip the rest of it."""

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bad = []
            for path, content in zip(batch["path"], batch["content"], strict=True):
                left = content
                try:
                    # a file may hold several members
                    while left:
                        member = zlib.decompressobj(zlib.MAX_WBITS | 16)
                        for low in range(0, len(left), CHUNK):
                            part = left[low : low + CHUNK]
                            while part and not member.eof:
                                member.decompress(part, CHUNK)
                                part = member.unconsumed_tail
                            if member.eof:
                                left = member.unused_data + left[low + CHUNK :]
                                break
                        else:
                            raise zlib.error("incomplete")
                except zlib.error:
                    bad.append(path)
            yield pd.DataFrame({"path": bad}, dtype=object)

    files = spark.read.format("binaryFile").load(pattern).where(F.endswith("path", F.lit(".gz")))
    return files.select(F.col("_metadata.file_path").alias("path"), "content").mapInPandas(test, "path string")


def scan_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """Every file that matches ``pattern``: ``location`` to read it from, ``source_file``, ``header`` and ``problem``.

    ``problem`` is NULL for a readable file, else 'empty', 'damaged' (its bytes can't be
    read to the end), 'not text' (no UTF-8) or 'header' (quotes in its first line don't
    close).  Files are read where they lie, by the executors.
    """
    lines = spark.read.option("ignoreCorruptFiles", "true").text(pattern).select(
        F.col("_metadata.file_path").alias("path"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"),
        F.regexp_replace("value", "^\ufeff", "").alias("line"),
        F.is_valid_utf8("value").alias("valid"),
    )
    # a file's first block is read by one task, in order
    read = lines.groupBy("path").agg(F.min_by("line", "at").alias("header"), F.min("valid").alias("valid"))
    listed = spark.read.format("binaryFile").load(pattern)
    files = listed.select(F.col("path").alias("location"), F.col("_metadata.file_path").alias("path"))
    # a scan passes over files without a byte, so the names come from Spark's file list
    names = spark.createDataFrame([(re.sub("^file:/+", "file:/", x),) for x in listed.inputFiles()], "path string")
    damaged = damaged_archives(spark, pattern).withColumn("damaged", F.lit(True))
    quotes = F.length("header") - F.length(F.replace("header", F.lit('"'), F.lit("")))
    problem = (
        F.when(F.col("location").isNull(), "empty")
        .when(F.col("header").isNull() | F.col("damaged"), "damaged")
        .when(~F.col("valid"), "not text")
        .when(F.trim("header") == "", "empty")
        .when(quotes % 2 == 1, "header")
    )
    joined = names.join(files, "path", "left").join(read, "path", "left").join(damaged, "path", "left")
    return joined.select("location", export_name().alias("source_file"), "header", problem.alias("problem"))


def _columns(header: str) -> StructType:
    """Text columns named by a header line; blank and repeated names get their position."""
    names = [x.strip() for x in next(csv.reader([header]))]
    often = Counter(x.lower() for x in names)
    schema = StructType()
    for at, name in enumerate(names):
        schema.add(name if name and often[name.lower()] == 1 else f"{name}_{at}", StringType())
    return schema


def read_exports(spark: SparkSession, pattern: str) -> tuple[DataFrame, DataFrame]:
    """Rows of all readable exports, matched by column name, and the files left out with their ``problem``.

    All values stay as they stand in the file, as text; empty ones are NULL, as are
    columns that a file lacks.  ``source_file`` names each row's file, in place of any
    such column.  Files of one header are read together, so the plan grows with the
    number of different headers; only headers and file names reach the driver.
    """
    files = scan_exports(spark, pattern).collect()
    groups: dict[str, list[str]] = defaultdict(list)
    for file in files:
        if file.problem is None:
            # names are taken literally, not as patterns
            groups[file.header].append(re.sub(r"([\[\]{}*?\\])", r"\\\1", file.location))
    reader = spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=True)
    frames = [
        reader.schema(_columns(header)).csv(paths).withColumn("source_file", export_name("_metadata.file_path"))
        for header, paths in sorted(groups.items())
    ]
    left_out = [(f.source_file, f.problem) for f in files if f.problem]
    report = spark.createDataFrame(left_out, "source_file string, problem string")
    if not frames:
        return spark.createDataFrame([], "source_file string"), report
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), report
