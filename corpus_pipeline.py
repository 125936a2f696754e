"""Clean, de-duplicate, mix and pack a corpus of documents for training.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``, works
on all rows that the step before it kept, and returns the columns of ``documents``;
the last returns where every piece of every document lies in the token sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atheneum.llm import jobs, language, mixing, neardup, quality, words
from atheneum.session import checkpoint_dir
from atheneum.sources.tables import read_table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a step reads, and all others in one, out of reach of the step's own names."""
    return docs.select(*used, F.struct(F.lit(0).alias("__"), *(c for c in docs.columns if c not in used)).alias("__rest"))


def _unpacked(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` as they were."""
    return found.select(*(F.col(c) if c in used else F.col("__rest")[c].alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; declared language and source count as evidence."""
    used = "text", "lang", "source"
    found = language.identify_languages(_packed(docs, *used), language.fit_text_model(docs), declared="lang", host="source")
    return _unpacked(found.where("language_kept"), docs, *used)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and symbol-ridden documents."""
    return _unpacked(quality.quality_flags(_packed(docs, "text")).where("kept"), docs, "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, that of the smallest id."""
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id"), F.xxhash64("text")))
    first = neardup.near_duplicate_groups(keyed, "__key").where("kept").select("__key").distinct()
    place = F.row_number().over(Window.partitionBy("__key").orderBy(F.lit(1)))
    return keyed.join(first, "__key", "left_semi").withColumn("__place", place).where("__place = 1").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of all words."""
    used = "doc_id", "text", "source"
    mixed = mixing.balanced_copies(words.word_counts(_packed(docs, *used), column="size"))
    return _unpacked(mixed.where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))), docs, *used)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents, repeats included, into sequences of tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a Parquet table in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
