"""A lasting word index of a table, and BM25 search of it for many queries at once.

The index has two tables.  ``<name>_words`` holds a row for each word and row that has
it, in buckets by word, so a search reads only its own words and joins without a
shuffle of the index.  ``<name>_rows`` holds what each word adds to a row's score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atheneum.operators.search import tokens

K1, B = 1.2, 0.75
# Scores are compared after rounding to six places.
PLACES = 6
# A first search deals the rows it finds into this many groups for each result asked for.
GROUPS = 16


def build_index(df: DataFrame, key: str, text: str, name: str, location: str, buckets: int = 32) -> None:
    """Index the words of ``text`` as the new tables ``<name>_words`` and ``<name>_rows`` under ``location``.

    Choose ``buckets`` so that one holds a few hundred MB.  NULL texts have no words;
    the key must be unique.
    """
    split = df.select(F.col(key).alias("id"), tokens(text).alias("words"))
    size = F.size("words")
    total = split.agg(F.count("*").alias("rows"), F.avg(size).alias("mean")).first()
    counted = split.select("id", size.alias("size"), F.explode("words").alias("word")).groupBy("id", "size", "word").agg(F.count("*").alias("n"))
    held_by = counted.groupBy("word").agg(F.count("*").alias("held_by"))
    rarity = F.log(1 + (F.lit(total.rows) - F.col("held_by") + 0.5) / (F.col("held_by") + 0.5))
    spread = K1 * (1 - B + B * F.col("size") / F.lit(total["mean"] or 1.0))
    gain = (rarity * F.col("n") * (K1 + 1) / (F.col("n") + spread)).alias("gain")
    words = counted.join(held_by, "word").select("word", "id", gain)
    writer = words.repartition(buckets, "word").write.bucketBy(buckets, "word").sortBy("word")
    writer.option("path", f"{location}/words").saveAsTable(f"{name}_words")
    gains = F.map_from_entries(F.collect_list(F.struct("word", "gain"))).alias("gains")
    rows = df.sparkSession.table(f"{name}_words").groupBy("id").agg(gains)
    rows.write.option("path", f"{location}/rows").saveAsTable(f"{name}_rows")


def _scored(asked: DataFrame, words: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Scores of the rows that have any of a query's given ``words``, once for each such word.

    Rows carry their gains to the queries, so a pair is scored as soon as it is found and is never sorted.
    """
    index, rows = spark.table(f"{name}_words").select("word", "id"), spark.table(f"{name}_rows")
    found = index.join(words.select("word").distinct(), "word").join(rows, "id")
    pairs = found.join(words.join(asked, "query"), "word")
    added = F.transform("query_words", lambda w: F.coalesce(F.try_element_at("gains", w), F.lit(0.0)))
    total = F.round(F.aggregate(added, F.lit(0.0), lambda a, b: a + b), PLACES).alias("score")
    return pairs.select("query", "id", "reached", total).where("score > 0 and score >= reached")


def search_index(queries: DataFrame, text: str, name: str, k: int = 5) -> DataFrame:
    """For every row of ``queries`` the ``k`` best rows of the index: adds ``position``, ``id`` and ``score``.

    Equal sets of words are searched once.  A first search by a rare word of each query
    gives a score to beat: ``k`` groups of rows have one that reaches it.  Words that can't
    reach it together, such as 'university', then find no rows of their own; they still count
    in the scores of rows that others find.  So frequent words don't pair all queries with
    all rows, only rows that reach the score are kept and sorted, and results stay exact.
    """
    spark = queries.sparkSession
    query_words = F.array_sort(F.array_distinct(tokens(text)))
    keyed = queries.withColumn("query", F.array_join(query_words, " "))
    asked = keyed.select("query", query_words.alias("query_words")).distinct()
    index = spark.table(f"{name}_words")
    known = index.groupBy("word").agg(F.count("*").alias("held_by"), F.max("gain").alias("most"))
    parts = asked.select("query", F.explode("query_words").alias("word")).join(known, "word")
    # the rarest word that enough rows have, else the one that most have
    enough = F.lit(GROUPS * k)
    rare = F.min_by("word", F.struct(F.col("held_by") < enough, F.abs(F.col("held_by") - enough), "word"))
    first = _scored(asked.withColumn("reached", F.lit(0.0)), parts.groupBy("query").agg(rare.alias("word")), spark, name)
    tops = first.groupBy("query", F.pmod(F.xxhash64("id"), enough).alias("group")).agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"))
    to_beat = tops.withColumn("place", F.row_number().over(best_first)).where(F.col("place") == k).select("query", F.col("score").alias("reached"))
    bound = asked.join(to_beat, "query", "left").fillna(0.0, "reached")
    weakest_first = Window.partitionBy("query").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)
    together = parts.withColumn("together", F.sum("most").over(weakest_first)).join(bound, "query")
    # a margin for rounding
    needed = together.where(F.col("together") >= F.col("reached") - 10 ** (1 - PLACES)).select("query", "word")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    scored = _scored(bound, needed, spark, name).select("query", "id", "score").distinct()
    best = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return keyed.join(best, "query").drop("query")
