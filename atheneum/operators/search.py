"""Search predicates restated as table queries: lookups, exact criteria,
BM25 text match, facets, autocomplete terms and paging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import split_list
from atheneum.operators.common import all_of
from atheneum.operators.ranking import top_rows

# A token is one Han character or a maximal run of other letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]+"


def lookup_by_ids(df: DataFrame, key: str, ids: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``key`` is among ``ids`` (a one-column frame), as a semi join."""
    wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    out = df.join(wanted, key, "left_semi")
    return out.select(*fields) if fields else out


def search_by_criteria(
    df: DataFrame,
    terms: Mapping[str, str],
    array_terms: Mapping[str, str] | None = None,
    sep_regex: str = ",",
) -> DataFrame:
    """AND of exact, case-sensitive terms; ``array_terms`` match any list element.

    NULL never matches; no terms at all matches every row.
    """
    # Plain equality: NULL drops the row in a filter and stays pushable to Parquet.
    conds = [F.col(c) == F.lit(v) for c, v in terms.items()]
    for c, v in (array_terms or {}).items():
        conds.append(F.array_contains(split_list(c, sep_regex), F.lit(v)))
    return df.where(all_of(conds))


def tokens(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def bm25_search(
    df: DataFrame, key: str, text_col: str, query: str, k: int = 10,
    k1: float = 1.2, b: float = 0.75,
) -> DataFrame:
    """Top-``k`` rows for ``query`` by BM25 over ``text_col``.

    Term statistics are aggregated over the whole table; only the query's
    own tokens are ever joined, and the corpus size and mean length come
    back to the driver as two scalars.
    """
    spark = df.sparkSession
    q_tokens = sorted(set(spark.range(1).select(tokens(F.lit(query))).first()[0]))
    docs = df.select(F.col(key).alias("doc"), tokens(text_col).alias("toks"))
    stats = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("toks")).alias("avglen")).first()
    n_docs, avglen = stats["n"], stats["avglen"] or 0.0
    if not q_tokens or not n_docs:
        return spark.createDataFrame([], "rank int, " + f"{key} bigint, score double")
    wanted = F.array(*[F.lit(t) for t in q_tokens])
    hits = docs.select(
        "doc", F.size("toks").alias("len"),
        F.explode(F.filter("toks", lambda t: F.array_contains(wanted, t))).alias("tok"),
    ).groupBy("doc", "len", "tok").agg(F.count(F.lit(1)).alias("tf"))
    df_tok = hits.groupBy("tok").agg(F.count(F.lit(1)).alias("n_t"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("len") / F.lit(avglen)) if avglen else F.lit(k1)
    scored = (
        hits.join(F.broadcast(df_tok), "tok")  # one row per query token
        .select("doc", (idf * F.col("tf") * F.lit(k1 + 1.0) / (F.col("tf") + norm)).alias("s"))
        .groupBy("doc").agg(F.sum("s").alias("score"))
        .where(F.col("score") > 0)
    )
    top = top_rows(scored, (F.col("score").desc(), F.col("doc").asc()), k, "rank")
    return top.select(F.col("rank").cast("int"), F.col("doc").alias(key), "score")


def facet_counts(df: DataFrame, facets: Mapping[str, Column]) -> DataFrame:
    """(facet, value, row_count) for each facet expression.

    A facet expression gives either a scalar or an array (each element
    counts once per row); NULL scalars and empty arrays count as NULL.
    All facets are counted in one scan and one aggregation.
    """
    def tag(name: str):
        return lambda v: F.named_struct(F.lit("facet"), F.lit(name), F.lit("value"), v)

    pairs = [F.transform(expr, tag(name)) for name, expr in facets.items()]
    exploded = df.select(F.explode(F.flatten(F.array(*pairs))).alias("p"))
    return exploded.groupBy(F.col("p.facet").alias("facet"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def faceted_search(
    df: DataFrame, filters: Mapping[str, Sequence[str]], facets: Mapping[str, Column],
    array_filters: Mapping[str, tuple[Column, Sequence[str]]] | None = None,
) -> DataFrame:
    """Facet counts over the rows that pass ``filters``: a column matches
    when its value is one of the listed values (OR within a field, AND
    across fields).  ``array_filters`` maps a name to (array column, values)
    and matches when the arrays overlap."""
    conds = [F.col(c).isin(list(vals)) for c, vals in filters.items()]
    for arr, vals in (array_filters or {}).values():
        conds.append(F.coalesce(F.arrays_overlap(arr, F.array(*[F.lit(v) for v in vals])), F.lit(False)))
    return facet_counts(df.where(all_of(conds)), facets)


def as_facet(c: Column) -> Column:
    """A scalar facet as a one-element array."""
    return F.array(c)


def as_multi_facet(arr: Column) -> Column:
    """An array facet: distinct elements, or one NULL when there are none."""
    d = F.array_distinct(arr)
    return F.when(F.size(d) > 0, d).otherwise(F.array(F.lit(None).cast("string")))


def suggestion_terms(df: DataFrame, key: str, col: str, max_prefix: int = 10) -> DataFrame:
    """Autocomplete terms: the lower-cased text, its words longer than 2
    characters, and its prefixes of length 2 .. min(len, max_prefix) - 1."""
    t = F.lower(F.col(col))
    top = F.least(F.length(t), F.lit(max_prefix)) - 1
    prefixes = F.when(top >= 2, F.transform(F.sequence(F.lit(2), top), lambda n: F.substring(t, 1, n))) \
        .otherwise(F.array().cast("array<string>"))
    words = F.filter(F.split(t, " "), lambda w: F.length(w) > 2)
    terms = F.array_distinct(F.concat(F.array(t), words, prefixes))
    return df.where(F.col(col).isNotNull()).select(F.col(key), F.explode(terms).alias("term"))


def paginate(df: DataFrame, order: Sequence[Column], offset: int = 0, size: int = 10,
             name: str = "position") -> DataFrame:
    """One page of ``df`` in ``order``, with 1-based positions and the total count.

    Only ``offset + size`` rows per task survive the partial top-k; the total
    is one count.
    """
    total = df.count()
    head = top_rows(df, order, offset + size, name)
    return head.where(F.col(name) > offset).withColumn("total_matches", F.lit(total).cast("bigint"))
