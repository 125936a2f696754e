"""Per-scholar reports: collaborators, keyword trends, dossiers, taxonomy
walks and label coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atheneum.functions.text import split_list
from atheneum.operators.cleaning import filter_category_or_blank
from atheneum.session import checkpoint_dir


def top_collaborators(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` strongest partners per scholar as (position, text, id, strength).

    ``row_number() <= k`` lets Spark place a partial group limit before the
    shuffle, so a scholar with a huge partner list ships only ``k`` rows per
    task.
    """
    strength = F.coalesce(F.col("num_cooperation"), F.lit(0)).cast("int")
    w = Window.partitionBy("teacher_id").orderBy(
        strength.desc(), F.col("partner_id").asc_nulls_last(), F.col("partner_name").asc_nulls_last()
    )
    ranked = edges.select(
        "teacher_id", F.col("partner_name").alias("text"), F.col("partner_id").alias("id"),
        strength.alias("strength"), F.row_number().over(w).alias("position"),
    )
    return ranked.where(F.col("position") <= k).select(
        "teacher_id", F.col("position").cast("int"), "text", "id", "strength"
    )


def keyword_year_matrix(trends: DataFrame) -> DataFrame:
    """Year-by-keyword counts per scholar, zero-filled.

    The years are those of the scholar's first keyword (smallest
    ``keyword_pos``).  For a keyword and year, the row with the smallest
    ``entry_pos`` gives the count (ties: the smaller count).  Every step is
    an aggregation with map-side combining or a join on (scholar, keyword)
    keys, so a scholar holding a large share of the rows is still spread
    over many tasks.
    """
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    names = trends.groupBy("teacher_id", "keyword_pos").agg(
        F.min_by(
            "keyword",
            F.struct("entry_pos", "year", F.col("keyword").isNull(), "keyword"),
        ).alias("keyword")
    )
    cells = trends.groupBy("teacher_id", "keyword_pos", "year").agg(
        F.min_by(cnt, F.struct("entry_pos", cnt)).alias("count")
    )
    first = trends.groupBy("teacher_id").agg(F.min("keyword_pos").alias("keyword_pos"))
    years = cells.join(first, ["teacher_id", "keyword_pos"], "left_semi").select("teacher_id", "year")
    grid = years.join(names, "teacher_id")
    return grid.join(cells, ["teacher_id", "keyword_pos", "year"], "left").select(
        "teacher_id", "year", "keyword_pos", "keyword",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def papers_by_scholar_name(
    scholars: DataFrame, papers: DataFrame, name_col: str = "derived_teacher_name", limit: int = 1000
) -> DataFrame:
    """(name, papers): ascending ids of papers listing ``name`` as an author.

    Paper authors are first reduced to names that some scholar carries, and
    each name keeps at most ``limit`` ids through a group limit placed
    before the shuffle.
    """
    names = scholars.select(F.col(name_col).alias("author")).where(F.col("author").isNotNull()).distinct()
    authored = papers.select(
        F.col("id").alias("paper_id"),
        F.explode(F.array_distinct(split_list("author_list"))).alias("author"),
    ).join(names, "author", "left_semi")
    w = Window.partitionBy("author").orderBy("paper_id")
    kept = authored.withColumn("n", F.row_number().over(w)).where(F.col("n") <= limit)
    return kept.groupBy("author").agg(
        F.array_sort(F.collect_list("paper_id")).alias("papers")
    )


def subjects_per_domain(domains: DataFrame) -> DataFrame:
    """Level-1 domains with their direct level-2 subject names, largest first."""
    parents = domains.where(F.col("level") == 1).select(
        F.col("id").alias("domain_id"), F.col("name").alias("domain")
    )
    children = domains.where(F.col("level") == 2).select(
        F.col("parent").alias("domain_id"), "name", "sort", "id"
    )
    grouped = children.groupBy("domain_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("sort").isNull().alias("nulls"), "sort", "name", "id"))
        ).alias("kids")
    )
    joined = parents.join(grouped, "domain_id").select(
        "domain_id", "domain",
        F.transform("kids", lambda k: k["name"]).alias("subjects"),
    ).withColumn("subject_count", F.size("subjects").cast("int"))
    w = Window.orderBy(F.col("subject_count").desc(), F.col("domain_id").asc())
    return joined.where(F.col("subject_count") > 0).withColumn(
        "rank", F.row_number().over(w).cast("int")
    )


def label_coverage(df: DataFrame, col: str, key: str, labels: Sequence[str]) -> DataFrame:
    """For every listed label, distinct ``key`` values carrying it (zero included).

    Rows whose ``col`` is outside the labels and not blank are ignored.
    """
    spark = df.sparkSession
    label_df = spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    kept = filter_category_or_blank(df, col, labels)
    counts = kept.where(F.col(col).isin(list(labels))).groupBy(F.col(col).alias("label")).agg(
        F.countDistinct(key).alias("n")
    )
    return F.broadcast(label_df).join(counts, "label", "left").select(
        "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("journal_count")
    )


def taxonomy_walk(domains: DataFrame) -> DataFrame:
    """Walk the taxonomy from its roots, level by level until no child is left.

    Roots have a NULL parent; nodes unreachable from a root (orphans, cycles, a
    blank parent) never enter the walk, and a node never follows itself on a
    path.  Sibling order is ``sort`` ascending with NULL last, then name.
    """
    checkpoint_dir(domains.sparkSession)
    siblings = Window.partitionBy("parent").orderBy(F.col("sort").asc_nulls_last(), "name", "id")
    nodes = domains.select("id", "name", "parent", F.row_number().over(siblings).cast("string").alias("ord")).checkpoint()
    level = nodes.where("parent IS NULL").select("id", "name", F.lit(0).alias("depth"), F.col("id").alias("path"), F.col("ord").alias("order_path"))
    walk = level
    while not level.isEmpty():
        above = level.select(F.col("id").alias("parent"), "depth", "path", "order_path")
        level = nodes.join(above, "parent").where(~F.array_contains(F.split("path", "/"), F.col("id"))).select(
            "id", "name", (F.col("depth") + 1).alias("depth"),
            F.concat_ws("/", "path", "id").alias("path"), F.concat_ws(".", "order_path", "ord").alias("order_path"),
        ).checkpoint()
        walk = walk.union(level)
    parents = nodes.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct().withColumn("__parent", F.lit(True))
    return walk.join(parents, "id", "left").withColumn("is_leaf", F.col("__parent").isNull()).drop("__parent")


def taxonomy_json(walk: DataFrame) -> DataFrame:
    """Nested JSON per root, built bottom-up one depth level at a time.

    Leaves carry no ``children`` key.  Each level is one aggregation over
    the nodes of that depth, so no tree is ever assembled in one place
    except its own root row.
    """
    depth_max = walk.agg(F.max("depth")).first()[0]
    if depth_max is None:
        return walk.sparkSession.createDataFrame([], "root_id string, tree string")
    parent_of = walk.select(
        "id", "name", "depth", "order_path",
        F.regexp_extract("path", r"^(?:.*/)?([^/]+)/[^/]+$", 1).alias("parent_id"),
    )
    below = None
    for d in range(depth_max, -1, -1):
        level = parent_of.where(F.col("depth") == d)
        if below is not None:
            level = level.join(below, level["id"] == below["pid"], "left").drop("pid")
        else:
            level = level.withColumn("kids", F.lit(None).cast("array<struct<o:int,j:string>>"))
        node_json = F.when(
            F.col("kids").isNull(),
            F.to_json(F.struct("id", "name")),
        ).otherwise(
            F.concat(
                F.expr("substring(to_json(named_struct('id', id, 'name', name)), 1, "
                       "length(to_json(named_struct('id', id, 'name', name))) - 1)"),
                F.lit(',"children":['),
                F.array_join(F.transform(F.array_sort("kids"), lambda k: k["j"]), ","),
                F.lit("]}"),
            )
        )
        built = level.select(
            "id", "parent_id",
            F.substring_index("order_path", ".", -1).cast("int").alias("o"), node_json.alias("j"),
        )
        if d == 0:
            return built.select(F.col("id").alias("root_id"), F.col("j").alias("tree"))
        below = built.groupBy(F.col("parent_id").alias("pid")).agg(
            F.collect_list(F.struct("o", "j")).alias("kids")
        )
    raise AssertionError("unreachable")



def first_accepted(df: DataFrame, key: str, order: Sequence, accepted) -> DataFrame:
    """Per key, the first row in ``order`` that is accepted; keys without an
    accepted row give no row.  Filters before ranking, so rejected rows
    never reach the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.where(F.coalesce(accepted, F.lit(False))).withColumn("__n", F.row_number().over(w)) \
        .where(F.col("__n") == 1).drop("__n")


def run_metrics(log: DataFrame, by: str, ok: Column, started: str, finished: str) -> DataFrame:
    """Per group of a run log: runs, successes, failures, success share
    (percent), mean duration in seconds and the latest finish time."""
    seconds = (F.unix_micros(F.col(finished)) - F.unix_micros(F.col(started))) / F.lit(1e6)
    ok_flag = F.coalesce(ok, F.lit(False))
    return log.groupBy(by).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok_flag).alias("successes"),
        F.count_if(~ok_flag).alias("failures"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(finished).alias("latest"),
    ).withColumn("success_pct", F.try_divide(F.col("successes") * F.lit(100.0), F.col("runs")))
