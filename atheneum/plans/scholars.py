"""Named search and report jobs over scholars and their child tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.text import TRIM_PATTERN, ranking_bound, split_list, utrim
from atheneum.operators import reports, search
from atheneum.operators.centrality import centrality
from atheneum.operators.ranking import number_rows
from atheneum.operators.text_index import build_index, search_index
from atheneum.session import fresh_folder
from atheneum.sources.tables import read_table

_T = TRIM_PATTERN

# Category labels a journal may carry (coverage report rows, in order).
JOURNAL_LABELS = (
    "Engineering", "Natural Sciences", "Medicine", "Information Technology",
    "Agriculture", "Social Sciences", "Humanities",
)


def _scholars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scholars")


# -- lookups and criteria ---------------------------------------------------

def scholar_criteria_search(
    spark: SparkSession, tables_dir: str, region: str = "USA",
    title: str = "professor", first_level: str = "Engineering",
) -> DataFrame:
    """Scholars matching every exact criterion; ``first_level`` matches a list element."""
    s = _scholars(spark, tables_dir)
    out = search.search_by_criteria(
        s, {"region": region, "normalized_title": title}, {"first_level": first_level}
    )
    return out.select("id", "region", "normalized_title", "first_level")


SCHOLAR_CRITERIA_SEARCH_SQL = f"""
SELECT id, region, normalized_title, first_level FROM scholars
WHERE region = 'USA' AND normalized_title = 'professor'
  AND list_contains(list_transform(string_split(coalesce(first_level, ''), ','),
                                   lambda e: regexp_replace(e, '{_T}', '', 'g')), 'Engineering')
"""


def scholar_name_search(
    spark: SparkSession, tables_dir: str, query: str = "wang lei", k: int = 10
) -> DataFrame:
    """The ``k`` best scholars for a free-text name query, by BM25."""
    return search.bm25_search(_scholars(spark, tables_dir), "id", "derived_teacher_name", query, k)


SCHOLAR_NAME_SEARCH_SQL = r"""
WITH docs AS (
  SELECT id, regexp_extract_all(lower(coalesce(derived_teacher_name, '')),
                                '\p{Han}|(?:[^\p{Han}\P{L}]|\p{N})+') AS toks
  FROM scholars
),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avglen FROM docs),
q AS (SELECT DISTINCT unnest(['wang', 'lei']) AS tok),
hits AS (
  SELECT d.id, len(d.toks) AS dl, t.tok, count(*) AS tf
  FROM docs d, unnest(d.toks) AS t(tok) WHERE t.tok IN (SELECT tok FROM q)
  GROUP BY 1, 2, 3
),
dfreq AS (SELECT tok, count(*) AS n_t FROM hits GROUP BY tok),
scored AS (
  SELECT h.id, sum(ln(1 + (s.n - f.n_t + 0.5) / (f.n_t + 0.5)) * h.tf * 2.2
                   / (h.tf + 1.2 * (0.25 + 0.75 * h.dl / s.avglen))) AS score
  FROM hits h JOIN dfreq f USING (tok), stats s GROUP BY h.id
)
SELECT CAST(r AS INTEGER) AS rank, id, score FROM (
  SELECT id, score, row_number() OVER (ORDER BY score DESC, id) AS r FROM scored WHERE score > 0)
WHERE r <= 10
"""


def roster_scholar_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every roster row without a scholar id, the ``k`` scholars that match its name and school best."""

    def described(name: str) -> F.Column:
        return F.concat_ws(" ", F.coalesce(name, F.lit("")), F.coalesce("school_name", F.lit(""))).alias("text")

    index, folder = f"scholar_index_{uuid.uuid4().hex}", fresh_folder(spark, "scholar-index")
    build_index(_scholars(spark, tables_dir).select("id", described("derived_teacher_name")), "id", "text", index, folder)
    unknown = read_table(spark, tables_dir, "roster_rows").where(F.coalesce(utrim("teacher_id"), F.lit("")) == "")
    rows = unknown.select("source_file", "row_num", described("teacher_name")).dropDuplicates(["source_file", "row_num"])
    return search_index(rows, "text", index, k).select("source_file", "row_num", "position", "id", "score")


ROSTER_SCHOLAR_SUGGESTIONS_SQL = rf"""
WITH docs AS (
  SELECT id, regexp_extract_all(lower(coalesce(derived_teacher_name, '') || ' ' || coalesce(school_name, '')),
                                '\p{{Han}}|(?:[^\p{{Han}}\P{{L}}]|\p{{N}})+') AS toks
  FROM scholars
),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avglen FROM docs),
q AS (
  SELECT DISTINCT source_file, row_num, unnest(regexp_extract_all(
    lower(coalesce(teacher_name, '') || ' ' || coalesce(school_name, '')), '\p{{Han}}|(?:[^\p{{Han}}\P{{L}}]|\p{{N}})+')) AS tok
  FROM roster_rows WHERE regexp_replace(coalesce(teacher_id, ''), '{TRIM_PATTERN}', '', 'g') = ''
),
hits AS (SELECT d.id, len(d.toks) AS dl, t.tok, count(*) AS tf FROM docs d, unnest(d.toks) AS t(tok) GROUP BY 1, 2, 3),
dfreq AS (SELECT tok, count(*) AS n_t FROM hits GROUP BY tok),
scored AS (
  SELECT q.source_file, q.row_num, h.id, round(sum(ln(1 + (s.n - f.n_t + 0.5) / (f.n_t + 0.5)) * h.tf * 2.2
                   / (h.tf + 1.2 * (0.25 + 0.75 * h.dl / s.avglen))), 6) AS score
  FROM q JOIN hits h USING (tok) JOIN dfreq f USING (tok), stats s GROUP BY 1, 2, 3
)
SELECT source_file, row_num, CAST(r AS INTEGER) AS position, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, row_num ORDER BY score DESC, id) AS r FROM scored WHERE score > 0)
WHERE r <= 5
"""


def scholar_facet_counts(
    spark: SparkSession, tables_dir: str, regions: tuple[str, ...] = ("USA", "Germany")
) -> DataFrame:
    """Facet counts of region, title and second-level subjects over a filtered search."""
    s = _scholars(spark, tables_dir).where(F.col("is_valid") == F.lit(True))
    return search.faceted_search(s, {"region": regions}, {
        "region": search.as_facet(F.col("region")),
        "normalized_title": search.as_facet(F.lower(utrim("normalized_title"))),
        "second_level": search.as_multi_facet(split_list("second_level", ",")),
    })


SCHOLAR_FACET_COUNTS_SQL = f"""
WITH f AS (SELECT * FROM scholars WHERE region IN ('USA', 'Germany') AND is_valid),
sl AS (
  SELECT list_distinct(list_filter(list_transform(string_split(coalesce(second_level, ''), ','),
             lambda e: regexp_replace(e, '{_T}', '', 'g')), lambda e: e <> '')) AS vals FROM f
)
SELECT 'region' AS facet, region AS value, count(*) AS row_count FROM f GROUP BY 2
UNION ALL
SELECT 'normalized_title', lower(regexp_replace(normalized_title, '{_T}', '', 'g')), count(*) FROM f GROUP BY 2
UNION ALL
SELECT 'second_level', v, count(*) FROM (
  SELECT unnest(CASE WHEN len(vals) > 0 THEN vals ELSE [NULL::VARCHAR] END) AS v FROM sl) GROUP BY 2
"""


def scholar_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocomplete terms for scholar names."""
    return search.suggestion_terms(_scholars(spark, tables_dir), "id", "derived_teacher_name")


SCHOLAR_NAME_SUGGESTIONS_SQL = """
WITH n AS (SELECT id, lower(derived_teacher_name) AS t FROM scholars WHERE derived_teacher_name IS NOT NULL)
SELECT DISTINCT id, term FROM (
  SELECT id, t AS term FROM n
  UNION ALL
  SELECT id, w FROM (SELECT id, unnest(string_split(t, ' ')) AS w FROM n) WHERE length(w) > 2
  UNION ALL
  SELECT id, substr(t, 1, k) FROM (
    SELECT id, t, unnest(generate_series(2, least(length(t), 10) - 1)) AS k FROM n
    WHERE least(length(t), 10) - 1 >= 2)
)
"""


def scholar_search_page(
    spark: SparkSession, tables_dir: str, offset: int = 20, size: int = 10
) -> DataFrame:
    """One page of valid scholars by paper count, with the total number of matches."""
    s = _scholars(spark, tables_dir).where(F.coalesce(F.col("is_valid"), F.lit(False)))
    page = search.paginate(
        s, (F.col("paper_num").desc_nulls_last(), F.col("id").asc()), offset, size, "position"
    )
    return page.select(F.col("position").cast("int"), "id", "paper_num", "total_matches")


SCHOLAR_SEARCH_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY paper_num DESC NULLS LAST, id) AS INTEGER) AS position,
         id, paper_num, count(*) OVER () AS total_matches
  FROM scholars WHERE is_valid)
WHERE position BETWEEN 21 AND 30
"""


def scholars_by_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scholars ordered by the numeric lower bound of their ranking."""
    s = _scholars(spark, tables_dir).select("id", "ranking", ranking_bound("ranking").alias("ranking_bound"))
    out = number_rows(s, (F.col("ranking_bound").asc(), F.col("id").asc()), "position", "bigint")
    return out.select("position", "id", "ranking", "ranking_bound")


_RANKING_BOUND_SQL = f"""
coalesce(TRY_CAST(CASE
  WHEN regexp_matches(regexp_replace(ranking, '{_T}', '', 'g'), '^[0-9]+-[0-9]+$')
    THEN split_part(regexp_replace(ranking, '{_T}', '', 'g'), '-', 1)
  WHEN regexp_matches(regexp_replace(ranking, '{_T}', '', 'g'), '^[0-9]+$')
    THEN regexp_replace(ranking, '{_T}', '', 'g') END AS INTEGER), 999999)"""

SCHOLARS_BY_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY b, id) AS position, id, ranking, b AS ranking_bound
FROM (SELECT id, ranking, {_RANKING_BOUND_SQL} AS b FROM scholars)
"""


# -- collaborators, trends and dossiers -------------------------------------

def top_collaborators(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` strongest co-authors of each scholar."""
    return reports.top_collaborators(read_table(spark, tables_dir, "coauthors"), k)


TOP_COLLABORATORS_SQL = """
SELECT * FROM (
  SELECT teacher_id,
         CAST(row_number() OVER (PARTITION BY teacher_id ORDER BY coalesce(num_cooperation, 0) DESC,
              partner_id ASC NULLS LAST, partner_name ASC NULLS LAST) AS INTEGER) AS position,
         partner_name AS text, partner_id AS id, CAST(coalesce(num_cooperation, 0) AS INTEGER) AS strength
  FROM coauthors)
WHERE position <= 20
"""


def scholar_network_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each person is in the co-author network, and how many people they are linked to."""
    pairs = read_table(spark, tables_dir, "coauthors").where(
        (F.col("teacher_id") != F.col("partner_id")) & (F.col("num_cooperation") > 0)
    )
    ends = F.least("teacher_id", "partner_id").alias("a"), F.greatest("teacher_id", "partner_id").alias("b")
    links = pairs.groupBy(*ends).agg(F.max("num_cooperation").alias("weight"))
    return centrality(links).select(F.col("node").alias("person_id"), "score", "link_count")


def interest_stream_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-by-keyword count grid per scholar."""
    return reports.keyword_year_matrix(read_table(spark, tables_dir, "interest_trends"))


INTEREST_STREAM_GRAPH_SQL = """
WITH names AS (
  SELECT teacher_id, keyword_pos,
         arg_min_null(keyword, (entry_pos, year, keyword IS NULL, keyword)) AS keyword
  FROM interest_trends GROUP BY 1, 2
),
firsts AS (SELECT teacher_id, min(keyword_pos) AS fp FROM interest_trends GROUP BY 1),
years AS (
  SELECT DISTINCT t.teacher_id, t.year FROM interest_trends t JOIN firsts f
    ON t.teacher_id = f.teacher_id AND t.keyword_pos = f.fp
),
cells AS (
  SELECT teacher_id, keyword_pos, year,
         arg_min_null(coalesce(count, 0), (entry_pos, coalesce(count, 0))) AS c
  FROM interest_trends GROUP BY 1, 2, 3
)
SELECT y.teacher_id, y.year, n.keyword_pos, n.keyword, CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM years y JOIN names n ON y.teacher_id = n.teacher_id
LEFT JOIN cells c ON c.teacher_id = y.teacher_id AND c.keyword_pos = n.keyword_pos AND c.year = y.year
"""


def scholar_dossier_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scholar rows that cannot form a dossier (no id), with the reason."""
    return _scholars(spark, tables_dir).where(F.col("id").isNull()).select(
        "teacher_id", "derived_teacher_name", F.lit("missing_id").alias("reason"))


def scholar_dossiers(spark: SparkSession, tables_dir: str, paper_limit: int = 1000) -> DataFrame:
    """One nested record per scholar: papers, collaborators and keyword trends.

    Rows without an id cannot form a dossier; they are left out here and
    reported by ``scholar_dossier_failures``.

    Each child table is aggregated to one sorted array per key before the
    joins, so every join is one-to-one on its key.
    """
    s = _scholars(spark, tables_dir).where(F.col("id").isNotNull())
    papers = reports.papers_by_scholar_name(
        s, read_table(spark, tables_dir, "papers"), "derived_teacher_name", paper_limit
    ).withColumnRenamed("author", "derived_teacher_name")
    collab = top_collaborators(spark, tables_dir).groupBy("teacher_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "text", "id", "strength"))),
            lambda c: F.struct(c["text"].alias("text"), c["id"].alias("id"), c["strength"].alias("strength")),
        ).alias("collaborators")
    )
    trends = interest_stream_graph(spark, tables_dir).groupBy("teacher_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("year", "keyword_pos", "keyword", "count"))),
            lambda t: F.struct(t["year"].alias("year"), t["keyword"].alias("keyword"), t["count"].alias("count")),
        ).alias("trends")
    )
    out = (
        s.select("id", "teacher_id", "derived_teacher_name")
        .join(papers, "derived_teacher_name", "left")
        .join(collab, "teacher_id", "left")
        .join(trends, "teacher_id", "left")
    )
    return out.select(
        "id", "teacher_id",
        F.coalesce("papers", F.array().cast("array<bigint>")).alias("papers"),
        F.coalesce("collaborators", F.array().cast(
            "array<struct<text:string,id:string,strength:int>>")).alias("collaborators"),
        F.coalesce("trends", F.array().cast(
            "array<struct<year:int,keyword:string,count:bigint>>")).alias("trends"),
    )


# -- taxonomy and labels ----------------------------------------------------

def taxonomy_tree_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes reached from the taxonomy roots, with depth, path and sibling order."""
    return reports.taxonomy_walk(read_table(spark, tables_dir, "domains"))


TAXONOMY_TREE_EXPORT_SQL = """
WITH RECURSIVE ordered AS (
  SELECT id, name, parent,
         row_number() OVER (PARTITION BY parent ORDER BY sort ASC NULLS LAST, name, id) AS ord
  FROM domains
),
walk (id, name, depth, path, order_path) AS (
  SELECT id, name, 0, id, CAST(ord AS VARCHAR) FROM ordered WHERE parent IS NULL
  UNION ALL
  SELECT o.id, o.name, w.depth + 1, w.path || '/' || o.id, w.order_path || '.' || CAST(o.ord AS VARCHAR)
  FROM ordered o JOIN walk w ON o.parent = w.id WHERE NOT list_contains(string_split(w.path, '/'), o.id)
)
SELECT id, name, CAST(depth AS INTEGER) AS depth, path, order_path,
       NOT EXISTS (SELECT 1 FROM domains c WHERE c.parent = walk.id) AS is_leaf
FROM walk
"""


def write_taxonomy_trees(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write one nested JSON tree per root (leaves have no ``children`` key)."""
    walk = taxonomy_tree_export(spark, tables_dir)
    reports.taxonomy_json(walk).select("tree").write.text(path)


def subjects_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each level-1 domain with its level-2 subjects, largest first."""
    return reports.subjects_per_domain(read_table(spark, tables_dir, "domains")).select(
        "domain_id", "domain", "subjects", "subject_count", "rank"
    )


SUBJECTS_PER_DOMAIN_SQL = """
WITH kids AS (
  SELECT parent AS domain_id, list(name ORDER BY sort ASC NULLS LAST, name, id) AS subjects
  FROM domains WHERE level = 2 GROUP BY parent
)
SELECT p.id AS domain_id, p.name AS domain, k.subjects, CAST(len(k.subjects) AS INTEGER) AS subject_count,
       CAST(row_number() OVER (ORDER BY len(k.subjects) DESC, p.id) AS INTEGER) AS rank
FROM domains p JOIN kids k ON k.domain_id = p.id WHERE p.level = 1
"""


def journal_label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed category label, the number of journals carrying it."""
    return reports.label_coverage(
        read_table(spark, tables_dir, "journals"), "category", "journal_name", JOURNAL_LABELS
    )


JOURNAL_LABEL_COVERAGE_SQL = f"""
WITH labels AS (SELECT unnest([{", ".join(f"'{x}'" for x in JOURNAL_LABELS)}]) AS label)
SELECT l.label, count(DISTINCT j.journal_name) AS journal_count
FROM labels l LEFT JOIN journals j ON j.category = l.label
GROUP BY l.label
"""


SCHOLAR_DOSSIERS_SQL = f"""
WITH pa AS (
  SELECT DISTINCT id AS paper_id, unnest(list_filter(list_transform(string_split(coalesce(author_list, ''), ';'),
         lambda e: regexp_replace(e, '{_T}', '', 'g')), lambda e: e <> '')) AS author
  FROM papers
),
names AS (
  SELECT author, list_slice(list(paper_id ORDER BY paper_id), 1, 1000) AS papers
  FROM pa WHERE author IN (SELECT derived_teacher_name FROM scholars) GROUP BY author
),
co AS (
  SELECT teacher_id, list({{'text': text, 'id': id, 'strength': strength}} ORDER BY position) AS collaborators
  FROM ({TOP_COLLABORATORS_SQL}) GROUP BY teacher_id
),
tr AS (
  SELECT teacher_id, list({{'year': year, 'keyword': keyword, 'count': count}} ORDER BY year, keyword_pos) AS trends
  FROM ({INTEREST_STREAM_GRAPH_SQL}) GROUP BY teacher_id
)
SELECT s.id, s.teacher_id, coalesce(n.papers, []) AS papers, coalesce(co.collaborators, []) AS collaborators,
       coalesce(tr.trends, []) AS trends
FROM scholars s
LEFT JOIN names n ON n.author = s.derived_teacher_name
LEFT JOIN co ON co.teacher_id = s.teacher_id
LEFT JOIN tr ON tr.teacher_id = s.teacher_id
"""
