"""Named jobs on how topics, journals and careers develop over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atheneum.functions.text import TRIM_PATTERN, WS_CLASS, is_json, lower_keys, utrim
from atheneum.operators.biblio import publication_year
from atheneum.plans.bibliometrics import AFFILIATION_KEYS_SQL
from atheneum.sources.tables import read_table

YEAR_SQL = """CAST(CASE WHEN regexp_matches(publication_date, '^[0-9]{4}(-[0-9]{2}){0,2}$') THEN substr(publication_date, 1, 4)
  WHEN regexp_matches(publication_date, '^[A-Za-z]{3} [0-9]{4}$') THEN substr(publication_date, 5, 4) END AS INTEGER)"""


def research_topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per keyword and year, with the change to the year before and the share of that year's papers.

    Years without a paper between a topic's first and last one count 0.
    """
    single = F.transform(lower_keys("keywords"), lambda k: F.regexp_replace(k, f"{WS_CLASS}+", " "))
    papers = read_table(spark, tables_dir, "papers").select(
        publication_year("publication_date").alias("year"), F.array_distinct(single).alias("topics")
    ).where(F.col("year").isNotNull() & (F.size("topics") > 0))
    counts = papers.select("year", F.explode("topics").alias("topic")).groupBy("topic", "year").agg(F.count("*").alias("n"))
    # one row for each topic and year with papers; gaps are filled up to the next of them
    ordered = Window.partitionBy("topic").orderBy("year")
    until = F.coalesce(F.lead("year").over(ordered) - 1, F.col("year"))
    filled = counts.withColumn("until", until).select(
        "topic", F.col("year").alias("counted"), "n", F.explode(F.sequence("year", "until")).alias("year")
    )
    rows = filled.select("topic", "year", F.when(F.col("year") == F.col("counted"), F.col("n")).otherwise(0).alias("paper_count"))
    before = F.coalesce(F.lag("paper_count").over(ordered), F.lit(0))
    totals = papers.groupBy("year").agg(F.count("*").alias("all"))
    share = F.coalesce(100.0 * F.col("paper_count") / F.col("all"), F.lit(0.0))
    return rows.withColumn("change", F.col("paper_count") - before).join(totals, "year", "left").select(
        "topic", "year", "paper_count", "change", share.alias("share_pct")
    )


RESEARCH_TOPIC_TRENDS_SQL = f"""
WITH p AS (
  SELECT {YEAR_SQL} AS year, list_distinct(list_filter(list_transform(string_split(coalesce(keywords, ''), ';'),
    lambda k: lower(regexp_replace(regexp_replace(k, '{TRIM_PATTERN}', '', 'g'), '{WS_CLASS}+', ' ', 'g'))), lambda k: k <> '')) AS topics
  FROM papers
),
t AS (SELECT year, unnest(topics) AS topic FROM p WHERE year IS NOT NULL),
n AS (SELECT topic, year, count(*) AS n FROM t GROUP BY ALL),
grid AS (SELECT topic, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM n GROUP BY topic),
filled AS (SELECT topic, year, coalesce(n, 0) AS paper_count FROM grid LEFT JOIN n USING (topic, year)),
total AS (SELECT year, count(*) AS total FROM p WHERE len(topics) > 0 GROUP BY year)
SELECT topic, year, paper_count, paper_count - lag(paper_count, 1, 0) OVER (PARTITION BY topic ORDER BY year) AS change,
  coalesce(100.0 * paper_count / total, 0) AS share_pct
FROM filled LEFT JOIN total USING (year)
"""


def organisation_journal_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each organisation's papers of a year spread over the classes of their journals.

    A journal's class is that of its latest listing up to the paper's year, or else of
    its earliest listing.
    """
    listed = read_table(spark, tables_dir, "journals").where(F.col("year").isNotNull() & F.col("publication_category").isNotNull())
    yearly = listed.groupBy(F.col("journal_name").alias("paper_source"), "year").agg(F.min("publication_category").alias("category"))
    # one row for each journal, so a paper meets its journal once
    journals = yearly.groupBy("paper_source").agg(F.array_sort(F.collect_list(F.struct("year", "category"))).alias("classes"))
    papers = read_table(spark, tables_dir, "papers").select(
        "paper_source", publication_year("publication_date").alias("paper_year"), lower_keys("affiliations").alias("keys")
    ).where(F.col("paper_year").isNotNull() & (F.size("keys") > 0))
    so_far = F.filter("classes", lambda c: c["year"] <= F.col("paper_year"))
    journal_class = F.coalesce(F.get(so_far, F.size(so_far) - 1), F.get("classes", F.lit(0)))["category"]
    classed = papers.join(journals, "paper_source", "left").select(F.explode("keys").alias("organisation"), F.col("paper_year").alias("year"), journal_class.alias("journal_class"))
    counts = classed.groupBy("organisation", "year", "journal_class").agg(F.count("*").alias("paper_count"))
    total = F.sum("paper_count").over(Window.partitionBy("organisation", "year"))
    return counts.withColumn("share_pct", 100.0 * F.col("paper_count") / total)


ORGANISATION_JOURNAL_QUALITY_SQL = f"""
WITH {AFFILIATION_KEYS_SQL},
p AS (SELECT id, paper_source, {YEAR_SQL} AS year FROM papers),
j AS (SELECT journal_name, year, min(publication_category) AS category FROM journals
      WHERE year IS NOT NULL AND publication_category IS NOT NULL GROUP BY ALL),
c AS (
  SELECT p.id, p.year, coalesce(
    arg_max(j.category, j.year) FILTER (WHERE j.year <= p.year), arg_min(j.category, j.year)) AS journal_class
  FROM p LEFT JOIN j ON j.journal_name = p.paper_source WHERE p.year IS NOT NULL GROUP BY p.id, p.year
),
n AS (SELECT affiliation AS organisation, year, journal_class, count(*) AS paper_count FROM keys JOIN c USING (id) GROUP BY ALL)
SELECT *, 100.0 * paper_count / sum(paper_count) OVER (PARTITION BY organisation, year) AS share_pct FROM n
"""


def career_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people moved from one employer to another, and in which years.

    All profile rows of one address tell of one person, whose different jobs are ordered
    by their start.  Jobs without an employer or a full start date don't count.
    """
    items = F.when(is_json("experience") & utrim("experience").startswith("["), F.from_json("experience", "array<string>"))
    objects = F.filter(items, lambda x: x.startswith("{"))
    jobs = read_table(spark, tables_dir, "profiles").select("profile_url", F.explode(objects).alias("job")).select(
        "profile_url", F.from_json("job", "company string, start_date string").alias("job")
    )
    day = F.regexp_extract("job.start_date", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    held = jobs.select("profile_url", F.lower(utrim("job.company")).alias("employer"), F.try_to_date(day, "yyyy-MM-dd").alias("start"))
    held = held.where((F.col("employer") != "") & F.col("start").isNotNull()).distinct()
    before = F.lag("employer").over(Window.partitionBy("profile_url").orderBy("start", "employer"))
    moves = held.withColumn("from_employer", before).where(F.col("from_employer") != F.col("employer"))
    # people first, so that a much-travelled pair of employers is counted in parts
    people = moves.groupBy("from_employer", F.col("employer").alias("to_employer"), "profile_url").agg(
        F.count("*").alias("n"), F.min("start").alias("first"), F.max("start").alias("last")
    )
    return people.groupBy("from_employer", "to_employer").agg(
        F.sum("n").alias("move_count"), F.count("*").alias("person_count"),
        F.year(F.min("first")).alias("first_year"), F.year(F.max("last")).alias("last_year"),
    )


CAREER_MOVES_SQL = f"""
WITH j AS (
  SELECT profile_url, unnest(json_extract(experience, '$[*]')) AS job FROM profiles
  WHERE CASE WHEN json_valid(experience) THEN json_type(experience) = 'ARRAY' ELSE false END
),
held AS (
  SELECT DISTINCT profile_url, lower(regexp_replace(job->>'company', '{TRIM_PATTERN}', '', 'g')) AS employer,
    TRY_CAST(regexp_extract(job->>'start_date', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS start
  FROM j WHERE json_type(job) = 'OBJECT'
),
moves AS (
  SELECT *, lag(employer) OVER (PARTITION BY profile_url ORDER BY start, employer) AS from_employer
  FROM held WHERE employer <> '' AND start IS NOT NULL
)
SELECT from_employer, employer AS to_employer, count(*) AS move_count, count(DISTINCT profile_url) AS person_count,
  CAST(min(year(start)) AS INTEGER) AS first_year, CAST(max(year(start)) AS INTEGER) AS last_year
FROM moves WHERE from_employer <> employer GROUP BY ALL
"""
