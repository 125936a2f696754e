"""Named bibliometric jobs over the ``papers`` and ``journals`` tables.

Each job is a function of ``(spark, tables_dir)``.  The ``*_SQL`` constants
state the same result in DuckDB SQL over views named after the tables; the
tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.text import TRIM_PATTERN
from atheneum.operators import biblio
from atheneum.sources.tables import read_table

DEFAULT_TARGET = "Zentrix Co., Ltd."

_T = TRIM_PATTERN


def _papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "papers")


# -- affiliation reports ----------------------------------------------------

def write_ranked_report(ranked: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write a ranked table as a report: files ordered by rank, with a header.

    The sort is a distributed range sort, so the part files, read in name
    order, list the rows by rank without any single task holding them all.
    """
    writer = ranked.orderBy("rank").write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def nonacademic_affiliation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-academic organisations ranked by the number of papers listing them."""
    return biblio.non_academic_affiliations(_papers(spark, tables_dir))


def affiliation_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every affiliation key ranked by the number of papers listing it."""
    return biblio.rank_affiliations(biblio.affiliation_counts(_papers(spark, tables_dir)))


def top_affiliations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` affiliations with most papers."""
    return biblio.top_affiliations(biblio.affiliation_counts(_papers(spark, tables_dir)), n)


AFFILIATION_KEYS_SQL = f"""
affiliation_keys AS (
  SELECT DISTINCT p.id, lower(regexp_replace(e, '{_T}', '', 'g')) AS affiliation
  FROM papers p, unnest(string_split(coalesce(p.affiliations, ''), ';')) AS t(e)
),
keys AS (SELECT * FROM affiliation_keys WHERE affiliation <> '')"""

AFFILIATION_RANKING_SQL = f"""
WITH {AFFILIATION_KEYS_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, affiliation) AS INTEGER) AS rank,
       affiliation, count(*) AS paper_count
FROM keys GROUP BY affiliation
"""

TOP_AFFILIATIONS_SQL = f"""
SELECT * FROM ({AFFILIATION_RANKING_SQL}) WHERE rank <= 10
"""

NONACADEMIC_AFFILIATION_RANKING_SQL = f"""
WITH {AFFILIATION_KEYS_SQL},
kept AS (
  SELECT * FROM keys
  WHERE NOT ({" OR ".join(f"contains(affiliation, '{t}')" for t in biblio.ACADEMIC_TERMS)})
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, affiliation) AS INTEGER) AS rank,
       affiliation, count(*) AS paper_count
FROM kept GROUP BY affiliation
"""


def papers_by_affiliation_member(
    spark: SparkSession, tables_dir: str, value: str = DEFAULT_TARGET
) -> DataFrame:
    """Papers whose affiliation list names ``value`` as a whole element."""
    return biblio.papers_with_member(_papers(spark, tables_dir), value).select(
        "id", "title", "paper_source"
    )


PAPERS_BY_AFFILIATION_MEMBER_SQL = f"""
SELECT id, title, paper_source FROM papers
WHERE list_contains(
  list_transform(string_split(coalesce(affiliations, ''), ';'),
                 lambda e: lower(regexp_replace(e, '{_T}', '', 'g'))),
  lower('{DEFAULT_TARGET}'))
"""


# -- journals and years -----------------------------------------------------

def journal_paper_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per journal (exact source text), ranked."""
    return biblio.journal_counts(_papers(spark, tables_dir))


JOURNAL_PAPER_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, paper_source) AS INTEGER) AS rank,
       paper_source AS journal, count(*) AS paper_count
FROM papers WHERE paper_source IS NOT NULL GROUP BY paper_source
"""


def papers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per publication year, newest first; unreadable dates form a NULL year."""
    return biblio.papers_per_year(_papers(spark, tables_dir)).orderBy(
        F.col("year").desc_nulls_last()
    )


PAPERS_PER_YEAR_SQL = """
SELECT CAST(CASE
         WHEN regexp_matches(publication_date, '^[0-9]{4}(-[0-9]{2}){0,2}$')
           THEN substr(publication_date, 1, 4)
         WHEN regexp_matches(publication_date, '^[A-Za-z]{3} [0-9]{4}$')
           THEN substr(publication_date, 5, 4)
       END AS INTEGER) AS year,
       count(*) AS paper_count
FROM papers GROUP BY 1
"""


def journal_paper_selection(
    spark: SparkSession,
    tables_dir: str,
    category: str = "Q1",
    complete: bool = False,
) -> DataFrame:
    """Papers published in the journals of one publication category."""
    journals = read_table(spark, tables_dir, "journals").where(
        F.col("publication_category") == category
    )
    return biblio.papers_in_journals(_papers(spark, tables_dir), journals, complete).select(
        "id", "title", "paper_source", "author_list", "affiliations", "publication_date"
    )


JOURNAL_PAPER_SELECTION_SQL = """
SELECT id, title, paper_source, author_list, affiliations, publication_date
FROM papers
WHERE paper_source IN (SELECT journal_name FROM journals WHERE publication_category = 'Q1')
"""


def write_by_journal(selection: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a journal selection with one folder per journal; a large journal is split over tasks."""
    selection.hint("rebalance", F.col("paper_source")).write.mode(mode).partitionBy("paper_source").parquet(path)


# -- companies --------------------------------------------------------------

def company_author_attribution(
    spark: SparkSession, tables_dir: str, companies: Sequence[str] | None = None
) -> DataFrame:
    """Every author of each company's papers with that company's addresses."""
    return biblio.company_authors(_papers(spark, tables_dir), companies)


def write_by_company(attribution: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One output folder per company (``company=<name>``); a large company is split over tasks."""
    attribution.hint("rebalance", F.col("company")).write.mode(mode).partitionBy("company").parquet(path)


def write_company_reports_all(
    spark: SparkSession, tables_dir: str, out_path: str, more_than: int = 50,
    companies: Sequence[str] | None = None,
) -> dict:
    """All company reports from one pass over the papers.

    The flagged author entries are computed once and saved with a reliable
    checkpoint; the attribution (one folder per company), the journal counts
    (one report per company) and the frequent-company list are all derived
    from that saved table.  Returns the row counts written.
    """
    from atheneum.session import checkpoint_dir

    checkpoint_dir(spark)
    flagged = biblio.flagged_entries(_papers(spark, tables_dir), companies).checkpoint(eager=True)
    attribution = biblio.authors_from_entries(flagged)
    pairs = flagged.where("is_co").select("company", "paper_id", "author", "paper_source").distinct()
    write_by_company(attribution, f"{out_path}/attribution")
    counts = biblio.company_journal_counts(pairs).select(
        "company", "journal", "paper_count", F.col("rank").cast("int").alias("rank"))
    write_company_reports(counts, f"{out_path}/journals")
    frequent = biblio.frequent_organisations(pairs, "company", more_than)
    frequent.write.parquet(f"{out_path}/frequent")
    read = spark.read.parquet
    return {name: read(f"{out_path}/{name}").count() for name in ("attribution", "journals", "frequent")}


def frequent_company_organisations(
    spark: SparkSession, tables_dir: str, more_than: int = 50
) -> DataFrame:
    """Companies with more than ``more_than`` attributed author-paper rows."""
    rows = biblio.attributed_pairs(_papers(spark, tables_dir))
    return biblio.frequent_organisations(rows, "company", more_than)


def company_journal_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct attributed papers per company and journal, ranked within company."""
    return biblio.company_journal_counts(biblio.attributed_pairs(_papers(spark, tables_dir))).select(
        "company", "journal", "paper_count", F.col("rank").cast("int").alias("rank")
    )


def target_affiliation_authors(
    spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Authors paired with ``target`` by list position, plus skipped papers."""
    return biblio.align_authors_affiliations(_papers(spark, tables_dir), target)


def write_alignment(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Kept pairs to ``<path>/paired`` and skipped papers to ``<path>/skipped``."""
    result.where(F.col("outcome") == "paired").drop("reason").write.mode(mode).parquet(f"{path}/paired")
    result.where(F.col("outcome") == "skipped").select("paper_id", "reason") \
        .write.mode(mode).parquet(f"{path}/skipped")


def write_company_reports(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One report folder per company, journals in rank order."""
    counts.repartition("company").sortWithinPartitions("company", "rank") \
        .write.mode(mode).partitionBy("company").parquet(path)


def paper_address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bracketed address blocks exploded into paper, author, institution rows."""
    return biblio.address_blocks(_papers(spark, tables_dir))


PAPER_ADDRESS_BLOCKS_SQL = f"""
WITH blocks AS (
  SELECT id AS paper_id,
         unnest(regexp_extract_all(addresses, '\\[([^\\]]*)\\]([^\\[]*)', 1)) AS head,
         unnest(regexp_extract_all(addresses, '\\[([^\\]]*)\\]([^\\[]*)', 2)) AS tail,
         unnest(generate_series(1, len(regexp_extract_all(addresses, '\\[([^\\]]*)\\]([^\\[]*)', 1)))) AS block_pos
  FROM papers WHERE addresses IS NOT NULL
),
authors AS (
  SELECT paper_id, block_pos, regexp_replace(tail, '^[ ;]+|[ ;]+$', '', 'g') AS institution,
         list_filter(list_transform(string_split(head, ';'),
                                    lambda a: regexp_replace(a, '{_T}', '', 'g')), lambda a: a <> '') AS names
  FROM blocks
)
SELECT paper_id, CAST(block_pos AS INTEGER) AS block_pos,
       CAST(generate_subscripts(names, 1) AS INTEGER) AS author_pos,
       unnest(names) AS author, institution
FROM authors
"""


# -- load progress ----------------------------------------------------------

def paper_load_progress(spark: SparkSession, tables_dir: str, mark: int | None = None) -> DataFrame:
    """Progress of a paper load at ``mark`` (default: the lower median id)."""
    papers = _papers(spark, tables_dir)
    if mark is None:
        mark = biblio.lower_median(papers, "id")
    return biblio.load_progress(papers, "id", mark)


PAPER_LOAD_PROGRESS_SQL = """
WITH m AS (
  SELECT id AS mark FROM (
    SELECT id, row_number() OVER (ORDER BY id) AS r, count(*) OVER () AS n FROM papers)
  WHERE r = (n + 1) // 2
)
SELECT count(*) AS total_rows, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (WHERE id <= (SELECT mark FROM m)) AS done_rows,
       CASE WHEN count(*) > 0
            THEN 100.0 * count(*) FILTER (WHERE id <= (SELECT mark FROM m)) / count(*) END AS pct_done
FROM papers
"""


_COMPANY_SUFFIX_TEST = " OR ".join(f"suffix(k, '{s}')" for s in biblio.COMPANY_SUFFIXES)
_BLOCK = "'\\[([^\\]]*)\\]([^\\[]*)'"

COMPANY_AUTHOR_ATTRIBUTION_SQL = f"""
WITH p AS (
  SELECT id, title, paper_source, addresses, addr_affi_mapping,
         list_distinct(list_filter(list_transform(string_split(coalesce(affiliations, ''), ';'),
             lambda e: lower(regexp_replace(e, '{_T}', '', 'g'))), lambda k: k <> '' AND ({_COMPANY_SUFFIX_TEST})))
           AS companies
  FROM papers
),
blocks AS (
  SELECT id, title, paper_source, companies, addr_affi_mapping,
         unnest(regexp_extract_all(addresses, {_BLOCK}, 1)) AS head,
         unnest(regexp_extract_all(addresses, {_BLOCK}, 2)) AS tail,
         unnest(generate_series(1, len(regexp_extract_all(addresses, {_BLOCK}, 1)))) AS bpos
  FROM p WHERE len(companies) > 0 AND addresses IS NOT NULL
),
named AS (
  SELECT *, regexp_replace(tail, '^[ ;]+|[ ;]+$', '', 'g') AS inst,
         list_filter(list_transform(string_split(head, ';'), lambda a: regexp_replace(a, '{_T}', '', 'g')),
                     lambda a: a <> '') AS authors
  FROM blocks
),
ents AS (
  SELECT id, title, paper_source, companies, bpos, inst,
         CASE WHEN json_valid(addr_affi_mapping) AND json_type(addr_affi_mapping) = 'OBJECT'
              THEN lower(json_extract_string(addr_affi_mapping,
                     '/' || replace(replace(inst, '~', '~0'), '/', '~1'))) END AS mapped,
         unnest(authors) AS author, generate_subscripts(authors, 1) AS apos
  FROM named
),
flagged AS (
  SELECT id, title, paper_source, unnest(companies) AS company, bpos, apos, author, inst, mapped FROM ents
)
SELECT company, id AS paper_id, author,
       coalesce(string_agg(inst, '; ' ORDER BY bpos, apos) FILTER (WHERE mapped = company), '') AS company_addresses,
       coalesce(string_agg(inst, '; ' ORDER BY bpos, apos) FILTER (WHERE mapped IS DISTINCT FROM company), '')
         AS other_addresses,
       any_value(title) AS title, any_value(paper_source) AS paper_source
FROM flagged GROUP BY company, id, author
HAVING count(*) FILTER (WHERE mapped = company) > 0
"""

FREQUENT_COMPANY_ORGANISATIONS_SQL = f"""
SELECT company, count(*) AS row_count FROM ({COMPANY_AUTHOR_ATTRIBUTION_SQL}) GROUP BY company HAVING count(*) > 50
"""

COMPANY_JOURNAL_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT company, paper_source AS journal, paper_id
           FROM ({COMPANY_AUTHOR_ATTRIBUTION_SQL}) WHERE paper_source IS NOT NULL)
SELECT company, journal, count(*) AS paper_count,
       CAST(row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, journal) AS INTEGER) AS rank
FROM d GROUP BY company, journal
"""


def _list_sql(col: str) -> str:
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), ';'), "
            f"lambda e: regexp_replace(e, '{_T}', '', 'g')), lambda e: e <> '')")


TARGET_AFFILIATION_AUTHORS_SQL = f"""
WITH c AS (
  SELECT id AS paper_id, {_list_sql('author_list')} AS authors, {_list_sql('affiliations')} AS affs
  FROM papers
  WHERE list_contains(list_transform({_list_sql('affiliations')}, lambda e: lower(e)), lower('{DEFAULT_TARGET}'))
),
k AS (
  SELECT *, CASE WHEN len(authors) = 0 OR len(affs) = 0 THEN 'empty_list'
                 WHEN len(list_distinct(affs)) = 1 OR len(authors) = len(affs) THEN NULL
                 ELSE 'count_mismatch' END AS reason
  FROM c
),
pairs AS (
  SELECT paper_id, unnest(authors) AS author,
         unnest(CASE WHEN len(list_distinct(affs)) = 1 THEN list_transform(authors, lambda a: affs[1]) ELSE affs END)
           AS affiliation,
         unnest(generate_series(1, len(authors))) AS position
  FROM k WHERE reason IS NULL
)
SELECT paper_id, CAST(position AS INTEGER) AS position, author, affiliation, 'paired' AS outcome,
       NULL::VARCHAR AS reason
FROM pairs WHERE contains(lower(affiliation), lower('{DEFAULT_TARGET}'))
UNION ALL
SELECT paper_id, 0, NULL, NULL, 'skipped', reason FROM k WHERE reason IS NOT NULL
"""
