"""Named cleaning jobs: rosters, profiles, scholar records and crawled pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.markup import html_skeleton, strip_markup
from atheneum.functions.names import has_han, has_latin, normalise_name
from atheneum.functions.text import TRIM_PATTERN, WS_CLASS, is_blank, utrim
from atheneum.operators import cleaning, profiles
from atheneum.sources.exports import read_exports
from atheneum.sources.tables import read_table

_T = TRIM_PATTERN
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Search terms appended to every profile search: exclude document files.
EXCLUDED_FILE_TYPES = ("pdf", "doc", "xls", "ppt")


# -- rosters ----------------------------------------------------------------

def roster_merge(
    spark: SparkSession, tables_dir: str,
    include: dict | None = None, exclude: dict | None = None,
) -> DataFrame:
    """Merge roster exports into one filtered list with the best row per name.

    Filters run before de-duplication; the best row has the smallest numeric
    ``index`` (unparsable last), then the earliest file and row.
    """
    include = include if include is not None else {"normalized_title": ("any", ["professor"])}
    exclude = exclude if exclude is not None else {"school_name": ("any", ["Hospital"])}
    best = cleaning.merge_rosters(read_table(spark, tables_dir, "roster_rows"), include, exclude)
    return best.select(
        "source_file", "row_num", "teacher_name", "first_name", "last_name",
        "school_name", "normalized_title", "index",
    )


ROSTER_MERGE_SQL = f"""
WITH named AS (
  SELECT *, list_filter(regexp_split_to_array(coalesce(regexp_replace(teacher_name, '{_T}', '', 'g'), ''),
                        '{WS_CLASS}+'), lambda w: w <> '') AS words,
         TRY_CAST(regexp_replace("index", '{_T}', '', 'g') AS DOUBLE) AS idx
  FROM roster_rows
  WHERE regexp_matches(normalized_title, 'professor')
    AND NOT coalesce(regexp_matches(school_name, 'Hospital'), false)
)
SELECT source_file, row_num, teacher_name,
       CASE WHEN len(words) = 0 THEN '' WHEN len(words) = 1 THEN words[1]
            ELSE array_to_string(words[1:len(words) - 1], ' ') END AS first_name,
       CASE WHEN len(words) >= 2 THEN words[len(words)] ELSE '' END AS last_name,
       school_name, normalized_title, "index"
FROM (SELECT *, row_number() OVER (PARTITION BY teacher_name
             ORDER BY idx IS NULL, idx, source_file, row_num) AS r FROM named)
WHERE r = 1
"""


def roster_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows for a report: flattened list literals, a recoded flag and
    the English school name and paper count of the matching scholar."""
    rows = read_table(spark, tables_dir, "roster_rows")
    scholars = read_table(spark, tables_dir, "scholars")
    enriched = cleaning.enrich_first_match(
        rows, scholars, "teacher_id", ["school_name_en", "paper_num"], ["id"]
    )
    out = enriched.withColumns({
        "research_direction": cleaning.flatten_list_literals("research_direction"),
        "is_chinese_label": cleaning.recode_flag("is_chinese"),
    })
    out = cleaning.reshape_columns(out, drop=["sheet_name", "index"])
    return out.select(
        "source_file", "row_num", "teacher_name", "school_name", "school_name_en",
        "paper_num", "research_direction", "is_chinese_label",
    )


ROSTER_PREPARE_SQL = f"""
WITH firsts AS (
  SELECT teacher_id, arg_min_null(school_name_en, id) AS school_name_en, arg_min_null(paper_num, id) AS paper_num
  FROM scholars WHERE teacher_id IS NOT NULL GROUP BY teacher_id
),
t AS (SELECT *, regexp_replace(research_direction, '{_T}', '', 'g') AS rd FROM roster_rows)
SELECT t.source_file, t.row_num, t.teacher_name, t.school_name, f.school_name_en, f.paper_num,
       CASE WHEN regexp_matches(rd, '^\\[\\s*\\]$') THEN ''
            WHEN regexp_matches(rd, '^\\[\\s*(?:"[^"]*"|''[^'']*'')(?:\\s*,\\s*(?:"[^"]*"|''[^'']*''))*\\s*\\]$')
              THEN array_to_string(list_transform(regexp_extract_all(rd, '"[^"]*"|''[^'']*'''),
                                                  lambda x: substr(x, 2, length(x) - 2)), ', ')
            ELSE rd END AS research_direction,
       CASE WHEN is_chinese IN ('1', '1.0') THEN 'yes' WHEN is_chinese IN ('0', '0.0') THEN 'no'
            ELSE is_chinese END AS is_chinese_label
FROM t LEFT JOIN firsts f ON t.teacher_id = f.teacher_id
"""


def scholar_report_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested report record per roster row."""
    rows = read_table(spark, tables_dir, "roster_rows")
    return rows.select(
        "source_file", "row_num",
        F.coalesce("teacher_name", F.lit("")).alias("name"),
        F.coalesce(utrim("normalized_title"), F.lit("")).alias("title"),
        cleaning.parse_mixed_lists("research_direction").alias("research_items"),
        F.struct(
            F.lit(0).cast("bigint").alias("total_times_cited"),
            F.lit(0).cast("int").alias("h_index"),
            F.lit(0).cast("int").alias("i10_index"),
        ).alias("citations"),
    )


# -- profiles ---------------------------------------------------------------

def _profiles_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with their arrival order: source file, then position in the
    stored file (``_metadata.row_index`` is the row's index in its file)."""
    p = read_table(spark, tables_dir, "profiles")
    return p.withColumns({
        "__file": F.col("_metadata.file_path"),
        "__row": F.col("_metadata.row_index"),
    })


def first_profiles(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] | None = None) -> DataFrame:
    """The first-arrived row of every profile URL, with ``cols`` (default all).

    Only the requested columns travel through the de-duplicating shuffle.
    """
    p = _profiles_with_arrival(spark, tables_dir)
    if cols is not None:
        p = p.select("profile_url", "source_file", "__file", "__row",
                     *[c for c in cols if c not in ("profile_url", "source_file")])
    return profiles.dedupe_keep_first(p, ["profile_url"], ["source_file", "__file", "__row"]).drop("__file", "__row")


_CONSOLIDATED = ("name", "position", "current_company_name", "experience", "education")


def _render_consolidated(first: DataFrame) -> DataFrame:
    return first.select(
        "profile_url", "name", "position", "current_company_name",
        profiles.render_experience("experience").alias("experience_text"),
        profiles.render_education("education").alias("education_text"),
    )


def profile_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per profile URL (first arrival) with readable section text."""
    return _render_consolidated(first_profiles(spark, tables_dir, _CONSOLIDATED))


def consolidate_profile_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """The same consolidation read straight from CSV export files.

    Files with different headers are read per header; unreadable files are
    skipped; each row records its file.  Arrival is the file name, then the
    row's position in the file (a multi-line CSV file is read by one task,
    in order, so a per-task increasing id keeps that position).
    """
    rows = read_exports(spark, pattern)[0].withColumn("__row", F.monotonically_increasing_id())
    rows = rows.select("profile_url", "source_file", "__row",
                       *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in _CONSOLIDATED])
    first = profiles.dedupe_keep_first(rows.where(F.col("profile_url").isNotNull()), ["profile_url"],
                                       ["source_file", "__row"])
    return _render_consolidated(first)


def profile_section_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile (first arrival per URL) with all ten sections as labelled
    text, one ``<section>_text`` column each."""
    first = first_profiles(spark, tables_dir, ("name",) + profiles.ALL_SECTIONS)
    return first.select("profile_url", "source_file", "name", *[
        profiles.render_section(s, s).alias(f"{s}_text") for s in profiles.ALL_SECTIONS])


def profile_compact_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile row with its seven exported sections as compact lines."""
    p = read_table(spark, tables_dir, "profiles")
    return p.select("profile_url", "source_file", *[
        profiles.compact_section(s, s).alias(f"{s}_lines") for s in profiles.COMPACT_ORDER])


def profile_compact_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experience and education as one bar-separated line per entry."""
    p = read_table(spark, tables_dir, "profiles")
    return p.select(
        "profile_url", "source_file",
        profiles.compact_experience("experience").alias("experience_lines"),
        profiles.compact_education("education").alias("education_lines"),
    )


def profile_career_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education sections as typed structs with unknown years marked."""
    p = read_table(spark, tables_dir, "profiles")
    return p.select("profile_url", "source_file", profiles.career_education("education").alias("education"))


def _export_and_known_ids(spark: SparkSession, tables_dir: str):
    p = read_table(spark, tables_dir, "profiles")
    known = p.select(utrim("profile_num_id").alias("profile_id")).where(F.col("profile_id").isNotNull()).distinct()
    export = p.select("source_file", cleaning.normalise_id_text("id").alias("profile_id")) \
        .where(F.col("profile_id").isNotNull())
    return export, known


def missing_profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, the normalised profile ids the store lacks."""
    export, known = _export_and_known_ids(spark, tables_dir)
    return cleaning.missing_ids_by_file(export, known, "profile_id")


_EXPORT_IDS_SQL = f"""
known AS (SELECT DISTINCT regexp_replace(profile_num_id, '{_T}', '', 'g') AS profile_id
          FROM profiles WHERE profile_num_id IS NOT NULL),
parsed AS (SELECT source_file, TRY_CAST(regexp_replace(id, '{_T}', '', 'g') AS DECIMAL(38, 8)) AS d FROM profiles),
export AS (SELECT DISTINCT source_file, CAST(CAST(d AS DECIMAL(38, 0)) AS VARCHAR) AS profile_id
           FROM parsed WHERE d IS NOT NULL AND d = floor(d))"""

MISSING_PROFILE_IDS_SQL = f"""
WITH {_EXPORT_IDS_SQL}
SELECT source_file, profile_id FROM export WHERE profile_id NOT IN (SELECT profile_id FROM known)
"""


def profile_id_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of distinct export ids found and missing in the profile store."""
    export, known = _export_and_known_ids(spark, tables_dir)
    return cleaning.reconcile_keys(export, known, "profile_id")


PROFILE_ID_RECONCILIATION_SQL = f"""
WITH {_EXPORT_IDS_SQL},
ids AS (SELECT DISTINCT profile_id FROM export)
SELECT count(*) AS total_ids,
       count(*) FILTER (WHERE profile_id IN (SELECT profile_id FROM known)) AS found_ids,
       count(*) FILTER (WHERE profile_id NOT IN (SELECT profile_id FROM known)) AS missing_ids
FROM ids
"""


# -- scholar records ---------------------------------------------------------

def _validated(spark: SparkSession, tables_dir: str, as_of: dt.datetime):
    s = cleaning.clean_records(read_table(spark, tables_dir, "scholars"))
    valid, invalid = cleaning.validate_records(s, ["id", "derived_teacher_name", "school_name"], "email")
    invalid = invalid.select("id", "failed_rules")
    out = cleaning.derive_record_fields(valid, "derived_teacher_name", F.lit(as_of).cast("timestamp"))
    out = out.select("id", "derived_teacher_name", "email", "name_length", "version", "processed_at", "is_valid")
    return out, invalid


def record_cleaning_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned, validated and transformed scholar records (valid rows only)."""
    out, _ = _validated(spark, tables_dir, as_of)
    return out


def record_cleaning_rejects(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scholar records that fail validation, with the rules they break."""
    _, invalid = _validated(spark, tables_dir, as_of)
    return invalid


def record_cleaning_report(
    spark: SparkSession, tables_dir: str, out_path: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> dict:
    """Run the record pipeline into ``out_path`` and report the counts fetched,
    valid and stored, gathered by observed metrics during the write."""
    from pyspark.sql import Observation

    s = read_table(spark, tables_dir, "scholars")
    fetched = Observation("fetched")
    s = s.observe(fetched, F.count(F.lit(1)).alias("rows"))
    cleaned = cleaning.clean_records(s).withColumn(
        "failed_rules", cleaning.failed_rules(["id", "derived_teacher_name", "school_name"], "email")
    )
    stored = Observation("stored")
    valid = cleaning.derive_record_fields(
        cleaned.where(F.size("failed_rules") == 0), "derived_teacher_name", F.lit(as_of).cast("timestamp")
    ).select("id", "derived_teacher_name", "email", "name_length", "version", "processed_at", "is_valid")
    valid.observe(stored, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{out_path}/valid")
    cleaned.where(F.size("failed_rules") > 0).select("id", "failed_rules").write.parquet(f"{out_path}/invalid")
    n_stored = stored.get["rows"]
    return {"fetched": fetched.get["rows"], "valid": n_stored, "stored": n_stored}


RECORD_CLEANING_RUN_SQL = f"""
WITH c AS (
  SELECT id, regexp_replace(derived_teacher_name, '{_T}', '', 'g') AS derived_teacher_name,
         regexp_replace(school_name, '{_T}', '', 'g') AS school_name,
         regexp_replace(email, '{_T}', '', 'g') AS email, is_valid
  FROM scholars
)
SELECT id, derived_teacher_name, email, CAST(length(derived_teacher_name) AS INTEGER) AS name_length,
       1 AS version, TIMESTAMP '2026-01-01 00:00:00' AS processed_at, coalesce(is_valid, false) AS is_valid
FROM c
WHERE id IS NOT NULL AND id <> 0
  AND coalesce(derived_teacher_name, '') <> '' AND coalesce(school_name, '') <> ''
  AND (email IS NULL OR (contains(email, '@') AND contains(email, '.')))
"""


def valid_scholar_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scholars joined to their crawled pages by raw id."""
    s = read_table(spark, tables_dir, "scholars").where(F.col("is_valid") == F.lit(True))
    c = read_table(spark, tables_dir, "candidates")
    j = s.select(F.col("id").alias("scholar_id"), "teacher_id", "derived_teacher_name", "raw_data_id").join(
        c.select(F.col("id").alias("candidate_id"), "link", "raw_data_id"), "raw_data_id"
    )
    return j.select("scholar_id", "teacher_id", "derived_teacher_name", "candidate_id", "link")


VALID_SCHOLAR_LINKS_SQL = """
SELECT s.id AS scholar_id, s.teacher_id, s.derived_teacher_name, c.id AS candidate_id, c.link
FROM scholars s JOIN candidates c ON s.raw_data_id = c.raw_data_id WHERE s.is_valid
"""


def profile_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web search list: name, school, a site restriction where the school's
    e-mail domain is known, and excluded document types, URL-encoded."""
    s = read_table(spark, tables_dir, "scholars")
    email = utrim("email")
    domains = (
        s.where(email.rlike(r"^[^@]*@[^@]*\.[^@]*$") & F.col("school_name").isNotNull())
        .select("school_name", F.lower(F.substring_index(email, "@", -1)).alias("domain"))
        .groupBy("school_name", "domain").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("school_name").agg(F.min_by("domain", F.struct(-F.col("n"), F.col("domain"))).alias("domain"))
    )
    named = s.where(~is_blank("derived_teacher_name")).join(domains, "school_name", "left")
    excluded = " ".join(f"-filetype:{t}" for t in EXCLUDED_FILE_TYPES)
    parts = [utrim("derived_teacher_name"), utrim("school_name"),
             F.concat(F.lit("site:"), F.col("domain")), F.lit(excluded)]
    query = F.concat_ws(" ", *[F.when(F.coalesce(p, F.lit("")) != "", p) for p in parts])
    return named.select("id", "teacher_id", query.alias("query"), F.url_encode(query).alias("url"))


def candidate_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable text of crawled candidate pages."""
    c = read_table(spark, tables_dir, "candidates")
    return c.select("id", strip_markup("html_info").alias("text"))


CANDIDATE_PAGE_TEXT_SQL = f"""
SELECT id, regexp_replace(regexp_replace(regexp_replace(
         replace(replace(replace(replace(replace(replace(
           regexp_replace(coalesce(html_info, ''), '<(=\\s*"[^"]*"|=\\s*''[^'']*''|[^<>])*>', '\n', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&'),
         '[\\x{{00}}-\\x{{09}}\\x{{0B}}-\\x{{1F}}\\x{{7F}}-\\x{{9F}}]', '', 'g'),
         '\n{WS_CLASS}*\n', '\n\n', 'g'),
       '{_T}', '', 'g') AS text
FROM candidates
"""


def candidate_html_skeleton(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled pages reduced to their tag skeleton with text."""
    c = read_table(spark, tables_dir, "candidates")
    return c.select("id", html_skeleton("html_info").alias("skeleton"))


def name_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scholar names without bracketed parts or accents, with script flags."""
    s = read_table(spark, tables_dir, "scholars")
    clean = normalise_name("derived_teacher_name")
    return s.select("id", clean.alias("clean_name")).select(
        "id", "clean_name", has_han("clean_name").alias("has_han"), has_latin("clean_name").alias("has_latin")
    )


SCHOLAR_REPORT_RECORDS_SQL = f"""
WITH r AS (SELECT *, regexp_replace(research_direction, '{_T}', '', 'g') AS t FROM roster_rows)
SELECT source_file, row_num, coalesce(teacher_name, '') AS name,
       coalesce(regexp_replace(normalized_title, '{_T}', '', 'g'), '') AS title,
       CASE WHEN research_direction IS NULL THEN []::VARCHAR[]
            WHEN starts_with(t, '[') AND json_valid(t) AND json_type(t) = 'ARRAY' THEN from_json(t, '["VARCHAR"]')
            ELSE list_filter(list_transform(regexp_split_to_array(research_direction, '[,;]'),
                   lambda e: regexp_replace(e, '{_T}', '', 'g')), lambda e: e <> '') END AS research_items,
       {{'total_times_cited': 0::BIGINT, 'h_index': 0::INTEGER, 'i10_index': 0::INTEGER}} AS citations
FROM r
"""

PROFILE_CAREER_HISTORY_SQL = f"""
WITH p AS (SELECT *, regexp_replace(education, '{_T}', '', 'g') AS t FROM profiles)
SELECT profile_url, source_file,
  CASE WHEN starts_with(t, '[') AND json_valid(t) AND json_type(t) = 'ARRAY' THEN list_transform(
         from_json(t, '[{{"title":"VARCHAR","degree":"VARCHAR","field":"VARCHAR","start_year":"VARCHAR","end_year":"VARCHAR"}}]'),
         lambda e: {{'school': coalesce(e.title, ''), 'degree': coalesce(e.degree, ''), 'field': coalesce(e.field, ''),
                    'start_year': CASE WHEN coalesce(regexp_replace(e.start_year, '{_T}', '', 'g'), '') = ''
                                       THEN 'unknown' ELSE e.start_year END,
                    'end_year': CASE WHEN coalesce(regexp_replace(e.end_year, '{_T}', '', 'g'), '') = ''
                                     THEN 'unknown' ELSE e.end_year END}})
       ELSE [] END AS education
FROM p
"""

NAME_NORMALISATION_SQL = f"""
WITH n AS (SELECT id, derived_teacher_name AS s FROM scholars),
p AS (
  SELECT id, s, regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(s,
      '[(（][^()（）]*[)）]', '', 'g'), '[(（][^()（）]*[)）]', '', 'g'), '[(（][^()（）]*[)）]', '', 'g'),
      '[(（][^()（）]*[)）]', '', 'g'), '[(（][^()（）]*[)）]', '', 'g'),
    '[(（].*$', '') AS t
  FROM n
),
c AS (
  SELECT id, regexp_replace(regexp_replace(strip_accents(t), '{WS_CLASS}+', ' ', 'g'), '{_T}', '', 'g') AS clean_name
  FROM p
)
SELECT id, clean_name,
       coalesce(regexp_matches(clean_name, '[\\x{{4E00}}-\\x{{9FFF}}]'), false) AS has_han,
       coalesce(regexp_matches(clean_name, '[A-Za-z]'), false) AS has_latin
FROM c
"""

_SKELETON_TAG = r"^<\s*(/?)\s*([A-Za-z][A-Za-z0-9:_-]*)[^>]*>$"

CANDIDATE_HTML_SKELETON_SQL = f"""
WITH s AS (
  SELECT id, html_info AS h,
    regexp_replace(regexp_replace(regexp_replace(html_info,
      '(?s)<!--.*?(?:-->|\\z)', '', 'g'),
      '(?is)<script\\b[^>]*>.*?(?:</script\\s*>|\\z)', '', 'g'),
      '(?is)<style\\b[^>]*>.*?(?:</style\\s*>|\\z)', '', 'g') AS t
  FROM candidates
)
SELECT id, CASE WHEN h IS NULL OR regexp_replace(h, '{_T}', '', 'g') = 'error' THEN '' ELSE
  regexp_replace(array_to_string(list_transform(regexp_extract_all(t, '<[^<>]*>|[^<]+|<'),
    lambda tok: CASE WHEN regexp_matches(tok, '{_SKELETON_TAG}')
                     THEN '<' || regexp_extract(tok, '{_SKELETON_TAG}', 1) || lower(regexp_extract(tok, '{_SKELETON_TAG}', 2)) || '>'
                     WHEN regexp_matches(tok, '^<[!?]') THEN '' ELSE tok END), ''),
    '>{WS_CLASS}+<', '><', 'g') END AS skeleton
FROM s
"""

PROFILE_SEARCH_QUERIES_SQL = f"""
WITH e AS (
  SELECT school_name, lower(split_part(regexp_replace(email, '{_T}', '', 'g'), '@', 2)) AS domain
  FROM scholars
  WHERE school_name IS NOT NULL AND regexp_matches(regexp_replace(email, '{_T}', '', 'g'), '^[^@]*@[^@]*\\.[^@]*$')
),
d AS (
  SELECT school_name, arg_min(domain, (-n, domain)) AS domain
  FROM (SELECT school_name, domain, count(*) AS n FROM e GROUP BY 1, 2) GROUP BY school_name
),
q AS (
  SELECT s.id, s.teacher_id, concat_ws(' ',
      nullif(regexp_replace(s.derived_teacher_name, '{_T}', '', 'g'), ''),
      nullif(regexp_replace(s.school_name, '{_T}', '', 'g'), ''),
      'site:' || d.domain,
      '{" ".join(f"-filetype:{t}" for t in EXCLUDED_FILE_TYPES)}') AS query
  FROM scholars s LEFT JOIN d ON s.school_name = d.school_name
  WHERE coalesce(regexp_replace(s.derived_teacher_name, '{_T}', '', 'g'), '') <> ''
)
SELECT id, teacher_id, query,
       replace(replace(replace(url_encode(query), '%20', '+'), '%2A', '*'), '~', '%7E') AS url
FROM q
"""


def _nonblank_sql(x: str) -> str:
    return f"coalesce(regexp_replace({x}, '{_T}', '', 'g'), '') <> ''"


_EXPERIENCE_JSON = ('[{"company":"VARCHAR","positions":[{"title":"VARCHAR","start_date":"VARCHAR",'
                    '"end_date":"VARCHAR","location":"VARCHAR"}]}]')
_EDUCATION_JSON = '[{"title":"VARCHAR","degree":"VARCHAR","field":"VARCHAR","start_year":"VARCHAR","end_year":"VARCHAR"}]'

PROFILE_COMPACT_EXPORT_SQL = f"""
WITH p AS (
  SELECT *, regexp_replace(experience, '{_T}', '', 'g') AS xt, regexp_replace(education, '{_T}', '', 'g') AS et
  FROM profiles
)
SELECT profile_url, source_file,
  CASE WHEN starts_with(xt, '[') AND json_valid(xt) THEN array_to_string(flatten(list_transform(
    from_json(xt, '{_EXPERIENCE_JSON}'),
    lambda j: list_transform(coalesce(j.positions, []), lambda q: concat_ws(' | ',
      coalesce(j.company, ''), coalesce(q.title, ''),
      CASE WHEN {_nonblank_sql('q.start_date')} OR {_nonblank_sql('q.end_date')}
           THEN coalesce(q.start_date, '') || ' - ' || coalesce(q.end_date, '') END,
      CASE WHEN {_nonblank_sql('q.location')} THEN q.location END)))), chr(10))
  ELSE '' END AS experience_lines,
  CASE WHEN starts_with(et, '[') AND json_valid(et) THEN array_to_string(list_transform(
    from_json(et, '{_EDUCATION_JSON}'),
    lambda e: concat_ws(' | ', coalesce(e.title, ''), coalesce(e.degree, ''),
      CASE WHEN {_nonblank_sql('e.field')} THEN e.field END,
      CASE WHEN {_nonblank_sql('e.start_year')} OR {_nonblank_sql('e.end_year')}
           THEN coalesce(e.start_year, '') || '-' || CASE WHEN {_nonblank_sql('e.end_year')} THEN e.end_year
                                                          ELSE 'to date' END END)), chr(10))
  ELSE '' END AS education_lines
FROM p
"""
