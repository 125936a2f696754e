"""Jobs that publish lasting tables: exports gathered into one table, papers by organisation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.json_keys import camel_json
from atheneum.functions.text import is_json, utrim
from atheneum.operators import biblio
from atheneum.plans.bibliometrics import AFFILIATION_KEYS_SQL
from atheneum.session import fresh_folder
from atheneum.sources.catalog import create_table, publish, replace_part
from atheneum.sources.exports import read_exports
from atheneum.sources.tables import read_table

PROFILE_COLUMNS = (
    "source_file string, id string, profile_url string, name string, city string, about string, experience string"
)
ORGANISATION_COLUMNS = "organisation string, paper_id bigint, title string, paper_source string, part string"
DEFAULT_ORGANISATION = "zentrix co., ltd."
JSON_SECTIONS = {
    "currentCompany": "current_company",
    "experience": "experience",
    "education": "education",
    "certifications": "certifications",
    "publications": "publications",
    "patents": "patents",
    "projects": "projects",
    "honorsAndAwards": "honors_and_awards",
    "organizations": "organizations",
    "volunteerExperience": "volunteer_experience",
}


def _new_table(spark: SparkSession, kind: str, columns: str, parts: tuple[str, ...] = ()) -> str:
    """Declare a table of its own in the shared folder, for a caller that names none."""
    name = f"{kind}_{uuid.uuid4().hex}"
    create_table(spark, name, columns, fresh_folder(spark, kind), parts)
    return name


def publish_profile_exports(spark: SparkSession, pattern: str, table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish all profile exports that match ``pattern`` as one table with declared columns.

    Returns the table and the files left out, each with its problem.  Exports may list
    their columns in any order and lack some; values stay text, exactly as exported.
    """
    rows, problems = read_exports(spark, pattern)
    table = table or _new_table(spark, "profile_exports", PROFILE_COLUMNS)
    publish(rows, table)
    return spark.table(table), problems


def _organisation_rows(papers: DataFrame) -> DataFrame:
    keys = papers.select(F.explode(biblio.lower_keys("affiliations")).alias("organisation"), F.col("id").alias("paper_id"), "title", "paper_source")
    # names may hold any character and be longer than a folder's name can be
    return keys.withColumn("part", F.md5("organisation"))


def publish_papers_by_organisation(spark: SparkSession, papers: DataFrame, table: str | None = None) -> str:
    """Publish one row per paper and organisation, one part for each organisation; returns the table's name."""
    table = table or _new_table(spark, "organisation_papers", ORGANISATION_COLUMNS, ("part",))
    publish(_organisation_rows(papers), table)
    return table


def refresh_organisation(spark: SparkSession, papers: DataFrame, table: str, organisation: str) -> None:
    """Replace one organisation's part by its papers without re-imported copies (the smallest id stays).

    Case is ignored.  Papers are copies if all columns but the id are equal or NULL in both.
    """
    key = F.lower(F.lit(organisation))
    own = papers.where(F.array_contains(biblio.lower_keys("affiliations"), key))
    single = own.groupBy([c for c in papers.columns if c != "id"]).agg(F.min("id").alias("id"))
    rows = _organisation_rows(single).where(F.col("organisation") == key).drop("part")
    part = spark.range(1).select(F.md5(key)).first()[0]
    replace_part(rows, table, "part", part)


def organisation_part_refresh(spark: SparkSession, tables_dir: str, organisation: str = DEFAULT_ORGANISATION) -> DataFrame:
    """All papers published by organisation, with one organisation's part refreshed to hold no copies."""
    papers = read_table(spark, tables_dir, "papers")
    table = publish_papers_by_organisation(spark, papers)
    refresh_organisation(spark, papers, table, organisation)
    return spark.table(table).drop("part")


ORGANISATION_PART_REFRESH_SQL = f"""
WITH {AFFILIATION_KEYS_SQL},
firsts AS (
  SELECT id, title, paper_source, min(id) OVER (PARTITION BY title, paper_source, data_source_id, doi, author_list,
    affiliations, email_addresses, addresses, research_area, keywords, keywords_plus, reprint_addresses,
    publication_date, addr_affi_mapping) AS first_id
  FROM papers
)
SELECT k.affiliation AS organisation, f.id AS paper_id, f.title, f.paper_source
FROM keys k JOIN firsts f ON f.id = k.id
WHERE k.affiliation <> '{DEFAULT_ORGANISATION}' OR f.id = f.first_id
"""


def profile_full_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile with all its JSON sections as one JSON text, keys in camel case.

    Fields that no schema declares stay.  Blank and malformed sections are null;
    ``malformed_profile_sections`` lists the latter.
    """
    fields = [F.concat(F.lit(f'"{name}":'), F.coalesce(camel_json(column), F.lit("null"))) for name, column in JSON_SECTIONS.items()]
    document = F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
    return read_table(spark, tables_dir, "profiles").select("source_file", "profile_url", document.alias("document"))


def malformed_profile_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source_file``, ``profile_url`` and ``section`` of every section that holds text but no JSON value."""
    broken = [F.when((utrim(column) != "") & ~is_json(column), F.lit(column)) for column in JSON_SECTIONS.values()]
    profiles = read_table(spark, tables_dir, "profiles")
    return profiles.select("source_file", "profile_url", F.explode(F.array_compact(F.array(*broken))).alias("section"))
