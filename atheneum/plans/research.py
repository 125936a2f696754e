"""Named jobs on who publishes what together, and on repeated papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.text import lower_keys
from atheneum.operators.biblio import publication_year
from atheneum.operators.cleaning import skip_processed
from atheneum.operators.patents import applicant_pieces
from atheneum.sources.tables import path_exists, read_table


def organisation_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many papers every two organisations share, with the first and last year."""
    papers = read_table(spark, tables_dir, "papers").select(
        publication_year("publication_date").alias("year"), F.array_sort(lower_keys("affiliations")).alias("keys")
    )
    firsts = papers.select("year", "keys", F.posexplode("keys").alias("at", "organisation_a"))
    later = F.slice("keys", F.col("at") + 2, F.size("keys"))
    pairs = firsts.select("organisation_a", F.explode(later).alias("organisation_b"), "year")
    return pairs.groupBy("organisation_a", "organisation_b").agg(
        F.count("*").alias("paper_count"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def company_research_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents and papers of every company that has applied for a patent."""
    companies = F.explode(F.array_distinct(F.transform(applicant_pieces(), F.lower)))
    patents = read_table(spark, tables_dir, "patents").select("patent_id", "is_valid", companies.alias("company"))
    once = patents.groupBy("company", "patent_id").agg(F.max(F.coalesce(F.col("is_valid") == 1, F.lit(False))).alias("valid"))
    applied = once.groupBy("company").agg(F.count("*").alias("patent_count"), F.count_if("valid").alias("valid_patent_count"))
    papers = read_table(spark, tables_dir, "papers").select(
        "paper_source", publication_year("publication_date").alias("year"), F.explode(lower_keys("affiliations")).alias("company")
    )
    # journals first, so a large company's papers are counted before they meet
    by_journal = papers.groupBy("company", "paper_source").agg(F.count("*").alias("n"), F.max("year").alias("year"))
    published = by_journal.groupBy("company").agg(
        F.sum("n").alias("papers"), F.count("paper_source").alias("journals"), F.max("year").alias("last_paper_year")
    )
    return applied.join(published, "company", "left").select(
        "company", "patent_count", "valid_patent_count",
        F.coalesce("papers", F.lit(0)).cast("long").alias("paper_count"),
        F.coalesce("journals", F.lit(0)).cast("long").alias("journal_count"), "last_paper_year",
    )


def _content_key(papers: DataFrame) -> F.Column:
    """Digest of all columns but the id; NULL differs from an empty text."""
    content = F.struct(*[c for c in papers.columns if c != "id"])
    return F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)


def paper_copy_consolidation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every set of papers that differ in nothing but their id."""
    papers = read_table(spark, tables_dir, "papers")
    # only ids and digests are shuffled, not the papers' texts
    sets = papers.select("id", _content_key(papers).alias("key")).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return sets.select(
        F.get("ids", F.lit(0)).alias("id"), F.size("ids").cast("long").alias("copy_count"),
        F.slice("ids", 2, F.greatest(F.size("ids"), F.lit(1))).alias("replaced_ids"),
    )


PAPER_COPY_CONSOLIDATION_SQL = """
SELECT min(id) AS id, count(*) AS copy_count, list_sort(list(id))[2:] AS replaced_ids FROM papers
GROUP BY title, paper_source, data_source_id, doi, author_list, affiliations, email_addresses, addresses, research_area,
  keywords, keywords_plus, reprint_addresses, publication_date, addr_affi_mapping
"""


def write_consolidated_papers(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the papers that consolidation keeps, with all their columns."""
    papers = read_table(spark, tables_dir, "papers")
    papers.join(paper_copy_consolidation(spark, tables_dir), "id", "left_semi").write.parquet(path)


LEDGER_KEYS = ("paper_id", "author")


def extend_ledger(pairs: DataFrame, path: str, run: int) -> DataFrame:
    """Enter the pairs that the ledger at ``path`` lacks as those of ``run``; returns the new ones.

    The ledger has one folder for each run, so a run that was cut short is simply
    repeated.  A ledger that exists but can't be read stops the run.
    """
    spark = pairs.sparkSession
    new = pairs.select(*LEDGER_KEYS).distinct()
    if path_exists(spark, path):
        ledger = spark.read.parquet(path)
        new = skip_processed(new, ledger.where(F.col("run") != run), LEDGER_KEYS)
    here = f"{path}/run={run}"
    new.write.mode("overwrite").parquet(here)
    return spark.read.parquet(here)
