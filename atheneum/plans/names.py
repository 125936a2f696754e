"""Named person-name jobs: variants, author linkage and name grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.markup import strip_markup
from atheneum.functions.text import lower_keys, split_list, utrim
from atheneum.operators import biblio, names
from atheneum.sources.tables import read_table


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All spelling variants of each distinct scholar name."""
    s = read_table(spark, tables_dir, "scholars")
    return names.name_variant_table(s, "derived_teacher_name")


def _author_organisations(papers: DataFrame) -> DataFrame:
    """(paper_id, author, organisation, org_key): each author with the short
    organisation name its address maps to, from one pass over the papers."""
    per_block = papers.select(
        F.col("id").alias("paper_id"), biblio.address_map().alias("amap"),
        F.explode(biblio.address_block_array("addresses")).alias("b"),
    ).select("paper_id", F.try_element_at(F.col("amap"), F.col("b.institution")).alias("organisation"),
             F.col("b.authors").alias("authors"))
    return per_block.select(
        "paper_id", F.explode(F.array_distinct("authors")).alias("author"), "organisation",
        F.lower(utrim("organisation")).alias("org_key"),
    ).where(F.col("org_key").isNotNull() & (F.col("org_key") != "")).distinct()


def author_scholar_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paper authors linked to scholars of the same organisation whose name
    variants intersect with theirs."""
    papers = read_table(spark, tables_dir, "papers")
    scholars = read_table(spark, tables_dir, "scholars").select(
        F.col("id").alias("scholar_id"), "teacher_id", "derived_teacher_name",
        F.lower(utrim("school_name_en")).alias("org_key"),
    ).where(F.col("org_key").isNotNull() & F.col("derived_teacher_name").isNotNull())
    authors = _author_organisations(papers)
    pairs = names.name_match_join(authors, scholars, "author", "derived_teacher_name", "org_key")
    return (
        authors.join(pairs, ["author", "org_key"])
        .join(scholars, ["derived_teacher_name", "org_key"])
        .select("paper_id", "author", "organisation", "scholar_id", "teacher_id", "derived_teacher_name")
    )


def papers_by_author_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers with an author among a scholar's name variants and an
    affiliation among the scholar's school names, for all scholars at once.

    Each side keeps only the authors and affiliations that match some
    scholar at all; the paper's matched authors and matched affiliations
    then meet the scholars on the composite key (variant, affiliation), so
    a short common variant never pairs papers with scholars of other
    organisations.
    """
    papers = read_table(spark, tables_dir, "papers")
    scholars = read_table(spark, tables_dir, "scholars")
    variants = names.name_variant_table(scholars, "derived_teacher_name")
    scholar_affs = scholars.select(
        F.col("id").alias("scholar_id"), F.col("derived_teacher_name").alias("name"),
        F.explode(F.array_distinct(F.array_compact(F.array(
            F.lower(utrim("school_name_en")), F.lower(utrim("school_name")))))).alias("aff"),
    )
    people = scholar_affs.join(variants, "name").select("scholar_id", "variant", "aff")
    paper_authors = papers.select(
        F.col("id").alias("paper_id"),
        F.explode(F.array_distinct(F.transform(split_list("author_list"), lambda a: F.lower(a)))).alias("variant"),
    ).join(people.select("variant").distinct().hint("merge"), "variant", "left_semi")
    paper_affs = papers.select(
        F.col("id").alias("paper_id"), F.explode(lower_keys("affiliations")).alias("aff"),
    ).join(people.select("aff").distinct().hint("merge"), "aff", "left_semi")
    matched = paper_authors.join(paper_affs, "paper_id").join(people, ["variant", "aff"])
    return matched.select("scholar_id", "paper_id").distinct()


def page_name(html: str = "html_info"):
    """The person name a crawled page shows: the text of its first <h1>."""
    h1 = F.regexp_extract(F.col(html), r"(?is)<h1[^>]*>(.*?)</h1>", 1)
    text = utrim(strip_markup(h1))
    return F.when(F.coalesce(text, F.lit("")) != "", text)


def scholar_candidate_name_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade each candidate page's name against the stored scholar name:
    1 equal, 2 variants intersect, 0 otherwise."""
    c = read_table(spark, tables_dir, "candidates").select(
        "id", "teacher_id", "teacher_name", page_name().alias("page_name")
    )
    all_names = c.select(F.col("teacher_name").alias("n")).unionByName(c.select(F.col("page_name").alias("n")))
    v = names.name_key_table(all_names, "n")
    graded = (
        c.join(v.toDF("teacher_name", "va"), "teacher_name", "left")
        .join(v.toDF("page_name", "vb"), "page_name", "left")
    )
    return graded.select(
        "id", "teacher_id", "teacher_name", "page_name",
        names.grade_names("teacher_name", "page_name", "va", "vb").alias("grade"),
    )
