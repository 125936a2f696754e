"""Raw rows shaped into keyed search documents, one ``select`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import json_string_array, lower_keys, ranking_bound, split_list, utrim

PAPER_LIST_FIELDS = ("author_list", "affiliations", "email_addresses", "research_area", "keywords", "keywords_plus")


def paper_documents(papers: DataFrame, split: bool = True) -> DataFrame:
    """Paper documents keyed by id.

    With ``split`` the six list fields become arrays and ``affiliations_key``
    holds the lower-cased distinct affiliations; without it authors and
    affiliations stay text and only keywords are split.
    """
    if split:
        return papers.select(
            "id", "title", "paper_source", "data_source_id", "doi",
            split_list("author_list").alias("author_list"),
            split_list("affiliations").alias("affiliations"),
            lower_keys("affiliations").alias("affiliations_key"),
            split_list("email_addresses").alias("email_addresses"),
            "addresses",
            split_list("research_area").alias("research_area"),
            split_list("keywords").alias("keywords"),
            split_list("keywords_plus").alias("keywords_plus"),
            "reprint_addresses", "publication_date",
        )
    return papers.select(
        "id", "title", "paper_source", "doi", "author_list", "affiliations",
        split_list("keywords").alias("keywords"), "publication_date",
    )


def patent_documents(patents: DataFrame) -> DataFrame:
    """Patent documents: tokenised, lower-cased inventors and applicants."""
    def tokens(c: str):
        return F.transform(split_list(c, "[,;]"), lambda x: F.lower(x))

    return patents.select(
        "patent_id", "title", "abstract",
        tokens("inventor").alias("inventors"),
        "application_number",
        tokens("applicant").alias("applicants"),
        "data_source",
        F.coalesce(F.col("is_valid") == 1, F.lit(False)).alias("is_valid"),
    )


def default_title(title: str, phd_flag: str, phd: str = "phd", other: str = "other"):
    t = utrim(title)
    return F.when(F.coalesce(t, F.lit("")) == "", F.when(F.col(phd_flag) == 1, F.lit(phd)).otherwise(F.lit(other))) \
        .otherwise(t)


def scholar_documents(scholars: DataFrame) -> DataFrame:
    """Scholar search documents from the wide scholar rows."""
    return scholars.select(
        "id", "teacher_id", "school_name", "derived_teacher_name", "email",
        json_string_array("research_area").alias("research_area"),
        json_string_array("famous_titles").alias("famous_titles"),
        json_string_array("paper_l1_domains").alias("paper_l1_domains"),
        split_list("first_level", ",").alias("first_level"),
        split_list("second_level", ",").alias("second_level"),
        "ranking",
        ranking_bound("ranking").alias("ranking_bound"),
        default_title("normalized_title", "is_phd").alias("title"),
        "is_valid",
    )
