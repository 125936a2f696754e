"""Named jobs that turn raw profiles, resumes, pages and change logs into typed records."""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atheneum.functions.names import normalise_name
from atheneum.functions.text import is_blank, is_json, split_list, utrim
from atheneum.operators.cleaning import normalise_id_text
from atheneum.operators.linkage import components, link_by_shared_keys
from atheneum.operators.profiles import parse_section
from atheneum.plans.changes import APPLIED_FIELDS, BASE, DATABASE, base_table_events, change_events
from atheneum.sources.files import decode_pages
from atheneum.sources.tables import read_table
from atheneum.streaming.cdc import keyed_changes

RESUME_EDUCATION = (
    "array<struct<start_date:string,end_date:string,organization:string,department:string,city:string,"
    "degree:string,is_valid:string,is_from_orcid:string>>"
)
PROFILE_JOBS = "array<struct<company:string,title:string,location:string,start_date:string,end_date:string>>"


def candidate_page_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every fetched page, with the encoding that fits or why there is none."""
    fetched = read_table(spark, tables_dir, "page_fetches").select("candidate_id", "link", "status", "content")
    return decode_pages(fetched, "content", "status").drop("content")


def scholar_resume_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education and employment of every resume as nested records; missing dates are 'unknown'."""
    def date(c: Column) -> Column:
        return F.when(is_blank(c), F.lit("unknown")).otherwise(c)

    def text(c: Column, default: str = "") -> Column:
        return F.coalesce(c, F.lit(default))

    education = F.transform(parse_section("educations", RESUME_EDUCATION), lambda e: F.struct(
        date(e["start_date"]).alias("startDate"), date(e["end_date"]).alias("endDate"),
        *[text(e[c]).alias(c) for c in ("organization", "department", "city", "degree")],
        F.lower(text(e["is_valid"], "true")).alias("isValid"), F.lower(text(e["is_from_orcid"], "false")).alias("isFromOrcid"),
    ))
    employment = F.transform(split_list("employments", "[;；]"), lambda x: F.struct(
        x.alias("organization"), F.lit("").alias("roleTitle"), F.lit("true").alias("isValid"), F.lit("false").alias("isFromOrcid"),
    ))
    resumes = read_table(spark, tables_dir, "resumes")
    return resumes.select("resume_id", "teacher_id", education.alias("educations"), employment.alias("employments"))


def _is_object_array(c: Column) -> Column:
    """Whether a text is a JSON array that holds nothing but objects."""
    items = F.from_json(c, "array<string>", {"allowSingleQuotes": "false"})
    objects = F.from_json(c, "array<struct<__none:string>>", {"allowSingleQuotes": "false"})
    all_objects = F.forall(items, lambda x: F.coalesce(x.startswith("{"), F.lit(False))) & objects.isNotNull()
    return is_json(c) & c.startswith("[") & F.coalesce(all_objects, F.lit(False))


def profile_document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles as typed documents with their jobs; ``error_type`` says why a row is rejected."""
    jobs = utrim("experience")
    number = normalise_id_text("id").try_cast("long")
    error = (
        F.when(is_blank("id"), F.lit("missing_key")).when(number.isNull(), F.lit("bad_key"))
        .when(~is_blank("experience") & ~_is_object_array(jobs), F.lit("bad_json"))
    )
    rows = read_table(spark, tables_dir, "profiles").select("source_file", "profile_url", "experience", number.alias("profile_id"), error.alias("error_type"))
    held = F.transform(parse_section("experience", PROFILE_JOBS), lambda e: F.struct(
        e["company"].alias("company"), e["title"].alias("title"), e["location"].alias("location"),
        e["start_date"].alias("startDate"), e["end_date"].alias("endDate"),
    ))
    return rows.withColumn("experience", F.when(F.col("error_type").isNull(), held).otherwise(F.slice(held, 1, 0))).select(
        "source_file", "profile_url", "profile_id", "error_type", "experience"
    )


def write_profile_documents(loaded: DataFrame, documents_path: str, rejects_path: str) -> None:
    """Write conforming profiles as typed documents and the others, with their reason, as a table of rejects."""
    loaded.where("error_type is null").drop("error_type").write.parquet(documents_path)
    loaded.where("error_type is not null").drop("experience").write.parquet(rejects_path)


def roster_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows of one person, tied by teacher id or by name and school through any chain of rows."""
    def filled(c: Column) -> Column:
        return F.when(~is_blank(c), F.lower(utrim(c)))

    roster = read_table(spark, tables_dir, "roster_rows").select(
        F.struct("source_file", "row_num").alias("node"),
        F.when(~is_blank("teacher_id"), F.col("teacher_id")).alias("teacher_id"),
        filled(normalise_name("teacher_name")).alias("name"), filled(F.col("school_name")).alias("school"),
    )
    both = F.when(F.col("name").isNotNull() & F.col("school").isNotNull(), F.struct("name", "school"))
    links = link_by_shared_keys(roster, F.col("node"), [F.col("teacher_id"), both])
    labelled = roster.select("node").join(components(links), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labelled.groupBy("label").agg(F.count("*").alias("group_size"))
    return labelled.join(sizes, "label").select(
        "node.source_file", "node.row_num", F.col("label.source_file").alias("person_file"),
        F.col("label.row_num").alias("person_row"), "group_size",
    )


def scholar_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each scholar row has had, with the log positions between which it held."""
    events = base_table_events(change_events(spark, tables_dir, DATABASE, BASE))
    held = F.struct(*[F.try_element_at("after", F.lit(f)).alias(f) for f in APPLIED_FIELDS])
    changes = keyed_changes(events, "id").select("key", "seq", "row_pos", F.when(F.col("event_type") != "DELETE", held).alias("held"))
    in_order = Window.partitionBy("key").orderBy("seq", "row_pos")
    # a change that leaves the row as it was neither opens nor ends a version
    turns = changes.withColumn("before", F.lag("held").over(in_order)).where(~F.col("held").eqNullSafe(F.col("before")))
    versions = turns.withColumns({
        "to_seq": F.lead("seq").over(in_order), "version": F.count("held").over(in_order).cast("int"),
    }).where("held is not null")
    return versions.select(F.col("key").alias("id"), "version", "held.*", F.col("seq").alias("from_seq"), "to_seq")


def _xml_values(text: str | None) -> list[tuple[str, str]] | None:
    """(path, value) of every attribute and leaf text of a document; None if it is malformed."""
    try:
        root = ElementTree.fromstring(text or "")
    except (ElementTree.ParseError, ValueError):
        return None
    found, open_ = [], [(root, f"/{root.tag}[1]")]
    while open_:
        element, path = open_.pop()
        found += [(f"{path}/@{name}", value) for name, value in element.attrib.items()]
        if not len(element) and (element.text or "").strip():
            found.append((path, element.text.strip()))
        seen: dict[str, int] = {}
        for child in element:
            seen[child.tag] = seen.get(child.tag, 0) + 1
            open_.append((child, f"{path}/{child.tag}[{seen[child.tag]}]"))
    return found


def _parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    @F.pandas_udf("array<struct<path:string,value:string>>")
    def values(pages: pd.Series) -> pd.Series:
        return pages.map(_xml_values)

    pages = read_table(spark, tables_dir, "export_docs").select("doc_id", F.posexplode("pages").alias("at", "xml"))
    return pages.select("doc_id", (F.col("at") + 1).alias("page"), "xml", values("xml").alias("values"))


def xml_document_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every attribute and text of the exported XML pages."""
    return _parsed_pages(spark, tables_dir).select("doc_id", "page", F.explode("values").alias("v")).select("doc_id", "page", "v.*")


def malformed_xml_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that are there but can't be parsed."""
    return _parsed_pages(spark, tables_dir).where("xml is not null and values is null").select("doc_id", "page")
