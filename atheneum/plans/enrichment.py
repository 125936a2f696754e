"""Named enrichment jobs: prompts built from the tables, answers from a
caller-supplied model (see ``operators.enrich``).

Every prompt starts with a ``Task:`` line naming what is asked, followed by
the data; replies are parsed strictly, and anything unparsable falls back
to the documented default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.markup import strip_markup
from atheneum.functions.text import split_list, utrim
from atheneum.operators import biblio, cleaning, enrich, names, reports
from atheneum.operators.enrich import Model
from atheneum.operators.placement import place
from atheneum.plans.cleaning import first_profiles
from atheneum.sources.tables import path_exists, read_table

TAXONOMY_LIMIT = 10_000


def _lines(*parts) -> F.Column:
    """One 'label: value' line per part."""
    return F.concat_ws("\n", *(
        F.concat(F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit(""))) for label, value in parts))


def _task(name: str, *parts) -> F.Column:
    """A prompt: 'Task: <name>' then one 'label: value' line per part."""
    return F.concat(F.lit(f"Task: {name}\n"), _lines(*parts))


def _choices(name: str, label: str, values: list[str]) -> str:
    """The start that all prompts of a task share: its name and the values to choose from."""
    return f"Task: {name}\n{label}: {'; '.join(values)}\n"


def _level_names(spark: SparkSession, tables_dir: str, level: int) -> list[str]:
    """Names of one taxonomy level.  The taxonomy is a reference table; the
    list is read with a hard size check before it enters any prompt."""
    d = read_table(spark, tables_dir, "domains").where(F.col("level") == level)
    rows = d.select("name").distinct().orderBy("name").limit(TAXONOMY_LIMIT + 1).collect()
    if len(rows) > TAXONOMY_LIMIT:
        raise ValueError("taxonomy level too large to list in a prompt")
    return [r[0] for r in rows]


def model_batch_inference(spark: SparkSession, tables_dir: str, model: Model, cache_path: str | None = None,
                          **kw) -> DataFrame:
    """One model answer per paper: a short topic label for its title."""
    papers = read_table(spark, tables_dir, "papers")
    prompt = _task("topic_label", ("Title", F.col("title")), ("Keywords", F.col("keywords")))
    out = enrich.batch_infer(papers.select("id", "title", "keywords"), prompt, model, cache_path, **kw)
    return out.select("id", F.col("response").alias("topic"), "model_error")


def company_papers(papers: DataFrame) -> DataFrame:
    return papers.where(F.size(biblio.default_company_keys()) > 0)


def enterprise_paper_domains(
    spark: SparkSession, tables_dir: str, model: Model, ledger_path: str | None = None,
    cache_path: str | None = None, **kw,
) -> DataFrame:
    """Relevance and business domains of company papers not yet analysed.

    The ledger (paper ids already analysed, empty results included) is
    anti-joined first; the new ids are appended after the answers are in.
    """
    papers = company_papers(read_table(spark, tables_dir, "papers")).select(
        "id", "title", "keywords", "research_area", "affiliations")
    if ledger_path is not None and path_exists(spark, ledger_path):
        ledger = spark.read.schema(papers.select("id").schema).parquet(ledger_path)
        papers = cleaning.skip_processed(papers, ledger, ["id"])
    domains = _level_names(spark, tables_dir, 1)
    prompt = _lines(
        ("Title", F.col("title")), ("Keywords", F.col("keywords")), ("Research area", F.col("research_area")))
    tagged = enrich.tag_with_labels(papers, prompt, domains, model, cache_path=cache_path,
                                    preamble=_choices("paper_domains", "Domains", domains), **kw)
    out = tagged.select("id", "relevant", F.col("labels").alias("domains"))
    if ledger_path is not None:
        out.select("id").write.mode("append").parquet(ledger_path)
    return out


def corporate_author_extraction(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Authors the model names as corporate, with the affiliation found at the
    same list position (authors and affiliations paired up to the shorter)."""
    papers = company_papers(read_table(spark, tables_dir, "papers")).select(
        "id", split_list("author_list").alias("authors"), split_list("affiliations").alias("affs"))
    n = F.least(F.size("authors"), F.size("affs"))
    pairs = F.slice(F.arrays_zip("authors", "affs"), 1, n)
    listing = F.array_join(F.transform(pairs, lambda p: F.concat(p["authors"], F.lit(" | "), p["affs"])), "\n")
    prompt = _task("corporate_authors", ("Pairs", listing))
    answered = enrich.batch_infer(papers.where(n > 0), prompt, model, **kw)
    named = F.from_json(answered["response"], "array<string>")
    picked = answered.select("id", "authors", "affs", F.explode(F.coalesce(named, F.array())).alias("author"))
    pos = F.array_position(F.slice("authors", 1, F.least(F.size("authors"), F.size("affs"))), F.col("author"))
    return picked.where(pos > 0).select(
        F.col("id").alias("paper_id"), "author", F.element_at("affs", pos.cast("int")).alias("affiliation")
    ).distinct()


def ai_profile_filter(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Profiles the model classifies as working in artificial intelligence."""
    p = first_profiles(spark, tables_dir, ("name", "position", "about", "skills", "current_company_name"))
    prompt = _task("ai_profile", ("Name", F.col("name")), ("Position", F.col("position")),
                   ("About", F.col("about")), ("Skills", F.col("skills")))
    return enrich.classify_filter(p, prompt, model, **kw).select("profile_url", "name", "position")


def journal_domain_tagging(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Relevance flag and domain list for each journal."""
    j = read_table(spark, tables_dir, "journals").groupBy("journal_name").agg(
        F.max("category").alias("category"), F.max("subclass").alias("subclass"))
    domains = _level_names(spark, tables_dir, 1)
    prompt = _lines(("Journal", F.col("journal_name")), ("Category", F.col("category")),
                    ("Subclass", F.col("subclass")))
    out = enrich.tag_with_labels(j, prompt, domains, model,
                                 preamble=_choices("journal_domains", "Domains", domains), **kw)
    return out.select("journal_name", "relevant", F.col("labels").alias("domains"))


def business_domain_subjects(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """For each level-1 domain, the level-2 subjects the model says support it
    (only listed subjects are kept; a failure gives [])."""
    d = read_table(spark, tables_dir, "domains").where(F.col("level") == 1).select(
        F.col("id").alias("domain_id"), F.col("name").alias("domain"))
    subjects = _level_names(spark, tables_dir, 2)
    out = enrich.batch_infer(d, _lines(("Domain", F.col("domain"))), model,
                             preamble=_choices("domain_subjects", "Subjects", subjects), **kw)
    chosen = F.from_json(out["response"], "array<string>")
    allowed = F.array(*[F.lit(s) for s in subjects]) if subjects else F.array().cast("array<string>")
    return out.select("domain_id", "domain", F.coalesce(
        F.array_sort(F.array_intersect(chosen, allowed)), F.array().cast("array<string>")).alias("subjects"))


def paper_subject_placement(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Where every paper belongs in the subject taxonomy: the ids from the root to the subject, and the last one's name."""
    papers = read_table(spark, tables_dir, "papers").select("id", "title", "keywords")
    domains = read_table(spark, tables_dir, "domains").select("id", "name", "parent")
    subject = _lines(("Title", F.col("title")), ("Keywords", F.col("keywords")))
    placed = place(papers, F.when(F.coalesce("title", "keywords").isNotNull(), subject), domains, "choose_subject", model, **kw)
    last = placed.withColumn("subject_id", F.get("path", F.size("path") - 1))
    named = domains.select(F.col("id").alias("subject_id"), F.col("name").alias("subject"))
    return last.join(named, "subject_id", "left").select("id", "path", "subject_id", "subject")


_PARTS = ("basics", "work", "education", "achievements")


def profile_enrichment(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Four extractions per profile merged with pass-through fields; a failed
    part takes its defaults and empty work or education is never sent."""
    p = first_profiles(spark, tables_dir, ("name", "city", "position", "about", "experience", "education",
                                           "honors_and_awards", "publications", "patents"))

    def nonempty(c: str) -> F.Column:
        return ~F.coalesce(utrim(c), F.lit("")).isin("", "[]", "{}", "null")

    asks = F.array_compact(F.array(
        F.struct(F.lit("basics").alias("part"), _task("profile_basics", ("Name", F.col("name")),
                 ("Position", F.col("position")), ("About", F.col("about")), ("City", F.col("city")))
                 .alias("prompt")),
        F.when(nonempty("experience"), F.struct(F.lit("work").alias("part"),
               _task("profile_work", ("Experience", F.col("experience"))).alias("prompt"))),
        F.when(nonempty("education"), F.struct(F.lit("education").alias("part"),
               _task("profile_education", ("Education", F.col("education"))).alias("prompt"))),
        F.struct(F.lit("achievements").alias("part"), _task("profile_achievements",
                 ("Honors", F.col("honors_and_awards")), ("Publications", F.col("publications")),
                 ("Patents", F.col("patents"))).alias("prompt")),
    ))
    exploded = p.select("profile_url", F.explode(asks).alias("a")).select("profile_url", "a.part", "a.prompt")
    answered = enrich.batch_infer(exploded, "prompt", model, **kw)
    wide = answered.groupBy("profile_url").pivot("part", list(_PARTS)).agg(F.first("response"))
    basics = F.from_json(F.col("basics"), "headline string, location string")
    work = F.from_json(F.col("work"), "current_company string, current_title string, years int")
    edu = F.from_json(F.col("education"), "highest_degree string, school string")
    ach = F.from_json(F.col("achievements"), "items array<string>")
    return p.select("profile_url", "name", "city").join(wide, "profile_url", "left").select(
        "profile_url", "name", "city",
        F.coalesce(basics["headline"], F.lit("")).alias("headline"),
        F.coalesce(work["current_company"], F.lit("")).alias("current_company"),
        F.coalesce(work["current_title"], F.lit("")).alias("current_title"),
        F.coalesce(work["years"], F.lit(0)).alias("years_experience"),
        F.coalesce(edu["highest_degree"], F.lit("")).alias("highest_degree"),
        F.coalesce(edu["school"], F.lit("")).alias("school"),
        F.coalesce(ach["items"], F.array().cast("array<string>")).alias("achievements"),
    )


TRANSLATE_PROMPT = "Task: translate_to_english\nReply with the translation between <t> and </t>.\nText: %s"


def profile_translation(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Profile text columns with an added ``<col>_translated`` each."""
    cols = ("position", "about", "city")
    p = read_table(spark, tables_dir, "profiles").select("profile_url", "source_file", *cols)
    return enrich.translate_values(p, cols, model, TRANSLATE_PROMPT, **kw)


def research_direction_translation(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Each research-direction item translated once, rejoined in order."""
    r = read_table(spark, tables_dir, "roster_rows").select("source_file", "row_num", "research_direction")
    items = r.select("source_file", "row_num",
                     F.posexplode(cleaning.parse_mixed_lists("research_direction")).alias("pos", "item"))
    done = enrich.translate_values(items, ["item"], model, TRANSLATE_PROMPT, **kw)
    joined = done.groupBy("source_file", "row_num").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "item_translated"))),
                                 lambda x: x["item_translated"]), ", ").alias("research_direction_translated"))
    return r.join(joined, ["source_file", "row_num"], "left").select(
        "source_file", "row_num", "research_direction",
        F.when(F.col("research_direction").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce("research_direction_translated", F.lit(""))).alias("research_direction_translated"),
    )


def page_profile_detection(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Whether each crawled page is a personal profile and whose (pages with
    little text are not sent and count as not a profile)."""
    c = read_table(spark, tables_dir, "candidates").select("id", "teacher_id", "html_info")
    worth, text = enrich.page_text_for_model(F.col("html_info"))
    sent = c.where(worth).withColumn("page", text)
    answered = enrich.batch_infer(sent, _task("profile_page", ("Page", F.col("page"))), model, **kw)
    reply = F.from_json(enrich.first_json_object("response"), "is_profile boolean, name string")
    judged = answered.select("id", F.coalesce(reply["is_profile"], F.lit(False)).alias("is_profile"),
                             reply["name"].alias("page_name"))
    return c.join(judged, "id", "left").select(
        "id", "teacher_id", F.coalesce("is_profile", F.lit(False)).alias("is_profile"), "page_name")


def same_person_judgement(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Whether a stored biography and a crawled page describe one person."""
    c = read_table(spark, tables_dir, "candidates").select(
        "id", "teacher_id", "teacher_name", "origin_description", "html_info")

    def clean(col: F.Column) -> F.Column:
        return F.replace(F.coalesce(col, F.lit("")), F.lit("?"), F.lit(""))

    prompt = _task("same_person", ("Name", F.col("teacher_name")),
                   ("Biography", clean(F.col("origin_description"))), ("Page", clean(strip_markup("html_info"))))
    out = enrich.batch_infer(c, prompt, model, **kw)
    return out.select("id", "teacher_id", F.coalesce(enrich.exact_verdict("response"), F.lit(False))
                      .alias("same_person"))


def profile_refresh(spark: SparkSession, tables_dir: str, model: Model, **kw) -> DataFrame:
    """Each valid scholar's current profile page: the best-ranked candidate
    that the model accepts as a profile of that person.  The name grade is
    recorded but does not decide.  No accepted page gives no row."""
    s = read_table(spark, tables_dir, "scholars").where(F.col("is_valid") == F.lit(True)).select(
        F.col("id").alias("scholar_id"), "raw_data_id", "derived_teacher_name")
    c = read_table(spark, tables_dir, "candidates").select(
        F.col("id").alias("candidate_id"), "teacher_id", "raw_data_id", "link", "rank")
    linked = s.join(c, "raw_data_id")
    detected = page_profile_detection(spark, tables_dir, model, **kw).select(
        F.col("id").alias("candidate_id"), "is_profile", "page_name")
    same = same_person_judgement(spark, tables_dir, model, **kw).select(
        F.col("id").alias("candidate_id"), "same_person")
    judged = linked.join(detected, "candidate_id", "left").join(same, "candidate_id", "left")
    v = names.name_key_table(
        judged.select(F.col("derived_teacher_name").alias("n")).unionByName(judged.select(F.col("page_name").alias("n"))), "n")
    graded = judged.join(v.withColumnRenamed("name", "derived_teacher_name").withColumnRenamed("keys", "va"),
                         "derived_teacher_name", "left") \
        .join(v.withColumnRenamed("name", "page_name").withColumnRenamed("keys", "vb"), "page_name", "left") \
        .withColumn("name_grade", names.grade_names("derived_teacher_name", "page_name", "va", "vb"))
    accepted = F.col("is_profile") & F.col("same_person")
    chosen = reports.first_accepted(graded, "scholar_id", [F.col("rank").asc_nulls_last(), F.col("candidate_id")], accepted)
    return chosen.select(
        "scholar_id", "teacher_id", "candidate_id", "link", "rank", "page_name", "name_grade")

