"""Professional-profile sections: JSON text rendered as readable text or
parsed into typed structs, plus first-arrival de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.functions.markup import strip_markup
from atheneum.functions.text import col_of, is_json, utrim

POSITION = "struct<title:string,subtitle:string,location:string,start_date:string,end_date:string,description_html:string>"
EXPERIENCE = (
    "array<struct<company:string,title:string,location:string,start_date:string,end_date:string,"
    f"positions:array<{POSITION}>>>"
)
EDUCATION = "array<struct<title:string,degree:string,field:string,start_year:string,end_year:string,description:string>>"


def _shape(c: Column | str) -> tuple[Column, Column, Column]:
    """(is_array_json, is_empty, is_malformed) for a JSON section."""
    src = col_of(c)
    t = utrim(src)
    valid = is_json(t)
    empty = src.isNull() | t.isin("[]", "{}", "") | (valid & t.isin("null"))
    is_array = valid & t.startswith("[")
    return is_array, empty, ~valid & ~empty


def parse_section(c: Column | str, schema: str) -> Column:
    """A JSON array section as typed structs; anything else gives []."""
    is_array, _, _ = _shape(c)
    parsed = F.from_json(utrim(c), schema, {"allowSingleQuotes": "false"})
    return F.when(is_array & parsed.isNotNull(), parsed).otherwise(F.array().cast(schema))


def _val(c: Column) -> Column:
    """A field value, or NULL when blank (a JSON null counts as absent)."""
    t = utrim(c)
    return F.when(F.coalesce(t, F.lit("")) != "", c)


def _labelled(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Non-blank fields as 'label: value' lines."""
    return F.concat_ws("\n", *[F.concat(F.lit(f"{label}: "), _val(v)) for label, v in pairs])


def _dates(start: Column, end: Column, open_end: str) -> Column:
    return F.when(_val(start).isNotNull(),
                  F.concat(start, F.lit(" - "), F.coalesce(_val(end), F.lit(open_end))))


def _render(c: Column | str, schema: str, entry) -> Column:
    is_array, empty, malformed = _shape(c)
    entries = parse_section(c, schema)
    body = F.array_join(F.filter(F.transform(entries, entry), lambda s: s != ""), "\n\n")
    return F.when(empty, F.lit("")).when(malformed, F.lit("[invalid]")) \
        .when(is_array, F.coalesce(body, F.lit(""))).otherwise(F.lit(""))


def render_experience(c: Column | str) -> Column:
    """Labelled text of an experience section: each job, then its positions."""
    def position(p: Column) -> Column:
        return _labelled([
            ("Title", p["title"]), ("Organisation", p["subtitle"]), ("Location", p["location"]),
            ("Dates", _dates(p["start_date"], p["end_date"], "Present")),
            ("Description", strip_markup(p["description_html"])),
        ])

    def job(j: Column) -> Column:
        head = _labelled([
            ("Company", j["company"]), ("Title", j["title"]), ("Location", j["location"]),
            ("Dates", _dates(j["start_date"], j["end_date"], "Present")),
        ])
        pos = F.array_join(F.filter(F.transform(F.coalesce(j["positions"], F.array()), position),
                                    lambda s: s != ""), "\n\n")
        return F.concat_ws("\n\n", F.when(head != "", head), F.when(pos != "", pos))

    return _render(c, EXPERIENCE, job)


def render_education(c: Column | str) -> Column:
    """Labelled text of an education section."""
    def edu(e: Column) -> Column:
        return _labelled([
            ("School", e["title"]), ("Degree", e["degree"]), ("Field", e["field"]),
            ("Years", _dates(e["start_year"], e["end_year"], "to date")),
            ("Description", strip_markup(e["description"])),
        ])
    return _render(c, EDUCATION, edu)


def _bar(parts: Sequence[tuple[Column, bool]]) -> Column:
    """Fields joined by ' | '; ``always`` fields print even when blank."""
    cols = [F.coalesce(v, F.lit("")) if always else _val(v) for v, always in parts]
    return F.concat_ws(" | ", *cols)


def compact_experience(c: Column | str) -> Column:
    """One line per position: company, position title, dates, location."""
    is_array, _, _ = _shape(c)
    jobs = parse_section(c, EXPERIENCE)
    lines = F.flatten(F.transform(jobs, lambda j: F.transform(
        F.coalesce(j["positions"], F.array().cast(f"array<{POSITION}>")),
        lambda p: _bar([
            (j["company"], True), (p["title"], True),
            (F.when(_val(p["start_date"]).isNotNull() | _val(p["end_date"]).isNotNull(),
                    F.concat(F.coalesce(p["start_date"], F.lit("")), F.lit(" - "),
                             F.coalesce(p["end_date"], F.lit("")))), False),
            (p["location"], False),
        ]),
    )))
    return F.when(is_array, F.array_join(lines, "\n")).otherwise(F.lit(""))


def compact_education(c: Column | str) -> Column:
    """One line per school: title, degree, field, years (blank end: 'to date')."""
    is_array, _, _ = _shape(c)
    rows = parse_section(c, EDUCATION)

    def years(e: Column) -> Column:
        return F.when(
            _val(e["start_year"]).isNotNull() | _val(e["end_year"]).isNotNull(),
            F.concat(F.coalesce(e["start_year"], F.lit("")), F.lit("-"),
                     F.coalesce(_val(e["end_year"]), F.lit("to date"))),
        )

    lines = F.transform(rows, lambda e: _bar([
        (e["title"], True), (e["degree"], True), (e["field"], False), (years(e), False),
    ]))
    return F.when(is_array, F.array_join(lines, "\n")).otherwise(F.lit(""))


def career_education(c: Column | str) -> Column:
    """Education as structs (school, degree, field, start_year, end_year);
    blank years become 'unknown', other missing text ''."""
    rows = parse_section(c, EDUCATION)

    def year(v: Column) -> Column:
        return F.coalesce(_val(v), F.lit("unknown"))

    return F.transform(rows, lambda e: F.struct(
        F.coalesce(e["title"], F.lit("")).alias("school"),
        F.coalesce(e["degree"], F.lit("")).alias("degree"),
        F.coalesce(e["field"], F.lit("")).alias("field"),
        year(e["start_year"]).alias("start_year"),
        year(e["end_year"]).alias("end_year"),
    ))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], arrival: Sequence[Column | str]) -> DataFrame:
    """The first-arrived row per key (``min_by`` over the arrival order)."""
    cols = df.columns
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.struct(*[col_of(a) for a in arrival])).alias("__r")
    )
    return picked.select("__r.*")


# -- all sections ------------------------------------------------------------------

def _schema(fields) -> str:
    return "struct<" + ",".join(f"{f}:string" for f in fields) + ">"


def _date_part(v: Column) -> Column:
    """An ISO time cut to its date (text up to 'T')."""
    return F.substring_index(v, "T", 1)


# Labelled rendering: section -> (is_object, [(label, field or callable)]).
LABELLED_SECTIONS = {
    "current_company": (True, [("Company", "name"), ("Title", "title"), ("Location", "location")]),
    "certifications": (False, [("Certificate", "title"), ("Issuer", "subtitle"), ("Details", "meta"),
                               ("Credential", "credential_id")]),
    "publications": (False, [("Title", "title"), ("Published in", "subtitle"), ("Date", "date")]),
    "patents": (False, [("Title", "title"), ("Issued", "date_issued"), ("Number", "patents_id")]),
    "projects": (False, [("Project", "title"), ("Started", "start_date"), ("Description", "description")]),
    "honors_and_awards": (False, [("Award", "title"), ("Issuer", "publication"),
                                  ("Date", lambda e: _date_part(e["date"])), ("Description", "description")]),
    "organizations": (False, [("Organisation", "title"),
                              ("Membership", lambda e: F.when(utrim(e["membership_type"]) != "-", e["membership_type"])),
                              ("Dates", lambda e: _dates(e["start_date"], e["end_date"], "to date")),
                              ("Description", "description"), ("Member number", "membership_number")]),
    "volunteer_experience": (False, [("Role", "title"), ("Organisation", "subtitle"), ("Cause", "cause"),
                                     ("Duration", "duration"), ("Details", "info")]),
}

_SECTION_FIELDS = {
    "current_company": ("name", "title", "location"),
    "certifications": ("title", "subtitle", "meta", "credential_id"),
    "publications": ("title", "subtitle", "date"),
    "patents": ("title", "date_issued", "patents_id", "description"),
    "projects": ("title", "start_date", "description"),
    "honors_and_awards": ("title", "publication", "date", "description"),
    "organizations": ("title", "membership_type", "start_date", "end_date", "description", "membership_number"),
    "volunteer_experience": ("title", "subtitle", "cause", "duration", "info"),
}


def render_section(c: Column | str, section: str) -> Column:
    """Labelled text of one section: per entry its non-blank fields as
    'label: value' lines, entries separated by a blank line; '[]', '{}' or
    NULL give '' and malformed JSON gives '[invalid]'."""
    if section == "experience":
        return render_experience(c)
    if section == "education":
        return render_education(c)
    is_object, spec = LABELLED_SECTIONS[section]
    struct = _schema(_SECTION_FIELDS[section])

    def entry(e: Column) -> Column:
        return _labelled([(label, (f(e) if callable(f) else e[f])) for label, f in spec])

    if not is_object:
        return _render(c, f"array<{struct}>", entry)
    src = col_of(c)
    t = utrim(src)
    valid = is_json(t)
    empty = src.isNull() | t.isin("[]", "{}", "", "null")
    parsed = F.from_json(t, struct)
    return F.when(empty, F.lit("")).when(~valid, F.lit("[invalid]")) \
        .when(t.startswith("{"), F.coalesce(entry(parsed), F.lit(""))).otherwise(F.lit(""))


# Compact rendering: section -> [(field or callable, always printed)].
COMPACT_SECTIONS = {
    "current_company": [("name", True), ("title", True), ("location", False)],
    "certifications": [("title", True), ("subtitle", False), ("meta", False)],
    "publications": [("title", True), (lambda e: F.substring_index(e["subtitle"], ",", 1), False), ("date", False)],
    "patents": [("title", True), ("patents_id", False), ("date_issued", False), ("description", False)],
    "projects": [("title", True), (lambda e: F.replace(e["description"], F.lit(". "), F.lit(" | ")), False)],
}


def compact_section(c: Column | str, section: str) -> Column:
    """One ' | '-separated line per entry of a section (``experience`` and
    ``education`` have their own forms); bad JSON, NULL or '[]' give ''."""
    if section == "experience":
        return compact_experience(c)
    if section == "education":
        return compact_education(c)
    spec = COMPACT_SECTIONS[section]
    struct = _schema(_SECTION_FIELDS[section])

    def line(e: Column) -> Column:
        return _bar([((f(e) if callable(f) else e[f]), always) for f, always in spec])

    src = col_of(c)
    t = utrim(src)
    valid = is_json(t)
    if section == "current_company":
        return F.when(valid & t.startswith("{"), line(F.from_json(t, struct))).otherwise(F.lit(""))
    rows = parse_section(c, f"array<{struct}>")
    return F.when(valid & t.startswith("["), F.array_join(F.transform(rows, line), "\n")).otherwise(F.lit(""))


ALL_SECTIONS = ("current_company", "experience", "education", "certifications", "publications", "patents",
                "projects", "honors_and_awards", "organizations", "volunteer_experience")
COMPACT_ORDER = ("current_company", "experience", "education", "certifications", "publications", "patents",
                 "projects")
