"""Profile consolidation against a plain-Python rendering of the same rules."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest

from atheneum.plans import cleaning

WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　"
WS_RE = "[" + re.escape(WS) + "]"


def strip_ws(s: str) -> str:
    return re.sub(f"^{WS_RE}+|{WS_RE}+$", "", s)


def text_of(html) -> str:
    t = re.sub(r"<[^>]*>", "\n", html or "")
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        t = t.replace(ent, ch)
    t = re.sub(r"[\x00-\x09\x0b-\x1f\x7f-\x9f]", "", t)
    t = re.sub(f"\n{WS_RE}*\n", "\n\n", t)
    return strip_ws(t)


def val(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    return s if strip_ws(s) else None


def labelled(pairs) -> str:
    return "\n".join(f"{k}: {v}" for k, v in pairs if val(v) is not None)


def dates(start, end, open_end):
    return f"{start} - {val(end) or open_end}" if val(start) is not None else None


def render(section, entry) -> str:
    if section is None:
        return ""
    t = strip_ws(section)
    if t in ("[]", "{}", "", "null"):
        return ""
    try:
        data = json.loads(t)
    except ValueError:
        return "[invalid]"
    if not t.startswith("[") or not isinstance(data, list):
        return ""
    out = [entry(e if isinstance(e, dict) else {}) for e in data]
    return "\n\n".join(x for x in out if x)


def experience(j) -> str:
    head = labelled([("Company", j.get("company")), ("Title", j.get("title")), ("Location", j.get("location")),
                     ("Dates", dates(j.get("start_date"), j.get("end_date"), "Present"))])
    pos = []
    for p in j.get("positions") or []:
        p = p if isinstance(p, dict) else {}
        pos.append(labelled([("Title", p.get("title")), ("Organisation", p.get("subtitle")),
                             ("Location", p.get("location")),
                             ("Dates", dates(p.get("start_date"), p.get("end_date"), "Present")),
                             ("Description", text_of(val(p.get("description_html"))))]))
    body = "\n\n".join(x for x in pos if x)
    return "\n\n".join(x for x in (head, body) if x)


def education(e) -> str:
    return labelled([("School", e.get("title")), ("Degree", e.get("degree")), ("Field", e.get("field")),
                     ("Years", dates(e.get("start_year"), e.get("end_year"), "to date")),
                     ("Description", text_of(val(e.get("description"))))])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidation_equals_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    p = pd.read_parquet(f"{path}/profiles.parquet")
    p["row"] = range(len(p))
    first = p.sort_values(["source_file", "row"], kind="stable").drop_duplicates("profile_url")
    want = {r.profile_url: (r["name"], r.position, r.current_company_name,
                            render(r.experience, experience), render(r.education, education))
            for _, r in first.iterrows()}
    got = {r.profile_url: (r["name"], r.position, r.current_company_name, r.experience_text, r.education_text)
           for r in cleaning.profile_consolidation(spark, path).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def _obj_render(section, labels) -> str:
    if section is None:
        return ""
    t = strip_ws(section)
    if t in ("[]", "{}", "", "null"):
        return ""
    try:
        data = json.loads(t)
    except ValueError:
        return "[invalid]"
    return labelled([(k, data.get(f)) for k, f in labels]) if t.startswith("{") and isinstance(data, dict) else ""


SECTIONS = {
    "certifications": lambda e: labelled([("Certificate", e.get("title")), ("Issuer", e.get("subtitle")),
                                          ("Details", e.get("meta")), ("Credential", e.get("credential_id"))]),
    "publications": lambda e: labelled([("Title", e.get("title")), ("Published in", e.get("subtitle")),
                                        ("Date", e.get("date"))]),
    "patents": lambda e: labelled([("Title", e.get("title")), ("Issued", e.get("date_issued")),
                                   ("Number", e.get("patents_id"))]),
    "projects": lambda e: labelled([("Project", e.get("title")), ("Started", e.get("start_date")),
                                    ("Description", e.get("description"))]),
    "honors_and_awards": lambda e: labelled([
        ("Award", e.get("title")), ("Issuer", e.get("publication")),
        ("Date", val(e.get("date")).split("T")[0] if val(e.get("date")) else None),
        ("Description", e.get("description"))]),
    "organizations": lambda e: labelled([
        ("Organisation", e.get("title")),
        ("Membership", e.get("membership_type") if strip_ws(val(e.get("membership_type")) or "") != "-" else None),
        ("Dates", dates(e.get("start_date"), e.get("end_date"), "to date")),
        ("Description", e.get("description")), ("Member number", e.get("membership_number"))]),
    "volunteer_experience": lambda e: labelled([
        ("Role", e.get("title")), ("Organisation", e.get("subtitle")), ("Cause", e.get("cause")),
        ("Duration", e.get("duration")), ("Details", e.get("info"))]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_sections_equal_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    p = pd.read_parquet(f"{path}/profiles.parquet")
    p["row"] = range(len(p))
    first = p.sort_values(["source_file", "row"], kind="stable").drop_duplicates("profile_url").set_index("profile_url")
    got = {r.profile_url: r for r in cleaning.profile_section_texts(spark, path).collect()}
    assert set(got) == set(first.index)
    for url, row in first.iterrows():
        assert got[url].current_company_text == _obj_render(
            row.current_company, [("Company", "name"), ("Title", "title"), ("Location", "location")]), url
        for section, fn in SECTIONS.items():
            assert getattr(got[url], f"{section}_text") == render(row[section], fn), (url, section)


def bar(parts) -> str:
    out = []
    for v, always in parts:
        if always:
            out.append(v if isinstance(v, str) else ("" if v is None else json.dumps(v)))
        elif val(v) is not None:
            out.append(v if isinstance(v, str) else json.dumps(v))
    return " | ".join(out)


def compact(section, line, is_object=False) -> str:
    if section is None:
        return ""
    t = strip_ws(section)
    try:
        data = json.loads(t)
    except ValueError:
        return ""
    if is_object:
        return line(data) if t.startswith("{") and isinstance(data, dict) else ""
    if not t.startswith("[") or not isinstance(data, list):
        return ""
    return "\n".join(line(e if isinstance(e, dict) else {}) for e in data)


COMPACT = {
    "current_company": (lambda e: bar([(e.get("name"), True), (e.get("title"), True), (e.get("location"), False)]), True),
    "certifications": (lambda e: bar([(e.get("title"), True), (e.get("subtitle"), False), (e.get("meta"), False)]), False),
    "publications": (lambda e: bar([(e.get("title"), True),
                                    ((e.get("subtitle") or "").split(",")[0] if e.get("subtitle") is not None else None,
                                     False), (e.get("date"), False)]), False),
    "patents": (lambda e: bar([(e.get("title"), True), (e.get("patents_id"), False), (e.get("date_issued"), False),
                               (e.get("description"), False)]), False),
    "projects": (lambda e: bar([(e.get("title"), True),
                                (e.get("description").replace(". ", " | ") if isinstance(e.get("description"), str)
                                 else None, False)]), False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_sections_equal_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    p = pd.read_parquet(f"{path}/profiles.parquet")
    got = sorted(tuple(r) for r in cleaning.profile_compact_sections(spark, path).select(
        "profile_url", "source_file", *[f"{s}_lines" for s in COMPACT]).collect())
    want = sorted((r.profile_url, r.source_file, *[compact(r[s], fn, obj) for s, (fn, obj) in COMPACT.items()])
                  for _, r in p.iterrows())
    assert got == want
