"""Bibliometrics over the paper table: organisations, journals, authors.

All operators read the raw ``papers`` columns and need one scan; list
fields are split inside the row, so the only shuffles are the final
aggregations (with map-side partial aggregation) and, for the authors of
companies, that of the papers themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atheneum.functions.text import contains_element_ci, is_json, lower_keys, split_list, utrim
from atheneum.operators.common import contains_any
from atheneum.operators.ranking import number_rows, top_rows

# Substrings that mark an academic or public-body organisation; a key
# containing any of them is left out of the non-academic ranking.
ACADEMIC_TERMS = (
    "university", "school", "universite", "univeristy", "universidade", "college",
    "大学", "sciences", "universitat", "universiti", "universitas", "univesity",
    "unversity", "hospital", "hopital", "universidad", "center", "academy",
    "institute", "national", "education", "department",
)

# Endings of a lower-cased affiliation that mark a company, used when no
# company list is given.
COMPANY_SUFFIXES = ("co., ltd.", " inc.", " llc", " labs", " ag", " ltd")

ADDRESS_BLOCK_PATTERN = r"\[(.*?)\](.*?)(?=\[|$)"


# --------------------------------------------------------------------------
# Affiliations
# --------------------------------------------------------------------------

def affiliation_keys(papers: DataFrame) -> DataFrame:
    """(paper_id, affiliation): lower-cased keys, each once per paper."""
    return papers.select(
        F.col("id").alias("paper_id"),
        F.explode(lower_keys("affiliations")).alias("affiliation"),
    )


def affiliation_counts(papers: DataFrame, exclude_terms: Sequence[str] = ()) -> DataFrame:
    """Papers per affiliation key; keys containing ``exclude_terms`` dropped first."""
    keys = affiliation_keys(papers)
    if exclude_terms:
        keys = keys.where(~contains_any(F.col("affiliation"), exclude_terms))
    return keys.groupBy("affiliation").agg(F.count(F.lit(1)).alias("paper_count"))


def _rank_order() -> tuple[Column, Column]:
    return F.col("paper_count").desc(), F.col("affiliation").asc()


def rank_affiliations(counts: DataFrame) -> DataFrame:
    """Number affiliations 1..N by paper_count desc, then key (no gaps)."""
    ranked = number_rows(counts, _rank_order(), "rank")
    return ranked.select("rank", "affiliation", "paper_count")


def top_affiliations(counts: DataFrame, n: int = 10) -> DataFrame:
    return top_rows(counts, _rank_order(), n, "rank").select("rank", "affiliation", "paper_count")


def non_academic_affiliations(papers: DataFrame, terms: Sequence[str] = ACADEMIC_TERMS) -> DataFrame:
    """Ranked non-academic organisations: filter keys before counting, then rank."""
    return rank_affiliations(affiliation_counts(papers, terms))


def papers_with_member(papers: DataFrame, value: str, col: str = "affiliations") -> DataFrame:
    """Papers whose ``col`` list holds ``value`` as one whole element, any case."""
    return papers.where(contains_element_ci(col, value))


# --------------------------------------------------------------------------
# Journals and years
# --------------------------------------------------------------------------

def journal_counts(papers: DataFrame, col: str = "paper_source") -> DataFrame:
    counts = (
        papers.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("journal"))
        .agg(F.count(F.lit(1)).alias("paper_count"))
    )
    ranked = number_rows(counts, (F.col("paper_count").desc(), F.col("journal").asc()), "rank")
    return ranked.select("rank", "journal", "paper_count")


def publication_year(c: Column | str) -> Column:
    """Year from ``YYYY``, ``YYYY-MM``, ``YYYY-MM-DD`` or ``MON YYYY``; else NULL."""
    t = F.col(c) if isinstance(c, str) else c
    iso = F.regexp_extract(t, r"^([0-9]{4})(-[0-9]{2}){0,2}$", 1)
    mon = F.regexp_extract(t, r"^[A-Za-z]{3} ([0-9]{4})$", 1)
    return F.when(iso != "", iso).when(mon != "", mon).try_cast("int")


def papers_per_year(papers: DataFrame) -> DataFrame:
    return (
        papers.groupBy(publication_year("publication_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("paper_count"))
    )


def papers_in_journals(
    papers: DataFrame, journal_names: DataFrame, complete: bool = False
) -> DataFrame:
    """Papers whose source equals a listed journal exactly (left semi join).

    ``journal_names`` has one column ``journal_name``.
    """
    names = journal_names.select(F.col("journal_name").alias("paper_source")).distinct()
    selected = papers.join(names, "paper_source", "left_semi")
    if complete:
        selected = selected.where(
            (F.coalesce(utrim("author_list"), F.lit("")) != "")
            & (F.coalesce(utrim("affiliations"), F.lit("")) != "")
        )
    return selected


# --------------------------------------------------------------------------
# Address blocks and company attribution
# --------------------------------------------------------------------------

def _strip_spaces_semicolons(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ ;]+|[ ;]+$", "")


def address_block_array(addresses: Column | str) -> Column:
    """array<struct<authors: array<string>, institution: string>> in block order.

    One regex pass finds the blocks; within a block the first ']' ends the
    author list (the lazy group of the pattern), so the two parts come from
    plain string functions instead of a second pass.
    """
    a = F.coalesce(F.col(addresses) if isinstance(addresses, str) else addresses, F.lit(""))
    blocks = F.regexp_extract_all(a, F.lit(ADDRESS_BLOCK_PATTERN), 0)
    return F.transform(
        blocks,
        lambda b: F.struct(
            split_list(F.substring(b, F.lit(2), F.instr(b, "]") - 2)).alias("authors"),
            _strip_spaces_semicolons(F.substring(b, F.instr(b, "]") + 1, 1 << 30)).alias("institution"),
        ),
    )


def address_blocks(papers: DataFrame) -> DataFrame:
    """(paper_id, block_pos, author_pos, author, institution), 1-based positions."""
    blocks = papers.select(
        F.col("id").alias("paper_id"),
        F.posexplode(address_block_array("addresses")).alias("bpos", "block"),
    )
    return blocks.select(
        "paper_id",
        (F.col("bpos") + 1).cast("int").alias("block_pos"),
        F.posexplode("block.authors").alias("apos", "author"),
        F.col("block.institution").alias("institution"),
    ).select(
        "paper_id", "block_pos", (F.col("apos") + 1).cast("int").alias("author_pos"),
        "author", "institution",
    )


def address_map(c: str = "addr_affi_mapping") -> Column:
    """A paper's address-to-organisation JSON object as a map; bad or NULL
    JSON gives NULL."""
    return F.when(is_json(c), F.from_json(F.col(c), "map<string,string>"))


def default_company_keys(suffixes: Sequence[str] = COMPANY_SUFFIXES) -> Column:
    """Per paper, the lower-cased affiliation keys that look like companies."""
    return F.filter(lower_keys("affiliations"), lambda k: _ends_with_any(k, suffixes))


def _ends_with_any(c: Column, suffixes: Sequence[str]) -> Column:
    out = F.lit(False)
    for s in suffixes:
        out = out | F.endswith(c, F.lit(s))
    return out


def flagged_entries(papers: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """One row per (paper, company, address block, author) of the papers that
    list a company, with ``is_co`` telling whether the paper's own address
    map sends that address to the company."""
    if companies is None:
        keys = default_company_keys()
    else:
        wanted = F.array(*[F.lit(c.strip().lower()) for c in companies])
        keys = F.array_intersect(lower_keys("affiliations"), wanted)
    # Only papers that list a company and have an address block reach the block and JSON parsing.
    listed = papers.select(
        F.col("id").alias("paper_id"), "title", "paper_source", "addresses", "addr_affi_mapping",
        keys.alias("companies"),
    ).where((F.size("companies") > 0) & F.contains("addresses", F.lit("[")))
    blocks = listed.select(
        "paper_id", "title", "paper_source", "companies",
        address_map().alias("amap"),
        F.posexplode(address_block_array("addresses")).alias("bpos", "b"),
    )
    entries = blocks.select(
        "paper_id", "title", "paper_source", "companies", "bpos",
        F.col("b.institution").alias("inst"),
        F.lower(F.try_element_at(F.col("amap"), F.col("b.institution"))).alias("mapped"),
        F.posexplode("b.authors").alias("apos", "author"),
    )
    return entries.select(
        "paper_id", "title", "paper_source", F.explode("companies").alias("company"),
        "bpos", "apos", "author", "inst", "mapped",
    ).withColumn("is_co", F.coalesce(F.col("mapped") == F.col("company"), F.lit(False)))


def company_authors(papers: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """Authors of each company's papers with their company and other addresses.

    One scan of ``papers`` serves every company.  The papers are dealt out by id
    while they are still single rows, so a paper's texts are shuffled once and
    not again with each of its authors.  Each (paper, company, address block,
    author) then becomes a row flagged by whether the paper's own address map
    sends that address to the company, and one sort within the task gathers
    each author's addresses in block order.  The work grows in step with the
    author entries (by n log n), so papers with thousands of authors cost hardly
    more per entry than small ones, and a company carrying a third of all papers
    is still spread over all tasks because only the paper id decides the task.
    """
    return authors_from_entries(flagged_entries(papers.repartition("id"), companies))


def authors_from_entries(flagged: DataFrame) -> DataFrame:
    """Attribution rows from flagged author entries (see ``company_authors``)."""
    own_first = Window.partitionBy("paper_id", "author", "company").orderBy(F.desc("is_co"))
    in_order = Window.partitionBy("paper_id", "author", "company").orderBy(F.desc("is_co"), "bpos", "apos", "inst")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # ``insts`` lists the company's addresses first; ``own`` says how many they are.
    # The two windows share one sort; where only the keys are read, ``own_first`` is enough and no address is sorted.
    gathered = flagged.select(
        "company", "paper_id", "author", "title", "paper_source", "is_co",
        F.collect_list("inst").over(whole).alias("insts"),
        F.count_if("is_co").over(whole).cast("int").alias("own"),
    ).withColumn("n", F.row_number().over(own_first))
    return gathered.where((F.col("n") == 1) & F.col("is_co")).select(
        "company", "paper_id", "author",
        F.array_join(F.slice("insts", F.lit(1), F.col("own")), "; ").alias("company_addresses"),
        F.array_join(F.slice("insts", F.col("own") + 1, F.size("insts")), "; ").alias("other_addresses"),
        "title", "paper_source",
    )


def attributed_pairs(papers: DataFrame, companies: Sequence[str] | None = None) -> DataFrame:
    """(company, paper_id, author, paper_source) with at least one company
    address: the keys of ``company_authors`` without assembling its text."""
    return flagged_entries(papers, companies).where("is_co").select(
        "company", "paper_id", "author", "paper_source").distinct()


def frequent_organisations(rows: DataFrame, col: str = "company", more_than: int = 50) -> DataFrame:
    """Groups of ``col`` with strictly more than ``more_than`` rows (HAVING)."""
    return (
        rows.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > more_than)
    )


def company_journal_counts(attribution: DataFrame) -> DataFrame:
    """Distinct papers per company and journal, ranked within each company."""
    counts = (
        attribution.where(F.col("paper_source").isNotNull())
        .select("company", F.col("paper_source").alias("journal"), "paper_id")
        .distinct()
        .groupBy("company", "journal")
        .agg(F.count(F.lit(1)).alias("paper_count"))
    )
    w = Window.partitionBy("company").orderBy(F.col("paper_count").desc(), F.col("journal").asc())
    return counts.withColumn("rank", F.row_number().over(w))


# --------------------------------------------------------------------------
# Author and affiliation alignment
# --------------------------------------------------------------------------

def align_authors_affiliations(papers: DataFrame, target: str) -> DataFrame:
    """Pair authors with affiliations for papers listing ``target``.

    One distinct affiliation goes to every author; equal-length lists pair
    by position; anything else is skipped with its reason.  Kept pairs are
    those whose affiliation contains the target, ignoring case.
    """
    t = target.strip().lower()
    cand = papers.where(contains_element_ci("affiliations", target)).select(
        F.col("id").alias("paper_id"),
        split_list("author_list").alias("authors"),
        split_list("affiliations").alias("affs"),
    )
    n_a, n_f = F.size("authors"), F.size("affs")
    reason = (
        F.when((n_a == 0) | (n_f == 0), F.lit("empty_list"))
        .when(F.size(F.array_distinct("affs")) == 1, F.lit(None))
        .when(n_a == n_f, F.lit(None))
        .otherwise(F.lit("count_mismatch"))
    )
    paired_affs = F.when(F.size(F.array_distinct("affs")) == 1,
                         F.array_repeat(F.element_at("affs", 1), n_a)).otherwise(F.col("affs"))
    classified = cand.select("paper_id", "authors", paired_affs.alias("paired"), reason.alias("reason"))
    skipped = classified.where(F.col("reason").isNotNull()).select(
        "paper_id", F.lit(0).alias("position"),
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("affiliation"),
        F.lit("skipped").alias("outcome"), "reason",
    )
    pairs = classified.where(F.col("reason").isNull()).select(
        "paper_id", F.posexplode(F.arrays_zip("authors", "paired")).alias("pos", "pair")
    )
    paired = pairs.where(F.instr(F.lower(F.col("pair.paired")), t) > 0).select(
        "paper_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.authors").alias("author"), F.col("pair.paired").alias("affiliation"),
        F.lit("paired").alias("outcome"), F.lit(None).cast("string").alias("reason"),
    )
    return paired.unionByName(skipped)


# --------------------------------------------------------------------------
# Load progress
# --------------------------------------------------------------------------

def lower_median(df: DataFrame, col: str, bins: int = 1024) -> int | None:
    """Exact lower median of an integer column, without sorting or gathering it.

    Counts in ``bins`` equal ranges tell which range holds the median; that range is
    divided again until it is a single value (seven passes at most, two or three for
    dense keys).  The range filter reaches the scan, and NULLs are left out.
    """
    bounds = df.agg(F.min(col).alias("low"), F.max(col).alias("high"), F.count(col).alias("n")).first()
    low, high, place = bounds.low, bounds.high, (bounds.n + 1) // 2
    while low is not None and low < high:
        width = -(-(high - low + 1) // bins)
        part = F.expr(f"(cast(`{col}` as decimal(20,0)) - {low}) div {width}")
        inside = df.where(F.col(col).between(low, high))
        for r in sorted(inside.groupBy(part.alias("part")).count().collect()):
            if place <= r["count"]:
                low, high = low + r.part * width, min(high, low + (r.part + 1) * width - 1)
                break
            place -= r["count"]
    return low


def load_progress(df: DataFrame, key: str, mark) -> DataFrame:
    """One row: total rows, key bounds, rows at or below ``mark``, share done."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min(key).alias("min_id"),
        F.max(key).alias("max_id"),
        F.count_if(F.col(key) <= F.lit(mark)).alias("done_rows"),
    ).select(
        "total_rows", "min_id", "max_id", "done_rows",
        F.when(F.col("total_rows") > 0,
               F.col("done_rows") * F.lit(100.0) / F.col("total_rows")).alias("pct_done"),
    )
