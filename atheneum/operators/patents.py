"""Patent applicants: split company lists whose legal suffixes hold commas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.functions.text import utrim

# Split at a comma followed by a space and a letter, unless the text before
# the comma ends in a legal suffix (case ignored).
APPLICANT_SPLIT = r"(?i)(?<!co\.)(?<!inc)(?<!llc),(?= \p{L})"


def applicant_pieces(c: str = "applicant", pattern: str = APPLICANT_SPLIT):
    parts = F.split(F.col(c), pattern)
    return F.filter(F.transform(parts, lambda x: utrim(x)), lambda x: x != "")


def explode_applicants(patents: DataFrame, pattern: str = APPLICANT_SPLIT) -> DataFrame:
    """(patent_id, position, company): one row per applicant piece, 1-based."""
    return patents.where(F.col("applicant").isNotNull()).select(
        "patent_id", F.posexplode(applicant_pieces("applicant", pattern)).alias("p", "company")
    ).select("patent_id", (F.col("p") + 1).cast("int").alias("position"), "company")


def patents_with_applicant(patents: DataFrame, company: str, pattern: str = APPLICANT_SPLIT) -> DataFrame:
    """Patents naming ``company`` as a whole applicant piece, ignoring case."""
    want = company.strip().lower()
    return patents.where(
        F.exists(applicant_pieces("applicant", pattern), lambda x: F.lower(x) == F.lit(want))
    )
