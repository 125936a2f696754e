"""Language identification that weighs text against what surrounds it.

Letter trigrams give each language's likelihood of a text.  Three more pieces of
evidence are fused with it by Bayes' rule: the language that the markup declares,
the country or language code in the address, and how often the host (or, where it
is little known, its domain, or all hosts) carries each language.  How far codes and
hosts can be trusted is counted on the texts themselves.  A text that is too unlikely in
all languages belongs to one more class, the unknown languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words as W
from atheneum.llm.graph import saved

BUCKETS = 1 << 16
# A text's likelihood counts as if it had no more trigrams than this, for neighbours aren't independent.
TEXT_WEIGHT = 40.0
# Rows that a wider group (all hosts for a domain, the domain for a host) counts for.
PRIOR_ROWS = 5.0
MIN_POSTERIOR = 0.6
# A text is as likely in an unknown language as a text so many standard deviations below the mean is in a known one.
FOREIGN = 8.0

_LETTER = np.full(256, ord(" "), np.uint32)
for _b in range(256):
    if _b >= 0x80 or chr(_b).isalpha():
        _LETTER[_b] = ord(chr(_b).lower()) if _b < 0x80 else _b


@dataclass(frozen=True)
class TextModel:
    """``weights[bucket, k]``: log probability of a trigram bucket in ``languages[k]``;
    ``mean[k]`` and ``spread[k]``: its mean and standard deviation over that language's own trigrams."""

    languages: tuple[str, ...]
    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def _trigrams(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every trigram that holds two letters or more."""
    letters = _LETTER[block.data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    good = ((a == 32).astype(np.int8) + (b == 32) + (c == 32) < 2) & (row[:-2] == row[2:])
    code = ((a[good] << np.uint32(16)) | (b[good] << np.uint32(8)) | c[good]) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(16)).astype(np.int64), row[:-2][good]


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> TextModel:
    """Count letter trigrams of every labelled text; rows without text or label teach nothing.

    The model's size is fixed by the number of languages.
    """
    rows = labelled.where(F.col(language).isNotNull() & (F.length(F.trim(text)) > 0)).select(text, language)
    names = tuple(sorted(r[0] for r in rows.select(language).distinct().collect()))
    if not names:
        return TextModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(names) * BUCKETS, np.int64)
        number = {name: k for k, name in enumerate(names)}
        for batch in batches:
            which = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for block in W.blocks(batch.column(0)):
                bucket, row = _trigrams(block)
                seen += np.bincount(which[block.first + row] * BUCKETS + bucket, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["slot", "n"])

    found = rows.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(names) * BUCKETS)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(names), BUCKETS)
    seen = counts + 0.5
    total = seen.sum(axis=1, keepdims=True)
    # every trigram is judged by the others, as those of a new text are
    others = np.log(np.maximum(counts - 0.5, 0.5) / total)
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean = (share * others).sum(axis=1)
    spread = np.sqrt((share * (others - mean[:, None]) ** 2).sum(axis=1))
    return TextModel(names, np.log(seen / total).T.astype(np.float32).copy(), mean, spread)


def text_evidence(docs: DataFrame, model: TextModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_trigrams`` and ``by_text``, the probability of each language, then of an unknown one, by the text alone."""
    n_languages = len(model.languages)
    shared, mean, spread = docs.sparkSession.sparkContext.broadcast(model.weights), model.mean, model.spread

    def measure(block: W.Block) -> dict[str, object]:
        bucket, row = _trigrams(block)
        n = np.bincount(row, minlength=block.rows)
        score = np.stack(
            [np.bincount(row, shared.value[bucket, k], block.rows) for k in range(n_languages)] or [np.zeros(block.rows)], axis=1
        ).astype(float)
        score *= np.minimum(1.0, TEXT_WEIGHT / np.maximum(n, 1))[:, None]
        if n_languages:
            best, weight = score.argmax(axis=1), np.minimum(n, TEXT_WEIGHT)
            foreign = weight * mean[best] - FOREIGN * np.sqrt(weight) * spread[best]
            score = np.column_stack([score, foreign])
        score = np.exp(score - score.max(axis=1, keepdims=True))
        score /= score.sum(axis=1, keepdims=True)
        cut = pa.array(np.arange(block.rows + 1, dtype=np.int32) * score.shape[1])
        return {"n_trigrams": n.astype(np.int64), "by_text": pa.ListArray.from_arrays(cut, pa.array(score.reshape(-1)))}

    return W.add_measures(docs, text, {"n_trigrams": "long", "by_text": "array<double>"}, measure, keep_text)


def _code(c: Column) -> Column:
    """The two-letter code that a language tag or address part starts with, else an empty text."""
    return F.regexp_extract(F.lower(F.coalesce(c.cast("string"), F.lit(""))), r"^([a-z]{2})(?:$|[-_])", 1)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    text: str = "text",
    declared: str | None = None,
    suffix: str | None = None,
    host: str | None = None,
    domain: str | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``language``, ``posterior`` and ``language_kept`` to every row.

    ``declared`` and ``suffix`` name columns with language or country codes,
    ``host`` and ``domain`` the groups whose rows share a prior; a NULL there says
    nothing.  A row's own text doesn't count towards its host's prior.  A text
    without letters has no language (NULL, posterior 0) and is rejected, as is one in
    an unknown language (NULL, with the posterior of that) and one whose best language
    stays below ``MIN_POSTERIOR``.
    """
    names = model.languages
    added = ["language", "posterior", "language_kept"]
    columns = [c for c in docs.drop(*added).columns if keep_text or c != text]
    blank = F.lit(None).cast("string")
    clues = {
        "__declared": _code(F.col(declared) if declared else blank),
        "__suffix": _code(F.col(suffix) if suffix else blank),
        "__host": F.coalesce(F.col(host) if host else blank, F.lit("")),
        "__domain": F.coalesce(F.col(domain) if domain else blank, F.lit("")),
    }
    if not names:
        none = docs.drop(*added).select(*columns)
        return none.withColumns({"language": blank, "posterior": F.lit(0.0), "language_kept": F.lit(False)})
    scored = text_evidence(docs.drop(*added).withColumns(clues), model, text, keep_text)
    each = range(len(names) + 1)
    known = F.when(F.col("n_trigrams") > 0, 1.0).otherwise(0.0)
    own = [known * F.element_at("by_text", k + 1) for k in each]

    # one small table of sums for every combination of clues; all counts below derive from it
    sums = saved(scored.groupBy(*clues).agg(*(F.sum(own[k]).alias(f"s{k}") for k in each)))

    def totals(*keys: str) -> DataFrame:
        return sums.groupBy(*keys).agg(*(F.sum(f"s{k}").alias(f"s{k}") for k in each))

    overall = [x or 0.0 for x in totals().first()]
    base = [(x + 1) / (sum(overall) + len(each)) for x in overall]
    out = scored
    factors = [[F.element_at("by_text", k + 1)] for k in each]
    for clue in ("__declared", "__suffix"):
        # codes have two letters, so there are at most 26 * 26 + 1 of them
        told = totals(clue)
        chance = [(F.col(f"s{k}") + base[k]) / (overall[k] + 1) for k in each]
        table = told.select(clue, *(F.when(F.col(clue) == "", 1.0).otherwise(chance[k]).alias(f"{clue}{k}") for k in each))
        out = out.join(F.broadcast(table), clue)
        for k in each:
            factors[k].append(F.col(f"{clue}{k}"))

    def rows(prefix: str) -> Column:
        return reduce(lambda a, b: a + b, (F.col(f"{prefix}{k}") for k in each))

    wide = totals("__domain").toDF("__domain", *(f"__d{k}" for k in each))
    near = totals("__host", "__domain").toDF("__host", "__domain", *(f"__h{k}" for k in each))
    out = out.join(near.join(wide, "__domain"), ["__host", "__domain"])
    for k in each:
        of_domain = (F.col(f"__d{k}") - own[k] + PRIOR_ROWS * base[k]) / (rows("__d") - known + PRIOR_ROWS)
        of_host = (F.col(f"__h{k}") - own[k] + PRIOR_ROWS * of_domain) / (rows("__h") - known + PRIOR_ROWS)
        factors[k].append(F.greatest(of_host, F.lit(1e-6)))
    weight = F.array(*(reduce(lambda a, b: a * b, f) for f in factors))
    best = F.array_max("__weight")
    posterior = best / F.aggregate("__weight", F.lit(0.0), lambda a, b: a + b)
    language = F.element_at(F.array(*map(F.lit, names), blank), F.array_position("__weight", best).cast("int"))
    spoken = F.col("n_trigrams") > 0
    return out.withColumn("__weight", weight).select(
        *columns,
        F.when(spoken, language).alias("language"),
        F.when(spoken, posterior).otherwise(0.0).alias("posterior"),
        (spoken & language.isNotNull() & (posterior >= MIN_POSTERIOR)).alias("language_kept"),
    )
