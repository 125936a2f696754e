"""Quality rules: how much of a text is made of repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words as W

# Largest share of a text's word characters that may lie inside repeated runs of
# so many words, and inside repeated lines.
NGRAM_LIMITS = {5: 0.40, 7: 0.35, 10: 0.30}
LINE_LIMIT = 0.30
SYMBOL_LIMIT = 0.05
MIN_WORDS = 50
REPEAT_WORDS_PERCENT = 50

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars")


def _covered(keys: np.ndarray, first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Mask of the words inside a window whose key occurs more than once."""
    hit = first[W.repeated(keys)[0]]
    edge = np.zeros(n_words + 1, np.int32)
    np.add.at(edge, hit, 1)
    np.add.at(edge, hit + size, -1)
    return np.cumsum(edge[:-1]) > 0


def _measure(block: W.Block, sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    data, n = block.data, block.rows

    def total(at: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(at, weight, n).astype(np.int64)

    start, end, row = W.spans(block)
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    length = chars[end] - chars[start]
    word = W.hashes(data, start, end, fold_case=False)
    salt = W.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    symbols = np.flatnonzero(SYMBOLS[data])
    out = {
        "n_words": total(row),
        "word_chars": total(row, length),
        "n_symbols": total(np.searchsorted(block.offsets, symbols, "right") - 1),
    }
    for size in (3, *sizes):
        keys, first = W.windows(word, row, size)
        inside = _covered(keys ^ salt[row[first]], first, size, len(word))
        if size == 3:
            out["n_repeat_words"] = total(row[inside])
        if size in sizes:
            out[f"dup_{size}gram_chars"] = total(row[inside], length[inside])

    # lines that hold a word: cut at line feeds and at the borders of texts
    breaks = np.flatnonzero(data == 0x0A)
    cuts = np.unique(np.concatenate([block.offsets, breaks, breaks + 1]))
    line_start, line_end = cuts[:-1], cuts[1:]
    per_line = np.searchsorted(start, line_end) - np.searchsorted(start, line_start)
    line_start, line_end = line_start[per_line > 0], line_end[per_line > 0]
    line_row = np.searchsorted(block.offsets, line_start, "right") - 1
    again = W.repeated(W.hashes(data, line_start, line_end, fold_case=False) ^ salt[line_row])[1]
    until = np.concatenate([[0], np.cumsum(length)])
    in_line = until[np.searchsorted(start, line_end)] - until[np.searchsorted(start, line_start)]
    out["n_dup_lines"] = total(line_row[again])
    out["dup_line_chars"] = total(line_row[again], in_line[again])
    return out


def repetition_measures(docs: DataFrame, text: str = "text", ngram_sizes: tuple[int, ...] = tuple(NGRAM_LIMITS), keep_text: bool = True) -> DataFrame:
    """Add counts of words, symbols and repetition to every row of ``docs``.

    New columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier line),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``dup_line_chars``, and for each n-gram size ``dup_<n>gram_chars`` (code
    points of words inside repeated n-grams).  Columns of these names in
    ``docs`` are replaced.  A NULL or empty text counts 0 everywhere; other
    columns pass through, whatever they hold.
    """
    names = [*_COUNTS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]
    return W.add_measures(docs, text, dict.fromkeys(names, "long"), lambda block: _measure(block, ngram_sizes), keep_text)


def quality_flags(
    docs: DataFrame,
    text: str = "text",
    ngram_limits: dict[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
    symbol_limit: float = SYMBOL_LIMIT,
    min_words: int = MIN_WORDS,
    keep_text: bool = True,
) -> DataFrame:
    """Measure every text and judge it: ``base_failed`` and ``kept`` are added.

    ``base_failed`` marks texts of fewer than ``min_words`` words and those with
    over half their words in repeated three-word windows.  ``kept`` is also false
    when repeated n-grams or lines cover a larger share of the word characters
    than their limit, or symbols are more than ``symbol_limit`` of them.
    """
    measured = repetition_measures(docs, text, tuple(ngram_limits), keep_text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > REPEAT_WORDS_PERCENT * F.col("n_words"))
    bad = (F.col("dup_line_chars") > line_limit * F.col("word_chars")) | (
        F.col("n_symbols") > symbol_limit * F.col("word_chars")
    )
    for size, limit in ngram_limits.items():
        bad = bad | (F.col(f"dup_{size}gram_chars") > limit * F.col("word_chars"))
    return measured.withColumns({"base_failed": failed, "kept": ~(failed | bad)})
