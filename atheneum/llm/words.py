"""Words and their hashes for whole Arrow columns of text, in numpy.

Texts are handled as UTF-8 bytes, a few megabytes at a time, so memory does not
grow with the size of an Arrow batch.  A word is a run of bytes outside a
separator set; its hash is a polynomial over its bytes, finished by a mixer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
_WINDOW = 1 << 16


def _is_separator(byte: int) -> bool:
    return byte == 0x20 or 0x09 <= byte <= 0x0D


BLANKS = np.array([_is_separator(b) for b in range(256)])
# Separators of words made of ASCII digits, lower-case letters and any other script.
NON_WORD = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(20240117)
_EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER, _UNPOWER = _powers(_BASE, _WINDOW), _powers(_INVERSE, _WINDOW)
_STEP, _UNSTEP = pow(_BASE, _WINDOW, 2**64), pow(_INVERSE, _WINDOW, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a batch: their bytes and where each row's text starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into runs of rows of about ``limit`` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, at, data = column.buffers()
    at = np.frombuffer(at, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + limit, "right")) - 1
        last = min(n, max(first + 1, last))
        yield Block(first, last, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def spans(block: Block, separators: np.ndarray = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row (from 0 in the block) it is in."""
    inside = ~separators[block.data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none, none
    heads = block.offsets[:-1][np.diff(block.offsets) > 0]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    start[heads] = inside[heads]
    end[:-1] &= ~inside[1:]
    tails = heads[1:] - 1
    end[tails] = inside[tails]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(block.offsets, starts, "right") - 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte ranges, equal for equal bytes; ``fold_case`` takes A-Z as a-z."""
    table = _FOLDED if fold_case else _EXACT
    low, high, unit = (np.zeros(len(starts), np.uint64) for _ in range(3))
    lift, drop, total = 1, 1, np.uint64(0)
    # starts and ends ascend, so each window holds one slice of them
    edges = np.arange(0, len(data) + _WINDOW, _WINDOW)
    s_cut, e_cut = np.searchsorted(starts, edges), np.searchsorted(ends, edges, "right")
    e_cut[0] = 0
    for k, begin in enumerate(edges[:-1]):
        part = table[data[begin : begin + _WINDOW]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWER[: len(part)], out=sums[1:])
        sums = sums * np.uint64(lift) + total
        s, e = slice(s_cut[k], s_cut[k + 1]), slice(e_cut[k], e_cut[k + 1])
        at = starts[s] - begin
        low[s], unit[s] = sums[at], _UNPOWER[at] * np.uint64(drop)
        high[e] = sums[ends[e] - begin]
        total = sums[-1]
        lift, drop = lift * _STEP % 2**64, drop * _UNSTEP % 2**64
    return mix((high - low) * unit)


def windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(out[first]), first


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_copy = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_copy[order[:-1][same]] = True
    return any_copy | again, again


def add_measures(
    docs: DataFrame,
    text: str,
    columns: dict[str, str],
    measure: Callable[[Block], dict[str, np.ndarray | pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Add to every row what ``measure`` finds in its text, which ``keep_text=False`` leaves out.

    ``columns`` gives the names and Spark types of the new columns, in place of
    any of these names in ``docs``; all other columns pass through.
    """
    kept = docs.drop(*columns)
    added = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
    at = kept.columns.index(text)
    passed = [k for k in range(len(kept.columns)) if keep_text or k != at]
    schema = StructType([*(kept.schema.fields[k] for k in passed), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                found = measure(block)
                rows = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(k) for k in passed), *(pa.array(found[name]) for name in columns)], schema.names
                )

    return kept.mapInArrow(run, schema)


def word_counts(docs: DataFrame, text: str = "text", column: str = "n_words", keep_text: bool = True) -> DataFrame:
    """Add the number of words of every text; NULL and blank texts have none."""

    def count(block: Block) -> dict[str, np.ndarray]:
        return {column: np.bincount(spans(block)[2], minlength=block.rows).astype(np.int64)}

    return add_measures(docs, text, {column: "long"}, count, keep_text)
