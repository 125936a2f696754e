"""Find runs of periodically repeated words in texts, and collapse them to one period.

A run's period is a Lyndon word under one of two opposite orders of the words.  The
first phase of Baier's suffix sorting gives the longest Lyndon word at every
place: it groups places by their first word and lets groups, the greatest first,
extend the groups before them.  Where such a word stands twice in a row, comparing
the text with itself one period on gives the whole run.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from atheneum.llm import words

MIN_WORDS = 24
MIN_PERIODS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def lyndon_words(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word that starts at each place, and a number that equal words share."""
    n = len(symbols)
    members: list[list[int]] = []
    by_symbol: dict[int, int] = {}
    group = [0] * n
    for symbol in sorted(set(symbols)):
        by_symbol[symbol] = len(members)
        members.append([])
    for at, symbol in enumerate(symbols):
        group[at] = by_symbol[symbol]
        members[group[at]].append(at)
    size = [1] * len(members)
    # groups in order; -1 closes the list at both ends
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    settled = bytearray(n)
    before = list(range(-1, n - 1))
    length = np.zeros(n, np.int64)
    now = len(members) - 1
    while now >= 0:
        own = [at for at in members[now] if group[at] == now]
        for at in own:
            settled[at] = 1
        # the place before each member that is in a lower group, and how many members follow it
        follows: Counter[int] = Counter()
        for at in own:
            k = before[at]
            while k >= 0 and settled[k]:
                k = before[k]
            before[at] = k
            if k >= 0:
                follows[k] += 1
            length[at] = size[now]
        moved: dict[tuple[int, int], list[int]] = {}
        for k, times in follows.items():
            moved.setdefault((times, group[k]), []).append(k)
        # of one group, members that more copies follow are greater
        for (times, old), places in sorted(moved.items(), reverse=True):
            new = len(members)
            members.append(places)
            size.append(size[old] + times * size[now])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for k in places:
                group[k] = new
        now = below[now]
    return length, np.array(group, np.int64)


def shared_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values are equal."""
    done, step, limit = 0, 32, min(len(a), len(b))
    while done < limit:
        end = min(limit, done + step)
        other = np.flatnonzero(a[done:end] != b[done:end])
        if len(other):
            return done + int(other[0])
        done, step = end, 2 * step
    return limit


def periodic_runs(symbols: np.ndarray, least: int, periods: int) -> np.ndarray:
    """Start, length and period of all runs of at least ``least`` values and ``periods`` (three or more) periods.

    Negative values must all differ; no run holds them.
    """
    n, found = len(symbols), set()
    for order in (symbols, np.where(symbols < 0, symbols, symbols.max(initial=0) - symbols)):
        length, word = lyndon_words(order.tolist())
        place = np.arange(n)
        after, earlier = place + length, place - length
        twice = (after < n) & (word[np.minimum(after, n - 1)] == word)
        first = (earlier < 0) | (word[earlier] != word)
        for at in np.flatnonzero(twice & first).tolist():
            period = int(length[at])
            left = shared_prefix(symbols[:at][::-1], symbols[: at + period][::-1])
            whole = left + period + shared_prefix(symbols[at:], symbols[at + period :])
            if whole >= max(least, periods * period):
                found.add((at - left, whole, period))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def suspects(ids: np.ndarray, row: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a stretch of ``size`` words that its text holds twice; every word of a run does."""
    window, first = words.windows(ids, row, size)
    again = first[words.repeated(window ^ words.mix(row[first].astype(np.uint64) + np.uint64(1)))[0]]
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + size, -1)
    return np.cumsum(change[:-1]) > 0


def block_runs(ids: np.ndarray, row: np.ndarray, least: int, periods: int) -> np.ndarray:
    """Runs of all texts of a block; starts count from the block's first word."""
    inside = suspects(ids, row, least - least // periods)
    at = np.flatnonzero(inside)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # stretches of suspects, parted by symbols of their own
    cut = np.ones(len(at), bool)
    cut[1:] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    place = np.arange(len(at)) + np.cumsum(cut)
    symbols = -np.arange(1, place[-1] + 2)
    symbols[place] = np.unique(ids[at], return_inverse=True)[1]
    source = np.zeros(len(symbols), np.int64)
    source[place] = at
    runs = periodic_runs(symbols, least, periods)
    runs[:, 0] = source[runs[:, 0]]
    return runs


def joined_words(block: words.Block, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> pa.Array:
    """The chosen words of every row with one blank between them."""
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    size = ends - starts + ~last
    done = np.cumsum(size)
    source = np.arange(done[-1] if len(done) else 0) + np.repeat(starts - (done - size), size)
    data = block.data[np.minimum(source, max(0, len(block.data) - 1))]
    data[done[~last] - 1] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, size, minlength=block.rows).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_runs(
    docs: DataFrame, text: str = "text", least: int = MIN_WORDS, periods: int = MIN_PERIODS, keep_text: bool = True
) -> DataFrame:
    """Add the periodic ``runs`` of words of every text, and the text ``collapsed`` to one period of each.

    A run is a stretch of at least ``least`` words and ``periods`` (three or more) whole
    periods, which no neighbouring word continues; it has ``start`` (word number from
    0), ``length`` and smallest ``period``, and runs are ordered by start and period.
    ``collapsed`` joins by one blank the words outside of every run's later periods.
    NULL, empty and blank texts have no runs and collapse to an empty text.  All other
    columns pass through; ``runs`` and ``collapsed`` replace columns of these names.
    """

    def measure(block: words.Block) -> dict[str, pa.Array]:
        starts, ends, row = words.spans(block)
        runs = block_runs(words.hashes(block.data, starts, ends, fold_case=False), row, least, periods)
        change = np.zeros(len(row) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        owner = row[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
        first = runs[:, 0] - np.searchsorted(row, owner)
        values = pa.StructArray.from_arrays([pa.array(first), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
        offsets = np.searchsorted(owner, np.arange(block.rows + 1)).astype(np.int32)
        return {
            "runs": pa.ListArray.from_arrays(pa.array(offsets), values),
            "collapsed": joined_words(block, starts[kept], ends[kept], row[kept]),
        }

    return words.add_measures(docs, text, {"runs": f"array<{RUN}>", "collapsed": "string"}, measure, keep_text)
