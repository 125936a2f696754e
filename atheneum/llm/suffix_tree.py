"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of one word up to ``depth`` words.  A context is kept when
the words that follow it differ enough from those that follow its own suffix.  What follows
a state is discounted and filled up from the state of its suffix, down to single words
with one added to every count, so each state's distribution sums to one.  A token is
scored by the longest suffix of its past that is a state.

Every training text is counted, and the same counts admit a context or a follower whatever
the size of the corpus, so the tree grows with it.  Each run of words adds a fixed weight
to the score of a text that holds it.  Tasks hold the weights of frequent runs, of which
there is a bounded number; those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words as W
from atheneum.llm.graph import bitmap, marked, saved

# A run of words enters the tree when it is counted this often.
MIN_COUNT = 16
# Most words in a context.
DEPTH = 5
# Runs of at least this share of all tokens are held by every task (at most 1 / RUN_SHARE of each length), others are joined.
RUN_SHARE = 2e-7
# Words of at least this share are held by every task (at most 1 / WORD_SHARE), rarer ones are joined.
WORD_COUNT, WORD_SHARE = 8, 2e-7
DISCOUNT = 0.6
# Nats of likelihood that a context must gain over its suffix for each follower it stores.
MIN_GAIN = 3.0
# Runs are counted in this many bins, or more if a bin would get more tokens than this.
BINS, BIN_TOKENS = 1024, 1 << 21
# Stands for the rank of every word that tasks don't hold, of which there are fewer than this.
OTHER = (1 << 24) - 2

END = np.uint64(0x5DEECE66D1234567)


def _tokens(block: W.Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text, each text closed by ``END``, and their rows."""
    start, end, row = W.spans(block)
    word = W.hashes(block.data, start, end)
    last = np.searchsorted(row, np.arange(block.rows), "right")
    return np.insert(word, last, END), np.insert(row, last, np.arange(block.rows))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return W.mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


class Lookup:
    """Sorted 64-bit keys with a small bitmap in front, for many misses."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = [v[order] for v in values]
        self.bits = np.zeros(1 << 24, bool)
        self.bits[(self.keys >> np.uint64(40)).astype(np.int64)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of every key, or -1."""
        out = np.full(len(keys), -1, np.int64)
        maybe = np.flatnonzero(self.bits[(keys >> np.uint64(40)).astype(np.int64)])
        if len(maybe) and len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
            hit = self.keys[at] == keys[maybe]
            out[maybe[hit]] = at[hit]
        return out


def _word_counts(texts: DataFrame) -> DataFrame:
    """Number ``n`` of every word and of the ends, by hash ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(0), 8 * W.BLOCK_BYTES):
                key, n = np.unique(_tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _distinct(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of every distinct key, the sum of its ``n``, and for every place which distinct key it has."""
    order = np.argsort(key)
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    which = np.empty(len(key), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[first], np.add.reduceat(n[order], first) if len(key) else n, which


@dataclass
class Stretches:
    """Pairs of neighbouring words with the words around them, ``n`` times each.

    ``left`` and ``right`` are the numbers of words before and after a pair; the
    ``words`` of all stretches follow each other.
    """

    left: np.ndarray
    right: np.ndarray
    n: np.ndarray
    words: np.ndarray

    def where(self, kept: np.ndarray) -> Stretches:
        words = self.words[np.repeat(kept, self.left + self.right + 2)]
        return Stretches(self.left[kept], self.right[kept], self.n[kept], words)

    def pairs(self) -> np.ndarray:
        """Place of every pair's first word."""
        size = self.left + self.right + 2
        return np.cumsum(size) - size + self.left


def _stretches(word: np.ndarray, row: np.ndarray, rank: np.ndarray, longest: int) -> tuple[np.ndarray, Stretches]:
    """The stretch around every pair of words in which it is the rarest pair, and a hash of each pair.

    ``rank`` is higher for rarer words and negative for those that no frequent run
    holds.  A run of words lies in the stretch of its own rarest pair (the first, if
    equal), so every run is in one stretch wherever it occurs.  The words are places.
    """
    pair = _pair(word[:-1], word[1:])
    inside = (row[:-1] == row[1:]) & (rank[:-1] >= 0) & (rank[1:] >= 0)
    rarity = np.maximum(rank[:-1], rank[1:]).astype(np.uint64) << np.uint64(40) | pair >> np.uint64(24)
    rarity[~inside] = np.iinfo(np.uint64).max
    left, right = np.zeros((2, len(pair)), np.int64)
    before, after = inside.copy(), inside.copy()
    for far in range(1, longest - 1):
        before[:far] = after[-far:] = False
        before[far:] &= rarity[:-far] < rarity[far:]
        after[:-far] &= rarity[far:] <= rarity[:-far]
        left += before
        right += after
    at = np.flatnonzero(inside)
    left, right = left[at], right[at]
    whole = _pair(pair[at], (left * longest + right).astype(np.uint64))
    for far in range(1, longest - 1):
        for has, place in ((left >= far, at - far), (right >= far, at + 1 + far)):
            whole[has] = _pair(whole[has], word[place[has]])
    first, n, _ = _distinct(whole, np.ones(len(whole), np.int64))
    at, left, right = at[first], left[first], right[first]
    size = left + right + 2
    places = np.repeat(at - left - np.cumsum(size) + size, size) + np.arange(size.sum())
    return W.mix(rarity[at]), Stretches(left, right, n, places)


def _packed(found: Stretches, rank: np.ndarray, word: np.ndarray) -> bytes:
    """Stretches as bytes: three for the rank of each word, and the hashes of words that share the last rank."""
    ranks = rank[found.words].astype("<u4")
    digits = ranks.view(np.uint8).reshape(-1, 4)[:, :3].T
    sides = np.stack([found.left, found.right]).astype(np.uint8)
    return b"".join([sides.tobytes(), found.n.astype("<u4").tobytes(), digits.tobytes(), word[found.words[ranks == OTHER]].tobytes()])


def _unpacked(data: bytes, count: int, common: np.ndarray) -> Stretches:
    """``count`` stretches from their bytes, with the hashes of their words."""
    left, right = np.frombuffer(data, np.uint8, 2 * count).reshape(2, -1).astype(np.int64)
    n = np.frombuffer(data, "<u4", count, 2 * count).astype(np.int64)
    size = int(left.sum() + right.sum()) + 2 * count
    digits = np.frombuffer(data, np.uint8, 3 * size, 6 * count).reshape(3, -1).astype(np.int64)
    rank = digits[0] | digits[1] << 8 | digits[2] << 16
    other = rank == OTHER
    words = np.empty(size, np.uint64)
    words[~other] = common[rank[~other]]
    words[other] = np.frombuffer(data, np.uint64, np.count_nonzero(other), 6 * count + 3 * size)
    return Stretches(left, right, n, words)


def _frequent_runs(texts: DataFrame, counts: DataFrame, common: np.ndarray, total: int, longest: int) -> DataFrame:
    """Runs of 2 to ``longest`` words that are counted often enough.

    Each has its ``size``, its hash ``key``, those of its words but the last
    (``context``) and but the first (``parent``), and its number ``n``.  ``common``
    has the hashes of the words that tasks hold, the most frequent first.

    Texts are dealt as stretches around pairs of words, so all places of a run meet in
    one bin, and what is sent grows with the text and not with the number of runs.
    """
    sieve = bitmap(counts.where(F.col("n") >= MIN_COUNT), "key")
    shared = texts.sparkSession.sparkContext.broadcast((common, Lookup(common, np.arange(len(common))), sieve))
    bins = max(BINS, total // BIN_TOKENS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ranks, sieve = shared.value
        for batch in batches:
            for block in W.blocks(batch.column(0), 2 * W.BLOCK_BYTES):
                word, row = _tokens(block)
                at = ranks.find(word)
                rank = np.where(marked(sieve, word), OTHER, -1)
                rank[at >= 0] = ranks.values[0][at[at >= 0]]
                pair, found = _stretches(word, row, rank, longest)
                bin_ = (pair % np.uint64(bins)).astype(np.int64)
                order = np.argsort(bin_, kind="stable")
                size = (found.left + found.right + 2)[order]
                start = (found.pairs() - found.left)[order]
                ends = np.cumsum(size)
                words = found.words[np.repeat(start - ends + size, size) + np.arange(size.sum())]
                left, right, n, bin_ = found.left[order], found.right[order], found.n[order], bin_[order]
                cuts = np.flatnonzero(np.diff(bin_, prepend=-1, append=-1))
                edges = np.append(0, ends)[cuts]
                rows = []
                for k in range(len(cuts) - 1):
                    here = slice(cuts[k], cuts[k + 1])
                    data = _packed(Stretches(left[here], right[here], n[here], words[edges[k] : edges[k + 1]]), rank, word)
                    rows.append((int(bin_[cuts[k]]), int(cuts[k + 1] - cuts[k]), len(data), pa.compress(data, "zstd", asbytes=True)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bin", "stretches", "bytes", "data"])

    def count(table: pa.Table) -> pa.Table:
        common = shared.value[0]
        parts = [
            _unpacked(pa.decompress(data, size, "zstd", asbytes=True), n, common)
            for n, size, data in zip(*(table[c].to_pylist() for c in ("stretches", "bytes", "data")), strict=True)
        ]
        found = Stretches(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("left", "right", "n", "words")))
        at = found.pairs()
        _, n, which = _distinct(_pair(found.words[at], found.words[at + 1]), found.n)
        # a run is no more frequent than the pair that it lies around
        found = found.where((n >= MIN_COUNT)[which])
        at, run, rows = found.pairs(), found.words, []
        for size in range(2, longest + 1):
            shorter, run = run, _pair(run[:-1], run[1:])
            fits = [np.flatnonzero((found.left >= k) & (found.right >= size - 2 - k)) for k in range(size - 1)]
            places = np.concatenate([at[fit] - k for k, fit in enumerate(fits)])
            first, n, _ = _distinct(run[places], found.n[np.concatenate(fits)])
            first, n = places[first[n >= MIN_COUNT]], n[n >= MIN_COUNT]
            rows.append((shorter[first], shorter[first + 1], np.full(len(n), size, np.int32), n, run[first]))
        columns = (np.concatenate(c) for c in zip(*rows, strict=True))
        return pa.table([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], ["context", "parent", "size", "n", "key"])

    dealt = texts.mapInArrow(deal, "bin long, stretches long, bytes long, data binary")
    return saved(dealt.groupBy("bin").applyInArrow(count, "context long, parent long, size int, n long, key long"))


def _weights(runs: DataFrame, counts: DataFrame, total: int, distinct: int, longest: int) -> DataFrame:
    """What every run of words adds to a text's log10 probability: ``key``, ``n`` and ``weight``.

    As a context, a run passes on the share that is left to its suffix.  As a context
    with a follower, it replaces what the suffix would have predicted.  The weight of
    a single word as a context is under the complement of its hash.
    """
    single = counts.where(F.col("n") >= MIN_COUNT)
    seen = single.select("key", "n").union(runs.select("key", "n")).toDF("context", "seen")
    shares = runs.join(seen, "context")
    before = single.select("key", F.col("n") / F.lit(total)).union(shares.select("key", F.col("n") / F.col("seen")))
    near = saved(shares.join(before.toDF("parent", "before"), "parent"))

    share = F.col("n") / F.col("seen")
    rest = F.greatest(F.lit(1e-9), 1 - F.sum(share))
    rest_before = F.greatest(F.lit(1e-9), 1 - F.sum("before"))
    gain = F.sum(F.col("n") * F.log(share / F.col("before"))) + F.first("seen") * rest * F.log(rest / rest_before)
    own = (F.col("n") - DISCOUNT) / F.col("seen")
    states = saved(
        near.groupBy("context")
        .agg((gain / F.count("*")).alias("gain"), (1 - F.sum(own)).alias("left"), F.first("seen").alias("n"), F.first("size").alias("size"))
        .where(F.col("gain") >= MIN_GAIN)
    )
    name = F.when(F.col("size") == 2, F.bitwise_not("context")).otherwise(F.col("context"))
    weights = states.select(name.alias("key"), "n", F.log10("left").alias("weight"))

    followers = near.drop("before").join(states.select("context", "left"), "context", "left")
    shorter = single.select("key", (F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    for size in range(2, longest + 1):
        passed_on = F.col("left") * F.col("below")
        level = followers.where(F.col("size") == size).join(shorter.toDF("parent", "below"), "parent")
        level = saved(level.select("key", "n", F.coalesce(own + passed_on, "below").alias("p"), passed_on.alias("passed_on")))
        weights = weights.union(level.where("passed_on is not null").select("key", "n", F.log10(F.col("p") / F.col("passed_on"))))
        shorter = level.select("key", "p")
    return saved(weights.groupBy("key").agg(F.max("n").alias("n"), F.sum("weight").alias("weight")))


def _arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select(*columns).toArrow()
    return [x.view(np.uint64) if x.dtype == np.int64 else x for x in (table[c].to_numpy() for c in columns)]


@dataclass
class SuffixTree:
    """``words``: log10 probabilities of frequent words; ``runs``: weights of frequent runs of up to
    ``longest`` words; ``rare``: all other words and runs, by ``key``, with what they add to both
    scores; ``rare_runs``: bitmaps of the low and high halves of the runs' keys among them."""

    tokens: int
    distinct: int
    longest: int
    words: Lookup
    runs: Lookup
    rare: DataFrame
    rare_runs: tuple[np.ndarray, np.ndarray]


def fit(texts: DataFrame, depth: int = DEPTH) -> SuffixTree:
    """Learn a tree from a one-column frame of texts (NULL: an empty text, one end)."""
    counts = saved(_word_counts(texts))
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    total = total or 0
    usual = F.col("n") >= max(WORD_COUNT, WORD_SHARE * total)
    key, n = _arrays(counts.where(usual), "key", "n")
    words = Lookup(key, np.log10((n.astype(float) + 1) / (total + distinct + 1)))

    common = key[np.argsort(-n)][: np.count_nonzero(n >= MIN_COUNT)]
    runs = _frequent_runs(texts, counts, common, total, depth + 1)
    weights = _weights(runs, counts, max(total, 1), distinct, depth + 1)
    held = F.col("n") >= RUN_SHARE * total
    joined = weights.where(~held)
    word = counts.where(~usual).select("key", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("gain"))
    rare = word.union(joined.select("key", F.lit(0), F.lit(0.0), "weight"))
    # two marks for each run, since every foreign run that passes is shuffled
    marks = bitmap(joined, "key"), bitmap(joined.select(F.shiftright("key", 32).alias("high")), "high")
    return SuffixTree(total, distinct, depth + 1, words, Lookup(*_arrays(weights.where(held), "key", "weight")), rare, marks)


def score(docs: DataFrame, tree: SuffixTree, text: str = "text") -> DataFrame:
    """Replace the text of every row by its scores.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by single words) and ``score`` (by the tree).
    An empty or NULL text is one end.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tree.words, tree.runs, tree.rare_runs))
    longest, unseen = tree.longest, -np.log10(tree.tokens + tree.distinct + 1)
    names = {"n_tokens": "long", "usual": "long", "base_score": "double", "score": "double", "rare": "array<long>"}

    def measure(block: W.Block) -> dict[str, object]:
        words, runs, (low, high) = shared.value
        word, row = _tokens(block)
        n = block.rows
        at = words.find(word)
        usual = at >= 0
        alone = np.full(len(word), unseen)
        alone[usual] = words.values[0][at[usual]]
        base = np.bincount(row, alone, n)
        gain = np.zeros(n)
        rare, rare_row = [word[~usual]], [row[~usual]]
        run = word
        for size in range(1, longest + 1):
            if size > 1:
                run = _pair(run[:-1], run[1:])
            # a text's end is no context
            inside = row[: len(run)] == row[size - 1 :] if size > 1 else word != END
            key = run if size > 1 else ~word
            at = np.where(inside, runs.find(key), -1)
            held = np.flatnonzero(at >= 0)
            if len(held):
                gain += np.bincount(row[held], runs.values[0][at[held]], n)
            other = np.flatnonzero(inside & (at < 0) & marked(low, key))
            other = other[marked(high, key[other] >> np.uint64(32))]
            rare.append(key[other])
            rare_row.append(row[other])
        keys, rows = np.concatenate(rare), np.concatenate(rare_row)
        cut = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
        return {
            "n_tokens": np.bincount(row, minlength=n).astype(np.int64),
            "usual": np.bincount(row[usual], minlength=n).astype(np.int64),
            "base_score": base,
            "score": base + gain,
            "rare": pa.ListArray.from_arrays(cut, pa.array(keys[np.argsort(rows, kind="stable")].view(np.int64))),
        }

    scored = W.add_measures(docs.drop("n_known"), text, names, measure, keep_text=False)
    scored = saved(scored.withColumn("__row", F.monotonically_increasing_id()))
    found = scored.select("__row", F.explode("rare").alias("key")).join(tree.rare, "key")
    sums = found.groupBy("__row").agg(F.sum("known").alias("__known"), F.sum("base").alias("__base"), F.sum("gain").alias("__gain"))
    known, base, gain = (F.coalesce(c, F.lit(0)) for c in ("__known", "__base", "__gain"))
    return (
        scored.drop("rare")
        .join(sums, "__row", "left")
        .withColumns({"n_known": F.col("usual") + known, "base_score": F.col("base_score") + base, "score": F.col("score") + base + gain})
        .drop("__row", "__known", "__base", "__gain", "usual")
    )
