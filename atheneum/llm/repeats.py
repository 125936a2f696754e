"""Remove passages that occur more than once in a corpus, by merged Burrows-Wheeler transforms.

A passage counts as repeated if ``length`` bytes of it also start anywhere else,
in the same text or another.  Every stretch of that many bytes (a window) has an
anchor: its smallest hash of 16 bytes.  Equal windows have equal anchors at equal
places, so windows can be dealt out by anchor and each bucket settled alone.

Within a bucket, strings are read as symbols of eight bytes, counted from the
anchor.  Shards of them are suffix-sorted one by one; their transforms are then
merged by refining the interleave one symbol at a time, which also gives the
common prefixes.  Suffixes that share all whole symbols of a window form a
repeated interval; the bytes left over before and after are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words
from atheneum.llm.graph import bitmap, marked
from atheneum.session import fresh_folder

GRAM = 16
SYMBOL = 8
# Anchors with more than this share of all places are avoided, so at most 4,096 are known to every task.
COMMON_SHARE = 1 / 4096
BUCKET_BYTES = 8 << 20
SHARD_SYMBOLS = 1 << 18
BLOCK_BYTES = 1 << 16
_LOW = np.uint64(0xFFFFFFFF)
_TOP = np.uint64(1 << 63)


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from every byte on."""
    out, span, power = words.mix(data.astype(np.uint64) + np.uint64(1)), 1, 0x9E3779B97F4A7C15
    while span < GRAM:
        out = out[:-span] * np.uint64(power) + out[span:]
        span, power = 2 * span, power * power % 2**64
    return words.mix(out)


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` values in a row."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, length: int, common: np.ndarray | None = None) -> np.ndarray:
    """Where the anchor of every window lies; ``common`` hashes are taken only where there is no other."""
    order = (hashes >> np.uint64(1) & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    if common is not None and len(common):
        slots = np.zeros(1 << 16, bool)
        slots[(common & np.uint64(0xFFFF)).astype(np.int64)] = True
        maybe = np.flatnonzero(slots[hashes.astype(np.uint16)])
        at = np.minimum(np.searchsorted(common, hashes[maybe]), len(common) - 1)
        order[maybe[common[at] == hashes[maybe]]] |= _TOP
    return (smallest(order, length - GRAM + 1) & _LOW).astype(np.int64)


def inner_windows(block: words.Block, length: int) -> np.ndarray:
    """Which windows of a block lie within one text."""
    ends = block.offsets[1:]
    change = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(change, np.maximum(ends - length + 1, block.offsets[:-1]), 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[: len(block.data) - length + 1] == 0


def runs(anchor: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every stretch of chosen windows with one anchor."""
    edge = np.ones(len(anchor) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    at = np.flatnonzero(edge)
    held = inside[at[:-1]]
    return at[:-1][held], at[1:][held] - 1


def anchor_counts(docs: DataFrame, length: int) -> DataFrame:
    """How many places every anchor is at: ``gram``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(0), BLOCK_BYTES):
                if len(block.data) >= length:
                    hashes = grams(block.data)
                    anchor = anchors(hashes, length)
                    first, _ = runs(anchor, inner_windows(block, length))
                    found, n = np.unique(hashes[anchor[first]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def shared_strings(docs: DataFrame, length: int, repeated: np.ndarray, common: np.ndarray) -> DataFrame:
    """Where strings around repeated anchors lie, with the bytes of those that a task meets for the first time.

    ``docs`` has an id, ``text_key`` and ``text``.  A string holds all windows in a
    row with one anchor: fewer than twice ``length`` bytes.  ``met`` says how often
    the task had met the string before (2 at most).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # strings met once, and those met more often
        seen: tuple[set[int], set[int]] = (set(), set())
        for batch in batches:
            for block in words.blocks(batch.column("text"), BLOCK_BYTES):
                if len(block.data) < length:
                    continue
                hashes, inside = grams(block.data), inner_windows(block, length)
                anchor = anchors(hashes, length)
                first, last = runs(anchor, inside)
                change = np.zeros(len(inside) + 1, np.int8)
                known = marked(repeated, hashes[anchor[first]])
                change[first[known]] += 1
                change[last[known] + 1] -= 1
                anchor = anchors(hashes, length, common)
                first, last = runs(anchor, np.cumsum(change[:-1], dtype=np.int8) > 0)
                at, end = anchor[first], last + length
                digest = words.hashes(block.data, first, end, fold_case=False)
                data, texts, met = memoryview(block.data), [], []
                for low, high, key in zip(first.tolist(), end.tolist(), (digest ^ words.mix(hashes[at])).tolist(), strict=True):
                    times = (key in seen[0]) + (key in seen[1])
                    if times < 2:
                        seen[times].add(key)
                    texts.append(None if times else data[low:high].tobytes())
                    met.append(times)
                row = np.searchsorted(block.offsets, first, "right") - 1
                source = pa.array(row + block.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(source),
                        batch.column("text_key").take(source),
                        pa.array(first - block.offsets[row]),
                        pa.array(hashes[at].view(np.int64)),
                        pa.array(digest.view(np.int64)),
                        pa.array((at - first).astype(np.int32)),
                        pa.array(met, pa.int8()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "text_key", "start", "gram", "digest", "anchor", "met", "string"],
                )

    columns = f"doc_id {id_type}, text_key long, start long, gram long, digest long, anchor int, met byte, string binary"
    return docs.select("doc_id", "text_key", "text").mapInArrow(run, columns)


def refine(block: np.ndarray, rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order ``rows`` within their blocks by ``key``, which ascends with the blocks, and part those that differ.

    ``block`` says for every row at what place of the whole order its block starts.
    Returns the rows that still share a block, and the places where blocks were parted.
    """
    order = np.argsort(key, kind="stable")
    key, old = key[order], block[rows[order]]
    fresh, outer = np.ones(len(key) + 1, bool), np.ones(len(key), bool)
    fresh[1:-1] = key[1:] != key[:-1]
    outer[1:] = old[1:] != old[:-1]
    place = np.arange(len(key))
    place += old - np.maximum.accumulate(np.where(outer, place, 0))
    block[rows[order]] = np.maximum.accumulate(np.where(fresh[:-1], place, 0))
    tied = np.empty(len(key), bool)
    tied[order] = ~(fresh[:-1] & fresh[1:])
    return rows[tied], place[fresh[:-1] & ~outer]


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix-sort one shard: its Burrows-Wheeler transform and the place that each row stands for.

    ``symbols`` holds strings one after another, each closed by a 0 that occurs
    nowhere else.  Closing symbols count as different, in the order of their strings.
    """
    n, closing = len(symbols), symbols == 0
    block, step = np.zeros(n, np.int64), 1
    rows, _ = refine(block, np.arange(n), np.where(closing, np.arange(n) - n, symbols))
    while len(rows):
        rows, _ = refine(block, rows, block[rows] << 32 | block[rows + step])
        step *= 2
    order = np.empty(n, np.int64)
    order[block] = np.arange(n)
    return symbols[order - 1], order


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by their transforms alone, as far as ``depth`` symbols.

    Returns, for every row of the shards in turn, where its block of equal prefixes
    starts in the merged order; and for every merged place how many symbols it
    shares with the one before it (``depth`` at most).  Each round refines blocks by
    the blocks of the following suffixes.  The rows of a shard are in order already,
    so the stable sort only merges them, and rows that stand alone take no part.
    """
    base = np.cumsum([0, *map(len, shards)])
    following = np.concatenate([np.argsort(x, kind="stable") + low for x, low in zip(shards, base, strict=False)])
    head = np.concatenate(shards)[following]
    n = len(head)
    block, common, rows = np.zeros(n, np.int64), np.full(n, depth, np.int64), np.arange(n)
    key = np.where(head == 0, rows - n, head)
    for shared in range(depth):
        if not len(rows):
            break
        rows, parted = refine(block, rows, key)
        common[parted] = shared
        key = block[rows] << 32 | block[following[rows]]
    common[:1] = 0
    return block, common


def repeated_parts(strings: list[bytes], anchor: np.ndarray, weight: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which part of every string is covered by repeated windows: first byte and end (equal: none).

    ``weight`` says how often a string occurs.  Two windows of a string always
    overlap, so the part has no gap.
    """
    size = np.array([len(x) for x in strings])
    pad = -anchor % SYMBOL
    cells = -(-(pad + size) // SYMBOL) + 1
    ends = np.cumsum(cells)
    data = np.zeros(ends[-1] * SYMBOL, np.uint8)
    begin = (ends - cells) * SYMBOL + pad
    flat = np.frombuffer(b"".join(strings), np.uint8)
    data[np.arange(len(flat)) + np.repeat(begin - (np.cumsum(size) - size), size)] = flat
    raw = data.view(">u8").astype(np.uint64)
    symbols = np.unique(raw, return_inverse=True)[1] + 1
    symbols[ends - 1] = 0

    cuts = np.unique(ends[np.minimum(np.searchsorted(ends, np.arange(0, ends[-1], SHARD_SYMBOLS) + SHARD_SYMBOLS), len(ends) - 1)])
    bounds = list(zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True))
    shards = [transform(symbols[a:b]) for a, b in bounds]
    place = np.concatenate([order + a for (_, order), (a, _) in zip(shards, bounds, strict=True)])
    whole = (length - SYMBOL + 1) // SYMBOL
    block, common = merge_transforms([before for before, _ in shards], whole)
    # a repeated interval is a block with a second member
    member = np.append(common[1:], 0)[block] >= whole

    # windows that start `early` bytes before a whole symbol
    low, high = np.full(len(strings), 1 << 40), np.full(len(strings), -1)
    owner = np.repeat(np.arange(len(strings)), cells)[place]
    for early in range(SYMBOL):
        late = length - early - whole * SYMBOL
        start = place * SYMBOL - early - begin[owner]
        inside = (start >= 0) & (start + length <= size[owner])
        ok = np.flatnonzero(inside & member)
        at = place[ok]
        after = [raw[at + whole + k] for k in range(-(-late // SYMBOL))]
        if late % SYMBOL:
            after[-1] = after[-1] >> np.uint64(8 * (SYMBOL - late % SYMBOL))
        key = words.mix(block[ok].astype(np.uint64) + np.uint64(1))
        for part in (raw[at - 1] & np.uint64((1 << 8 * early) - 1), *after):
            key = words.mix(key ^ part) + np.uint64(0x9E3779B97F4A7C15)
        again = np.concatenate([ok[words.repeated(key)[0]], np.flatnonzero(inside & (weight[owner] > 1))])
        np.minimum.at(low, owner[again], start[again])
        np.maximum.at(high, owner[again], start[again] + length)
    return np.where(high < 0, 0, low), np.maximum(high, 0)


def removed_runs(spans: np.ndarray) -> np.ndarray:
    """Unite byte ranges (rows of start and end) that overlap or touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)
    return np.stack([spans[new, 0], reach[last]], 1)


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes (at least 32) out of all texts.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``spans`` (their starts and ends in bytes) and
    ``kept`` (the remaining bytes; a cut may part the bytes of a character).  All
    copies of a passage go, the first one too.  NULL and empty texts have no bytes;
    a text shorter than ``length`` stays as it is; repeated rows are copies of each
    other; other columns are ignored.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    chosen = chosen.withColumn("text_key", F.xxhash64("text"))

    folder = fresh_folder(spark, "anchors")
    anchor_counts(chosen, length).where("n > 1").write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("n") > total * COMMON_SHARE).select("gram").toArrow()["gram"].to_numpy()
    common = np.sort(common.view(np.uint64))

    folder = fresh_folder(spark, "strings")
    shared_strings(chosen, length, bitmap(counted, "gram"), common).write.parquet(folder)
    found = spark.read.parquet(folder)
    volume = found.agg(F.sum(F.length("string"))).first()[0] or 0
    buckets = max(1, -(-volume // BUCKET_BYTES))

    def settle(table: pa.Table) -> pa.Table:
        rows = table.group_by(["gram", "digest"]).aggregate([("string", "max"), ("anchor", "max"), ("gram", "count")]).combine_chunks()
        weight, anchor = rows["gram_count"].to_numpy(), rows["anchor_max"].to_numpy()
        low, high = repeated_parts(rows["string_max"].to_pylist(), anchor, weight, length)
        out = rows.select(["gram", "digest"]).append_column("low", pa.array(low)).append_column("high", pa.array(high))
        return out.filter(pa.array(high > 0))

    # each task sends a string once, and once more without its bytes if it has met it again
    sent = found.where("met < 2").select("gram", "digest", "anchor", "string", F.pmod("gram", F.lit(buckets)).alias("bucket"))
    parts = sent.groupBy("bucket").applyInArrow(settle, "gram long, digest long, low long, high long")
    spans = (
        found.select("doc_id", "text_key", "start", "gram", "digest")
        .join(parts, ["gram", "digest"])
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("high")).alias("b"))).alias("found"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    joined = chosen.join(spans, same, "left").select("doc_id", "text", "found")
    id_type = joined.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column("text")):
                gone, kept = [], []
                for k in range(block.rows):
                    data = block.data[block.offsets[k] : block.offsets[k + 1]].tobytes()
                    ranges = batch.column("found")[block.first + k]
                    spans = np.zeros((0, 2), np.int64)
                    if ranges.is_valid:
                        spans = removed_runs(np.stack([x.to_numpy() for x in ranges.values.flatten()], 1))
                    edges = [0, *spans.ravel().tolist(), len(data)]
                    gone.append(spans.tolist())
                    kept.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
                n_bytes = np.diff(block.offsets)
                columns = {
                    "doc_id": batch.column("doc_id").slice(block.first, block.rows),
                    "n_bytes": pa.array(n_bytes),
                    "n_removed": pa.array(n_bytes - np.array([len(x) for x in kept])),
                    "n_spans": pa.array([len(x) for x in gone], pa.int64()),
                    "spans": pa.array(gone, pa.list_(pa.list_(pa.int64()))),
                    "kept": pa.array(kept, pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    columns = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary"
    return joined.mapInArrow(cut, columns)
