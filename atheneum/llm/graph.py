"""Connected components and small bitmaps over distributed tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.session import checkpoint_dir

BITMAP_BITS = 26


def saved(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Label connected nodes: ``edges`` (a, b) of longs give rows (node, label).

    The label is the smallest node of the component.  Every round ties each
    node's neighbours to the smallest of them, first over larger, then over
    smaller neighbours, which at least halves long chains; it ends when no edge
    changes.  Nodes with no edge to another node have no row.  Hot nodes cost
    one partial minimum per task, never a list of neighbours.
    """
    linked = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = linked.union(linked.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        linked = saved(small.union(down.toDF("a", "b")).distinct())
        now = linked.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labels = linked.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels.union(labels.select("label", "label")).distinct()


def bitmap(keys: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap of 2**bits bits that marks the low bits of every key in ``column``.

    Its size is fixed whatever the table holds: a fuller map lets more foreign
    keys pass, but never hides a marked one.
    """
    slots = keys.select(F.col(column).bitwiseAND(2**bits - 1).alias("slot"))
    marks = slots.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
    found = marks.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[found["at"].to_numpy()] = found["bit"].to_numpy().view(np.uint64)
    return out


def marked(map_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the bitmap."""
    slot = keys.astype(np.uint64) & np.uint64(64 * len(map_) - 1)
    return (map_[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


# Given the payloads of a group, a matcher tells which of ``rest`` a member is linked with.
Matcher = Callable[[int, np.ndarray], np.ndarray]


def spanning_links(n: int, linked: Matcher) -> list[tuple[int, int]]:
    """Links that connect whatever the matcher connects, without testing settled pairs.

    A member leaves ``rest`` once it is reached, so a cohesive group costs little
    more than one comparison for each member.
    """
    found, queue, rest = [], [0], np.arange(1, n)
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        at = queue.pop()
        hit = linked(at, rest)
        reached = rest[hit].tolist()
        found += [(at, x) for x in reached]
        queue += reached
        rest = rest[~hit]
    return found


def links_within(members: DataFrame, matcher: Callable[[list[np.ndarray]], Matcher], limit: int) -> DataFrame:
    """Links (a, b) between members of the same group, enough to connect what is linked.

    ``members`` has ``group`` and ``node`` (longs) and ``data`` (binary, a multiple
    of eight bytes).  A group of over ``limit`` bytes is dealt into tiles, and each
    pair of tiles is compared in a task of its own; small groups share tasks.  So no
    task holds more than about two tiles, however large a group is.
    """
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("n"), F.sum(F.length("data")).alias("bytes"))
        .where("n > 1")
        .select("group", F.ceil(F.col("bytes") / limit).alias("tiles"), "bytes")
    )
    sizes = saved(sizes)
    total = sizes.agg(F.sum(F.col("bytes") * F.col("tiles"))).first()[0] or 0
    bins = max(1, -(-int(total) // limit))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    dealt = (
        members.join(sizes.drop("bytes"), "group")
        .select("group", "node", "data", "tiles", tile.alias("tile"), F.explode(F.expr("sequence(0L, tiles - 1)")).alias("other"))
        .where("tiles = 1 or tile <> other")
        .select(F.xxhash64("group", F.least("tile", "other"), F.greatest("tile", "other")).alias("job"), "node", "data")
        .withColumn("bin", F.pmod("job", F.lit(bins)))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("job").combine_chunks()
        job, node = table["job"].to_numpy(), table["node"].to_numpy()
        data = table["data"].combine_chunks().to_pylist() if len(table) else []
        cuts = np.concatenate([[0], np.flatnonzero(job[1:] != job[:-1]) + 1, [len(job)]])
        pairs = []
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if high - low > 1:
                rows = [np.frombuffer(x, np.uint64) for x in data[low:high]]
                pairs += [(low + a, low + b) for a, b in spanning_links(high - low, matcher(rows))]
        at = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": node[at[:, 0]], "b": node[at[:, 1]]})

    return dealt.groupBy("bin").applyInArrow(compare, "a long, b long").where("a <> b")
