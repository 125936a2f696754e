"""Near-duplicate documents by b-bit MinHash over word shingles.

Documents with the same shingle set are one node, so groups of copies cost one
signature.  Signatures of full minima form band buckets; the kept low bits of the
minima estimate a pair's similarity, and full shingle sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atheneum.llm import words as W
from atheneum.llm.graph import Matcher, bitmap, components, links_within, marked, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.75
BANDS, BAND_ROWS = 32, 4
KEPT_BITS = 4
# Standard deviations that an estimate may lie below the threshold before its pair is dropped unconfirmed.
MARGIN = 5.0
# Bytes of shingle sets that one task compares with one another.
TILE_BYTES = 16 << 20

_rng = np.random.default_rng(7)
_FLIP = _rng.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_STEP = _rng.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(block: W.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, and the row of each, in row order."""
    start, end, row = W.spans(block)
    word = W.hashes(block.data, start, end)
    keys, first = W.windows(word, row, size)
    at = row[first]
    counts = np.bincount(row, minlength=block.rows)
    for few in range(1, size):
        whole, begin = W.windows(word, row, few)
        short = counts[row[begin]] == few
        keys, at = np.concatenate([keys, whole[short]]), np.concatenate([at, row[begin][short]])
    order = np.argsort(at, kind="stable")
    keys, at = keys[order], at[order]
    salted = keys ^ W.mix(at.astype(np.uint64) + np.uint64(1))
    new = ~W.repeated(salted)[1]
    return keys[new], at[new]


def _set_ids(keys: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
    """One number for each text's set of shingles, whatever their order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(keys ^ np.uint64(0x5851F42D4C957F2D)))])
    cut = np.searchsorted(at, np.arange(rows + 1))
    return W.mix(sums[cut[1:]] - sums[cut[:-1]] + np.diff(cut).astype(np.uint64)).view(np.int64)


def _sketch(block: W.Block, size: int) -> dict[str, object]:
    keys, at = _shingles(block, size)
    sizes = np.bincount(at, minlength=block.rows)
    full = np.flatnonzero(sizes)
    heads = np.searchsorted(at, full)
    minima = np.zeros((len(full), BANDS * BAND_ROWS), np.uint32)
    low = (keys >> np.uint64(32)).astype(np.uint32)
    for k in range(minima.shape[1] if len(full) else 0):
        minima[:, k] = np.minimum.reduceat((low ^ _FLIP[k]) * _STEP[k], heads)
    band = np.zeros((len(full), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        band = W.mix(band + minima[:, k::BAND_ROWS].astype(np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(2**40))
    bits = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - KEPT_BITS)).astype(np.uint8)
    packed = bits[:, 0::2] << 4 | bits[:, 1::2]
    signature: list[bytes | None] = [None] * block.rows
    for at_row, row in zip(full.tolist(), packed, strict=True):
        signature[at_row] = row.tobytes()
    lengths = np.where(sizes > 0, 1, 0)

    def spread(values: np.ndarray) -> pa.Array:
        cuts = np.concatenate([[0], np.cumsum(lengths * values.shape[1])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.reshape(-1)))

    return {
        "n_shingles": sizes.astype(np.int64),
        "set_id": _set_ids(keys, at, block.rows),
        "signature": pa.array(signature, pa.binary()),
        "bands": spread(band.view(np.int64)),
    }


def signatures(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without their text, with ``n_shingles``, ``set_id``, ``signature`` (packed low bits) and ``bands``."""
    columns = {"n_shingles": "long", "set_id": "long", "signature": "binary", "bands": "array<long>"}
    return W.add_measures(docs, text, columns, lambda block: _sketch(block, shingle_words), keep_text=False)


def _estimated(cutoff: float) -> Callable[[list[np.ndarray]], Matcher]:
    """Match signatures by the share of equal kept bits, less the hits that chance brings."""
    chance = 2.0**-KEPT_BITS
    slots = BANDS * BAND_ROWS
    allowed = slots - np.ceil((cutoff * (1 - chance) + chance) * slots)
    lowest = np.uint64(0x1111111111111111)

    def matcher(rows: list[np.ndarray]) -> Matcher:
        packed = np.stack(rows)

        def linked(at: int, rest: np.ndarray) -> np.ndarray:
            differ = packed[at] ^ packed[rest]
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)
            return np.bitwise_count(differ & lowest).sum(axis=1) <= allowed

        return linked

    return matcher


def _confirmed(percent: int) -> Callable[[list[np.ndarray]], Matcher]:
    """Match whole shingle sets: 100 * intersection >= percent * union."""

    def matcher(rows: list[np.ndarray]) -> Matcher:
        sizes = np.array([len(x) for x in rows])
        member = np.repeat(np.arange(len(rows)), sizes)
        values = np.concatenate(rows)
        order = np.argsort(values)
        new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
        number = np.empty(len(values), np.int64)
        number[order] = np.cumsum(new) - 1
        heads = np.concatenate([[0], np.cumsum(sizes)])
        mine = np.zeros(int(new.sum()), bool)
        left = {"member": member, "number": number}

        def linked(at: int, rest: np.ndarray) -> np.ndarray:
            if len(left["member"]) > 2 * sizes[rest].sum():
                open_ = np.zeros(len(rows), bool)
                open_[rest] = True
                keep = open_[left["member"]]
                left.update(member=left["member"][keep], number=left["number"][keep])
            own = number[heads[at] : heads[at + 1]]
            mine[own] = True
            shared = np.bincount(left["member"][mine[left["number"]]], minlength=len(rows))[rest]
            mine[own] = False
            return 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)

        return linked

    return matcher


def _shingle_sets(docs: DataFrame, text: str, wanted: np.ndarray, size: int) -> DataFrame:
    """(node, data): the shingles of every set that the bitmap marks, once for each task at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in W.blocks(batch.column(0)):
                keys, at = _shingles(block, size)
                ids = _set_ids(keys, at, block.rows)
                cut = np.searchsorted(at, np.arange(block.rows + 1))
                rows = [
                    r
                    for r in np.flatnonzero(marked(wanted, ids.view(np.uint64)) & (np.diff(cut) > 0)).tolist()
                    if ids[r] not in seen and not seen.add(ids[r])
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array([keys[cut[r] : cut[r + 1]].tobytes() for r in rows], pa.binary())],
                    ["node", "data"],
                )

    return docs.select(text).mapInArrow(run, "node long, data binary")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id that can be reached over links, itself included) and ``kept``
    (the id is its component's).  A text of fewer words than a shingle is one
    shingle; NULL, empty and blank texts have none and stand alone.  Rows that
    share an id are judged by their own texts.  A NULL id can only be its own
    component's when no linked row has an id.
    """
    sketched = saved(
        signatures(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), "text", shingle_words)
    )
    nodes = (
        sketched.where("n_shingles > 0")
        .groupBy(F.col("set_id").alias("node"))
        .agg(F.first("signature").alias("data"), F.first("bands").alias("bands"))
    )
    spread = (similarity * (1 - similarity) / (BANDS * BAND_ROWS)) ** 0.5
    close = links_within(
        nodes.select(F.explode("bands").alias("group"), "node", "data"),
        _estimated(similarity - MARGIN * spread),
        TILE_BYTES // 8,
    )
    coarse = saved(components(close))
    sets = _shingle_sets(docs, text, bitmap(coarse, "node"), shingle_words).dropDuplicates(["node"])
    links = links_within(
        sets.join(coarse, "node").select(F.col("label").alias("group"), "node", "data"),
        _confirmed(round(100 * similarity)),
        TILE_BYTES,
    )
    joined = sketched.select("id", "n_shingles", "set_id").join(
        components(links).withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labelled = joined.select("id", "n_shingles", F.coalesce("label", "set_id").alias("label"))
    smallest = labelled.where("n_shingles > 0").groupBy("label").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
