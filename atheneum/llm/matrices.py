"""Write token ids as packed binary rows of equal length (best fit decreasing).

Every row is one line of an id matrix: little-endian unsigned 32-bit ids, filled up with
the pad id.  Beside it stand the cumulative lengths of its segments and each token's
position in its segment, so attention and positions can start anew at every document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one task packs together; each such block wastes at most one row more than a whole.
BLOCK_BYTES = 8 << 20
PAD = 0
ROW_SCHEMA = (
    "row_id long, n_tokens int, ids binary, segment_ends array<int>, positions binary, "
    "doc_ids array<{kind}>, pieces array<int>"
)


class CapacityTree:
    """Open bins by free room, in a segment tree over all rooms from 0 to the capacity.

    A node tells how many bins lie below it, so the tightest bin that still holds a
    piece is found in as many steps as the tree is deep.
    """

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.width
        while at:
            self.count[at] += change
            at //= 2

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of ``length`` or more, and its room."""
        at = length + self.width
        while not self.count[at]:
            # go up until a wider range opens to the right
            while at & 1:
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.width
        number = self.bins[room].pop()
        self._add(room, -1)
        return number, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: the longest piece first, each into the fullest bin that holds it."""
    tree, bins = CapacityTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take_tightest(length)
        if found is None:
            found = len(bins), capacity
            bins.append([])
        bins[found[0]].append(piece)
        tree.put(found[1] - length, found[0])
    return bins


def token_matrix(pieces: DataFrame, capacity: int, blocks: int) -> DataFrame:
    """Pack pieces (``doc_id``, ``piece``, ``ids``, as ``tokens.token_pieces`` gives them) into matrix rows.

    Returns ``row_id``, ``n_tokens``, ``ids`` (``capacity`` unsigned 32-bit ids),
    ``segment_ends`` (cumulative lengths), ``positions`` (unsigned 32-bit, from 0 in
    each segment, 0 in the padding), and the ``doc_ids`` and ``pieces`` of the segments.
    Pieces are dealt at random into ``blocks``, each packed by one task.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x, "<u4") for x in table["ids"].to_pylist()]
        lengths = np.array([len(x) for x in ids])
        out: dict[str, list] = {name: [] for name in ("row_id", "n_tokens", "ids", "segment_ends", "positions", "order")}
        for number, members in enumerate(best_fit_decreasing(lengths, capacity)):
            row, place = np.full(capacity, PAD, "<u4"), np.zeros(capacity, "<u4")
            ends = np.cumsum(lengths[members])
            row[: ends[-1]] = np.concatenate([ids[m] for m in members])
            place[: ends[-1]] = np.concatenate([np.arange(lengths[m]) for m in members])
            out["row_id"].append(key[0].as_py() + number * blocks)
            out["n_tokens"].append(int(ends[-1]))
            out["ids"].append(row.tobytes())
            out["segment_ends"].append(ends)
            out["positions"].append(place.tobytes())
            out["order"].append(members)
        cut = pa.array(np.cumsum([0, *map(len, out["order"])]).astype(np.int32))
        order = pa.array(np.concatenate(out["order"]).astype(np.int64))

        def listed(values: pa.Array | pa.ChunkedArray) -> pa.Array:
            values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
            return pa.ListArray.from_arrays(cut, values)

        return pa.table(
            {
                "row_id": pa.array(out["row_id"], pa.int64()),
                "n_tokens": pa.array(out["n_tokens"], pa.int32()),
                "ids": pa.array(out["ids"], pa.binary()),
                "segment_ends": listed(pa.array(np.concatenate(out["segment_ends"]).astype(np.int32))),
                "positions": pa.array(out["positions"], pa.binary()),
                "doc_ids": listed(table["doc_id"].take(order)),
                "pieces": listed(table["piece"].take(order)),
            }
        )

    spread = F.pmod(F.xxhash64("doc_id", "piece", F.crc32("ids"), F.monotonically_increasing_id()), F.lit(blocks))
    chosen = pieces.select(spread.alias("block"), "doc_id", "piece", "ids")
    return chosen.groupBy("block").applyInArrow(pack, ROW_SCHEMA.format(kind=kind))
