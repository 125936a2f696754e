"""Pack pieces of documents into as few token sequences as possible (best two fit)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pieces that one task packs together; each such block wastes less than one sequence more than a whole.
BLOCK_PIECES = 50_000


class _Shelf:
    """Unpacked pieces by length, with a bit mask of the lengths at hand."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = np.argsort(lengths, kind="stable")
        values, heads = np.unique(lengths[order], return_index=True)
        parts = np.split(order, heads[1:]) if len(order) else []
        self.of = {int(v): part.tolist()[::-1] for v, part in zip(values, parts, strict=True)}
        self.mask = sum(1 << v for v in self.of)

    def longest(self, room: int) -> int:
        """The largest length at hand that fits, else 0."""
        return max(0, (self.mask & ((2 << room) - 1)).bit_length() - 1) if room > 0 else 0

    def take(self, length: int) -> int:
        found = self.of[length].pop()
        if not self.of[length]:
            self.mask ^= 1 << length
        return found

    def give(self, length: int, piece: int) -> None:
        self.of[length].append(piece)
        self.mask |= 1 << length

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths that fill ``room`` most tightly, if they hold more than ``above``."""
        best, most = None, above
        first = self.longest(room - 1)
        while first and 2 * first > most:
            left = room - first
            second = self.longest(min(left, first))
            if second == first and len(self.of[first]) < 2:
                second = self.longest(first - 1)
            if second and first + second > most:
                best, most = (first, second), first + second
                if most == room:
                    break
            first = self.longest(first - 1)
        return best


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers, none over ``capacity``.

    A bin is filled greedily with the longest piece that still fits.  If a gap is
    left, its smallest piece gives way to two unpacked ones that fit the widened gap
    more tightly.
    """
    shelf, bins = _Shelf(lengths), []
    while shelf.mask:
        held: list[tuple[int, int]] = []
        room = capacity
        while length := shelf.longest(room):
            held.append((length, shelf.take(length)))
            room -= length
        if room and shelf.mask:
            smallest, piece = held[-1]
            if two := shelf.best_two(room + smallest, smallest):
                held.pop()
                held += [(x, shelf.take(x)) for x in two]
                shelf.give(smallest, piece)
        bins.append([piece for _, piece in held])
    return bins


def pack_sequences(
    pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece"), length: str = "length", block: int = BLOCK_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in its sequence) to every piece.

    Pieces must be from 1 to ``capacity`` long; full ones are sequences already.
    The rest is dealt at random into blocks of about ``block`` pieces, each packed
    by one task.  Equal rows are packed each for itself.
    """
    kept = pieces.drop("sequence_id", "offset")
    n = kept.count()
    blocks = max(1, -(-n // block))
    schema = StructType([*kept.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table[length].to_numpy()
        number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k, members in enumerate(best_two_fit(lengths, capacity)):
            number[members] = key[0].as_py() + k * blocks
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        table = table.drop_columns("__block")
        return table.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    # equal keys may repeat without bound, so a row number deals them apart
    spread = F.pmod(F.xxhash64(*keys, F.monotonically_increasing_id()), F.lit(blocks))
    return kept.withColumn("__block", spread).groupBy("__block").applyInArrow(pack, schema)
