"""Token ids of whole documents, cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# Runs of white space beyond what that pattern can look ahead over; they are encoded apart.
LONG_BLANKS = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
END_OF_TEXT = "<|endoftext|>"
RANK_FILE = "byte_bpe_50k.tiktoken"
DOCUMENT_END = 0


@cache
def encoder(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary of ``folder``, loaded once in each Python worker."""
    with open(os.path.join(folder, RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def _parts(text: str) -> Iterator[str]:
    """The text, cut where long runs of white space begin and end as tokens."""
    done = 0
    for run in LONG_BLANKS.finditer(text):
        # the last blank belongs to the word after it
        last = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        yield text[done : run.start()]
        yield text[run.start() : last]
        done = last
    yield text[done:]


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """Ids of a whole text, then one end id; NULL is empty.  The marker for the end of a text is one id."""
    found = [encoder(folder).encode_to_numpy(part, allowed_special="all") for part in _parts(text or "")]
    return np.concatenate([*found, [DOCUMENT_END]]).astype("<u4")


def cuts(length: int, limit: int) -> list[int]:
    """Where pieces of at most ``limit`` start and end; only the first may be shorter than the limit."""
    first = length % limit or limit
    return [0, *range(first, length + 1, limit)]


def token_pieces(
    docs: DataFrame,
    limit: int,
    folder: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).

    Every document ends with one end id, so an empty or NULL text is one piece of
    one id.  ``folder`` holds the vocabulary (default: ``TOKENIZER_DIR``).
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                source, piece, start, data = [], [], [], []
                for row, value in enumerate(part.column(1)):
                    ids = token_ids(value.as_py(), folder)
                    at = cuts(len(ids), limit)
                    for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                        source.append(row)
                        piece.append(k)
                        start.append(a)
                        data.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(source, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in data], pa.int64()),
                        pa.array(data, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return chosen.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")
