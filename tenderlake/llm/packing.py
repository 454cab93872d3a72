"""Packing documents into training sequences by power-of-two decomposition.

Every document's tokens are cut into pieces whose lengths are powers of two. Each piece is a whole
sequence: batches are filled from one length at a time, so nothing is padded, and no sequence holds
text of two documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenderlake.llm.tokens import Encoder, Vocabulary, read_vocabulary
from tenderlake.llm.words import slices


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Pieces of ``longest`` (a power of two) first, then one for each binary digit of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(vocabulary: Vocabulary, longest: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = encoder.encode_column(part.column(1))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                sizes = np.diff(at) + 1
                lengths = [piece_lengths(int(n), longest) for n in sizes]
                each = np.array([len(x) for x in lengths], np.int64)
                flat = np.concatenate(lengths).astype(np.int64)
                ends = np.cumsum(flat)
                owner = np.repeat(np.arange(len(part)), each)
                whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(flat), [None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner)), pa.array(ends - flat - (np.cumsum(sizes) - sizes)[owner]), pa.array(flat), whole.cast(pa.binary()), pa.array(sizes[owner])],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return cut


def pack_by_length(docs: DataFrame, vocabulary: Vocabulary | None = None, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut each document into sequences whose lengths are powers of two, at most ``longest``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's tokens are
    those of its text and ``end_id``, so a null or empty text has one. Repeated rows are packed
    each by itself.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``
    (the bucket that batches are filled from), ``ids`` (binary, little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there, always 0). One scan does it
    all: rows are neither shuffled nor gathered.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    cut = _cut(vocabulary or read_vocabulary(), longest, end_id)
    pieces = docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
