"""Words and word-shingle hashes of whole Arrow batches of texts, computed with numpy.

A word is a maximal run of characters other than the space and the control characters tab to
carriage return; all of these are single bytes in UTF-8, so words are cut on bytes. Equal words
get equal 64-bit hashes in every task. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole result."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _weights(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP + np.uint64(seed)) | np.uint64(1)


@dataclass
class Words:
    """Words of a run of texts: text i owns words ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray  # first byte of each word in ``data``
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray  # all bytes of the texts
    texts: np.ndarray  # byte offset of each text in ``data``, and the end


def segment_hashes(data: np.ndarray, starts: np.ndarray, seed: int = 1) -> np.ndarray:
    """A hash of each segment of ``data``; segments aren't empty, and each ends where the next starts."""
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, lengths)
    values = (data.astype(np.uint64) + np.uint64(1)) * _weights(int(lengths.max()), seed)[place]
    return mix(np.add.reduceat(values, starts))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text in them, with the end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about SLICE_BYTES of text, or one longer text."""
    _, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Cut and hash the words of each text; ``fold_case`` lower-cases A-Z first."""
    data, texts = text_bytes(column)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    if fold_case:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    n = len(data)
    opens = ~blank
    first = opens.copy()
    first[1:] &= blank[:-1]
    heads = texts[:-1][texts[:-1] < n]
    first[heads] = opens[heads]  # a text begins a new word even after a text without a final blank
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(texts), np.int64), none, none, none.astype(np.uint64), data, texts)
    stops = np.concatenate([np.flatnonzero(blank), texts[1:]])
    stops.sort()
    ends = stops[np.searchsorted(stops, starts, "right")]
    begins = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    hashes = segment_hashes(data[opens], begins)
    return Words(np.searchsorted(starts, texts), starts, ends, hashes, data, texts)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words inside one text, with offsets by text.

    A text of fewer than ``k`` words, but at least one, has its whole sequence as its only shingle.
    """
    counts = np.diff(words.offsets)
    many = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(many)])
    total = int(offsets[-1])
    first = np.repeat(words.offsets[:-1] - offsets[:-1], many) + np.arange(total)
    length = np.repeat(np.minimum(counts, k), many)
    salts = _weights(k, 2)
    out = length.astype(np.uint64)
    for i in range(k):
        inside = i < length
        out += np.where(inside, words.hashes[np.minimum(first + i, len(words.hashes) - 1)] * salts[i], np.uint64(0)) if total else out
    return mix(out), offsets
