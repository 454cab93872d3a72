"""Finding, reporting and masking spans of text (code points, end exclusive) in documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    plain: bool  # found by its plain pattern, not by the method that goes beyond it


Finder = Callable[[str], list[Span]]
SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])


def clear_of(found: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans of ``found`` that overlap none of ``taken``; both are in order."""
    out, at = [], 0
    for start, end in found:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            out.append((start, end))
    return out


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def find_spans(docs: DataFrame, find: Finder) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, plain) of each row; a null text is empty."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": s.kind, "start": s.start, "end": s.end, "plain": s.plain} for s in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(SPAN_TYPE))], ["doc_id", "spans"])

    kind = "doc_id long, spans array<struct<kind: string, start: long, end: long, plain: boolean>>"
    return docs.select("doc_id", "text").mapInArrow(found, kind)


def mask_spans(docs: DataFrame, find: Finder) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets; overlaps are joined."""

    def masked(text: str | None) -> str | None:
        spans = sorted(find(text or ""))
        if not spans:
            return text
        out, at, i = [], 0, 0
        while i < len(spans):
            start, end, kind, _ = spans[i]
            while i + 1 < len(spans) and spans[i + 1].start < end:
                i += 1
                end = max(end, spans[i].end)
            out += [text[at:start], f"[{kind}]"]
            at, i = end, i + 1
        return "".join([*out, text[at:]])

    place = docs.columns.index("text")

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], texts, *batch.columns[place + 1 :]], batch.schema.names)

    return docs.mapInArrow(rewritten, docs.schema)


def summarise(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of plain spans by kind, a SHA-256 of them, and all spans as kind:start:end, joined."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
