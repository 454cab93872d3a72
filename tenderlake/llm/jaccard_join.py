"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two documents can only be similar enough if, under any one global order of all shingles, the
first few shingles of both have one in common. The join asks for that under two orders at once:
pairs that meet under the first order must also meet under the second, and have sketches that don't
differ too much, before their whole sets are built and compared. Both orders put the most frequent shingles last, so shared boilerplate rarely makes
documents meet. The orders only decide which pairs are compared, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from tenderlake.llm.components import connected_components
from tenderlake.llm.tables import Workspace
from tenderlake.llm.words import mix, shingles, slices, split_words

#: Up to so many of the most frequent shingles come last, by frequency; the list is sent to every task.
FREQUENT = 400_000
#: Shingles that a task gathers before it counts them.
COUNTED_AT_ONCE = 1_000_000
#: Up to so many small rows go to every task; beyond that, both sides of a join are shuffled.
SENT_ROWS = 500_000
#: 64-bit words of a set's parity sketch: every document's, and that of documents which stand in a pair.
SKETCH = 6
WIDE_SKETCH = 64


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each document (columns: id, text)."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, at = shingles(split_words(part.column(1), fold_case=True), words)
            yield part, [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(part))]


def _frequent(words: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            found, seen = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            often = seen >= 2
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(seen[often].astype(np.int64))], ["shingle", "seen"])

        for _, sets in _sets(batches, words):
            held.extend(sets)
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield counted()
        if held:
            yield counted()

    return count


def _most_frequent(counts: DataFrame, most: int) -> np.ndarray:
    """The shingles seen most often, the rarest of them first: at most ``most``, down to one frequency."""
    level = F.floor(F.log2("seen") * 16)
    total, least = 0, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += r["count"]
        if total > most:
            break
        least = r["level"]
    if least is None:
        return np.zeros(0, np.uint64)
    top = counts.where(level >= least).toArrow()
    shingle, seen = (top.column(i).to_numpy() for i in (0, 1))
    return shingle[np.lexsort((shingle, seen))].view(np.uint64)


class Order:
    """A global order of shingles: by a seeded hash, but frequent ones last by frequency."""

    def __init__(self, frequent: np.ndarray, seed: int) -> None:
        self.by_hash = np.argsort(frequent).astype(np.int32)
        self.frequent = frequent[self.by_hash]
        self.seed = np.uint64(seed)

    def first(self, members: np.ndarray, count: int) -> np.ndarray:
        place = mix(members + self.seed) >> np.uint64(1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, members), len(self.frequent) - 1)
            place = np.where(self.frequent[at] == members, np.uint64(1 << 63) + self.by_hash[at].astype(np.uint64), place)
        return members[np.argsort(place)[:count]]


def _prefix(members: np.ndarray, order: Order, least: Fraction) -> np.ndarray:
    n = len(members)
    return order.first(members, n - -(-n * least.numerator // least.denominator) + 1) if n else members


def _sketch(members: np.ndarray, size: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    The sketches of two sets differ in no more bits than the sets do in shingles.
    """
    bits = np.bincount((mix(members) % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _lists(column: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in column])]).astype(np.int32)
    values = np.concatenate(column) if column else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _outline(words: int, order: Order, least: Fraction) -> Callable:
    """Per document: size, fingerprint and sketch of its set, and its first shingles under an order."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            sums = [np.array([mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.binary()), _lists([_sketch(s, SKETCH) for s in sets]), _lists([_prefix(s, order, least) for s in sets])],
                ["doc_id", "n_shingles", "fingerprint", "sketch", "first"],
            )

    return outline


def _closer(words: int, order: Order, least: Fraction) -> Callable:
    """Per document: a wide sketch of its set, and its first shingles under another order."""

    def closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), _lists([_sketch(s, WIDE_SKETCH) for s in sets]), _lists([_prefix(s, order, least) for s in sets])],
                ["doc_id", "n_shingles", "sketch", "first"],
            )

    return closer


def _whole(words: int) -> Callable:
    """Per document: its set."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "members"])

    return whole


@pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    def count(x: bytes, y: bytes) -> int:
        small, large = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        return int((large[at] == small).sum())

    return pd.Series([count(x, y) for x, y in zip(a, b, strict=True)], dtype="int64")


def _sent(rows: DataFrame) -> DataFrame:
    """Stored rows of an id or a fingerprint each, to be broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def _beside(pairs: DataFrame, facts: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with the given facts of both documents, named for their side."""
    side = lambda x: facts.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _alike(pairs: DataFrame, outline: DataFrame, least: Fraction) -> DataFrame:
    """The pairs whose sketches don't differ in more bits than similar sets can."""
    num, den = least.numerator, least.denominator
    apart = "+".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SKETCH))
    enough = F.expr(f"{den + num} * ({apart}) <= {den - num} * (n_shingles_a + n_shingles_b)")
    return _beside(pairs, outline, "n_shingles", "sketch").where(enough).select("a", "b").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, words: int, order: Order, least: Fraction, work: Workspace) -> DataFrame:
    """The pairs (a, b) that are similar enough: another order and wide sketches first, then whole sets.

    Whole sets take more room than the texts, so only documents of pairs that may still be similar
    have theirs built.
    """
    num, den = least.numerator, least.denominator

    def standing_in(pairs: DataFrame) -> DataFrame:
        inside = work.store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "inside")
        return texts.join(_sent(inside), "doc_id", "left_semi")

    near = work.store(standing_in(pairs).mapInArrow(_closer(words, order, least), "doc_id long, n_shingles long, sketch array<long>, first array<long>"), "near")
    apart = "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (sum, bits) -> sum + bits)"
    enough = F.arrays_overlap("first_a", "first_b") & F.expr(f"{den + num} * {apart} <= {den - num} * (n_shingles_a + n_shingles_b)")
    met = work.store(_beside(pairs, near, "n_shingles", "sketch", "first").where(enough).select("a", "b").distinct(), "met")
    sets = work.store(standing_in(met).mapInArrow(_whole(words), "doc_id long, n_shingles long, members binary"), "sets")
    shared = _beside(met, sets, "n_shingles", "members").withColumn("shared", _shared("members_a", "members_b"))
    return shared.where(F.expr(f"{den} * shared >= {num} * (n_shingles_a + n_shingles_b - shared)")).select("a", "b")


def _met(here: DataFrame, others: DataFrame, least: Fraction, sketched: bool = False) -> DataFrame:
    """Pairs of documents in one list, of different groups, that may still be similar enough.

    If the common shingle is their first, they share at most what follows it in either document.
    Where both tables have sketches, these must not differ in more bits than similar sets can.
    """
    num, den = least.numerator, least.denominator
    x, y = here.alias("x"), others.alias("y")
    enough = F.expr(f"{den + num} * least(x.n - x.at, y.n - y.at) >= {num} * (x.n + y.n)")
    if sketched:
        apart = "+".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH))
        enough &= F.expr(f"{den + num} * ({apart}) <= {den - num} * (x.n + y.n)")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def jaccard_groups(docs: DataFrame, words: int = 5, similarity: str = "0.8", frequent: int = FREQUENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are compared
    with A-Z in lower case. A document with fewer than ``words`` words has its whole sequence as
    its only shingle; one without words, or without text, has none and joins no other.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``,
    the smallest doc_id reachable over similar pairs, itself included. Rows that repeat a doc_id
    count as one document with several texts. A null doc_id stays alone, with a null group.

    Equal sets are grouped by fingerprint first. Then every document that shares a list with
    others is compared with one of them, which joins large families in work that grows with their
    size. Last, pairs in one list that are still in different groups are all compared. The place
    of a common shingle bounds how many more there can be, and sketches bound from below how many
    differ: both spare most pairs, and none that is similar enough.
    """
    least = Fraction(similarity)
    work = Workspace(docs.sparkSession, "similar-documents")
    texts = docs.select("doc_id", "text")
    counts = texts.mapInArrow(_frequent(words), "shingle long, seen long").groupBy("shingle").agg(F.sum("seen").alias("seen"))
    common = _most_frequent(work.store(counts, "counts"), frequent)

    outline = work.store(texts.mapInArrow(_outline(words, Order(common, 3), least), "doc_id long, n_shingles long, fingerprint binary, sketch array<long>, first array<long>"), "outline")
    named = outline.where("doc_id is not null and n_shingles > 0")
    equal = _sent(work.store(named.groupBy("fingerprint").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal"))
    copies = work.store(named.select("fingerprint", F.col("doc_id").alias("a")).join(equal, "fingerprint").where("a <> b").select("a", "b").distinct(), "copies")

    distinct = named.join(equal, "fingerprint", "left").where("b is null or b = doc_id")
    postings = distinct.select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("first").alias("at", "shingle"))
    num, den = least.numerator, least.denominator
    lengths = [F.count("*").alias("docs"), F.sum("n").alias("sizes"), F.min(F.col("n") - F.col("at")).alias("rest")]
    met = postings.groupBy("shingle").agg(*lengths).where(f"docs > 2 or (docs = 2 and {den + num} * rest >= {num} * sizes)").select("shingle")
    lists = work.store(postings.join(met, "shingle").select("shingle", "doc_id", "n", "at").distinct(), "lists")

    other = Order(common, 4)
    here = _unsettled(lists, None)
    centre = here.groupBy("shingle").agg(F.min_by(F.struct("doc_id", "n", "at", "component"), F.struct("at", "doc_id")).alias("other"))
    compared = work.store(_alike(_met(here, centre.select("shingle", "other.*"), least), named, least), "compared")
    links = copies.union(work.store(_similar(compared, texts, words, other, least, work), "similar"))
    groups = work.store(connected_components(links, work), "groups")

    sketches = distinct.select("doc_id", F.col("n_shingles").alias("n"), "sketch").distinct()
    here = work.store(_unsettled(lists, groups).join(sketches, ["doc_id", "n"]), "unsettled")
    sizes = here.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    outside = here.join(largest, "shingle").where("component <> largest").drop("largest")
    rest = _met(here, outside, least, sketched=True).join(compared, ["a", "b"], "left_anti").join(compared.toDF("b", "a"), ["a", "b"], "left_anti")
    rest = work.store(rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "rest")
    links = links.union(work.store(_similar(rest, texts, words, other, least, work), "similar"))
    groups = connected_components(links, work).select(F.col("id").alias("doc_id"), "component")
    rows = outline.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
    return work.finish(rows.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _unsettled(lists: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The lists whose documents are not all in one group yet, with each document's group."""
    if groups is None:
        here = lists.withColumn("component", F.col("doc_id"))
    else:
        here = lists.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = here.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    return here.join(split, "shingle")
