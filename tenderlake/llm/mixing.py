"""Mixing sources to target weights, in shards that each hold the mix.

The documents of a source stand in a random order on a line of words, which repeats while the
target asks for more. The line is cut into blocks. A tree then deals the blocks to output shards:
each node splits its exact block counts between its two halves as a random draw without replacement
would (a multivariate hypergeometric draw), so every block is dealt once and each shard gets its
share of every source up to chance. Within a source, shards draw disjoint ranges of permuted blocks,
and each shard is shuffled by itself.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

from tenderlake.llm.tables import stored

BLANK = r"\x20\x09-\x0D"
#: Ranges of the random order in which a source's line is summed up, each by one task at most.
STRETCHES = 4096
#: Primes above any number of blocks in a source. Multiplying by one permutes the blocks, unless its
#: remainder is 1 or -1, which only shifts or turns them; then the next one is taken.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``number`` and ``target`` words of each source.

    ``sizes`` has ``source`` and ``source_size``. Sources by code point, null last, take the weights
    in turn. Targets are in proportion to weight, but stop at ``most`` times the source's size, and
    what that leaves over is shared by weight again until none is above: one level per weight unit,
    found from sums over the sources in the order in which they fill up.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")).cast("double")
    sources = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    levelled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "number", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _drawn(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many marked items are among ``taken`` of ``total``: a hypergeometric draw by inversion.

    The probabilities follow from one another; those beyond eight standard deviations are left out.
    """
    size = F.greatest(total, F.lit(1)).cast("double")
    mean = taken * marked / size
    spread = F.sqrt(mean * (1 - marked / size) * (1 - taken / size).cast("double") + 1) * 8
    low = F.greatest(F.lit(0).cast("long"), taken + marked - total, F.floor(mean - spread))
    high = F.least(marked, taken, F.ceil(mean + spread))
    step = lambda w, x: w * (marked - x) * (taken - x) / ((x + 1) * (total - marked - taken + x + 1)).cast("double")
    one, none = F.lit(1.0), F.lit(0.0)
    whole = F.aggregate(
        F.sequence(low, high),
        F.struct(one.alias("w"), none.alias("sum")),
        lambda a, x: F.struct(step(a["w"], x).alias("w"), (a["sum"] + a["w"]).alias("sum")),
        lambda a: a["sum"],
    )
    return F.aggregate(
        F.sequence(low, high),
        F.struct(one.alias("w"), (whole * chance).alias("left"), low.alias("at")),
        lambda a, x: F.struct(step(a["w"], x).alias("w"), (a["left"] - a["w"]).alias("left"), F.when(a["left"] > 0, x).otherwise(a["at"]).alias("at")),
        lambda a: a["at"],
    )


def _splitter(seed: int, depth: int) -> Callable[[Column, Column], Column]:
    """Gives the left half of a node its blocks of one source after another."""

    def split(a: Column, s: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), F.lit(depth), "first", s["number"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
        got = _drawn(a["total"], s["blocks"], a["room"], chance)
        given = F.struct(s["number"].alias("number"), got.alias("blocks"))
        return F.struct((a["total"] - s["blocks"]).alias("total"), (a["room"] - got).alias("room"), F.concat(a["given"], F.array(given)).alias("given"))

    return split


def deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks to shards: ``number``, ``shard`` and ``count``, adding up exactly.

    ``blocks`` has ``number`` (of the source) and ``blocks``. All shards get equally many blocks,
    give or take one.
    """
    by_source = F.array_sort(F.collect_list(F.struct("number", "blocks")))
    node = blocks.agg(by_source.alias("held")).select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"), "held")
    for depth in range((shards - 1).bit_length()):
        total = F.aggregate("held", F.lit(0).cast("long"), lambda a, s: a + s["blocks"])
        left = F.floor(F.col("shards") / 2)
        room = F.floor(total * left / F.greatest(F.col("shards"), F.lit(1)))

        empty = F.filter("held", lambda s: F.lit(False))
        given = F.aggregate("held", F.struct(total.alias("total"), room.alias("room"), empty.alias("given")), _splitter(seed, depth), lambda a: a["given"])
        kept = F.zip_with("held", "given", lambda h, g: F.struct(h["number"].alias("number"), (h["blocks"] - g["blocks"]).alias("blocks")))
        halves = F.array(
            F.struct(F.col("first"), left.alias("shards"), F.col("given").alias("held")),
            F.struct((F.col("first") + left).alias("first"), (F.col("shards") - left).alias("shards"), kept.alias("held")),
        )
        node = node.withColumn("given", given).select(F.explode(halves).alias("half")).select("half.*").where("shards > 0")
        node = stored(node, "deal") if depth % 4 == 3 else node
    return node.select(F.col("first").alias("shard"), F.explode("held").alias("s")).select("s.number", "shard", F.col("s.blocks").alias("count"))


def _sized(docs: DataFrame) -> DataFrame:
    """Rows that repeat a doc_id are told apart by ``copy``."""
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("content"))
    return rows.withColumn("copy", _copy())


def _copy() -> Column:
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size", "content"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 32_768,
    shard_blocks: int = 64,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``share`` times all words of ``docs``, whose sources follow ``weights``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A null source is
    a source of its own. Documents without words, or with a null text, take no part. Rows that
    repeat a doc_id are drawn each by itself. An empty table gives an empty mix.

    Returns two tables. ``sized``: a row per input row with ``doc_id``, ``copy``, ``size`` in words,
    ``source_size`` and ``target``. ``mix``: a row per drawn passage with ``doc_id``, ``copy``,
    ``first_word``, ``words``, ``shard`` and ``place``, its rank in the shard. Passages are whole
    documents but where a block ends. Equal input and seed give an equal mix.
    """
    rows = stored(_sized(docs), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    quota = F.round("target").cast("long")
    targets = stored(source_targets(sizes, weights, share, most).withColumn("quota", quota).withColumn("blocks", F.ceil(F.col("quota") / block_words)), "targets")
    total = targets.agg(F.sum("blocks")).first()[0] or 0
    dealt = deal_blocks(targets.select("number", "blocks"), max(1, ceil(total / shard_blocks)), seed)
    before = F.coalesce(F.sum("count").over(Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
    ranks = dealt.withColumn("before", before).where("count > 0").select("number", "shard", F.explode(F.expr("sequence(before, before + count - 1)")).alias("rank"))

    sized = rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
    order = F.xxhash64("doc_id", "copy", F.lit(seed))
    placed = sized.where("size > 0").withColumn("order", order).withColumn("stretch", F.pmod(F.col("order"), F.lit(STRETCHES)))
    sums = placed.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    ahead = F.sum("words").over(Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    inside = F.sum("size").over(Window.partitionBy("number", "stretch").orderBy("order", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    line = placed.withColumn("inside", inside).join(sums.select("number", "stretch", ahead.alias("ahead")), ["number", "stretch"])
    turns = line.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(ceil(most) - 1)))).withColumn("start", F.expr("ahead + inside + turn * source_size"))
    drawn = turns.withColumn("end", F.expr("least(start + size, quota)")).where("start < end")
    parts = drawn.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    parts = parts.withColumn("from", F.expr(f"greatest(start, block * {block_words})")).withColumn("to", F.expr(f"least(end, (block + 1) * {block_words})"))
    factor = f"coalesce(get(filter(array{PRIMES}, p -> p % blocks between 2 and blocks - 2), 0), {PRIMES[0]})"
    parts = parts.withColumn("rank", F.expr(f"(block * {factor} + number) % blocks")).join(ranks, ["number", "rank"])
    mix = parts.select("doc_id", "copy", F.expr("from - start").alias("first_word"), F.expr("to - from").alias("words"), "shard", F.xxhash64("shard", "doc_id", "copy", "from").alias("place"))
    return sized.select("doc_id", "copy", "size", "source_size", "target"), mix


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The drawn passages as documents with the columns of ``docs``, shard by shard in random order.

    Takes the options of ``mix_sources``. ``n_chars``, if there is one, is that of the passage.
    """
    _, mix = mix_sources(docs, **options)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text", word_count("text").alias("size"), F.xxhash64("text").alias("content"))
    rows = rows.withColumn("copy", _copy()).drop("source", "content")
    drawn = mix.toDF("drawn_id", "drawn_copy", *mix.columns[2:])
    drawn = rows.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (F.col("copy") == F.col("drawn_copy")))
    pieces = F.split(F.regexp_replace("text", f"^[{BLANK}]+", ""), f"(?<=[{BLANK}])(?=[^{BLANK}])")
    passage = F.array_join(F.slice(pieces, (F.col("first_word") + 1).cast("int"), F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(passage)
    new = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        new = new.withField("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return drawn.select(new.alias("document"), "shard", "place").repartition("shard").sortWithinPartitions("shard", "place").select("document.*")
