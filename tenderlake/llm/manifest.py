"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are leaves, in order within their source. Every run of sixteen hashes is hashed into one until a
source has one left, its subroot; subroots are hashed likewise into the root. The levels are stored as
rows that name their parent. A recursive query climbs them from every leaf: it gathers the hashes
beside the path, which are the proof, and folds the leaf's hash with them up to the root. A row that
was changed since arrives at another root.

Leaves of one run share their path, so they climb together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tenderlake.llm.tables import Workspace
from tenderlake.operators.keys import number_rows

#: Nodes that are hashed together, and characters of a hash.
RUN, WIDTH = 16, 64
#: The upper tree's levels come after those of the sources; a link from a source to it comes between.
LINK, UPPER = 31, 32
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = f"""
WITH RECURSIVE climb (next, place, leaves, members, above, subroot) AS (
    SELECT parent, CAST(NULL AS INT), leaves, members, '', CAST(NULL AS STRING) FROM {{leaf_runs}}
    UNION ALL
    SELECT r.parent, r.place, c.leaves,
        transform(c.members, m -> named_struct('place', m.place, 'doc_id', m.doc_id, 'folded', CASE
            WHEN r.hashes IS NULL THEN m.folded
            ELSE sha2(overlay(r.hashes PLACING m.folded FROM {WIDTH} * coalesce(c.place, m.place) + 1), 256) END)),
        CASE WHEN r.hashes IS NULL OR c.place IS NULL THEN c.above
            ELSE c.above || overlay(r.hashes PLACING '' FROM {WIDTH} * c.place + 1 FOR {WIDTH}) END,
        coalesce(c.subroot, r.subroot)
    FROM climb c JOIN {{runs}} r ON r.id = c.next
)
SELECT leaves, above, subroot, explode(members) AS m FROM climb WHERE next IS NULL
"""


def row_hash(*columns: Column) -> Column:
    """SHA-256 over all columns as text, each after its length in bytes; a null is a dash."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _id(level: int, at: Column) -> Column:
    return F.lit(level << 57) + at


def _build(nodes: DataFrame, first_level: int, most: int, work: Workspace) -> tuple[DataFrame | None, DataFrame]:
    """All runs of the trees whose lowest nodes are given, and each tree's last node.

    ``nodes`` has ``tree`` (a number; those of a tree and its nodes are its own), ``size`` (nodes in
    the tree, ``most`` at most), ``place`` and ``hash``.
    """
    runs, level = None, first_level
    while most > 1:
        run = F.floor(F.col("place") / RUN)
        held = F.array_sort(F.collect_list(F.struct("place", "hash")))
        grouped = nodes.where("size > 1").groupBy("tree", "size", run.alias("run")).agg(F.array_join(F.transform(held, lambda x: x["hash"]), "").alias("hashes"))
        above = F.ceil(F.col("size") / RUN)
        parent = F.when(above > 1, _id(level + 1, F.col("tree") + F.floor(F.col("run") / RUN))).when(F.lit(first_level < LINK), _id(LINK, F.col("tree")))
        built = grouped.select("tree", above.alias("size"), "run", _id(level, F.col("tree") + F.col("run")).alias("id"), parent.alias("parent"), "hashes")
        built = work.store(built, f"level-{level}")
        runs = built if runs is None else runs.union(built)
        nodes = built.select("tree", "size", F.col("run").alias("place"), F.sha2("hashes", 256).alias("hash")).union(nodes.where("size = 1"))
        most, level = -(-most // RUN), level + 1
    return runs, nodes


def manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), current: Column | None = None) -> DataFrame:
    """A proof of every row, and whether the row still fits it.

    ``docs`` needs ``doc_id`` (long), ``source`` and the ``columns`` that are hashed; others are ignored.
    ``current`` is the hash of the row as it is found now; by default, unchanged. Returns a row per
    input row: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all hashes beside the
    path, from the leaf up), ``folded_root`` and ``verified``: whether the current row leads to the root.

    Sources come by name and rows by doc_id, nulls first; rows that repeat a doc_id by their hash.
    Null columns differ from empty ones. A table of one row has that row's hash as its root. An empty
    table has no rows and no root.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "manifest")
    leaf = row_hash(*map(F.col, columns))
    hashed = docs.select("source", "doc_id", leaf.alias("leaf"), (leaf if current is None else current).alias("current"))
    leaves = number_rows(hashed, ["source", "doc_id", "leaf", "current"], "at", start=0)
    sources = work.store(leaves.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("size")), "sources")
    most = sources.agg(F.max("size")).first()[0]
    kind = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if most is None:
        return spark.createDataFrame([], kind)
    placed = leaves.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = work.store(placed.select("tree", "size", (F.col("at") - F.col("tree")).alias("place"), "doc_id", "leaf", "current"), "leaves")

    runs, subroots = _build(placed.select("tree", "size", "place", F.col("leaf").alias("hash")), 0, most, work)
    count = sources.count()
    numbered = number_rows(subroots.select("tree", "hash"), ["tree", "hash"], "place", start=0)
    numbered = work.store(numbered, "subroots")
    upper, root = _build(numbered.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "place", "hash"), UPPER, count, work)
    root = root.first()["hash"]

    rows = lambda t, hashes, subroot: t.select("id", "parent", F.col("place").cast("int").alias("place"), hashes.alias("hashes"), subroot.alias("subroot"))
    nothing = F.lit(None).cast("string")
    up = F.lit(None).cast("long") if count == 1 else _id(UPPER, F.floor(F.col("place") / RUN))
    tree = rows(numbered.select(_id(LINK, F.col("tree")).alias("id"), up.alias("parent"), (F.col("place") % RUN).alias("place"), "hash"), nothing, F.col("hash"))
    for part in (runs, upper):
        if part is not None:
            tree = tree.union(rows(part.withColumn("place", F.col("run") % RUN), F.col("hashes"), nothing))
    tree = work.store(tree, "tree")
    return work.finish(_climbed(spark, placed, tree, root, work))


def _climbed(spark: SparkSession, leaves: DataFrame, runs: DataFrame, root: str, work: Workspace) -> DataFrame:
    parent = F.when(F.col("size") > 1, _id(0, F.col("tree") + F.floor(F.col("place") / RUN))).otherwise(_id(LINK, F.col("tree")))
    member = F.struct((F.col("place") % RUN).cast("int").alias("place"), "doc_id", F.col("current").alias("folded"), "leaf")
    grouped = leaves.groupBy(parent.alias("parent")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    grouped = grouped.select("parent", F.array_join(F.transform("members", lambda m: m["leaf"]), "").alias("leaves"), F.transform("members", lambda m: m.dropFields("leaf")).alias("members"))
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)  # there is a row per run of leaves and level
    try:
        climbed = spark.sql(CLIMB, leaf_runs=work.store(grouped, "leaf-runs"), runs=runs)
        at = WIDTH * F.col("m.place") + 1
        beside = F.concat(F.overlay("leaves", F.lit(""), at, F.lit(WIDTH)), "above")
        proofs = climbed.select("m.doc_id", F.substring("leaves", at, F.lit(WIDTH)).alias("leaf"), "subroot", F.lit(root).alias("root"), F.sha2(beside, 256).alias("proof_sha256"), F.col("m.folded").alias("folded_root"))
        return work.store(proofs.withColumn("verified", F.col("folded_root") == root), "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, before)


def in_lower_case(text: str) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
