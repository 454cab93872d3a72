"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tenderlake.llm import pii, secret_scan
from tenderlake.llm.embedding_dedup import link_embeddings
from tenderlake.llm.jaccard_join import jaccard_groups
from tenderlake.llm.line_labels import judge_lines
from tenderlake.llm.manifest import in_lower_case, manifest, row_hash
from tenderlake.llm.mixing import mix_sources
from tenderlake.llm.nearest_neighbours import nearest_neighbours
from tenderlake.llm.packing import pack_by_length
from tenderlake.llm.quality import judge_quality
from tenderlake.llm.spans import summarise
from tenderlake.llm.token_rollup import TokenLedger, token_counts
from tenderlake.llm.tokens import VOCABULARY
from tenderlake.llm.whitening import whiten
from tenderlake.session import fresh_path, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from its text, its source and its language within the source."""
    return judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return link_embeddings(_table(spark, data_dir, "embeddings"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the plain finds, all spans."""
    return summarise(pii.find_personal_data(_table(spark, data_dir, "documents")), pii.KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 and so on."""
    sized, mix = mix_sources(_table(spark, data_dir, "documents"))
    taken = mix.groupBy(F.col("doc_id").alias("drawn_id"), F.col("copy").alias("drawn_copy")).agg(F.sum("words").alias("taken"))
    rows = sized.join(taken, F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (F.col("copy") == F.col("drawn_copy")), "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return jaccard_groups(_table(spark, data_dir, "documents"), words=4, similarity="0.85")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new ledger of one batch."""
    ledger = TokenLedger(spark, fresh_path(spark, "token-ledger"))
    ledger.commit("documents", token_counts(_table(spark, data_dir, "documents")), VOCABULARY.removesuffix(".json"))
    return ledger.totals()


def neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every one whose vec_id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by key pattern, a digest of those finds, all spans."""
    return summarise(secret_scan.find_secrets(_table(spark, data_dir, "documents")), secret_scan.KINDS[:3])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token sequences of power-of-two lengths, with a checksum of their ids."""
    pieces = pack_by_length(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the 32 directions in which they vary most, scaled to variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether it passes the rules and most of its lines are content."""
    return judge_lines(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof of every document, checked after a fifth of them had their text put in lower case."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_hash(*map(F.col, columns[:-1]), in_lower_case("text")))
    return manifest(_table(spark, data_dir, "documents"), columns, F.coalesce(changed, row_hash(*map(F.col, columns))))
