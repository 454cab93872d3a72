"""From raw documents to training sequences, in stages that are written one after another.

Each stage takes the session, the documents that its predecessor kept, and the folder of tables, and
returns documents; the last returns token sequences. A job that loses executors, or is stopped,
repeats one stage at most. Stages that read texts in Python set the session to small batches, as
executors still hold the memory of the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tenderlake.llm.jaccard_join import jaccard_groups
from tenderlake.llm.mixing import mixed_documents
from tenderlake.llm.packing import pack_by_length
from tenderlake.llm.quality import judge_quality
from tenderlake.llm.secret_scan import secrets
from tenderlake.llm.spans import mask_spans
from tenderlake.llm.tables import hand_over_few_texts, stored
from tenderlake.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of poor quality."""
    hand_over_few_texts(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return judge_quality(docs, labels, whole=True).where("keep").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    Rows that repeat a doc_id are compared each by its own text; of equal rows, one stays. Rows
    without a doc_id all stay.
    """
    hand_over_few_texts(spark)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated")), "repeated-ids")
    key = F.when(F.col("repeated"), F.xxhash64("document")).otherwise(F.col("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(repeated, "doc_id", "left").select(key.alias("key"), "document")
    copies = jaccard_groups(rows.select(F.col("key").alias("doc_id"), "document.text")).where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    repeat = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("document")))
    return rows.join(copies, "key", "left_anti").withColumn("repeat", repeat).where("repeat = 1 or key is null").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets."""
    hand_over_few_texts(spark)
    masked = mask_spans(docs, secrets)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw half as many words again as there are, with sources in proportion to their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token sequences whose lengths are powers of two."""
    hand_over_few_texts(spark)
    return pack_by_length(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("similar documents", keep_one_of_similar),
    ("secret scan", mask_secrets),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the token sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
