"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder. Each batch adds signed entries per document (a revised or deleted document
takes back what it counted before) and their sums; the totals are the sum over batches. A batch
counts once its record exists. The record is created last and only once, so a batch that is sent
again, or was interrupted and starts anew, is neither lost nor counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tenderlake.llm.tokens import Encoder, Vocabulary, read_vocabulary
from tenderlake.llm.words import slices

KEYS = ["source", "lang", "tokenizer"]
ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
TOTAL = "source string, lang string, tokenizer string, documents long, tokens long"


def _counted(vocabulary: Vocabulary) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, "text"):
                _, at = encoder.encode_column(part.column(3))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.diff(at))], ["doc_id", "source", "lang", "tokens"])

    return count


def token_counts(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``tokens`` of each row; a null or empty text has none."""
    count = _counted(vocabulary or read_vocabulary())
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(count, "doc_id long, source string, lang string, tokens long")


class TokenLedger:
    """Totals kept in ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _file(self, name: str) -> tuple:
        file = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return file.getFileSystem(self.spark._jsc.hadoopConfiguration()), file

    def batches(self) -> dict[str, str]:
        """The folder of each committed batch."""
        fs, folder = self._file("records")
        if not fs.exists(folder):
            return {}
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return {name: self.spark.read.text(f"{self.path}/records/{name}").first()[0] for name in names}

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{folder}/{part}" for folder in self.batches().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, counts: DataFrame, tokenizer: str, deleted: DataFrame | None = None) -> bool:
        """Apply a batch; False if it was committed before, and nothing changes then.

        ``counts`` (``doc_id``, ``source``, ``lang``, ``tokens``) states all rows of the documents
        it names, new or revised: what they counted before under this tokenizer version is taken
        back. Rows that repeat a doc_id all count. ``deleted`` (``doc_id``) only takes back. Null
        sources and languages are groups of their own; rows with a null doc_id count, but can't be
        revised. ``batch`` must be fit for a file name.
        """
        fs, record = self._file(f"records/{batch}")
        if fs.exists(record):
            return False
        folder = f"{self.path}/batches/{batch}-{uuid4().hex[:12]}"
        new = counts.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), F.col("tokens").cast("long"))
        new.write.parquet(f"{folder}/new")
        new = self.spark.read.schema(ENTRY).parquet(f"{folder}/new")
        named = new.select("doc_id") if deleted is None else new.select("doc_id").union(deleted.select("doc_id"))
        before = self._read("entries", ENTRY).where(F.col("tokenizer") == tokenizer).join(named.distinct(), "doc_id", "left_semi")
        standing = before.groupBy("doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        back = standing.where("documents <> 0 or tokens <> 0").select("doc_id", *KEYS, -F.col("documents"), -F.col("tokens"))
        new.union(back).write.parquet(f"{folder}/entries")
        entries = self.spark.read.schema(ENTRY).parquet(f"{folder}/entries")
        entries.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{folder}/totals")
        return self._record(batch, folder)

    def _record(self, batch: str, folder: str) -> bool:
        """Create the batch's record whole: written aside, then renamed, which fails if it exists."""
        fs, record = self._file(f"records/{batch}")
        _, aside = self._file(f"{folder.removeprefix(self.path + '/')}/record")
        out = fs.create(aside, False)
        out.write(bytearray(folder, "utf-8"))
        out.close()
        fs.mkdirs(record.getParent())
        return not fs.exists(record) and fs.rename(aside, record)

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens``, without empty groups."""
        sums = self._read("totals", TOTAL).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
