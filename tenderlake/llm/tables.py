"""Intermediate tables in the shared folder, so that a lost executor costs one step, not all."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tenderlake.session import fresh_path


#: With this setting, Spark removes a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: With this setting, Spark hands so many rows to Python at once, 10,000 if it isn't set.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts take kilobytes each; every running task holds a batch of them several times, on both sides.
TEXT_ROWS = 500


def hand_over_few_texts(spark: SparkSession) -> None:
    """From now on, the session hands at most TEXT_ROWS rows to Python at once.

    Spark reads the setting when a result is written, so it can't be put back before.
    """
    rows = int(spark.conf.get(BATCH_ROWS))
    if rows <= 0 or rows > TEXT_ROWS:  # 0 or less: no bound
        spark.conf.set(BATCH_ROWS, str(TEXT_ROWS))


@contextmanager
def _leaving_no_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries begun inside keep no shuffle files, which else stay until the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared one, and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    with _leaving_no_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Tables of one run, in a new folder of their own, which goes once the result is written."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self.path = fresh_path(spark, f"{name}-work")
        self.tables = 0

    def _next(self, name: str) -> str:
        self.tables += 1
        return f"{self.path}/{self.tables}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = self._next(name)
        with _leaving_no_shuffles(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_by(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """In buckets of ``key``: joins on it then move only the other table's rows.

        Write rows that are already shuffled by ``key``, so that each bucket is one file.
        """
        table = f"{name}_{uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        with _leaving_no_shuffles(self.spark):
            df.write.bucketBy(buckets, key).option("path", self._next(name)).saveAsTable(table)
        rows = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # the files stay
        return rows

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the result elsewhere and remove this run's folder."""
        result = stored(df, self.name)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return result
