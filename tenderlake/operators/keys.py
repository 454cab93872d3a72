"""Dense, repeatable surrogate keys and lineage cuts.

A global ``row_number`` sends every row to one task. Here rows are range-partitioned on their
ordering columns, written once to the shared folder, numbered within each partition, and shifted
by the number of rows in earlier partitions. The count table has one row per partition, so it is
small whatever the data size. Materialising matters: range boundaries come from a sample, so two
computations of the same ordering could cut partitions differently and disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder under the session's shared one, and read it back.

    Later actions then don't compute it again, and a lost executor does not take it along.
    """
    path = fresh_path(df.sparkSession, "numbered")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: Sequence[str], key: str, start: int = 1, key_type: str = "bigint") -> DataFrame:
    """``df`` with ``key`` numbered ``start``, ``start + 1``, ... in ``order``.

    Rows that tie on ``order`` must be identical in every column (order on all columns when
    in doubt); then any order among them yields the same numbered rows.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c).asc_nulls_first() for c in order]
    ordered = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per partition: a proven bound, so broadcasting it is safe.
    numbered = ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    value = F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)
    return numbered.select(value.cast(key_type).alias(key), *[F.col(f"`{c}`") for c in df.columns])
