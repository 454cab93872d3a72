"""Readers and writers for the procurement extract and the saved warehouse.

The extract arrives as Parquet (the portal's files converted once) or as the portal's headed
CSV. Either way every column is read as text and bound by name, and the missing-value
tokens become nulls; typing happens in cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset
from ..session import table_path
from .contracts import require_source


# A text that no file holds, so that only fields without quotes or content are null.
NO_TEXT = "\u0000null-sentinel\u0000"


def _require_exists(spark: SparkSession, path: str) -> None:
    """Fail before any row is read when the source is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"Input not found: {path}")


def null_tokens(col: Column, tokens: Sequence[str] = preset.NA_TOKENS) -> Column:
    """Null when the text equals one of the missing-value tokens exactly; else unchanged."""
    return F.when(~col.isin(*tokens), col)


def as_text_with_nulls(df: DataFrame, tokens: Sequence[str] = preset.NA_TOKENS) -> DataFrame:
    """Every column cast to text, missing-value tokens nulled, names and order kept."""
    return df.select(
        [null_tokens(F.col(f"`{f.name}`").cast("string"), tokens).alias(f.name) for f in df.schema.fields]
    )


def read_parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table from a folder of tables."""
    path = table_path(data_dir, table)
    _require_exists(spark, path)
    return spark.read.parquet(path)


def ingest_raw(df: DataFrame, required: Sequence[str] = preset.SOURCE_COLUMNS) -> DataFrame:
    """Raw records: the required columns by name as text (then extras), tokens nulled."""
    require_source(df)
    extras = [c for c in df.columns if c not in set(required)]
    return as_text_with_nulls(df.select(*[f"`{c}`" for c in list(required) + extras]))


def read_raw(spark: SparkSession, data_dir: str, table: str = "procurement_raw") -> DataFrame:
    """The raw extract stored as Parquet, as raw records."""
    return ingest_raw(read_parquet_table(spark, data_dir, table))


def read_raw_delta(spark: SparkSession, data_dir: str, table: str = "procurement_delta") -> DataFrame:
    """The delta extract: raw records plus the extraction stamp, kept typed."""
    df = read_parquet_table(spark, data_dir, table)
    require_source(df)
    return df.select(
        *[null_tokens(F.col(c).cast("string")).alias(c) for c in preset.SOURCE_COLUMNS],
        F.col(preset.EXTRACTED_AT),
    )


def read_csv_raw(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The portal's headed CSV as raw records.

    Columns are bound by header name, never by position; quoted fields may hold commas,
    doubled quotes and line breaks (``multiline`` keeps such records whole, at the price of
    one task per file); values are kept byte for byte and a leading byte-order mark is
    dropped from the header.
    """
    _require_exists(spark, path)
    df = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_TEXT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    renamed = [c.lstrip("\ufeff") for c in df.columns]
    df = df.toDF(*renamed)
    return ingest_raw(df)


def convert_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str, files: int | None = None) -> DataFrame:
    """Convert the portal's CSV export to Parquet once, as raw text records in ``files`` files.

    A CSV whose quoted fields hold line breaks must be read whole by one task; after this
    conversion every later job scans the extract in parallel and reads only the columns it
    uses. The records are spread round-robin, so no file holds more than its share.
    """
    raw = read_csv_raw(spark, csv_path, multiline=True)
    n = files or spark.sparkContext.defaultParallelism
    raw.repartition(n).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as headed CSV, replacing earlier output; white space is kept as is."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _typed(column: str, kind: T.DataType) -> Column:
    """The text as ``kind``; text that isn't one is damage, not a missing value, and fails the read."""
    text = F.col(column)
    if isinstance(kind, T.StringType):
        return text
    damaged = F.raise_error(F.concat(F.lit(f"{column} is not {kind.simpleString()}: "), text)).cast(kind)
    return F.when(text.isNotNull() & text.try_cast(kind).isNull(), damaged).otherwise(text.try_cast(kind))


def read_processed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A cleaned CSV written by :func:`write_csv`, typed by name with ``schema``."""
    from .contracts import require_cleaned

    _require_exists(spark, path)
    header = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns
    )
    require_cleaned(header)
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_TEXT)
        .csv(path)
    )
    text = text.toDF(*[c.lstrip("\ufeff") for c in text.columns])
    return text.select([_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])
