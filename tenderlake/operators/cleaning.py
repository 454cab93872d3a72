"""Cleaning: raw text records to typed procurement records, and the rows it removes.

The whole of cleaning is one narrow projection plus one filter, so Catalyst fuses it into a
single stage with the scan; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset
from ..functions.parsing import (
    blank_to_null,
    flag_value,
    is_valid_amount,
    normalized_flag,
    parse_amount,
    parse_date,
    parse_int_code,
    removal_reason,
    strip_text,
    to_cents,
)
from ..sources.contracts import require_source

def _stripped_text(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every text column stripped of Unicode white space; other columns as they are."""
    types = dict(df.dtypes)
    return df.select(
        *[
            strip_text(F.col(f"`{c}`")).alias(c) if types[c] == "string" and c not in keep else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def typed_columns(df: DataFrame, keep: Sequence[str] = ()) -> list[Column]:
    """The typed projection of stripped records: flags become booleans; the unit code an
    int; the amount a double; the publication date a date.

    Columns named in ``keep`` (for example a typed extraction stamp) pass through, and a
    column that is already boolean is left as it is, so cleaning twice changes nothing.
    """
    types = dict(df.dtypes)
    out: list[Column] = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if name in keep or types[name] != "string":
            out.append(c.alias(name))
        elif name in preset.FLAG_COLUMNS:
            out.append(flag_value(c, stripped=True).alias(name))
        elif name == preset.UNIT_CODE:
            out.append(parse_int_code(c, stripped=True).alias(name))
        elif name == preset.AMOUNT:
            out.append(parse_amount(c, stripped=True).alias(name))
        elif name == preset.PUBLISHED:
            out.append(parse_date(c, stripped=True).alias(name))
        else:
            out.append(c.alias(name))
    return out


def parse_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All raw rows, typed as cleaning types them, calendar parts added, none removed.

    Two projections: strip the text, then parse it. Spark keeps them apart rather than
    repeating the strip inside every parse, which keeps the generated code small.
    """
    require_source(raw)
    ordered = list(preset.SOURCE_COLUMNS) + [c for c in raw.columns if c not in set(preset.SOURCE_COLUMNS)]
    text = _stripped_text(raw.select(*[f"`{c}`" for c in ordered]), keep)
    typed = text.select(*typed_columns(text, keep))
    date = F.col(preset.PUBLISHED)
    return typed.select(
        *[F.col(f"`{c}`") for c in typed.columns],
        F.year(date).alias("YEAR"),
        F.month(date).alias("MONTH"),
        F.quarter(date).alias("QUARTER"),
    )


def clean_records(raw: DataFrame, keep: Sequence[str] = (), ceiling: float = preset.AMOUNT_CEILING) -> DataFrame:
    """Typed records with a valid amount (0 <= amount < ceiling); zeros stay, repeats stay.

    The source contract is checked first, on the schema only. Output columns: the 18 source
    columns in contract order, any extra columns, then YEAR, MONTH, QUARTER.
    """
    return parse_records(raw, keep).where(is_valid_amount(F.col(preset.AMOUNT), ceiling))


def rejected_rows(raw: DataFrame, ceiling: float = preset.AMOUNT_CEILING) -> DataFrame:
    """Raw rows that cleaning removes, as raw text, with the first reason that applies."""
    require_source(raw)
    reason = removal_reason(parse_amount(F.col(preset.AMOUNT)), ceiling)
    return raw.select(*[F.col(f"`{c}`") for c in raw.columns], reason.alias("Removal_Reason")).where(
        F.col("Removal_Reason").isNotNull()
    )


def to_staging(cleaned: DataFrame, columns: Sequence[str] = preset.PROCESSED_COLUMNS) -> DataFrame:
    """Cleaned records in warehouse types: '' text to null, the amount to cents, contract order."""
    types = dict(cleaned.dtypes)
    out = []
    for name in columns:
        c = F.col(name)
        if name == preset.AMOUNT:
            out.append(to_cents(c).alias(name))
        elif types[name] == "string":
            out.append(blank_to_null(c).alias(name))
        else:
            out.append(c.alias(name))
    return cleaned.select(*out)


def staging_schema() -> T.StructType:
    """Warehouse types of the 21 staging columns."""
    fields = []
    for name in preset.PROCESSED_COLUMNS:
        if name in preset.FLAG_COLUMNS:
            t = T.BooleanType()
        elif name in (preset.UNIT_CODE, "YEAR", "MONTH", "QUARTER"):
            t = T.IntegerType()
        elif name == preset.AMOUNT:
            t = T.DecimalType(18, 2)
        elif name == preset.PUBLISHED:
            t = T.DateType()
        else:
            t = T.StringType()
        fields.append(T.StructField(name, t, True))
    return T.StructType(fields)


def unexpected_flag_values(raw: DataFrame, flags: Sequence[str] = preset.FLAG_COLUMNS, limit: int = 10) -> DataFrame:
    """Per flag column, the first ``limit`` distinct unrecognised normalised values.

    Values are stripped and upper-cased; anything but the yes/no tokens is unrecognised,
    the empty string included. The rank filter lets Spark keep only ``limit`` values per
    column in each task before the shuffle.
    """
    known = preset.FLAG_TRUE_TOKENS + preset.FLAG_FALSE_TOKENS
    stacked = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), normalized_flag(F.col(c)).alias("value")) for c in flags])
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    distinct = stacked.where(F.col("value").isNotNull() & ~F.col("value").isin(*known)).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return (
        distinct.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("column_name", "value", F.col("rank").cast("int"))
    )
