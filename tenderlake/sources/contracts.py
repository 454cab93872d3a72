"""Schema contracts: what a job needs is compared with what is there before any row is read or written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import preset


class ContractError(ValueError):
    """Tables or columns that a job needs are absent; ``gaps`` holds all of them by table."""

    def __init__(self, gaps: Mapping[str, Sequence[str]]):
        super().__init__("; ".join(f"{table} lacks {', '.join(columns)}" for table, columns in gaps.items()))
        self.gaps = dict(gaps)


class ReconciliationError(RuntimeError):
    """Rows read, written and left out don't add up."""


def plain_names(columns: Sequence[str]) -> list[str]:
    """Column names without the byte-order mark that a CSV header may begin with."""
    return [name.removeprefix("\ufeff") for name in columns]


def require(found: Mapping[str, Sequence[str]], needed: Mapping[str, Sequence[str]]) -> None:
    """Raise one error with every gap. Names are case-sensitive; order and further columns are free.

    A table that isn't in ``found`` lacks all of its columns.
    """
    gaps = {table: [c for c in columns if c not in set(plain_names(found.get(table, ())))] for table, columns in needed.items()}
    if any(gaps.values()):
        raise ContractError({table: columns for table, columns in gaps.items() if columns})


def require_source(df: DataFrame) -> None:
    """The raw extract has its 18 columns."""
    require({"raw extract": df.columns}, {"raw extract": preset.SOURCE_COLUMNS})


def require_cleaned(columns: Sequence[str]) -> None:
    """Cleaned records have their 21 columns."""
    require({"cleaned records": columns}, {"cleaned records": preset.PROCESSED_COLUMNS})


def require_warehouse(spark: SparkSession, database: str, tables: Mapping[str, Sequence[str]]) -> None:
    """The warehouse has the given tables with their columns."""
    there = [name for name in tables if spark.catalog.tableExists(f"{database}.{name}")]
    require({name: spark.table(f"{database}.{name}").columns for name in there}, tables)


def presence(spark: SparkSession, columns: Sequence[str], needed: Sequence[str] = preset.SOURCE_COLUMNS) -> DataFrame:
    """``column_name`` and ``present`` for every needed column; reads no rows."""
    return spark.createDataFrame([(name, name in set(columns)) for name in needed], "column_name string not null, present boolean not null")
