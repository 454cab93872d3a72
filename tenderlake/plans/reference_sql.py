"""Reference SQL (DuckDB dialect) for the row sets the queries start from.

These state independently, in plain SQL, what raw ingest, cleaning and the staging
conversion produce. Each query's own reference SQL sits beside its code and builds on these
as common table expressions; the tests run both and compare the results.
"""

from __future__ import annotations

from .. import preset


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_sql_text(t) for t in preset.NA_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in preset.WHITESPACE)
_AMOUNT_RE = _sql_text(preset.AMOUNT_PATTERN)
_INF_RE = _sql_text(preset.INFINITY_PATTERN)
_DATE_RE = _sql_text(preset.DATE_PATTERN)


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _parsed_column(c: str) -> str:
    t = _t(c)
    if c in preset.FLAG_COLUMNS:
        u = f"upper({t})"
        return f"CASE WHEN {u} IN ('SI', 'SÍ') THEN true WHEN {u} = 'NO' THEN false END AS {c}"
    if c == preset.UNIT_CODE:
        num = f"CASE WHEN regexp_matches({t}, {_AMOUNT_RE}) AND NOT regexp_matches({t}, {_INF_RE}) THEN TRY_CAST({t} AS DOUBLE) END"
        return f"CASE WHEN ({num}) = floor({num}) AND abs({num}) <= 2147483647 THEN CAST({num} AS INTEGER) END AS {c}"
    if c == preset.AMOUNT:
        return (
            f"CASE WHEN regexp_matches({t}, {_INF_RE}) AND starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) "
            f"WHEN regexp_matches({t}, {_INF_RE}) THEN CAST('inf' AS DOUBLE) "
            f"WHEN regexp_matches({t}, {_AMOUNT_RE}) THEN TRY_CAST({t} AS DOUBLE) END AS {c}"
        )
    if c == preset.PUBLISHED:
        return f"CASE WHEN regexp_matches({t}, {_DATE_RE}) THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END AS {c}"
    return f"{t} AS {c}"


def amount_sql(c: str = preset.AMOUNT) -> str:
    """The amount parsed from text column ``c`` as cleaning parses it."""
    return _parsed_column(c).rsplit(" AS ", 1)[0]


def raw_records_sql(table: str = "procurement_raw", keep: tuple[str, ...] = ()) -> str:
    """Every source column as text, exact missing-value tokens as null; ``keep`` passes through."""
    cols = ",\n  ".join(
        [f"CASE WHEN CAST({c} AS VARCHAR) IN ({_TOKENS}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}" for c in preset.SOURCE_COLUMNS]
        + list(keep)
    )
    return f"SELECT\n  {cols}\nFROM {table}"


def parsed_records_sql(source: str, keep: tuple[str, ...] = ()) -> str:
    """Raw records from ``source`` typed as cleaning types them, calendar parts added."""
    cols = ",\n  ".join([_parsed_column(c) for c in preset.SOURCE_COLUMNS] + list(keep))
    return (
        f"SELECT *, CAST(year({preset.PUBLISHED}) AS INTEGER) AS YEAR, CAST(month({preset.PUBLISHED}) AS INTEGER) AS MONTH, "
        f"CAST(quarter({preset.PUBLISHED}) AS INTEGER) AS QUARTER FROM (SELECT\n  {cols}\nFROM {source}) AS p"
    )


_VALID = f"{preset.AMOUNT} >= 0 AND {preset.AMOUNT} < {float(preset.AMOUNT_CEILING)}"

# Raw records of the main extract.
RAW_RECORDS_SQL = raw_records_sql()
# Every raw row typed (before the amount filter).
PARSED_RECORDS_SQL = parsed_records_sql(f"({RAW_RECORDS_SQL}) AS r")
# Cleaned records: parsed rows with 0 <= amount < ceiling.
CLEANED_RECORDS_SQL = f"SELECT * FROM ({PARSED_RECORDS_SQL}) AS c WHERE {_VALID}"


def _staging_column(c: str) -> str:
    if c == preset.AMOUNT:
        return f"CAST(round({c}, 2) AS DECIMAL(18,2)) AS {c}"
    if c in preset.FLAG_COLUMNS or c in (preset.UNIT_CODE, preset.PUBLISHED, "YEAR", "MONTH", "QUARTER"):
        return c
    return f"NULLIF({c}, '') AS {c}"


# Cleaned delta records, with their extraction stamp.
CLEANED_DELTA_SQL = (
    "SELECT * FROM ("
    + parsed_records_sql(f"({raw_records_sql('procurement_delta', (preset.EXTRACTED_AT,))}) AS r", (preset.EXTRACTED_AT,))
    + f") AS c WHERE {_VALID}"
)

# Staging rows: cleaned records with '' as null and amounts in cents.
STAGING_ROWS_SQL = "SELECT " + ", ".join(_staging_column(c) for c in preset.PROCESSED_COLUMNS) + f" FROM ({CLEANED_RECORDS_SQL}) AS s"


def with_views(body: str, **views: str) -> str:
    """``body`` preceded by the named row sets as common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in views.items())
    return f"WITH {ctes}\n{body}"
