"""Copying staging rows into a table of an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .. import preset
from .contracts import ReconciliationError


def export_staging(
    staging: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = preset.JDBC_BATCH_ROWS,
) -> DataFrame:
    """Replace ``table``'s rows with ``staging`` in batches of ``batch_rows``, then read back.

    The table is truncated rather than dropped, so its declared column types survive; rows
    are sent by every task in parallel, ``batch_rows`` per round trip. Fails unless the
    table then holds exactly as many rows as were written.
    """
    props = dict(properties or {})
    cols = list(preset.PROCESSED_COLUMNS)
    rows = staging.select(*cols)
    (
        rows.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_rows))
        .jdbc(url, table, properties=props)
    )
    back = staging.sparkSession.read.jdbc(url, table, properties=props).select(*cols)
    written, read = rows.count(), back.count()
    if written != read:
        raise ReconciliationError(f"{table} holds {read} rows after writing {written}")
    return back
