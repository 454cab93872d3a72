"""The portal's CSV: bound by header name, quoted records kept whole, tokens nulled."""

from __future__ import annotations

import os
import tempfile

from tenderlake import preset
from tenderlake.operators.cleaning import clean_records
from tenderlake.plans.cleaning import etl_job_from_csv, staging_schema_for_cleaned
from tenderlake.sources.tables import read_csv_raw, read_processed_csv

from rows import BASE


def _csv_text(rows: list[dict], columns: list[str]) -> str:
    def q(v):
        if v is None:
            return ""
        return '"' + str(v).replace('"', '""') + '"'

    lines = [",".join(columns)] + [",".join(q(r.get(c)) for c in columns) for r in rows]
    return "\n".join(lines) + "\n"


def test_header_binding_quoted_records_and_tokens(spark):
    columns = list(reversed(preset.SOURCE_COLUMNS))
    rows = [
        {**BASE, "CODIGO_PROCESO": "P-1", "CARATULA": 'Lote "A", parte\ndos', "MONEDA": "NA"},
        {**BASE, "CODIGO_PROCESO": "P-2", "UNIDAD_COMPRA": None},
    ]
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeff" + _csv_text(rows, columns))
    raw = read_csv_raw(spark, path)
    assert raw.columns[:18] == preset.SOURCE_COLUMNS
    got = {r.CODIGO_PROCESO: r for r in raw.collect()}
    assert set(got) == {"P-1", "P-2"}
    assert got["P-1"].CARATULA == 'Lote "A", parte\ndos'
    assert got["P-1"].MONEDA is None
    assert got["P-2"].UNIDAD_COMPRA is None
    assert got["P-1"].UNIDAD_COMPRA == BASE["UNIDAD_COMPRA"]


def test_written_cleaned_file_reads_back_equal(spark, small_dir):
    from tenderlake.sources.tables import read_raw

    folder = tempfile.mkdtemp(prefix="csv-out-")
    src = os.path.join(folder, "raw.csv")
    raw = read_raw(spark, small_dir)
    raw.coalesce(1).write.option("header", True).option("escape", '"').csv(src)
    out = os.path.join(folder, "cleaned")
    counts = etl_job_from_csv(spark, src, out)
    back = read_processed_csv(spark, out, staging_schema_for_cleaned())
    direct = clean_records(raw)
    assert counts["clean_rows"] == direct.count() == back.count()
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_csv_converted_to_parquet_keeps_every_record(spark, small_dir):
    from tenderlake.sources.tables import convert_csv_to_parquet, ingest_raw, read_raw

    folder = tempfile.mkdtemp(prefix="csv-convert-")
    src = os.path.join(folder, "raw.csv")
    raw = read_raw(spark, small_dir)
    raw.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).option(
        "ignoreLeadingWhiteSpace", False
    ).csv(src)
    converted = convert_csv_to_parquet(spark, src, os.path.join(folder, "parquet"), files=4)
    assert converted.rdd.getNumPartitions() >= 1
    again = ingest_raw(converted)
    assert again.count() == raw.count()
    assert again.exceptAll(raw).count() == 0 and raw.exceptAll(again).count() == 0
