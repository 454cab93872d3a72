"""Cleaning rules: white space, flags, dates, amounts, unit codes, and the removed rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tenderlake.operators.cleaning import clean_records, parse_records, rejected_rows, to_staging
from tenderlake.sources.contracts import ContractError, require_cleaned
from tenderlake import preset

from rows import explained, raw_frame


def one(spark, **change):
    return parse_records(raw_frame(spark, change)).first()


@pytest.mark.parametrize("amount,stays", [("-0.01", False), ("0.00", True), ("99999999999.99", True), ("1E+11", False), ("sin monto", False), (None, False)])
def test_amounts_stay_from_zero_up_to_the_ceiling(spark, amount, stays):
    assert clean_records(raw_frame(spark, {"MONTO_ESTIMADO": amount})).count() == stays


@pytest.mark.parametrize("day,parts", [("2019-03-31", (2019, 3, 1)), ("2019-04-01", (2019, 4, 2)), ("2020-12-31", (2020, 12, 4)), ("2019-02-30", (None, None, None))])
def test_calendar_parts_follow_the_date(spark, day, parts):
    r = one(spark, FECHA_PUBLICACION=day)
    assert (r.YEAR, r.MONTH, r.QUARTER) == parts
    assert r.FECHA_PUBLICACION == (dt.date.fromisoformat(day) if parts[0] else None)


def test_missing_text_stays_null(spark):
    assert one(spark, UNIDAD_COMPRA=None).UNIDAD_COMPRA is None


@pytest.mark.parametrize(
    "text,expected",
    [("SÍ", True), (" sí ", True), ("Sí", True), ("si", True), ("NO", False), (" no", False), ("DESCONOCIDO", None), ("yes", None), ("1", None), ("", None)],
)
def test_flag_tokens(spark, text, expected):
    assert one(spark, DIRIGIDO_MIPYMES=text).DIRIGIDO_MIPYMES is expected


def test_unicode_white_space_is_stripped(spark):
    # Tab, no-break space and unit separator around the text; an all-blank value.
    r = one(spark, UNIDAD_COMPRA="\t Oficina 9 \u001f", CARATULA="   ")
    assert r.UNIDAD_COMPRA == "Oficina 9"
    assert r.CARATULA == ""


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1234.50", 1234.5),
        (" 1234 ", 1234.0),
        ("1.2345E+03", 1234.5),
        ("1e3", 1000.0),
        (".5", 0.5),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("1,234.50", None),
        ("RD$ 1234.50", None),
        ("sin monto", None),
        ("NaN", None),
        ("1d", None),
        ("0x1p3", None),
        (None, None),
    ],
)
def test_amount_parsing(spark, text, expected):
    assert one(spark, MONTO_ESTIMADO=text).MONTO_ESTIMADO == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-15", dt.date(2026, 1, 15)),
        ("2019-03-07 16:30:00", dt.date(2019, 3, 7)),
        ("2019-03-07T16:30:00", dt.date(2019, 3, 7)),
        ("2019-02-30", None),
        ("18/12/2017", None),
        ("2026", None),
        ("2019-03-07 25:00:00", None),
    ],
)
def test_date_parsing_keeps_the_row(spark, text, expected):
    raw = raw_frame(spark, {"FECHA_PUBLICACION": text})
    rows = clean_records(raw).collect()
    assert len(rows) == 1
    assert rows[0].FECHA_PUBLICACION == expected
    if expected is None:
        assert rows[0].YEAR is None and rows[0].MONTH is None and rows[0].QUARTER is None


@pytest.mark.parametrize("text,expected", [("1253", 1253), ("1253.0", 1253), (" 1253", 1253), ("12.5", None), ("abc", None)])
def test_unit_code(spark, text, expected):
    assert one(spark, CODIGO_UNIDAD_COMPRA=text).CODIGO_UNIDAD_COMPRA == expected


def test_removal_reasons_in_order(spark):
    raw = raw_frame(
        spark,
        {"CODIGO_PROCESO": "a", "MONTO_ESTIMADO": "NaN"},
        {"CODIGO_PROCESO": "b", "MONTO_ESTIMADO": "-0.001"},
        {"CODIGO_PROCESO": "c", "MONTO_ESTIMADO": "-inf"},
        {"CODIGO_PROCESO": "d", "MONTO_ESTIMADO": "1.74625e21"},
        {"CODIGO_PROCESO": "e", "MONTO_ESTIMADO": "inf"},
        {"CODIGO_PROCESO": "f", "MONTO_ESTIMADO": "99999999999.999"},
    )
    reasons = {r.CODIGO_PROCESO: r.Removal_Reason for r in rejected_rows(raw).collect()}
    assert reasons == {
        "a": "Null amount",
        "b": "Negative amount",
        "c": "Negative amount",
        "d": "Extreme amount (>=100B)",
        "e": "Extreme amount (>=100B)",
    }
    assert [r.CODIGO_PROCESO for r in clean_records(raw).collect()] == ["f"]


def test_kept_plus_rejected_is_all_rows(spark, small_dir):
    from tenderlake.sources.tables import read_raw

    raw = read_raw(spark, small_dir)
    assert clean_records(raw).count() + rejected_rows(raw).count() == raw.count()


def test_cleaning_twice_changes_nothing(spark):
    once = clean_records(raw_frame(spark, {"DIRIGIDO_MIPYMES": " sí "}))
    twice = clean_records(once.select(*preset.SOURCE_COLUMNS).withColumn("MONTO_ESTIMADO", once["MONTO_ESTIMADO"].cast("string")))
    assert once.first().DIRIGIDO_MIPYMES is True and twice.first().DIRIGIDO_MIPYMES is True


def test_missing_source_column_names_every_missing_one(spark):
    raw = raw_frame(spark).drop("CODIGO_PROCESO", "URL")
    with pytest.raises(ContractError, match="lacks CODIGO_PROCESO, URL"):
        clean_records(raw)


def test_processed_header_needs_all_21_columns():
    require_cleaned(["\ufeffCODIGO_PROCESO"] + preset.PROCESSED_COLUMNS[1:])
    with pytest.raises(ContractError, match="lacks QUARTER"):
        require_cleaned(preset.PROCESSED_COLUMNS[:-1])


def test_staging_turns_blank_text_to_null_and_amounts_to_cents(spark):
    r = to_staging(clean_records(raw_frame(spark, {"ESTADO_PROCESO": " ", "MONTO_ESTIMADO": "1.005"}))).first()
    assert r.ESTADO_PROCESO is None
    assert str(r.MONTO_ESTIMADO) == "1.01"


def test_cleaning_does_not_shuffle(spark, small_dir):
    from tenderlake.sources.tables import read_raw

    plan = explained(clean_records(read_raw(spark, small_dir)))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_column_profile_of_empty_and_all_null_columns(spark):
    from tenderlake.operators.profiling import column_profile

    empty = {r.column_name: r for r in column_profile(spark.createDataFrame([], "a string, b string")).collect()}
    assert (empty["a"].non_null, empty["a"].null_pct, empty["a"].distinct_values) == (0, None, 0)
    rows = [("x", None), ("x", None), (None, None)]
    got = {r.column_name: r for r in column_profile(spark.createDataFrame(rows, "a string, b string")).collect()}
    assert (got["a"].non_null, got["a"].null_pct, got["a"].distinct_values) == (2, 33.33, 1)
    assert (got["b"].non_null, got["b"].null_pct, got["b"].distinct_values) == (0, 100.0, 0)


def test_the_cleaned_file_keeps_blank_text_and_refuses_damage(spark, tmp_path):
    from tenderlake.plans.cleaning import run_etl, staging_schema_for_cleaned
    from tenderlake.sources.tables import read_processed_csv

    path = str(tmp_path / "cleaned")
    run_etl(raw_frame(spark, {"CARATULA": "  "}, {"CARATULA": None}, {"CARATULA": "x"}), path)
    assert {r.CARATULA for r in read_processed_csv(spark, path, staging_schema_for_cleaned()).collect()} == {"", None, "x"}
    file = next(f for f in (tmp_path / "cleaned").glob("*.csv"))
    other = tmp_path / "damaged.csv"
    other.write_text(file.read_text().replace("86250.75", "86x50.75", 1))
    with pytest.raises(Exception, match="MONTO_ESTIMADO is not double"):
        read_processed_csv(spark, str(other), staging_schema_for_cleaned()).collect()
