"""Merging deltas into a saved star, against a plain computation, with repeats, stops and rival loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tenderlake import preset
from tenderlake.operators.cleaning import clean_records, to_staging
from tenderlake.plans import star_merge, warehouse as wh
from tenderlake.plans.delta import cleaned_delta
from tenderlake.sources.versions import ConflictError

from rows import raw_frame


def delta(spark, *changes, stamp=dt.datetime(2026, 7, 1)):
    return clean_records(raw_frame(spark, *changes)).withColumn(preset.EXTRACTED_AT, F.lit(stamp).cast("timestamp_ntz"))


def star(spark, *changes):
    w = wh.new_warehouse(spark)
    wh.load_staging(w, clean_records(raw_frame(spark, *changes)))
    wh.refresh_star(w, dense_ids=True)
    return w


def rows(w):
    return {r.Process_Code: r for r in star_merge.fact_with_names(star_merge.saved_star(w)).collect()}


def test_a_second_delta_merges_into_the_first_and_repeats_change_nothing(spark):
    w = star(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B"}, {"CODIGO_PROCESO": "B", "ESTADO_PROCESO": "Desierto"})
    keys = {t: set(map(tuple, w.read(t).collect())) for t in (preset.UNIT_TABLE, preset.STATUS_TABLE)}
    first = delta(spark, {"CODIGO_PROCESO": "B", "ESTADO_PROCESO": "Nuevo"}, {"CODIGO_PROCESO": "C", "CODIGO_UNIDAD_COMPRA": "9"}, {"CODIGO_PROCESO": "A", "CODIGO_UNIDAD_COMPRA": None})
    counts = star_merge.merge_delta(w, first)
    assert (counts.delta_rows, counts.left_out, counts.replaced, counts.fact_rows) == (3, 1, 2, 3)
    assert [(r.CODIGO_PROCESO, r.causes) for r in w.read(preset.LEFT_OUT_TABLE).collect()] == [("A", ["unmapped_units"])]
    found = rows(w)
    assert {c: (r.Status_Name, r.Unit_Code) for c, r in found.items()} == {"A": ("Adjudicado", 731), "B": ("Nuevo", 731), "C": ("Adjudicado", 9)}
    assert found["B"].Fact_ID == 2
    assert all(old <= set(map(tuple, w.read(t).collect())) for t, old in keys.items())

    star_merge.merge_delta(w, first)
    assert rows(w) == found
    star_merge.merge_delta(w, delta(spark, {"CODIGO_PROCESO": "C", "ESTADO_PROCESO": "Nuevo", "CODIGO_UNIDAD_COMPRA": "9"}, stamp=dt.datetime(2026, 8, 1)))
    assert rows(w) == found | {"C": type(found["C"])(**found["C"].asDict() | {"Status_Name": "Nuevo"})}


@pytest.mark.parametrize("stop", ["write_version", "commit"])
def test_a_stop_leaves_the_old_star(spark, monkeypatch, stop):
    w = star(spark, {"CODIGO_PROCESO": "A"})
    before = rows(w)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(wh.Warehouse if stop == "commit" else wh, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            star_merge.merge_delta(w, delta(spark, {"CODIGO_PROCESO": "B"}))
    assert rows(w) == before


def test_a_merge_fails_if_another_load_has_committed(spark, monkeypatch):
    w = star(spark, {"CODIGO_PROCESO": "A"})
    real = star_merge.merge_rows

    def slowly(saved, changed):
        monkeypatch.undo()
        star_merge.merge_delta(w, delta(spark, {"CODIGO_PROCESO": "B"}))
        return real(saved, changed)

    monkeypatch.setattr(star_merge, "merge_rows", slowly)
    with pytest.raises(ConflictError):
        star_merge.merge_delta(w, delta(spark, {"CODIGO_PROCESO": "C"}))
    assert set(rows(w)) == {"A", "B"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_saved_star_with_the_delta_matches_a_plain_merge(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    table = lambda name: [r.asDict() for r in spark.read.parquet(f"{data}/{name}.parquet").collect()]
    names = {t: {r[k]: r for r in table(t)} for t, k in (("wh_unit", "Unit_Key"), ("wh_modality", "Modality_Key"), ("wh_status", "Status_Key"))}
    latest = {}
    staged = cleaned_delta(spark, data)
    for r in to_staging(staged, [*preset.PROCESSED_COLUMNS, preset.EXTRACTED_AT]).collect():
        if r[preset.CODE] and (r[preset.CODE] not in latest or r[preset.EXTRACTED_AT] > latest[r[preset.CODE]][preset.EXTRACTED_AT]):
            latest[r[preset.CODE]] = r
    changed = {c: r for c, r in latest.items() if r[preset.UNIT_CODE] is not None}
    saved = table("wh_fact")
    ids = {}
    for r in saved:
        ids[r["Process_Code"]] = min(r["Fact_ID"], ids.get(r["Process_Code"], r["Fact_ID"]))
    text = lambda v, none: none if v in (None, "") else v
    want = []
    for r in saved:
        if r["Process_Code"] not in changed:
            of = lambda t, k: names[t].get(r[k], {})
            found = [of("wh_unit", "Unit_Key").get("Unit_Code"), of("wh_modality", "Modality_Key").get("Modality_Name"), of("wh_modality", "Modality_Key").get("Exception_Type"), of("wh_status", "Status_Key").get("Status_Name")]
            want.append((r["Fact_ID"], r["Process_Code"], *found, *list(r.values())[5:]))
    for code, r in changed.items():
        found = [r[preset.UNIT_CODE], text(r[preset.MODALITY], preset.UNSPECIFIED), text(r[preset.EXCEPTION_TYPE], preset.UNSPECIFIED), text(r[preset.STATUS], preset.UNKNOWN_STATUS)]
        rest = [r[c] for c in (preset.PUBLISHED, preset.CURRENCY, preset.AMOUNT, *preset.FACT_FLAGS.values(), preset.OBJECT, "YEAR", "MONTH", "QUARTER")]
        want.append((ids.get(code), code, *found, *rest))
    got = star_merge.incremental_star_load(spark, data).collect()
    known = {r["Fact_ID"] for r in saved}
    assert len({r.Fact_ID for r in got}) == len(got)
    plain = [(r.Fact_ID if r.Fact_ID in known else None, *r[1:]) for r in got]
    assert sorted(map(str, plain)) == sorted(map(str, want))
