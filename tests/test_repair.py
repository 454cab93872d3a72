"""Repairing a saved star, against plain counting, with copies, stops and untouched parts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tenderlake.operators.cleaning import clean_records, to_staging
from tenderlake.plans import repair, star_merge, warehouse as wh
from tenderlake.session import fresh_path
from tenderlake.sources.tables import read_raw

from rows import raw_frame


def staging(spark, *changes):
    return to_staging(clean_records(raw_frame(spark, *changes)))


def parted(spark, *changes):
    w = wh.new_warehouse(spark)
    wh.load_staging(w, clean_records(raw_frame(spark, *changes)))
    wh.refresh_star(w, dense_ids=True)
    star = repair.PartedStar(spark, fresh_path(spark, "repair-test"), parts=8)
    star.save(star_merge.saved_star(w))
    return star


def content(star):
    return sorted(star_merge.fact_with_names(star.read()).collect(), key=str)


def test_only_rows_that_differ_are_exchanged(spark):
    star = parted(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B"}, {"CODIGO_PROCESO": "B"}, {"CODIGO_PROCESO": "C"})
    before, files = {r.Fact_ID: r for r in content(star)}, star.contents(star.part_names())
    now = staging(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B"}, {"CODIGO_PROCESO": "C", "ESTADO_PROCESO": "Nuevo", "CODIGO_UNIDAD_COMPRA": "9"})
    assert [tuple(r) for r in star.repair(now).collect()] == [(2024, 2, 2, 1)]

    after = {r.Fact_ID: r for r in content(star)}
    assert sorted((r.Process_Code, r.Status_Name, r.Unit_Code) for r in after.values()) == [("A", "Adjudicado", 731), ("B", "Adjudicado", 731), ("C", "Nuevo", 9)]
    assert all(before[i] == after[i] for i in before.keys() & after) and len(before.keys() & after) == 2
    moved = [name for name, path in star.contents(star.part_names()).items() if files[name] != path]
    assert 1 <= len(moved) <= 2

    last = star.last_commit()
    assert [tuple(r) for r in star.repair(now).collect()] == [(2024, 3, 0, 0)]
    assert star.last_commit() == last


def test_a_stop_leaves_the_old_star_and_an_empty_extract_empties_it(spark, monkeypatch):
    star = parted(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B"})
    before = content(star)

    def stopped(*args):
        raise KeyboardInterrupt

    nothing = staging(spark).limit(0)
    with monkeypatch.context() as m:
        m.setattr(repair.PartedStar, "commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            star.repair(nothing)
    assert content(star) == before
    assert [tuple(r) for r in star.repair(nothing).collect()] == [(2024, 0, 2, 0)]
    assert content(star) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_report_matches_plain_counting(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    table = lambda name: [r.asDict() for r in spark.read.parquet(f"{data}/{name}.parquet").collect()]
    by_key = {t: {r[k]: r for r in table(t)} for t, k in (("wh_unit", "Unit_Key"), ("wh_modality", "Modality_Key"), ("wh_status", "Status_Key"))}

    def plain(row, tables):
        unit, modality, status = (tables[t].get(row[k], {}) for t, k in (("wh_unit", "Unit_Key"), ("wh_modality", "Modality_Key"), ("wh_status", "Status_Key")))
        names = unit.get("Unit_Code"), modality.get("Modality_Name"), modality.get("Exception_Type"), status.get("Status_Name")
        return (row["Year"], *names, *(v for c, v in row.items() if c not in ("Fact_ID", "Unit_Key", "Modality_Key", "Status_Key")))

    saved = Counter(plain(r, by_key) for r in table("wh_fact"))
    w = wh.new_warehouse(spark)
    wh.load_staging(w, clean_records(read_raw(spark, data)))
    wh.refresh_star(w)
    rows = lambda name, key: {r[key]: r.asDict() for r in w.read(name).collect()}
    fresh = {t: rows(n, k) for t, n, k in zip(by_key, repair.DIMENSIONS, ("Unit_Key", "Modality_Key", "Status_Key"), strict=True)}
    current = Counter(plain(r.asDict(), fresh) for r in wh.fact_of(w).collect())
    want = {}
    for year in {r[0] for r in saved | current}:
        of = lambda counts: sum(n for r, n in counts.items() if r[0] == year)
        want[year] = (of(saved & current), of(saved - current), of(current - saved))
    got = {r.Year: tuple(r)[1:] for r in repair.warehouse_repair_job(spark, data).collect()}
    assert got == want
