"""The star schema: dimensions, guards, the fact, and a refresh that never half-writes."""

from __future__ import annotations

import pytest

from tenderlake import preset
from tenderlake.operators import star as st
from tenderlake.operators.cleaning import clean_records
from tenderlake.plans import warehouse as wh

from rows import raw_frame


def staged(spark, *changes):
    w = wh.new_warehouse(spark)
    wh.load_staging(w, clean_records(raw_frame(spark, *changes)))
    return w


def test_null_and_empty_exception_types_reach_the_fact(spark):
    w = staged(spark, {"CODIGO_PROCESO": "A", "TIPO_EXCEPCION": None}, {"CODIGO_PROCESO": "B", "TIPO_EXCEPCION": ""})
    result = wh.refresh_star(w, strict=True)
    assert result.fact_rows == 2
    mods = {(r.Modality_Name, r.Exception_Type) for r in w.read(preset.MODALITY_TABLE).collect()}
    assert mods == {("Compra Menor", preset.UNSPECIFIED)}


def test_unit_name_is_greatest_after_placeholder(spark):
    w = staged(spark, {"CODIGO_PROCESO": "A", "UNIDAD_COMPRA": "Alcaldía"}, {"CODIGO_PROCESO": "B", "UNIDAD_COMPRA": None})
    units = st.unit_dimension(w.read(preset.STAGING_TABLE)).collect()
    assert [(u.Unit_Code, u.Unit_Name) for u in units] == [(731, preset.UNSPECIFIED)]


def test_strict_refresh_with_unmapped_unit_keeps_previous_star(spark):
    w = staged(spark, {"CODIGO_PROCESO": "A"})
    wh.refresh_star(w, strict=True)
    before = sorted(map(tuple, wh.fact_of(w).collect()))
    wh.load_staging(w, clean_records(raw_frame(spark, {"CODIGO_PROCESO": "B", "CODIGO_UNIDAD_COMPRA": None})))
    with pytest.raises(st.UnmappedKeyError) as err:
        wh.refresh_star(w, strict=True)
    assert err.value.number == st.UNIT_ERROR
    assert sorted(map(tuple, wh.fact_of(w).collect())) == before


def test_lenient_refresh_reports_and_leaves_out_unmapped_rows(spark):
    w = staged(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B", "CODIGO_UNIDAD_COMPRA": None}, {"CODIGO_PROCESO": None})
    result = wh.refresh_star(w)
    assert (result.guard.unmapped_units, result.guard.missing_codes, result.guard.left_out) == (1, 1, 2)
    assert result.fact_rows == 1


def test_refresh_twice_gives_the_same_star(spark):
    w = staged(spark, *[{"CODIGO_PROCESO": f"P{i}", "CODIGO_UNIDAD_COMPRA": str(i % 3)} for i in range(20)])
    wh.refresh_star(w, dense_ids=True)
    first = sorted(map(tuple, wh.fact_of(w).collect()))
    wh.refresh_star(w, dense_ids=True)
    assert sorted(map(tuple, wh.fact_of(w).collect())) == first
    assert sorted(r[0] for r in first) == list(range(1, 21))


def test_staging_replace_twice_equals_once_and_append_adds(spark):
    w = staged(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "A"})
    counts = wh.load_staging(w, clean_records(raw_frame(spark, {"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "A"})))
    assert (counts.existing_rows, counts.loaded_rows, counts.final_rows) == (0, 2, 2)
    counts = wh.load_staging(w, clean_records(raw_frame(spark, {"CODIGO_PROCESO": "A"})), replace=False)
    assert (counts.existing_rows, counts.loaded_rows, counts.final_rows, counts.reconciled) == (2, 1, 3, True)


def test_missing_tables_are_reported_before_any_write(spark):
    from tenderlake.sources.contracts import ContractError

    spark.sql("CREATE DATABASE IF NOT EXISTS empty_warehouse_for_test")
    w = wh.Warehouse(spark, "unused", "empty_warehouse_for_test")
    with pytest.raises(ContractError, match="Fact_ID"):
        wh.load_staging(w, clean_records(raw_frame(spark)))


def test_fact_joins_are_broadcast(spark):
    from rows import explained

    w = staged(spark, {"CODIGO_PROCESO": "A"})
    staging = w.read(preset.STAGING_TABLE)
    plan = explained(st.fact_rows(staging, st.dimensions(staging)))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_load_rerun_gives_the_same_tables(spark, small_dir):
    import tempfile
    import uuid

    from tenderlake.sources.tables import read_raw

    name = f"rerun_{uuid.uuid4().hex[:8]}"
    location = tempfile.mkdtemp(prefix="rerun-")
    first = wh.load_warehouse(spark, read_raw(spark, small_dir), name, location)
    w = wh.Warehouse(spark, location, name)
    fact_before = sorted(map(str, wh.fact_of(w).drop("Fact_ID").collect()))
    second = wh.load_warehouse(spark, read_raw(spark, small_dir), name, location)
    assert first == second
    assert sorted(map(str, wh.fact_of(w).drop("Fact_ID").collect())) == fact_before


def test_shuffle_free_fact_ids_are_unique_and_rows_unchanged(spark):
    from rows import explained

    w = staged(spark, *[{"CODIGO_PROCESO": f"P{i}", "CODIGO_UNIDAD_COMPRA": str(i % 4)} for i in range(30)])
    staging = w.read(preset.STAGING_TABLE)
    dims = st.dimensions(staging)
    dense = st.fact_table(staging, dims, dense_ids=True)
    loose = st.fact_table(staging, dims, dense_ids=False)
    ids = [r.Fact_ID for r in loose.collect()]
    assert len(ids) == len(set(ids)) == 30
    assert sorted(map(tuple, dense.drop("Fact_ID").collect())) == sorted(map(tuple, loose.drop("Fact_ID").collect()))
    assert "rangepartitioning" not in explained(loose)


@pytest.mark.parametrize("stop", ["write_version", "commit", "follow", "_point"])
def test_a_stop_leaves_the_whole_old_or_new_star(spark, monkeypatch, stop):
    w = staged(spark, {"CODIGO_PROCESO": "A", "CODIGO_UNIDAD_COMPRA": "10"})
    wh.refresh_star(w)
    wh.load_staging(w, clean_records(raw_frame(spark, *[{"CODIGO_PROCESO": c, "CODIGO_UNIDAD_COMPRA": u} for c, u in (("A", "10"), ("B", "5"))])))
    calls = []

    def stopped(*args):
        calls.append(args)
        if stop != "_point" or len(calls) == 2:
            raise KeyboardInterrupt
        return point(*args)

    point = wh._point
    with monkeypatch.context() as m:
        m.setattr(wh.Warehouse if stop == "commit" else wh, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            wh.refresh_star(w)
    units = {(r.Process_Code, r.Unit_Code) for r in wh.fact_of(w).join(w.read(preset.UNIT_TABLE), "Unit_Key").collect()}
    assert units == ({("A", 10)} if stop in ("write_version", "commit") else {("A", 10), ("B", 5)})
    again = wh.create_tables(spark, w.database, w.location)
    assert spark.table(again.table(preset.FACT_TABLE)).count() == len(units)


def test_a_strict_load_stops_before_the_star_changes(spark, tmp_path):
    from tenderlake.plans.cleaning import IntegrityError

    load = lambda *rows: wh.load_warehouse(spark, raw_frame(spark, *rows), "strict_load_for_test", str(tmp_path), strict=True)
    assert load({"CODIGO_PROCESO": "A"})[preset.FACT_TABLE] == 1
    with pytest.raises(IntegrityError):
        load({"CODIGO_PROCESO": "B"}, {"CODIGO_PROCESO": "B"})
    with pytest.raises(st.UnmappedKeyError):
        load({"CODIGO_PROCESO": "B", "CODIGO_UNIDAD_COMPRA": None})
    assert [r.Process_Code for r in wh.fact_of(wh.Warehouse(spark, str(tmp_path), "strict_load_for_test")).collect()] == ["A"]
