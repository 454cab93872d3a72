"""The change log, saved summaries and the trace of codes against plain computations."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tenderlake import preset
from tenderlake.operators.cleaning import parse_records
from tenderlake.plans import audits, change_log, summaries, warehouse as wh
from tenderlake.plans.change_log import CHANGE_ID, CHANGE_TYPE, ProcessState
from tenderlake.plans.delta import incremental_upsert
from tenderlake.session import fresh_path
from tenderlake.sources.tables import read_raw

from rows import BASE


def entries(spark, *changes):
    """Log entries: (number, type, changes of the base record)."""
    columns = [*preset.SOURCE_COLUMNS, CHANGE_ID, CHANGE_TYPE]
    rows = [tuple({**BASE, **c, CHANGE_ID: number, CHANGE_TYPE: kind}.get(k) for k in columns) for number, kind, c in changes]
    schema = ", ".join([*[f"{c} string" for c in preset.SOURCE_COLUMNS], f"{CHANGE_ID} bigint", f"{CHANGE_TYPE} string"])
    return parse_records(spark.createDataFrame(rows, schema), [CHANGE_ID, CHANGE_TYPE])


def test_only_touched_buckets_are_written_and_logs_merge_in_turn(spark):
    state = ProcessState(spark, fresh_path(spark, "state"), buckets=8)
    first = [(i, "ALTA", {preset.CODE: f"P{i}"}) for i in range(40)]
    assert state.merge(entries(spark, *first)) == list(range(8))
    held = lambda: {r[preset.CODE]: (r[preset.STATUS], r[CHANGE_ID]) for r in state.read().collect()}
    assert held() == {f"P{i}": ("Adjudicado", i) for i in range(40)}
    files = state.contents(state._names())

    log = [(50, "CAMBIO", {preset.CODE: "P3", preset.STATUS: "Desierto"}), (51, "CAMBIO", {preset.CODE: "P3", preset.AMOUNT: "-1"})]
    log += [(49, "RETIRO", {preset.CODE: " P3"}), (52, "CAMBIO", {preset.CODE: None})]
    touched = state.merge(entries(spark, *log))
    assert len(touched) == 1
    after = state.contents(state._names())
    assert {n for n in files if files[n] != after[n]} == {f"processes/bucket={touched[0]}"}
    assert held()["P3"] == ("Desierto", 50)
    assert sorted(r[0] for r in spark.read.parquet(state.current(change_log.LEFT_OUT)).select(CHANGE_ID).collect()) == [51, 52]
    before = held()
    state.merge(entries(spark, *log))
    assert held() == before
    state.merge(entries(spark, *[(60 + i, "RETIRO", {preset.CODE: f"P{i}"}) for i in range(40)]))
    assert held() == {}
    state.merge(entries(spark, (200, "ALTA", {preset.CODE: "P3"})))
    assert held() == {"P3": ("Adjudicado", 200)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_whole_log_matches_a_plain_merge(spark, data_root, folder, tmp_path):
    data = os.path.join(data_root, folder)
    raw = spark.read.parquet(f"{data}/procurement_raw.parquet")
    raw.write.parquet(f"{tmp_path}/procurement_raw.parquet")
    spark.read.parquet(f"{data}/procurement_delta.parquet").limit(0).write.parquet(f"{tmp_path}/procurement_delta.parquet")
    want = {r[0]: (*r[: len(preset.PROCESSED_COLUMNS)], None) for r in incremental_upsert(spark, str(tmp_path)).collect()}
    for r in sorted(change_log.read_change_log(spark, data).select(*preset.PROCESSED_COLUMNS, CHANGE_ID, CHANGE_TYPE).collect(), key=lambda r: r[CHANGE_ID]):
        if r[preset.CODE] and r[CHANGE_TYPE] == "RETIRO":
            want.pop(r[preset.CODE], None)
        elif r[preset.CODE] and r[preset.AMOUNT] is not None and 0 <= r[preset.AMOUNT] < preset.AMOUNT_CEILING:
            want[r[preset.CODE]] = tuple(r)[:-1]
    found = change_log.change_log_merge(spark, data)
    assert found.columns == [*preset.PROCESSED_COLUMNS, CHANGE_ID]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want.values()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_from_the_summary_are_close_to_exact_ones(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    names = {r.Modality_Key: r.Modality_Name for r in spark.read.parquet(f"{data}/wh_modality.parquet").collect()}
    rows = [r for r in spark.read.parquet(f"{data}/wh_fact.parquet").collect() if r.Publication_Date]
    month = lambda d: d.year * 12 + d.month - 1
    last = max(month(r.Publication_Date) for r in rows)
    exact, counts = defaultdict(lambda: [set() for _ in range(6)]), Counter()
    for r in rows:
        for m in range(month(r.Publication_Date), min(last, month(r.Publication_Date) + 11) + 1):
            key = m, names.get(r.Modality_Key)
            counts[key] += 1
            for codes, on in zip(exact[key], [True, r.Currency == "DOP", r.Is_MiPymes, r.Is_MiPymes_Women, r.Is_Green_Purchase, r.Is_Joint_Purchase], strict=True):
                if on:
                    codes.add(r.Process_Code)
    found = summaries.rolling_year_measures(spark, data).collect()
    assert {(month(r.month_start), r.Modality_Name): r.row_count for r in found} == counts
    for r in found:
        for estimate, codes in zip(r[3:], exact[month(r.month_start), r.Modality_Name], strict=True):
            assert abs(estimate - len(codes)) <= 0.05 * len(codes) + (len(codes) > 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_code_is_traced(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    codes = lambda df, column: Counter(r[0] or None for r in df.select(column).collect())
    raw = codes(parse_records(read_raw(spark, data)), preset.CODE)
    staged = codes(wh.staging_load(spark, data), preset.CODE)
    loaded, saved = codes(wh.star_refresh(spark, data), "Process_Code"), codes(spark.read.parquet(f"{data}/wh_fact.parquet"), "Process_Code")
    want = {}
    for code in raw.keys() | saved.keys():
        counts = raw[code], raw[code] - staged[code], staged[code], loaded[code], saved[code]
        outcome = "saved only" if not counts[0] else "rejected" if not counts[2] else "not loaded" if not counts[3] else "new" if not counts[4] else "kept"
        want[code] = (*counts, outcome)
    assert {r[0]: tuple(r)[1:] for r in audits.process_trace(spark, data).collect()} == want
