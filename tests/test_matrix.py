"""The measure matrix, the gates of a strict load and case-blind dimensions against plain computations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tenderlake import preset
from tenderlake.operators import star as st
from tenderlake.operators.cleaning import clean_records
from tenderlake.plans import cleaning, warehouse as wh
from tenderlake.plans.matrix import measure_matrix

from rows import raw_frame

FLAGS = list(preset.FACT_FLAGS)


def test_every_slice_matches_a_plain_computation(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        code = "HOT" if i % 3 == 0 else rng.choice([None, *[f"P{k}" for k in range(150)]])
        amount = rng.choice([None, Decimal(rng.randrange(10_000)) / 100])
        rows.append((code, rng.choice([2024, 2025, None]), rng.choice(["a", "b", None]), rng.choice(["DOP", "DOP", "USD", None]), amount, *[rng.choice([True, False, None]) for _ in FLAGS]))
    columns = ["Process_Code string", "Year int", "Modality_Name string", "Currency string", "Estimated_Amount decimal(18,2)", *[f"{f} boolean" for f in FLAGS]]
    want = {}
    for on in itertools.product((True, False), repeat=3):
        slices, base = defaultdict(list), defaultdict(list)
        for r in rows:
            key = tuple(v if used else None for v, used in zip(r[1:4], on, strict=True))
            slices[key].append(r)
            if r[3] == "DOP":
                base[key[:2]].append(r)
        for key, held in slices.items():
            codes = lambda rows: len({r[0] for r in rows} - {None})
            own = base[key[:2]]
            money = [r[4] for r in own if r[4] is not None]
            flags = [codes(r for r in held if r[5 + i]) for i in range(4)]
            n = codes(held)
            share = lambda part: round(part / n, 9) if n else None
            mean = round(float(sum(money)) / len(money), 6) if money else None
            want[on + key] = (n, sum(money) if money else None, mean, float(median(money)) if money else None, share(codes(own)), share(flags[0]), *flags)
    found = measure_matrix(spark.createDataFrame(rows, ", ".join(columns)).repartition(6)).collect()
    short = lambda v, places: None if v is None else round(v, places)
    got = {tuple(r)[:6]: (*r[6:8], short(r[8], 6), short(r[9], 9), short(r[10], 9), short(r[11], 9), *r[12:]) for r in found}
    assert len(found) == len(got)
    assert {k: v[:3] + (v[3] and round(v[3], 9),) + v[4:] for k, v in want.items()} == got


def test_a_failed_gate_leaves_all_tables_and_an_open_one_loads_them(spark):
    w = wh.new_warehouse(spark)
    good = [{"CODIGO_PROCESO": "A"}, {"CODIGO_PROCESO": "B"}]
    gates, loaded = wh.strict_load(w, raw_frame(spark, *good))
    assert loaded
    assert [g.faults for g in gates] == [0] * 8
    held = lambda: {t: sorted(map(str, w.read(t).collect())) for t in preset.WAREHOUSE_TABLES}
    before = held()
    assert len(before[preset.FACT_TABLE]) == len(before[preset.STAGING_TABLE]) == 2
    poor = raw_frame(spark, {"CODIGO_PROCESO": "C"}, {"CODIGO_PROCESO": "C"}, {"CODIGO_PROCESO": None}, {"CODIGO_PROCESO": "D", "CODIGO_UNIDAD_COMPRA": None})
    gates, loaded = wh.strict_load(w, poor)
    assert not loaded
    assert {g.name: (g.error_code, g.faults) for g in gates if g.faults} == {"duplicate_codes": (None, 1), "null_codes": (None, 1), "unmapped_units": (50001, 1)}
    with pytest.raises(cleaning.IntegrityError, match="duplicate_codes 1, null_codes 1, unmapped_units 1$"):
        wh.strict_load(w, poor, stop=True)
    with pytest.raises(st.UnmappedKeyError) as error:
        wh.strict_load(w, raw_frame(spark, {"CODIGO_PROCESO": "D", "CODIGO_UNIDAD_COMPRA": None}), stop=True)
    assert error.value.number == 50001
    assert held() == before


def test_letter_case_changes_only_how_members_are_shown(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/procurement_raw.parquet")
    changed = raw.withColumns({c: F.when(F.crc32("CODIGO_PROCESO") % 2 == 0, F.upper(c)).otherwise(F.col(c)) for c in (preset.MODALITY, preset.EXCEPTION_TYPE, preset.STATUS)})
    changed.write.parquet(f"{tmp_path}/procurement_raw.parquet")
    rows = [wh.case_blind_dimensions(spark, d).collect() for d in (small_dir, str(tmp_path))]
    plain, upper = ({(r.dimension, r.member, r.exception_type): r.row_count for r in found} for found in rows)
    staged = wh.staging_load(spark, small_dir).select(preset.MODALITY, preset.EXCEPTION_TYPE, preset.STATUS).collect()
    known = lambda v, none: (v or none).rstrip(" ").lower()
    want = Counter(("modality", known(r[0], preset.UNSPECIFIED), known(r[1], preset.UNSPECIFIED)) for r in staged) + Counter(("status", known(r[2], preset.UNKNOWN_STATUS), None) for r in staged)
    assert plain == dict(want)
    tokens = {(k[0], k[1]) for k in upper} - {(k[0], k[1]) for k in plain}
    assert not tokens
    assert sum(r.spellings for r in rows[1]) > sum(r.spellings for r in rows[0])


def test_a_case_blind_star_has_one_member_for_all_spellings(spark):
    w = wh.new_warehouse(spark)
    spelled = [("A", "Compra Menor", "Abierto"), ("B", "COMPRA MENOR", "abierto"), ("C", "Sorteo", "ABIERTO")]
    wh.load_staging(w, clean_records(raw_frame(spark, *[dict(zip((preset.CODE, preset.MODALITY, preset.STATUS), s, strict=True)) for s in spelled])))
    assert wh.refresh_star(w, strict=True, case_blind=True).fact_rows == 3
    assert (w.count(preset.MODALITY_TABLE), w.count(preset.STATUS_TABLE)) == (2, 1)
    assert wh.refresh_star(w, strict=True).fact_rows == 3
    assert (w.count(preset.MODALITY_TABLE), w.count(preset.STATUS_TABLE)) == (3, 3)


def test_the_integrity_gate_names_what_failed(spark, small_dir):
    with pytest.raises(cleaning.IntegrityError, match="duplicate_codes [1-9]"):
        cleaning.clean_integrity(spark, small_dir, gate=True)
    assert not cleaning.clean_integrity(spark, small_dir).first().passed
