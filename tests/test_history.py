"""Process versions, rolling years and split purchases against plain computations on random rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import types as T

from tenderlake import preset
from tenderlake.operators.cleaning import staging_schema
from tenderlake.plans.delta import STATE_COLUMNS
from tenderlake.plans.history import versions
from tenderlake.plans.spending import date_dimension, rolling_years, split_purchases

CLEANED = T.StructType([T.StructField(f.name, T.DoubleType() if f.name == preset.AMOUNT else f.dataType) for f in staging_schema().fields])
STAMPED = T.StructType([*CLEANED.fields, T.StructField(preset.EXTRACTED_AT, T.TimestampNTZType())])


def records(spark, schema, rows, partitions=5):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).repartition(partitions)


def test_versions_match_a_plain_time_line(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(900):
        code = "HOT" if rng.random() < 0.4 else rng.choice([f"P{i}" for i in range(60)] + [None, ""])
        stamp = rng.choice([None, dt.datetime(2026, 7, 1) + dt.timedelta(hours=rng.randrange(24 * 12))])
        rows.append({preset.CODE: code, preset.STATUS: rng.choice(["a", "b", None]), preset.AMOUNT: rng.choice([1.0, 2.0]), preset.EXTRACTED_AT: stamp})
    states = {}
    order = lambda r: [(r.get(c) is not None, r.get(c) or 0) for c in STATE_COLUMNS if c in (preset.STATUS, preset.AMOUNT)]
    for r in rows:
        key = r[preset.CODE], r[preset.EXTRACTED_AT]
        states[key] = max(states.get(key, r), r, key=lambda r: [order(r)[STATE_COLUMNS.index(preset.STATUS) > STATE_COLUMNS.index(preset.AMOUNT)], *order(r)])
    lines = defaultdict(list)
    for code, stamp in sorted((k for k in states if k[0]), key=lambda k: (k[0], k[1] is not None, k[1] or dt.datetime.min)):
        state = states[code, stamp][preset.STATUS], states[code, stamp][preset.AMOUNT]
        if not lines[code] or lines[code][-1][0] != state:
            lines[code].append((state, stamp))
    want = []
    for code, line in lines.items():
        for i, (state, stamp) in enumerate(line):
            until = line[i + 1][1] if i + 1 < len(line) else None
            want.append((code, i + 1, *state, stamp, until, until is None))
    found = versions(records(spark, STAMPED, rows + rows[:50]))
    assert found.columns == ["CODIGO_PROCESO", "version", "ESTADO_PROCESO", "MONTO_ESTIMADO", "valid_from", "valid_to", "is_current"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_rolling_years_count_empty_months(spark):
    rng = random.Random(2)
    first = dt.date(2023, 11, 20)
    rows = [(rng.choice([1, 1, 2]), first + dt.timedelta(days=rng.randrange(900)), Decimal(rng.randrange(1000)) / 100) for _ in range(60)] + [(3, first, Decimal(5))]
    amounts = spark.createDataFrame(rows, "Unit_Code int, Publication_Date date, Estimated_Amount decimal(18,2)")
    last = max(r[1] for r in rows)
    days = date_dimension(spark.createDataFrame([(first, last)], "first date, last date"))
    assert days.count() == (last - first).days + 1
    number = lambda d: d.year * 12 + d.month - 1
    totals = defaultdict(Decimal)
    for unit, day, amount in rows:
        totals[unit, number(day)] += amount
    want = []
    for unit in (1, 2, 3):
        rolled = {}
        for m in range(number(first), number(last) + 1):
            rolled[m] = sum(totals[unit, m - k] for k in range(12)) if m >= number(first) + 11 else None
            before = rolled.get(m - 12)
            change = float(rolled[m] - before) / float(before) if before else None
            want.append((unit, dt.date(m // 12, m % 12 + 1, 1), totals[unit, m], rolled[m], before, change))
    plain = lambda rows: sorted([*r[:2], *[None if x is None else round(float(x), 9) for x in r[2:]]] for r in rows)
    assert list(map(str, plain(rolling_years(amounts, days).collect()))) == list(map(str, plain(want)))
    assert rolling_years(amounts.limit(0), date_dimension(spark.createDataFrame([(None, None)], "first date, last date"))).count() == 0


def test_split_purchases_match_brute_force(spark):
    rng = random.Random(6)
    start = dt.date(2024, 12, 1)
    rows = []
    for _ in range(400):
        day = rng.choice([None, *[start + dt.timedelta(days=rng.randrange(90))] * 9])
        kind = rng.choice(["Compra Menor", "COMPRA MENOR", "Sorteo", None]), rng.choice(["Obras", "OBRAS", "", None])
        row = {preset.CODE: "x", preset.UNIT_CODE: rng.choice([7, 7, 7, 8, None]), preset.MODALITY: kind[0], preset.OBJECT: kind[1], preset.PUBLISHED: day}
        rows.append(row | {"YEAR": day and day.year, preset.CURRENCY: rng.choice(["DOP"] * 9 + ["USD"]), preset.AMOUNT: float(rng.randrange(1, 120))})
    limits = [(2024, "compra menor", 100), (2024, "Compra Menor", 150), (2025, "Compra Menor", 80), (2025, "Compra Menor", 80), (2024, "Sorteo", None)]
    limit = {2024: 100, 2025: 80}
    groups = defaultdict(list)
    for r in rows:
        if r[preset.CURRENCY] == "DOP" and r[preset.UNIT_CODE] and r[preset.PUBLISHED] and r[preset.OBJECT] and (r[preset.MODALITY] or "").lower() == "compra menor":
            if r[preset.AMOUNT] < limit[r["YEAR"]]:
                groups[r[preset.UNIT_CODE], "compra menor", "obras"].append((r[preset.PUBLISHED], r[preset.AMOUNT]))
    want = []
    for group, members in groups.items():
        days = sorted({d for d, _ in members})
        runs = {frozenset(d for d in days if 0 <= (d - first).days <= 5) for first in days}
        for run in runs:
            amounts = [a for d, a in members if d in run]
            if not any(run < other for other in runs) and sum(amounts) >= limit[min(run).year]:
                want.append((*group, min(run), max(run), len(amounts), sum(amounts), limit[min(run).year]))
    thresholds = spark.createDataFrame(limits, "Year int, Modality_Name string, Value_Limit int").selectExpr("Year", "Modality_Name", "cast(Value_Limit as decimal(18,2)) as Value_Limit")
    found = split_purchases(records(spark, CLEANED, rows), thresholds)
    assert want
    assert sorted(tuple(r)[:6] + (float(r.run_total), float(r.value_limit)) for r in found.collect()) == sorted(want)
