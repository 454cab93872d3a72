"""A key holding a third of all rows: results stay exact and the work is reduced per task
before any shuffle."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

from tenderlake import preset
from tenderlake.operators import measures as ms
from tenderlake.operators.quantiles import exact_quantiles
from tenderlake.plans.delta import STATE_COLUMNS, merge_state

from rows import explained

FACT = (
    "Process_Code string, Currency string, Estimated_Amount decimal(18,2), Year int, "
    "Is_MiPymes boolean, Is_MiPymes_Women boolean, Is_Green_Purchase boolean, Is_Joint_Purchase boolean"
)


def hot_fact(n: int = 3000):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        code = "HOT" if i % 3 == 0 else f"P{i}"
        rows.append((code, "DOP", Decimal(int(rng.integers(0, 10**6))) / 100, 2024 if i % 3 == 0 else 2025, bool(i % 2), None, None, None))
    return rows


def test_measures_with_a_hot_process_code(spark):
    rows = hot_fact()
    f = spark.createDataFrame(rows, FACT).repartition(6)
    got = {r.Year: r for r in ms.measures(f, ["Year"]).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in FACT.split(", ")])
    for year, g in pdf.groupby("Year"):
        r = got[year]
        assert r.process_count == g["Process_Code"].nunique()
        assert r.total_amount == sum(g["Estimated_Amount"])
        assert r.median_amount == float(np.median([float(x) for x in g["Estimated_Amount"]]))
    plan = explained(ms.per_process(f, ["Year"]))
    # The plan prints top-down: a partial aggregate below the hash exchange runs before it.
    below_shuffle = plan[plan.index("Exchange hashpartitioning") :]
    assert "partial_" in below_shuffle


def test_distributed_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    hot = rng.normal(size=4000)
    rows = [("hot", float(v)) for v in hot] + [(f"g{i % 50}", float(v)) for i, v in enumerate(rng.normal(size=8000))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: r.m for r in exact_quantiles(df, ["g"], "v", [0.5], ["m"]).collect()}
    assert got["hot"] == np.quantile(hot, 0.5)
    assert len(got) == 51


def test_current_state_with_a_hot_code(spark):
    base = dt.datetime(2026, 7, 1)
    rows = []
    for i in range(900):
        stamp = base + dt.timedelta(minutes=i) if i % 3 == 0 else None
        code = "HOT" if i % 3 == 0 else f"P{i}"
        values = {c: None for c in STATE_COLUMNS}
        values.update({preset.CODE: code, preset.STATUS: f"s{i}", preset.EXTRACTED_AT: stamp})
        rows.append(tuple(values[c] for c in STATE_COLUMNS))
    from tenderlake.operators.cleaning import staging_schema
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField(f.name, T.DoubleType() if f.name == preset.AMOUNT else f.dataType, True) for f in staging_schema().fields]
        + [T.StructField(preset.EXTRACTED_AT, T.TimestampNTZType(), True)]
    )
    df = spark.createDataFrame(rows, schema).repartition(5)
    state = {r[preset.CODE]: r for r in merge_state(df.where("false"), df).collect()}
    assert len(state) == 1 + 600
    assert state["HOT"][preset.STATUS] == "s897"
