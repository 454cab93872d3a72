"""Queries without a fixed output, checked against brute-force computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tenderlake import preset
from tenderlake.plans import cleaning, kpis, profiling, warehouse, warehouse_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def _rank_ok(values: np.ndarray, got: float, q: float, slack: float) -> bool:
    """``got`` occurs among ``values`` and some occurrence's rank is within ``slack`` of q*n."""
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, got, "left")
    hi = np.searchsorted(values, got, "right")
    if lo == hi:
        return False
    target = q * n
    return lo - slack <= target <= hi + slack


def test_approx_quartiles_have_bounded_rank_error(spark, data_dir):
    amounts = np.array([r[0] for r in cleaning.cleaned(spark, data_dir).select(preset.AMOUNT).collect()])
    r = profiling.approx_amount_quartiles(spark, data_dir).first()
    assert r.row_count == len(amounts)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert _rank_ok(amounts, got, q, 0.01 * len(amounts))


def test_approx_median_by_unit_has_bounded_rank_error(spark, data_dir):
    clean = cleaning.cleaned(spark, data_dir).where(f"{preset.UNIT_CODE} IS NOT NULL AND {preset.CURRENCY} = 'DOP'")
    pdf = clean.select(preset.UNIT_CODE, preset.AMOUNT).toPandas()
    got = {r[0]: (r[1], r[2]) for r in profiling.approx_median_by_unit(spark, data_dir).collect()}
    assert set(got) == set(pdf[preset.UNIT_CODE].unique())
    for unit, vals in pdf.groupby(preset.UNIT_CODE)[preset.AMOUNT]:
        n, med = got[unit]
        assert n == len(vals)
        assert _rank_ok(vals.to_numpy(), med, 0.5, max(1.0, 0.01 * n))


def test_approx_distinct_processes_within_five_percent(spark, data_dir):
    f = warehouse_reports.fact(spark, data_dir).select("Year", "Process_Code").toPandas()
    exact = f.groupby("Year", dropna=False)["Process_Code"].nunique()
    rows = f.groupby("Year", dropna=False).size()
    for r in warehouse_reports.approx_distinct_processes_by_year(spark, data_dir).collect():
        key = r.Year if r.Year is not None else np.nan
        e = exact[exact.index.isna()].iloc[0] if r.Year is None else exact[key]
        n = rows[rows.index.isna()].iloc[0] if r.Year is None else rows[key]
        assert r.row_count == n
        assert r.approx_processes <= r.row_count
        assert abs(r.approx_processes - e) <= 0.05 * e + 1


def _describe(values: pd.Series) -> dict[str, float]:
    d = values.describe()
    return {k: float(d[k]) for k in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]}


def test_describe_compare_matches_pandas(spark, data_dir):
    from pyspark.sql import functions as F

    from tenderlake.functions.parsing import parse_amount
    from tenderlake.sources.tables import read_raw

    raw = read_raw(spark, data_dir).select(parse_amount(F.col(preset.AMOUNT)).alias("a")).toPandas()["a"].dropna()
    clean = raw[(raw >= 0) & (raw < preset.AMOUNT_CEILING)]
    want_raw, want_clean = _describe(raw), _describe(clean)
    for r in profiling.describe_compare(spark, data_dir).collect():
        for got, want in ((r.raw, want_raw[r.metric]), (r.cleaned, want_clean[r.metric])):
            if math.isnan(want):
                assert got is None or math.isnan(got)
            else:
                assert got == pytest.approx(want, rel=1e-9), r.metric


def test_kpi_reconcile_layers_agree_with_single_layer_queries(spark, data_dir):
    rows = {r.metric: r for r in warehouse.kpi_reconcile(spark, data_dir).collect()}
    ex = kpis.executive_kpis(spark, data_dir).first()
    assert rows["dop_rows"].cleaned == ex.dop_rows
    assert rows["dop_total"].cleaned == pytest.approx(float(ex.dop_total))
    assert rows["dop_share"].cleaned == pytest.approx(ex.dop_share)
    saved = warehouse_reports.base_currency_totals(spark, data_dir).first()
    assert rows["dop_rows"].saved == saved.dop_rows
    assert rows["dop_mean"].saved == pytest.approx(saved.dop_mean)
    ratio = warehouse_reports.mean_median_ratio(spark, data_dir).first()
    assert rows["dop_median"].saved == pytest.approx(ratio.median_amount)
    for r in rows.values():
        spread = max(r.cleaned, r.fact, r.saved) - min(r.cleaned, r.fact, r.saved)
        assert r.spread == pytest.approx(spread)
