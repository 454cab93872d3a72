"""Property tests: parsing agrees with a plain-Python statement of the rules, no row is lost
or duplicated by cleaning, and results do not depend on the partitioning."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tenderlake import preset
from tenderlake.operators import measures as ms
from tenderlake.operators.cleaning import clean_records, parse_records, rejected_rows

from rows import raw_frame

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_NUMBER = re.compile(r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)$")
_INF = re.compile(r"^[+-]?(inf|infinity)$", re.IGNORECASE)
_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$")


def python_amount(text):
    if text is None or text in preset.NA_TOKENS:
        return None
    t = text.strip(preset.WHITESPACE)
    if _INF.match(t):
        return -math.inf if t.startswith("-") else math.inf
    if _NUMBER.match(t):
        return float(t)
    return None


def python_date(text):
    if text is None or text in preset.NA_TOKENS:
        return None
    m = _DATE.match(text.strip(preset.WHITESPACE))
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


amount_text = st.one_of(
    st.none(),
    st.sampled_from(["NaN", "nan", "N/A", "", " ", "1,234.50", "RD$ 10", "1d", "inf", "-Infinity", "+INF", "1e3", ".5", "5.", "-0.001"]),
    st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.text(alphabet="0123456789.eE+- \t ", max_size=8),
)

date_text = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["2019-03-07 16:30:00", "2019-03-07T16:30:00", "18/12/2017", "2026", " 2020-01-01 ", "2020-01-01 24:00:00"]),
)


@SETTINGS
@given(st.lists(st.tuples(amount_text, date_text), min_size=1, max_size=25))
def test_parsing_matches_python_rules(spark, values):
    raw = raw_frame(spark, *[{"CODIGO_PROCESO": str(i), "MONTO_ESTIMADO": a, "FECHA_PUBLICACION": d} for i, (a, d) in enumerate(values)])
    got = {r.CODIGO_PROCESO: (r.MONTO_ESTIMADO, r.FECHA_PUBLICACION) for r in parse_records(raw).collect()}
    for i, (a, d) in enumerate(values):
        amount, date = got[str(i)]
        want = python_amount(a)
        assert (amount is None and want is None) or amount == want, (a, amount, want)
        assert date == python_date(d), (d, date)


@SETTINGS
@given(st.lists(amount_text, min_size=1, max_size=30), st.integers(1, 6))
def test_kept_and_rejected_partition_the_input(spark, amounts, parts):
    raw = raw_frame(spark, *[{"CODIGO_PROCESO": str(i), "MONTO_ESTIMADO": a} for i, a in enumerate(amounts)], partitions=parts)
    kept = {r.CODIGO_PROCESO for r in clean_records(raw).collect()}
    removed = {r.CODIGO_PROCESO for r in rejected_rows(raw).collect()}
    assert kept.isdisjoint(removed)
    assert kept | removed == {str(i) for i in range(len(amounts))}


FACT = (
    "Process_Code string, Currency string, Estimated_Amount decimal(18,2), Year int, "
    "Is_MiPymes boolean, Is_MiPymes_Women boolean, Is_Green_Purchase boolean, Is_Joint_Purchase boolean"
)

fact_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D"]),
        st.sampled_from(["DOP", "USD", None]),
        st.one_of(st.none(), st.integers(0, 10**6).map(lambda c: Decimal(c) / 100)),
        st.sampled_from([2024, 2025, None]),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.booleans()),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(fact_rows)
def test_measures_do_not_depend_on_partitioning(spark, rows):
    results = []
    for parts in (1, 5):
        f = spark.createDataFrame(rows, FACT).repartition(parts)
        results.append(sorted(map(tuple, ms.measures(f, ["Year"]).collect()), key=str))
    assert results[0] == results[1]
    by_year = {}
    for r in rows:
        by_year.setdefault(r[3], []).append(r)
    for got in ms.measures(spark.createDataFrame(rows, FACT), ["Year"]).collect():
        group = by_year[got.Year]
        assert got.process_count == len({r[0] for r in group})
        assert got.small_business_count == len({r[0] for r in group if r[4]})
        dop = [r[2] for r in group if r[1] == "DOP" and r[2] is not None]
        assert got.total_amount == (sum(dop) if dop else None)
