"""Measures: distinct counts per process, and a measure filter replacing the report's."""

from __future__ import annotations

from decimal import Decimal

from tenderlake.operators import measures as ms

FACT = (
    "Process_Code string, Currency string, Estimated_Amount decimal(18,2), Year int, "
    "Is_MiPymes boolean, Is_MiPymes_Women boolean, Is_Green_Purchase boolean, Is_Joint_Purchase boolean"
)


def fact(spark, rows):
    return spark.createDataFrame([r + (None, None, None, None) if len(r) == 4 else r for r in rows], FACT)


def test_report_filter_on_currency_is_replaced_by_the_measure_filter(spark):
    f = fact(spark, [("A", "DOP", Decimal("10"), 2024), ("B", "DOP", Decimal("30"), 2024), ("C", "USD", Decimal("5"), 2024)])
    r = ms.report_measures(f, ["Year"], "USD").first()
    assert (r.process_count, r.total_amount, r.base_currency_share) == (1, Decimal("40.00"), 2.0)
    assert (r.average_amount, r.median_amount, r.base_processes, r.row_count) == (20.0, 20.0, 2, 1)
    by_currency = {r.Currency: (r.process_count, r.total_amount) for r in ms.report_measures(f, ["Currency"], with_median=False).collect()}
    assert by_currency == {"DOP": (2, Decimal("40.00")), "USD": (1, Decimal("40.00"))}


def test_a_process_on_several_rows_counts_once(spark):
    f = fact(
        spark,
        [
            ("A", "DOP", Decimal("10"), 2024, True, None, None, None),
            ("A", "DOP", Decimal("20"), 2024, False, None, None, None),
            ("B", "USD", None, 2024, None, None, None, None),
        ],
    )
    r = ms.measures(f, []).first()
    assert r.process_count == 2 and r.small_business_count == 1 and r.base_processes == 1
    assert r.total_amount == Decimal("30.00") and r.median_amount == 15.0 and r.small_business_share == 0.5


def test_no_rows_gives_zero_counts_and_null_money(spark):
    r = ms.measures(fact(spark, [("A", "DOP", Decimal("1"), 2024)]).where("false"), []).first()
    assert r.process_count == 0 and r.total_amount is None and r.median_amount is None and r.base_currency_share is None


def test_slice_measures_matches_the_fixed_slices(spark, small_dir):
    from tenderlake.plans import warehouse_reports as R

    got = R.slice_measures(spark, small_dir, ["Year", "Modality_Name"]).select(
        "Year", "Modality_Name", "process_count", "total_amount", "average_amount", "median_amount", "small_business_count"
    )
    want = R.sliced_measures(spark, small_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_slice_measures_with_a_dimension_filter(spark, small_dir):
    from tenderlake.plans import warehouse_reports as R

    status = R.dim(spark, small_dir, "wh_status").first().Status_Name
    sliced = R.slice_measures(spark, small_dir, ["Currency"], where=f"Status_Name = '{status}'", with_median=False)
    mix = R.status_currency_mix(spark, small_dir).where(f"Status_Name = '{status}'")
    got = {r.Currency: (r.process_count, r.row_count) for r in sliced.collect()}
    want = {r.Currency: (r.process_count, r.row_count) for r in mix.collect()}
    assert got == want
