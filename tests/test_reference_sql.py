"""Every query with reference SQL returns what its SQL states, on small and on odd data.

The odd tables carry nulls, repeated rows and repeated keys in every column.
"""

from __future__ import annotations

import os

import pytest

from tenderlake.plans import audits, awards, cleaning, delta, kpis, profiling, warehouse, warehouse_reports
from tenderlake.streaming import delta_stream

from compare import assert_same_rows

PAIRS = [
    (cleaning, "raw_ingest", "RAW_INGEST_SQL"),
    (cleaning, "source_contract_check", "SOURCE_CONTRACT_CHECK_SQL"),
    (cleaning, "etl_job", "ETL_JOB_SQL"),
    (cleaning, "rejected_rows", "REJECTED_ROWS_SQL"),
    (cleaning, "rejection_counts", "REJECTION_COUNTS_SQL"),
    (cleaning, "retention_summary", "RETENTION_SUMMARY_SQL"),
    (cleaning, "unexpected_flag_values", "UNEXPECTED_FLAG_VALUES_SQL"),
    (cleaning, "clean_integrity", "CLEAN_INTEGRITY_SQL"),
    (cleaning, "table_row_counts", "TABLE_ROW_COUNTS_SQL"),
    (profiling, "dataset_overview", "DATASET_OVERVIEW_SQL"),
    (profiling, "column_profile", "COLUMN_PROFILE_SQL"),
    (profiling, "raw_date_range", "RAW_DATE_RANGE_SQL"),
    (profiling, "currency_counts", "CURRENCY_COUNTS_SQL"),
    (profiling, "top_modalities", "TOP_MODALITIES_SQL"),
    (profiling, "amount_quality", "AMOUNT_QUALITY_SQL"),
    (profiling, "amount_describe", "AMOUNT_DESCRIBE_SQL"),
    (profiling, "amount_histogram", "AMOUNT_HISTOGRAM_SQL"),
    (profiling, "amount_quantiles_by_currency", "AMOUNT_QUANTILES_BY_CURRENCY_SQL"),
    (profiling, "duplicate_processes", "DUPLICATE_PROCESSES_SQL"),
    (profiling, "unit_name_variants", "UNIT_NAME_VARIANTS_SQL"),
    (profiling, "unit_activity_span", "UNIT_ACTIVITY_SPAN_SQL"),
    (profiling, "small_business_by_unit", "SMALL_BUSINESS_BY_UNIT_SQL"),
    (kpis, "currency_summary", "CURRENCY_SUMMARY_SQL"),
    (kpis, "executive_kpis", "EXECUTIVE_KPIS_SQL"),
    (kpis, "category_cardinality", "CATEGORY_CARDINALITY_SQL"),
    (kpis, "flag_shares", "FLAG_SHARES_SQL"),
    (kpis, "modality_concentration", "MODALITY_CONCENTRATION_SQL"),
    (warehouse_reports, "key_uniqueness", "KEY_UNIQUENESS_SQL"),
    (warehouse_reports, "amount_validity", "AMOUNT_VALIDITY_SQL"),
    (warehouse_reports, "date_validity", "DATE_VALIDITY_SQL"),
    (warehouse_reports, "dimension_coverage", "DIMENSION_COVERAGE_SQL"),
    (warehouse_reports, "orphan_keys", "ORPHAN_KEYS_SQL"),
    (warehouse_reports, "constraint_violations", "CONSTRAINT_VIOLATIONS_SQL"),
    (warehouse_reports, "currency_distribution", "CURRENCY_DISTRIBUTION_SQL"),
    (warehouse_reports, "base_currency_totals", "BASE_CURRENCY_TOTALS_SQL"),
    (warehouse_reports, "mean_median_ratio", "MEAN_MEDIAN_RATIO_SQL"),
    (warehouse_reports, "flag_share_pct", "FLAG_SHARE_PCT_SQL"),
    (warehouse_reports, "flag_shares_by_year", "FLAG_SHARES_BY_YEAR_SQL"),
    (warehouse_reports, "volume_by_object", "VOLUME_BY_OBJECT_SQL"),
    (warehouse_reports, "dashboard_measures", "DASHBOARD_MEASURES_SQL"),
    (warehouse_reports, "sliced_measures", "SLICED_MEASURES_SQL"),
    (warehouse_reports, "measure_filter_override", "MEASURE_FILTER_OVERRIDE_SQL"),
    (warehouse_reports, "volume_by_year", "VOLUME_BY_YEAR_SQL"),
    (warehouse_reports, "top_units", "TOP_UNITS_SQL"),
    (warehouse_reports, "volume_by_modality", "VOLUME_BY_MODALITY_SQL"),
    (warehouse_reports, "status_currency_mix", "STATUS_CURRENCY_MIX_SQL"),
    (warehouse_reports, "modality_share_by_year", "MODALITY_SHARE_BY_YEAR_SQL"),
    (warehouse_reports, "monthly_dop_trend", "MONTHLY_DOP_TREND_SQL"),
    (warehouse_reports, "year_over_year_growth", "YEAR_OVER_YEAR_GROWTH_SQL"),
    (warehouse_reports, "running_total_by_month", "RUNNING_TOTAL_BY_MONTH_SQL"),
    (warehouse_reports, "unit_ranking_by_year", "UNIT_RANKING_BY_YEAR_SQL"),
    (warehouse_reports, "top_units_by_amount", "TOP_UNITS_BY_AMOUNT_SQL"),
    (warehouse, "staging_load", "STAGING_LOAD_SQL"),
    (warehouse, "staging_append", "STAGING_APPEND_SQL"),
    (warehouse, "load_reconcile", "LOAD_RECONCILE_SQL"),
    (warehouse, "dim_unit", "DIM_UNIT_SQL"),
    (warehouse, "dim_modality", "DIM_MODALITY_SQL"),
    (warehouse, "dim_status", "DIM_STATUS_SQL"),
    (warehouse, "unmapped_units", "UNMAPPED_UNITS_SQL"),
    (warehouse, "unmapped_modalities", "UNMAPPED_MODALITIES_SQL"),
    (warehouse, "unmapped_statuses", "UNMAPPED_STATUSES_SQL"),
    (warehouse, "row_reconcile", "ROW_RECONCILE_SQL"),
    (warehouse, "persisted_diff", "PERSISTED_DIFF_SQL"),
    (warehouse, "warehouse_load_job", "WAREHOUSE_LOAD_JOB_SQL"),
    (delta, "incremental_upsert", "INCREMENTAL_UPSERT_SQL"),
    (delta, "process_changes", "PROCESS_CHANGES_SQL"),
    (delta, "status_transitions", "STATUS_TRANSITIONS_SQL"),
    (delta, "late_delta_rows", "LATE_DELTA_ROWS_SQL"),
    (delta_stream, "delta_stream_clean", "DELTA_STREAM_CLEAN_SQL"),
    (delta_stream, "delta_stream_daily_kpis", "DELTA_STREAM_DAILY_KPIS_SQL"),
    (audits, "unit_concentration_by_year", "UNIT_CONCENTRATION_BY_YEAR_SQL"),
    (audits, "amount_outliers", "AMOUNT_OUTLIERS_SQL"),
    (awards, "award_gap_by_unit", "AWARD_GAP_BY_UNIT_SQL"),
    (awards, "supplier_concentration", "SUPPLIER_CONCENTRATION_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_reference_sql(spark, data_root, folder, module, query, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(getattr(module, query)(spark, data_dir), getattr(module, sql), data_dir)


def test_star_refresh_matches_reference_sql_but_for_its_ids(spark, small_dir):
    fact = warehouse.star_refresh(spark, small_dir)
    assert fact.select("Fact_ID").distinct().count() == fact.count()
    assert_same_rows(fact.drop("Fact_ID"), warehouse.STAR_REFRESH_SQL, small_dir)
