"""End-to-end report jobs: the exploration report over the extract, and the warehouse checks.

Each returns one long table of (section, metric, value) rows, values as doubles (dates as
days since 1970-01-01), so any number of checks fit one schema and a reader can filter a
section. Every figure is computed by the query named in its section.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from . import cleaning, kpis, profiling, warehouse, warehouse_reports

REPORT_SCHEMA = "section string, metric string, value double"


def long_form(section: str, df: DataFrame, key: str | None = None, skip: Iterable[str] = ()) -> DataFrame:
    """A report table in long form: one row per (row of ``df``, numeric column)."""
    skip = set(skip) | ({key} if key else set())
    cols = [f for f in df.schema.fields if f.name not in skip]
    items = []
    for f in cols:
        v = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "date":
            v = F.datediff(v, F.lit("1970-01-01").cast("date"))
        elif f.dataType.typeName() == "boolean":
            v = v.cast("int")
        name = F.lit(f.name) if key is None else F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit(f.name))
        items.append(F.struct(name.alias("metric"), v.cast("double").alias("value")))
    return df.select(F.explode(F.array(*items)).alias("m")).select(F.lit(section).alias("section"), "m.metric", "m.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw extract, clean it, audit the result, compute KPIs, and compare the
    written cleaned file with a fresh recomputation (rows differing on either side)."""
    from ..sources.tables import read_processed_csv

    d = data_dir
    cleaned_path = cleaning.fresh_path(spark, "exploration_cleaned")
    cleaning.run_etl(cleaning.read_raw(spark, d), cleaned_path, fmt="csv")
    saved = read_processed_csv(spark, cleaned_path, cleaning.staging_schema_for_cleaned())
    recomputed = cleaning.cleaned(spark, d)
    cols = [preset.CODE, preset.AMOUNT, preset.CURRENCY, "YEAR", "MONTH", "QUARTER"]
    s = saved.select(*cols)
    r = recomputed.select(*cols)
    diff = s.exceptAll(r).agg(F.count(F.lit(1)).alias("saved_only")).crossJoin(
        r.exceptAll(s).agg(F.count(F.lit(1)).alias("recomputed_only"))
    )
    parts = [
        long_form("overview", profiling.dataset_overview(spark, d).drop("column_names")),
        long_form("column_profile", profiling.column_profile(spark, d).drop("data_type"), key="column_name"),
        long_form("raw_date_range", profiling.raw_date_range(spark, d)),
        long_form("amount_quality", profiling.amount_quality(spark, d)),
        long_form("retention", cleaning.retention_summary(spark, d)),
        long_form("clean_integrity", cleaning.clean_integrity(spark, d)),
        long_form("describe_compare", profiling.describe_compare(spark, d), key="metric"),
        long_form("rejection_counts", cleaning.rejection_counts(spark, d), key="Removal_Reason"),
        long_form("currency_summary", kpis.currency_summary(spark, d), key=preset.CURRENCY),
        long_form("executive_kpis", kpis.executive_kpis(spark, d)),
        long_form("category_cardinality", kpis.category_cardinality(spark, d)),
        long_form("flag_shares", kpis.flag_shares(spark, d), key="flag_name"),
        long_form("modality_concentration", kpis.modality_concentration(spark, d).drop(preset.MODALITY), key="rank"),
        long_form("saved_file_diff", diff),
    ]
    return _union(parts)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse check script over staging (loaded from the extract) and the saved star:
    reconciliation, orphans, uniqueness, validity, currency mix, coverage, flag shares and
    the base-currency mean/median ratio."""
    d = data_dir
    staging_rows = warehouse.staged_warehouse(spark, d).count(preset.STAGING_TABLE)
    fact_rows = warehouse_reports.fact(spark, d).count()
    recon = spark.createDataFrame(
        [(staging_rows, fact_rows, staging_rows - fact_rows)], "staging_rows bigint, fact_rows bigint, difference bigint"
    )
    parts = [
        long_form("row_reconcile", recon),
        long_form("orphan_keys", warehouse_reports.orphan_keys(spark, d)),
        long_form("key_uniqueness", warehouse_reports.key_uniqueness(spark, d)),
        long_form("amount_validity", warehouse_reports.amount_validity(spark, d)),
        long_form("date_validity", warehouse_reports.date_validity(spark, d)),
        long_form("currency_distribution", warehouse_reports.currency_distribution(spark, d), key="Currency"),
        long_form("base_currency_totals", warehouse_reports.base_currency_totals(spark, d)),
        long_form("dimension_coverage", warehouse_reports.dimension_coverage(spark, d)),
        long_form("flag_share_pct", warehouse_reports.flag_share_pct(spark, d), key="flag_name"),
        long_form("mean_median_ratio", warehouse_reports.mean_median_ratio(spark, d)),
    ]
    return _union(parts)
