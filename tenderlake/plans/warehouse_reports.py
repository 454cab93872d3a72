"""Reports over the saved warehouse: the fact's checks, KPIs, measures and trends.

The fact is large and grows with the data. Spark broadcasts the dimensions into its joins as long
as their size in bytes allows. Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import preset
from ..operators import measures as ms
from ..operators.profiling import top_values
from ..operators.quantiles import exact_quantiles
from ..sources.tables import read_parquet_table

CODE, CURRENCY, AMOUNT = ms.CODE, ms.CURRENCY, ms.AMOUNT
FLAGS = ms.FLAGS


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "wh_fact")


def dim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


def _base_amounts(f: DataFrame) -> DataFrame:
    """Fact rows that count toward money: base currency and a non-null amount."""
    return f.where((F.col(CURRENCY) == preset.BASE_CURRENCY) & F.col(AMOUNT).isNotNull())


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n)


# ---- checks on the saved fact -------------------------------------------------------------


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct non-null process codes and their difference (two-level count)."""
    per_code = fact(spark, data_dir).groupBy(CODE).agg(F.count(F.lit(1)).alias("n"))
    agg = per_code.agg(F.sum("n").alias("total_rows"), F.count(CODE).alias("distinct_codes"))
    return agg.select(
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_codes").cast("bigint").alias("distinct_codes"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_codes")).cast("bigint").alias("duplicate_rows"),
    )


def amount_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and null amounts in the fact (no ceiling check)."""
    a = F.col(AMOUNT)
    return fact(spark, data_dir).agg(
        F.count_if(a < 0).alias("negative_amounts"),
        F.count_if(a == 0).alias("zero_amounts"),
        F.count_if(a.isNull()).alias("null_amounts"),
    )


def date_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null publication dates and the first and last date."""
    d = F.col("Publication_Date")
    return fact(spark, data_dir).agg(
        F.count_if(d.isNull()).alias("null_dates"), F.min(d).alias("first_date"), F.max(d).alias("last_date")
    )


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null unit, modality and status keys used by the fact."""
    from ..operators.profiling import distinct_counts

    keys = ["Unit_Key", "Modality_Key", "Status_Key"]
    return distinct_counts(fact(spark, data_dir).select(*keys), keys).select(
        F.col("Unit_Key").alias("units"), F.col("Modality_Key").alias("modalities"), F.col("Status_Key").alias("statuses")
    )


def _with_dimension_markers(f: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with one marker per dimension: true when its key has a dimension row."""
    for key, table in (("Unit_Key", "wh_unit"), ("Modality_Key", "wh_modality"), ("Status_Key", "wh_status")):
        keys = dim(spark, data_dir, table).select(F.col(key).alias(f"_{key}"), F.lit(True).alias(f"_has_{key}")).distinct()
        f = f.join(keys, f[key] == keys[f"_{key}"], "left").drop(f"_{key}")
    return f


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose unit, modality or status key is null or has no dimension row."""
    f = _with_dimension_markers(fact(spark, data_dir).select("Unit_Key", "Modality_Key", "Status_Key"), spark, data_dir)
    return f.agg(
        F.count_if(F.col("_has_Unit_Key").isNull()).alias("orphan_units"),
        F.count_if(F.col("_has_Modality_Key").isNull()).alias("orphan_modalities"),
        F.count_if(F.col("_has_Status_Key").isNull()).alias("orphan_statuses"),
    )


# Declared rules of the saved warehouse tables: (table, column, rule, max length).
WAREHOUSE_RULES = [
    ("wh_unit", "Unit_Key", "not_null", None),
    ("wh_unit", "Unit_Code", "not_null", None),
    ("wh_unit", "Unit_Name", "not_null", None),
    ("wh_modality", "Modality_Key", "not_null", None),
    ("wh_modality", "Modality_Name", "not_null", None),
    ("wh_modality", "Exception_Type", "not_null", None),
    ("wh_status", "Status_Key", "not_null", None),
    ("wh_status", "Status_Name", "not_null", None),
    ("wh_fact", "Fact_ID", "not_null", None),
    ("wh_fact", "Process_Code", "not_null", None),
    ("wh_unit", "Unit_Key", "unique", None),
    ("wh_unit", "Unit_Code", "unique", None),
    ("wh_modality", "Modality_Key", "unique", None),
    ("wh_status", "Status_Key", "unique", None),
    ("wh_status", "Status_Name", "unique", None),
    ("wh_fact", "Fact_ID", "unique", None),
    ("wh_fact", "Unit_Key", "foreign_key", None),
    ("wh_fact", "Modality_Key", "foreign_key", None),
    ("wh_fact", "Status_Key", "foreign_key", None),
    ("wh_unit", "Unit_Name", "max_length", 500),
    ("wh_modality", "Modality_Name", "max_length", 255),
    ("wh_modality", "Exception_Type", "max_length", 500),
    ("wh_status", "Status_Name", "max_length", 255),
    ("wh_fact", "Process_Code", "max_length", 255),
    ("wh_fact", "Process_Object", "max_length", 255),
    ("wh_fact", "Currency", "max_length", 50),
]

_FK_TABLES = {"Unit_Key": "wh_unit", "Modality_Key": "wh_modality", "Status_Key": "wh_status"}


def audit_constraints(tables: dict[str, DataFrame], rules=WAREHOUSE_RULES) -> DataFrame:
    """One row per rule with its violation count (0 included).

    Row rules (not null, length, foreign key) run as one aggregation per table; each
    uniqueness rule is one grouped count of the column.
    """
    parts: list[DataFrame] = []
    for table, df in tables.items():
        row_rules = [r for r in rules if r[0] == table and r[2] in ("not_null", "max_length", "foreign_key")]
        if row_rules:
            src = df
            if any(r[2] == "foreign_key" for r in row_rules):
                for col, dim_table in _FK_TABLES.items():
                    if (table, col, "foreign_key", None) in row_rules:
                        keys = tables[dim_table].select(F.col(col).alias(f"_{col}"), F.lit(True).alias(f"_has_{col}")).distinct()
                        src = src.join(keys, src[col] == keys[f"_{col}"], "left").drop(f"_{col}")
            exprs = []
            for _, col, rule, limit in row_rules:
                if rule == "not_null":
                    cond = F.col(col).isNull()
                elif rule == "max_length":
                    cond = F.length(F.col(col)) > limit
                else:
                    cond = F.col(col).isNotNull() & F.col(f"_has_{col}").isNull()
                exprs.append(F.count_if(cond).alias(f"{col}|{rule}"))
            agg = src.agg(*exprs)
            pairs = F.array(
                *[
                    F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"`{col}|{rule}`").alias("violations"))
                    for _, col, rule, _ in row_rules
                ]
            )
            parts.append(agg.select(F.explode(pairs).alias("r")).select(F.lit(table).alias("table_name"), "r.*"))
        for _, col, rule, _ in [r for r in rules if r[0] == table and r[2] == "unique"]:
            dup = (
                df.where(F.col(col).isNotNull())
                .groupBy(col)
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
            )
            parts.append(dup.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """A warehouse table breaks a declared rule."""


def require_no_violations(report: DataFrame) -> None:
    """Gate before a star write: raise listing every rule with violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation("; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in bad))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved warehouse audited against its declared not-null, unique, key and length rules."""
    tables = {t: dim(spark, data_dir, t) for t in ("wh_unit", "wh_modality", "wh_status", "wh_fact")}
    return audit_constraints(tables)


# ---- KPIs and distributions of the saved fact ----------------------------------------------


def currency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency (null a group): rows, exact total and mean of non-null amounts."""
    a = F.col(AMOUNT)
    agg = fact(spark, data_dir).groupBy(CURRENCY).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(a).cast("decimal(38,2)").alias("total_amount"), F.count(a).alias("_n")
    )
    return agg.select(CURRENCY, "row_count", "total_amount", _mean(F.col("total_amount"), F.col("_n")).alias("mean_amount"))


def base_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-currency rows, exact total and mean of their non-null amounts."""
    a = F.col(AMOUNT)
    agg = fact(spark, data_dir).where(F.col(CURRENCY) == preset.BASE_CURRENCY).agg(
        F.count(F.lit(1)).alias("dop_rows"), F.sum(a).cast("decimal(38,2)").alias("dop_total"), F.count(a).alias("_n")
    )
    return agg.select("dop_rows", "dop_total", _mean(F.col("dop_total"), F.col("_n")).alias("dop_mean"))


def mean_median_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, interpolated median and their ratio for base-currency amounts; always one row."""
    base = _base_amounts(fact(spark, data_dir))
    agg = base.agg(F.sum(AMOUNT).alias("_t"), F.count(AMOUNT).alias("_n"))
    med = exact_quantiles(base, [], AMOUNT, [0.5], ["median_amount"])
    both = agg.join(med, on=F.lit(True), how="left")
    mean = _mean(F.col("_t"), F.col("_n"))
    return both.select(
        mean.alias("mean_amount"),
        "median_amount",
        F.when(F.col("median_amount") != 0, mean / F.col("median_amount")).alias("ratio"),
    )


def flag_share_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy flag: true rows and their percentage of all rows, to two places (half up)."""
    agg = fact(spark, data_dir).agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f) for f in FLAGS])
    rows = F.array(*[F.struct(F.lit(f).alias("flag_name"), F.col(f).alias("true_count")) for f in FLAGS])
    out = agg.select("_n", F.explode(rows).alias("r")).select("_n", "r.*")
    # 100 * t / n rounded half up to cents, in exact integer arithmetic: (20000 t + n) div 2n.
    cents = F.expr("(true_count * 20000 + _n) div (2 * _n)")
    pct = F.when(F.col("_n") > 0, (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)"))
    return out.select("flag_name", "true_count", pct.alias("share_pct"))


def approx_distinct_processes_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Per year: exact rows and a HyperLogLog++ estimate of distinct codes (capped by rows)."""
    agg = fact(spark, data_dir).groupBy("Year").agg(
        F.count(F.lit(1)).alias("row_count"), F.approx_count_distinct(CODE, rsd).alias("_est")
    )
    return agg.select("Year", "row_count", F.least(F.col("_est"), F.col("row_count")).alias("approx_processes"))


def flag_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: rows, true rows of the four flags, and the small-business row share."""
    names = ["mipymes_rows", "mipymes_women_rows", "green_rows", "joint_rows"]
    agg = fact(spark, data_dir).groupBy("Year").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(f)).alias(n) for f, n in zip(FLAGS, names)]
    )
    return agg.withColumn("mipymes_share", (F.col("mipymes_rows") / F.col("row_count")).cast("double"))


def volume_by_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object bought: distinct processes, base-currency total and median."""
    f = fact(spark, data_dir)
    m = ms.measures(f.select("Process_Object", CODE, CURRENCY, AMOUNT, *FLAGS), ["Process_Object"])
    return m.select(
        "Process_Object", "process_count", F.col("total_amount").alias("dop_total"), F.col("median_amount").alias("dop_median")
    )


# ---- measures -----------------------------------------------------------------------------

_DASHBOARD = [
    "process_count",
    "total_amount",
    "average_amount",
    "median_amount",
    "base_currency_share",
    "small_business_share",
    "small_business_count",
    "women_business_count",
    "green_purchase_count",
    "joint_purchase_count",
]


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's ten measures over the whole fact."""
    return ms.measures(fact(spark, data_dir), []).select(*_DASHBOARD)


def _with_modality_name(f: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    names = dim(spark, data_dir, "wh_modality").select(F.col("Modality_Key").alias("_mk"), "Modality_Name")
    return f.join(names, f["Modality_Key"] == F.col("_mk"), "left").drop("_mk")


def _with_status_name(f: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    names = dim(spark, data_dir, "wh_status").select(F.col("Status_Key").alias("_sk"), "Status_Name")
    return f.join(names, f["Status_Key"] == F.col("_sk"), "left").drop("_sk")


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main measures per publication year and modality name (reached through the dimension)."""
    f = _with_modality_name(fact(spark, data_dir), spark, data_dir)
    m = ms.measures(f, ["Year", "Modality_Name"])
    return m.select(
        "Year", "Modality_Name", "process_count", "total_amount", "average_amount", "median_amount", "small_business_count"
    )


def measure_filter_override(spark: SparkSession, data_dir: str, report_currency: str = "USD") -> DataFrame:
    """Measures per year under a report filter on currency; the measures' own currency filter wins."""
    return ms.report_measures(fact(spark, data_dir), ["Year"], report_currency, with_median=False).select(
        "Year", "process_count", "total_amount", "base_currency_share"
    )


def volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct processes and rows per (year, quarter, month), with quarter and year subtotals."""
    f = fact(spark, data_dir)
    g = f.rollup("Year", "Quarter", "Month").agg(
        F.count_distinct(CODE).alias("process_count"), F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "quarter").when(F.col("_gid") == 3, "year")
    return g.where(F.col("_gid") != 7).select(level.alias("level"), "Year", "Quarter", "Month", "process_count", "row_count")


def top_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten units with most fact rows (matched units only), with names and distinct processes."""
    per_unit = fact(spark, data_dir).groupBy("Unit_Key", CODE).agg(F.count(F.lit(1)).alias("n"))
    per_unit = per_unit.groupBy("Unit_Key").agg(F.sum("n").cast("bigint").alias("row_count"), F.count(CODE).alias("process_count"))
    units = dim(spark, data_dir, "wh_unit").select("Unit_Key", "Unit_Code", "Unit_Name")
    joined = per_unit.join(units, "Unit_Key", "inner")
    top = joined.orderBy(F.col("row_count").desc(), F.col("Unit_Code").asc()).limit(k)
    w = Window.orderBy(F.col("row_count").desc(), F.col("Unit_Code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Unit_Code", "Unit_Name", "row_count", "process_count")


def volume_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modality names ranked by distinct processes (across exception types), null a group."""
    f = _with_modality_name(fact(spark, data_dir).select("Modality_Key", CODE), spark, data_dir)
    pp = f.groupBy("Modality_Name", CODE).agg(F.count(F.lit(1)).alias("n"))
    g = pp.groupBy("Modality_Name").agg(F.count(CODE).alias("process_count"), F.sum("n").cast("bigint").alias("row_count"))
    # One row per modality name: bounded by the dimension, so one ordered window is cheap.
    w = Window.orderBy(F.col("process_count").desc(), F.col("Modality_Name").asc_nulls_last())
    return g.select("Modality_Name", "process_count", "row_count", F.row_number().over(w).cast("int").alias("rank"))


def status_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct processes and rows per (status name, currency), nulls as groups."""
    f = _with_status_name(fact(spark, data_dir).select("Status_Key", CURRENCY, CODE), spark, data_dir)
    pp = f.groupBy("Status_Name", CURRENCY, CODE).agg(F.count(F.lit(1)).alias("n"))
    return pp.groupBy("Status_Name", CURRENCY).agg(F.count(CODE).alias("process_count"), F.sum("n").cast("bigint").alias("row_count"))


def modality_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modality's distinct processes in a year over the year's distinct processes."""
    f = _with_modality_name(fact(spark, data_dir).select("Year", "Modality_Key", CODE), spark, data_dir).where(F.col("Year").isNotNull())
    pp = f.groupBy("Year", "Modality_Name", CODE).agg(F.lit(1).alias("_one"))
    by_mod = pp.groupBy("Year", "Modality_Name").agg(F.count(CODE).alias("process_count"))
    by_year = f.groupBy("Year", CODE).agg(F.lit(1).alias("_one")).groupBy("Year").agg(F.count(CODE).alias("_year_processes"))
    return by_mod.join(by_year, "Year").select(
        "Year", "Modality_Name", "process_count", F.try_divide(F.col("process_count").cast("double"), F.col("_year_processes")).alias("share")
    )


# ---- base-currency trends and rankings ------------------------------------------------------


def monthly_dop_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-currency rows, exact total and median per calendar month."""
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    agg = base.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("dop_rows"), F.sum(AMOUNT).cast("decimal(38,2)").alias("dop_total"))
    med = exact_quantiles(base, ["Year", "Month"], AMOUNT, [0.5], ["dop_median"])
    return agg.join(med, ["Year", "Month"], "left").select("Year", "Month", "dop_rows", "dop_total", "dop_median")


def _yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Year").isNotNull())
    return base.groupBy("Year").agg(F.sum(AMOUNT).cast("decimal(38,2)").alias("dop_total"))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's base-currency total against the previous calendar year's."""
    y = _yearly_totals(spark, data_dir)
    prev = y.select((F.col("Year") + 1).alias("Year"), F.col("dop_total").alias("previous_total"))
    out = y.join(prev, "Year", "left")
    growth = F.when(F.col("previous_total") != 0, (F.col("dop_total") - F.col("previous_total")).cast("double") / F.col("previous_total").cast("double"))
    return out.select("Year", "dop_total", "previous_total", growth.alias("growth"))


def running_total_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's base-currency total and the year-to-date running total."""
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    m = base.groupBy("Year", "Month").agg(F.sum(AMOUNT).cast("decimal(38,2)").alias("month_total"))
    # At most twelve rows per year partition.
    w = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("Year", "Month", "month_total", F.sum("month_total").over(w).cast("decimal(38,2)").alias("ytd_total"))


def _unit_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim(spark, data_dir, "wh_unit").select("Unit_Key", "Unit_Code", "Unit_Name")


def unit_ranking_by_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five units with the largest base-currency total in each year."""
    base = _base_amounts(fact(spark, data_dir)).where(F.col("Year").isNotNull())
    per = base.groupBy("Year", "Unit_Key").agg(F.sum(AMOUNT).alias("dop_total"))
    per = per.join(_unit_names(spark, data_dir), "Unit_Key", "inner")
    w = Window.partitionBy("Year").orderBy(F.col("dop_total").desc(), F.col("Unit_Code").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Year", F.col("rank").cast("int"), "Unit_Code", "Unit_Name", F.col("dop_total").cast("decimal(38,2)"))


def top_units_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten units with the largest base-currency total, with their share of the grand total."""
    base = _base_amounts(fact(spark, data_dir))
    per_code = base.groupBy("Unit_Key", CODE).agg(F.sum(AMOUNT).alias("t"))
    per_unit = per_code.groupBy("Unit_Key").agg(F.sum("t").alias("dop_total"), F.count(CODE).alias("process_count"))
    grand = per_unit.agg(F.sum("dop_total").alias("_grand"))
    named = per_unit.join(_unit_names(spark, data_dir), "Unit_Key", "inner")
    top = top_values(named, "Unit_Code", "dop_total", k)
    return top.crossJoin(grand).select(
        "rank",
        "Unit_Code",
        "Unit_Name",
        F.col("dop_total").cast("decimal(38,2)").alias("dop_total"),
        "process_count",
        F.try_divide(F.col("dop_total").cast("double"), F.col("_grand").cast("double")).alias("share"),
    )


# Reference SQL (DuckDB) stating what the queries above return.
_DOP = "Currency = 'DOP' AND Estimated_Amount IS NOT NULL"

KEY_UNIQUENESS_SQL = """SELECT count(*) AS total_rows, count(DISTINCT Process_Code) AS distinct_codes,
  count(*) - count(DISTINCT Process_Code) AS duplicate_rows FROM wh_fact"""

AMOUNT_VALIDITY_SQL = """SELECT count(*) FILTER (WHERE Estimated_Amount < 0) AS negative_amounts,
  count(*) FILTER (WHERE Estimated_Amount = 0) AS zero_amounts, count(*) FILTER (WHERE Estimated_Amount IS NULL) AS null_amounts
FROM wh_fact"""

DATE_VALIDITY_SQL = """SELECT count(*) FILTER (WHERE Publication_Date IS NULL) AS null_dates, min(Publication_Date) AS first_date,
  max(Publication_Date) AS last_date FROM wh_fact"""

DIMENSION_COVERAGE_SQL = """SELECT count(DISTINCT Unit_Key) AS units, count(DISTINCT Modality_Key) AS modalities,
  count(DISTINCT Status_Key) AS statuses FROM wh_fact"""

ORPHAN_KEYS_SQL = """SELECT
  count(*) FILTER (WHERE f.Unit_Key IS NULL OR NOT EXISTS (SELECT 1 FROM wh_unit u WHERE u.Unit_Key = f.Unit_Key)) AS orphan_units,
  count(*) FILTER (WHERE f.Modality_Key IS NULL OR NOT EXISTS (SELECT 1 FROM wh_modality m WHERE m.Modality_Key = f.Modality_Key)) AS orphan_modalities,
  count(*) FILTER (WHERE f.Status_Key IS NULL OR NOT EXISTS (SELECT 1 FROM wh_status s WHERE s.Status_Key = f.Status_Key)) AS orphan_statuses
FROM wh_fact f"""


def _rule_sql(table: str, col: str, rule: str, limit) -> str:
    head = f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
    if rule == "not_null":
        return head + f"count(*) FILTER (WHERE {col} IS NULL) AS violations FROM {table}"
    if rule == "max_length":
        return head + f"count(*) FILTER (WHERE length({col}) > {limit}) AS violations FROM {table}"
    if rule == "unique":
        return head + f"coalesce(sum(n), 0) AS violations FROM (SELECT count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1) AS d"
    dim_table = _FK_TABLES[col]
    return head + f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {dim_table})) AS violations FROM {table}"


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(_rule_sql(*r) for r in WAREHOUSE_RULES)

CURRENCY_DISTRIBUTION_SQL = """SELECT Currency, count(*) AS row_count, CAST(sum(Estimated_Amount) AS DECIMAL(38,2)) AS total_amount,
  CAST(sum(Estimated_Amount) AS DOUBLE) / NULLIF(count(Estimated_Amount), 0) AS mean_amount FROM wh_fact GROUP BY Currency"""

BASE_CURRENCY_TOTALS_SQL = """SELECT count(*) AS dop_rows, CAST(sum(Estimated_Amount) AS DECIMAL(38,2)) AS dop_total,
  CAST(sum(Estimated_Amount) AS DOUBLE) / NULLIF(count(Estimated_Amount), 0) AS dop_mean FROM wh_fact WHERE Currency = 'DOP'"""

MEAN_MEDIAN_RATIO_SQL = f"""SELECT mean_amount, median_amount, mean_amount / NULLIF(median_amount, 0) AS ratio FROM (
  SELECT CAST(sum(Estimated_Amount) AS DOUBLE) / NULLIF(count(Estimated_Amount), 0) AS mean_amount,
    quantile_cont(CAST(Estimated_Amount AS DOUBLE), 0.5) AS median_amount FROM wh_fact WHERE {_DOP}) AS a"""

FLAG_SHARE_PCT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS flag_name, count(*) FILTER (WHERE {f}) AS true_count,
  CAST(CAST((count(*) FILTER (WHERE {f}) * 20000 + count(*)) // NULLIF(2 * count(*), 0) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2)) AS share_pct
FROM wh_fact"""
    for f in FLAGS
)

FLAG_SHARES_BY_YEAR_SQL = """SELECT Year, count(*) AS row_count, count(*) FILTER (WHERE Is_MiPymes) AS mipymes_rows,
  count(*) FILTER (WHERE Is_MiPymes_Women) AS mipymes_women_rows, count(*) FILTER (WHERE Is_Green_Purchase) AS green_rows,
  count(*) FILTER (WHERE Is_Joint_Purchase) AS joint_rows, count(*) FILTER (WHERE Is_MiPymes) / count(*) AS mipymes_share
FROM wh_fact GROUP BY Year"""

VOLUME_BY_OBJECT_SQL = """SELECT Process_Object, count(DISTINCT Process_Code) AS process_count,
  CAST(sum(Estimated_Amount) FILTER (WHERE Currency = 'DOP') AS DECIMAL(38,2)) AS dop_total,
  quantile_cont(CAST(Estimated_Amount AS DOUBLE), 0.5) FILTER (WHERE Currency = 'DOP') AS dop_median
FROM wh_fact GROUP BY Process_Object"""

_MEASURE_COLUMNS = """count(DISTINCT Process_Code) AS process_count,
  CAST(sum(Estimated_Amount) FILTER (WHERE Currency = 'DOP') AS DECIMAL(38,2)) AS total_amount,
  CAST(sum(Estimated_Amount) FILTER (WHERE Currency = 'DOP') AS DOUBLE) / NULLIF(count(Estimated_Amount) FILTER (WHERE Currency = 'DOP'), 0) AS average_amount,
  quantile_cont(CAST(Estimated_Amount AS DOUBLE), 0.5) FILTER (WHERE Currency = 'DOP') AS median_amount"""

DASHBOARD_MEASURES_SQL = f"""SELECT process_count, total_amount, average_amount, median_amount,
  dop_codes / NULLIF(process_count, 0) AS base_currency_share, small_business_count / NULLIF(process_count, 0) AS small_business_share,
  small_business_count, women_business_count, green_purchase_count, joint_purchase_count
FROM (SELECT {_MEASURE_COLUMNS},
  count(DISTINCT Process_Code) FILTER (WHERE Currency = 'DOP') AS dop_codes,
  count(DISTINCT Process_Code) FILTER (WHERE Is_MiPymes) AS small_business_count,
  count(DISTINCT Process_Code) FILTER (WHERE Is_MiPymes_Women) AS women_business_count,
  count(DISTINCT Process_Code) FILTER (WHERE Is_Green_Purchase) AS green_purchase_count,
  count(DISTINCT Process_Code) FILTER (WHERE Is_Joint_Purchase) AS joint_purchase_count FROM wh_fact) AS m"""

_FACT_WITH_MODALITY = "(SELECT f.*, m.Modality_Name FROM wh_fact f LEFT JOIN wh_modality m ON f.Modality_Key = m.Modality_Key) AS f"

SLICED_MEASURES_SQL = f"""SELECT Year, Modality_Name, {_MEASURE_COLUMNS},
  count(DISTINCT Process_Code) FILTER (WHERE Is_MiPymes) AS small_business_count
FROM {_FACT_WITH_MODALITY} GROUP BY Year, Modality_Name"""

MEASURE_FILTER_OVERRIDE_SQL = """SELECT Year, count(DISTINCT Process_Code) FILTER (WHERE Currency = 'USD') AS process_count,
  CAST(sum(Estimated_Amount) FILTER (WHERE Currency = 'DOP') AS DECIMAL(38,2)) AS total_amount,
  count(DISTINCT Process_Code) FILTER (WHERE Currency = 'DOP') / NULLIF(count(DISTINCT Process_Code) FILTER (WHERE Currency = 'USD'), 0) AS base_currency_share
FROM wh_fact GROUP BY Year"""

VOLUME_BY_YEAR_SQL = """SELECT CASE grouping(Year, Quarter, Month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'year' END AS level,
  Year, Quarter, Month, count(DISTINCT Process_Code) AS process_count, count(*) AS row_count
FROM wh_fact GROUP BY GROUPING SETS ((Year, Quarter, Month), (Year, Quarter), (Year))"""

TOP_UNITS_SQL = """SELECT CAST(row_number() OVER (ORDER BY row_count DESC, Unit_Code) AS INTEGER) AS rank, Unit_Code, Unit_Name, row_count, process_count
FROM (SELECT u.Unit_Code, u.Unit_Name, count(*) AS row_count, count(DISTINCT f.Process_Code) AS process_count
      FROM wh_fact f JOIN wh_unit u ON f.Unit_Key = u.Unit_Key GROUP BY u.Unit_Code, u.Unit_Name) AS g
ORDER BY rank LIMIT 10"""

VOLUME_BY_MODALITY_SQL = f"""SELECT Modality_Name, process_count, row_count,
  CAST(row_number() OVER (ORDER BY process_count DESC, Modality_Name ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT Modality_Name, count(DISTINCT Process_Code) AS process_count, count(*) AS row_count FROM {_FACT_WITH_MODALITY} GROUP BY Modality_Name) AS g"""

STATUS_CURRENCY_MIX_SQL = """SELECT s.Status_Name, f.Currency, count(DISTINCT f.Process_Code) AS process_count, count(*) AS row_count
FROM wh_fact f LEFT JOIN wh_status s ON f.Status_Key = s.Status_Key GROUP BY s.Status_Name, f.Currency"""

MODALITY_SHARE_BY_YEAR_SQL = f"""SELECT Year, Modality_Name, count(DISTINCT Process_Code) AS process_count,
  count(DISTINCT Process_Code) / (SELECT count(DISTINCT Process_Code) FROM wh_fact y WHERE y.Year = f.Year) AS share
FROM {_FACT_WITH_MODALITY} WHERE Year IS NOT NULL GROUP BY Year, Modality_Name"""

MONTHLY_DOP_TREND_SQL = f"""SELECT Year, Month, count(*) AS dop_rows, CAST(sum(Estimated_Amount) AS DECIMAL(38,2)) AS dop_total,
  quantile_cont(CAST(Estimated_Amount AS DOUBLE), 0.5) AS dop_median
FROM wh_fact WHERE {_DOP} AND Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year, Month"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""WITH y AS (SELECT Year, CAST(sum(Estimated_Amount) AS DECIMAL(38,2)) AS dop_total FROM wh_fact
  WHERE {_DOP} AND Year IS NOT NULL GROUP BY Year)
SELECT y.Year, y.dop_total, p.dop_total AS previous_total,
  CAST(y.dop_total - p.dop_total AS DOUBLE) / NULLIF(CAST(p.dop_total AS DOUBLE), 0) AS growth
FROM y LEFT JOIN y AS p ON p.Year = y.Year - 1"""

RUNNING_TOTAL_BY_MONTH_SQL = f"""SELECT Year, Month, month_total,
  CAST(sum(month_total) OVER (PARTITION BY Year ORDER BY Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_total
FROM (SELECT Year, Month, CAST(sum(Estimated_Amount) AS DECIMAL(38,2)) AS month_total FROM wh_fact
      WHERE {_DOP} AND Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year, Month) AS m"""

UNIT_RANKING_BY_YEAR_SQL = f"""SELECT Year, rank, Unit_Code, Unit_Name, dop_total FROM (
  SELECT f.Year, CAST(row_number() OVER (PARTITION BY f.Year ORDER BY sum(f.Estimated_Amount) DESC, u.Unit_Code) AS INTEGER) AS rank,
    u.Unit_Code, u.Unit_Name, CAST(sum(f.Estimated_Amount) AS DECIMAL(38,2)) AS dop_total
  FROM wh_fact f JOIN wh_unit u ON f.Unit_Key = u.Unit_Key
  WHERE f.{_DOP.replace(' AND ', ' AND f.')} AND f.Year IS NOT NULL GROUP BY f.Year, u.Unit_Code, u.Unit_Name) AS r
WHERE rank <= 5"""

TOP_UNITS_BY_AMOUNT_SQL = f"""SELECT rank, Unit_Code, Unit_Name, dop_total, process_count,
  CAST(dop_total AS DOUBLE) / NULLIF((SELECT CAST(sum(Estimated_Amount) AS DOUBLE) FROM wh_fact WHERE {_DOP}), 0) AS share
FROM (SELECT CAST(row_number() OVER (ORDER BY sum(f.Estimated_Amount) DESC, u.Unit_Code) AS INTEGER) AS rank, u.Unit_Code, u.Unit_Name,
        CAST(sum(f.Estimated_Amount) AS DECIMAL(38,2)) AS dop_total, count(DISTINCT f.Process_Code) AS process_count
      FROM wh_fact f JOIN wh_unit u ON f.Unit_Key = u.Unit_Key WHERE f.Currency = 'DOP' AND f.Estimated_Amount IS NOT NULL
      GROUP BY u.Unit_Code, u.Unit_Name) AS r
WHERE rank <= 10"""


# ---- measures under any grouping and filter ---------------------------------------------------

# Dimension columns reachable from the fact, and the table and key that carry them.
_DIMENSION_COLUMNS = {
    "Unit_Code": ("wh_unit", "Unit_Key"),
    "Unit_Name": ("wh_unit", "Unit_Key"),
    "Modality_Name": ("wh_modality", "Modality_Key"),
    "Exception_Type": ("wh_modality", "Modality_Key"),
    "Status_Name": ("wh_status", "Status_Key"),
}


def slice_measures(
    spark: SparkSession,
    data_dir: str,
    by: list[str],
    where: str | Column | None = None,
    with_median: bool = True,
    currency: str | None = None,
) -> DataFrame:
    """The report measures per group of ``by`` under the filters ``where`` and ``currency``.

    A report's filter on currency belongs in ``currency``: the base-currency measures replace it
    (see ``operators.measures.report_measures``), so ``where`` may not mention that column.

    ``by`` and ``where`` may use any fact column and the dimension columns Unit_Code,
    Unit_Name, Modality_Name, Exception_Type and Status_Name; only the dimensions they
    mention are joined (left joins, so a fact row with an
    unmatched key keeps a null name). The filter applies before aggregation, so a filter on
    a dimension reaches the fact.
    """
    f = fact(spark, data_dir)
    text = " ".join(by) + " " + (where if isinstance(where, str) else str(where) if where is not None else "")
    if where is not None and CURRENCY in str(where):
        raise ValueError("filter the currency with the argument currency")
    needed: dict[str, tuple[str, list[str]]] = {}
    for col, (table, key) in _DIMENSION_COLUMNS.items():
        if col in text:
            needed.setdefault(table, (key, []))[1].append(col)
    for table, (key, cols) in needed.items():
        d = dim(spark, data_dir, table).select(F.col(key).alias(f"_{key}"), *cols)
        f = f.join(d, f[key] == F.col(f"_{key}"), "left").drop(f"_{key}")
    if where is not None:
        f = f.where(where)
    return ms.report_measures(f, by, currency, with_median=with_median)
