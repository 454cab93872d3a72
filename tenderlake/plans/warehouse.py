"""The warehouse load: cleaned records to staging, staging to the star schema, and its checks.

The warehouse is a catalog database of Parquet tables. Every load validates first — the
cleaned header, the five tables and their columns, unmapped natural keys, declared
constraints — and writes afterwards. A replacing write goes to a new folder, and one commit makes
all of its tables current, so a failure part-way leaves the previous contents in place and a
rerun after a stop ends with the same tables.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import star as st
from ..operators.cleaning import clean_records, staging_schema, to_staging
from ..session import fresh_path, shared_dir
from ..sources.contracts import ReconciliationError, require_cleaned, require_warehouse
from ..sources.tables import read_raw, read_raw_delta
from ..sources.versions import Versions
from .warehouse_reports import audit_constraints, require_no_violations

log = logging.getLogger(__name__)

_FACT_DDL = (
    "Fact_ID BIGINT, Process_Code STRING, Unit_Key INT, Modality_Key INT, Status_Key INT, Publication_Date DATE, "
    "Currency STRING, Estimated_Amount DECIMAL(18,2), Is_MiPymes BOOLEAN, Is_MiPymes_Women BOOLEAN, "
    "Is_Green_Purchase BOOLEAN, Is_Joint_Purchase BOOLEAN, Process_Object STRING, Year INT, Month INT, Quarter INT"
)
_DDL = {
    preset.UNIT_TABLE: "Unit_Key INT, Unit_Code INT, Unit_Name STRING",
    preset.MODALITY_TABLE: "Modality_Key INT, Modality_Name STRING, Exception_Type STRING",
    preset.STATUS_TABLE: "Status_Key INT, Status_Name STRING",
    preset.FACT_TABLE: _FACT_DDL,
}

_COLUMNS = {name: [part.split()[0] for part in ddl.replace("(18,2)", "").split(", ")] for name, ddl in _DDL.items()}


@dataclass
class Warehouse(Versions):
    """A warehouse database: the folder its tables live under, and its catalog name."""

    database: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        """A table's rows. The four star tables always come from the same refresh."""
        path = self.current(name)
        return self.spark.read.parquet(path) if path else self.spark.table(self.table(name))

    def count(self, name: str) -> int:
        return self.read(name).count()


def create_tables(spark: SparkSession, database: str, location: str) -> Warehouse:
    """Create the database and the five tables when absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    staging_cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in staging_schema().fields)
    ddl = {preset.STAGING_TABLE: staging_cols, **_DDL}
    for name, cols in ddl.items():
        path = f"{location}/{name}/initial"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet LOCATION '{path}'")
    wh = Warehouse(spark, location, database)
    follow(wh)
    return wh


def follow(wh: Warehouse) -> None:
    """Point the catalog's tables to their current contents, also after a stop between them."""
    for name in preset.WAREHOUSE_TABLES:
        path = wh.current(name)
        if path:
            _point(wh, name, path)


def new_warehouse(spark: SparkSession, prefix: str = "procurement") -> Warehouse:
    """A fresh, empty warehouse database under the session's shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    return create_tables(spark, name, f"{shared_dir(spark)}/warehouse/{name}")


def write_version(wh: Warehouse, name: str, df: DataFrame, version: str) -> DataFrame:
    """Write ``df`` as a table's contents in a new version, not yet visible, and read it back.

    The fact is written clustered by year within each file, so Parquet row-group statistics
    let a filter on the year skip the other years' rows.
    """
    path = f"{wh.folder(version)}/{name}"
    out = df.select(*wh.spark.table(wh.table(name)).columns) if name in preset.WAREHOUSE_TABLES else df
    if name == preset.FACT_TABLE:
        out = out.sortWithinPartitions("Year", "Month")
    out.write.mode("errorifexists").parquet(path)
    return wh.spark.read.schema(out.schema).parquet(path)


def new_version() -> str:
    return f"v-{uuid.uuid4().hex[:12]}"


def _point(wh: Warehouse, name: str, path: str) -> None:
    """Make ``path`` the table's contents (a catalog change; the data is already written)."""
    wh.spark.sql(f"ALTER TABLE {wh.table(name)} SET LOCATION '{path}'")
    wh.spark.catalog.refreshTable(wh.table(name))


@dataclass
class LoadCounts:
    existing_rows: int
    loaded_rows: int
    final_rows: int

    @property
    def reconciled(self) -> bool:
        return self.final_rows == self.existing_rows + self.loaded_rows


def load_staging(wh: Warehouse, cleaned: DataFrame, replace: bool = True) -> LoadCounts:
    """Load cleaned records into staging in warehouse types, replacing or appending.

    Checks the cleaned header and the target schema before writing; the loaded count is
    observed during the write itself, and the load fails unless the table then holds the
    existing rows (none when replacing) plus the loaded ones. Appends never deduplicate.
    """
    require_cleaned(cleaned.columns)
    require_warehouse(wh.spark, wh.database, {preset.STAGING_TABLE: preset.PROCESSED_COLUMNS, **_COLUMNS})
    existing = 0 if replace else wh.count(preset.STAGING_TABLE)
    if replace:
        base, version = wh.last_commit(), new_version()
        _, counts = _write_staging(wh, cleaned, version)
        wh.commit(version, [preset.STAGING_TABLE], base)
        follow(wh)
    else:
        obs = Observation("staging")
        target = wh.read(preset.STAGING_TABLE).columns
        to_staging(cleaned).observe(obs, F.count(F.lit(1)).alias("n")).select(*target).write.insertInto(wh.table(preset.STAGING_TABLE))
        wh.spark.catalog.refreshTable(wh.table(preset.STAGING_TABLE))
        counts = _reconciled(LoadCounts(existing, int(obs.get["n"]), wh.count(preset.STAGING_TABLE)))
    log.info("staging %s: %s", "replaced" if replace else "appended", counts)
    return counts


def _reconciled(counts: LoadCounts) -> LoadCounts:
    if not counts.reconciled:
        raise ReconciliationError(f"staging holds {counts.final_rows} rows, expected {counts.existing_rows} + {counts.loaded_rows}")
    return counts


def _write_staging(wh: Warehouse, cleaned: DataFrame, version: str) -> tuple[DataFrame, LoadCounts]:
    obs = Observation("staging")
    written = write_version(wh, preset.STAGING_TABLE, to_staging(cleaned).observe(obs, F.count(F.lit(1)).alias("n")), version)
    return written, _reconciled(LoadCounts(0, int(obs.get["n"]), written.count()))


@dataclass
class RefreshResult:
    guard: st.GuardReport
    fact_rows: int


STAR_TABLES = [preset.UNIT_TABLE, preset.MODALITY_TABLE, preset.STATUS_TABLE, preset.FACT_TABLE, preset.LEFT_OUT_TABLE]


def refresh_star(wh: Warehouse, strict: bool = False, dense_ids: bool = False, case_blind: bool = False) -> RefreshResult:
    """Rebuild the three dimensions and the fact from staging.

    With ``strict``, rows that a dimension can't map raise (50001, 50002 or 50003) before anything
    is written; otherwise they are left out, as are rows without a process code, and stand with
    their causes in the table ``Rows_Left_Out`` beside the star. The new star is written to a new
    folder and audited there: it must keep the declared constraints, and its fact and the rows
    left out must add up to staging. One commit then makes all its tables current, so a stop at
    any point leaves either the whole old star or the whole new one. ``dense_ids`` chooses between
    unique fact IDs that need no shuffle and dense, repeatable ones (``operators.star.fact_table``).
    ``case_blind`` compares modalities, exception types and statuses without letter case and
    trailing spaces, as many databases do.
    """
    base, version = wh.last_commit(), new_version()
    result = _write_star(wh, wh.read(preset.STAGING_TABLE), version, strict, dense_ids, case_blind)
    wh.commit(version, STAR_TABLES, base)
    follow(wh)
    return result


def _write_star(wh: Warehouse, staging: DataFrame, version: str, strict: bool = False, dense_ids: bool = False, case_blind: bool = False) -> RefreshResult:
    same = st.case_blind if case_blind else st.as_written
    star = st.build_star(staging, dense_ids, same)
    if strict:
        st.require_mapped(st.guard(staging, star.dims, same))
    counted = Observation("guard")
    checked = st.with_causes(staging, star.dims, same).observe(counted, *st.cause_counts())
    write_version(wh, preset.LEFT_OUT_TABLE, st.left_out_rows(checked), version)
    report = st.GuardReport(**{name: int(n) for name, n in counted.get.items()})
    if not report.clean:
        log.warning("staging rows left out of the fact: %s", report)
    built = {preset.UNIT_TABLE: star.units, preset.MODALITY_TABLE: star.modalities, preset.STATUS_TABLE: star.statuses, preset.FACT_TABLE: star.fact}
    units, modalities, statuses, fact = (write_version(wh, name, df, version) for name, df in built.items())
    audit = audit_constraints({"wh_unit": units, "wh_modality": modalities, "wh_status": statuses, "wh_fact": fact})
    require_no_violations(audit)
    rows = fact.count()
    if rows + report.left_out != report.staging_rows:
        raise ReconciliationError(f"{report.staging_rows} staging rows gave {rows} fact rows and {report.left_out} left out")
    log.info("fact rows: %d", rows)
    return RefreshResult(report, rows)


def fact_of(wh: Warehouse) -> DataFrame:
    """The warehouse fact in its declared column order."""
    return wh.read(preset.FACT_TABLE).select(*st.FACT_COLUMNS)


# ---- queries --------------------------------------------------------------------------------


def staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse whose staging holds the cleaned main extract."""
    wh = new_warehouse(spark)
    load_staging(wh, clean_records(read_raw(spark, data_dir)))
    return wh


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after a replacing load of the cleaned extract (21 columns, warehouse types)."""
    return staged_warehouse(spark, data_dir).read(preset.STAGING_TABLE)


def cleaned_delta(spark: SparkSession, data_dir: str, keep_stamp: bool = False) -> DataFrame:
    """The delta extract cleaned as the main extract is; the stamp kept only on request."""
    delta = clean_records(read_raw_delta(spark, data_dir), keep=[preset.EXTRACTED_AT])
    cols = preset.PROCESSED_COLUMNS + ([preset.EXTRACTED_AT] if keep_stamp else [])
    return delta.select(*cols)


def _appended(spark: SparkSession, data_dir: str) -> tuple[Warehouse, LoadCounts]:
    wh = staged_warehouse(spark, data_dir)
    counts = load_staging(wh, cleaned_delta(spark, data_dir), replace=False)
    return wh, counts


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after appending the cleaned delta extract, without deduplication."""
    return _appended(spark, data_dir)[0].read(preset.STAGING_TABLE)


def load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, loaded and after the delta append, and whether they reconcile."""
    counts = _appended(spark, data_dir)[1]
    return spark.createDataFrame(
        [(counts.existing_rows, counts.loaded_rows, counts.final_rows, counts.reconciled)],
        "existing_rows bigint, loaded_rows bigint, final_rows bigint, reconciled boolean",
    )


def _staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned main extract in warehouse types, as staging would hold it."""
    return to_staging(clean_records(read_raw(spark, data_dir)))


def _written_dimension(spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    wh = new_warehouse(spark)
    version = new_version()
    write_version(wh, name, build(_staging_rows(spark, data_dir)), version)
    wh.commit(version, [name], 0)
    follow(wh)
    return wh.read(name)


def dim_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchasing-unit dimension of the cleaned extract, as written to the warehouse."""
    return _written_dimension(spark, data_dir, preset.UNIT_TABLE, st.unit_dimension)


def dim_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modality dimension (distinct normalised pairs), as written to the warehouse."""
    return _written_dimension(spark, data_dir, preset.MODALITY_TABLE, st.modality_dimension)


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The process-status dimension of the cleaned extract, as written to the warehouse."""
    return _written_dimension(spark, data_dir, preset.STATUS_TABLE, st.status_dimension)


def case_blind_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modalities and statuses with keys that ignore letter case and trailing spaces.

    ``refresh_star(case_blind=True)`` builds the star by the same comparison.
    """
    staging = _staging_rows(spark, data_dir)
    modality, exception = st.modality_name(F.col(preset.MODALITY)), st.exception_type(F.col(preset.EXCEPTION_TYPE))
    members = F.array(
        F.struct(F.lit("modality").alias("dimension"), modality.alias("name"), exception.alias("exception")),
        F.struct(F.lit("status").alias("dimension"), st.status_name(F.col(preset.STATUS)).alias("name"), F.lit(None).cast("string").alias("exception")),
    )
    spelled = staging.select(F.explode(members).alias("m")).groupBy("m.dimension", "m.name", "m.exception").agg(F.count(F.lit(1)).alias("n"))
    keys = [F.col("dimension"), st.case_blind(F.col("name")).alias("member"), st.case_blind(F.col("exception")).alias("exception_type")]
    return spelled.groupBy(*keys).agg(F.max("name").alias("display_name"), F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("row_count"))


def unmapped_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose unit code has no row in the unit dimension built from that staging."""
    staging = _staging_rows(spark, data_dir)
    return st.unmapped_units(staging, st.unit_dimension(staging))


def unmapped_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose normalised modality pair has no dimension row."""
    staging = _staging_rows(spark, data_dir)
    return st.unmapped_modalities(staging, st.modality_dimension(staging))


def unmapped_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose normalised status has no dimension row."""
    staging = _staging_rows(spark, data_dir)
    return st.unmapped_statuses(staging, st.status_dimension(staging))


def refreshed_warehouse(spark: SparkSession, data_dir: str, strict: bool = False, case_blind: bool = False) -> tuple[Warehouse, RefreshResult]:
    wh = staged_warehouse(spark, data_dir)
    return wh, refresh_star(wh, strict, case_blind=case_blind)


def star_refresh(spark: SparkSession, data_dir: str, strict: bool = False, case_blind: bool = False) -> DataFrame:
    """The fact after rebuilding the star from staging (options as in :func:`refresh_star`)."""
    return fact_of(refreshed_warehouse(spark, data_dir, strict, case_blind)[0])


def row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows, fact rows after a refresh, and the rows that could not be mapped."""
    wh, result = refreshed_warehouse(spark, data_dir)
    staging_rows = wh.count(preset.STAGING_TABLE)
    return spark.createDataFrame(
        [(staging_rows, result.fact_rows, staging_rows - result.fact_rows)],
        "staging_rows bigint, fact_rows bigint, difference bigint",
    )


_DIFF_COLUMNS = ["Process_Code", "Estimated_Amount", "Currency", "Year", "Month", "Quarter"]


def multiset_diff(saved: DataFrame, recomputed: DataFrame, cols=_DIFF_COLUMNS, buckets: int = 4096) -> DataFrame:
    """Rows in one projection and not the other, repeats counted (nulls equal nulls).

    Rows fall into buckets by their hash, and each side's hashes are summed per bucket. Only rows of
    buckets whose sums differ are shuffled and counted, so tables that agree cost two scans.
    """
    s = saved.select(*cols)
    r = recomputed.select(*[F.col(c).cast(s.schema[c].dataType).alias(c) for c in cols])
    # A null adds nothing to a hash, so which columns are null is hashed too.
    hashed = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    both = s.withColumn("_sign", F.lit(1)).unionByName(r.withColumn("_sign", F.lit(-1))).withColumn("_hash", hashed)
    both = both.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    halves = [F.col("_hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("_hash", 32)]
    sums = both.groupBy("_bucket").agg(F.sum("_sign").alias("_rows"), *[F.sum(F.col("_sign") * h).alias(f"_half{i}") for i, h in enumerate(halves)])
    # One row per bucket at most, so broadcasting them is safe.
    differing = F.broadcast(sums.where("_rows <> 0 or _half0 <> 0 or _half1 <> 0").select("_bucket"))
    counts = both.join(differing, "_bucket", "left_semi").groupBy(*cols).agg(F.sum("_sign").cast("int").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, "saved_only").otherwise("recomputed_only").alias("side")
    return counts.select(side, *cols, F.explode(F.array_repeat(F.lit(0), F.abs("_n")))).drop("col")


def persisted_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved warehouse fact against the fact recomputed from the current extract."""
    from .warehouse_reports import fact as saved_fact

    return multiset_diff(saved_fact(spark, data_dir), star_refresh(spark, data_dir))


def _layer_metrics(df: DataFrame, currency: str, amount: str, layer: str) -> DataFrame:
    from ..operators.quantiles import exact_quantiles

    base = F.col(currency) == preset.BASE_CURRENCY
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(base).alias("dop_rows"),
        F.sum(F.when(base, F.col(amount))).alias("_t"),
        F.count(F.when(base, F.col(amount))).alias("_n"),
    )
    med = exact_quantiles(df.where(base), [], amount, [0.5], ["dop_median"])
    both = agg.join(med, on=F.lit(True), how="left")
    metrics = F.array(
        F.struct(F.lit("dop_rows").alias("metric"), F.col("dop_rows").cast("double").alias(layer)),
        F.struct(F.lit("dop_total").alias("metric"), F.col("_t").cast("double").alias(layer)),
        F.struct(F.lit("dop_mean").alias("metric"), F.try_divide(F.col("_t").cast("double"), F.col("_n")).alias(layer)),
        F.struct(F.lit("dop_median").alias("metric"), F.col("dop_median").alias(layer)),
        F.struct(
            F.lit("dop_share").alias("metric"),
            F.coalesce(F.try_divide(F.col("dop_rows").cast("double"), F.col("_rows")), F.lit(0.0)).alias(layer),
        ),
    )
    return both.select(F.explode(metrics).alias("m")).select("m.*")


def kpi_reconcile_of(cleaned: DataFrame, fact: DataFrame, saved: DataFrame) -> DataFrame:
    """Base-currency KPIs per layer, their spread and whether they agree within tolerance."""
    from ..functions.parsing import to_cents

    c = _layer_metrics(cleaned.select(preset.CURRENCY, to_cents(F.col(preset.AMOUNT)).alias("a")), preset.CURRENCY, "a", "cleaned")
    f = _layer_metrics(fact, "Currency", "Estimated_Amount", "fact")
    s = _layer_metrics(saved, "Currency", "Estimated_Amount", "saved")
    j = c.join(f, "metric").join(s, "metric")
    vals = [F.col("cleaned"), F.col("fact"), F.col("saved")]
    any_null = F.col("cleaned").isNull() | F.col("fact").isNull() | F.col("saved").isNull()
    spread = F.when(~any_null, F.greatest(*vals) - F.least(*vals))
    tol = F.when(F.col("metric") == "dop_rows", 0.0).when(F.col("metric") == "dop_share", 1e-9).otherwise(0.01)
    return j.select("metric", "cleaned", "fact", "saved", spread.alias("spread")).withColumn(
        "agree", F.coalesce(F.col("spread") <= tol, F.lit(False))
    )


def kpi_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-currency KPIs of the cleaned records, the recomputed fact and the saved fact."""
    from .warehouse_reports import fact as saved_fact

    return kpi_reconcile_of(clean_records(read_raw(spark, data_dir)), star_refresh(spark, data_dir), saved_fact(spark, data_dir))


@dataclass
class Gate:
    """A condition of a strict load, and how many rows break it."""

    name: str
    error_code: int | None
    faults: int

    @property
    def passed(self) -> bool:
        return self.faults == 0


def load_gates(cleaned: DataFrame) -> list[Gate]:
    """Every gate of a strict load of cleaned records, all judged before anything is loaded."""
    from .cleaning import INTEGRITY_CHECKS, clean_integrity_report

    faults = clean_integrity_report(cleaned).first()
    staging = to_staging(cleaned)
    report = st.guard(staging, st.dimensions(staging))
    unmapped = zip(st.CAUSES, (st.UNIT_ERROR, st.MODALITY_ERROR, st.STATUS_ERROR), strict=False)
    return [*[Gate(c, None, faults[c]) for c in INTEGRITY_CHECKS], *[Gate(c, code, getattr(report, c)) for c, code in unmapped]]


def require_open(gates: list[Gate]) -> None:
    """End the run with an error that names every gate that failed."""
    from .cleaning import IntegrityError

    failed = [g for g in gates if not g.passed]
    message = ", ".join(f"{g.name} {g.faults}" for g in failed)
    if any(g.error_code is None for g in failed):
        raise IntegrityError(f"integrity checks failed: {message}")
    if failed:
        raise st.UnmappedKeyError(failed[0].error_code, f"no dimension row for some staging rows ({message})")


def _cleaned(spark: SparkSession, raw: DataFrame, location: str) -> DataFrame:
    """The cleaned records, also written as the cleaned CSV file.

    Later steps read the same rows from Parquet, which many tasks can read at once.
    """
    from ..sources.contracts import require_source
    from ..sources.tables import write_csv
    from .cleaning import run_etl, staging_schema_for_cleaned

    require_source(raw)
    rows = fresh_path(spark, "cleaned-rows")
    run_etl(raw, rows, fmt="parquet")
    cleaned = spark.read.schema(staging_schema_for_cleaned()).parquet(rows)
    write_csv(cleaned, f"{location}/cleaned")
    return cleaned


def _load(wh: Warehouse, cleaned: DataFrame, base: int) -> None:
    """Staging and the star from cleaned records, made current by one commit."""
    require_cleaned(cleaned.columns)
    require_warehouse(wh.spark, wh.database, {preset.STAGING_TABLE: preset.PROCESSED_COLUMNS, **_COLUMNS})
    version = new_version()
    staging, _ = _write_staging(wh, cleaned, version)
    _write_star(wh, staging, version)
    wh.commit(version, [preset.STAGING_TABLE, *STAR_TABLES], base)
    follow(wh)


def load_warehouse(spark: SparkSession, raw: DataFrame, database: str, location: str, strict: bool = False) -> dict[str, int]:
    """The whole load into the named warehouse: raw records to a cleaned CSV, staging, star
    and checks. Creates the database and tables when absent. One commit makes all five tables
    current, so a stop at any point leaves the old ones or the new ones. With ``strict``, an
    integrity fault in the cleaned records, or a row that a dimension can't map, ends the load with
    an error before any table changes. Returns each table's final row count."""
    wh = create_tables(spark, database, location)
    base = wh.last_commit()
    cleaned = _cleaned(spark, raw, location)
    if strict:
        require_open(load_gates(cleaned))
    _load(wh, cleaned, base)
    return {n: wh.count(n) for n in preset.WAREHOUSE_TABLES}


def _fresh_location(spark: SparkSession) -> tuple[str, str]:
    name = f"procurement_{uuid.uuid4().hex[:10]}"
    return name, f"{shared_dir(spark)}/warehouse/{name}"


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load into a fresh warehouse; one row per table with its final row count."""
    counts = load_warehouse(spark, read_raw(spark, data_dir), *_fresh_location(spark))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def strict_load(wh: Warehouse, raw: DataFrame, stop: bool = False) -> tuple[list[Gate], bool]:
    """Load all five tables if every gate passes, else none. Returns the gates and whether it loaded.

    With ``stop``, a failed gate ends the run with an error instead.
    """
    base = wh.last_commit()
    cleaned = _cleaned(wh.spark, raw, fresh_path(wh.spark, "strict-load"))
    gates = load_gates(cleaned)
    if stop:
        require_open(gates)
    passed = all(g.passed for g in gates)
    if passed:
        _load(wh, cleaned, base)
    return gates, passed


def strict_load_job(spark: SparkSession, data_dir: str, stop: bool = False) -> DataFrame:
    """The whole load with all gates on; one row per gate, with its faults."""
    gates, loaded = strict_load(new_warehouse(spark), read_raw(spark, data_dir), stop)
    rows = [(g.name, g.error_code, g.faults, g.passed, loaded) for g in gates]
    return spark.createDataFrame(rows, "gate string, error_code int, faults bigint, passed boolean, loaded boolean")


# Reference SQL (DuckDB) stating what the queries above return. Keys are numbered from 1 in
# natural-key order, which is how this library assigns them.
def _reference_sql():
    from .reference_sql import CLEANED_DELTA_SQL, STAGING_ROWS_SQL, _staging_column, with_views

    delta_staging = "SELECT " + ", ".join(_staging_column(c) for c in preset.PROCESSED_COLUMNS) + f" FROM ({CLEANED_DELTA_SQL}) AS s"
    mod = "coalesce(NULLIF(MODALIDAD, ''), 'No especificado')"
    exc = "coalesce(NULLIF(TIPO_EXCEPCION, ''), 'No especificado')"
    sts = "coalesce(ESTADO_PROCESO, 'Desconocido')"
    views = dict(
        staging=STAGING_ROWS_SQL,
        units="""SELECT CAST(row_number() OVER (ORDER BY Unit_Code) AS INTEGER) AS Unit_Key, Unit_Code, Unit_Name FROM (
  SELECT CODIGO_UNIDAD_COMPRA AS Unit_Code, substr(max(coalesce(UNIDAD_COMPRA, 'No especificado')), 1, 500) AS Unit_Name
  FROM staging WHERE CODIGO_UNIDAD_COMPRA IS NOT NULL GROUP BY 1) AS u""",
        modalities=f"""SELECT CAST(row_number() OVER (ORDER BY Modality_Name, Exception_Type) AS INTEGER) AS Modality_Key, Modality_Name, Exception_Type
FROM (SELECT DISTINCT {mod} AS Modality_Name, {exc} AS Exception_Type FROM staging) AS m""",
        statuses=f"""SELECT CAST(row_number() OVER (ORDER BY Status_Name) AS INTEGER) AS Status_Key, Status_Name
FROM (SELECT DISTINCT {sts} AS Status_Name FROM staging) AS s""",
    )
    fact_cols = [c for c in st.FACT_COLUMNS if c != "Fact_ID"]
    fact_rows = f"""SELECT s.CODIGO_PROCESO AS Process_Code, u.Unit_Key, m.Modality_Key, t.Status_Key, s.FECHA_PUBLICACION AS Publication_Date,
  s.MONEDA AS Currency, s.MONTO_ESTIMADO AS Estimated_Amount, s.DIRIGIDO_MIPYMES AS Is_MiPymes, s.DIRIGIDO_MIPYMES_MUJERES AS Is_MiPymes_Women,
  s.COMPRA_VERDE AS Is_Green_Purchase, s.COMPRA_CONJUNTA AS Is_Joint_Purchase, s.OBJETO_PROCESO AS Process_Object,
  s.YEAR AS Year, s.MONTH AS Month, s.QUARTER AS Quarter
FROM staging s JOIN units u ON s.CODIGO_UNIDAD_COMPRA = u.Unit_Code
JOIN modalities m ON {mod.replace('MODALIDAD', 's.MODALIDAD')} = m.Modality_Name AND {exc.replace('TIPO_EXCEPCION', 's.TIPO_EXCEPCION')} = m.Exception_Type
JOIN statuses t ON {sts.replace('ESTADO_PROCESO', 's.ESTADO_PROCESO')} = t.Status_Name
WHERE s.CODIGO_PROCESO IS NOT NULL"""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in fact_cols)
    fact = f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS Fact_ID, * FROM ({fact_rows}) AS f"
    staging_cols = ", ".join(preset.PROCESSED_COLUMNS)
    out = {
        "STAGING_LOAD_SQL": with_views("SELECT * FROM staging", **views),
        "STAGING_APPEND_SQL": with_views(f"SELECT * FROM staging UNION ALL SELECT {staging_cols} FROM delta_staging", delta_staging=delta_staging, **views),
        "LOAD_RECONCILE_SQL": with_views(
            """SELECT e.n AS existing_rows, d.n AS loaded_rows, e.n + d.n AS final_rows, true AS reconciled
FROM (SELECT count(*) AS n FROM staging) AS e, (SELECT count(*) AS n FROM delta_staging) AS d""",
            delta_staging=delta_staging,
            **views,
        ),
        "DIM_UNIT_SQL": with_views("SELECT * FROM units", **views),
        "DIM_MODALITY_SQL": with_views("SELECT * FROM modalities", **views),
        "DIM_STATUS_SQL": with_views("SELECT * FROM statuses", **views),
        "UNMAPPED_UNITS_SQL": with_views("SELECT * FROM staging WHERE CODIGO_UNIDAD_COMPRA NOT IN (SELECT Unit_Code FROM units) OR CODIGO_UNIDAD_COMPRA IS NULL", **views),
        "UNMAPPED_MODALITIES_SQL": with_views(
            f"SELECT * FROM staging s WHERE NOT EXISTS (SELECT 1 FROM modalities m WHERE m.Modality_Name = {mod.replace('MODALIDAD', 's.MODALIDAD')} AND m.Exception_Type = {exc.replace('TIPO_EXCEPCION', 's.TIPO_EXCEPCION')})",
            **views,
        ),
        "UNMAPPED_STATUSES_SQL": with_views(
            f"SELECT * FROM staging s WHERE NOT EXISTS (SELECT 1 FROM statuses t WHERE t.Status_Name = {sts.replace('ESTADO_PROCESO', 's.ESTADO_PROCESO')})",
            **views,
        ),
        "STAR_REFRESH_SQL": with_views("SELECT * EXCLUDE (Fact_ID) FROM fact", **views, fact=fact),
        "ROW_RECONCILE_SQL": with_views(
            """SELECT s.n AS staging_rows, f.n AS fact_rows, s.n - f.n AS difference
FROM (SELECT count(*) AS n FROM staging) AS s, (SELECT count(*) AS n FROM fact) AS f""",
            **views,
            fact=fact,
        ),
        "PERSISTED_DIFF_SQL": with_views(
            """SELECT 'saved_only' AS side, * FROM (SELECT Process_Code, Estimated_Amount, Currency, Year, Month, Quarter FROM wh_fact
  EXCEPT ALL SELECT Process_Code, Estimated_Amount, Currency, Year, Month, Quarter FROM fact) AS a
UNION ALL
SELECT 'recomputed_only' AS side, * FROM (SELECT Process_Code, Estimated_Amount, Currency, Year, Month, Quarter FROM fact
  EXCEPT ALL SELECT Process_Code, Estimated_Amount, Currency, Year, Month, Quarter FROM wh_fact) AS b""",
            **views,
            fact=fact,
        ),
        "WAREHOUSE_LOAD_JOB_SQL": with_views(
            """SELECT 'Staging_Procurement' AS table_name, count(*) AS row_count FROM staging
UNION ALL SELECT 'Dim_Purchasing_Unit', count(*) FROM units
UNION ALL SELECT 'Dim_Modality', count(*) FROM modalities
UNION ALL SELECT 'Dim_Process_Status', count(*) FROM statuses
UNION ALL SELECT 'Fact_Procurement', count(*) FROM fact""",
            **views,
            fact=fact,
        ),
    }
    return out


_SQL_TEXT = _reference_sql()
STAGING_LOAD_SQL = _SQL_TEXT["STAGING_LOAD_SQL"]
STAGING_APPEND_SQL = _SQL_TEXT["STAGING_APPEND_SQL"]
LOAD_RECONCILE_SQL = _SQL_TEXT["LOAD_RECONCILE_SQL"]
DIM_UNIT_SQL = _SQL_TEXT["DIM_UNIT_SQL"]
DIM_MODALITY_SQL = _SQL_TEXT["DIM_MODALITY_SQL"]
DIM_STATUS_SQL = _SQL_TEXT["DIM_STATUS_SQL"]
UNMAPPED_UNITS_SQL = _SQL_TEXT["UNMAPPED_UNITS_SQL"]
UNMAPPED_MODALITIES_SQL = _SQL_TEXT["UNMAPPED_MODALITIES_SQL"]
UNMAPPED_STATUSES_SQL = _SQL_TEXT["UNMAPPED_STATUSES_SQL"]
STAR_REFRESH_SQL = _SQL_TEXT["STAR_REFRESH_SQL"]
ROW_RECONCILE_SQL = _SQL_TEXT["ROW_RECONCILE_SQL"]
PERSISTED_DIFF_SQL = _SQL_TEXT["PERSISTED_DIFF_SQL"]
WAREHOUSE_LOAD_JOB_SQL = _SQL_TEXT["WAREHOUSE_LOAD_JOB_SQL"]
