"""The delta stream survives a stop: a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from tenderlake.sources.versions import Versions
from tenderlake.streaming import delta_stream as ds


def test_restart_resumes_without_loss_or_repeats(spark, small_dir):
    src_table = pq.read_table(os.path.join(small_dir, "procurement_delta.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    half = src_table.num_rows // 2
    pq.write_table(src_table.slice(0, half), os.path.join(src, "part-0.parquet"))
    paths = ds.StreamPaths(os.path.join(work, "ckpt"), os.path.join(work, "cleaned"), os.path.join(work, "rejected"))
    ds.run_clean_stream(spark, src, paths, files_per_batch=1)
    first = ds.read_sink(spark, paths.cleaned, ds.CLEANED_COLUMNS).count()
    # A second file arrives, and the same file arrives twice (both count: repeats are kept).
    pq.write_table(src_table.slice(half), os.path.join(src, "part-1.parquet"))
    pq.write_table(src_table.slice(half), os.path.join(src, "part-2.parquet"))
    ds.run_clean_stream(spark, src, paths, files_per_batch=1)
    ds.run_clean_stream(spark, src, paths, files_per_batch=1)
    cleaned = ds.read_sink(spark, paths.cleaned, ds.CLEANED_COLUMNS)
    rejected = spark.read.parquet(paths.rejected)
    from tenderlake.operators.cleaning import clean_records
    from tenderlake.sources.tables import null_tokens
    from pyspark.sql import functions as F

    arrived = spark.read.parquet(src)
    batch = clean_records(
        arrived.select(*[null_tokens(F.col(c)).alias(c) for c in arrived.columns if c != "EXTRACTED_AT"], "EXTRACTED_AT"),
        keep=["EXTRACTED_AT"],
    ).select(*ds.CLEANED_COLUMNS)
    assert first > 0
    assert cleaned.count() + rejected.count() == half + 2 * (src_table.num_rows - half)
    assert cleaned.exceptAll(batch).count() == 0 and batch.exceptAll(cleaned).count() == 0
    shutil.rmtree(work)


def test_daily_kpis_resume_without_double_counting(spark, small_dir):
    src_table = pq.read_table(os.path.join(small_dir, "procurement_delta.parquet"))
    work = tempfile.mkdtemp(prefix="kpi-test-")
    src = os.path.join(work, "incoming")
    os.makedirs(src)
    half = src_table.num_rows // 2
    pq.write_table(src_table.slice(0, half), os.path.join(src, "part-0.parquet"))
    results, ckpt = Versions(spark, os.path.join(work, "results")), os.path.join(work, "ckpt")
    ds.run_kpi_stream(spark, src, results, ckpt, files_per_batch=1)
    pq.write_table(src_table.slice(half), os.path.join(src, "part-1.parquet"))
    ds.run_kpi_stream(spark, src, results, ckpt, files_per_batch=1)
    ds.run_kpi_stream(spark, src, results, ckpt, files_per_batch=1)
    got = {r.extract_date: (r.row_count, r.dop_rows, r.dop_total) for r in ds.published(results).collect()}
    full = ds.delta_stream_daily_kpis(spark, small_dir)
    want = {r.extract_date: (r.row_count, r.dop_rows, r.dop_total) for r in full.collect()}
    assert got == want
    shutil.rmtree(work)
