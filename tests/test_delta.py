"""Merging the delta extract: latest stamp wins, ties break on columns, merging is idempotent."""

from __future__ import annotations

import datetime as dt

from tenderlake import preset
from tenderlake.operators.cleaning import clean_records
from tenderlake.plans.delta import STATE_COLUMNS, merge_state

from rows import raw_frame


def state(spark, *changes, stamp=None):
    df = clean_records(raw_frame(spark, *changes))
    from pyspark.sql import functions as F

    return df.select(*preset.PROCESSED_COLUMNS, F.lit(stamp).cast("timestamp_ntz").alias(preset.EXTRACTED_AT))


def test_latest_extraction_wins_and_merge_is_idempotent(spark):
    main = state(spark, {"CODIGO_PROCESO": "A", "ESTADO_PROCESO": "old"}, {"CODIGO_PROCESO": "B"})
    d = state(spark, {"CODIGO_PROCESO": "A", "ESTADO_PROCESO": "new"}, stamp=dt.datetime(2026, 7, 1))
    once = merge_state(main, d)
    twice = merge_state(once, d)
    rows = {r.CODIGO_PROCESO: r.ESTADO_PROCESO for r in once.collect()}
    assert rows == {"A": "new", "B": "Adjudicado"}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_equal_stamps_keep_the_greatest_row_and_blank_codes_drop(spark):
    t = dt.datetime(2026, 8, 1)
    d = state(
        spark,
        {"CODIGO_PROCESO": "A", "ESTADO_PROCESO": "b"},
        {"CODIGO_PROCESO": "A", "ESTADO_PROCESO": "a"},
        {"CODIGO_PROCESO": " "},
        {"CODIGO_PROCESO": None},
        stamp=t,
    )
    rows = merge_state(d.where("false"), d).collect()
    assert [(r.CODIGO_PROCESO, r.ESTADO_PROCESO) for r in rows] == [("A", "b")]
    assert rows[0].asDict().keys() == dict.fromkeys(STATE_COLUMNS).keys()
