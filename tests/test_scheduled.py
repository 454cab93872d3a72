"""The scheduled refresh against plain loads one after another, with a stop between them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tenderlake import preset
from tenderlake.operators.cleaning import parse_records
from tenderlake.plans import scheduled
from tenderlake.plans.delta import STATE_COLUMNS, cleaned_main, incremental_upsert, latest_rows
from tenderlake.session import fresh_path
from tenderlake.sources.tables import read_raw_delta
from tenderlake.sources.versions import Versions

COLUMNS = [*preset.PROCESSED_COLUMNS, preset.EXTRACTED_AT]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_run_log_matches_plain_loads(spark, data_root, folder, monkeypatch):
    data = os.path.join(data_root, folder)
    first = latest_rows(cleaned_main(spark, data)).select(*STATE_COLUMNS)
    delta = parse_records(read_raw_delta(spark, data), [preset.EXTRACTED_AT]).select(*COLUMNS)
    days = defaultdict(list)
    for r in delta.collect():
        days[r[preset.EXTRACTED_AT].date()].append(r)
    rank = lambda r: (r[-1] is not None, r[-1] or 0, [(v is not None, v if v is not None else 0) for v in r[:-1]])
    state, want = {r[preset.CODE]: tuple(r) for r in first.collect()}, []
    for day, rows in sorted(days.items()):
        valid = [r for r in rows if r[preset.AMOUNT] is not None and 0 <= r[preset.AMOUNT] < preset.AMOUNT_CEILING]
        coded = [tuple(r) for r in valid if r[preset.CODE]]
        before = dict(state)
        for r in coded:
            state[r[0]] = max(state.get(r[0], r), r, key=rank)
        codes = {r[0] for r in coded}
        updated = sum(c in before and before[c][:-1] != state[c][:-1] for c in codes)
        inserted = len(codes - before.keys())
        want.append((day, len(rows), len(rows) - len(valid), len(valid) - len(coded), inserted, updated, len(codes) - inserted - updated, len(state)))
    assert COLUMNS[0] == preset.CODE and STATE_COLUMNS == COLUMNS
    assert sorted(map(tuple, scheduled.scheduled_refresh_job(spark, data).collect())) == want

    tables = Versions(spark, fresh_path(spark, "refresh"))
    scheduled.start_state(tables, first)
    commit = Versions.commit

    def stopped(self, version, names, after):
        if after == 2:
            raise KeyboardInterrupt
        commit(self, version, names, after)

    half = len(want) // 2 + 1
    with monkeypatch.context() as m:
        m.setattr(Versions, "commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            scheduled.refresh(tables, delta, half)
    assert sorted(map(tuple, scheduled.saved(tables, scheduled.RUN_LOG).collect())) == want[:half]
    assert scheduled.refresh(tables, delta, half) == len(want) - half
    assert scheduled.refresh(tables, delta) == 0
    assert sorted(map(tuple, scheduled.saved(tables, scheduled.RUN_LOG).collect())) == want
    held = lambda df: sorted(map(str, map(tuple, df.select(*STATE_COLUMNS).collect())))
    assert held(scheduled.saved(tables, scheduled.STATE)) == held(incremental_upsert(spark, data))
