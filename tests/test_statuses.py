"""Stays in statuses, the live board and table differences against plain computations."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tenderlake import preset
from tenderlake.plans.change_log import CHANGE_ID, CHANGE_TYPE, read_change_log
from tenderlake.plans.statuses import CHANGED_AT, status_durations
from tenderlake.plans.warehouse import multiset_diff
from tenderlake.session import fresh_path
from tenderlake.sources.versions import Versions
from tenderlake.streaming.delta_stream import published
from tenderlake.streaming.status_board import live_status_board, run_board

from rows import explained


def log_entries(spark, data):
    """Parsed log entries with a code, in order of their numbers, copies once."""
    at = {r[0]: r[1] for r in spark.read.parquet(f"{data}/procurement_changes.parquet").select(CHANGE_ID, CHANGED_AT).collect()}
    found = {r[CHANGE_ID]: r.asDict() | {CHANGED_AT: at[r[CHANGE_ID]]} for r in read_change_log(spark, data).collect() if r[preset.CODE]}
    return [found[i] for i in sorted(found)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stays_match_a_plain_walk(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    lines = defaultdict(list)
    for r in sorted(log_entries(spark, data), key=lambda r: (r[CHANGED_AT], r[CHANGE_ID])):
        lines[r[preset.CODE]].append((r[CHANGED_AT], "gone" if r[CHANGE_TYPE] == "RETIRO" else (r[preset.STATUS],)))
    codes, hours, still = defaultdict(set), defaultdict(list), Counter()
    for code, line in lines.items():
        begun = None
        for i, (at, state) in enumerate(line):
            if not i or line[i - 1][1] != state:
                begun = at
            if state == "gone" or (i + 1 < len(line) and line[i + 1][1] == state):
                continue
            codes[state].add(code)
            if i + 1 < len(line):
                hours[state].append((line[i + 1][0] - begun).total_seconds() / 3600)
            else:
                still[state] += 1
    found = {(r[preset.STATUS],): tuple(r)[1:] for r in status_durations(spark, data).collect()}
    assert found.keys() == codes.keys()
    for state, (processes, closed, opened, *quantiles) in found.items():
        assert (processes, closed, opened) == (len(codes[state]), len(hours[state]), still[state])
        assert quantiles == pytest.approx(np.quantile(hours[state], [0.5, 0.9])) if closed else quantiles == [None, None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_board_is_the_same_however_the_log_arrives(spark, data_root, folder, tmp_path):
    data = os.path.join(data_root, folder)
    last = {}
    for r in log_entries(spark, data):
        if r[CHANGE_TYPE] == "RETIRO" or (r[preset.AMOUNT] is not None and 0 <= r[preset.AMOUNT] < preset.AMOUNT_CEILING):
            last[r[preset.CODE]] = r
    want = {}
    for r in last.values():
        if r[CHANGE_TYPE] != "RETIRO":
            n, total, at = want.get(r[preset.STATUS], (0, Decimal(0), r[CHANGED_AT]))
            amount = round(Decimal(str(r[preset.AMOUNT])), 2) if r[preset.CURRENCY] == "DOP" else 0
            want[r[preset.STATUS]] = n + 1, total + amount, max(at, r[CHANGED_AT])
    held = lambda rows: {r[0]: tuple(r)[1:] for r in rows.collect()}
    assert held(live_status_board(spark, data)) == want

    # The newest entries arrive first, in a run of their own; the rest follow, some of them twice.
    log = spark.read.parquet(f"{data}/procurement_changes.parquet")
    middle = log.approxQuantile(CHANGE_ID, [0.5], 0)[0]
    boards, source = Versions(spark, fresh_path(spark, "boards")), str(tmp_path / "log")
    for part in (f"{CHANGE_ID} > {middle}", f"{CHANGE_ID} <= {middle}", f"{CHANGE_ID} % 3 = 0"):
        log.where(part).coalesce(1).write.mode("append").parquet(source)
        run_board(spark, source, boards, str(tmp_path / "progress"), files_per_batch=1)
    assert held(published(boards)) == want


def test_differences_of_tables_count_repeats_and_nulls(spark):
    rng = random.Random(3)
    rows = lambda n: [(rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]), rng.choice(["a", "", None])) for _ in range(n)]
    one, two = rows(300), rows(280)
    table = lambda r: spark.createDataFrame(r, "x int, y int, z string")
    for buckets in (1, 7, 4096):
        found = Counter(map(tuple, multiset_diff(table(one), table(two), ["x", "y", "z"], buckets).collect()))
        want = {("saved_only", *k): n for k, n in (Counter(one) - Counter(two)).items()} | {("recomputed_only", *k): n for k, n in (Counter(two) - Counter(one)).items()}
        assert found == want
    assert multiset_diff(table(one), table(one[::-1]), ["x", "y", "z"]).count() == 0
    swapped = multiset_diff(table([(None, 1, "a")]), table([(1, None, "a")]), ["x", "y", "z"])
    assert sorted(map(tuple, swapped.collect())) == [("recomputed_only", 1, None, "a"), ("saved_only", None, 1, "a")]
    assert "BroadcastHashJoin" in explained(swapped)
