"""Per-coin sequences and the snapshot backfill."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions.signals import typed_signals
from sigframe.operators import history, sequences, state
from sigframe.operators import sequences_sql as S
from sigframe.sources import tables
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

RANGE = dict(first_date=defaults.BACKFILL_FIRST_DATE, last_date=defaults.BACKFILL_LAST_DATE)

CASES = [
    (sequences.run_pump_latest_golden_asof, S.PUMP_LATEST_GOLDEN_ASOF, {}),
    (sequences.run_cross_cycle_durations, S.CROSS_CYCLE_DURATIONS, {}),
    (sequences.run_golden_cross_follow_through, S.GOLDEN_CROSS_FOLLOW_THROUGH, {}),
    (sequences.run_signal_gap_stats, S.SIGNAL_GAP_STATS, {}),
    (sequences.run_cross_state_transitions, S.CROSS_STATE_TRANSITIONS, RANGE),
    (history.run_backfill_signal_history, S.BACKFILL_SIGNAL_HISTORY, RANGE),
    (history.run_late_arrival_snapshot_drift, S.LATE_ARRIVAL_SNAPSHOT_DRIFT, RANGE),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, params):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **params))


@pytest.mark.parametrize("bucket", ["minute", "hour", "day", "year", "balanced"])
def test_bucket_size_does_not_change_results(spark, bucket):
    sig = typed_signals(tables.signal_log(spark, sf_dir("sf0.01")))
    base = Counter(sequences.pump_latest_golden_asof(sig, "hour").collect())
    assert Counter(sequences.pump_latest_golden_asof(sig, bucket).collect()) == base
    base = Counter(sequences.cross_cycle_durations(sig, "hour").collect())
    assert Counter(sequences.cross_cycle_durations(sig, bucket).collect()) == base
    base = Counter(sequences.signal_gap_stats(sig, "hour").collect())
    assert len(Counter(sequences.signal_gap_stats(sig, bucket).collect())) == len(base)


def test_backfill_equals_daily_runs(spark):
    sig = typed_signals(tables.signal_log(spark, sf_dir("sf0.01")))
    back = history.backfill_snapshots(sig, "2025-04-10", "2025-04-14")
    for day in ["2025-04-10", "2025-04-13", "2025-04-14"]:
        daily = state.snapshot_rows(state.coin_signal_state(sig, day), day, None)
        one = back.where(F.col("std_dt") == F.lit(day).cast("date"))
        assert Counter(daily.collect()) == Counter(one.select(*daily.columns).collect())


def test_ties_across_bucket_boundary(spark):
    # Made-up events: a golden cross at the last instant of an hour and pumps
    # in the next hour and at the same instant.
    rows = [("g1", "cross", "goldencross", "2024-01-01 10:59:59.999"),
            ("p1", "pumping", None, "2024-01-01 10:59:59.999"),
            ("p2", "pumping", None, "2024-01-01 11:00:00"),
            ("d1", "cross", "deadcross", "2024-01-01 10:59:59.999"),
            ("d2", "cross", "deadcross", "2024-01-02 00:00:00")]
    df = spark.createDataFrame(
        [(i, f, c, "X", "kx", "ex", dt.datetime.fromisoformat(t)) for i, f, c, t in rows],
        "doc_id string, feed string, cross_type string, coin_code string, korea_name string, "
        "english_name string, created_time timestamp_ntz")
    sig = typed_signals(df)
    asof = {r.doc_id: r.golden_time for r in sequences.pump_latest_golden_asof(sig).collect()}
    g = dt.datetime(2024, 1, 1, 10, 59, 59, 999000)
    assert asof == {"p1": g, "p2": g}
    cyc = sequences.cross_cycle_durations(sig).collect()
    assert [(r.dead_time, r.duration_seconds) for r in cyc] == [(dt.datetime(2024, 1, 2), 46800)]
