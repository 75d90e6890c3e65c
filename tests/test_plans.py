"""Whole runs: ordering, reruns and empty results."""

import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.operators import export_sql, weekly_sql
from sigframe.operators import state
from sigframe.plans import daily, export, weekly
from sigframe.functions import calendar as cal
from sigframe.sources import sinks, tables
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir


def _read_all(spark, path):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in spark.read.parquet(path).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_job_laws_and_rerun(spark, folder):
    d = sf_dir(folder)
    log = tables.signal_log(spark, d)
    store = sinks.new_work_dir(spark, "daily-test")
    out = daily.run_daily_job(spark, log, store, defaults.RUN_DATE, defaults.DAILY_LOADED_AT)
    rows = out.collect()
    by = {}
    for r in rows:
        by.setdefault(r.snapshot, set()).add((r.coin_code, r.korea_name, r.english_name))
    assert by["awaiting_golden_cross"] == by["golden_cross_state"]
    assert not (by.get("awaiting_pump", set()) & by.get("pumped_after_cross", set()))
    assert by.get("awaiting_pump", set()) | by.get("pumped_after_cross", set()) <= by["golden_cross_state"]
    snap = {n: _read_all(spark, daily.snapshot_path(store, n)) for n in state.SNAPSHOTS}
    hist = _read_all(spark, store + "/history")
    daily.run_daily_job(spark, log, store, defaults.RUN_DATE, defaults.DAILY_LOADED_AT)
    assert {n: _read_all(spark, daily.snapshot_path(store, n)) for n in state.SNAPSHOTS} == snap
    assert _read_all(spark, store + "/history") == hist


def test_empty_snapshot_keeps_stored_one(spark):
    d = sf_dir("sf0.01")
    log = tables.signal_log(spark, d)
    store = sinks.new_work_dir(spark, "daily-empty")
    daily.run_daily_job(spark, log, store, defaults.RUN_DATE, defaults.DAILY_LOADED_AT)
    before = _read_all(spark, daily.snapshot_path(store, "awaiting_golden_cross"))
    no_dead = log.where(~F.coalesce(F.col("cross_type") == "deadcross", F.lit(False)))
    out = daily.run_daily_job(spark, no_dead, store, defaults.RUN_DATE, defaults.DAILY_LOADED_AT)
    assert out.where("snapshot = 'awaiting_golden_cross'").count() == 0
    assert _read_all(spark, daily.snapshot_path(store, "awaiting_golden_cross")) == before


def test_weekly_job_writes_partitions_and_reruns(spark):
    d = sf_dir("sf0.01")
    log = tables.signal_log(spark, d)
    store = sinks.new_work_dir(spark, "weekly-test")
    out = weekly.run_weekly_job(spark, log, store, defaults.WEEK_LABEL, defaults.WEEKLY_LOADED_AT)
    params = dict(label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT,
                  lo=cal.previous_monday(defaults.WEEK_LABEL).isoformat())
    assert_same_rows(out, duck(d), render(weekly_sql.WEEKLY_ROLLUP, **params))
    first = _read_all(spark, store + "/weekly")
    # A later run where one type has no events leaves that type's partition alone.
    no_vol = log.where(F.col("feed") != "vol")
    weekly.run_weekly_job(spark, no_vol, store, defaults.WEEK_LABEL, defaults.WEEKLY_LOADED_AT)
    assert _read_all(spark, store + "/weekly") == first


def test_export_job(spark):
    d = sf_dir("sf0.01")
    store = sinks.new_work_dir(spark, "export-test")
    docs = tables.weekly_signal_doc(spark, d)
    mart = export.run_export_job(spark, docs, store, defaults.EXPORT_LABEL)
    assert_same_rows(mart, duck(d), render(export_sql.TIME_MART_FROM_DOCUMENTS, label=defaults.EXPORT_LABEL))
    before = {n: _read_all(spark, f"{store}/{n}") for n in ("week_info", "week_time_dtl", "week_signal_day")}
    export.run_export_job(spark, docs, store, defaults.EXPORT_LABEL)
    assert {n: _read_all(spark, f"{store}/{n}") for n in before} == before
    info = spark.read.parquet(store + "/week_info")
    detail = spark.read.parquet(store + "/week_time_dtl")
    assert detail.join(info.select("id"), "id", "left_anti").count() == 0


def test_incremental_coin_state_equals_full_recomputation(spark):
    from sigframe.functions.signals import typed_signals
    from sigframe.plans.coin_state import update_coin_state

    log = tables.signal_log(spark, sf_dir("odd"))
    store = sinks.new_work_dir(spark, "coin-state")
    sig = typed_signals(log)
    cols = ["coin_code", "korea_name", "english_name", "golden_time", "dead_time", "pump_time"]
    # A bootstrap, consecutive days, a skipped day and a rerun of an earlier date.
    for day in ["2025-04-01", "2025-04-02", "2025-04-05", "2025-04-05", "2025-05-25", "2025-04-03"]:
        got = update_coin_state(spark, log, store, day).select(*cols)
        want = state.coin_signal_state(sig, day).select(*cols)
        assert Counter(got.collect()) == Counter(want.collect()), day


def test_arrival_partitioned_log_gives_same_results_and_prunes(spark):
    from sigframe.operators import staging
    from sigframe.plans.coin_state import update_coin_state

    flat = tables.signal_log(spark, sf_dir("sf0.01"))
    landed_path = sinks.new_work_dir(spark, "landed")
    tables.land_signal_log(flat, landed_path)
    landed = tables.read_landed_log(spark, landed_path)
    a = staging.stage_daily_signals(flat, "2025-04-13")
    b = staging.stage_daily_signals(landed, "2025-04-13")
    assert Counter(a.collect()) == Counter(b.collect())
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingested_dt" in plan
    store = sinks.new_work_dir(spark, "landed-state")
    cols = ["coin_code", "korea_name", "english_name", "golden_time", "dead_time", "pump_time"]
    for day in ["2025-04-10", "2025-04-13"]:
        got = update_coin_state(spark, landed, store, day).select(*cols)
        want = state.coin_signal_state(state.typed_signals(flat), day).select(*cols)
        assert Counter(got.collect()) == Counter(want.collect())


def _signals(spark, rows):
    """Cross documents of one made-up coin from (id, cross type, event time, arrival time)."""
    from sigframe import schemas

    at = dt.datetime.fromisoformat
    names = schemas.SIGNAL_LOG.names
    full = [dict(doc_id=i, feed="cross", cross_type=c, coin_code="KRW-A", korea_name="a", english_name="A",
                 created_time=at(t), ingested_at=at(a)) for i, c, t, a in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], schemas.SIGNAL_LOG)


def test_late_landing_enters_the_next_snapshot(spark):
    landed, store = sinks.new_work_dir(spark, "late-log"), sinks.new_work_dir(spark, "late-store")
    tables.land_signal_log(_signals(spark, [("g", "goldencross", "2025-04-01 10:00", "2025-04-01 10:01")]), landed)
    waiting = lambda day: daily.run_daily_job(spark, tables.read_landed_log(spark, landed), store, day, day + " 23:59:59").where(
        "snapshot = 'awaiting_golden_cross'").count()
    assert waiting("2025-04-09") == 0
    tables.land_signal_log(_signals(spark, [("d", "deadcross", "2025-04-04 10:00", "2025-04-04 10:01")]), landed)
    assert waiting("2025-04-10") == 1


def test_daily_job_after_a_day_without_signals(spark):
    store = sinks.new_work_dir(spark, "first-day-empty")
    landed = sinks.new_work_dir(spark, "first-day-log")
    tables.land_signal_log(_signals(spark, [("d", "deadcross", "2025-04-10 10:00", "2025-04-10 10:01"),
                                            ("g", "goldencross", "2025-04-10 09:00", "2025-04-10 09:01")]), landed)
    log = tables.read_landed_log(spark, landed)
    assert daily.run_daily_job(spark, log, store, "2025-04-09", "2025-04-10 00:00:00").count() == 0
    assert daily.run_daily_job(spark, log, store, "2025-04-10", "2025-04-11 00:00:00").count() > 0


def test_export_rerun_drops_withdrawn_type(spark):
    docs = tables.weekly_signal_doc(spark, sf_dir("sf0.01"))
    store = sinks.new_work_dir(spark, "export-withdrawn")
    export.run_export_job(spark, docs, store, defaults.EXPORT_LABEL)
    export.run_export_job(spark, docs.where("collection <> 'week_vol_time'"), store, defaults.EXPORT_LABEL)
    for name in ("week_info", "week_time_dtl", "week_day_dtl", "week_signal_time", "week_signal_day"):
        stored = spark.read.parquet(f"{store}/{name}")
        assert stored.where("signal_type = 'vol'").isEmpty() and not stored.isEmpty()
