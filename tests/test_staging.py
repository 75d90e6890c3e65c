"""Daily staging and log hygiene."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions.signals import UnknownFeedError
from sigframe.operators import staging
from sigframe.operators import staging_sql as S
from sigframe.sources import sinks, tables
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

CASES = [
    (staging.run_stage_daily_signals, S.STAGE_DAILY_SIGNALS, dict(run_date=defaults.RUN_DATE)),
    (staging.run_dedupe_signal_log, S.DEDUPE_SIGNAL_LOG, {}),
    (staging.run_quarantine_invalid_signals, S.QUARANTINE_INVALID_SIGNALS, {}),
    (staging.run_collapse_reinserted_events, S.COLLAPSE_REINSERTED_EVENTS, {}),
    (staging.run_late_arrival_report, S.LATE_ARRIVAL_REPORT, {}),
    (staging.run_late_restage_days, S.LATE_RESTAGE_DAYS, {}),
    (staging.run_coin_name_variants, S.COIN_NAME_VARIANTS, {}),
    (staging.run_daily_feed_health, S.DAILY_FEED_HEALTH, {}),
    (staging.run_read_feed_range, S.READ_FEED_RANGE,
     dict(feed="cross", direction="goldencross", lo=defaults.FEED_RANGE_LO + " 00:00:00",
          hi=defaults.FEED_RANGE_HI + " 00:00:00")),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, params):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **params))


def test_calendar_columns(spark):
    days = ["2023-01-01", "2023-12-31", "2024-01-01", "2024-01-06", "2024-02-29", "2024-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        F.col("d").cast("timestamp_ntz").alias("created_time"))
    got = {r["std_dt"].isoformat(): (r["std_day"], r["std_week_ord"])
           for r in staging.with_calendar_columns(df).collect()}
    for d in days:
        day = dt.date.fromisoformat(d)
        assert got[d] == (int(day.strftime("%w")), int(day.strftime("%U")))


def test_unknown_feed_is_rejected_before_reading(spark):
    with pytest.raises(UnknownFeedError):
        staging.read_feed_range(spark, "/nonexistent", "trades", None, "2025-01-01", "2025-01-02")
    with pytest.raises(UnknownFeedError):
        staging.read_feed_range(spark, "/nonexistent", "cross", "GoldenCross", "2025-01-01", "2025-01-02")
    with pytest.raises(UnknownFeedError):
        staging.stage_day(spark, "/nonexistent", "/nonexistent", "2025-01-01", feed="trades")


def test_history_partitions_rerun_and_empty(spark):
    d = sf_dir("sf0.01")
    hist = sinks.new_work_dir(spark, "history")
    staging.stage_day(spark, d, hist, "2025-04-12")
    staging.stage_day(spark, d, hist, "2025-04-13")
    first = staging.read_history(spark, hist).groupBy("std_dt").count().collect()
    staging.stage_day(spark, d, hist, "2025-04-13")  # rerun
    staging.stage_day(spark, d, hist, "2031-01-01")  # a day without rows
    again = staging.read_history(spark, hist).groupBy("std_dt").count().collect()
    assert sorted(first) == sorted(again) and len(again) == 2
    expected = staging.run_stage_daily_signals(spark, d).count()
    assert staging.read_history(spark, hist).where("std_dt = date'2025-04-13'").count() == expected


def test_clean_and_quarantine_split(spark):
    d = sf_dir("odd")
    root = sinks.new_work_dir(spark, "split")
    staging.split_clean_and_quarantine(spark, tables.signal_log(spark, d), root + "/clean", root + "/quarantine")
    clean = spark.read.parquet(root + "/clean")
    quar = spark.read.parquet(root + "/quarantine")
    distinct = tables.signal_log(spark, d).select("doc_id").distinct().count()
    assert clean.count() + quar.count() == distinct
    assert clean.join(quar, "doc_id").count() == 0
    assert quar.count() > 0
