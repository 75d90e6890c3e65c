"""Physical-plan properties the operators rely on at scale."""

import re

from sigframe import defaults
from sigframe.functions.signals import typed_signals
from sigframe.operators import export, sequences, state, weekly
from sigframe.sources import tables
from tests.helpers import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _signals(spark):
    return typed_signals(tables.signal_log(spark, sf_dir("sf0.01")))


def test_state_filter_reaches_scan_and_aggregates_partially(spark):
    df = state.awaiting_golden_cross(_signals(spark), defaults.RUN_DATE, defaults.DAILY_LOADED_AT)
    text = _formatted(df)
    assert "LessThan(created_time,2025-04-14T00:00)" in text
    assert re.search(r"ReadSchema: struct<feed:string,cross_type:string,coin_code:string,korea_name:string,"
                     r"english_name:string,created_time:timestamp_ntz>", text)
    assert "partial_max" in _plan(df)


def test_sequence_windows_are_partitioned_by_time_bucket(spark):
    plan = _plan(sequences.pump_latest_golden_asof(_signals(spark)))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows, plan
    # The event-level window is keyed by coin and bucket; only the per-bucket
    # summary window is keyed by coin alone.
    assert any("_b" in w for w in windows)
    event_exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("_b" in e for e in event_exchanges)


def test_weekly_lists_are_sorted_per_day_first(spark):
    lists = weekly.weekly_lists(_signals(spark), defaults.WEEK_LABEL, signal_types=["vol"])
    plan = _plan(lists)
    # From the top down: the days of a record meet after each has been built.
    records, days = re.findall(r"Exchange hashpartitioning\((.*)\), ENSURE", plan)
    assert days.count("#") == records.count("#") + 1
    # A plain comparison of the stored column, which the scan can apply.
    assert re.search(r"\(feed#\d+ = vol\)", lists._jdf.queryExecution().optimizedPlan().toString())


def test_global_numbering_moves_no_rows_to_one_partition(spark):
    folder = sf_dir("sf0.01")
    mart = export.week_signal_time_mart(tables.week_header(spark, folder), tables.week_time_dtl(spark, folder),
                                        defaults.ARCHIVE_LABEL)
    numbered = export.ordered_week_signal_time(
        tables.week_header(spark, folder), tables.week_time_dtl(spark, folder), defaults.ARCHIVE_LABEL)
    plan = _plan(numbered)
    assert "rangepartitioning" not in plan  # the sort ran before the checkpoint
    assert "BroadcastHashJoin" in plan  # only per-partition offsets are broadcast
    assert numbered.count() == mart.count()
