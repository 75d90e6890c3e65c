"""Corrections of exported weeks, and the replay of trades through all jobs."""

import datetime as dt

import pytest

from sigframe import schemas
from sigframe.functions import calendar as cal
from sigframe.plans import corrections, plans_sql, replay
from sigframe.sources import sinks
from tests.helpers import assert_same_rows, duck, rows_of_df, sf_dir

TABLES = ("week_info", "week_time_dtl", "week_day_dtl", "week_signal_time", "week_signal_day")
DAY = 1_440


def stored_rows(spark, store):
    return {name: rows_of_df(spark.read.parquet(f"{store}/{name}")) for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_match_reference_sql_and_complete_the_tables(spark, folder):
    d, store = sf_dir(folder), sinks.new_work_dir(spark, "corrections-test")
    assert_same_rows(corrections.run_weekly_mart_corrections(spark, d, store), duck(d), plans_sql.WEEKLY_MART_CORRECTIONS)
    events = corrections.with_record_id(corrections.record_events(
        spark.read.schema(schemas.SIGNAL_LOG).parquet(f"{d}/signal_log.parquet")))
    for name, rows in corrections.record_tables(events).items():
        assert rows_of_df(spark.read.parquet(f"{store}/{name}").select(*rows.columns)) == rows_of_df(rows)


def test_lacking_rows_count_repeats_and_nulls(spark):
    schema = "std_dt string, id string, v int"
    wanted = spark.createDataFrame([("d", "a", 1)] * 3 + [("d", "a", None)] * 2 + [("d", "b", 1)], schema)
    present = spark.createDataFrame([("d", "a", 1), ("d", "a", None), ("d", "b", 1), ("d", "b", 1), ("d", "c", 1)], schema)
    found = sorted(map(tuple, corrections.rows_lacking(wanted, present).collect()), key=str)
    assert found == [("d", "a", 1), ("d", "a", 1), ("d", "a", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_reference_sql(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(replay.run_replay_from_trades(spark, d), duck(d), plans_sql.REPLAYED_TIME_MART, replay.MART_COLUMNS)


def test_week_label_of_a_day():
    assert [cal.week_label(d).isoformat() for d in ("2025-03-03", "2025-03-09", "2025-03-10")] == [
        "2025-03-10", "2025-03-10", "2025-03-17"]
