"""Weekly per-coin lists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import typed_signals
from sigframe.operators import weekly
from sigframe.operators import weekly_sql as S
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, sf_dir

P = dict(label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT,
         lo=cal.previous_monday(defaults.WEEK_LABEL).isoformat())

CASES = [
    (weekly.run_weekly_vol, S.WEEKLY_VOL, P),
    (weekly.run_weekly_pumping, S.WEEKLY_PUMPING, P),
    (weekly.run_weekly_golden_cross, S.WEEKLY_GOLDEN_CROSS, P),
    (weekly.run_weekly_dead_cross, S.WEEKLY_DEAD_CROSS, P),
    (weekly.run_backfill_weekly_rollups, S.BACKFILL_WEEKLY_ROLLUPS,
     dict(first_label=defaults.BACKFILL_FIRST_LABEL, last_label=defaults.BACKFILL_LAST_LABEL)),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,params", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql, params):
    d = sf_dir(folder)
    assert_same_rows(run(spark, d), duck(d), render(sql, **params))


def _signals(spark, rows):
    schema = ("doc_id string, feed string, cross_type string, coin_code string, korea_name string, "
              "english_name string, created_time timestamp_ntz")
    data = [(f"d{i}", f, c, coin, "k" + coin if coin != "N" else None, "e" + coin, dt.datetime.fromisoformat(t))
            for i, (f, c, coin, t) in enumerate(rows)]
    return typed_signals(spark.createDataFrame(data, schema))


def test_lists_sorted_aligned_and_bounded(spark):
    # Made-up events of coin A: out-of-week edges, a repeated time and a null-name coin.
    rows = [("vol", None, "A", t) for t in
            ["2024-01-07 23:59:59", "2024-01-14 23:59:59", "2024-01-10 05:00", "2024-01-08 00:00",
             "2024-01-10 05:00", "2024-01-15 00:00"]]
    rows.append(("pumping", None, "N", "2024-01-09 10:00"))
    out = weekly.weekly_lists(_signals(spark, rows), "2024-01-15").collect()
    assert len(out) == 1
    r = out[0]
    assert r["signal_time_list"] == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 10, 5),
                                     dt.datetime(2024, 1, 10, 5), dt.datetime(2024, 1, 14, 23, 59, 59)]
    assert r["signal_day_list"] == [1, 3, 3, 0]


def test_non_monday_label_covers_longer_range(spark):
    rows = [("vol", None, "A", "2024-01-16 12:00"), ("vol", None, "A", "2024-01-08 00:00"),
            ("vol", None, "A", "2024-01-17 00:00")]
    r = weekly.weekly_lists(_signals(spark, rows), "2024-01-17").collect()[0]
    assert r["signal_time_list"] == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 16, 12)]


def test_ids_stable_and_distinct(spark):
    d = sf_dir("sf0.01")
    a = weekly.run_weekly_vol(spark, d)
    assert a.select("id").distinct().count() == a.count()
    b = weekly.run_weekly_vol(spark, d, loaded_at="2030-01-01 00:00:00")
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())


def test_backfill_matches_single_weeks(spark):
    d = sf_dir("sf0.01")
    sig = typed_signals(__import__("sigframe.sources.tables", fromlist=["x"]).signal_log(spark, d))
    back = weekly.weekly_lists_for_labels(sig, "2025-04-07", "2025-04-21")
    for label in ["2025-04-07", "2025-04-14", "2025-04-21"]:
        one = weekly.weekly_lists(sig, label)
        part = back.where(F.col("std_dt") == F.lit(label).cast("date"))
        assert sorted(one.collect()) == sorted(part.collect())
