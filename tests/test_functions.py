"""Calendar functions, scans of other formats and report ordering."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from sigframe import schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import typed_signals
from sigframe.operators import state, weekly
from sigframe.sources import sinks, tables
from tests.helpers import sf_dir


def test_business_time_shift(spark):
    assert cal.business_run_date(dt.datetime(2023, 2, 1, 15)) == dt.datetime(2023, 2, 2)
    assert cal.business_week_label(dt.datetime(2023, 1, 29, 15, 5)) == dt.datetime(2023, 2, 6, 0, 5)
    df = spark.createDataFrame([("2023-02-01 15:00:00",)], "t string").select(
        cal.business_time(F.col("t").cast("timestamp_ntz")).alias("k"))
    assert df.first()["k"] == dt.datetime(2023, 2, 2)


def test_previous_monday_and_labels(spark):
    assert cal.previous_monday("2024-01-15") == dt.date(2024, 1, 8)
    assert cal.previous_monday("2024-01-17") == dt.date(2024, 1, 8)
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (8, 14, 15)], "d date")
    labels = [r[0] for r in df.select(cal.week_label_of(F.col("d"))).collect()]
    assert labels == [dt.date(2024, 1, 15), dt.date(2024, 1, 15), dt.date(2024, 1, 22)]


def test_seconds_between_is_exact_across_dst_gaps(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = spark.createDataFrame([("2025-03-09 01:30:00.5", "2025-03-09 02:30:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    r = df.select(cal.seconds_between(F.col("a"), F.col("b")).alias("s"),
                  cal.whole_seconds_between(F.col("b"), F.col("a")).alias("w"),
                  cal.time_of_day(F.col("b")).alias("tm")).first()
    assert (r.s, r.w, r.tm) == (3599.5, -3600, "02:30:00")


def test_scan_json_lines_with_declared_schema(spark):
    folder = sinks.new_work_dir(spark, "json").removeprefix("file:")
    os.makedirs(folder)
    # A made-up document for the test.
    doc = {"doc_id": "x1", "feed": "cross", "cross_type": "deadcross", "coin_code": "KRW-A",
           "korea_name": "가", "english_name": "A", "created_time": "2025-04-13 10:00:00",
           "ingested_at": "2025-04-13 10:05:00", "extra": 1}
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write(json.dumps(doc, ensure_ascii=False) + "\n")
    df = tables.scan(spark, folder, schemas.SIGNAL_LOG, fmt="json", timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    row = typed_signals(df).first()
    assert row.signal_type == "deadcross" and row.created_time == dt.datetime(2025, 4, 13, 10)


def test_report_orders(spark):
    sig = typed_signals(tables.signal_log(spark, sf_dir("sf0.01")))
    snap = state.sorted_by_cross_time(state.awaiting_golden_cross(sig, "2025-04-13", None), "dead_cross_time")
    times = [r.dead_cross_time for r in snap.collect()]
    assert times == sorted(times) and len(times) > 1
    lists = [r.signal_time_list for r in weekly.sorted_by_list(weekly.weekly_lists(sig, "2025-04-14")).collect()]
    assert lists == sorted(lists)


def test_reading_a_landed_log_leaves_the_declared_schema_alone(spark):
    before = list(schemas.SIGNAL_LOG.fieldNames())
    tables.read_landed_log(spark, sf_dir("sf0.001") + "/signal_log.parquet")
    assert list(schemas.SIGNAL_LOG.fieldNames()) == before


def test_feed_validation():
    import pytest as _pytest

    from sigframe.functions.signals import UnknownFeedError, validate_feed

    validate_feed("pumping")
    validate_feed("cross", "deadcross")
    for args in [("trades", None), ("cross", None), ("cross", "Deadcross"), ("vol", "goldencross")]:
        with _pytest.raises(UnknownFeedError):
            validate_feed(*args)


def test_record_ids_separate_parts_and_nulls(spark):
    from sigframe.functions.signals import record_id

    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("ab", "c")]
    df = spark.createDataFrame(rows, "a string, b string").select(record_id(F.col("a"), F.col("b")).alias("id"))
    ids = [r.id for r in df.collect()]
    assert ids[0] == ids[4]
    assert len(set(ids[:4])) == 4
