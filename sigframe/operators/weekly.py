"""Weekly per-coin signal lists.

A weekly record holds, for one signal type, week label and coin, every
event time of that week in ascending order plus the Sunday-0 weekday of
each time, as two aligned arrays.  A label is the Monday after its week; a
label on another weekday covers the 8 to 13 days from the Monday of the
week before.

Both lists come out of one aggregate over ``struct(time, weekday, doc_id)``
values, so they can never drift apart, and repeated landings of one
document collapse inside the same aggregate (copies are identical) instead
of needing a separate shuffle by ``doc_id``.  Lists are sorted per day and the
days joined, so no task sorts a busy coin's whole week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, complete_key, feeds_of, typed_signals, validate_signal_type, weekly_record_id
from sigframe.sources import sinks, tables

LIST_COLUMNS = ["id", "std_dt", "signal_type", *COIN_KEY, "signal_time_list", "signal_day_list"]


def week_range(label) -> tuple[dt.date, dt.date]:
    """The ``[first day, label)`` date range a week label covers."""
    return cal.previous_monday(label), cal.as_date(label)


def _events_between(signals: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return tables.arrived_on_or_after(signals, lo).where(
        (F.col("created_time") >= cal.day_start(lo)) & (F.col("created_time") < cal.day_start(hi)) & complete_key()
    )


def _lists(events: DataFrame, label_col, extra_keys=()) -> DataFrame:
    """Group events into aligned time and weekday lists per record."""
    item = F.struct(
        F.col("created_time").alias("t"),
        cal.weekday_sunday0(F.col("created_time")).alias("d"),
        F.col("doc_id").alias("doc"),
    )
    keys = [*extra_keys, "signal_type", *COIN_KEY]
    days = events.withColumn("std_dt", label_col).groupBy("std_dt", *keys, F.to_date("created_time").alias("day")).agg(
        F.array_sort(F.collect_set(item)).alias("items"))
    grouped = days.groupBy("std_dt", *keys).agg(
        F.array_sort(F.collect_list(F.struct("day", "items"))).alias("days")).withColumn(
        "items", F.flatten(F.transform("days", lambda x: x["items"])))
    return grouped.select(
        weekly_record_id(F.col("signal_type"), F.col("std_dt")).alias("id"),
        "std_dt",
        "signal_type",
        *COIN_KEY,
        F.transform("items", lambda x: x["t"]).alias("signal_time_list"),
        F.transform("items", lambda x: x["d"]).alias("signal_day_list"),
    )


def weekly_lists(signals: DataFrame, label, loaded_at=None, signal_types=None) -> DataFrame:
    """Weekly records of the week before ``label``.

    ``signals`` holds typed rows with ``doc_id``.  Rows with a null part of
    the coin triple are dropped.  ``signal_types`` restricts the output to
    some types; ``loaded_at`` adds the load time column.
    """
    lo, hi = week_range(label)
    events = _events_between(signals, lo, hi)
    if signal_types is not None:
        for t in signal_types:
            validate_signal_type(t)
        # The feed is a stored column, so this filter reaches the scan.
        if "feed" in events.columns:
            events = events.where(F.col("feed").isin(*feeds_of(signal_types)))
        events = events.where(F.col("signal_type").isin(*signal_types))
    out = _lists(events, cal.date_lit(label))
    if loaded_at is not None:
        out = out.withColumn("loaded_at", cal.ntz_lit(loaded_at))
    return out


def weekly_lists_for_labels(signals: DataFrame, first_label, last_label) -> DataFrame:
    """Weekly records of every Monday label in ``[first_label, last_label]``.

    Monday weeks do not overlap, so each event maps to exactly one label and
    the whole range is one aggregation, not one job per week.
    """
    first, last = cal.as_date(first_label), cal.as_date(last_label)
    if first.weekday() != 0 or last.weekday() != 0:
        raise ValueError("backfill labels must be Mondays")
    events = _events_between(signals, first - dt.timedelta(days=7), last)
    return _lists(events, cal.week_label_of(F.to_date("created_time")))


def sorted_by_list(records: DataFrame) -> DataFrame:
    """Weekly records in report order: by time list (element by element),
    then signal type and coin triple."""
    return records.orderBy("signal_time_list", "signal_type", *[F.col(c).asc_nulls_first() for c in COIN_KEY])


# Entry points over a table folder: one signal type each, or every label of a
# backfill range.


def _signals(spark: SparkSession, folder: str) -> DataFrame:
    return typed_signals(tables.signal_log(spark, folder))


def _stored(records):
    """Write records by label and type into a fresh work folder and return them as stored."""
    return sinks.written(records, sinks.new_work_dir(records.sparkSession, "weekly"), ["std_dt", "signal_type"])


def run_weekly_vol(spark, folder, label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT):
    return _stored(weekly_lists(_signals(spark, folder), label, loaded_at, ["vol"]))


def run_weekly_pumping(spark, folder, label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT):
    return _stored(weekly_lists(_signals(spark, folder), label, loaded_at, ["pumping"]))


def run_weekly_golden_cross(spark, folder, label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT):
    return _stored(weekly_lists(_signals(spark, folder), label, loaded_at, ["goldencross"]))


def run_weekly_dead_cross(spark, folder, label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT):
    return _stored(weekly_lists(_signals(spark, folder), label, loaded_at, ["deadcross"]))


def run_backfill_weekly_rollups(spark, folder, first_label=defaults.BACKFILL_FIRST_LABEL,
                                last_label=defaults.BACKFILL_LAST_LABEL):
    return _stored(weekly_lists_for_labels(_signals(spark, folder), first_label, last_label))
