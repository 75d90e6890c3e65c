"""Activity reporting over the signal log.

Counting rules shared by every report here: rows with a null event time
are ignored, repeated landings of one document count once, and the same
event landed under two document ids counts twice.  A coin is the exact
triple with null parts kept as values.

Distinct-document counts are computed by grouping on the report key plus
``doc_id`` first (collapsing copies map-side, hashing on ``doc_id`` so a hot
coin is spread over many tasks) and then counting, instead of one
``countDistinct`` per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, SIGNAL_TYPES, typed_signals
from sigframe.sources import tables



def _per_document(df: DataFrame, keys) -> DataFrame:
    """One row per report key and document (copies collapse)."""
    return df.groupBy(*keys, "doc_id").agg(F.min("created_time").alias("created_time"))


def signal_calendar(log: DataFrame) -> DataFrame:
    """One row per date between the log's first and last event date."""
    days = log.where(F.col("created_time").isNotNull()).select("doc_id", F.to_date("created_time").alias("std_dt"))
    counts = days.groupBy("std_dt").agg(F.countDistinct("doc_id").alias("events"))
    bounds = days.agg(F.min("std_dt").alias("lo"), F.max("std_dt").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("std_dt"))
    d = F.col("std_dt")
    return spine.join(counts, "std_dt", "left").select(
        d,
        cal.month_number(d).alias("std_mon"),
        cal.weekday_sunday0(d).alias("std_day"),
        cal.week_of_year_sunday(d).alias("std_week_ord"),
        cal.week_start_monday(d).alias("week_start"),
        cal.week_label_of(d).alias("week_label"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
    )


def daily_signal_counts(signals: DataFrame) -> DataFrame:
    """Documents and distinct coins per event date and signal type."""
    rows = signals.withColumn("event_dt", F.to_date("created_time"))
    per_doc = rows.groupBy("event_dt", "signal_type", "doc_id").agg(F.first(F.struct(*COIN_KEY)).alias("coin"))
    return per_doc.groupBy("event_dt", "signal_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("coin").alias("coins"))


def weekly_signal_counts(signals: DataFrame) -> DataFrame:
    """Documents per Monday week label, signal type and coin."""
    rows = signals.withColumn("week_label", cal.week_label_of(F.to_date("created_time")))
    return rows.groupBy("week_label", "signal_type", *COIN_KEY).agg(F.countDistinct("doc_id").alias("events"))


def coin_activity_summary(signals: DataFrame) -> DataFrame:
    """First and last signal and per-type document counts of every coin."""
    per_doc = _per_document(signals, [*COIN_KEY, "signal_type"])
    typ = F.col("signal_type")
    return per_doc.groupBy(*COIN_KEY).agg(
        F.min("created_time").alias("first_seen"),
        F.max("created_time").alias("last_seen"),
        F.count(F.when(typ == "vol", 1)).alias("vol_events"),
        F.count(F.when(typ == "pumping", 1)).alias("pumping_events"),
        F.count(F.when(typ == "goldencross", 1)).alias("golden_events"),
        F.count(F.when(typ == "deadcross", 1)).alias("dead_events"),
    )


def hourly_signal_profile(signals: DataFrame) -> DataFrame:
    """Documents per signal type, weekday and hour of day."""
    t = F.col("created_time")
    return signals.groupBy(
        "signal_type", cal.weekday_sunday0(t).alias("std_day"), F.hour(t).alias("hour")
    ).agg(F.countDistinct("doc_id").alias("events"))


def top_pumped_coins_weekly(log: DataFrame, top: int = 10) -> DataFrame:
    """Per week label, the ``top`` coins with the most pump documents.

    The rank filter on ``row_number`` lets Spark keep only the top rows per
    week inside each task before the shuffle (window group limit).
    """
    pumps = log.where((F.col("feed") == "pumping") & F.col("created_time").isNotNull())
    counts = pumps.withColumn("week_label", cal.week_label_of(F.to_date("created_time"))).groupBy(
        "week_label", *COIN_KEY).agg(F.countDistinct("doc_id").alias("events"))
    order = Window.partitionBy("week_label").orderBy(
        F.col("events").desc(), *[F.col(c).asc_nulls_first() for c in COIN_KEY])
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "week_label", "rank", *COIN_KEY, "events")


def week_over_week_signal_change(signals: DataFrame, first_label, last_label) -> DataFrame:
    """Per label in range, type and coin: this week's documents against last week's.

    Each weekly count is emitted twice, once as "this week" for its own label
    and once as "previous week" for the following label, then summed; no
    self-join of the counts is needed.
    """
    first, last = cal.date_lit(first_label), cal.date_lit(last_label)
    lo = cal.previous_monday(first_label) - dt.timedelta(days=7)
    counts = weekly_signal_counts(tables.arrived_on_or_after(signals, lo).where(
        (F.col("created_time") >= cal.day_start(lo))
        & (F.col("created_time") < cal.day_start(cal.as_date(last_label)))))
    both = counts.select(
        F.explode(F.array(
            F.struct(F.col("week_label").alias("label"), F.col("events").alias("cur"), F.lit(0).cast("bigint").alias("prev")),
            F.struct(F.date_add("week_label", 7).alias("label"), F.lit(0).cast("bigint").alias("cur"), F.col("events").alias("prev")),
        )).alias("x"), "signal_type", *COIN_KEY)
    both = both.select(F.col("x.label").alias("week_label"), "signal_type", *COIN_KEY,
                       F.col("x.cur").alias("cur"), F.col("x.prev").alias("prev"))
    both = both.where((F.col("week_label") >= first) & (F.col("week_label") <= last))
    return both.groupBy("week_label", "signal_type", *COIN_KEY).agg(
        F.sum("cur").cast("bigint").alias("events"), F.sum("prev").cast("bigint").alias("prev_events")
    ).withColumn("change", F.col("events") - F.col("prev_events"))


def coin_week_activity_matrix(signals: DataFrame) -> DataFrame:
    """Per week label and coin, the document count of each type side by side."""
    rows = signals.withColumn("week_label", cal.week_label_of(F.to_date("created_time")))
    per_doc = _per_document(rows, ["week_label", *COIN_KEY, "signal_type"])
    typ = F.col("signal_type")
    counts = [F.count(F.when(typ == t, 1)).alias(t) for t in SIGNAL_TYPES]
    out = per_doc.groupBy("week_label", *COIN_KEY).agg(*counts)
    return out.withColumn("total", sum(F.col(t) for t in SIGNAL_TYPES))


def approx_distinct_coins_daily(signals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct coins per event date and signal type (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    each estimate well within 10 % while the sketch per group stays a few
    kilobytes, so the aggregate is fully partial and never holds coin sets.
    """
    return signals.groupBy(F.to_date("created_time").alias("event_dt"), "signal_type").agg(
        F.approx_count_distinct(F.struct(*COIN_KEY), rsd).alias("approx_coins"))


def arrival_delay_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per feed.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``1 / accuracy`` of the documents.
    """
    docs = tables.distinct_documents(
        log.where(F.col("created_time").isNotNull()).select("doc_id", "feed", "created_time", "ingested_at"))
    delay = cal.seconds_between(F.col("created_time"), F.col("ingested_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy("feed").agg(F.count(F.lit(1)).alias("documents"), q.alias("q")).select(
        "feed", "documents",
        F.col("q")[0].alias("p50_delay_seconds"),
        F.col("q")[1].alias("p90_delay_seconds"),
        F.col("q")[2].alias("p99_delay_seconds"),
    )


# Entry points over a table folder ----------------------------------------------


def _signals(spark, folder):
    return typed_signals(tables.signal_log(spark, folder))


def run_signal_calendar(spark, folder):
    return signal_calendar(tables.signal_log(spark, folder))


def run_daily_signal_counts(spark, folder):
    return daily_signal_counts(_signals(spark, folder))


def run_weekly_signal_counts(spark, folder):
    return weekly_signal_counts(_signals(spark, folder))


def run_coin_activity_summary(spark, folder):
    return coin_activity_summary(_signals(spark, folder))


def run_hourly_signal_profile(spark, folder):
    return hourly_signal_profile(_signals(spark, folder))


def run_top_pumped_coins_weekly(spark, folder):
    return top_pumped_coins_weekly(tables.signal_log(spark, folder))


def run_week_over_week_signal_change(spark, folder, first_label=defaults.BACKFILL_FIRST_LABEL,
                                     last_label=defaults.BACKFILL_LAST_LABEL):
    return week_over_week_signal_change(_signals(spark, folder), first_label, last_label)


def run_coin_week_activity_matrix(spark, folder):
    return coin_week_activity_matrix(_signals(spark, folder))


def run_approx_distinct_coins_daily(spark, folder):
    return approx_distinct_coins_daily(_signals(spark, folder))


def run_arrival_delay_quantiles(spark, folder):
    return arrival_delay_quantiles(tables.signal_log(spark, folder))

