"""Per-coin event sequences: as-of lookups, next-event lookups, gaps and
state transitions.

A window partitioned by coin alone would put a hot coin (a third of the log
is possible) into one task.  These operators therefore work in two levels:

1. Events are windowed within (coin, time bucket), an hour by default, which
   answers every lookup whose partner lies in the same bucket.
2. A per-(coin, bucket) summary, one row per busy bucket, is windowed per
   coin to carry the nearest earlier or later bucket's value across bucket
   boundaries, and joined back on (coin, bucket).

Only running frames (``unboundedPreceding`` to the current row) are used,
which Spark evaluates in one pass; a frame reaching ``unboundedFollowing``
is avoided by ordering descending instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, null_safe_key_match, typed_signals
from sigframe.sources import sinks, tables

DEFAULT_BUCKET = "hour"


BUCKET_UNITS = ("minute", "hour", "day", "year", "balanced")
# Pieces per coin in balanced mode: quantile cut points of its event times.
BALANCED_PIECES = 64


def _bucket(t: Column, unit: str) -> Column:
    """Integer id of the time bucket holding ``t``, increasing with time.

    Built from calendar fields of the wall-clock value, so unlike
    ``date_trunc`` it never passes through the session time zone.
    """
    day = F.unix_date(F.to_date(t)).cast("bigint")
    if unit == "minute":
        return day * 1440 + F.hour(t) * 60 + F.minute(t)
    if unit == "hour":
        return day * 24 + F.hour(t)
    if unit == "day":
        return day
    if unit == "year":
        return F.year(t).cast("bigint")
    raise ValueError(f"bucket must be one of {BUCKET_UNITS}")


def _epoch_seconds(t: Column) -> Column:
    return cal.seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def _with_bucket(events: DataFrame, unit: str) -> DataFrame:
    """Add ``_b`` to events (the triple and ``created_time``).

    ``"balanced"`` cuts each coin's timeline at approximate quantiles of its
    own event times, so a coin with a burst gets many short pieces and a
    quiet coin one; equal times always share a piece.  The cut points are a
    partially aggregated per-coin table, checkpointed so every branch of the
    plan sees the same pieces.
    """
    if unit != "balanced":
        return events.withColumn("_b", _bucket(F.col("created_time"), unit))
    fractions = [i / BALANCED_PIECES for i in range(1, BALANCED_PIECES)]
    cuts = events.groupBy(*[F.col(c).alias("_c_" + c) for c in COIN_KEY]).agg(
        F.array_distinct(F.percentile_approx(_epoch_seconds(F.col("created_time")), fractions, 1000)).alias("_cuts"))
    cuts = sinks.materialize(cuts)
    cond = None
    for c in COIN_KEY:
        term = F.col(c).eqNullSafe(F.col("_c_" + c))
        cond = term if cond is None else cond & term
    x = _epoch_seconds(F.col("created_time"))
    joined = events.join(cuts, cond, "left")
    return joined.withColumn("_b", F.size(F.filter("_cuts", lambda b: b <= x)).cast("bigint")).drop(
        "_cuts", *["_c_" + c for c in COIN_KEY])


def _join_bucket_summary(rows: DataFrame, summary: DataFrame, keys) -> DataFrame:
    cond = null_safe_key_match(rows, summary, keys)
    return rows.join(summary, cond, "left").select(rows["*"], *[summary[c] for c in summary.columns if c not in keys])


def pump_latest_golden_asof(signals: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For each pump document, the coin's latest golden cross at or before it."""
    pumps = tables.distinct_documents(
        signals.where(F.col("signal_type") == "pumping").select("doc_id", *COIN_KEY, "created_time"))
    goldens = signals.where(F.col("signal_type") == "goldencross").select(*COIN_KEY, "created_time")
    events = pumps.select(F.col("doc_id"), *COIN_KEY, "created_time", F.lit(1).alias("kind")).unionByName(
        goldens.select(F.lit(None).cast("string").alias("doc_id"), *COIN_KEY, "created_time", F.lit(0).alias("kind")))
    events = _with_bucket(events, bucket)
    golden_t = F.when(F.col("kind") == 0, F.col("created_time"))
    # Goldens sort before pumps at equal times, so "at or before" includes ties.
    within = Window.partitionBy(*COIN_KEY, "_b").orderBy("created_time", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("_in_bucket", F.max(golden_t).over(within))
    summary = events.groupBy(*COIN_KEY, "_b").agg(F.max(golden_t).alias("_bucket_golden"))
    earlier = Window.partitionBy(*COIN_KEY).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*COIN_KEY, "_b", F.max("_bucket_golden").over(earlier).alias("_before"))
    rows = events.where(F.col("kind") == 1)
    rows = _join_bucket_summary(rows, summary, [*COIN_KEY, "_b"])
    golden = F.coalesce(F.col("_in_bucket"), F.col("_before"))
    return rows.select(
        "doc_id", *COIN_KEY,
        F.col("created_time").alias("pump_time"),
        golden.alias("golden_time"),
        cal.whole_seconds_between(golden, F.col("created_time")).alias("lag_seconds"),
    )


def next_after(anchors: DataFrame, targets: DataFrame, target_types, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For each anchor row, the earliest target time of each type strictly
    after it, for the same coin.

    ``anchors`` has ``doc_id``, the triple and ``created_time``; ``targets``
    has the triple, ``created_time`` and ``signal_type``.  Returns the anchor
    rows with one ``next_<type>`` column per target type.
    """
    events = anchors.select("doc_id", *COIN_KEY, "created_time", F.lit(None).cast("string").alias("_type"),
                            F.lit(0).alias("kind")).unionByName(
        targets.where(F.col("signal_type").isin(*target_types)).select(
            F.lit(None).cast("string").alias("doc_id"), *COIN_KEY, "created_time",
            F.col("signal_type").alias("_type"), F.lit(1).alias("kind")))
    events = _with_bucket(events, bucket)
    # Walk each bucket backwards in time; at equal times anchors come first,
    # so a target tied with an anchor is not "after" it.
    within = Window.partitionBy(*COIN_KEY, "_b").orderBy(F.col("created_time").desc(), "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(*COIN_KEY).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums, afters, outs = [], [], []
    for t in target_types:
        t_time = F.when((F.col("kind") == 1) & (F.col("_type") == t), F.col("created_time"))
        events = events.withColumn(f"_in_{t}", F.min(t_time).over(within))
        sums.append(F.min(t_time).alias(f"_bucket_{t}"))
        afters.append(F.min(f"_bucket_{t}").over(later).alias(f"_after_{t}"))
        outs.append(F.coalesce(F.col(f"_in_{t}"), F.col(f"_after_{t}")).alias(f"next_{t}"))
    summary = events.groupBy(*COIN_KEY, "_b").agg(*sums).select(*COIN_KEY, "_b", *afters)
    rows = _join_bucket_summary(events.where(F.col("kind") == 0), summary, [*COIN_KEY, "_b"])
    return rows.select("doc_id", *COIN_KEY, "created_time", *outs)


def _golden_documents(signals: DataFrame) -> DataFrame:
    return tables.distinct_documents(
        signals.where(F.col("signal_type") == "goldencross").select("doc_id", *COIN_KEY, "created_time"))


def cross_cycle_durations(signals: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """For each golden-cross document, the next dead cross strictly after it."""
    rows = next_after(_golden_documents(signals), signals, ["deadcross"], bucket)
    dead = F.col("next_deadcross")
    return rows.select(
        F.col("doc_id").alias("golden_doc_id"), *COIN_KEY,
        F.col("created_time").alias("golden_time"),
        dead.alias("dead_time"),
        cal.whole_seconds_between(F.col("created_time"), dead).alias("duration_seconds"),
    )


def golden_cross_follow_through(signals: DataFrame, within_hours: int = 24,
                                bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """How often a golden cross was followed by a pump before the next dead cross.

    Per week label of the golden cross: golden_crosses (documents);
    followed_by_pump, those whose next pump came strictly after the cross
    and before the coin's next dead cross (or with no dead cross since);
    followed_within_window, those whose pump also came within
    ``within_hours``; mean_lag_seconds, the mean time from cross to that
    pump over the followed ones (null when none).
    """
    rows = next_after(_golden_documents(signals), signals, ["pumping", "deadcross"], bucket)
    pump, dead = F.col("next_pumping"), F.col("next_deadcross")
    lag = cal.seconds_between(F.col("created_time"), pump)
    followed = pump.isNotNull() & (dead.isNull() | (pump < dead))
    return rows.withColumn("week_label", cal.week_label_of(F.to_date("created_time"))).groupBy("week_label").agg(
        F.count(F.lit(1)).alias("golden_crosses"),
        F.count(F.when(followed, 1)).alias("followed_by_pump"),
        F.count(F.when(followed & (lag <= within_hours * 3600), 1)).alias("followed_within_window"),
        F.avg(F.when(followed, lag)).alias("mean_lag_seconds"),
    )


def signal_gap_stats(signals: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Gaps between consecutive documents of each coin and signal type.

    The mean gap telescopes to (last - first) / (events - 1); minimum and
    maximum combine the gaps inside each bucket with the gaps across bucket
    boundaries.
    """
    docs = tables.distinct_documents(signals.select("doc_id", "signal_type", *COIN_KEY, "created_time"))
    keys = [*COIN_KEY, "signal_type"]
    docs = _with_bucket(docs, bucket)
    order = Window.partitionBy(*keys, "_b").orderBy("created_time")
    gap = cal.seconds_between(F.lag("created_time").over(order), F.col("created_time"))
    per_bucket = docs.withColumn("_gap", gap).groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_time").alias("_first"),
        F.max("created_time").alias("_last"),
        F.min("_gap").alias("_min"),
        F.max("_gap").alias("_max"),
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    boundary = cal.seconds_between(F.lag("_last").over(across), F.col("_first"))
    per_bucket = per_bucket.withColumn("_boundary", boundary)
    out = per_bucket.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.min(F.least("_min", "_boundary")).alias("min_gap_seconds"),
        F.max(F.greatest("_max", "_boundary")).alias("max_gap_seconds"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    mean = F.when(F.col("events") > 1, cal.seconds_between(F.col("_first"), F.col("_last")) / (F.col("events") - 1))
    return out.select(*COIN_KEY, "signal_type", "events", "min_gap_seconds", "max_gap_seconds",
                      mean.alias("mean_gap_seconds"))


STATES = ("none", "golden_only", "dead_only", "awaiting", "active", "tied")


def cross_state(golden: Column, dead: Column) -> Column:
    """Cross state from the latest golden and dead cross times."""
    return (
        F.when(golden.isNull() & dead.isNull(), F.lit("none"))
        .when(dead.isNull(), F.lit("golden_only"))
        .when(golden.isNull(), F.lit("dead_only"))
        .when(dead > golden, F.lit("awaiting"))
        .when(golden > dead, F.lit("active"))
        .otherwise(F.lit("tied"))
    )


def daily_cross_history(signals: DataFrame, last_date, day: Column | None = None) -> DataFrame:
    """Per coin and day with cross events (up to ``last_date``), the latest
    golden and dead cross as of the end of that day, and the next such day.

    ``day`` is the day from which an event counts, by default its event
    date; the arrival-aware views pass the day the event became visible.
    One row per coin and active day: the window per coin spans days, not
    events, so a hot coin holds at most one row per calendar day.
    """
    t, typ = F.col("created_time"), F.col("signal_type")
    day = F.to_date(t) if day is None else day
    daily = (
        signals.where((t < cal.next_day_start(last_date)) & (day <= cal.date_lit(last_date))
                      & typ.isin("goldencross", "deadcross", "pumping"))
        .groupBy(*COIN_KEY, day.alias("day"))
        .agg(
            F.max(F.when(typ == "goldencross", t)).alias("g_day"),
            F.max(F.when(typ == "deadcross", t)).alias("d_day"),
            F.max(F.when(typ == "pumping", t)).alias("p_day"),
        )
    )
    upto = Window.partitionBy(*COIN_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy(*COIN_KEY).orderBy("day")
    return daily.select(
        *COIN_KEY, "day",
        F.max("g_day").over(upto).alias("golden_time"),
        F.max("d_day").over(upto).alias("dead_time"),
        F.max("p_day").over(upto).alias("pump_time"),
        F.lead("day").over(nxt).alias("next_day"),
    )


def cross_state_transitions(signals: DataFrame, first_date, last_date) -> DataFrame:
    """Each change of a coin's cross state between consecutive days in range.

    A state can only change on a day with a cross event, so only those days
    are examined; earlier history folds into the state before the range.
    """
    crosses = signals.where(F.col("signal_type").isin("goldencross", "deadcross"))
    hist = daily_cross_history(crosses, last_date)
    prev = Window.partitionBy(*COIN_KEY).orderBy("day")
    state = cross_state(F.col("golden_time"), F.col("dead_time"))
    rows = hist.withColumn("to_state", state).withColumn(
        "from_state", F.coalesce(F.lag("to_state").over(prev), F.lit("none")))
    return rows.where(
        (F.col("day") >= cal.date_lit(first_date)) & (F.col("to_state") != F.col("from_state"))
    ).select(F.col("day").alias("std_dt"), *COIN_KEY, "from_state", "to_state")


# Entry points over a table folder ----------------------------------------------


def _signals(spark, folder):
    return typed_signals(tables.signal_log(spark, folder))


def run_pump_latest_golden_asof(spark, folder):
    return pump_latest_golden_asof(_signals(spark, folder))


def run_cross_cycle_durations(spark, folder):
    return cross_cycle_durations(_signals(spark, folder))


def run_golden_cross_follow_through(spark, folder):
    return golden_cross_follow_through(_signals(spark, folder))


def run_signal_gap_stats(spark, folder):
    return signal_gap_stats(_signals(spark, folder))


def run_cross_state_transitions(spark, folder, first_date=defaults.BACKFILL_FIRST_DATE,
                                last_date=defaults.BACKFILL_LAST_DATE):
    return cross_state_transitions(_signals(spark, folder), first_date, last_date)
