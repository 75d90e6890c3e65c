"""Backfill of the daily coin-state snapshots over a range of run dates.

Recomputing each run date separately would rescan the whole log once per
date.  Instead, per coin, the latest golden, dead and pump times are
accumulated over *days with events* (one row per coin and active day), and
each such state is spread over the run dates it stays valid for.  Only
coins in the default snapshot (latest dead cross after latest golden cross)
are spread, so the expansion is exactly the size of the output.  Each run
date's floor comes from a grouped minimum over that date's snapshot and
returns to the rows through a join whose small side has one row per run
date of the requested range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, typed_signals
from sigframe.operators.sequences import daily_cross_history
from sigframe.sources import sinks, tables


def daily_states(signals: DataFrame, first_date, last_date, day=None) -> DataFrame:
    """Per run date in range and coin of the default snapshot: golden, dead
    and pump times as of the end of that date.  ``day`` is the day from which
    an event counts (default: its event date)."""
    lo, hi = cal.as_date(first_date), cal.as_date(last_date)
    # One row per coin and active day; checkpointed because the floors and
    # the rows both read it.
    hist = sinks.materialize(
        daily_cross_history(signals, hi, day).where(F.col("dead_time") > F.col("golden_time")))
    start = F.greatest(F.col("day"), cal.date_lit(lo))
    stop = F.least(F.coalesce(F.date_sub("next_day", 1), cal.date_lit(hi)), cal.date_lit(hi))
    spread = hist.where(start <= stop).select(
        *COIN_KEY, "golden_time", "dead_time", "pump_time",
        F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 DAY"))).alias("std_dt"))
    return spread


def backfill_snapshots(signals: DataFrame, first_date, last_date) -> DataFrame:
    """The four default snapshots of every run date in ``[first_date, last_date]``.

    Columns: snapshot, std_dt, the triple, dead_cross_time,
    golden_cross_time, pump_time.
    """
    lo, hi = cal.as_date(first_date), cal.as_date(last_date)
    states = daily_states(signals, lo, hi)
    floors = states.groupBy("std_dt").agg(F.to_date(F.min("golden_time")).alias("floor_dt"))
    states = states.join(floors, "std_dt")
    ts = "timestamp_ntz"
    null = F.lit(None).cast(ts)
    g, d, p = F.col("golden_time"), F.col("dead_time"), F.col("pump_time")
    since_floor = F.when(F.to_date(p) >= F.col("floor_dt"), p)
    snaps = F.array(
        F.struct(F.lit("awaiting_golden_cross").alias("snapshot"), d.alias("dead_cross_time"),
                 null.alias("golden_cross_time"), null.alias("pump_time")),
        F.struct(F.lit("golden_cross_state").alias("snapshot"), null.alias("dead_cross_time"),
                 g.alias("golden_cross_time"), null.alias("pump_time")),
        F.when(since_floor < g, F.struct(
            F.lit("awaiting_pump").alias("snapshot"), null.alias("dead_cross_time"),
            g.alias("golden_cross_time"), since_floor.alias("pump_time"))),
        F.when(p > g, F.struct(
            F.lit("pumped_after_cross").alias("snapshot"), null.alias("dead_cross_time"),
            g.alias("golden_cross_time"), p.alias("pump_time"))),
    )
    rows = states.select("std_dt", *COIN_KEY, F.explode(F.filter(snaps, lambda s: s.isNotNull())).alias("s"))
    return rows.select(
        F.col("s.snapshot").alias("snapshot"), "std_dt", *COIN_KEY,
        F.col("s.dead_cross_time").alias("dead_cross_time"),
        F.col("s.golden_cross_time").alias("golden_cross_time"),
        F.col("s.pump_time").alias("pump_time"),
    )


def visible_day() -> Column:
    """First run date whose midnight run could see a document: the later of
    its event date and its arrival date."""
    return F.greatest(F.to_date("created_time"), F.to_date("ingested_at"))


def late_arrival_snapshot_drift(signals: DataFrame, first_date, last_date) -> DataFrame:
    """Per run date, coins whose awaiting-golden-cross membership as the
    midnight run saw it (documents arrived by then) differs from the
    membership computed from the complete log.

    ``change`` is ``missed`` (waiting in truth, not seen as waiting) or
    ``stale`` (seen as waiting, but later arrivals show it is not); the two
    dead-cross times are those of each view.  Both views come from the same
    per-coin day history, keyed once by event date and once by the day a
    document became visible.
    """
    key = ["std_dt", *COIN_KEY]
    truth = daily_states(signals, first_date, last_date).select(
        *key, F.col("dead_time").alias("dead_cross_time"), F.lit(True).alias("_in_truth"))
    seen = daily_states(signals, first_date, last_date, visible_day()).select(
        *[F.col(c).alias("s_" + c) for c in key], F.col("dead_time").alias("seen_dead_cross_time"))
    cond = F.col("std_dt") == F.col("s_std_dt")
    for c in COIN_KEY:
        cond = cond & F.col(c).eqNullSafe(F.col("s_" + c))
    both = truth.join(seen, cond, "full_outer")
    in_truth = F.col("_in_truth").isNotNull()
    in_seen = F.col("s_std_dt").isNotNull()
    return both.where(in_truth != in_seen).select(
        *[F.when(in_truth, F.col(c)).otherwise(F.col("s_" + c)).alias(c) for c in key],
        F.when(in_truth, F.lit("missed")).otherwise(F.lit("stale")).alias("change"),
        "dead_cross_time",
        "seen_dead_cross_time",
    )


def run_late_arrival_snapshot_drift(spark, folder, first_date=defaults.BACKFILL_FIRST_DATE,
                                    last_date=defaults.BACKFILL_LAST_DATE):
    return late_arrival_snapshot_drift(typed_signals(tables.signal_log(spark, folder)), first_date, last_date)


def run_backfill_signal_history(spark, folder, first_date=defaults.BACKFILL_FIRST_DATE,
                                last_date=defaults.BACKFILL_LAST_DATE):
    """The four default snapshots of every run date of the backfill range."""
    return backfill_snapshots(typed_signals(tables.signal_log(spark, folder)), first_date, last_date)


