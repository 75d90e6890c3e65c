"""Incrementally maintained per-coin signal state.

The daily snapshots need, per coin, the latest golden cross, dead cross and
pump with an event time before the end of the run date.  Recomputing that
from the whole log every day scans all of history.  On a log whose landings
are told apart (:func:`sigframe.sources.tables.land_signal_log`) the state of
a run date ``e`` is stored together with the landings it covers, and the state
of a later run date ``d`` is

    max(state_e, maxima of documents with created_time < d + 1 day
                  that landed since, or arrived on e + 1 day or later)

Every document with an event time before ``d + 1 day`` is covered: if its
landing is in ``state_e`` and it arrived before ``e + 1 day``, so is its event.
A document counts by when it landed, not by the arrival time it is stamped
with, so late ones enter the next state.  Maxima are idempotent: overlap is
harmless and reruns change nothing.  A log without landings is read whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, typed_signals
from sigframe.operators import state
from sigframe.sources import sinks, tables

STATE_COLUMNS = [*COIN_KEY, "golden_time", "dead_time", "pump_time"]


def state_path(store: str) -> str:
    return f"{store}/coin_state"


def previous_state_date(spark: SparkSession, store: str, run_date) -> dt.date | None:
    """Latest stored state date strictly before ``run_date`` (dates are tiny metadata)."""
    path = state_path(store)
    if not sinks.table_exists(spark, path):
        return None
    d = cal.as_date(run_date)
    row = spark.read.parquet(path).where(F.col("as_of") < cal.date_lit(d)).agg(F.max("as_of")).first()
    return row[0]


def landings_path(store: str) -> str:
    return f"{store}/coin_state_landings"


def update_coin_state(spark: SparkSession, log: DataFrame, store: str, run_date) -> DataFrame:
    """Compute, store and return the per-coin state as of ``run_date``.

    Columns: the triple, golden_time, dead_time, pump_time.
    """
    d = cal.as_date(run_date)
    told_apart = tables.LANDING_PARTITION in log.columns
    prev_date = previous_state_date(spark, store, d) if told_apart else None
    # Listed before the documents are read: a landing in between is read again next time.
    landings = sinks.materialize(log.select(tables.LANDING_PARTITION).distinct()) if told_apart else None
    if prev_date is None:
        current = state.coin_signal_state(typed_signals(log), d)
    else:
        prev = spark.read.parquet(state_path(store)).where(F.col("as_of") == cal.date_lit(prev_date))
        covered = spark.read.parquet(landings_path(store)).where(F.col("as_of") == cal.date_lit(prev_date))
        # Only what landed since the last run is listed, so that all other partitions are skipped.
        fresh = [row[0] for row in landings.join(covered, tables.LANDING_PARTITION, "left_anti").select(
            tables.LANDING_PARTITION).collect()]
        since = prev_date + dt.timedelta(days=1)
        new = log.where(F.col(tables.LANDING_PARTITION).isin(fresh)
                        | (F.col(tables.ARRIVAL_PARTITION) >= cal.date_lit(since)))
        delta = state.coin_signal_state(typed_signals(new), d)
        current = prev.select(*STATE_COLUMNS).unionByName(delta.select(*STATE_COLUMNS)).groupBy(*COIN_KEY).agg(
            *[F.max(c).alias(c) for c in ("golden_time", "dead_time", "pump_time")])
    current = sinks.materialize(current.select(*STATE_COLUMNS).withColumn("as_of", cal.date_lit(d)))
    if told_apart:
        sinks.write_partitions(landings.withColumn("as_of", cal.date_lit(d)), landings_path(store), ["as_of"])
        sinks.write_partitions(current, state_path(store), ["as_of"])
    return current.drop("as_of")
