"""The weekly rollup run and its backfill.

Weekly records are written into ``{store}/weekly`` partitioned by week label
and signal type.  Each run replaces only the (label, type) partitions it
produces, so a rerun replaces a week, a type without events writes nothing
and leaves the other types alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigframe import defaults
from sigframe.functions.signals import typed_signals
from sigframe.operators import weekly
from sigframe.sources import sinks, tables

PARTITIONS = ["std_dt", "signal_type"]


def run_weekly_job(spark: SparkSession, log: DataFrame, store: str, label, loaded_at) -> DataFrame:
    """Roll the week before ``label`` up for all four types and write it."""
    lists = sinks.materialize(weekly.weekly_lists(typed_signals(log), label, loaded_at))
    sinks.write_partitions(lists, f"{store}/weekly", PARTITIONS)
    return lists


def run_weekly_backfill(spark: SparkSession, log: DataFrame, store: str, first_label, last_label) -> DataFrame:
    """Recompute and write every Monday week of a label range in one job."""
    lists = sinks.materialize(weekly.weekly_lists_for_labels(typed_signals(log), first_label, last_label))
    sinks.write_partitions(lists, f"{store}/weekly", PARTITIONS)
    return lists


def run_weekly_rollup_job(spark, folder, label=defaults.WEEK_LABEL, loaded_at=defaults.WEEKLY_LOADED_AT):
    """The weekly rollup over the raw log in ``folder``, writing into a fresh
    work folder under the session's shared checkpoint folder."""
    store = sinks.new_work_dir(spark, "weekly")
    return run_weekly_job(spark, tables.signal_log(spark, folder), store, label, loaded_at)
