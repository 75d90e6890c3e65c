"""The daily run: stage the day, then rebuild the four coin-state snapshots.

Order matters: the day is staged into the dated history first, and the
snapshots are computed only after that write has finished.  The per-coin
state (one row per coin) is maintained incrementally in
``{store}/coin_state`` (see :mod:`coin_state`), so a daily run reads the
documents that arrived since the previous run rather than all history,
and the four snapshots and the floor all read that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigframe import defaults
from sigframe.operators import staging, state
from sigframe.plans.coin_state import update_coin_state
from sigframe.sources import sinks, tables


def snapshot_path(store: str, name: str) -> str:
    return f"{store}/snapshots/{name}"


def run_daily_job(spark: SparkSession, log: DataFrame, store: str, run_date, loaded_at,
                  on_empty: str = "keep") -> DataFrame:
    """Run the daily job for ``run_date`` against the tables under ``store``.

    * ``{store}/history`` receives day ``run_date`` (partitions ``std_dt`` and
      ``feed``), replacing it on rerun; an empty day writes nothing.
    * ``{store}/snapshots/<name>`` is replaced by each snapshot; with
      ``on_empty="keep"`` an empty snapshot leaves the stored one in place.

    Returns the four snapshots of ``run_date`` in one long table.
    """
    staging.write_staged_day(staging.stage_daily_signals(log, run_date), f"{store}/history")
    coin_state = update_coin_state(spark, log, store, run_date)
    parts = {
        "awaiting_golden_cross": state.awaiting_golden_cross_from_state(coin_state, run_date, loaded_at),
        "golden_cross_state": state.golden_cross_state_from_state(coin_state, run_date, loaded_at),
        "awaiting_pump": state.awaiting_pump_from_state(coin_state, run_date, loaded_at),
        "pumped_after_cross": state.pumped_after_cross_from_state(coin_state, run_date, loaded_at),
    }
    for name, rows in parts.items():
        sinks.replace_snapshot(rows, snapshot_path(store, name), on_empty=on_empty)
    return state.snapshot_rows(coin_state, run_date, loaded_at)


def run_daily_signal_job(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    """The daily job over the raw log in ``folder``, writing into a fresh
    work folder under the session's shared checkpoint folder."""
    store = sinks.new_work_dir(spark, "daily")
    return run_daily_job(spark, tables.signal_log(spark, folder), store, run_date, loaded_at)
