"""Coin cross state as of a run date.

Every coin is classified by the order of its latest signals up to the end
of the run date:

* ``awaiting_golden_cross``: the latest dead cross is strictly later than
  the latest golden cross (both exist).
* ``golden_cross_state``: the golden-cross snapshot.  Its default rule,
  ``"superseded"``, selects the *same* coins as ``awaiting_golden_cross``
  and reports their latest golden-cross time (the snapshot the daily run has
  always stored); ``rule="active"`` selects coins whose golden cross is the
  later one.
* ``awaiting_pump`` / ``pumped_after_cross``: snapshot coins whose latest
  pump came strictly before / after their golden cross.  ``awaiting_pump``
  reads pumps only from the *floor date*, the date of the earliest golden
  cross in the snapshot, so one coin's result depends on the others.

All of these derive from one grouped aggregate per coin (latest golden,
dead and pump time), computed with map-side partial aggregation, so a hot
coin costs no more than any other and no join against the event log is
needed.  The floor is a scalar subquery over that per-coin table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, null_safe_key_match, typed_signals
from sigframe.sources import sinks, tables

RULES = ("superseded", "active")


def _check_rule(rule: str) -> None:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")


def signals_as_of(signals: DataFrame, run_date) -> DataFrame:
    """Typed signals with an event time before the end of ``run_date``."""
    return signals.where(F.col("created_time") < cal.next_day_start(run_date))


def coin_signal_state(signals: DataFrame, run_date) -> DataFrame:
    """Per coin, the latest golden cross, dead cross and pump as of ``run_date``.

    ``signals`` holds typed rows (``signal_type``, the coin triple,
    ``created_time``).  Repeated rows cannot change a maximum, so no
    deduplication is needed.  Columns: the triple, ``golden_time``,
    ``dead_time``, ``pump_time``.
    """
    t = F.col("created_time")
    typ = F.col("signal_type")
    return (
        signals_as_of(signals, run_date)
        .where(typ.isin("goldencross", "deadcross", "pumping"))
        .groupBy(*COIN_KEY)
        .agg(
            F.max(F.when(typ == "goldencross", t)).alias("golden_time"),
            F.max(F.when(typ == "deadcross", t)).alias("dead_time"),
            F.max(F.when(typ == "pumping", t)).alias("pump_time"),
        )
    )


def _awaiting(state: DataFrame, include_unmatched: bool = False) -> Column:
    strict = F.col("dead_time") > F.col("golden_time")
    if include_unmatched:
        return F.col("dead_time").isNotNull() & (F.col("golden_time").isNull() | strict)
    return F.coalesce(strict, F.lit(False))


def _in_snapshot(rule: str) -> Column:
    _check_rule(rule)
    if rule == "superseded":
        cond = F.col("dead_time") > F.col("golden_time")
    else:
        cond = F.col("golden_time") > F.col("dead_time")
    return F.coalesce(cond, F.lit(False))


def _stamped(df: DataFrame, run_date, loaded_at, *cols: str) -> DataFrame:
    out = [cal.date_lit(run_date).alias("std_dt"), *COIN_KEY, *cols]
    if loaded_at is not None:
        out.append(cal.ntz_lit(loaded_at).alias("loaded_at"))
    return df.select(*out)


def awaiting_golden_cross_from_state(state: DataFrame, run_date, loaded_at, include_unmatched=False) -> DataFrame:
    rows = state.where(_awaiting(state, include_unmatched)).withColumnRenamed("dead_time", "dead_cross_time")
    if include_unmatched:
        rows = rows.withColumnRenamed("golden_time", "golden_cross_time")
        return _stamped(rows, run_date, loaded_at, "dead_cross_time", "golden_cross_time")
    return _stamped(rows, run_date, loaded_at, "dead_cross_time")


def golden_cross_state_from_state(state: DataFrame, run_date, loaded_at, rule="superseded") -> DataFrame:
    rows = state.where(_in_snapshot(rule)).withColumnRenamed("golden_time", "golden_cross_time")
    return _stamped(rows, run_date, loaded_at, "golden_cross_time")


def floor_time(state: DataFrame, rule="superseded") -> Column:
    """Scalar subquery: the earliest latest-golden-cross of the snapshot."""
    return state.where(_in_snapshot(rule)).agg(F.min("golden_time")).scalar()


def awaiting_pump_from_state(state: DataFrame, run_date, loaded_at, rule="superseded", include_unmatched=False) -> DataFrame:
    # The latest pump since the floor date equals the latest pump overall
    # when that one falls on or after the floor date; otherwise there is
    # none since the floor.
    floor_dt = F.to_date(floor_time(state, rule))
    since_floor = F.when(F.to_date("pump_time") >= floor_dt, F.col("pump_time"))
    rows = state.where(_in_snapshot(rule)).withColumn("last_pumping_time", since_floor)
    before = F.col("last_pumping_time") < F.col("golden_time")
    keep = (F.col("last_pumping_time").isNull() | before) if include_unmatched else F.coalesce(before, F.lit(False))
    rows = rows.where(keep).withColumnRenamed("golden_time", "golden_cross_time")
    return _stamped(rows, run_date, loaded_at, "golden_cross_time", "last_pumping_time")


def pumped_after_cross_from_state(state: DataFrame, run_date, loaded_at, rule="superseded") -> DataFrame:
    rows = state.where(_in_snapshot(rule) & F.coalesce(F.col("pump_time") > F.col("golden_time"), F.lit(False)))
    rows = rows.withColumnRenamed("golden_time", "golden_cross_time").withColumnRenamed("pump_time", "pumping_time")
    return _stamped(rows, run_date, loaded_at, "golden_cross_time", "pumping_time")


def golden_cross_floor_from_state(state: DataFrame, run_date, rule="superseded") -> DataFrame:
    snap = state.where(_in_snapshot(rule))
    return (
        snap.agg(F.min("golden_time").alias("floor_time"), F.count(F.lit(1)).alias("coins"))
        .where(F.col("coins") > 0)
        .select(
            cal.date_lit(run_date).alias("std_dt"),
            "floor_time",
            F.to_date("floor_time").alias("floor_dt"),
            "coins",
        )
    )


# Operators over typed signals -------------------------------------------------


def awaiting_golden_cross(signals: DataFrame, run_date, loaded_at, include_unmatched: bool = False) -> DataFrame:
    """Coins waiting for a golden cross: latest dead cross after latest golden cross.

    With ``include_unmatched`` coins that never had a golden cross are kept
    too, and the golden time is reported (null for them).
    """
    return awaiting_golden_cross_from_state(coin_signal_state(signals, run_date), run_date, loaded_at, include_unmatched)


def golden_cross_state(signals: DataFrame, run_date, loaded_at, rule: str = "superseded") -> DataFrame:
    """The golden-cross snapshot with each coin's latest golden-cross time.

    ``rule="superseded"`` (the stored default) selects coins whose latest
    dead cross is later, the same coins as :func:`awaiting_golden_cross`;
    ``rule="active"`` selects coins whose latest golden cross is later.
    """
    return golden_cross_state_from_state(coin_signal_state(signals, run_date), run_date, loaded_at, rule)


def awaiting_pump(signals: DataFrame, run_date, loaded_at, rule: str = "superseded", include_unmatched: bool = False) -> DataFrame:
    """Snapshot coins whose latest pump since the floor date precedes their golden cross.

    The per-coin state feeds both the floor subquery and the rows; it is
    checkpointed (one row per coin) so the log is scanned once.
    """
    state = sinks.materialize(coin_signal_state(signals, run_date))
    return awaiting_pump_from_state(state, run_date, loaded_at, rule, include_unmatched)


def pumped_after_cross(signals: DataFrame, run_date, loaded_at, rule: str = "superseded") -> DataFrame:
    """Snapshot coins whose latest pump (not the first after the cross)
    came strictly after their golden cross."""
    return pumped_after_cross_from_state(coin_signal_state(signals, run_date), run_date, loaded_at, rule)


def golden_cross_floor(signals: DataFrame, run_date, rule: str = "superseded") -> DataFrame:
    """The floor of the snapshot: its earliest golden-cross time, that
    time's date and the number of snapshot coins; no row when it is empty."""
    return golden_cross_floor_from_state(coin_signal_state(signals, run_date), run_date, rule)


def sorted_by_cross_time(snapshot: DataFrame, time_col: str) -> DataFrame:
    """A snapshot in report order: cross time ascending, then the coin triple.

    Stored snapshots promise no order; sort only for presentation.
    """
    return snapshot.orderBy(F.col(time_col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in COIN_KEY])


# Snapshot names and their union layout, shared by the daily job and the backfill.
SNAPSHOTS = ("awaiting_golden_cross", "golden_cross_state", "awaiting_pump", "pumped_after_cross")


def snapshot_rows(state: DataFrame, run_date, loaded_at) -> DataFrame:
    """The four default snapshots of one run date in one long table.

    Columns: snapshot, std_dt, the triple, dead_cross_time,
    golden_cross_time, pump_time and, when ``loaded_at`` is given, loaded_at.
    """
    ts = "timestamp_ntz"
    null = F.lit(None).cast(ts)
    parts = [
        awaiting_golden_cross_from_state(state, run_date, None).select(
            F.lit("awaiting_golden_cross").alias("snapshot"), "std_dt", *COIN_KEY,
            "dead_cross_time", null.alias("golden_cross_time"), null.alias("pump_time")),
        golden_cross_state_from_state(state, run_date, None).select(
            F.lit("golden_cross_state").alias("snapshot"), "std_dt", *COIN_KEY,
            null.alias("dead_cross_time"), "golden_cross_time", null.alias("pump_time")),
        awaiting_pump_from_state(state, run_date, None).select(
            F.lit("awaiting_pump").alias("snapshot"), "std_dt", *COIN_KEY,
            null.alias("dead_cross_time"), "golden_cross_time", F.col("last_pumping_time").alias("pump_time")),
        pumped_after_cross_from_state(state, run_date, None).select(
            F.lit("pumped_after_cross").alias("snapshot"), "std_dt", *COIN_KEY,
            null.alias("dead_cross_time"), "golden_cross_time", F.col("pumping_time").alias("pump_time")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if loaded_at is not None:
        out = out.withColumn("loaded_at", cal.ntz_lit(loaded_at))
    return out


def awaiting_golden_cross_changes(signals: DataFrame, run_date) -> DataFrame:
    """Coins that started or stopped waiting for a golden cross since the
    previous day's run.

    Both days' maxima come out of one grouped aggregate, so no join between
    the two snapshots is needed.
    """
    d = cal.as_date(run_date)
    t = F.col("created_time")
    typ = F.col("signal_type")
    prev_end = cal.day_start(d)  # end of d - 1
    per_coin = (
        signals_as_of(signals, d)
        .where(typ.isin("goldencross", "deadcross"))
        .groupBy(*COIN_KEY)
        .agg(
            F.max(F.when((typ == "goldencross") & (t < prev_end), t)).alias("g0"),
            F.max(F.when((typ == "deadcross") & (t < prev_end), t)).alias("d0"),
            F.max(F.when(typ == "goldencross", t)).alias("g1"),
            F.max(F.when(typ == "deadcross", t)).alias("d1"),
        )
    )
    was = F.coalesce(F.col("d0") > F.col("g0"), F.lit(False))
    now = F.coalesce(F.col("d1") > F.col("g1"), F.lit(False))
    return per_coin.where(was != now).select(
        cal.date_lit(d).alias("std_dt"),
        *COIN_KEY,
        F.when(now, F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        F.when(now, F.col("d1")).otherwise(F.col("d0")).alias("dead_cross_time"),
    )


def latest_signal_per_coin(signals: DataFrame, run_date) -> DataFrame:
    """Latest event time and distinct-document count per signal type and coin."""
    return (
        signals_as_of(signals, run_date)
        .groupBy("signal_type", *COIN_KEY)
        .agg(F.max("created_time").alias("latest_time"), F.countDistinct("doc_id").alias("events"))
        .select(cal.date_lit(run_date).alias("std_dt"), "signal_type", *COIN_KEY, "latest_time", "events")
    )


def first_pump_after_golden_cross(signals: DataFrame, run_date) -> DataFrame:
    """For coins with an active golden cross, the first pump after it and
    the number of pumps since.

    The per-coin state is small (one row per coin); the pump side is joined
    to it by exact triple.  Adaptive execution broadcasts the state when its
    measured size allows and splits a hot coin's partition otherwise.
    """
    state = coin_signal_state(signals, run_date)
    active = state.where(_in_snapshot("active")).select(*COIN_KEY, F.col("golden_time"))
    pumps = signals_as_of(signals, run_date).where(F.col("signal_type") == "pumping").select(
        *COIN_KEY, "created_time", "doc_id")
    joined = pumps.join(active, null_safe_key_match(pumps, active), "inner").where(
        pumps["created_time"] > active["golden_time"])
    since = joined.groupBy(*[pumps[c] for c in COIN_KEY]).agg(
        F.min(pumps["created_time"]).alias("first_pump_time"),
        F.countDistinct(pumps["doc_id"]).alias("pumps_since"),
    )
    out = active.join(since, null_safe_key_match(active, since), "left")
    return out.select(
        cal.date_lit(run_date).alias("std_dt"),
        *[active[c] for c in COIN_KEY],
        active["golden_time"].alias("golden_cross_time"),
        since["first_pump_time"],
        F.coalesce(since["pumps_since"], F.lit(0)).cast("bigint").alias("pumps_since"),
    )


# Entry points over a table folder ----------------------------------------------


def log_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed signals of the raw log in ``folder``."""
    return typed_signals(tables.signal_log(spark, folder))


def stored_snapshot(snapshot: DataFrame, store: str | None) -> DataFrame:
    """Let ``snapshot`` replace the one at ``store``, unless it is empty, and return what is stored.

    Without a ``store`` the snapshot gets a fresh work folder.
    """
    store = store or sinks.new_work_dir(snapshot.sparkSession, "snapshot")
    sinks.replace_snapshot(snapshot, store)
    return sinks.read_table(snapshot.sparkSession, store, snapshot.schema)


def run_awaiting_golden_cross(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT, store=None):
    return stored_snapshot(awaiting_golden_cross(log_signals(spark, folder), run_date, loaded_at), store)


def run_awaiting_golden_cross_unmatched(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    return awaiting_golden_cross(log_signals(spark, folder), run_date, loaded_at, include_unmatched=True)


def run_golden_cross_state(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT, store=None):
    return stored_snapshot(golden_cross_state(log_signals(spark, folder), run_date, loaded_at), store)


def run_golden_cross_active(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    return golden_cross_state(log_signals(spark, folder), run_date, loaded_at, rule="active")


def run_awaiting_pump(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT, store=None):
    return stored_snapshot(awaiting_pump(log_signals(spark, folder), run_date, loaded_at), store)


def run_awaiting_pump_active(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    return awaiting_pump(log_signals(spark, folder), run_date, loaded_at, rule="active")


def run_awaiting_pump_unmatched(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    return awaiting_pump(log_signals(spark, folder), run_date, loaded_at, include_unmatched=True)


def run_pumped_after_cross(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT, store=None):
    return stored_snapshot(pumped_after_cross(log_signals(spark, folder), run_date, loaded_at), store)


def run_pumped_after_cross_active(spark, folder, run_date=defaults.RUN_DATE, loaded_at=defaults.DAILY_LOADED_AT):
    return pumped_after_cross(log_signals(spark, folder), run_date, loaded_at, rule="active")


def run_golden_cross_floor(spark, folder, run_date=defaults.RUN_DATE):
    return golden_cross_floor(log_signals(spark, folder), run_date)


def run_awaiting_golden_cross_changes(spark, folder, run_date=defaults.RUN_DATE):
    return awaiting_golden_cross_changes(log_signals(spark, folder), run_date)


def run_latest_signal_per_coin(spark, folder, run_date=defaults.RUN_DATE):
    return latest_signal_per_coin(log_signals(spark, folder), run_date)


def run_first_pump_after_golden_cross(spark, folder, run_date=defaults.RUN_DATE):
    return first_pump_after_golden_cross(log_signals(spark, folder), run_date)
