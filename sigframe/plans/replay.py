"""Replay of the exchange's trades through all jobs, after a change of detector rules.

From the trades come the signals, from these the staged history, the coin
states, the weekly lists, and the header, detail and mart tables of all weeks.
Every table is replaced as a whole, since new rules can leave a day or week
without any signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import record_id, typed_signals
from sigframe.operators import state, weekly
from sigframe.operators.detector import detect_signals
from sigframe.operators.names import coin_dimension_history
from sigframe.operators.prices import last_known
from sigframe.operators.staging import with_calendar_columns
from sigframe.plans.corrections import gathered_by_week, record_events, record_tables, with_record_id
from sigframe.plans.daily import snapshot_path
from sigframe.sources import sinks, tables

MART_COLUMNS = ("std_dt", "signal_type", "signal_time", "signal_dt", "signal_tm", "coin_cd", "kor_nm", "eng_nm")


def named_documents(signals: DataFrame, versions: DataFrame) -> DataFrame:
    """Detected signals as documents of the raw log, under the names their coin had at the time.

    ``versions`` is the history of coin names.  A signal from before its coin's
    first version has no names.
    """
    names = versions.select("coin_code", F.col("valid_from").alias("at"), F.lit(False).alias("fired"), "version",
                            F.struct("korea_name", "english_name").alias("names"))
    fired = signals.withColumns({"at": F.col("created_time"), "fired": F.lit(True)})
    rows = last_known(names.unionByName(fired, allowMissingColumns=True), "names", ["at", "fired", "version"], "known")
    documents = rows.where("fired").select(
        *signals.columns, "known.*", F.lit(None).cast("string").alias("payload"),
        F.col("created_time").alias("ingested_at"),
        record_id(F.col("coin_code"), F.col("signal_code"), F.col("created_time")).alias("doc_id"))
    return documents.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SIGNAL_LOG.fields])


def replay(spark: SparkSession, trades: DataFrame, log: DataFrame, store: str) -> DataFrame:
    """Rebuild every table under ``store`` from ``trades`` and return the signal-time mart of all weeks.

    ``log`` gives the coins' names only.  The snapshots are those of the last
    day with a signal.
    """
    def stored(rows: DataFrame, name: str, partition_by, gathered: bool = False) -> DataFrame:
        sinks.replace_table(rows, f"{store}/{name}", partition_by=partition_by, gathered=gathered)
        return spark.read.schema(rows.schema).parquet(f"{store}/{name}").select(*rows.columns)

    signals = stored(detect_signals(trades).withColumn("created_dt", F.to_date("created_time")),
                     "feeds", ["feed", "created_dt"]).drop("created_dt")
    documents = sinks.materialize(named_documents(signals, coin_dimension_history(log)))
    stored(with_calendar_columns(documents), "history", ["std_dt", "feed"])

    first, last = documents.agg(F.min(F.to_date("created_time")), F.max(F.to_date("created_time"))).first()
    run_date = last or cal.as_date("1970-01-01")  # without signals, every snapshot is empty on any day
    coin_state = sinks.materialize(state.coin_signal_state(typed_signals(documents), run_date))
    for name, snapshot in {
        "awaiting_golden_cross": state.awaiting_golden_cross_from_state,
        "golden_cross_state": state.golden_cross_state_from_state,
        "awaiting_pump": state.awaiting_pump_from_state,
        "pumped_after_cross": state.pumped_after_cross_from_state,
    }.items():
        sinks.replace_table(snapshot(coin_state, run_date, None), snapshot_path(store, name))

    first_label, last_label = (cal.week_label(day or run_date) for day in (first, last))
    stored(weekly.weekly_lists_for_labels(typed_signals(documents), first_label, last_label),
           "weekly", ["std_dt", "signal_type"])
    events = with_record_id(gathered_by_week(record_events(documents)))
    exported = {name: stored(rows, name, ["std_dt"], gathered=name != "week_info")
                for name, rows in record_tables(events).items()}
    return exported["week_signal_time"].select(*MART_COLUMNS)


def run_replay_from_trades(spark, folder, store=None):
    """Replay all trades into ``store``, a fresh work folder by default."""
    return replay(spark, tables.price_ticks(spark, folder), tables.signal_log(spark, folder),
                  store or sinks.new_work_dir(spark, "replay"))
