"""Alerts: bursts of a coin's signals, each reported once.

An alert is a run of a coin's signals of any type in which each comes less
than ``GAP_MINUTES`` after the one before.  Every micro-batch joins its own
signals into pieces of alerts and stores these under its batch id, so a batch
that is repeated replaces its pieces.  Alerts are the pieces of all batches,
joined by the same rule: a late document extends an alert, or joins two, in
whichever batch it arrives, and the table of alerts never has both the old and
the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe.functions import calendar as cal
from sigframe.functions.signals import typed_signals
from sigframe.sources import sinks
from sigframe.streaming.source import read_log_stream

GAP_MINUTES = 30
ALERT_SCHEMA = ("coin_code string, alert_start timestamp_ntz, alert_end timestamp_ntz, signals bigint, "
                "signal_types array<string>")
ALERT_COLUMNS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]


def _joined_within(pieces: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("alert_start", "alert_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    up_to_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = F.col("alert_start") < F.max("alert_end").over(before) + F.make_dt_interval(mins=F.lit(gap_minutes))
    numbered = pieces.withColumn("_first", (~F.coalesce(near, F.lit(False))).cast("int")).withColumn(
        "_alert", F.sum("_first").over(up_to_now))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("signal_types"))))
    return numbered.groupBy(*keys, "_alert").agg(
        F.min("alert_start").alias("alert_start"), F.max("alert_end").alias("alert_end"),
        F.sum("signals").alias("signals"), types.alias("signal_types")).drop("_alert")


def joined_alerts(pieces: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join pieces of alerts (``ALERT_COLUMNS``) that are less than ``gap_minutes`` apart.

    Pieces that begin in the same hour are joined first, so a busy coin's
    signals are spread over tasks and only a few pieces an hour meet in one.
    """
    hourly = pieces.withColumn("_hour", cal.slot_number(F.col("alert_start"), 60))
    return _joined_within(_joined_within(hourly, ["coin_code", "_hour"], gap_minutes), ["coin_code"], gap_minutes).select(
        *ALERT_COLUMNS)


def single_signals(log: DataFrame) -> DataFrame:
    """Each document as an alert of its own; those without type, market code or event time are left out."""
    time = F.col("created_time")
    return typed_signals(log).where("coin_code IS NOT NULL").select(
        "doc_id", "coin_code", time.alias("alert_start"), time.alias("alert_end"),
        F.lit(1).cast("bigint").alias("signals"), F.array("signal_type").alias("signal_types"))


def run_stream_signal_alerts(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what has landed since the last run and return all alerts, stored as ``{work_dir}/alerts``.

    Copies of a document may land at any time, so the stream remembers all document ids.
    """
    pieces = f"{work_dir}/alert-pieces"

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = joined_alerts(batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        sinks.write_partitions(rows, pieces, ["_batch"])

    (single_signals(read_log_stream(spark, source_dir, max_files_per_trigger)).dropDuplicates(["doc_id"])
     .writeStream.foreachBatch(store).option("checkpointLocation", f"{work_dir}/checkpoints/alerts")
     .trigger(availableNow=True).start().awaitTermination())
    sinks.replace_table(joined_alerts(sinks.read_table(spark, pieces, ALERT_SCHEMA)), f"{work_dir}/alerts")
    return sinks.read_table(spark, f"{work_dir}/alerts", ALERT_SCHEMA)
