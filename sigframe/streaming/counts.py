"""Streaming signal counts per 10-minute event-time window.

Windows start on whole 10-minute marks, matching the detector's polling
interval.  A day's counts are emitted once arrivals pass the end of the day
plus the lateness allowance (one day by default, so dashboards stay
current), and re-emitted whole whenever later documents for that day
arrive (see :mod:`closing`); distinct documents and coins are exact in
every emitted version, and the final state counts every document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.functions.signals import typed_signals
from sigframe.streaming.closing import PeriodCloser
from sigframe.streaming.source import read_log_stream

# Counts are amended when late documents arrive, so a short allowance keeps
# them current; raise it to trade freshness for fewer rewrites.
DEFAULT_LATENESS = dt.timedelta(days=1)
WINDOW_MINUTES = 10


def window_start(t: Column, minutes: int = WINDOW_MINUTES) -> Column:
    """Start of the ``minutes``-long window holding ``t``, on whole marks."""
    minute = F.minute(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                minute - minute % minutes, F.lit(0))


def count_rows(stream: DataFrame) -> DataFrame:
    rows = typed_signals(stream)
    return rows.select("doc_id", "signal_type", "coin_code", "created_time", "ingested_at",
                       F.to_date("created_time").alias("event_dt"))


def window_counts(rows: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    start = window_start(F.col("created_time"), minutes)
    return rows.groupBy("event_dt", start.alias("window_start"), "signal_type").agg(
        F.countDistinct("doc_id").alias("events"), F.countDistinct("coin_code").alias("coins")
    ).withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES"))


def run_stream_signal_counts(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int | None = None,
                             lateness: dt.timedelta = DEFAULT_LATENESS, finish: bool = True) -> DataFrame:
    closer = PeriodCloser(spark, f"{work_dir}/days", "event_dt",
                          lambda d: dt.datetime.combine(d + dt.timedelta(days=1), dt.time()),
                          window_counts, lateness)
    rows = count_rows(read_log_stream(spark, source_dir, max_files_per_trigger))
    query = (
        rows.writeStream.foreachBatch(closer.process_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoints/counts")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if finish:
        closer.close_all()
    return closer.result(rows.schema).select("window_start", "window_end", "signal_type", "events", "coins")
