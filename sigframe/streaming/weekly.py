"""Continuous weekly rollup: per-coin lists of each Monday-to-Sunday week.

Rows are keyed by the label of their week (the Monday after it) and a week
is emitted once, complete, when arrivals have moved past its end plus the
lateness allowance, or when the input ends (see :mod:`closing`).  The lists
are the weekly rollup's: times ascending, weekdays aligned, copies of a
document counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, complete_key, typed_signals
from sigframe.operators import weekly
from sigframe.streaming.closing import PeriodCloser
from sigframe.streaming.source import read_log_stream

# Documents arrive up to about five months after their event time; the
# allowance covers that so a period is normally emitted once.
DEFAULT_LATENESS = dt.timedelta(days=180)


def week_rows(stream: DataFrame) -> DataFrame:
    rows = typed_signals(stream).where(complete_key())
    return rows.select("doc_id", "signal_type", *COIN_KEY, "created_time", "ingested_at",
                       cal.week_label_of(F.to_date("created_time")).alias("std_dt"))


def _reduce(rows: DataFrame) -> DataFrame:
    return weekly._lists(rows, F.col("std_dt"))


def week_closer(spark: SparkSession, root: str, lateness: dt.timedelta = DEFAULT_LATENESS) -> PeriodCloser:
    return PeriodCloser(spark, root, "std_dt", lambda label: dt.datetime.combine(label, dt.time()),
                        _reduce, lateness, output_partitions=["signal_type"])


def run_stream_weekly_signals(spark: SparkSession, source_dir: str, work_dir: str,
                              max_files_per_trigger: int | None = None,
                              lateness: dt.timedelta = DEFAULT_LATENESS, finish: bool = True) -> DataFrame:
    """Roll up everything landed under ``source_dir``; with ``finish`` the
    input counts as ended and every remaining week is emitted."""
    closer = week_closer(spark, f"{work_dir}/weeks", lateness)
    rows = week_rows(read_log_stream(spark, source_dir, max_files_per_trigger))
    query = (
        rows.writeStream.foreachBatch(closer.process_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoints/weekly")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if finish:
        closer.close_all()
    return closer.result(rows.schema).select(*weekly.LIST_COLUMNS)
