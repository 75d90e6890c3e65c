"""Nightly staging that catches up on missed nights and restages late days.

A run takes place at midnight and sees the documents that arrived before it.
It stages the event day just ended, and once more every earlier day that has
got documents since.  Each staged document is stamped with the run that took
it in, so the history as it stood after any run can be read at any time.

The store keeps a ledger of finished runs.  All missing runs are made up for
in one pass over the documents that arrived since the last finished one: only
partitions with new documents are read and replaced, and the ledger is written
last.  A job that stops halfway is simply started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import defaults, schemas
from sigframe.functions import calendar as cal
from sigframe.operators.staging import with_calendar_columns
from sigframe.sources import sinks, tables

PARTITIONS = ["std_dt", "feed"]
HISTORY_COLUMNS = ("doc_id", "staged_at", *schemas.CALENDAR_COLUMNS, *schemas.STAGED_LOG_COLUMNS)
LEDGER = T.StructType([T.StructField("run_at", T.TimestampNTZType())])


def staging_run(first_run) -> Column:
    """The midnight at which a document is staged: the first one after its arrival and the end of its event day."""
    closed = F.greatest(F.to_date("ingested_at"), F.to_date("created_time"))
    return F.greatest(F.date_add(closed, 1).cast("timestamp_ntz"), cal.ntz_lit(first_run))


def finished_runs(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_table(spark, f"{store}/runs", LEDGER)


def read_staged(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    return sinks.read_table(spark, f"{store}/history", schema).select(*HISTORY_COLUMNS)


def catch_up(spark: SparkSession, log: DataFrame, store: str, first_run, last_run) -> DataFrame:
    """Make up for all runs from ``first_run`` to ``last_run`` that the ledger at ``store`` doesn't list.

    Returns the history, one row per document.  Documents without an event
    time are never staged.  With nothing to make up for, nothing is written.
    """
    first, last = cal.as_datetime(first_run), cal.as_datetime(last_run)
    done = {row.run_at for row in finished_runs(spark, store).collect()}
    nights = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    missing = [night for night in nights if night not in done]
    # A run stages nothing that an earlier one has seen, so documents are new from the first missing run on.
    since = missing[0] if missing else last + dt.timedelta(days=1)
    arrived = tables.arrived_on_or_after(log, since.date() - dt.timedelta(days=1)) if since > first else log
    staged_at = F.col("staged_at")
    new = tables.distinct_documents(arrived.where("created_time IS NOT NULL").withColumn(
        "staged_at", staging_run(first)).where((staged_at >= cal.ntz_lit(since)) & (staged_at <= cal.ntz_lit(last))))
    new = with_calendar_columns(new).select(*HISTORY_COLUMNS)
    if not missing:
        return read_staged(spark, store, new.schema)
    if sinks.table_exists(spark, f"{store}/history"):
        new = sinks.materialize(new)
        stale = new.select(*PARTITIONS).distinct()
        kept = read_staged(spark, store, new.schema).join(stale, PARTITIONS, "left_semi").select(*HISTORY_COLUMNS)
        # A run that stopped after writing some partitions finds its own documents there.
        new = sinks.materialize(kept.unionByName(new).distinct())
    sinks.write_partitions(new, f"{store}/history", PARTITIONS)
    sinks.append_rows(spark.createDataFrame([(night,) for night in missing], LEDGER).coalesce(1), f"{store}/runs")
    return read_staged(spark, store, new.schema)


def run_nightly_staging(spark, folder, first_run=defaults.FIRST_NIGHT, last_run=defaults.LAST_NIGHT):
    """Catch up on all nights of the log, writing into a fresh work folder."""
    store = sinks.new_work_dir(spark, "nightly")
    return catch_up(spark, tables.signal_log(spark, folder), store, first_run, last_run)
