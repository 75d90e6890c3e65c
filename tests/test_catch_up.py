"""Nightly staging over a range of nights."""

import datetime as dt
import os
from collections import Counter
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sigframe import defaults, schemas
from sigframe.operators import staging_sql
from sigframe.plans import catch_up
from sigframe.sources import sinks, tables
from sigframe.sqlref import render
from tests.helpers import assert_same_rows, duck, rows_of_df, sf_dir


def document(name, created, ingested, feed="vol"):
    times = [dt.datetime.fromisoformat(t) if t else None for t in (created, ingested)]
    return (name, feed, None, "C", "k", "e", "R", times[0], 1.0, None, times[1])


def partition_files(store):
    """Data files below each partition of the history."""
    found = {}
    for folder, _, files in os.walk(urlparse(f"{store}/history").path):
        names = {f for f in files if f.endswith(".parquet")}
        if names:
            found[folder.split("/history/")[1]] = names
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    d = sf_dir(folder)
    sql = render(staging_sql.NIGHTLY_STAGING, first_run=defaults.FIRST_NIGHT, last_run=defaults.LAST_NIGHT)
    assert_same_rows(catch_up.run_nightly_staging(spark, d), duck(d), sql, catch_up.HISTORY_COLUMNS)


def test_catching_up_in_steps_gives_the_same_history(spark):
    log = tables.signal_log(spark, sf_dir("sf0.001"))
    at_once, in_steps = sinks.new_work_dir(spark, "at-once"), sinks.new_work_dir(spark, "in-steps")
    whole = rows_of_df(catch_up.catch_up(spark, log, at_once, "2025-03-04", "2025-05-26"))
    for last in ("2025-03-04", "2025-04-02", "2025-04-03", "2025-05-26"):
        found = catch_up.catch_up(spark, log, in_steps, "2025-03-04", last)
        assert rows_of_df(found) == Counter({r: n for r, n in whole.items() if r[1] <= dt.datetime.fromisoformat(last)})
    before = partition_files(in_steps)
    assert rows_of_df(catch_up.catch_up(spark, log, in_steps, "2025-03-04", "2025-05-26")) == whole
    assert partition_files(in_steps) == before
    assert catch_up.finished_runs(spark, in_steps).distinct().count() == 84


def test_late_documents_rewrite_only_their_day(spark):
    docs = [document("a", "2025-03-03 10:00", "2025-03-03 10:01"),
            document("b", "2025-03-04 10:00", "2025-03-04 10:01"),
            document("c", "2025-03-05 10:00", "2025-03-05 10:01"),
            document("late", "2025-03-03 23:59", "2025-03-05 00:00"),
            document("lost", None, "2025-03-05 01:00"),
            document("after", "2025-03-05 10:00", "2025-03-06 00:00")]
    log = spark.createDataFrame(docs + docs, schemas.SIGNAL_LOG)
    store = sinks.new_work_dir(spark, "late")
    catch_up.catch_up(spark, log, store, "2025-03-04", "2025-03-05")
    before = partition_files(store)
    found = catch_up.catch_up(spark, log, store, "2025-03-04", "2025-03-06")
    after = partition_files(store)
    assert {r.doc_id: r.staged_at.day for r in found.collect()} == {"a": 4, "b": 5, "c": 6, "late": 6}
    changed = {p for p in after if after[p] != before.get(p)}
    assert changed == {"std_dt=2025-03-03/feed=vol", "std_dt=2025-03-05/feed=vol"}


def test_run_that_stopped_before_its_ledger_entry_is_repeated(spark):
    log = spark.createDataFrame([document("a", "2025-03-03 10:00", "2025-03-03 10:01"),
                                 document("b", "2025-03-03 11:00", "2025-03-04 10:01")], schemas.SIGNAL_LOG)
    whole, stopped = sinks.new_work_dir(spark, "whole"), sinks.new_work_dir(spark, "stopped")
    history = rows_of_df(catch_up.catch_up(spark, log, whole, "2025-03-04", "2025-03-05"))
    catch_up.catch_up(spark, log, stopped, "2025-03-04", "2025-03-04")
    # The second night's partitions are there, its ledger entry isn't.
    late = catch_up.read_staged(spark, whole, spark.read.parquet(f"{whole}/history").schema)
    sinks.write_partitions(late, f"{stopped}/history", catch_up.PARTITIONS)
    assert rows_of_df(catch_up.catch_up(spark, log, stopped, "2025-03-04", "2025-03-05")) == history


def test_landed_log_is_read_from_the_last_run_on(spark):
    path = sinks.new_work_dir(spark, "landed-nights")
    tables.land_signal_log(tables.signal_log(spark, sf_dir("sf0.001")), path)
    log, store = tables.read_landed_log(spark, path), sinks.new_work_dir(spark, "nights")
    first = catch_up.catch_up(spark, log, store, "2025-03-04", "2025-04-10")
    assert first.where(F.col("staged_at") > "2025-04-10").isEmpty()
    whole = catch_up.catch_up(spark, tables.signal_log(spark, sf_dir("sf0.001")), sinks.new_work_dir(spark, "flat"),
                              "2025-03-04", "2025-04-20")
    assert rows_of_df(catch_up.catch_up(spark, log, store, "2025-03-04", "2025-04-20")) == rows_of_df(whole)


def test_empty_log(spark):
    log, store = spark.createDataFrame([], schemas.SIGNAL_LOG), sinks.new_work_dir(spark, "no-nights")
    assert catch_up.catch_up(spark, log, store, "2025-03-04", "2025-03-06").count() == 0
    assert catch_up.finished_runs(spark, store).count() == 3
