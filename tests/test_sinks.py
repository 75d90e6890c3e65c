"""Rerun-safe sinks: keyed upserts, snapshots and dated partitions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sigframe.operators import documents, export
from sigframe.sources import sinks, tables
from tests.helpers import sf_dir

SCHEMA = "k1 string, k2 string, part int, v int, ts timestamp_ntz"


def _rows(spark, path):
    return Counter(tuple(r) for r in spark.read.parquet(path).select("k1", "k2", "part", "v").collect())


def test_merge_into_updates_and_inserts_with_null_keys(spark):
    path = sinks.new_work_dir(spark, "merge")
    t0 = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([("a", None, 1, 1, t0), ("b", "x", 2, 1, t0)], SCHEMA)
    sinks.merge_into(spark, first, path, key=("k1", "k2"), order_by=("ts",), partition_by=("part",))
    later = t0 + dt.timedelta(hours=1)
    # The same null-part key twice in one batch: the later row wins.
    update = spark.createDataFrame([("a", None, 1, 2, t0), ("a", None, 1, 3, later), ("c", "y", 1, 1, t0)], SCHEMA)
    sinks.merge_into(spark, update, path, key=("k1", "k2"), order_by=("ts",), partition_by=("part",))
    assert _rows(spark, path) == Counter({("a", None, 1, 3): 1, ("b", "x", 2, 1): 1, ("c", "y", 1, 1): 1})
    sinks.merge_into(spark, update, path, key=("k1", "k2"), order_by=("ts",), partition_by=("part",))
    assert sum(_rows(spark, path).values()) == 3


def test_merge_into_keeps_newer_stored_rows(spark):
    path = sinks.new_work_dir(spark, "merge-order")
    new = spark.createDataFrame([("a", "x", 1, 2, dt.datetime(2024, 1, 2))], SCHEMA)
    old = spark.createDataFrame([("a", "x", 1, 1, dt.datetime(2024, 1, 1))], SCHEMA)
    sinks.merge_into(spark, new, path, key=("k1", "k2"), order_by=("ts",), partition_by=("part",))
    sinks.merge_into(spark, old, path, key=("k1", "k2"), order_by=("ts",), partition_by=("part",))
    assert _rows(spark, path) == Counter({("a", "x", 1, 2): 1})


def test_replace_snapshot_keeps_or_clears(spark):
    path = sinks.new_work_dir(spark, "snap")
    data = spark.createDataFrame([("a", None, 1, 1, dt.datetime(2024, 1, 1))], SCHEMA)
    empty = data.where(F.lit(False))
    assert sinks.replace_snapshot(data, path)
    assert not sinks.replace_snapshot(empty, path)
    assert spark.read.parquet(path).count() == 1
    assert sinks.replace_snapshot(empty, path, on_empty="clear")
    assert spark.read.parquet(path).count() == 0


def test_upsert_weekly_docs_converges_to_kept_documents(spark):
    docs = tables.weekly_signal_doc(spark, sf_dir("odd"))
    store = sinks.new_work_dir(spark, "docs")
    early = docs.where(F.col("loaded_at") < F.lit("2024-12-01").cast("timestamp_ntz"))
    documents.upsert_weekly_docs(spark, docs, store)
    documents.upsert_weekly_docs(spark, early, store)  # replaying older loads changes nothing
    got = Counter(r.doc_id for r in spark.read.parquet(store).collect())
    want = Counter(r.doc_id for r in documents.kept_documents(docs).collect())
    assert got == want


def test_upsert_week_headers_keys_by_id(spark):
    folder = sf_dir("sf0.01")
    docs = tables.weekly_signal_doc(spark, folder)
    path = sinks.new_work_dir(spark, "headers")
    export.upsert_week_headers(spark, docs, path)
    export.upsert_week_headers(spark, docs, path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("id").distinct().count() == documents.kept_documents(docs).count()


def test_other_writers(spark):
    from sigframe.operators import staging
    from sigframe.plans import export as export_plan
    from sigframe import defaults

    folder = sf_dir("odd")
    root = sinks.new_work_dir(spark, "writers")
    log = tables.signal_log(spark, folder)
    staging.write_deduped_log(log, root + "/log")
    staging.write_deduped_log(log, root + "/log")  # a rerun replaces the same arrival days
    assert spark.read.parquet(root + "/log").count() == log.select("doc_id").distinct().count()

    docs = tables.weekly_signal_doc(spark, folder)
    documents.write_quarantine(docs, root + "/doc_quarantine")
    assert spark.read.parquet(root + "/doc_quarantine").count() == documents.validate_weekly_docs(docs).count()

    report = staging.late_arrival_report(log)
    days = {r.event_dt for r in staging.days_to_restage(report).collect()}
    assert days == {r.event_dt for r in report.where("late_documents > 0").collect()} and days

    mart = export.week_signal_time_mart(tables.week_header(spark, folder), tables.week_time_dtl(spark, folder),
                                        defaults.ARCHIVE_LABEL)
    export_plan.write_archive_mart(mart, root + "/mart")
    export_plan.write_archive_mart(mart, root + "/mart")
    assert spark.read.parquet(root + "/mart").count() == mart.count()


def test_upsert_into_the_archived_headers_leaves_one_row_per_id(spark):
    folder = sf_dir("odd")
    header, docs = tables.week_header(spark, folder), tables.weekly_signal_doc(spark, folder)
    path = sinks.new_work_dir(spark, "archived-headers")
    header.unionByName(header.limit(3)).write.parquet(path)
    export.upsert_week_headers(spark, docs, path)
    stored = spark.read.parquet(path)
    assert stored.columns == header.columns
    wanted = header.select("id").union(documents.kept_documents(docs).select("doc_id")).distinct().count()
    assert stored.count() == stored.select("id").distinct().count() == wanted


def test_merge_into_rejects_a_key_that_moves(spark):
    path = sinks.new_work_dir(spark, "merge-move")
    row = lambda part: spark.createDataFrame([("a", "x", part, 1, dt.datetime(2024, 1, 1))], SCHEMA)
    sinks.merge_into(spark, row(1), path, key=("k1", "k2"), partition_by=("part",))
    with pytest.raises(ValueError):
        sinks.merge_into(spark, row(2), path, key=("k1", "k2"), partition_by=("part",))
    assert _rows(spark, path) == Counter({("a", "x", 1, 1): 1})


def test_partitions_get_few_files(spark):
    path = sinks.new_work_dir(spark, "few-files")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_partitions(spark.range(0, 4000, 1, 16).withColumn("part", F.col("id") % 20), path, ["part"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(spark.read.parquet(path).inputFiles()) == 20


def test_failed_write_leaves_the_old_table(spark):
    path = sinks.new_work_dir(spark, "switch")
    sinks.replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        sinks.replace_table(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    sinks.replace_table(spark.read.parquet(path).where("id < 2"), path)
    assert spark.read.parquet(path).count() == 2


def test_snapshot_queries_replace_and_keep_the_stored_table(spark):
    from sigframe.operators import state

    folder = sf_dir("sf0.01")
    for run in (state.run_awaiting_golden_cross, state.run_golden_cross_state, state.run_awaiting_pump,
                state.run_pumped_after_cross):
        store = sinks.new_work_dir(spark, "kept")
        run(spark, folder, "2025-03-20", store=store)
        later = Counter(run(spark, folder, "2025-04-13", store=store).collect())
        assert later and {r.std_dt for r in later} == {dt.date(2025, 4, 13)}
        # Nothing had happened yet by this date, so the stored rows stay.
        assert Counter(run(spark, folder, "2024-01-01", store=store).collect()) == later


def test_checked_documents_land_in_one_table_each(spark):
    from sigframe.operators import staging

    folder, store = sf_dir("odd"), sinks.new_work_dir(spark, "checked")
    for _ in range(2):
        listed = {r.doc_id for r in staging.run_quarantine_invalid_signals(spark, folder, store).collect()}
    clean = {r.doc_id for r in spark.read.parquet(f"{store}/clean").collect()}
    assert listed and not clean & listed
    assert clean | listed == {r.doc_id for r in tables.signal_log(spark, folder).select("doc_id").collect()}


def test_withdrawn_label_is_emptied(spark):
    from sigframe import defaults
    from sigframe.plans import export as export_plan

    docs, store = tables.weekly_signal_doc(spark, sf_dir("sf0.01")), sinks.new_work_dir(spark, "withdrawn")
    export_plan.run_export_job(spark, docs, store, "2025-01-06")
    export_plan.run_export_job(spark, docs, store, defaults.EXPORT_LABEL)
    rest = docs.where(F.col("std_dt") != F.lit(defaults.EXPORT_LABEL).cast("date"))
    assert export_plan.run_export_job(spark, rest, store, defaults.EXPORT_LABEL).count() == 0
    for name in ("week_info", "week_time_dtl", "week_day_dtl", "week_signal_time", "week_signal_day"):
        assert {str(r.std_dt) for r in spark.read.parquet(f"{store}/{name}").select("std_dt").distinct().collect()} == {"2025-01-06"}
