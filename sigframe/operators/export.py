"""Relational export of weekly records and the reporting marts.

The export flattens a label's weekly documents into a header table (one
row per record), two detail tables (one row per list element) and two
marts shared by all four signal types.  Because a weekly document already
carries its header fields, the marts are projected straight from the
exploded documents; no header-to-detail join is needed on this path.

The relational archive (headers and details written by earlier exports)
is read through the same model: detail rows belong to the header of equal
id and type, and an export that ran twice repeated a header and all its
details exactly, so a detail value seen ``n`` times under an id whose
header appears ``k`` times stands for ``ceil(n / k)`` events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe import defaults, schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import (
    COIN_KEY,
    RELATIONAL_KEY,
    complete_key,
    header_table_of,
    signal_type_of_table,
    typed_signals,
    weekly_record_id,
)
from sigframe.operators.documents import typed_documents
from sigframe.sources import sinks, tables

def _as_relational() -> list[Column]:
    return [F.col(a).alias(b) for a, b in zip(COIN_KEY, RELATIONAL_KEY)]


def label_documents(docs: DataFrame, label) -> DataFrame:
    """Kept, typed documents of one week label."""
    return typed_documents(docs.where(F.col("std_dt") == cal.date_lit(label)))


def week_info_export(docs: DataFrame, label) -> DataFrame:
    """One header row per kept weekly document of ``label``."""
    return label_documents(docs, label).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", *_as_relational())


def week_time_detail_export(docs: DataFrame, label) -> DataFrame:
    """One row per element of each kept document's time list."""
    return label_documents(docs, label).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", F.explode("signal_time_list").alias("signal_time"))


def week_day_detail_export(docs: DataFrame, label) -> DataFrame:
    """One row per element of each kept document's weekday list."""
    return label_documents(docs, label).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", F.explode("signal_day_list").alias("signal_day"))


def _time_mart_columns(time: Column) -> list[Column]:
    return [
        F.col("id"),
        F.col("std_dt"),
        F.col("signal_type"),
        time.alias("signal_time"),
        cal.date_text(time).alias("signal_dt"),
        cal.time_of_day(time).alias("signal_tm"),
        *[F.col(c) for c in RELATIONAL_KEY],
    ]


TIME_MART_COLUMNS = ["id", "std_dt", "signal_type", "signal_time", "signal_dt", "signal_tm", *RELATIONAL_KEY]
DAY_MART_COLUMNS = ["id", "signal_type", "signal_day", "std_dt", *RELATIONAL_KEY]


def time_mart_from_documents(docs: DataFrame, label) -> DataFrame:
    """The signal-time mart of ``label`` projected from the weekly documents."""
    rows = label_documents(docs, label).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", *_as_relational(),
        F.explode("signal_time_list").alias("t"))
    return rows.select(*_time_mart_columns(F.col("t")))


def day_mart_from_documents(docs: DataFrame, label) -> DataFrame:
    """The signal-weekday mart of ``label`` projected from the weekly documents."""
    rows = label_documents(docs, label).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", *_as_relational(),
        F.explode("signal_day_list").alias("signal_day"))
    return rows.select(*DAY_MART_COLUMNS)


# Marts straight from the raw log -------------------------------------------------


def _week_events(signals: DataFrame, label) -> DataFrame:
    lo = cal.as_date(label) - dt.timedelta(days=7)
    hi = cal.as_date(label)
    rows = tables.arrived_on_or_after(signals, lo).where(
        (F.col("created_time") >= cal.day_start(lo)) & (F.col("created_time") < cal.day_start(hi)) & complete_key())
    rows = tables.distinct_documents(rows.select("doc_id", "signal_type", *COIN_KEY, "created_time"))
    return rows.withColumn("std_dt", cal.date_lit(label)).withColumn(
        "id", weekly_record_id(F.col("signal_type"), F.col("std_dt"))).select(
        "id", "std_dt", "signal_type", "created_time", *_as_relational())


def week_signal_time_from_log(signals: DataFrame, label) -> DataFrame:
    """The signal-time mart of ``label`` built per event from the raw log.

    Records get the same ids the weekly rollup gives them, so this equals
    exploding the rollup's time lists without ever building a list; at scale
    a busy coin's week never has to fit in one row.
    """
    return _week_events(signals, label).select(*_time_mart_columns(F.col("created_time")))


def week_signal_day_from_log(signals: DataFrame, label) -> DataFrame:
    """The signal-weekday mart of ``label`` built per event from the raw log."""
    rows = _week_events(signals, label).withColumn("signal_day", cal.weekday_sunday0(F.col("created_time")))
    return rows.select(*DAY_MART_COLUMNS)


# The relational archive --------------------------------------------------------


def typed_archive(df: DataFrame) -> DataFrame:
    """Archive rows with the signal type of their table name."""
    return df.withColumn("signal_type", signal_type_of_table(F.col("source_table"))).where(
        F.col("signal_type").isNotNull())


def header_records(header: DataFrame) -> DataFrame:
    """One row per archived header id and type, with its number of copies ``k``."""
    return typed_archive(header).groupBy("id", "signal_type", "std_dt", *RELATIONAL_KEY).agg(
        F.count(F.lit(1)).alias("k"))


def _detail_counts(detail: DataFrame, value: str, headers: DataFrame) -> DataFrame:
    """Per header id, type and detail value: how often it was written.

    The detail table carries no label, so it is first reduced to the ids of
    the wanted headers (a semi-join that adaptive execution broadcasts when
    the label's headers are small) and only then counted.
    """
    rows = typed_archive(detail).join(headers.select("id", "signal_type"), ["id", "signal_type"], "left_semi")
    return rows.groupBy("id", "signal_type", value).agg(F.count(F.lit(1)).alias("n"))


def _events_per_value() -> Column:
    return F.ceil(F.col("n") / F.col("k")).cast("int")


def _archive_mart(header: DataFrame, detail: DataFrame, value: str, label) -> DataFrame:
    headers = header_records(header.where(F.col("std_dt") == cal.date_lit(label)))
    counts = _detail_counts(detail, value, headers)
    joined = headers.join(counts, ["id", "signal_type"])
    return joined.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), _events_per_value()))).drop("_rep")


def week_signal_time_mart(header: DataFrame, time_dtl: DataFrame, label) -> DataFrame:
    """Archived headers of ``label`` joined to their time details."""
    return _archive_mart(header, time_dtl, "signal_time", label).select(*_time_mart_columns(F.col("signal_time")))


def week_signal_day_mart(header: DataFrame, day_dtl: DataFrame, label) -> DataFrame:
    """Archived headers of ``label`` joined to their weekday details."""
    return _archive_mart(header, day_dtl, "signal_day", label).select(*DAY_MART_COLUMNS)


def number_rows(df: DataFrame, order_by: list[Column], name: str = "row_pos") -> DataFrame:
    """Number rows 1, 2, ... in a global order without a single-task window.

    The rows are range-partitioned and sorted, checkpointed so both passes
    see the same partitions, then each partition's rows are offset by the
    number of rows in the partitions before it.  Only the per-partition
    counts (one row per partition) are combined in one place.
    """
    sorted_rows = df.orderBy(*order_by).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sorted_rows = sinks.materialize(sorted_rows)
    per_part = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return numbered.select(pos.alias(name), *df.columns)


def ordered_week_signal_time(header: DataFrame, time_dtl: DataFrame, label) -> DataFrame:
    """The archived time mart in report order with 1-based positions:
    label descending, Korean name, signal time, then the remaining columns."""
    mart = week_signal_time_mart(header, time_dtl, label)
    order = [F.col("std_dt").desc(), "kor_nm", "signal_time", "eng_nm", "coin_cd", "signal_type", "id"]
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    return number_rows(mart, order)


def archive_integrity_report(header: DataFrame, time_dtl: DataFrame, day_dtl: DataFrame) -> DataFrame:
    """Per type and label: repeated headers and missing or mismatched details."""
    heads = header_records(header).select("id", "signal_type", "std_dt", "k")
    t = typed_archive(time_dtl).groupBy("id", "signal_type").agg(F.count(F.lit(1)).alias("n_time"))
    d = typed_archive(day_dtl).groupBy("id", "signal_type").agg(F.count(F.lit(1)).alias("n_day"))
    joined = heads.join(t, ["id", "signal_type"], "left").join(d, ["id", "signal_type"], "left")
    return joined.groupBy("signal_type", "std_dt").agg(
        F.sum("k").cast("bigint").alias("header_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("n_time").isNull(), 1)).alias("ids_without_time"),
        F.count(F.when(F.col("n_day").isNull(), 1)).alias("ids_without_day"),
        F.count(F.when(F.col("n_time") != F.col("n_day"), 1)).alias("count_mismatch_ids"),
    )


def orphan_detail_rows(header: DataFrame, time_dtl: DataFrame, day_dtl: DataFrame) -> DataFrame:
    """Detail rows, repeats kept, whose id has no header of the same type."""
    ids = typed_archive(header).select("id", "signal_type").distinct()
    times = typed_archive(time_dtl).join(ids, ["id", "signal_type"], "left_anti").select(
        F.lit("time").alias("detail"), "id", "signal_type", "signal_time",
        F.lit(None).cast("int").alias("signal_day"))
    days = typed_archive(day_dtl).join(ids, ["id", "signal_type"], "left_anti").select(
        F.lit("day").alias("detail"), "id", "signal_type", F.lit(None).cast("timestamp_ntz").alias("signal_time"),
        "signal_day")
    return times.unionByName(days)


def rebuild_weekly_lists_from_archive(header: DataFrame, time_dtl: DataFrame) -> DataFrame:
    """Reassemble archived headers and time details into weekly list records."""
    heads = header_records(header)
    counts = typed_archive(time_dtl).groupBy("id", "signal_type", "signal_time").agg(
        F.count(F.lit(1)).alias("n"))
    joined = heads.join(counts, ["id", "signal_type"])
    repeated = F.array_repeat(F.col("signal_time"), _events_per_value())
    lists = joined.groupBy("id", "signal_type", "std_dt", *RELATIONAL_KEY).agg(
        F.array_sort(F.flatten(F.collect_list(repeated))).alias("signal_time_list"))
    return lists.select(
        "id", "std_dt", "signal_type",
        *[F.col(b).alias(a) for a, b in zip(COIN_KEY, RELATIONAL_KEY)],
        "signal_time_list",
        F.transform("signal_time_list", cal.weekday_sunday0).alias("signal_day_list"),
    )


def merge_week_headers(header: DataFrame, docs: DataFrame) -> DataFrame:
    """Headers from the weekly documents merged over the archived headers;
    on equal id the document side wins."""
    archive = typed_archive(header).dropDuplicates(["id"]).select(
        "id", "std_dt", "signal_type", *RELATIONAL_KEY, F.lit("archive").alias("origin"))
    documents = typed_documents(docs).select(
        F.col("doc_id").alias("id"), "std_dt", "signal_type", *_as_relational(), F.lit("documents").alias("origin"))
    return archive.join(documents.select("id"), "id", "left_anti").unionByName(documents)


def upsert_week_headers(spark, docs: DataFrame, header_path: str) -> None:
    """Merge document-derived headers into a table with the archive's columns, one row per id."""
    documents = typed_documents(docs).select(
        F.col("doc_id").alias("id"), header_table_of(F.col("signal_type")).alias("source_table"), "std_dt", *_as_relational())
    sinks.merge_into(spark, documents, header_path, key=("id",))


# Entry points over a table folder ----------------------------------------------


def _stored(rows, name):
    """Write a label's rows into a fresh work folder, replacing the label, and return them as stored."""
    return sinks.written(rows, sinks.new_work_dir(rows.sparkSession, name), ["std_dt"])


def run_week_info_export(spark, folder, label=defaults.EXPORT_LABEL):
    return _stored(week_info_export(tables.weekly_signal_doc(spark, folder), label), "week-info-export")


def run_week_time_detail_export(spark, folder, label=defaults.EXPORT_LABEL):
    return _stored(week_time_detail_export(tables.weekly_signal_doc(spark, folder), label), "week-time-detail-export")


def run_week_day_detail_export(spark, folder, label=defaults.EXPORT_LABEL):
    return _stored(week_day_detail_export(tables.weekly_signal_doc(spark, folder), label), "week-day-detail-export")


def run_week_signal_time_from_log(spark, folder, label=defaults.WEEK_LABEL):
    return week_signal_time_from_log(typed_signals(tables.signal_log(spark, folder)), label)


def run_week_signal_day_from_log(spark, folder, label=defaults.WEEK_LABEL):
    return week_signal_day_from_log(typed_signals(tables.signal_log(spark, folder)), label)


def run_week_signal_time_mart(spark, folder, label=defaults.ARCHIVE_LABEL):
    mart = week_signal_time_mart(tables.week_header(spark, folder), tables.week_time_dtl(spark, folder), label)
    return _stored(mart, "week-signal-time-mart")


def run_week_signal_day_mart(spark, folder, label=defaults.ARCHIVE_LABEL):
    mart = week_signal_day_mart(tables.week_header(spark, folder), tables.week_day_dtl(spark, folder), label)
    return _stored(mart, "week-signal-day-mart")


def run_ordered_week_signal_time(spark, folder, label=defaults.ARCHIVE_LABEL):
    return ordered_week_signal_time(tables.week_header(spark, folder), tables.week_time_dtl(spark, folder), label)


def run_archive_integrity_report(spark, folder):
    return archive_integrity_report(
        tables.week_header(spark, folder), tables.week_time_dtl(spark, folder), tables.week_day_dtl(spark, folder))


def run_orphan_detail_rows(spark, folder):
    return orphan_detail_rows(
        tables.week_header(spark, folder), tables.week_time_dtl(spark, folder), tables.week_day_dtl(spark, folder))


def run_rebuild_weekly_lists_from_archive(spark, folder):
    return rebuild_weekly_lists_from_archive(tables.week_header(spark, folder), tables.week_time_dtl(spark, folder))


def run_merge_week_headers(spark, folder):
    """Merge the documents' headers into a copy of the archived table in a fresh work folder and return what it holds."""
    docs, path = tables.weekly_signal_doc(spark, folder), sinks.new_work_dir(spark, "week-headers")
    tables.week_header(spark, folder).write.parquet(path)
    upsert_week_headers(spark, docs, path)
    updated = typed_documents(docs).select(F.col("doc_id").alias("id"), F.lit("documents").alias("origin"))
    return typed_archive(sinks.read_table(spark, path, schemas.WEEK_HEADER)).join(updated, "id", "left").select(
        "id", "std_dt", "signal_type", *RELATIONAL_KEY, F.coalesce("origin", F.lit("archive")).alias("origin"))
