"""Repair of the relational weekly archive, and one signal history from all sources.

Exports that ran twice repeated a header together with all its details.  A
detail found n times under a header found k times therefore stands for
ceil(n / k) events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, RELATIONAL_KEY, complete_key, signal_type_of_collection, typed_signals
from sigframe.operators.export import header_records, typed_archive
from sigframe.session import bounded_tasks
from sigframe.sources import sinks, tables

RECORD = ["id", "signal_type"]


def _table_of(kind: str) -> Column:
    """Name of the detail table that goes with a header table."""
    return F.regexp_replace("header_table", "_INFO$", f"_{kind}_DTL")


def detail_events(headers: DataFrame, details: DataFrame, value: str) -> DataFrame:
    """Per record of ``headers`` (id, signal_type, k) and detail value: the ``events`` it stands for.

    Details are counted before they are joined, so a long record is one row per different value.
    """
    counts = typed_archive(details).groupBy(*RECORD, value).agg(F.count(F.lit(1)).alias("n"))
    return headers.join(counts, RECORD).withColumn("events", F.ceil(F.col("n") / F.col("k"))).drop("n")


def one_row_per_event(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("events")))).drop("event", "events")


def repaired_archive(header: DataFrame, time_dtl: DataFrame, day_dtl: DataFrame) -> dict[str, DataFrame]:
    """The four tables of the repaired archive.

    ``week_header`` has one row per header, ``week_time_dtl`` and
    ``week_day_dtl`` one row per event.  A record without weekday details gets
    those of its times, marked ``restored``.  ``orphan_details`` holds the
    details without a header as they were found.
    """
    columns = [f.name for f in schemas.WEEK_HEADER.fields]
    headers = typed_archive(header).groupBy(*columns, "signal_type").agg(F.count(F.lit(1)).alias("k"))
    records = headers.groupBy(*RECORD, F.col("source_table").alias("header_table")).agg(F.sum("k").alias("k"))
    times = detail_events(records, time_dtl, "signal_time")
    days = detail_events(records, day_dtl, "signal_day").withColumn("restored", F.lit(False))
    lost = times.join(typed_archive(day_dtl).select(*RECORD).distinct(), RECORD, "left_anti").withColumn(
        "signal_day", cal.weekday_sunday0(F.col("signal_time"))).withColumn("restored", F.lit(True))
    days = days.unionByName(lost.select(*days.columns))
    details = typed_archive(time_dtl).select(*RECORD, "source_table", "signal_time").unionByName(
        typed_archive(day_dtl).select(*RECORD, "source_table", "signal_day"), allowMissingColumns=True)
    return {
        "week_header": headers.select(*columns),
        "week_time_dtl": one_row_per_event(times).select("id", _table_of("TIME").alias("source_table"), "signal_time"),
        "week_day_dtl": one_row_per_event(days).select(
            "id", _table_of("DAY").alias("source_table"), "signal_day", "restored"),
        "orphan_details": details.join(records, RECORD, "left_anti").drop("signal_type"),
    }


def repair_weekly_archive(spark: SparkSession, header: DataFrame, time_dtl: DataFrame, day_dtl: DataFrame,
                          store: str) -> DataFrame:
    """Write the repaired archive into ``store``, kept by source table, and return its weekday details as stored."""
    for name, rows in repaired_archive(header, time_dtl, day_dtl).items():
        stored = sinks.written(rows, f"{store}/{name}", ["source_table"])
        if name == "week_day_dtl":
            days = stored
    return days


def unify_signal_history(header: DataFrame, time_dtl: DataFrame, docs: DataFrame, log: DataFrame) -> DataFrame:
    """Every coin's signals per type and second, with the largest count that any one source gives.

    A source is one archived record, one weekly document or the whole log.
    Sources that tell of the same week therefore don't add up, however often
    one was loaded.
    """
    key = ["signal_type", *COIN_KEY, "signal_time"]
    coin = [F.col(a).alias(b) for a, b in zip(RELATIONAL_KEY, COIN_KEY)]
    archived = detail_events(header_records(header), time_dtl, "signal_time").select(
        "signal_type", *coin, cal.whole_second(F.col("signal_time")).alias("signal_time"), "id", "events").groupBy(
        *key, "id").agg(F.sum("events").alias("events"))
    listed = docs.select("doc_id", signal_type_of_collection(F.col("collection")).alias("signal_type"), *COIN_KEY,
                         F.explode("signal_time_list").alias("t")).where("signal_type IS NOT NULL AND t IS NOT NULL").groupBy(
        "signal_type", *COIN_KEY, cal.whole_second(F.col("t")).alias("signal_time"), "doc_id").agg(
        F.count(F.lit(1)).alias("events"))
    logged = typed_signals(log).where(complete_key()).select(
        "doc_id", "signal_type", *COIN_KEY, cal.whole_second(F.col("created_time")).alias("signal_time")).distinct().groupBy(
        *key).agg(F.count(F.lit(1)).alias("events"))
    counts = [source.select(*key, "events") for source in (archived, listed, logged)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy(*key).agg(F.max("events").alias("events"))


# Entry points over a table folder ----------------------------------------------


def run_repair_weekly_archive(spark, folder):
    archive = [read(spark, folder) for read in (tables.week_header, tables.week_time_dtl, tables.week_day_dtl)]
    with bounded_tasks(*archive):
        return repair_weekly_archive(spark, *archive, sinks.new_work_dir(spark, "repaired-archive"))


def run_unify_signal_history(spark, folder):
    """Write the unified history into a fresh work folder, by date, and return it as stored."""
    sources = [read(spark, folder) for read in (
        tables.week_header, tables.week_time_dtl, tables.weekly_signal_doc, tables.signal_log)]
    dated = unify_signal_history(*sources).withColumn("signal_dt", F.to_date("signal_time"))
    with bounded_tasks(*sources):
        return sinks.written(dated, sinks.new_work_dir(spark, "signal-history"), ["signal_dt"]).drop("signal_dt")
