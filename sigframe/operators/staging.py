"""Daily staging of the raw signal log and log hygiene.

Staging copies one business day of raw documents from every feed into the
dated history and adds the calendar columns used downstream.  The other
operators here keep the landed log usable: dropping byte-for-byte copies,
merging events the poller landed twice, quarantining documents no job can
use, finding days that late arrivals make stale, and exposing coins split
by renames or dirty names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe import defaults, schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import CROSS_TYPES, FEEDS, validate_feed, validate_feed_name
from sigframe.sources import sinks, tables

LOG_COLUMNS = [f.name for f in schemas.SIGNAL_LOG.fields]


def with_calendar_columns(df: DataFrame, t: str = "created_time") -> DataFrame:
    """Prepend the five calendar columns derived from the event time.

    A raw document that already carries one of these fields keeps its own
    value where it is not null.
    """
    ts = F.col(t)
    derived = {
        "std_dt": cal.date_label(ts),
        "std_mon": cal.month_number(ts),
        "std_day": cal.weekday_sunday0(ts),
        "std_week_ord": cal.week_of_year_sunday(ts),
        "std_time": cal.time_of_day(ts),
    }
    cols = []
    for name, expr in derived.items():
        if name in df.columns:
            expr = F.coalesce(F.col(name).cast(df.schema[name].dataType), expr)
        cols.append(expr.alias(name))
    rest = [F.col(c) for c in df.columns if c not in derived]
    return df.select(*cols, *rest)


def staged_range(log: DataFrame, start, end, feeds=FEEDS) -> DataFrame:
    """Staged rows of documents with an event time in ``[start, end)``.

    One row per distinct ``doc_id`` (copies are identical), keeping invalid
    cross types; ``doc_id`` itself is not staged.  The range filter is
    applied before the de-duplication so it reaches the Parquet scan.
    """
    rows = tables.arrived_on_or_after(log, cal.as_datetime(start).date())
    rows = rows.where((F.col("created_time") >= cal.ntz_lit(start)) & (F.col("created_time") < cal.ntz_lit(end)))
    if tuple(feeds) != FEEDS:
        rows = rows.where(F.col("feed").isin(*feeds))
    rows = tables.distinct_documents(rows)
    return with_calendar_columns(rows).select(*schemas.CALENDAR_COLUMNS, *schemas.STAGED_LOG_COLUMNS)


def stage_daily_signals(log: DataFrame, run_date, feed: str | None = None) -> DataFrame:
    """One business day of raw documents with calendar columns.

    ``feed`` restricts staging to one feed and is validated first; the
    default stages all three feeds.
    """
    feeds = FEEDS
    if feed is not None:
        validate_feed_name(feed)
        feeds = (feed,)
    d = cal.as_date(run_date)
    return staged_range(log, d, d + dt.timedelta(days=1), feeds)


def write_staged_day(staged: DataFrame, history_path: str) -> None:
    """Write staged rows into the history, partitioned by day and feed.

    Only the partitions present in ``staged`` are replaced, so a rerun of a
    day replaces it, other days survive, and an empty day writes nothing.
    """
    sinks.write_partitions(staged, history_path, ["std_dt", "feed"])


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The dated history with the staged column order."""
    df = spark.read.parquet(history_path)
    return df.select(*schemas.CALENDAR_COLUMNS, *schemas.STAGED_LOG_COLUMNS)


def stage_day(spark: SparkSession, folder: str, history_path: str, run_date, feed: str | None = None) -> None:
    """Read the raw log with its declared schema and stage one day."""
    if feed is not None:
        validate_feed_name(feed)
    log = tables.signal_log(spark, folder)
    write_staged_day(stage_daily_signals(log, run_date, feed), history_path)


# Log hygiene ------------------------------------------------------------------


def dedupe_signal_log(log: DataFrame) -> DataFrame:
    """The landed log with byte-for-byte repeated documents removed."""
    return tables.distinct_documents(log).select(*LOG_COLUMNS)


def write_deduped_log(log: DataFrame, path: str) -> None:
    """Write the log without repeated documents, partitioned by arrival date,
    replacing the arrival days it holds."""
    deduped = dedupe_signal_log(log).withColumn(tables.ARRIVAL_PARTITION, F.to_date("ingested_at"))
    sinks.write_partitions(deduped, path, [tables.ARRIVAL_PARTITION])


QUARANTINE_CHECKS = (
    "arrived_before_event",
    "bad_cross_type",
    "null_coin_code",
    "null_created_time",
    "null_name",
    "stray_cross_type",
    "unknown_feed",
)


def _reasons() -> Column:
    feed, ctype = F.col("feed"), F.col("cross_type")
    is_cross = F.coalesce(feed == F.lit("cross"), F.lit(False))
    checks = {
        "unknown_feed": ~F.coalesce(feed.isin(*FEEDS), F.lit(False)),
        "null_created_time": F.col("created_time").isNull(),
        "null_coin_code": F.col("coin_code").isNull(),
        "null_name": F.col("korea_name").isNull() | F.col("english_name").isNull(),
        "bad_cross_type": is_cross & ~F.coalesce(ctype.isin(*CROSS_TYPES), F.lit(False)),
        "stray_cross_type": ~is_cross & ctype.isNotNull(),
        "arrived_before_event": F.coalesce(F.col("ingested_at") < F.col("created_time"), F.lit(False)),
    }
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def classify_documents(log: DataFrame) -> DataFrame:
    """Distinct documents with the sorted list of failed checks."""
    return tables.distinct_documents(log).withColumn("reasons", _reasons())


def quarantine_invalid_signals(log: DataFrame) -> DataFrame:
    """Documents failing at least one check, with the failed check names."""
    return classify_documents(log).where(F.size("reasons") > 0).select("doc_id", "feed", "reasons")


def split_clean_and_quarantine(spark: SparkSession, log: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing documents to the clean table and failing ones, with
    their reasons, to the quarantine table; every distinct document lands in
    exactly one of the two.  The classified documents are checkpointed once
    so both writes see the same rows."""
    classified = sinks.materialize(classify_documents(log))
    sinks.replace_table(classified.where(F.size("reasons") == 0).select(*LOG_COLUMNS), clean_path)
    sinks.replace_table(classified.where(F.size("reasons") > 0).select(*LOG_COLUMNS, "reasons"), quarantine_path)


def collapse_reinserted_events(log: DataFrame) -> DataFrame:
    """Merge events landed more than once under different document ids.

    Rows equal in every column but ``doc_id`` and ``ingested_at`` form one
    group (nulls equal); the earliest-arriving member represents it.
    Groups are as small as the duplication itself, so grouping by the full
    row shuffles evenly even when one coin dominates the log.
    """
    same = [c for c in LOG_COLUMNS if c not in ("doc_id", "ingested_at")]
    first = F.min(F.struct(F.col("ingested_at"), F.col("doc_id"))).alias("first")
    grouped = log.groupBy(*same).agg(
        first,
        F.countDistinct("doc_id").alias("copies"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return grouped.select(
        F.col("first.doc_id").alias("doc_id"),
        *same,
        F.col("first.ingested_at").alias("ingested_at"),
        "copies",
        "last_ingested_at",
    )


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Per event day and feed, documents that arrived after the day closed."""
    per_doc = tables.distinct_documents(
        log.where(F.col("created_time").isNotNull()).select("doc_id", "feed", "created_time", "ingested_at"))
    event_dt = F.to_date("created_time")
    late = F.col("ingested_at") >= F.date_add(event_dt, 1).cast("timestamp_ntz")
    return (
        per_doc.withColumn("event_dt", event_dt)
        .groupBy("event_dt", "feed")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count(F.when(late, F.lit(1))).alias("late_documents"),
            F.max(cal.whole_seconds_between(F.col("created_time"), F.col("ingested_at"))).alias("max_delay_seconds"),
            F.max("ingested_at").alias("last_arrival"),
        )
    )


def days_to_restage(report: DataFrame) -> DataFrame:
    """Event days whose staged partition misses late documents."""
    return report.where(F.col("late_documents") > 0).select("event_dt").distinct()


def late_restage_days(log: DataFrame) -> DataFrame:
    """Event days staged at their closing midnight that miss documents, with how many and the last one's arrival.

    Every feed counts, invalid documents included; only late documents are
    shuffled.
    """
    event_dt = F.to_date("created_time")
    late = log.where(F.col("ingested_at") >= F.date_add(event_dt, 1).cast("timestamp_ntz"))
    return late.select("doc_id", event_dt.alias("event_dt"), "ingested_at").distinct().groupBy("event_dt").agg(
        F.count(F.lit(1)).alias("missed_documents"), F.max("ingested_at").alias("last_arrival"))


def daily_feed_health(log: DataFrame) -> DataFrame:
    """Per event day and feed: landed rows, distinct documents, distinct
    events (documents equal but for id and arrival time count once) and
    documents failing a quarantine check.

    Copies are collapsed by grouping on (day, feed, doc_id) first, so the
    shuffle hashes on the document id; only per-document rows reach the
    per-day aggregate.
    """
    event_cols = [c for c in LOG_COLUMNS if c not in ("doc_id", "ingested_at")]
    rows = log.where(F.col("created_time").isNotNull()).withColumn("event_dt", F.to_date("created_time"))
    per_doc = rows.groupBy("event_dt", "feed", "doc_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct(*[F.col(c) for c in event_cols if c != "feed"], F.col("ingested_at"))).alias("doc"),
    )
    docs = per_doc.select("event_dt", "feed", "copies", "doc.*").withColumn("reasons", _reasons())
    return docs.groupBy("event_dt", "feed").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct(F.struct(*[F.col(c) for c in event_cols])).alias("events"),
        F.count(F.when(F.size("reasons") > 0, 1)).alias("invalid_documents"),
    )


def coin_name_variants(log: DataFrame) -> DataFrame:
    """Every (Korean, English) name pair each market code appeared under."""
    pairs = (
        log.where(F.col("coin_code").isNotNull())
        .groupBy("coin_code", "korea_name", "english_name")
        .agg(
            F.countDistinct("doc_id").alias("events"),
            F.min("created_time").alias("first_seen"),
            F.max("created_time").alias("last_seen"),
        )
    )
    return pairs.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("coin_code")))


def read_feed_range(spark: SparkSession, folder: str, feed: str, direction: str | None, lo, hi) -> DataFrame:
    """One feed's documents with an event time in ``[lo, hi)``.

    The feed and cross direction are validated before anything is read.
    """
    validate_feed(feed, direction)
    log = tables.signal_log(spark, folder)
    rows = tables.arrived_on_or_after(log, cal.as_datetime(lo).date()).where(
        (F.col("feed") == feed)
        & (F.col("created_time") >= cal.ntz_lit(lo))
        & (F.col("created_time") < cal.ntz_lit(hi))
    )
    if feed == "cross":
        rows = rows.where(F.col("cross_type") == direction)
    cols = ["doc_id", "coin_code", "korea_name", "english_name", "signal_code", "created_time"]
    return tables.distinct_documents(rows.select(*cols))


# Entry points over a table folder ----------------------------------------------


def run_stage_daily_signals(spark, folder, run_date=defaults.RUN_DATE):
    """Stage the day into the history of a fresh work folder and return it as stored."""
    staged = stage_daily_signals(tables.signal_log(spark, folder), run_date)
    return sinks.written(staged, sinks.new_work_dir(spark, "history"), ["std_dt", "feed"])


def run_dedupe_signal_log(spark, folder):
    """Write the deduplicated log into a fresh work folder and return it as stored."""
    path = sinks.new_work_dir(spark, "deduped-log")
    write_deduped_log(tables.signal_log(spark, folder), path)
    return sinks.read_table(spark, path, schemas.SIGNAL_LOG).select(*LOG_COLUMNS)


def run_quarantine_invalid_signals(spark, folder, store=None):
    """Split the log into the tables ``clean`` and ``quarantine`` of ``store``
    (a fresh work folder by default) and list the quarantined documents."""
    store = store or sinks.new_work_dir(spark, "checked-log")
    split_clean_and_quarantine(spark, tables.signal_log(spark, folder), f"{store}/clean", f"{store}/quarantine")
    return spark.read.parquet(f"{store}/quarantine").select("doc_id", "feed", "reasons")


def run_collapse_reinserted_events(spark, folder):
    return collapse_reinserted_events(tables.signal_log(spark, folder))


def run_late_arrival_report(spark, folder, store=None):
    """The report, after listing the days to restage in ``store`` (a fresh work folder by default)."""
    report = sinks.materialize(late_arrival_report(tables.signal_log(spark, folder)))
    sinks.replace_table(days_to_restage(report), store or sinks.new_work_dir(spark, "days-to-restage"))
    return report


def run_late_restage_days(spark, folder):
    return late_restage_days(tables.signal_log(spark, folder))


def run_daily_feed_health(spark, folder):
    return daily_feed_health(tables.signal_log(spark, folder))


def run_coin_name_variants(spark, folder):
    return coin_name_variants(tables.signal_log(spark, folder))


def run_read_feed_range(spark, folder, feed="cross", direction="goldencross",
                        lo=defaults.FEED_RANGE_LO, hi=defaults.FEED_RANGE_HI):
    return read_feed_range(spark, folder, feed, direction, lo, hi)
