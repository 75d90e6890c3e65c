"""Corrections of weekly records whose export missed late documents.

An event day is staged at the midnight that ends it, and the weekly export sees
only what was staged.  Documents that arrive later are found here per weekly
record, and the exported tables are brought up to date.

What a record's tables should hold is worked out from the whole log and
compared with what they do hold, repeats counted.  Only the difference is
appended, so corrections can be applied again, also after a run that stopped
between two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, RELATIONAL_KEY, complete_key, typed_signals, weekly_record_id
from sigframe.operators.export import DAY_MART_COLUMNS, TIME_MART_COLUMNS
from sigframe.sources import sinks, tables

RECORD = ["std_dt", "signal_type", *RELATIONAL_KEY]


def record_events(log: DataFrame) -> DataFrame:
    """One row per document of a weekly record, ``missed`` if it arrived after its day was staged."""
    docs = tables.distinct_documents(typed_signals(log).where(complete_key()).select(
        "doc_id", "signal_type", *COIN_KEY, "created_time", "ingested_at"))
    day = F.to_date("created_time")
    staged_at = F.date_add(day, 1).cast("timestamp_ntz")
    return docs.select(
        cal.week_label_of(day).alias("std_dt"), "signal_type",
        *[F.col(a).alias(b) for a, b in zip(COIN_KEY, RELATIONAL_KEY)],
        F.col("created_time").alias("signal_time"), (F.col("ingested_at") >= staged_at).alias("missed"))


def gathered_by_week(events: DataFrame) -> DataFrame:
    """``events`` stored once, each week's together and each record's side by side.

    All tables of the records can be written from it without another shuffle,
    and where rows must move again, those of one record compress well.
    """
    return sinks.materialize(events.hint("rebalance", F.col("std_dt")).sortWithinPartitions(*RECORD, "signal_time"))


def missed_by_record(events: DataFrame) -> DataFrame:
    """The weekly records that lack events: how many were exported, and the times of the missing ones."""
    times = F.array_sort(F.collect_list(F.when(F.col("missed"), F.col("signal_time"))))
    records = events.groupBy(*RECORD).agg(
        F.count_if(~F.col("missed")).alias("exported_events"), times.alias("missing_times"))
    return records.where(F.size("missing_times") > 0).withColumnsRenamed(dict(zip(RELATIONAL_KEY, COIN_KEY)))


def with_record_id(events: DataFrame) -> DataFrame:
    return events.withColumn("id", weekly_record_id(F.col("signal_type"), F.col("std_dt"), RELATIONAL_KEY))


def record_tables(events: DataFrame) -> dict[str, DataFrame]:
    """Header, detail and mart rows of weekly records, from one row per event with the record's ``id``."""
    time = F.col("signal_time")
    events = events.withColumns({"signal_dt": cal.date_text(time), "signal_tm": cal.time_of_day(time),
                                 "signal_day": cal.weekday_sunday0(time)})
    return {
        "week_info": events.select("id", *RECORD).distinct(),
        "week_time_dtl": events.select("id", "std_dt", "signal_type", "signal_time"),
        "week_day_dtl": events.select("id", "std_dt", "signal_type", "signal_day"),
        "week_signal_time": events.select(*TIME_MART_COLUMNS),
        "week_signal_day": events.select(*DAY_MART_COLUMNS),
    }


def rows_lacking(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """The rows of ``wanted`` that ``present`` lacks, repeats counted.

    Rows are compared record by record, so that a record's id is hardly repeated in the shuffle.
    """
    n = F.lit(1).cast("bigint")
    both = wanted.withColumn("n", n).unionByName(present.withColumn("n", -n)).repartition("std_dt", "id")
    lacking = both.groupBy(*wanted.columns).agg(F.sum("n").alias("n")).where("n > 0")
    return lacking.withColumn("n", F.explode(F.sequence(n, F.col("n")))).drop("n")


def correct_exports(spark: SparkSession, events: DataFrame, store: str) -> None:
    """Add to the five exported tables at ``store`` what their records lack.

    A record that has a header keeps its id; others get a header.
    """
    stored = {name: sinks.read_table(spark, f"{store}/{name}", rows.schema).select(*rows.columns)
              for name, rows in record_tables(with_record_id(events)).items()}
    headers = stored["week_info"].groupBy(*RECORD).agg(F.min("id").alias("known_id"))
    lacking = with_record_id(events.where("missed").select(*RECORD).distinct()).join(headers, RECORD, "left").select(
        *RECORD, F.coalesce("known_id", "id").alias("id"))
    wanted = gathered_by_week(events.join(lacking, RECORD))
    ids = wanted.select("std_dt", "id").distinct()
    for name, rows in record_tables(wanted).items():
        present = stored[name].join(ids, ["std_dt", "id"], "left_semi").select(*rows.columns)
        sinks.append_rows(rows_lacking(rows, present).hint("rebalance", F.col("std_dt")), f"{store}/{name}", ["std_dt"])


def run_weekly_mart_corrections(spark, folder, store=None):
    """Export every week as it was staged, then correct the tables and list what was missing.

    The tables go to ``store``, a fresh work folder by default.
    """
    store = store or sinks.new_work_dir(spark, "corrections")
    events = gathered_by_week(record_events(tables.signal_log(spark, folder)))
    for name, rows in record_tables(with_record_id(events.where("NOT missed"))).items():
        sinks.write_partitions(rows, f"{store}/{name}", ["std_dt"], gathered=name != "week_info")
    correct_exports(spark, events, store)
    return missed_by_record(events)
