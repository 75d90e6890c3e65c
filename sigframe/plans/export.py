"""The weekly relational export.

Steps, in order: header table, then the time and day detail tables, then
the time and day marts.  The label's kept documents are read and
checkpointed once and every table is projected from them.  All tables are
partitioned by label, so rerunning a label replaces all its rows, those of a
type whose documents were withdrawn included.  A JDBC
target can receive the same tables as appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe import defaults
from sigframe.functions import calendar as cal
from sigframe.functions.signals import RELATIONAL_KEY
from sigframe.operators import export
from sigframe.sources import relational, sinks, tables

PARTITIONS = ["std_dt"]


def export_tables(kept: DataFrame) -> dict[str, DataFrame]:
    """The five export tables of already-kept, typed label documents."""
    rel = [F.col(a).alias(b) for a, b in zip(("coin_code", "korea_name", "english_name"), RELATIONAL_KEY)]
    base = kept.select(F.col("doc_id").alias("id"), "std_dt", "signal_type", *rel,
                       "signal_time_list", "signal_day_list")
    times = base.select("id", "std_dt", "signal_type", *RELATIONAL_KEY, F.explode("signal_time_list").alias("t"))
    days = base.select("id", "std_dt", "signal_type", *RELATIONAL_KEY, F.explode("signal_day_list").alias("signal_day"))
    return {
        "week_info": base.select("id", "std_dt", "signal_type", *RELATIONAL_KEY),
        "week_time_dtl": times.select("id", "std_dt", "signal_type", F.col("t").alias("signal_time")),
        "week_day_dtl": days.select("id", "std_dt", "signal_type", "signal_day"),
        "week_signal_time": times.select(
            "id", "std_dt", "signal_type", F.col("t").alias("signal_time"),
            cal.date_text(F.col("t")).alias("signal_dt"), cal.time_of_day(F.col("t")).alias("signal_tm"),
            *RELATIONAL_KEY),
        "week_signal_day": days.select(*export.DAY_MART_COLUMNS),
    }


def run_export_job(spark: SparkSession, docs: DataFrame, store: str, label,
                   jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Export the weekly documents of ``label``; returns the time mart."""
    kept = sinks.materialize(export.label_documents(docs, label))
    outputs = export_tables(kept)
    for name in ("week_info", "week_time_dtl", "week_day_dtl", "week_signal_time", "week_signal_day"):
        # The label's folder is replaced even if no document is left for it.
        sinks.replace_table(outputs[name].drop("std_dt"), f"{store}/{name}/std_dt={cal.as_date(label)}")
        if jdbc_url:
            relational.append_jdbc(outputs[name], jdbc_url, name.upper(), jdbc_properties)
    return outputs["week_signal_time"]


def write_archive_mart(mart: DataFrame, path: str) -> None:
    """Write a mart built from the archive into the shared mart table,
    replacing the label's partitions."""
    sinks.write_partitions(mart, path, PARTITIONS)


def run_weekly_export_job(spark, folder, label=defaults.EXPORT_LABEL):
    """The relational export of one label's weekly documents, writing into a
    fresh work folder under the session's shared checkpoint folder."""
    store = sinks.new_work_dir(spark, "export")
    return run_export_job(spark, tables.weekly_signal_doc(spark, folder), store, label)
