"""The weekly document store: rerun copies, validation and list order.

Each weekly load writes one document per week label, collection and coin.
Rerun loads add copies of the same week under new document ids; the copy
with the latest ``loaded_at`` (ties: greatest ``doc_id``) is the kept one.
Rerun groups hold a handful of documents, so grouping by them shuffles
evenly whatever the coin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigframe import schemas
from sigframe.functions import calendar as cal
from sigframe.functions.signals import COIN_KEY, signal_type_of_collection
from sigframe.sources import sinks, tables

DOC_GROUP = ("collection", "std_dt", *COIN_KEY)
DOC_COLUMNS = ["doc_id", "collection", "std_dt", *COIN_KEY, "signal_time_list", "signal_day_list", "loaded_at"]


def kept_documents(docs: DataFrame) -> DataFrame:
    """One document per (collection, label, coin) with its number of copies.

    Columns: the document columns plus ``copies``.  The kept document's
    fields ride along in the aggregate, so no join back is needed.
    """
    best = F.max(F.struct("loaded_at", "doc_id", "signal_time_list", "signal_day_list")).alias("kept")
    grouped = docs.groupBy(*DOC_GROUP).agg(best, F.count(F.lit(1)).alias("copies"))
    return grouped.select(
        F.col("kept.doc_id").alias("doc_id"),
        "collection",
        "std_dt",
        *COIN_KEY,
        F.col("kept.signal_time_list").alias("signal_time_list"),
        F.col("kept.signal_day_list").alias("signal_day_list"),
        F.col("kept.loaded_at").alias("loaded_at"),
        "copies",
    )


def typed_documents(docs: DataFrame) -> DataFrame:
    """Kept documents with their ``signal_type``; unknown collections drop."""
    return kept_documents(docs).withColumn("signal_type", signal_type_of_collection(F.col("collection"))).where(
        F.col("signal_type").isNotNull())


def dedupe_weekly_docs(docs: DataFrame) -> DataFrame:
    """One document per week label, collection and coin, with its copy count."""
    return kept_documents(docs)


def upsert_weekly_docs(spark, docs: DataFrame, store_path: str) -> None:
    """Upsert documents into a store keyed by collection, label and coin;
    a later load replaces an earlier one.  Only touched labels are rewritten."""
    sinks.merge_into(spark, docs.select(*DOC_COLUMNS), store_path, key=DOC_GROUP,
                     order_by=("loaded_at", "doc_id"), partition_by=("std_dt",))


def _pairs_differ(times: Column, days: Column) -> Column:
    # Positions present in both lists whose weekday is not that of the time.
    diff = F.zip_with(times, days, lambda t, d: t.isNotNull() & d.isNotNull() & (cal.weekday_sunday0(t) != d))
    return F.exists(diff, lambda x: x)


def _unsorted(times: Column) -> Column:
    n = F.size(times)
    prev = F.slice(times, 1, F.greatest(n - 1, F.lit(0)))
    nxt = F.slice(times, 2, F.greatest(n - 1, F.lit(0)))
    return F.exists(F.zip_with(prev, nxt, lambda a, b: b < a), lambda x: F.coalesce(x, F.lit(False)))


VALIDATION_CHECKS = ("day_mismatch", "length_mismatch", "not_monday", "out_of_range", "rerun_copy", "unsorted")


def validate_weekly_docs(docs: DataFrame) -> DataFrame:
    """Documents failing at least one check, with the sorted failed checks.

    The newest copy of each rerun group comes from a partially aggregated
    group-by joined back by group, not from a window, so even a group of
    copies holding much of the store is never gathered into one task.
    """
    times, days, label = F.col("signal_time_list"), F.col("signal_day_list"), F.col("std_dt")
    first_day = F.date_sub(label, F.weekday(label) + 7).cast("timestamp_ntz")
    end = label.cast("timestamp_ntz")
    newest = docs.groupBy(*[F.col(c).alias("_g_" + c) for c in DOC_GROUP]).agg(
        F.max(F.struct("loaded_at", "doc_id")).alias("_newest"))
    cond = None
    for c in DOC_GROUP:
        term = F.col(c).eqNullSafe(F.col("_g_" + c))
        cond = term if cond is None else cond & term
    docs = docs.join(newest, cond, "left")
    checks = {
        "length_mismatch": F.size(times) != F.size(days),
        "day_mismatch": F.coalesce(_pairs_differ(times, days), F.lit(False)),
        "out_of_range": F.coalesce(F.exists(times, lambda t: (t < first_day) | (t >= end)), F.lit(False)),
        "unsorted": F.coalesce(_unsorted(times), F.lit(False)),
        "not_monday": F.weekday(label) != 0,
        "rerun_copy": F.struct("loaded_at", "doc_id") != F.col("_newest"),
    }
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    reasons = F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))
    return docs.select("doc_id", reasons.alias("reasons")).where(F.size("reasons") > 0)


def write_quarantine(docs: DataFrame, path: str) -> None:
    """Write failing documents with their reasons to a quarantine table."""
    failing = validate_weekly_docs(docs)
    sinks.replace_table(docs.join(failing, "doc_id"), path)


def normalize_weekly_doc_order(docs: DataFrame) -> DataFrame:
    """Sort each document's times ascending, moving weekdays with them.

    Documents whose lists differ in length pass through unchanged.
    """
    times, days = F.col("signal_time_list"), F.col("signal_day_list")
    pairs = F.array_sort(F.arrays_zip(times.alias("t"), days.alias("d")))
    aligned = F.size(times) == F.size(days)
    return docs.select(
        "doc_id",
        "collection",
        "std_dt",
        *COIN_KEY,
        F.when(aligned, F.transform(pairs, lambda p: p["t"])).otherwise(times).alias("signal_time_list"),
        F.when(aligned, F.transform(pairs, lambda p: p["d"])).otherwise(days).alias("signal_day_list"),
        "loaded_at",
    )


def weekday_profile_from_docs(docs: DataFrame) -> DataFrame:
    """Per label, type and weekday: list elements and kept documents."""
    kept = typed_documents(docs)
    days = kept.select("std_dt", "signal_type", "doc_id", F.explode("signal_day_list").alias("signal_day"))
    per_doc = days.groupBy("std_dt", "signal_type", "signal_day", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("std_dt", "signal_type", "signal_day").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("coins"))


# Entry points over a table folder ----------------------------------------------


def run_dedupe_weekly_docs(spark, folder, store=None):
    """Upsert the documents into ``store`` (a fresh work folder by default) and
    return those kept there, with how many copies each came in."""
    docs, store = tables.weekly_signal_doc(spark, folder), store or sinks.new_work_dir(spark, "weekly-docs")
    upsert_weekly_docs(spark, docs, store)
    copies = dedupe_weekly_docs(docs).select("doc_id", "copies")
    return sinks.read_table(spark, store, schemas.WEEKLY_SIGNAL_DOC).join(copies, "doc_id").select(*DOC_COLUMNS, "copies")


def run_validate_weekly_docs(spark, folder, store=None):
    """Write the failing documents to a quarantine table (in a fresh work folder by default) and list them."""
    docs, store = tables.weekly_signal_doc(spark, folder), store or sinks.new_work_dir(spark, "quarantined-docs")
    write_quarantine(docs, store)
    return spark.read.parquet(store).select("doc_id", "reasons")


def run_normalize_weekly_doc_order(spark, folder):
    return normalize_weekly_doc_order(tables.weekly_signal_doc(spark, folder))


def run_weekday_profile_from_docs(spark, folder):
    return weekday_profile_from_docs(tables.weekly_signal_doc(spark, folder))
