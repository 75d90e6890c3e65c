"""Continuous daily staging.

Newly landed documents are staged into day partitions of their event date,
however late they arrive.  Each micro-batch keeps the documents that its
event days don't hold yet and writes them into partitions of its own, (event
day, batch).  A batch that is replayed after a stop rewrites those partitions,
so no document is lost or stored twice.  Documents without an event time
cannot be placed in a day and are written to a separate rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigframe import schemas
from sigframe.operators.staging import with_calendar_columns
from sigframe.sources import sinks
from sigframe.streaming.source import read_log_stream

BATCH = "_batch"
STAGED_COLUMNS = ["doc_id", *schemas.CALENDAR_COLUMNS, *schemas.STAGED_LOG_COLUMNS]


def staged_rows(batch: DataFrame) -> DataFrame:
    """The staged form of a batch's documents that have an event time, once each.

    They are dealt out by event day and document, as the comparison with the staged table needs them.
    """
    rows = with_calendar_columns(batch.where(F.col("created_time").isNotNull())).select(*STAGED_COLUMNS)
    return rows.repartition("std_dt", "doc_id").distinct()


def stage_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add the documents of a micro-batch that the staged table lacks."""
    spark, rows = batch.sparkSession, staged_rows(batch)
    if sinks.table_exists(spark, table_dir):
        # One value per event day of the batch, so that only those days are read.
        dated = with_calendar_columns(batch.where(F.col("created_time").isNotNull()))
        days = [r.std_dt for r in dated.select("std_dt").distinct().collect()]
        held = spark.read.parquet(table_dir).where(F.col("std_dt").isin(days) & (F.col(BATCH) != batch_id))
        rows = rows.join(held.select("std_dt", "doc_id"), ["std_dt", "doc_id"], "left_anti").select(*STAGED_COLUMNS)
    sinks.write_partitions(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), table_dir, ["std_dt", BATCH])


def start_daily_staging(spark: SparkSession, source_dir: str, table_dir: str, rejects_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Start the staging query and the rejects query; returns both.

    Rejects are set aside as they land, copies included: they are kept for
    inspection, not counted.
    """
    raw = read_log_stream(spark, source_dir, max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    staged = (
        raw.writeStream.foreachBatch(lambda batch, batch_id: stage_batch(batch, batch_id, table_dir))
        .option("checkpointLocation", f"{checkpoint_dir}/staged").trigger(**trigger).start()
    )
    rejects = (
        raw.where(F.col("created_time").isNull())
        .writeStream.format("parquet").outputMode("append")
        .option("path", rejects_dir).option("checkpointLocation", f"{checkpoint_dir}/rejects")
        .trigger(**trigger).start()
    )
    return [staged, rejects]


def read_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staged table with the staged column order; no rows before the first document."""
    schema = staged_rows(spark.createDataFrame([], schemas.SIGNAL_LOG)).schema
    return sinks.read_table(spark, table_dir, schema).select(*STAGED_COLUMNS)


def run_stream_daily_signals(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage everything landed under ``source_dir`` and return the staged table."""
    for q in start_daily_staging(spark, source_dir, f"{work_dir}/staged", f"{work_dir}/rejects",
                                 f"{work_dir}/checkpoints", max_files_per_trigger):
        q.awaitTermination()
    return read_staged(spark, f"{work_dir}/staged")
