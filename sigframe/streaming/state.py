"""Streaming upsert of each coin's latest crosses and cross state.

A stateful streaming aggregation keeps the latest golden and dead cross
per coin (state grows with the number of coins, not with events); every
micro-batch emits the coins it changed (update mode) and those rows are
merged into a state table keyed by coin.  The table is bucketed by a hash
of the key so a batch rewrites only the buckets it touches.  Replaying a
batch merges the same values again, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigframe.functions.signals import COIN_KEY, typed_signals
from sigframe.operators.sequences import cross_state
from sigframe.sources import sinks
from sigframe.streaming.source import read_log_stream

STATE_COLUMNS = [*COIN_KEY, "golden_cross_time", "dead_cross_time", "state"]

STATE_SCHEMA = (", ".join(f"{c} string" for c in COIN_KEY)
                + ", golden_cross_time timestamp_ntz, dead_cross_time timestamp_ntz, state string, _bucket int")


def latest_crosses(stream: DataFrame) -> DataFrame:
    rows = typed_signals(stream).where(F.col("signal_type").isin("goldencross", "deadcross"))
    t, typ = F.col("created_time"), F.col("signal_type")
    return rows.groupBy(*COIN_KEY).agg(
        F.max(F.when(typ == "goldencross", t)).alias("golden_cross_time"),
        F.max(F.when(typ == "deadcross", t)).alias("dead_cross_time"),
    )


def with_state(df: DataFrame, buckets: int) -> DataFrame:
    raw = cross_state(F.col("golden_cross_time"), F.col("dead_cross_time"))
    named = F.when(raw == "awaiting", F.lit("awaiting_golden_cross")).when(raw == "active", F.lit("golden_active")) \
        .otherwise(raw)
    return df.withColumn("state", named).withColumn(
        "_bucket", F.pmod(F.xxhash64(*COIN_KEY), F.lit(buckets)).cast("int"))


def start_cross_state(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, buckets: int = 16):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_into(spark, with_state(batch, buckets), table_dir, key=COIN_KEY, partition_by=("_bucket",),
                         partition_from_key=True)

    return (
        latest_crosses(read_log_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )


def run_stream_latest_cross_state(spark: SparkSession, source_dir: str, work_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    start_cross_state(spark, source_dir, f"{work_dir}/state", f"{work_dir}/checkpoints/state",
                      max_files_per_trigger).awaitTermination()
    return sinks.read_table(spark, f"{work_dir}/state", STATE_SCHEMA).select(*STATE_COLUMNS)
