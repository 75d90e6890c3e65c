"""Streaming reads of landed signal documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigframe import schemas


def read_log_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Landed documents under ``source_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.SIGNAL_LOG).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)
