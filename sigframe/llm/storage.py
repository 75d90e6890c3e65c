"""Intermediate tables and text cleaning shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigframe.sources.sinks import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    Cuts the lineage before a table is read more than once: what has been
    written survives the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
