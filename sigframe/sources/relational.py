"""Relational (JDBC) stores for the reporting tables.

Headers, details and marts can be appended to an external database in
batches, and ad-hoc queries can be read back.  Spark's JDBC writer commits
per partition, so an append is not atomic and cannot replace one week; the
Parquet tables written by :mod:`sigframe.plans` remain the rerunnable
source of truth and a database load is an append of a finished week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append ``df`` into ``table`` with batched inserts.

    ``num_partitions`` caps the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.format("jdbc").mode("append")
        .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
        .options(**(properties or {})).save())


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
               first_only: bool = False) -> DataFrame:
    """All rows, or only the first row, of ``sql`` run by the database."""
    df = (spark.read.format("jdbc").option("url", url).option("query", sql)
          .option("preferTimestampNTZ", "true").options(**(properties or {})).load())
    return df.limit(1) if first_only else df
