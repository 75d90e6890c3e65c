"""Scans of the signal tables.

Tables live as ``<folder>/<name>.parquet``.  Other formats readable by
``DataFrameReader`` (JSON lines, ORC, or any installed connector) go through
:func:`scan` with an explicit format.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigframe import schemas
from sigframe.functions import calendar as cal

# Partition column of a landed log: the calendar date of ``ingested_at``.
ARRIVAL_PARTITION = "ingested_dt"
# Partition column below it: the call that landed the documents.
LANDING_PARTITION = "landing"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` in format ``fmt`` with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return scan(spark, table_path(folder, name), schemas.TABLES[name])


def signal_log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "signal_log")


def weekly_signal_doc(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "weekly_signal_doc")


def week_header(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "week_header")


def week_time_dtl(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "week_time_dtl")


def week_day_dtl(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "week_day_dtl")


def price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "price_ticks")


def distinct_documents(log: DataFrame) -> DataFrame:
    """One row per ``doc_id``.

    Repeated landings of a document are byte-for-byte copies, so which copy
    survives does not matter.  Callers should filter and project first so
    that the shuffle moves only the rows and columns they need.
    """
    return log.drop(LANDING_PARTITION).distinct()


def land_signal_log(docs: DataFrame, path: str) -> None:
    """Append landed documents to a log partitioned by arrival date.

    Arrival-date partitions are append-only and let readers that only need
    recent arrivals, or one event day, skip the rest of the log.  Below them,
    each call has partitions of its own, by which a reader can tell what it
    hasn't read yet: a document may land long after the arrival time it is
    stamped with.
    """
    landing = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    docs.withColumn(ARRIVAL_PARTITION, F.to_date("ingested_at")).withColumn(LANDING_PARTITION, F.lit(landing)).hint(
        "rebalance", F.col(ARRIVAL_PARTITION)).write.mode("append").partitionBy(
        ARRIVAL_PARTITION, LANDING_PARTITION).parquet(path)


def read_landed_log(spark: SparkSession, path: str) -> DataFrame:
    """A landed log with the declared schema plus its partition columns."""
    schema = T.StructType([*schemas.SIGNAL_LOG.fields, T.StructField(ARRIVAL_PARTITION, T.DateType(), True),
                           T.StructField(LANDING_PARTITION, T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def arrived_on_or_after(log: DataFrame, day: dt.date) -> DataFrame:
    """Partition-level lower bound on arrival, a no-op for an unpartitioned log.

    An event never arrives before it happens, so readers of event days from
    ``day`` on can skip earlier arrival partitions.
    """
    if ARRIVAL_PARTITION in log.columns:
        return log.where(F.col(ARRIVAL_PARTITION) >= cal.date_lit(day))
    return log
