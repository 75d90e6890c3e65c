"""One clean name per market code and period, from documents that spell names in many ways.

A coin's documents are put in order within each hour, where neighbours with
the same spelling become one piece.  Only pieces are then put in order for the
whole coin and joined where their clean names agree, so a busy coin is never
sorted as one group of documents, and names are cleaned once per piece.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from sigframe.functions import calendar as cal
from sigframe.sources import tables


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def clean_name(name: Column) -> Column:
    """The name in composed Unicode form without spaces at either end; case and inner spaces stay."""
    return F.trim(_composed(name))


def coin_dimension_history(log: DataFrame) -> DataFrame:
    """Versions of each market code's English name, numbered from 1, each valid until the next one begins.

    A name that returns starts a new version.  The Korean name is the last one
    known within the version, null if there is none.  Documents without
    market code, English name or event time are left out.
    """
    docs = log.where("coin_code IS NOT NULL AND english_name IS NOT NULL AND created_time IS NOT NULL").select(
        "doc_id", "coin_code", "english_name", "korea_name", "created_time",
        cal.slot_number(F.col("created_time"), 60).alias("hour"))
    # Copies fall into the same hour, so one shuffle serves both to drop them and to order the hours.
    docs = docs.repartition("coin_code", "hour").distinct()
    place = F.struct("created_time", "doc_id")
    in_hour = Window.partitionBy("coin_code", "hour").orderBy("created_time", "doc_id")
    renamed = F.coalesce(F.lag("english_name").over(in_hour) != F.col("english_name"), F.lit(True))
    pieces = docs.withColumn("piece", F.sum(renamed.cast("int")).over(in_hour)).groupBy(
        "coin_code", "hour", "piece", "english_name").agg(
        F.min("created_time").alias("valid_from"),
        F.max_by("korea_name", F.when(F.col("korea_name").isNotNull(), place)).alias("korea_name"))
    pieces = pieces.select("coin_code", "hour", "piece", "valid_from", clean_name(F.col("english_name")).alias("english_name"),
                           clean_name(F.col("korea_name")).alias("korea_name"))
    in_coin = Window.partitionBy("coin_code").orderBy("hour", "piece")
    changed = F.coalesce(F.lag("english_name").over(in_coin) != F.col("english_name"), F.lit(True))
    versions = pieces.withColumn("version", F.sum(changed.cast("int")).over(in_coin).cast("int")).groupBy(
        "coin_code", "version", "english_name").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("korea_name", F.when(F.col("korea_name").isNotNull(), F.struct("hour", "piece"))).alias("korea_name"))
    until = F.lead("valid_from").over(Window.partitionBy("coin_code").orderBy("version"))
    return versions.select("coin_code", "version", "english_name", "korea_name", "valid_from", until.alias("valid_to"))


def run_coin_dimension_history(spark, folder):
    return coin_dimension_history(tables.signal_log(spark, folder))
