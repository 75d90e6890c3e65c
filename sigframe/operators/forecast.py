"""A forecast of every coin's price a day ahead.

Prices of a coin tend to return to their mean, and signals tell how lively the
day was.  A linear regression over all coins weighs both.  It is fitted anew
for every day, from what was known by the end of that day: Spark adds up the
products of the features per day, and a few dozen sums a day are all that the
solution needs, however many coins and trades there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe import defaults
from sigframe.functions.signals import typed_signals
from sigframe.operators.prices import price_return
from sigframe.operators.strategies import last_trade_of_each_day
from sigframe.sources import sinks, tables

SIGNAL_TYPES = ("pumping", "vol", "goldencross", "deadcross")
FEATURES = ("always", "to_mean", "to_week_mean", *SIGNAL_TYPES)
#: Features are whole numbers of this fraction, so their sums are exact in any order.
UNIT = 100_000


def _in_units(value: Column) -> Column:
    """``value`` in whole units; changes beyond -100 % and +100 % count as those, and missing ones as none."""
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    return F.coalesce(F.round(bounded * UNIT).cast("bigint"), F.lit(0).cast("bigint"))


def signals_known_by_midnight(log: DataFrame) -> DataFrame:
    """Per coin and day, the number of signals of each type that had arrived when the day ended."""
    arrived = F.col("ingested_at") < F.date_add(F.to_date("created_time"), 1).cast("timestamp_ntz")
    signals = typed_signals(log).where(arrived).select("doc_id", "coin_code", "signal_type", "created_time").distinct()
    return signals.groupBy("coin_code", F.to_date("created_time").alias("day")).agg(
        *[F.count_if(F.col("signal_type") == kind).alias(kind) for kind in SIGNAL_TYPES])


def daily_features(log: DataFrame, trades: DataFrame) -> DataFrame:
    """Per coin and day with a price other than 0: the price, the features and the change to the day after.

    ``actual_return`` is null if the coin doesn't trade on the next day.
    """
    closes = last_trade_of_each_day(trades).select("coin_code", F.to_date("traded_at").alias("day"), "price")
    # One row per coin and day is left, so a busy coin's window is as small as any other's.
    in_order = Window.partitionBy("coin_code").orderBy("day")
    so_far, week = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(-6, 0)
    next_price = F.when(F.lead("day").over(in_order) == F.date_add("day", 1), F.lead("price").over(in_order))
    priced = closes.withColumns({"mean": F.avg("price").over(so_far), "week_mean": F.avg("price").over(week),
                                 "next_price": next_price}).where("price <> 0")
    known = priced.join(signals_known_by_midnight(log), ["coin_code", "day"], "left")
    return known.select(
        "coin_code", "day", "price", price_return(F.col("next_price"), F.col("price")).alias("actual_return"),
        F.lit(UNIT).cast("bigint").alias("always"),
        _in_units(price_return(F.col("mean"), F.col("price"))).alias("to_mean"),
        _in_units(price_return(F.col("week_mean"), F.col("price"))).alias("to_week_mean"),
        # A tenth of the logarithm keeps the busiest coin's counts in the range of the other features.
        *[_in_units(F.log1p(F.coalesce(kind, F.lit(0))) / 10).alias(kind) for kind in SIGNAL_TYPES])


def daily_weights(features: DataFrame, first_day: str, last_day: str, ridge: float = 1.0) -> list[tuple]:
    """(day, weight of each feature) for every day with prices in the range.

    A day's weights come from all earlier days, whose next price is known by
    then.  ``ridge`` draws weights towards 0 while there is little to learn from.
    """
    columns = [*FEATURES, "_change"]
    known = features.withColumn("_change", _in_units(F.col("actual_return")))
    products = [F.sum(F.when(F.col("actual_return").isNotNull(), F.col(a) * F.col(b)))
                for i, a in enumerate(columns) for b in columns[i:]]
    per_day = known.where(F.col("day") <= F.lit(last_day).cast("date")).groupBy("day").agg(*products).orderBy("day").collect()
    upper, size = np.triu_indices(len(columns)), len(FEATURES)
    total, weights = np.zeros((len(columns), len(columns))), []
    for day, *sums in per_day:
        if str(day) >= first_day:
            solved = np.linalg.solve(total[:size, :size] + ridge * np.eye(size), total[:size, size])
            weights.append((day, *map(float, solved)))
        today = np.zeros_like(total)
        today[upper] = [(s or 0) / UNIT ** 2 for s in sums]
        total += np.triu(today) + np.triu(today, 1).T
    return weights


def next_day_forecast(log: DataFrame, trades: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Forecast and actual change of every coin's price from each day of the range to the next.

    A day's price is that of its last trade, ties by the greatest trade_id.
    Days without a trade, or with a price of 0, have no row.  Before there is
    anything to learn from, the forecast is 0.
    """
    features = sinks.materialize(daily_features(log, trades))
    names = [f"weight_of_{name}" for name in FEATURES]
    weights = log.sparkSession.createDataFrame(
        daily_weights(features, first_day, last_day), ", ".join(["day date", *[f"{name} double" for name in names]]))
    forecast = sum((F.col(name) * F.col(feature) / UNIT for name, feature in zip(names, FEATURES)), F.lit(0.0))
    return features.join(weights, "day").select(
        "coin_code", F.col("day").alias("forecast_day"), "price", forecast.alias("forecast_return"), "actual_return")


# Entry points over a table folder ----------------------------------------------


def run_next_day_forecast(spark, folder):
    return next_day_forecast(tables.signal_log(spark, folder), tables.price_ticks(spark, folder),
                             defaults.FORECAST_FIRST_DAY, defaults.FORECAST_LAST_DAY)
