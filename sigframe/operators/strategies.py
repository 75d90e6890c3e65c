"""How strategies that trade on crosses would have done.

:func:`moving_average_sweep` judges detector rules by the trades they would
have led to; :func:`equity_curve` values the positions of the golden-cross
strategy day by day.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe.operators.detector import BAR_MINUTES, mean_crosses, with_running_sums
from sigframe.operators.prices import cross_backtest, price_bars, price_return, with_last_price
from sigframe.session import bounded_tasks
from sigframe.sources import sinks, tables

#: Numbers of bars whose mean closes are tried against each other.
SWEEP_LENGTHS = (5, 10, 20, 40, 60, 90, 120)


def moving_average_sweep(trades: DataFrame, lengths=SWEEP_LENGTHS) -> DataFrame:
    """Sales, mean return and share of gains for every pair of moving-average lengths.

    Per pair and coin, a golden cross buys at its bar's close if nothing is
    held and the close isn't 0, and a dead cross sells.  All pairs are tried in
    one pass over the bars, and only bars with a cross go on.  A pair
    without sales has a row too.
    """
    pairs = list(combinations(sorted(lengths), 2))
    bars = with_running_sums(
        price_bars(trades, BAR_MINUTES).select("coin_code", "slot", "close", "volume"), set(lengths))
    crosses = []
    for short, long in pairs:
        golden, dead = mean_crosses(short, long)
        crosses.append(F.when((golden & (F.col("close") != 0)) | dead, F.struct(
            F.lit(short).alias("short_bars"), F.lit(long).alias("long_bars"), golden.alias("buys"))))
    crossed = F.explode(F.filter(F.array(*crosses), lambda cross: cross.isNotNull()))
    events = bars.select("coin_code", "slot", "close", crossed.alias("cross")).select(
        "coin_code", "slot", "close", "cross.*")
    in_order = Window.partitionBy("short_bars", "long_bars", "coin_code").orderBy("slot")
    # A coin is held after any golden cross, so deals are the crosses at which the direction changes.
    deals = events.withColumn("held", F.coalesce(F.lag("buys").over(in_order), F.lit(False))).where("buys <> held")
    sales = deals.withColumn("bought_at", F.lag("close").over(in_order)).where("NOT buys").withColumn(
        "gain", price_return(F.col("close"), F.col("bought_at")))
    results = sales.groupBy("short_bars", "long_bars").agg(
        F.count(F.lit(1)).alias("trades"), F.avg("gain").alias("mean_return"),
        F.avg((F.col("gain") > 0).cast("double")).alias("share_won"))
    tried = trades.sparkSession.createDataFrame(pairs, "short_bars int, long_bars int")
    return tried.join(results, ["short_bars", "long_bars"], "left").fillna(0, ["trades"])


def last_trade_of_each_day(trades: DataFrame) -> DataFrame:
    """The last trade of every coin and day, ties by the greatest trade_id."""
    last = F.max(F.struct("traded_at", "trade_id", "price")).alias("last")
    return trades.groupBy("coin_code", F.to_date("traded_at").alias("day")).agg(last).select("coin_code", "last.*")


def equity_curve(log: DataFrame, trades: DataFrame) -> DataFrame:
    """Open positions, profit and fall from the peak of the golden-cross strategy on every calendar day.

    Each purchase of :func:`cross_backtest` at a price other than 0 stakes one
    unit of money.  Open positions are valued at their coin's last price by
    the end of the day.  Days run from the first purchase to the last trade;
    there are none without purchases or trades.
    """
    bought = sinks.materialize(cross_backtest(log, trades).where("buy_price <> 0"))
    closes = sinks.materialize(last_trade_of_each_day(trades))
    first, last = (rows.agg(F.to_date(edge)).first()[0]
                   for rows, edge in ((bought, F.min("buy_time")), (closes, F.max("traded_at"))))
    first_day, last_day = F.lit(first).cast("date"), F.lit(last).cast("date")

    def days(start, end):
        return F.explode(F.when(start <= end, F.sequence(start, end)))

    bought = bought.withColumns({"buy_day": F.to_date("buy_time"), "sell_day": F.to_date("sell_time")})
    # An unsold position has no last day of its own; least() passes over nulls.
    last_held = F.least(F.date_sub("sell_day", 1), last_day)
    held = bought.select("coin_code", "buy_price", days(F.col("buy_day"), last_held).alias("day"))
    just_before_midnight = F.date_add("day", 1).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(0.000001))
    valued = with_last_price(held.withColumn("at", just_before_midnight), closes)
    changes = [
        bought.select(F.col("buy_day").alias("day"), F.lit(1).alias("bought")),
        bought.where("sell_day IS NOT NULL").select(
            F.col("sell_day").alias("day"), F.lit(1).alias("sold"), F.col("trade_return").alias("realised")),
        valued.select("day", price_return(F.col("price"), F.col("buy_price")).alias("unrealised")),
    ]
    per_day = log.sparkSession.range(1).select(days(first_day, last_day).alias("day"))
    for change in changes:
        per_day = per_day.unionByName(change, allowMissingColumns=True)
    totals = ("bought", "sold", "realised", "unrealised")
    per_day = per_day.where(F.col("day") <= last_day).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
    # One row per calendar day is left, so these windows are small whatever the number of trades.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_day.select(
        "day", F.sum("bought").over(so_far).alias("purchases"),
        (F.sum("bought").over(so_far) - F.sum("sold").over(so_far)).alias("open_positions"),
        F.sum("realised").over(so_far).alias("realised_profit"), "unrealised")
    curve = curve.withColumn("profit", F.col("realised_profit") + F.col("unrealised")).drop("unrealised")
    return curve.withColumn("drawdown", F.greatest(F.max("profit").over(so_far), F.lit(0.0)) - F.col("profit"))


# Entry points over a table folder ----------------------------------------------


def run_moving_average_sweep(spark, folder):
    return moving_average_sweep(tables.price_ticks(spark, folder))


def run_equity_curve(spark, folder):
    log, trades = tables.signal_log(spark, folder), tables.price_ticks(spark, folder)
    with bounded_tasks(log, trades):
        return sinks.materialize(equity_curve(log, trades))
