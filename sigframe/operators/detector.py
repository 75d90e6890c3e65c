"""Signals detected from the exchange's trades.

Trades are put together into ten-minute bars, and each bar is judged by the
rules below against the coin's bars before it.  Slots without trades have no
bar and are passed over.  Means are compared as sums brought to the same
number of bars, so every comparison is one of whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sigframe.functions import calendar as cal
from sigframe.functions.signals import typed_signals
from sigframe.operators.prices import price_bars
from sigframe.sources import sinks, tables

BAR_MINUTES = 10
#: Close of a bar in per cent of the close before it.
PUMP_RULES = {"P03": 103, "P05": 105, "P10": 110, "P20": 120}
#: Volume of a bar in per cent of the mean volume of the bars before it.
VOLUME_RULES = {"V150": 150, "V200": 200, "V300": 300, "V500": 500}
VOLUME_BARS = 20
#: Numbers of bars whose mean closes cross each other.
CROSS_RULES = {"MA5_20": (5, 20), "MA20_60": (20, 60), "MA60_120": (60, 120)}

SIGNAL_COLUMNS = ("feed", "cross_type", "coin_code", "signal_code", "created_time", "price")


def with_running_sums(bars: DataFrame, lengths: set[int]) -> DataFrame:
    """Add ``closes_<n>`` and ``volumes_<n>``: sums up to n bars ago, null where the coin has fewer bars.

    ``lengths`` are the numbers of bars whose mean closes are to be compared.

    A mean over any number of bars is then a difference of two columns, at the
    same cost for long and short means.
    """
    order = Window.partitionBy("coin_code").orderBy("slot")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bars = bars.withColumns({"number": F.row_number().over(order), "closes": F.sum("close").over(running),
                             "volumes": F.sum("volume").over(running), "close_before": F.lag("close").over(order)})

    def back(column: str, n: int) -> Column:
        return F.when(F.col("number") == n, F.lit(0).cast("bigint")).otherwise(F.lag(column, n).over(order))

    closes = {f"closes_{n}": back("closes", n) for n in sorted(lengths | {n + 1 for n in lengths} | {1})}
    volumes = {f"volumes_{n}": back("volumes", n) for n in (1, VOLUME_BARS + 1)}
    return bars.withColumns(closes | volumes)


def _fires(feed: str, code: str, condition: Column, cross_type: Column | None = None) -> Column:
    kind = F.lit(None).cast("string") if cross_type is None else cross_type
    return F.when(condition, F.struct(F.lit(feed).alias("feed"), kind.alias("cross_type"), F.lit(code).alias("signal_code")))


def mean_crosses(short: int, long: int) -> tuple[Column, Column]:
    """Whether the mean close of ``short`` bars crosses that of ``long`` bars upwards, and downwards, at a bar."""
    # Both sums are scaled to short x long bars.
    now = ((F.col("closes") - F.col(f"closes_{short}")) * long - (F.col("closes") - F.col(f"closes_{long}")) * short)
    earlier = ((F.col("closes_1") - F.col(f"closes_{short + 1}")) * long
               - (F.col("closes_1") - F.col(f"closes_{long + 1}")) * short)
    return (now > 0) & (earlier <= 0), (now < 0) & (earlier >= 0)


def _cross(code: str, short: int, long: int) -> Column:
    golden, dead = mean_crosses(short, long)
    return _fires("cross", code, golden | dead, F.when(golden, F.lit("goldencross")).otherwise(F.lit("deadcross")))


def detect_signals(trades: DataFrame) -> DataFrame:
    """One row per bar and rule that fires, in the columns of the raw feeds.

    A rule needs all the bars that it looks back on.  ``created_time`` is the
    end of the bar's slot and ``price`` its close.  A coin's bars are ordered
    together: their number depends on the time covered, not on how much is
    traded.
    """
    lengths = {n for pair in CROSS_RULES.values() for n in pair}
    bars = with_running_sums(price_bars(trades, BAR_MINUTES).select("coin_code", "slot", "close", "volume"), lengths)
    usual = F.col("volumes_1") - F.col(f"volumes_{VOLUME_BARS + 1}")
    rules = [_fires("pumping", code, F.col("close") * 100 >= F.col("close_before") * percent)
             for code, percent in PUMP_RULES.items()]
    rules += [_fires("vol", code, F.col("volume") * (100 * VOLUME_BARS) >= usual * percent)
              for code, percent in VOLUME_RULES.items()]
    rules += [_cross(code, short, long) for code, (short, long) in CROSS_RULES.items()]
    fired = F.explode(F.filter(F.array(*rules), lambda rule: rule.isNotNull()))
    return bars.withColumn("fired", fired).select(
        "fired.feed", "fired.cross_type", "coin_code", "fired.signal_code",
        cal.slot_start(F.col("slot") + 1, BAR_MINUTES).alias("created_time"), F.col("close").alias("price"))


def write_feeds(signals: DataFrame, path: str) -> DataFrame:
    """Write signals into the raw feeds at ``path`` and return these as stored.

    The feeds are kept by day.  Detecting a day again replaces its signals, so
    none is there twice.
    """
    dated = signals.withColumn("created_dt", F.to_date("created_time"))
    return sinks.written(dated, path, ["feed", "created_dt"]).select(*SIGNAL_COLUMNS)


COMPARED = ["feed", "cross_type", "coin_code", "signal_code", "round"]


def compare_with_log(trades: DataFrame, log: DataFrame) -> DataFrame:
    """Every signal that was detected from ``trades`` or logged, marked ``detected`` and ``logged``.

    Signals agree if they have feed, cross type, coin, rule and polling round
    in common; a round is a whole ten-minute mark, and signals were logged
    shortly after theirs.  Only rounds that the trades cover are compared:
    without trades there is nothing to compare.
    """
    in_log = typed_signals(log).where("coin_code IS NOT NULL AND signal_code IS NOT NULL").withColumns({
        "cross_type": F.when(F.col("feed") == "cross", F.col("cross_type")),
        "round": cal.slot_start(cal.slot_number(F.col("created_time"), BAR_MINUTES), BAR_MINUTES)})
    first, last = (trades.agg(edge).scalar() for edge in (F.min("traded_at"), F.max("traded_at")))
    covered = F.col("round").between(first, last + F.make_dt_interval(mins=F.lit(BAR_MINUTES)))
    detected = detect_signals(trades).withColumnRenamed("created_time", "round")
    both = detected.select(*COMPARED, F.lit(True).alias("detected"), F.lit(False).alias("logged")).unionByName(
        in_log.select(*COMPARED, F.lit(False).alias("detected"), F.lit(True).alias("logged")))
    return both.where(covered).groupBy(*COMPARED).agg(F.max("detected").alias("detected"), F.max("logged").alias("logged"))


def agreement_by_rule(compared: DataFrame) -> DataFrame:
    """Per rule, how many signals agree, were only logged, or were only detected."""
    return compared.groupBy("feed", "cross_type", "signal_code").agg(
        F.count_if(F.col("detected") & F.col("logged")).alias("agreed"),
        F.count_if(~F.col("detected")).alias("only_logged"), F.count_if(~F.col("logged")).alias("only_detected"))


def run_detector_switchover_check(spark, folder, store=None):
    """Compare detected with logged signals by rule.

    The signals of one side alone are written to ``differences`` in ``store``,
    a fresh work folder by default.
    """
    compared = sinks.materialize(compare_with_log(tables.price_ticks(spark, folder), tables.signal_log(spark, folder)))
    sinks.replace_table(compared.where("detected <> logged"),
                        f"{store or sinks.new_work_dir(spark, 'switchover')}/differences")
    return agreement_by_rule(compared)


def run_signal_detector(spark, folder):
    """Detect signals in all trades and write them into the feeds of a fresh work folder."""
    return write_feeds(detect_signals(tables.price_ticks(spark, folder)), sinks.new_work_dir(spark, "feeds"))
