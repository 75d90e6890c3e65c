"""The next day's price: what a forecast may know, and how good it is."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sigframe import schemas
from sigframe.operators.forecast import next_day_forecast, run_next_day_forecast
from sigframe.sources import tables
from tests.helpers import sf_dir

DAY = 24 * 60


def forecasts(log, trades, first, last):
    return {(r.coin_code, r.forecast_day): r for r in next_day_forecast(log, trades, first, last).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_beats_expecting_no_change(spark, folder):
    rows = run_next_day_forecast(spark, sf_dir(folder)).collect()
    assert len({(r.coin_code, r.forecast_day) for r in rows}) == len(rows)
    assert all(r.forecast_return is not None and r.price != 0 for r in rows)
    known = [r for r in rows if r.actual_return is not None]
    error = sum((r.forecast_return - r.actual_return) ** 2 for r in known)
    assert error <= 0.9 * sum(r.actual_return ** 2 for r in known)


def test_later_and_repeated_rows_change_nothing(spark):
    log, trades = (read(spark, sf_dir("sf0.001")) for read in (tables.signal_log, tables.price_ticks))
    midnight = F.lit("2025-05-11 00:00:00").cast("timestamp_ntz")
    past_log, past_trades = log.where(F.col("ingested_at") < midnight), trades.where(F.col("traded_at") < midnight)
    wanted = forecasts(log, trades, "2025-05-10", "2025-05-10")
    found = forecasts(past_log.union(past_log), past_trades.union(past_trades), "2025-05-10", "2025-05-10")
    assert wanted and {k: (r.price, r.forecast_return) for k, r in found.items()} == {
        k: (r.price, r.forecast_return) for k, r in wanted.items()}


def test_empty_tables(spark):
    log, trades = (spark.createDataFrame([], s) for s in (schemas.SIGNAL_LOG, schemas.PRICE_TICKS))
    assert forecasts(log, trades, "2025-03-03", "2025-03-06") == {}
