"""Reference SQL (DuckDB) for the strategy operators in :mod:`strategies`."""

from sigframe.operators.prices_sql import CROSS_BACKTEST, LAST_TRADES


def _means(last: int) -> str:
    """Whether the short mean lies above (1) or below (-1) the long one, ``last`` bars ago."""
    def total(bars: str) -> str:
        return f"list_sum(closes[n - {last} - {bars} + 1 : n - {last}])"

    return (f"CASE WHEN n - {last} >= long_bars "
            f"THEN sign({total('short_bars')} * long_bars - {total('long_bars')} * short_bars) END")


MOVING_AVERAGE_SWEEP = f"""
    WITH bars AS (
        SELECT coin_code, time_bucket(INTERVAL 10 MINUTE, traded_at) AS slot,
               CAST(last(price ORDER BY traded_at, trade_id) AS HUGEINT) AS close
        FROM price_ticks GROUP BY ALL),
    recent AS (
        SELECT *, list(close) OVER w AS closes, len(list(close) OVER w) AS n
        FROM bars WINDOW w AS (PARTITION BY coin_code ORDER BY slot ROWS BETWEEN 120 PRECEDING AND CURRENT ROW)),
    lengths AS (SELECT unnest([5, 10, 20, 40, 60, 90, 120]) AS bars),
    pairs AS (SELECT a.bars AS short_bars, b.bars AS long_bars FROM lengths a JOIN lengths b ON a.bars < b.bars),
    sides AS (SELECT coin_code, slot, close, short_bars, long_bars, {_means(0)} AS now, {_means(1)} AS earlier
              FROM recent CROSS JOIN pairs),
    crosses AS (SELECT *, now > 0 AS buys FROM sides
                WHERE (now > 0 AND earlier <= 0 AND close <> 0) OR (now < 0 AND earlier >= 0)),
    turns AS (SELECT *, coalesce(lag(buys) OVER (PARTITION BY short_bars, long_bars, coin_code ORDER BY slot), false) AS held
              FROM crosses),
    deals AS (SELECT *, close / lag(close) OVER (PARTITION BY short_bars, long_bars, coin_code ORDER BY slot) - 1 AS gain
              FROM turns WHERE buys <> held)
    SELECT short_bars, long_bars, count(gain), avg(gain), avg(CASE WHEN gain > 0 THEN 1.0 WHEN gain <= 0 THEN 0.0 END)
    FROM pairs LEFT JOIN (SELECT * FROM deals WHERE NOT buys) USING (short_bars, long_bars)
    GROUP BY short_bars, long_bars
"""

EQUITY_CURVE = f"""
    WITH bought AS (
        SELECT * FROM ({CROSS_BACKTEST}) AS b(coin_code, buy_time, buy_price, sell_time, sell_price, trade_return)
        WHERE buy_price <> 0),
    last_trades AS ({LAST_TRADES}),
    days AS (
        SELECT CAST(unnest(generate_series((SELECT date_trunc('day', min(buy_time)) FROM bought),
                                           (SELECT date_trunc('day', max(traded_at)) FROM price_ticks),
                                           INTERVAL 1 DAY)) AS DATE) AS day),
    positions AS (
        SELECT day, coin_code, buy_price, trade_return, coalesce(sell_time < day + INTERVAL 1 DAY, false) AS sold,
               day + INTERVAL 1 DAY AS midnight
        FROM days JOIN bought ON buy_time < day + INTERVAL 1 DAY),
    gains AS (
        SELECT day, sold, CASE WHEN sold THEN trade_return ELSE price / buy_price - 1 END AS gain
        FROM positions p ASOF JOIN last_trades t ON p.coin_code = t.coin_code AND p.midnight > t.traded_at),
    curve AS (
        SELECT day, count(*) AS purchases, count(*) FILTER (WHERE NOT sold) AS open_positions,
               coalesce(sum(gain) FILTER (WHERE sold), 0) AS realised_profit, sum(gain) AS profit
        FROM gains GROUP BY day)
    SELECT *, greatest(max(profit) OVER (ORDER BY day), 0) - profit FROM curve
"""
