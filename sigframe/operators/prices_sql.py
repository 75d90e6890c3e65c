"""Reference SQL (DuckDB) for the price operators in :mod:`prices`."""

from sigframe.sqlref import TYPED_SIGNALS

PRICE_CANDLES = """
    WITH t AS (SELECT DISTINCT * FROM price_ticks),
    w AS (
        SELECT '10m' AS width, time_bucket(INTERVAL 10 MINUTE, traded_at) AS candle_start, * FROM t
        UNION ALL SELECT '1h', date_trunc('hour', traded_at), * FROM t
        UNION ALL SELECT '1d', date_trunc('day', traded_at), * FROM t
        UNION ALL SELECT '1w', date_trunc('week', traded_at), * FROM t)
    SELECT width, coin_code, CAST(candle_start AS TIMESTAMP),
           first(price ORDER BY traded_at, trade_id), max(price), min(price),
           last(price ORDER BY traded_at, trade_id), CAST(sum(volume) AS BIGINT), count(*),
           CASE WHEN sum(volume) <> 0
                THEN CAST(sum(CAST(price AS HUGEINT) * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) END
    FROM w GROUP BY ALL
"""

# The last trade of each instant, for as-of joins.
LAST_TRADES = """
    SELECT coin_code, traded_at, max_by(price, trade_id) AS price FROM price_ticks GROUP BY coin_code, traded_at
"""

SIGNAL_FORWARD_RETURNS = f"""
    WITH typed AS ({TYPED_SIGNALS}), trades AS ({LAST_TRADES}),
    s AS (SELECT DISTINCT doc_id, signal_type, signal_code, coin_code, created_time FROM typed
          WHERE signal_type IS NOT NULL AND coin_code IS NOT NULL),
    h AS (SELECT *, created_time + to_hours(hours) AS at
          FROM s CROSS JOIN (SELECT unnest([1, 24, 168]) AS hours)),
    p AS (SELECT h.*, a.price AS price_0, b.price AS price_h
          FROM h ASOF JOIN trades a ON h.coin_code = a.coin_code AND h.created_time >= a.traded_at
                 ASOF JOIN trades b ON h.coin_code = b.coin_code AND h.at >= b.traded_at
          WHERE h.at <= (SELECT max(traded_at) FROM price_ticks) AND a.price <> 0)
    SELECT signal_type, signal_code, hours, count(*), avg(price_h / price_0 - 1),
           avg(CASE WHEN price_h / price_0 - 1 > 0 THEN 1.0 ELSE 0.0 END)
    FROM p GROUP BY signal_type, signal_code, hours
"""

# Purchases and sales are the crosses at which the direction changes.
CROSS_BACKTEST = f"""
    WITH typed AS ({TYPED_SIGNALS}), trades AS ({LAST_TRADES}),
    s AS (SELECT DISTINCT coin_code, created_time AS moment, signal_type = 'goldencross' AS buys FROM typed
          WHERE signal_type IN ('goldencross', 'deadcross') AND coin_code IS NOT NULL),
    p AS (SELECT s.*, t.price FROM s ASOF JOIN trades t ON s.coin_code = t.coin_code AND s.moment >= t.traded_at),
    f AS (SELECT *, coalesce(lag(buys) OVER (PARTITION BY coin_code ORDER BY moment, buys), false) AS held FROM p),
    c AS (SELECT *, lead(moment) OVER w AS sell_time, lead(price) OVER w AS sell_price
          FROM f WHERE buys <> held WINDOW w AS (PARTITION BY coin_code ORDER BY moment, buys))
    SELECT coin_code, moment, price, sell_time, sell_price, CASE WHEN price <> 0 THEN sell_price / price - 1 END
    FROM c WHERE buys
"""
