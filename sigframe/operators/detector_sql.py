"""Reference SQL (DuckDB) for the signal detector, with a plain window frame for each mean."""

from sigframe.sqlref import TYPED_SIGNALS


def _mean(column: str, first: int, last: int) -> str:
    """Sum over a frame of bars, null unless all of them exist."""
    frame = f"OVER (PARTITION BY coin_code ORDER BY slot ROWS BETWEEN {first} PRECEDING AND {last} PRECEDING)"
    return f"CASE WHEN count(*) {frame} = {first - last + 1} THEN sum({column}) {frame} END"


def _cross(short: int, long: int) -> str:
    def above(last: int) -> str:
        return f"sign(({_mean('price', short + last - 1, last)}) * {long} - ({_mean('price', long + last - 1, last)}) * {short})"

    return f"""SELECT 'cross' AS feed, CASE WHEN now > 0 THEN 'goldencross' ELSE 'deadcross' END AS cross_type, coin_code,
        'MA{short}_{long}' AS signal_code, slot, price
        FROM (SELECT *, {above(0)} AS now, {above(1)} AS earlier FROM bars)
        WHERE now * earlier < 0 OR (now <> 0 AND earlier = 0)"""


_RULES = [f"""SELECT 'pumping' AS feed, NULL AS cross_type, coin_code, 'P{p - 100:02}' AS signal_code, slot, price
        FROM (SELECT *, lag(price) OVER (PARTITION BY coin_code ORDER BY slot) AS before FROM bars)
        WHERE price * 100 >= before * {p}""" for p in (103, 105, 110, 120)]
_RULES += [f"""SELECT 'vol', NULL, coin_code, 'V{p}', slot, price
        FROM (SELECT *, {_mean('volume', 20, 1)} AS usual FROM bars)
        WHERE volume * 2000 >= usual * {p}""" for p in (150, 200, 300, 500)]
_RULES += [_cross(short, long) for short, long in ((5, 20), (20, 60), (60, 120))]

DETECTED_SIGNALS = f"""
    WITH bars AS (
        SELECT coin_code, time_bucket(INTERVAL 10 MINUTE, traded_at) AS slot,
               last(price ORDER BY traded_at, trade_id) AS price, CAST(sum(volume) AS HUGEINT) AS volume
        FROM (SELECT DISTINCT * FROM price_ticks) GROUP BY ALL)
    SELECT feed, cross_type, coin_code, signal_code, slot + INTERVAL 10 MINUTE, price
    FROM ({' UNION ALL '.join(_RULES)})
"""

DETECTOR_SWITCHOVER = f"""
    WITH span AS (SELECT min(traded_at) AS lo, max(traded_at) + INTERVAL 10 MINUTE AS hi FROM price_ticks),
    detected AS (
        SELECT DISTINCT feed, cross_type, coin_code, signal_code, moment
        FROM ({DETECTED_SIGNALS}) AS d(feed, cross_type, coin_code, signal_code, moment, price)),
    logged AS (
        SELECT DISTINCT feed, CASE WHEN feed = 'cross' THEN cross_type END AS cross_type, coin_code, signal_code,
               time_bucket(INTERVAL 10 MINUTE, created_time) AS moment
        FROM ({TYPED_SIGNALS})
        WHERE signal_type IS NOT NULL AND coin_code IS NOT NULL AND signal_code IS NOT NULL),
    sides AS (SELECT *, 1 AS d, 0 AS l FROM detected UNION ALL SELECT *, 0, 1 FROM logged),
    pairs AS (SELECT feed, cross_type, coin_code, signal_code, moment, sum(d) AS d, sum(l) AS l
              FROM sides, span WHERE moment BETWEEN lo AND hi GROUP BY ALL)
    SELECT feed, cross_type, signal_code, count(*) FILTER (WHERE d = l), count(*) FILTER (WHERE d < l),
           count(*) FILTER (WHERE d > l)
    FROM pairs GROUP BY feed, cross_type, signal_code
"""
