"""Reference SQL (DuckDB) for the coin-state operators in :mod:`state`."""

from sigframe.sqlref import TYPED_SIGNALS

# Latest golden and dead cross per coin as of $run_date.
LATEST_CROSSES = f"""
    WITH typed AS ({TYPED_SIGNALS})
    SELECT coin_code, korea_name, english_name,
           max(created_time) FILTER (WHERE signal_type = 'goldencross') AS g,
           max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d
    FROM typed
    WHERE signal_type IN ('goldencross', 'deadcross')
      AND created_time < DATE '$run_date' + INTERVAL 1 DAY
    GROUP BY coin_code, korea_name, english_name
"""

AWAITING_GOLDEN_CROSS = f"""
    SELECT DATE '$run_date' AS std_dt, coin_code, korea_name, english_name,
           d AS dead_cross_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM ({LATEST_CROSSES}) WHERE d > g
"""

AWAITING_GOLDEN_CROSS_UNMATCHED = f"""
    SELECT DATE '$run_date' AS std_dt, coin_code, korea_name, english_name,
           d AS dead_cross_time, g AS golden_cross_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM ({LATEST_CROSSES}) WHERE d IS NOT NULL AND (g IS NULL OR d > g)
"""

GOLDEN_CROSS_STATE = f"""
    SELECT DATE '$run_date' AS std_dt, coin_code, korea_name, english_name,
           g AS golden_cross_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM ({LATEST_CROSSES}) WHERE d > g
"""

GOLDEN_CROSS_ACTIVE = f"""
    SELECT DATE '$run_date' AS std_dt, coin_code, korea_name, english_name,
           g AS golden_cross_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM ({LATEST_CROSSES}) WHERE g > d
"""

GOLDEN_CROSS_FLOOR = f"""
    SELECT DATE '$run_date' AS std_dt, min(g) AS floor_time, CAST(min(g) AS DATE) AS floor_dt,
           count(*) AS coins
    FROM ({LATEST_CROSSES}) WHERE d > g
    HAVING count(*) > 0
"""


def _awaiting_pump(cond: str, unmatched: bool) -> str:
    keep = "p.p IS NULL OR p.p < s.g" if unmatched else "p.p < s.g"
    join = "LEFT JOIN" if unmatched else "JOIN"
    return f"""
    WITH typed AS ({TYPED_SIGNALS}),
    s AS (SELECT * FROM ({LATEST_CROSSES}) WHERE {cond}),
    fl AS (SELECT CAST(min(g) AS DATE) AS f FROM s),
    p AS (
        SELECT coin_code, korea_name, english_name, max(created_time) AS p
        FROM typed, fl
        WHERE signal_type = 'pumping'
          AND CAST(created_time AS DATE) >= fl.f
          AND CAST(created_time AS DATE) <= DATE '$run_date'
        GROUP BY coin_code, korea_name, english_name
    )
    SELECT DATE '$run_date' AS std_dt, s.coin_code, s.korea_name, s.english_name,
           s.g AS golden_cross_time, p.p AS last_pumping_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM s {join} p
      ON s.coin_code IS NOT DISTINCT FROM p.coin_code
     AND s.korea_name IS NOT DISTINCT FROM p.korea_name
     AND s.english_name IS NOT DISTINCT FROM p.english_name
    WHERE {keep}
"""


def _pumped_after(cond: str) -> str:
    return f"""
    WITH typed AS ({TYPED_SIGNALS}),
    s AS (SELECT * FROM ({LATEST_CROSSES}) WHERE {cond}),
    p AS (
        SELECT coin_code, korea_name, english_name, max(created_time) AS p
        FROM typed
        WHERE signal_type = 'pumping' AND created_time < DATE '$run_date' + INTERVAL 1 DAY
        GROUP BY coin_code, korea_name, english_name
    )
    SELECT DATE '$run_date' AS std_dt, s.coin_code, s.korea_name, s.english_name,
           s.g AS golden_cross_time, p.p AS pumping_time, TIMESTAMP '$loaded_at' AS loaded_at
    FROM s JOIN p
      ON s.coin_code IS NOT DISTINCT FROM p.coin_code
     AND s.korea_name IS NOT DISTINCT FROM p.korea_name
     AND s.english_name IS NOT DISTINCT FROM p.english_name
    WHERE p.p > s.g
"""


AWAITING_PUMP = _awaiting_pump("d > g", unmatched=False)
AWAITING_PUMP_ACTIVE = _awaiting_pump("g > d", unmatched=False)
AWAITING_PUMP_UNMATCHED = _awaiting_pump("d > g", unmatched=True)
PUMPED_AFTER_CROSS = _pumped_after("d > g")
PUMPED_AFTER_CROSS_ACTIVE = _pumped_after("g > d")

# Coins entering or leaving the awaiting set between d - 1 and d.
AWAITING_GOLDEN_CROSS_CHANGES = f"""
    WITH typed AS ({TYPED_SIGNALS}),
    a AS (
        SELECT coin_code, korea_name, english_name, max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d
        FROM typed
        WHERE signal_type IN ('goldencross', 'deadcross') AND created_time < DATE '$run_date'
        GROUP BY ALL
        HAVING max(created_time) FILTER (WHERE signal_type = 'deadcross')
             > max(created_time) FILTER (WHERE signal_type = 'goldencross')
    ),
    b AS (
        SELECT coin_code, korea_name, english_name, max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d
        FROM typed
        WHERE signal_type IN ('goldencross', 'deadcross') AND created_time < DATE '$run_date' + INTERVAL 1 DAY
        GROUP BY ALL
        HAVING max(created_time) FILTER (WHERE signal_type = 'deadcross')
             > max(created_time) FILTER (WHERE signal_type = 'goldencross')
    )
    SELECT DATE '$run_date' AS std_dt,
           coalesce(a.coin_code, b.coin_code) AS coin_code,
           CASE WHEN a.d IS NULL THEN b.korea_name ELSE a.korea_name END AS korea_name,
           CASE WHEN a.d IS NULL THEN b.english_name ELSE a.english_name END AS english_name,
           CASE WHEN a.d IS NULL THEN 'entered' ELSE 'left' END AS change,
           coalesce(a.d, b.d) AS dead_cross_time
    FROM a FULL JOIN b
      ON a.coin_code IS NOT DISTINCT FROM b.coin_code
     AND a.korea_name IS NOT DISTINCT FROM b.korea_name
     AND a.english_name IS NOT DISTINCT FROM b.english_name
    WHERE a.d IS NULL OR b.d IS NULL
"""

LATEST_SIGNAL_PER_COIN = f"""
    WITH typed AS ({TYPED_SIGNALS})
    SELECT DATE '$run_date' AS std_dt, signal_type, coin_code, korea_name, english_name,
           max(created_time) AS latest_time, count(DISTINCT doc_id) AS events
    FROM typed
    WHERE signal_type IS NOT NULL AND created_time < DATE '$run_date' + INTERVAL 1 DAY
    GROUP BY ALL
"""

FIRST_PUMP_AFTER_GOLDEN_CROSS = f"""
    WITH typed AS ({TYPED_SIGNALS}),
    s AS (SELECT * FROM ({LATEST_CROSSES}) WHERE g > d),
    p AS (
        SELECT DISTINCT doc_id, coin_code, korea_name, english_name, created_time
        FROM typed WHERE signal_type = 'pumping' AND created_time < DATE '$run_date' + INTERVAL 1 DAY
    )
    SELECT DATE '$run_date' AS std_dt, s.coin_code, s.korea_name, s.english_name, s.g AS golden_cross_time,
           min(p.created_time) AS first_pump_time, count(DISTINCT p.doc_id) AS pumps_since
    FROM s LEFT JOIN p
      ON s.coin_code IS NOT DISTINCT FROM p.coin_code
     AND s.korea_name IS NOT DISTINCT FROM p.korea_name
     AND s.english_name IS NOT DISTINCT FROM p.english_name
     AND p.created_time > s.g
    GROUP BY ALL
"""
