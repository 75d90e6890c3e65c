"""Reference SQL (DuckDB) for the per-coin sequence operators and the backfill."""

from sigframe.sqlref import TYPED_SIGNALS

_KEY_MATCH = """a.coin_code IS NOT DISTINCT FROM b.coin_code
           AND a.korea_name IS NOT DISTINCT FROM b.korea_name
           AND a.english_name IS NOT DISTINCT FROM b.english_name"""

PUMP_LATEST_GOLDEN_ASOF = f"""
    WITH t AS ({TYPED_SIGNALS}),
    a AS (SELECT DISTINCT doc_id, coin_code, korea_name, english_name, created_time FROM t
          WHERE signal_type = 'pumping'),
    b AS (SELECT coin_code, korea_name, english_name, created_time FROM t WHERE signal_type = 'goldencross')
    SELECT a.doc_id, a.coin_code, a.korea_name, a.english_name, a.created_time AS pump_time,
           max(b.created_time) AS golden_time,
           CAST(floor((epoch_us(a.created_time) - epoch_us(max(b.created_time))) / 1000000) AS BIGINT) AS lag_seconds
    FROM a LEFT JOIN b ON {_KEY_MATCH} AND b.created_time <= a.created_time
    GROUP BY a.doc_id, a.coin_code, a.korea_name, a.english_name, a.created_time
"""

CROSS_CYCLE_DURATIONS = f"""
    WITH t AS ({TYPED_SIGNALS}),
    a AS (SELECT DISTINCT doc_id, coin_code, korea_name, english_name, created_time FROM t
          WHERE signal_type = 'goldencross'),
    b AS (SELECT coin_code, korea_name, english_name, created_time FROM t WHERE signal_type = 'deadcross')
    SELECT a.doc_id AS golden_doc_id, a.coin_code, a.korea_name, a.english_name, a.created_time AS golden_time,
           min(b.created_time) AS dead_time,
           CAST(floor((epoch_us(min(b.created_time)) - epoch_us(a.created_time)) / 1000000) AS BIGINT)
               AS duration_seconds
    FROM a LEFT JOIN b ON {_KEY_MATCH} AND b.created_time > a.created_time
    GROUP BY a.doc_id, a.coin_code, a.korea_name, a.english_name, a.created_time
"""

SIGNAL_GAP_STATS = f"""
    WITH d AS (SELECT DISTINCT doc_id, signal_type, coin_code, korea_name, english_name, created_time
               FROM ({TYPED_SIGNALS}) WHERE signal_type IS NOT NULL),
    g AS (SELECT *, (epoch_us(created_time) - epoch_us(lag(created_time) OVER (
                        PARTITION BY coin_code, korea_name, english_name, signal_type ORDER BY created_time)))
                    / 1e6 AS gap
          FROM d)
    SELECT coin_code, korea_name, english_name, signal_type, count(*) AS events,
           min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds, avg(gap) AS mean_gap_seconds
    FROM g GROUP BY ALL
"""

_STATE = """CASE WHEN g IS NULL AND d IS NULL THEN 'none' WHEN d IS NULL THEN 'golden_only'
                 WHEN g IS NULL THEN 'dead_only' WHEN d > g THEN 'awaiting' WHEN g > d THEN 'active'
                 ELSE 'tied' END"""

CROSS_STATE_TRANSITIONS = f"""
    WITH t AS (SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IN ('goldencross', 'deadcross')),
    coins AS (SELECT DISTINCT coin_code, korea_name, english_name FROM t),
    days AS (SELECT CAST(unnest(generate_series(DATE '$first_date' - INTERVAL 1 DAY, DATE '$last_date',
                                               INTERVAL 1 DAY)) AS DATE) AS x),
    s AS (
        SELECT x, a.coin_code, a.korea_name, a.english_name,
               max(b.created_time) FILTER (WHERE b.signal_type = 'goldencross') AS g,
               max(b.created_time) FILTER (WHERE b.signal_type = 'deadcross') AS d
        FROM days CROSS JOIN coins a
        LEFT JOIN t b ON {_KEY_MATCH} AND b.created_time < x + INTERVAL 1 DAY
        GROUP BY ALL
    ),
    st AS (SELECT *, {_STATE} AS state FROM s),
    ch AS (SELECT *, lag(state) OVER (PARTITION BY coin_code, korea_name, english_name ORDER BY x) AS prev FROM st)
    SELECT x AS std_dt, coin_code, korea_name, english_name, prev AS from_state, state AS to_state
    FROM ch WHERE x >= DATE '$first_date' AND prev <> state
"""

BACKFILL_SIGNAL_HISTORY = f"""
    WITH t AS (SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IN ('goldencross', 'deadcross', 'pumping')),
    days AS (SELECT CAST(unnest(generate_series(DATE '$first_date', DATE '$last_date', INTERVAL 1 DAY)) AS DATE) AS x),
    s AS (
        SELECT x, coin_code, korea_name, english_name,
               max(created_time) FILTER (WHERE signal_type = 'goldencross') AS g,
               max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d,
               max(created_time) FILTER (WHERE signal_type = 'pumping') AS p
        FROM days JOIN t ON t.created_time < x + INTERVAL 1 DAY
        GROUP BY ALL
    ),
    snap AS (SELECT * FROM s WHERE d > g),
    fl AS (SELECT x, CAST(min(g) AS DATE) AS f FROM snap GROUP BY x),
    pf AS (
        SELECT snap.x, snap.coin_code, snap.korea_name, snap.english_name, max(t.created_time) AS p2
        FROM snap JOIN fl ON snap.x = fl.x
        JOIN t ON t.signal_type = 'pumping'
             AND t.coin_code IS NOT DISTINCT FROM snap.coin_code
             AND t.korea_name IS NOT DISTINCT FROM snap.korea_name
             AND t.english_name IS NOT DISTINCT FROM snap.english_name
             AND CAST(t.created_time AS DATE) >= fl.f AND CAST(t.created_time AS DATE) <= snap.x
        GROUP BY ALL
    )
    SELECT 'awaiting_golden_cross' AS snapshot, x AS std_dt, coin_code, korea_name, english_name,
           d AS dead_cross_time, CAST(NULL AS TIMESTAMP) AS golden_cross_time, CAST(NULL AS TIMESTAMP) AS pump_time
    FROM snap
    UNION ALL
    SELECT 'golden_cross_state', x, coin_code, korea_name, english_name, NULL, g, NULL FROM snap
    UNION ALL
    SELECT 'awaiting_pump', snap.x, snap.coin_code, snap.korea_name, snap.english_name, NULL, snap.g, pf.p2
    FROM snap JOIN pf ON snap.x = pf.x AND snap.coin_code IS NOT DISTINCT FROM pf.coin_code
         AND snap.korea_name IS NOT DISTINCT FROM pf.korea_name
         AND snap.english_name IS NOT DISTINCT FROM pf.english_name
    WHERE pf.p2 < snap.g
    UNION ALL
    SELECT 'pumped_after_cross', x, coin_code, korea_name, english_name, NULL, g, p FROM snap WHERE p > g
"""


# Awaiting-golden-cross membership per run date as seen at midnight (documents
# arrived by the end of the day) against the complete log.
LATE_ARRIVAL_SNAPSHOT_DRIFT = f"""
    WITH t AS (SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IN ('goldencross', 'deadcross')),
    days AS (SELECT CAST(unnest(generate_series(DATE '$first_date', DATE '$last_date', INTERVAL 1 DAY)) AS DATE) AS x),
    truth AS (
        SELECT x, coin_code, korea_name, english_name,
               max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d
        FROM days JOIN t ON t.created_time < x + INTERVAL 1 DAY
        GROUP BY ALL
        HAVING max(created_time) FILTER (WHERE signal_type = 'deadcross')
             > max(created_time) FILTER (WHERE signal_type = 'goldencross')
    ),
    seen AS (
        SELECT x, coin_code, korea_name, english_name,
               max(created_time) FILTER (WHERE signal_type = 'deadcross') AS d
        FROM days JOIN t ON t.created_time < x + INTERVAL 1 DAY AND t.ingested_at < x + INTERVAL 1 DAY
        GROUP BY ALL
        HAVING max(created_time) FILTER (WHERE signal_type = 'deadcross')
             > max(created_time) FILTER (WHERE signal_type = 'goldencross')
    )
    SELECT coalesce(a.x, b.x) AS std_dt,
           CASE WHEN a.x IS NULL THEN b.coin_code ELSE a.coin_code END AS coin_code,
           CASE WHEN a.x IS NULL THEN b.korea_name ELSE a.korea_name END AS korea_name,
           CASE WHEN a.x IS NULL THEN b.english_name ELSE a.english_name END AS english_name,
           CASE WHEN b.x IS NULL THEN 'missed' ELSE 'stale' END AS change,
           a.d AS dead_cross_time, b.d AS seen_dead_cross_time
    FROM truth a FULL JOIN seen b
      ON a.x = b.x AND a.coin_code IS NOT DISTINCT FROM b.coin_code
     AND a.korea_name IS NOT DISTINCT FROM b.korea_name AND a.english_name IS NOT DISTINCT FROM b.english_name
    WHERE a.x IS NULL OR b.x IS NULL
"""

GOLDEN_CROSS_FOLLOW_THROUGH = f"""
    WITH t AS ({TYPED_SIGNALS}),
    g AS (SELECT DISTINCT doc_id, coin_code, korea_name, english_name, created_time FROM t
          WHERE signal_type = 'goldencross'),
    n AS (
        SELECT g.doc_id, g.created_time,
               (SELECT min(x.created_time) FROM t x WHERE x.signal_type = 'pumping'
                  AND x.coin_code IS NOT DISTINCT FROM g.coin_code AND x.korea_name IS NOT DISTINCT FROM g.korea_name
                  AND x.english_name IS NOT DISTINCT FROM g.english_name AND x.created_time > g.created_time) AS p,
               (SELECT min(x.created_time) FROM t x WHERE x.signal_type = 'deadcross'
                  AND x.coin_code IS NOT DISTINCT FROM g.coin_code AND x.korea_name IS NOT DISTINCT FROM g.korea_name
                  AND x.english_name IS NOT DISTINCT FROM g.english_name AND x.created_time > g.created_time) AS d
        FROM g
    ),
    f AS (SELECT *, p IS NOT NULL AND (d IS NULL OR p < d) AS followed,
                 (epoch_us(p) - epoch_us(created_time)) / 1e6 AS lag FROM n)
    SELECT CAST(date_trunc('week', CAST(created_time AS DATE)) + INTERVAL 7 DAY AS DATE) AS week_label,
           count(*) AS golden_crosses,
           count(*) FILTER (WHERE followed) AS followed_by_pump,
           count(*) FILTER (WHERE followed AND lag <= 86400) AS followed_within_window,
           avg(lag) FILTER (WHERE followed) AS mean_lag_seconds
    FROM f GROUP BY ALL
"""
