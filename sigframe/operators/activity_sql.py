"""Reference SQL (DuckDB) for the activity reports."""

from sigframe.sqlref import TYPED_SIGNALS

_TYPED = f"SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IS NOT NULL"
_LABEL = "CAST(date_trunc('week', CAST(created_time AS DATE)) + INTERVAL 7 DAY AS DATE)"

SIGNAL_CALENDAR = """
    WITH e AS (SELECT doc_id, CAST(created_time AS DATE) AS d FROM signal_log WHERE created_time IS NOT NULL),
    s AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS std_dt FROM e),
    c AS (SELECT d, count(DISTINCT doc_id) AS events FROM e GROUP BY d)
    SELECT std_dt, CAST(month(std_dt) AS INTEGER) AS std_mon, CAST(dayofweek(std_dt) AS INTEGER) AS std_day,
           CAST(strftime(std_dt, '%U') AS INTEGER) AS std_week_ord,
           CAST(date_trunc('week', std_dt) AS DATE) AS week_start,
           CAST(date_trunc('week', std_dt) + INTERVAL 7 DAY AS DATE) AS week_label,
           coalesce(c.events, 0) AS events
    FROM s LEFT JOIN c ON s.std_dt = c.d
"""

DAILY_SIGNAL_COUNTS = f"""
    SELECT CAST(created_time AS DATE) AS event_dt, signal_type, count(DISTINCT doc_id) AS events,
           count(DISTINCT {{'a': coin_code, 'b': korea_name, 'c': english_name}}) AS coins
    FROM ({_TYPED}) GROUP BY ALL
"""

WEEKLY_SIGNAL_COUNTS = f"""
    SELECT {_LABEL} AS week_label, signal_type, coin_code, korea_name, english_name,
           count(DISTINCT doc_id) AS events
    FROM ({_TYPED}) GROUP BY ALL
"""

COIN_ACTIVITY_SUMMARY = f"""
    SELECT coin_code, korea_name, english_name, min(created_time) AS first_seen, max(created_time) AS last_seen,
           count(DISTINCT doc_id) FILTER (WHERE signal_type = 'vol') AS vol_events,
           count(DISTINCT doc_id) FILTER (WHERE signal_type = 'pumping') AS pumping_events,
           count(DISTINCT doc_id) FILTER (WHERE signal_type = 'goldencross') AS golden_events,
           count(DISTINCT doc_id) FILTER (WHERE signal_type = 'deadcross') AS dead_events
    FROM ({_TYPED}) GROUP BY ALL
"""

HOURLY_SIGNAL_PROFILE = f"""
    SELECT signal_type, CAST(dayofweek(created_time) AS INTEGER) AS std_day, CAST(hour(created_time) AS INTEGER) AS hour,
           count(DISTINCT doc_id) AS events
    FROM ({_TYPED}) GROUP BY ALL
"""

TOP_PUMPED_COINS_WEEKLY = f"""
    WITH c AS (
        SELECT {_LABEL} AS week_label, coin_code, korea_name, english_name, count(DISTINCT doc_id) AS events
        FROM signal_log WHERE feed = 'pumping' AND created_time IS NOT NULL GROUP BY ALL
    ), r AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY week_label ORDER BY events DESC,
               coin_code NULLS FIRST, korea_name NULLS FIRST, english_name NULLS FIRST) AS INTEGER) AS rank
        FROM c
    )
    SELECT week_label, rank, coin_code, korea_name, english_name, events FROM r WHERE rank <= 10
"""

WEEK_OVER_WEEK_SIGNAL_CHANGE = f"""
    WITH c AS (
        SELECT {_LABEL} AS week_label, signal_type, coin_code, korea_name, english_name,
               count(DISTINCT doc_id) AS events
        FROM ({_TYPED}) GROUP BY ALL
    ), labels AS (
        SELECT DISTINCT week_label AS l, signal_type, coin_code, korea_name, english_name FROM c
        UNION SELECT DISTINCT CAST(week_label + INTERVAL 7 DAY AS DATE), signal_type, coin_code, korea_name,
                              english_name FROM c
    )
    SELECT l AS week_label, x.signal_type, x.coin_code, x.korea_name, x.english_name,
           coalesce(cur.events, 0) AS events, coalesce(prev.events, 0) AS prev_events,
           coalesce(cur.events, 0) - coalesce(prev.events, 0) AS change
    FROM labels x
    LEFT JOIN c cur ON cur.week_label = x.l AND cur.signal_type = x.signal_type
        AND cur.coin_code IS NOT DISTINCT FROM x.coin_code AND cur.korea_name IS NOT DISTINCT FROM x.korea_name
        AND cur.english_name IS NOT DISTINCT FROM x.english_name
    LEFT JOIN c prev ON prev.week_label = x.l - INTERVAL 7 DAY AND prev.signal_type = x.signal_type
        AND prev.coin_code IS NOT DISTINCT FROM x.coin_code AND prev.korea_name IS NOT DISTINCT FROM x.korea_name
        AND prev.english_name IS NOT DISTINCT FROM x.english_name
    WHERE l BETWEEN DATE '$first_label' AND DATE '$last_label'
"""

COIN_WEEK_ACTIVITY_MATRIX = f"""
    WITH c AS (
        SELECT {_LABEL} AS week_label, coin_code, korea_name, english_name,
               count(DISTINCT doc_id) FILTER (WHERE signal_type = 'vol') AS vol,
               count(DISTINCT doc_id) FILTER (WHERE signal_type = 'pumping') AS pumping,
               count(DISTINCT doc_id) FILTER (WHERE signal_type = 'goldencross') AS goldencross,
               count(DISTINCT doc_id) FILTER (WHERE signal_type = 'deadcross') AS deadcross
        FROM ({_TYPED}) GROUP BY ALL
    )
    SELECT *, vol + pumping + goldencross + deadcross AS total FROM c
"""

# Exact counterpart of the approximate distinct-coin report, for tolerance checks.
EXACT_DISTINCT_COINS_DAILY = f"""
    SELECT CAST(created_time AS DATE) AS event_dt, signal_type,
           count(DISTINCT {{'a': coin_code, 'b': korea_name, 'c': english_name}}) AS coins
    FROM ({_TYPED}) GROUP BY ALL
"""

# Per-feed delays of distinct documents, for rank-error checks of the quantiles.
ARRIVAL_DELAYS = """
    SELECT feed, (epoch_us(ingested_at) - epoch_us(created_time)) / 1e6 AS delay
    FROM (SELECT DISTINCT doc_id, feed, created_time, ingested_at FROM signal_log WHERE created_time IS NOT NULL)
"""
