"""Reference SQL (DuckDB) for the final state of the streaming queries once
every landed document has been processed."""

from sigframe.operators.staging_sql import STAGED_COLUMNS
from sigframe.functions.signals import weekly_record_id_sql
from sigframe.sqlref import TYPED_SIGNALS

STREAM_DAILY_SIGNALS = f"""
    SELECT doc_id, {STAGED_COLUMNS}
    FROM (SELECT DISTINCT * FROM signal_log WHERE created_time IS NOT NULL)
"""

_ID = weekly_record_id_sql("signal_type", "std_dt", "coin_code", "korea_name", "english_name")

# Every week with events, all four types.
STREAM_WEEKLY_SIGNALS = f"""
    WITH e AS (
        SELECT DISTINCT doc_id, signal_type, coin_code, korea_name, english_name, created_time
        FROM ({TYPED_SIGNALS})
        WHERE signal_type IS NOT NULL
          AND coin_code IS NOT NULL AND korea_name IS NOT NULL AND english_name IS NOT NULL
    ), w AS (
        SELECT CAST(date_trunc('week', CAST(created_time AS DATE)) + INTERVAL 7 DAY AS DATE) AS std_dt,
               signal_type, coin_code, korea_name, english_name,
               list(created_time ORDER BY created_time) AS signal_time_list,
               list(CAST(dayofweek(created_time) AS INTEGER) ORDER BY created_time) AS signal_day_list
        FROM e GROUP BY ALL
    )
    SELECT {_ID} AS id, std_dt, signal_type, coin_code, korea_name, english_name,
           signal_time_list, signal_day_list
    FROM w
"""

STREAM_SIGNAL_COUNTS_10MIN = f"""
    WITH t AS (SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IS NOT NULL),
    w AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, created_time) AS ws FROM t)
    SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, signal_type,
           count(DISTINCT doc_id) AS events, count(DISTINCT coin_code) AS coins
    FROM w GROUP BY ALL
"""

STREAM_LATEST_CROSS_STATE = f"""
    WITH t AS (SELECT * FROM ({TYPED_SIGNALS}) WHERE signal_type IN ('goldencross', 'deadcross')),
    s AS (SELECT coin_code, korea_name, english_name,
                 max(created_time) FILTER (WHERE signal_type = 'goldencross') AS golden_cross_time,
                 max(created_time) FILTER (WHERE signal_type = 'deadcross') AS dead_cross_time
          FROM t GROUP BY ALL)
    SELECT *, CASE WHEN dead_cross_time IS NULL THEN 'golden_only'
                   WHEN golden_cross_time IS NULL THEN 'dead_only'
                   WHEN dead_cross_time > golden_cross_time THEN 'awaiting_golden_cross'
                   WHEN golden_cross_time > dead_cross_time THEN 'golden_active'
                   ELSE 'tied' END AS state
    FROM s
"""

STREAM_SIGNAL_ALERTS = f"""
    WITH docs AS (
        SELECT DISTINCT doc_id, coin_code, created_time, signal_type FROM ({TYPED_SIGNALS})
        WHERE signal_type IS NOT NULL AND coin_code IS NOT NULL),
    steps AS (
        SELECT *, CASE WHEN created_time < lag(created_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS step
        FROM docs WINDOW w AS (PARTITION BY coin_code ORDER BY created_time, doc_id)),
    numbered AS (SELECT *, sum(step) OVER (PARTITION BY coin_code ORDER BY created_time, doc_id) AS alert FROM steps)
    SELECT coin_code, min(created_time), max(created_time), count(*), list_sort(list(DISTINCT signal_type))
    FROM numbered GROUP BY coin_code, alert
"""
