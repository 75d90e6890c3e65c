"""Reference SQL (DuckDB) for the whole-run results."""

from sigframe.operators import state_sql
from sigframe.operators.detector_sql import DETECTED_SIGNALS
from sigframe.operators.names_sql import COIN_DIMENSION_HISTORY
from sigframe.sqlref import TYPED_SIGNALS

_T = "CAST(NULL AS TIMESTAMP)"

DAILY_SIGNAL_JOB = f"""
    SELECT 'awaiting_golden_cross' AS snapshot, std_dt, coin_code, korea_name, english_name,
           dead_cross_time, {_T} AS golden_cross_time, {_T} AS pump_time, loaded_at
    FROM ({state_sql.AWAITING_GOLDEN_CROSS})
    UNION ALL
    SELECT 'golden_cross_state', std_dt, coin_code, korea_name, english_name, {_T}, golden_cross_time, {_T},
           loaded_at
    FROM ({state_sql.GOLDEN_CROSS_STATE})
    UNION ALL
    SELECT 'awaiting_pump', std_dt, coin_code, korea_name, english_name, {_T}, golden_cross_time,
           last_pumping_time, loaded_at
    FROM ({state_sql.AWAITING_PUMP})
    UNION ALL
    SELECT 'pumped_after_cross', std_dt, coin_code, korea_name, english_name, {_T}, golden_cross_time,
           pumping_time, loaded_at
    FROM ({state_sql.PUMPED_AFTER_CROSS})
"""

WEEKLY_MART_CORRECTIONS = f"""
    WITH docs AS (
        SELECT DISTINCT doc_id, signal_type, coin_code, korea_name, english_name, created_time,
               CAST(date_trunc('week', created_time) AS DATE) + 7 AS std_dt,
               ingested_at >= date_trunc('day', created_time) + INTERVAL 1 DAY AS missed
        FROM ({TYPED_SIGNALS})
        WHERE signal_type IS NOT NULL AND coin_code IS NOT NULL AND korea_name IS NOT NULL AND english_name IS NOT NULL)
    SELECT std_dt, signal_type, coin_code, korea_name, english_name, count(*) FILTER (WHERE NOT missed),
           list(created_time ORDER BY created_time) FILTER (WHERE missed)
    FROM docs GROUP BY ALL HAVING bool_or(missed)
"""

REPLAYED_TIME_MART = f"""
    WITH fired AS (
        SELECT * FROM ({DETECTED_SIGNALS}) AS d(feed, cross_type, coin_code, signal_code, moment, price)),
    names AS (
        SELECT * FROM ({COIN_DIMENSION_HISTORY})
            AS v(coin_code, version, english_name, korea_name, valid_from, valid_to))
    SELECT CAST(date_trunc('week', moment) AS DATE) + 7, CASE WHEN feed = 'cross' THEN cross_type ELSE feed END, moment,
           strftime(moment, '%Y-%m-%d'), strftime(moment, '%H:%M:%S'), coin_code, korea_name, english_name
    FROM fired JOIN names USING (coin_code)
    WHERE moment >= valid_from AND (valid_to IS NULL OR moment < valid_to) AND korea_name IS NOT NULL
"""
