"""Reference SQL (DuckDB) for the archive repair and the unified signal history."""

from sigframe.sqlref import TYPED_SIGNALS


def _typed(table: str) -> str:
    return f"(SELECT *, regexp_extract(source_table, '^(WEEK_(?:VOL|PUMPING|GOLDEN_CROSS|DEAD_CROSS))_', 1) AS kind FROM {table})"


_RECORDS = f"SELECT id, kind, count(*) AS k FROM {_typed('week_header')} GROUP BY id, kind"

REPAIRED_WEEKDAYS = f"""
    WITH records AS ({_RECORDS}),
    days AS (SELECT id, kind, signal_day, ceil(count(*) / any_value(k)) AS n, false AS restored
             FROM {_typed('week_day_dtl')} JOIN records USING (id, kind) GROUP BY id, kind, signal_day),
    times AS (SELECT id, kind, dayofweek(signal_time) AS signal_day, ceil(count(*) / any_value(k)) AS n, true AS restored
              FROM {_typed('week_time_dtl')} JOIN records USING (id, kind)
              WHERE (id, kind) NOT IN (SELECT (id, kind) FROM days) GROUP BY id, kind, signal_time)
    SELECT id, kind || '_DAY_DTL', signal_day, restored
    FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) FROM (FROM days UNION ALL FROM times))
"""

UNIFIED_HISTORY = f"""
    WITH records AS ({_RECORDS}), typed AS ({TYPED_SIGNALS}),
    names AS (SELECT * FROM (VALUES ('WEEK_VOL', 'vol'), ('WEEK_PUMPING', 'pumping'),
              ('WEEK_GOLDEN_CROSS', 'goldencross'), ('WEEK_DEAD_CROSS', 'deadcross')) AS t(kind, signal_type)),
    archived AS (SELECT id, kind, signal_time, ceil(count(*) / any_value(k)) AS events
                 FROM {_typed('week_time_dtl')} JOIN records USING (id, kind) GROUP BY id, kind, signal_time),
    sources AS (
        SELECT signal_type, coin_cd AS coin_code, kor_nm AS korea_name, eng_nm AS english_name, signal_time, events
        FROM archived JOIN (SELECT DISTINCT * FROM {_typed('week_header')}) USING (id, kind) JOIN names USING (kind)
        UNION ALL
        SELECT signal_type, coin_code, korea_name, english_name, date_trunc('second', t), count(*)
        FROM (SELECT *, unnest(signal_time_list) AS t FROM weekly_signal_doc)
        JOIN names ON collection = lower(kind) || '_time' GROUP BY doc_id, signal_type, coin_code, korea_name, english_name, date_trunc('second', t)
        UNION ALL
        SELECT signal_type, coin_code, korea_name, english_name, date_trunc('second', created_time), count(DISTINCT doc_id)
        FROM typed WHERE signal_type IS NOT NULL AND coin_code IS NOT NULL AND korea_name IS NOT NULL
                         AND english_name IS NOT NULL GROUP BY ALL)
    SELECT signal_type, coin_code, korea_name, english_name, CAST(signal_time AS TIMESTAMP), CAST(max(events) AS BIGINT)
    FROM sources GROUP BY ALL
"""
