"""Reference SQL (DuckDB) for the weekly list operators."""

from sigframe.functions.signals import weekly_record_id_sql
from sigframe.sqlref import TYPED_SIGNALS

_ID = weekly_record_id_sql("signal_type", "std_dt", "coin_code", "korea_name", "english_name")

# Events of one week, one row per document, complete coin triples only.
_WEEK_EVENTS = f"""
    SELECT DISTINCT doc_id, signal_type, coin_code, korea_name, english_name, created_time
    FROM ({TYPED_SIGNALS})
    WHERE signal_type IS NOT NULL
      AND coin_code IS NOT NULL AND korea_name IS NOT NULL AND english_name IS NOT NULL
"""


def _weekly(type_filter: str) -> str:
    return f"""
    WITH e AS ({_WEEK_EVENTS}),
    w AS (
        SELECT DATE '$label' AS std_dt, signal_type, coin_code, korea_name, english_name,
               list(created_time ORDER BY created_time) AS signal_time_list,
               list(CAST(dayofweek(created_time) AS INTEGER) ORDER BY created_time) AS signal_day_list
        FROM e
        WHERE CAST(created_time AS DATE) >= DATE '$lo' AND CAST(created_time AS DATE) < DATE '$label'
          AND {type_filter}
        GROUP BY signal_type, coin_code, korea_name, english_name
    )
    SELECT {_ID} AS id, std_dt, signal_type, coin_code, korea_name, english_name,
           signal_time_list, signal_day_list, TIMESTAMP '$loaded_at' AS loaded_at
    FROM w
"""


WEEKLY_VOL = _weekly("signal_type = 'vol'")
WEEKLY_PUMPING = _weekly("signal_type = 'pumping'")
WEEKLY_GOLDEN_CROSS = _weekly("signal_type = 'goldencross'")
WEEKLY_DEAD_CROSS = _weekly("signal_type = 'deadcross'")
WEEKLY_ROLLUP = _weekly("TRUE")

BACKFILL_WEEKLY_ROLLUPS = f"""
    WITH e AS ({_WEEK_EVENTS}),
    w AS (
        SELECT CAST(date_trunc('week', CAST(created_time AS DATE)) + INTERVAL 7 DAY AS DATE) AS std_dt,
               signal_type, coin_code, korea_name, english_name,
               list(created_time ORDER BY created_time) AS signal_time_list,
               list(CAST(dayofweek(created_time) AS INTEGER) ORDER BY created_time) AS signal_day_list
        FROM e
        WHERE CAST(created_time AS DATE) >= DATE '$first_label' - INTERVAL 7 DAY
          AND CAST(created_time AS DATE) < DATE '$last_label'
        GROUP BY ALL
    )
    SELECT {_ID} AS id, std_dt, signal_type, coin_code, korea_name, english_name,
           signal_time_list, signal_day_list
    FROM w
"""
