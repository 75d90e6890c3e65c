"""Reference SQL (DuckDB) for the weekly document operators."""

# Kept document of each rerun group, with the group's size.
KEPT_DOCUMENTS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *,
               row_number() OVER g AS rn,
               count(*) OVER (PARTITION BY collection, std_dt, coin_code, korea_name, english_name) AS copies
        FROM weekly_signal_doc
        WINDOW g AS (PARTITION BY collection, std_dt, coin_code, korea_name, english_name
                     ORDER BY loaded_at DESC, doc_id DESC)
    ) WHERE rn = 1
"""

SIGNAL_TYPE_OF_COLLECTION = """
    CASE collection WHEN 'week_vol_time' THEN 'vol' WHEN 'week_pumping_time' THEN 'pumping'
                    WHEN 'week_golden_cross_time' THEN 'goldencross'
                    WHEN 'week_dead_cross_time' THEN 'deadcross' END
"""

DEDUPE_WEEKLY_DOCS = f"""
    SELECT doc_id, collection, std_dt, coin_code, korea_name, english_name, signal_time_list,
           signal_day_list, loaded_at, copies
    FROM ({KEPT_DOCUMENTS})
"""

VALIDATE_WEEKLY_DOCS = """
    WITH r AS (
        SELECT *,
               row_number() OVER (PARTITION BY collection, std_dt, coin_code, korea_name, english_name
                                  ORDER BY loaded_at DESC, doc_id DESC) AS rn,
               std_dt - (isodow(std_dt) - 1 + 7) * INTERVAL 1 DAY AS first_day
        FROM weekly_signal_doc
    ), c AS (
        SELECT doc_id, list_sort(list_filter([
            CASE WHEN len(signal_time_list) <> len(signal_day_list) THEN 'length_mismatch' END,
            CASE WHEN coalesce(list_bool_or(list_transform(signal_time_list, lambda t, i:
                     i <= len(signal_day_list) AND t IS NOT NULL AND signal_day_list[i] IS NOT NULL
                     AND dayofweek(t) <> signal_day_list[i])), false) THEN 'day_mismatch' END,
            CASE WHEN coalesce(list_bool_or(list_transform(signal_time_list, lambda t:
                     t < first_day OR t >= std_dt)), false) THEN 'out_of_range' END,
            CASE WHEN coalesce(list_bool_or(list_transform(signal_time_list, lambda t, i:
                     i > 1 AND t < signal_time_list[i - 1])), false) THEN 'unsorted' END,
            CASE WHEN isodow(std_dt) <> 1 THEN 'not_monday' END,
            CASE WHEN rn > 1 THEN 'rerun_copy' END
        ], lambda x: x IS NOT NULL)) AS reasons
        FROM r
    )
    SELECT doc_id, reasons FROM c WHERE len(reasons) > 0
"""

NORMALIZE_WEEKLY_DOC_ORDER = """
    WITH z AS (
        SELECT *, list_sort(list_transform(signal_time_list, lambda t, i:
                      {'t': t, 'd': signal_day_list[i]})) AS pairs
        FROM weekly_signal_doc
    )
    SELECT doc_id, collection, std_dt, coin_code, korea_name, english_name,
           CASE WHEN len(signal_time_list) = len(signal_day_list)
                THEN list_transform(pairs, lambda p: p.t) ELSE signal_time_list END AS signal_time_list,
           CASE WHEN len(signal_time_list) = len(signal_day_list)
                THEN list_transform(pairs, lambda p: p.d) ELSE signal_day_list END AS signal_day_list,
           loaded_at
    FROM z
"""

WEEKDAY_PROFILE_FROM_DOCS = f"""
    WITH k AS (SELECT *, {SIGNAL_TYPE_OF_COLLECTION} AS signal_type FROM ({KEPT_DOCUMENTS})),
    e AS (SELECT std_dt, signal_type, doc_id, unnest(signal_day_list) AS signal_day FROM k
          WHERE signal_type IS NOT NULL)
    SELECT std_dt, signal_type, signal_day, count(*) AS events, count(DISTINCT doc_id) AS coins
    FROM e GROUP BY ALL
"""
