"""Reference SQL (DuckDB) for the relational export and archive operators."""

from sigframe.functions.signals import weekly_record_id_sql
from sigframe.operators.documents_sql import KEPT_DOCUMENTS, SIGNAL_TYPE_OF_COLLECTION
from sigframe.sqlref import TYPED_SIGNALS

LABEL_DOCUMENTS = f"""
    SELECT *, {SIGNAL_TYPE_OF_COLLECTION} AS signal_type FROM ({KEPT_DOCUMENTS})
    WHERE std_dt = DATE '$label' AND {SIGNAL_TYPE_OF_COLLECTION} IS NOT NULL
"""

WEEK_INFO_EXPORT = f"""
    SELECT doc_id AS id, std_dt, signal_type, coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm
    FROM ({LABEL_DOCUMENTS})
"""

WEEK_TIME_DETAIL_EXPORT = f"""
    SELECT doc_id AS id, std_dt, signal_type, unnest(signal_time_list) AS signal_time FROM ({LABEL_DOCUMENTS})
"""

WEEK_DAY_DETAIL_EXPORT = f"""
    SELECT doc_id AS id, std_dt, signal_type, unnest(signal_day_list) AS signal_day FROM ({LABEL_DOCUMENTS})
"""

TIME_MART_FROM_DOCUMENTS = f"""
    SELECT id, std_dt, signal_type, signal_time, strftime(signal_time, '%Y-%m-%d') AS signal_dt,
           strftime(signal_time, '%H:%M:%S') AS signal_tm, coin_cd, kor_nm, eng_nm
    FROM (SELECT doc_id AS id, std_dt, signal_type, unnest(signal_time_list) AS signal_time,
                 coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm
          FROM ({LABEL_DOCUMENTS}))
"""

DAY_MART_FROM_DOCUMENTS = f"""
    SELECT doc_id AS id, signal_type, unnest(signal_day_list) AS signal_day, std_dt,
           coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm
    FROM ({LABEL_DOCUMENTS})
"""

_ID = weekly_record_id_sql("signal_type", "DATE '$label'", "coin_code", "korea_name", "english_name")

_LOG_WEEK_EVENTS = f"""
    SELECT DISTINCT doc_id, signal_type, coin_code, korea_name, english_name, created_time
    FROM ({TYPED_SIGNALS})
    WHERE signal_type IS NOT NULL
      AND coin_code IS NOT NULL AND korea_name IS NOT NULL AND english_name IS NOT NULL
      AND created_time >= DATE '$label' - INTERVAL 7 DAY AND created_time < DATE '$label'
"""

WEEK_SIGNAL_TIME_FROM_LOG = f"""
    SELECT {_ID} AS id, DATE '$label' AS std_dt, signal_type, created_time AS signal_time,
           strftime(created_time, '%Y-%m-%d') AS signal_dt, strftime(created_time, '%H:%M:%S') AS signal_tm,
           coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm
    FROM ({_LOG_WEEK_EVENTS})
"""

WEEK_SIGNAL_DAY_FROM_LOG = f"""
    SELECT {_ID} AS id, signal_type, CAST(dayofweek(created_time) AS INTEGER) AS signal_day,
           DATE '$label' AS std_dt, coin_code AS coin_cd, korea_name AS kor_nm, english_name AS eng_nm
    FROM ({_LOG_WEEK_EVENTS})
"""

SIGNAL_TYPE_OF_TABLE = """
    CASE WHEN starts_with(source_table, 'WEEK_VOL_') THEN 'vol'
         WHEN starts_with(source_table, 'WEEK_PUMPING_') THEN 'pumping'
         WHEN starts_with(source_table, 'WEEK_GOLDEN_CROSS_') THEN 'goldencross'
         WHEN starts_with(source_table, 'WEEK_DEAD_CROSS_') THEN 'deadcross' END
"""

_HEADERS = f"""
    SELECT id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, std_dt, coin_cd, kor_nm, eng_nm, count(*) AS k
    FROM week_header WHERE {SIGNAL_TYPE_OF_TABLE} IS NOT NULL GROUP BY ALL
"""


def _detail_counts(table: str, value: str) -> str:
    return f"""
    SELECT id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, {value}, count(*) AS n
    FROM {table} WHERE {SIGNAL_TYPE_OF_TABLE} IS NOT NULL GROUP BY ALL
"""


_TIME_MART_ROWS = f"""
    SELECT h.id, h.std_dt, h.signal_type, t.signal_time, h.coin_cd, h.kor_nm, h.eng_nm,
           unnest(range(CAST(ceil(t.n / h.k) AS BIGINT))) AS rep
    FROM ({_HEADERS}) h JOIN ({_detail_counts('week_time_dtl', 'signal_time')}) t
      ON h.id = t.id AND h.signal_type = t.signal_type
    WHERE h.std_dt = DATE '$label'
"""

WEEK_SIGNAL_TIME_MART = f"""
    SELECT id, std_dt, signal_type, signal_time, strftime(signal_time, '%Y-%m-%d') AS signal_dt,
           strftime(signal_time, '%H:%M:%S') AS signal_tm, coin_cd, kor_nm, eng_nm
    FROM ({_TIME_MART_ROWS})
"""

WEEK_SIGNAL_DAY_MART = f"""
    SELECT id, signal_type, signal_day, std_dt, coin_cd, kor_nm, eng_nm FROM (
        SELECT h.id, h.signal_type, d.signal_day, h.std_dt, h.coin_cd, h.kor_nm, h.eng_nm,
               unnest(range(CAST(ceil(d.n / h.k) AS BIGINT))) AS rep
        FROM ({_HEADERS}) h JOIN ({_detail_counts('week_day_dtl', 'signal_day')}) d
          ON h.id = d.id AND h.signal_type = d.signal_type
        WHERE h.std_dt = DATE '$label'
    )
"""

ORDERED_WEEK_SIGNAL_TIME = f"""
    SELECT CAST(row_number() OVER (ORDER BY std_dt DESC, kor_nm NULLS FIRST, signal_time NULLS FIRST,
                                   eng_nm NULLS FIRST, coin_cd NULLS FIRST, signal_type, id) AS INTEGER)
               AS row_pos,
           id, std_dt, signal_type, signal_time, signal_dt, signal_tm, coin_cd, kor_nm, eng_nm
    FROM ({WEEK_SIGNAL_TIME_MART})
"""

ARCHIVE_INTEGRITY_REPORT = f"""
    WITH h AS ({_HEADERS}),
    t AS (SELECT id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, count(*) AS n FROM week_time_dtl GROUP BY ALL),
    d AS (SELECT id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, count(*) AS n FROM week_day_dtl GROUP BY ALL)
    SELECT h.signal_type, h.std_dt, sum(h.k) AS header_rows, count(*) AS distinct_ids,
           count(*) FILTER (WHERE t.n IS NULL) AS ids_without_time,
           count(*) FILTER (WHERE d.n IS NULL) AS ids_without_day,
           count(*) FILTER (WHERE t.n <> d.n) AS count_mismatch_ids
    FROM h LEFT JOIN t ON h.id = t.id AND h.signal_type = t.signal_type
           LEFT JOIN d ON h.id = d.id AND h.signal_type = d.signal_type
    GROUP BY h.signal_type, h.std_dt
"""

ORPHAN_DETAIL_ROWS = f"""
    WITH h AS (SELECT DISTINCT id, {SIGNAL_TYPE_OF_TABLE} AS signal_type FROM week_header)
    SELECT 'time' AS detail, id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, signal_time,
           CAST(NULL AS INTEGER) AS signal_day
    FROM week_time_dtl x
    WHERE {SIGNAL_TYPE_OF_TABLE} IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM h WHERE h.id = x.id AND h.signal_type = {SIGNAL_TYPE_OF_TABLE.replace('source_table', 'x.source_table')})
    UNION ALL
    SELECT 'day' AS detail, id, {SIGNAL_TYPE_OF_TABLE} AS signal_type, CAST(NULL AS TIMESTAMP) AS signal_time,
           signal_day
    FROM week_day_dtl y
    WHERE {SIGNAL_TYPE_OF_TABLE} IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM h WHERE h.id = y.id AND h.signal_type = {SIGNAL_TYPE_OF_TABLE.replace('source_table', 'y.source_table')})
"""

REBUILD_WEEKLY_LISTS_FROM_ARCHIVE = f"""
    WITH r AS (
        SELECT h.id, h.std_dt, h.signal_type, h.coin_cd, h.kor_nm, h.eng_nm, t.signal_time,
               unnest(range(CAST(ceil(t.n / h.k) AS BIGINT))) AS rep
        FROM ({_HEADERS}) h JOIN ({_detail_counts('week_time_dtl', 'signal_time')}) t
          ON h.id = t.id AND h.signal_type = t.signal_type
    )
    SELECT id, std_dt, signal_type, coin_cd AS coin_code, kor_nm AS korea_name, eng_nm AS english_name,
           list(signal_time ORDER BY signal_time) AS signal_time_list,
           list(CAST(dayofweek(signal_time) AS INTEGER) ORDER BY signal_time) AS signal_day_list
    FROM r GROUP BY id, std_dt, signal_type, coin_cd, kor_nm, eng_nm
"""

MERGE_WEEK_HEADERS = f"""
    WITH docs AS (
        SELECT doc_id AS id, std_dt, {SIGNAL_TYPE_OF_COLLECTION} AS signal_type, coin_code AS coin_cd,
               korea_name AS kor_nm, english_name AS eng_nm, 'documents' AS origin
        FROM ({KEPT_DOCUMENTS}) WHERE {SIGNAL_TYPE_OF_COLLECTION} IS NOT NULL
    ),
    arch AS (
        SELECT DISTINCT id, std_dt, {SIGNAL_TYPE_OF_TABLE} AS signal_type, coin_cd, kor_nm, eng_nm,
               'archive' AS origin
        FROM week_header WHERE {SIGNAL_TYPE_OF_TABLE} IS NOT NULL
    )
    SELECT * FROM arch WHERE id NOT IN (SELECT id FROM docs)
    UNION ALL SELECT * FROM docs
"""
