"""Reference SQL (DuckDB) for the history of coin names."""

COIN_DIMENSION_HISTORY = """
    WITH docs AS (
        SELECT DISTINCT doc_id, coin_code, created_time, trim(nfc_normalize(english_name), ' ') AS english_name,
               trim(nfc_normalize(korea_name), ' ') AS korea_name
        FROM signal_log WHERE coin_code IS NOT NULL AND created_time IS NOT NULL AND english_name IS NOT NULL),
    steps AS (
        SELECT *, CASE WHEN lag(english_name) OVER w = english_name THEN 0 ELSE 1 END AS step
        FROM docs WINDOW w AS (PARTITION BY coin_code ORDER BY created_time, doc_id)),
    numbered AS (
        SELECT *, sum(step) OVER (PARTITION BY coin_code ORDER BY created_time, doc_id) AS version FROM steps),
    versions AS (
        SELECT coin_code, CAST(version AS INTEGER) AS version, english_name,
               last(korea_name ORDER BY created_time, doc_id) FILTER (WHERE korea_name IS NOT NULL) AS korea_name,
               min(created_time) AS valid_from
        FROM numbered GROUP BY coin_code, version, english_name)
    SELECT *, lead(valid_from) OVER (PARTITION BY coin_code ORDER BY version) FROM versions
"""
