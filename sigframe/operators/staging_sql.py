"""Reference SQL (DuckDB) for the staging and log-hygiene operators."""

STAGED_COLUMNS = """
    CAST(created_time AS DATE) AS std_dt,
    CAST(month(created_time) AS INTEGER) AS std_mon,
    CAST(dayofweek(created_time) AS INTEGER) AS std_day,
    CAST(strftime(created_time, '%U') AS INTEGER) AS std_week_ord,
    strftime(created_time, '%H:%M:%S') AS std_time,
    feed, cross_type, coin_code, korea_name, english_name, signal_code, created_time, price, payload, ingested_at
"""

STAGE_DAILY_SIGNALS = f"""
    SELECT {STAGED_COLUMNS}
    FROM (SELECT DISTINCT * FROM signal_log
          WHERE created_time >= DATE '$run_date' AND created_time < DATE '$run_date' + INTERVAL 1 DAY)
"""

DEDUPE_SIGNAL_LOG = """
    SELECT DISTINCT doc_id, feed, cross_type, coin_code, korea_name, english_name, signal_code,
           created_time, price, payload, ingested_at
    FROM signal_log
"""

QUARANTINE_INVALID_SIGNALS = """
    SELECT doc_id, feed, reasons FROM (
        SELECT doc_id, feed, list_sort(list_filter([
            CASE WHEN feed IS NULL OR feed NOT IN ('pumping', 'vol', 'cross') THEN 'unknown_feed' END,
            CASE WHEN created_time IS NULL THEN 'null_created_time' END,
            CASE WHEN coin_code IS NULL THEN 'null_coin_code' END,
            CASE WHEN korea_name IS NULL OR english_name IS NULL THEN 'null_name' END,
            CASE WHEN feed = 'cross' AND (cross_type IS NULL OR cross_type NOT IN ('goldencross', 'deadcross'))
                 THEN 'bad_cross_type' END,
            CASE WHEN (feed IS NULL OR feed <> 'cross') AND cross_type IS NOT NULL THEN 'stray_cross_type' END,
            CASE WHEN ingested_at < created_time THEN 'arrived_before_event' END
        ], lambda x: x IS NOT NULL)) AS reasons
        FROM (SELECT DISTINCT * FROM signal_log)
    ) WHERE len(reasons) > 0
"""

COLLAPSE_REINSERTED_EVENTS = """
    WITH d AS (SELECT DISTINCT * FROM signal_log),
    r AS (
        SELECT *,
               row_number() OVER w AS rn,
               count(*) OVER w AS copies,
               max(ingested_at) OVER w AS last_ingested_at
        FROM d
        WINDOW w AS (PARTITION BY feed, cross_type, coin_code, korea_name, english_name, signal_code,
                                  created_time, price, payload
                     ORDER BY ingested_at, doc_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    )
    SELECT doc_id, feed, cross_type, coin_code, korea_name, english_name, signal_code, created_time, price,
           payload, ingested_at, copies, last_ingested_at
    FROM r WHERE rn = 1
"""

LATE_ARRIVAL_REPORT = """
    WITH d AS (SELECT DISTINCT doc_id, feed, created_time, ingested_at FROM signal_log
               WHERE created_time IS NOT NULL)
    SELECT CAST(created_time AS DATE) AS event_dt, feed,
           count(*) AS documents,
           count(*) FILTER (WHERE ingested_at >= CAST(created_time AS DATE) + INTERVAL 1 DAY) AS late_documents,
           max(CAST(floor((epoch_us(ingested_at) - epoch_us(created_time)) / 1000000) AS BIGINT))
               AS max_delay_seconds,
           max(ingested_at) AS last_arrival
    FROM d GROUP BY ALL
"""

COIN_NAME_VARIANTS = """
    WITH p AS (
        SELECT coin_code, korea_name, english_name, count(DISTINCT doc_id) AS events,
               min(created_time) AS first_seen, max(created_time) AS last_seen
        FROM signal_log WHERE coin_code IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, count(*) OVER (PARTITION BY coin_code) AS variants FROM p
"""

READ_FEED_RANGE = """
    SELECT DISTINCT doc_id, coin_code, korea_name, english_name, signal_code, created_time
    FROM signal_log
    WHERE feed = '$feed' AND cross_type = '$direction'
      AND created_time >= TIMESTAMP '$lo' AND created_time < TIMESTAMP '$hi'
"""

DAILY_FEED_HEALTH = """
    WITH d AS (SELECT DISTINCT * FROM signal_log WHERE created_time IS NOT NULL),
    r AS (SELECT CAST(created_time AS DATE) AS event_dt, feed, count(*) AS rows
          FROM signal_log WHERE created_time IS NOT NULL GROUP BY ALL)
    SELECT d.event_dt, d.feed, r.rows, d.documents, d.events, d.invalid_documents FROM (
        SELECT CAST(created_time AS DATE) AS event_dt, feed, count(*) AS documents,
               count(DISTINCT {'f': feed, 'c': cross_type, 'k': coin_code, 'n': korea_name, 'e': english_name,
                               's': signal_code, 't': created_time, 'p': price, 'l': payload}) AS events,
               count(*) FILTER (WHERE feed IS NULL OR feed NOT IN ('pumping', 'vol', 'cross')
                                OR coin_code IS NULL OR korea_name IS NULL OR english_name IS NULL
                                OR (feed = 'cross' AND (cross_type IS NULL OR cross_type NOT IN ('goldencross', 'deadcross')))
                                OR ((feed IS NULL OR feed <> 'cross') AND cross_type IS NOT NULL)
                                OR ingested_at < created_time) AS invalid_documents
        FROM d GROUP BY ALL
    ) d JOIN r ON d.event_dt = r.event_dt AND d.feed IS NOT DISTINCT FROM r.feed
"""

LATE_RESTAGE_DAYS = """
    SELECT CAST(created_time AS DATE) AS event_dt, count(DISTINCT doc_id), max(ingested_at)
    FROM signal_log WHERE ingested_at >= CAST(created_time AS DATE) + INTERVAL 1 DAY
    GROUP BY event_dt
"""

NIGHTLY_STAGING = """
    WITH runs AS (SELECT unnest(generate_series(TIMESTAMP '$first_run', TIMESTAMP '$last_run', INTERVAL 1 DAY)) AS run_at)
    SELECT doc_id, min(run_at), CAST(created_time AS DATE), month(created_time), dayofweek(created_time),
           CAST(strftime(created_time, '%U') AS INTEGER), strftime(created_time, '%H:%M:%S'), feed, cross_type,
           coin_code, korea_name, english_name, signal_code, created_time, price, payload, ingested_at
    FROM (SELECT DISTINCT * FROM signal_log), runs
    WHERE run_at > ingested_at AND run_at >= CAST(created_time AS DATE) + INTERVAL 1 DAY
    GROUP BY ALL
"""
