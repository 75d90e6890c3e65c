"""Default run parameters of the scheduled jobs.

A scheduler normally passes the run date, the week label and the load time.
These defaults are what the ``run_*`` entry points use when called with
only a session and a table folder.
"""

# Daily run: the business day just ended and the time the run loaded it.
RUN_DATE = "2025-04-13"
DAILY_LOADED_AT = "2025-04-14 00:00:00"

# Weekly rollup: the Monday label of the closed week and its load time.
WEEK_LABEL = "2025-04-14"
WEEKLY_LOADED_AT = "2025-04-14 00:05:00"

# Relational export labels: one from the weekly document store and one
# from the relational archive.
EXPORT_LABEL = "2025-01-13"
ARCHIVE_LABEL = "2024-05-13"

# Backfill and reporting ranges.
BACKFILL_FIRST_DATE = "2025-03-03"
BACKFILL_LAST_DATE = "2025-05-25"
BACKFILL_FIRST_LABEL = "2025-03-10"
BACKFILL_LAST_LABEL = "2025-05-26"

# First and last midnight at which the nightly staging runs.
FIRST_NIGHT = "2025-03-04"
LAST_NIGHT = "2025-05-26"

# Feed range read.
FEED_RANGE_LO = "2025-04-07"
FEED_RANGE_HI = "2025-04-14"

# Days whose next-day price changes are forecast.
FORECAST_FIRST_DAY = "2025-05-05"
FORECAST_LAST_DAY = "2025-05-24"
