"""DataFrame-to-DataFrame operators of the signal pipeline.

* ``staging``: daily staging with calendar columns, log de-duplication,
  quarantine, late-arrival and feed-health reports, feed-range reads.
* ``state``: per-coin cross state as of a run date and the four daily
  snapshots.
* ``weekly``: weekly per-coin time and weekday lists, single weeks and ranges.
* ``documents``: the weekly document store: rerun copies, validation, order.
* ``export``: relational headers, details and marts, and archive audits.
* ``activity``: counts and profiles over the log, exact and approximate.
* ``sequences``: as-of and next-event lookups, gaps and state transitions.
* ``history``: snapshot backfills and the late-arrival snapshot drift.

Each module's ``*_sql`` sibling states the same results in DuckDB SQL.
"""
