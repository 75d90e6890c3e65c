"""Spark-native analytics for exchange market-signal events.

The package stages raw golden-cross, dead-cross, pump and volume-alert
signals by business day, classifies every coin by the order of its latest
signals, rolls weeks up into per-coin lists, flattens those lists into
relational header, detail and mart tables, and keeps all of it running as
batch jobs, one-job backfills and Structured Streaming queries.

Every transform is a DataFrame-to-DataFrame function; reading and writing
live in :mod:`sigframe.sources`, job orchestration in :mod:`sigframe.plans`
and continuous ingestion in :mod:`sigframe.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
