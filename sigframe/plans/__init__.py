"""Whole runs: the daily job, the weekly rollup and the relational export,
each a sequence of DataFrame operators and rerun-safe writes."""
