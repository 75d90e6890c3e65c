"""Helpers for the reference SQL kept beside the operators.

Each operator module has a ``*_sql`` sibling holding DuckDB SQL that states
what an operator returns, written from the definition rather than from the
Spark plan.  The SQL reads tables registered as views under their own names
and takes parameters as ``$name`` placeholders.
"""

from __future__ import annotations

from string import Template

# Typed signals of the raw log: the signal type of each row with an event
# time, null when the feed and cross type name none.
TYPED_SIGNALS = """
    SELECT *,
           CASE WHEN feed IN ('pumping', 'vol') THEN feed
                WHEN feed = 'cross' AND cross_type IN ('goldencross', 'deadcross') THEN cross_type
           END AS signal_type
    FROM signal_log
    WHERE created_time IS NOT NULL
"""


def render(sql: str, **params) -> str:
    """Fill ``$name`` placeholders with parameter values."""
    return Template(sql).substitute({k: str(v) for k, v in params.items()})
