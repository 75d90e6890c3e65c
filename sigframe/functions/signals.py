"""Signal typing, coin identity and record ids.

A signal's type comes from the feed it landed in: the ``pumping`` and
``vol`` feeds name it directly, while the ``cross`` feed carries the
direction in ``cross_type``.  Only the exact values ``goldencross`` and
``deadcross`` are valid directions; other spellings are staged but never
typed.

A coin is the exact triple (coin_code, korea_name, english_name).  Renames
and dirty names therefore split a coin on purpose, and null parts are kept
as values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feed names of the raw log.
FEEDS = ("pumping", "vol", "cross")
# The two cross directions, spelled exactly as the detector writes them.
CROSS_TYPES = ("goldencross", "deadcross")
# The four signal types.
SIGNAL_TYPES = ("vol", "pumping", "goldencross", "deadcross")

# Coin triple.
COIN_KEY = ("coin_code", "korea_name", "english_name")
# The same triple under the relational column names.
RELATIONAL_KEY = ("coin_cd", "kor_nm", "eng_nm")

# Weekly document collection -> signal type.
COLLECTION_TYPES = {
    "week_vol_time": "vol",
    "week_pumping_time": "pumping",
    "week_golden_cross_time": "goldencross",
    "week_dead_cross_time": "deadcross",
}

# Relational table-name prefix -> signal type.  Header tables end in
# _INFO, detail tables in _TIME_DTL or _DAY_DTL.
TABLE_PREFIX_TYPES = {
    "WEEK_VOL": "vol",
    "WEEK_PUMPING": "pumping",
    "WEEK_GOLDEN_CROSS": "goldencross",
    "WEEK_DEAD_CROSS": "deadcross",
}


class UnknownFeedError(ValueError):
    """Raised for a feed or cross direction that no job knows."""


def validate_feed(feed: str, direction: str | None = None) -> None:
    """Check a feed argument and, for the cross feed, its direction.

    ``direction`` is required for ``cross`` and must be absent otherwise.
    """
    if feed not in FEEDS:
        raise UnknownFeedError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    if feed == "cross":
        if direction not in CROSS_TYPES:
            raise UnknownFeedError(f"unknown cross direction {direction!r}; expected one of {CROSS_TYPES}")
    elif direction is not None:
        raise UnknownFeedError(f"feed {feed!r} takes no cross direction")


def validate_feed_name(feed: str) -> None:
    """Check a feed argument alone."""
    if feed not in FEEDS:
        raise UnknownFeedError(f"unknown feed {feed!r}; expected one of {FEEDS}")


def validate_signal_type(signal_type: str) -> None:
    if signal_type not in SIGNAL_TYPES:
        raise UnknownFeedError(f"unknown signal type {signal_type!r}; expected one of {SIGNAL_TYPES}")


def signal_type_of(feed: Column, cross_type: Column) -> Column:
    """Signal type of a raw document, null when it has none."""
    return (
        F.when(feed.isin("pumping", "vol"), feed)
        .when((feed == F.lit("cross")) & cross_type.isin(*CROSS_TYPES), cross_type)
    )


def signal_type_of_collection(collection: Column) -> Column:
    """Signal type of a weekly document collection name."""
    expr = None
    for name, typ in COLLECTION_TYPES.items():
        expr = (F.when if expr is None else expr.when)(collection == F.lit(name), F.lit(typ))
    return expr


def signal_type_of_table(table_name: Column) -> Column:
    """Signal type of a relational table name, from its prefix."""
    expr = None
    for prefix, typ in TABLE_PREFIX_TYPES.items():
        cond = table_name.startswith(prefix + "_")
        expr = (F.when if expr is None else expr.when)(cond, F.lit(typ))
    return expr


def header_table_of(signal_type: Column) -> Column:
    """Name of the relational header table of a signal type."""
    prefixes = F.create_map(*[F.lit(x) for prefix, typ in TABLE_PREFIX_TYPES.items() for x in (typ, prefix)])
    return F.concat(prefixes[signal_type], F.lit("_INFO"))


def feeds_of(signal_types) -> list[str]:
    """The feeds that carry signals of these types."""
    return sorted({"cross" if t in CROSS_TYPES else t for t in signal_types})


def null_safe_key_match(left: DataFrame, right: DataFrame, key=COIN_KEY) -> Column:
    """Join condition matching coin triples exactly, null parts equal."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def complete_key(key=COIN_KEY) -> Column:
    """True when no part of the coin triple is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])


def _encode_part(c: Column) -> Column:
    # Length-prefixed so that no two different tuples share an encoding;
    # a null part becomes '~', which no length prefix starts with.
    text = c.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def record_id(*parts: Column) -> Column:
    """Deterministic text id of a tuple: equal tuples give equal ids.

    Used as the weekly record id shared by a header and its detail rows, so
    reruns produce the same ids instead of new ones.
    """
    return F.sha2(F.concat(*[_encode_part(p) for p in parts]), 256)


def weekly_record_id(signal_type: Column, label: Column, key=COIN_KEY) -> Column:
    """Id of the weekly record of (signal type, week label, coin)."""
    return record_id(signal_type, label.cast("date").cast("string"), *[F.col(c) for c in key])


# DuckDB form of :func:`weekly_record_id`, used by the reference SQL.
WEEKLY_RECORD_ID_SQL = (
    "sha256(coalesce(cast(strlen({t}) as varchar) || ':' || {t}, '~')"
    " || coalesce(cast(strlen(strftime({d}, '%Y-%m-%d')) as varchar) || ':' || strftime({d}, '%Y-%m-%d'), '~')"
    " || coalesce(cast(strlen({a}) as varchar) || ':' || {a}, '~')"
    " || coalesce(cast(strlen({b}) as varchar) || ':' || {b}, '~')"
    " || coalesce(cast(strlen({c}) as varchar) || ':' || {c}, '~'))"
)


def weekly_record_id_sql(t: str, d: str, a: str, b: str, c: str) -> str:
    return WEEKLY_RECORD_ID_SQL.format(t=t, d=d, a=a, b=b, c=c)


def typed_signals(log: DataFrame) -> DataFrame:
    """Raw log rows that carry a valid signal type, with ``signal_type``.

    Rows with a null event time are dropped: no job can place them.
    """
    return log.withColumn("signal_type", signal_type_of(F.col("feed"), F.col("cross_type"))).where(
        F.col("signal_type").isNotNull() & F.col("created_time").isNotNull()
    )
