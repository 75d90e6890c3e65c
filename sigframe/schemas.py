"""Declared schemas of the input tables.

Reads always pass a schema, so a file with a missing or renamed column
fails loudly instead of being silently inferred.
"""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_I = T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SIGNAL_LOG = _struct(
    ("doc_id", _S),
    ("feed", _S),
    ("cross_type", _S),
    ("coin_code", _S),
    ("korea_name", _S),
    ("english_name", _S),
    ("signal_code", _S),
    ("created_time", _TS),
    ("price", T.DoubleType()),
    ("payload", _S),
    ("ingested_at", _TS),
)

WEEKLY_SIGNAL_DOC = _struct(
    ("doc_id", _S),
    ("collection", _S),
    ("std_dt", _D),
    ("coin_code", _S),
    ("korea_name", _S),
    ("english_name", _S),
    ("signal_time_list", T.ArrayType(_TS)),
    ("signal_day_list", T.ArrayType(_I)),
    ("loaded_at", _TS),
)

WEEK_HEADER = _struct(
    ("id", _S),
    ("source_table", _S),
    ("std_dt", _D),
    ("coin_cd", _S),
    ("kor_nm", _S),
    ("eng_nm", _S),
)

WEEK_TIME_DTL = _struct(("id", _S), ("source_table", _S), ("signal_time", _TS))

WEEK_DAY_DTL = _struct(("id", _S), ("source_table", _S), ("signal_day", _I))

# Amounts are whole numbers: price in ten-thousandths of the quote currency,
# volume in thousandths of a coin.
PRICE_TICKS = _struct(
    ("trade_id", _S),
    ("coin_code", _S),
    ("traded_at", _TS),
    ("price", T.LongType()),
    ("volume", T.LongType()),
)

EVENTS = _struct(
    ("event_id", T.LongType()),
    ("ts", _TS),
    ("user_id", T.LongType()),
    ("event_type", _S),
    ("value", T.DoubleType()),
    ("props", _S),
)

TABLES = {
    "signal_log": SIGNAL_LOG,
    "weekly_signal_doc": WEEKLY_SIGNAL_DOC,
    "week_header": WEEK_HEADER,
    "week_time_dtl": WEEK_TIME_DTL,
    "week_day_dtl": WEEK_DAY_DTL,
    "price_ticks": PRICE_TICKS,
    "events": EVENTS,
}

# Calendar columns added by daily staging, in output order.
CALENDAR_COLUMNS = ("std_dt", "std_mon", "std_day", "std_week_ord", "std_time")

# Raw log columns copied through by staging, in output order.
STAGED_LOG_COLUMNS = (
    "feed",
    "cross_type",
    "coin_code",
    "korea_name",
    "english_name",
    "signal_code",
    "created_time",
    "price",
    "payload",
    "ingested_at",
)
