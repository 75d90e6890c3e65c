"""Calendar columns of the signal model.

All times are Korean wall-clock ``TIMESTAMP_NTZ`` values, so none of these
expressions depends on the session time zone.  Weeks come in two flavours:
the staged calendar columns start weeks on Sunday (weekday 0 = Sunday,
week-of-year counted from the first Sunday), while the weekly rollup uses
Monday-to-Sunday weeks labelled with the Monday *after* the week.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

KOREA_TZ = "Asia/Seoul"


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse a ``YYYY-MM-DD`` text or pass a date through."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """Parse an ISO timestamp text or pass a datetime through."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def date_lit(value: str | _dt.date) -> Column:
    """A ``DATE`` literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def ntz_lit(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value: str | _dt.date) -> Column:
    """Midnight opening the given day, as ``TIMESTAMP_NTZ``."""
    return ntz_lit(as_date(value))


def next_day_start(value: str | _dt.date) -> Column:
    """Midnight closing the given day: the exclusive bound of 'as of d'."""
    return ntz_lit(as_date(value) + _dt.timedelta(days=1))


def _interval_seconds(start: Column, end: Column) -> Column:
    # Subtracting two TIMESTAMP_NTZ values gives an exact day-time interval;
    # its fields add up to seconds without any time-zone conversion (unlike
    # timestamp_diff, which shifts wall-clock times inside a DST gap).
    iv = end - start
    return (
        F.extract(F.lit("DAY"), iv) * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds (with fraction) from ``start`` to ``end``."""
    return _interval_seconds(start, end).cast("double")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(_interval_seconds(start, end)).cast("bigint")


def slot_number(t: Column, minutes: int) -> Column:
    """Number of the time slot of ``minutes`` (a divisor of a day) that holds ``t``, counted from 1970."""
    minute = F.hour(t) * 60 + F.minute(t)
    return F.unix_date(F.to_date(t)).cast("bigint") * (1440 // minutes) + F.floor(minute / minutes)


def slot_start(slot: Column, minutes: int) -> Column:
    """Time at which a slot numbered by :func:`slot_number` begins."""
    passed = F.make_dt_interval(hours=F.lit(0), mins=(slot * minutes).cast("int"))
    return ntz_lit("1970-01-01") + passed


def whole_second(t: Column) -> Column:
    """The time with its fraction of a second cut off."""
    second = F.extract(F.lit("SECOND"), t)
    return t - F.make_dt_interval(secs=second - F.floor(second))


def date_label(t: Column) -> Column:
    """Calendar date of an event time."""
    return F.to_date(t)


def month_number(t: Column) -> Column:
    """Month, 1 to 12."""
    return F.month(t)


def weekday_sunday0(t: Column) -> Column:
    """Weekday with Sunday 0 to Saturday 6."""
    return (F.dayofweek(t) - 1).cast("int")


def week_of_year_sunday(t: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53.

    Days before the first Sunday of the year are week 0; this is not the ISO
    week, which starts on Monday and may belong to the neighbouring year.
    """
    return F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / 7).cast("int")


def time_of_day(t: Column) -> Column:
    """24-hour ``HH:mm:ss`` text with the fraction cut off."""
    # Built from the wall-clock fields: date_format would pass the value
    # through the session time zone and shift times inside a DST gap.
    return F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t))


def date_text(t: Column) -> Column:
    """``yyyy-MM-dd`` text."""
    return F.to_date(t).cast("string")


def week_start_monday(d: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding the date ``d``."""
    return F.date_sub(d, F.weekday(d))


def week_label_of(d: Column) -> Column:
    """Label of the week holding ``d``: the Monday after that week."""
    return F.date_add(week_start_monday(d), 7)


def week_label(day: str | _dt.date) -> _dt.date:
    """Label of the week holding ``day``, as :func:`week_label_of` gives it for columns."""
    d = as_date(day)
    return d + _dt.timedelta(days=7 - d.weekday())


def previous_monday(label: str | _dt.date) -> _dt.date:
    """Monday of the week before the week holding ``label``.

    For a Monday label this is seven days earlier, so a label covers the
    seven days before it; for any other weekday the covered range is 8 to
    13 days long.
    """
    d = as_date(label)
    return d - _dt.timedelta(days=d.weekday() + 7)


def business_time(utc_ntz: Column) -> Column:
    """Shift a UTC wall-clock value to Korean wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(KOREA_TZ), utc_ntz)


def business_run_date(interval_start_utc: _dt.datetime) -> _dt.datetime:
    """Run date of a daily schedule firing at 15:00 UTC.

    The schedule passes the UTC start of its interval; adding nine hours
    gives the Korean midnight opening the business day just ended.
    """
    return interval_start_utc + _dt.timedelta(hours=9)


def business_week_label(interval_start_utc: _dt.datetime) -> _dt.datetime:
    """Label of a weekly schedule firing on Sunday 15:05 UTC: the Monday
    (Korean time) closing the week."""
    return interval_start_utc + _dt.timedelta(days=7, hours=9)


def timestamp_as_utc_instant(t: Column) -> Column:
    """Read a wall-clock ``TIMESTAMP_NTZ`` as if it were UTC and return the
    matching ``TIMESTAMP`` instant.

    Event-time watermarks need ``TIMESTAMP``; counting microseconds from the
    epoch keeps the result independent of the session time zone.
    """
    micros = _interval_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t) * 1_000_000
    return F.timestamp_micros(micros.cast("bigint"))
