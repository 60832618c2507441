"""Lenient parsers from landed text to typed columns.

Every parser returns NULL for text it cannot read instead of failing the job, so a
validation step can route such rows to a rejects table. Times are built as zone-less
``TIMESTAMP_NTZ`` from their parts, which keeps them independent of the session time
zone (a cast through a zoned timestamp would shift or lose wall-clock times that fall
in a daylight-saving gap).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like second: date, 'T' or one space, time, optional fraction.
ISO_SECOND_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?$"
# Day-first and month-first clock text with unpadded fields, e.g. 1/4/2022 1:00.
SLASH_MINUTE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
# Local time with a UTC offset, e.g. 2022-03-31T23:00:00.000+01:00.
OFFSET_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?([+-]\d{2}:?\d{2}|Z)?$"
DAY_FIRST_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
WHOLE_NUMBER_PATTERN = r"^\d+$"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"
# Spreadsheet serial days count from this date (serial 44470 is 2021-10-01).
SPREADSHEET_EPOCH = "1899-12-30"
LAST_SPREADSHEET_DAY = 2_958_465


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx).try_cast("int")


def _make_ntz(year: Column, month: Column, day: Column, hour: Column, minute: Column,
              second: Column) -> Column:
    # Year 0 is not a calendar year; make_timestamp would accept it.
    return F.when(year >= 1, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def iso_second(text: Column) -> Column:
    """``yyyy-MM-dd[T| ]HH:mm:ss[.fff]`` after trimming, truncated to the second; else NULL.

    One pattern test checks the shape; the fields then sit at fixed offsets, so a single
    string-to-``TIMESTAMP_NTZ`` cast (zone-free, rejecting impossible dates) does the
    rest without further regular-expression work per row.
    """
    t = F.trim(text)
    stamp = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    return F.when(t.rlike(ISO_SECOND_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000")),
                  stamp.try_cast("timestamp_ntz"))


def slash_minute(text: Column, day_first: bool) -> Column:
    """``d/M/yyyy H:mm`` (day-first) or ``M/d/yyyy H:mm`` (month-first); else NULL."""
    t = F.trim(text)
    p = SLASH_MINUTE_PATTERN
    first, second = _part(t, p, 1), _part(t, p, 2)
    day, month = (first, second) if day_first else (second, first)
    return F.when(
        t.rlike(p),
        _make_ntz(_part(t, p, 3), month, day, _part(t, p, 4), _part(t, p, 5), F.lit(0)),
    )


def wall_clock(text: Column) -> Column:
    """Local time with an offset, keeping the wall-clock part and dropping the offset."""
    t = F.trim(text)
    p = OFFSET_TIME_PATTERN
    return F.when(
        t.rlike(p),
        _make_ntz(_part(t, p, 1), _part(t, p, 2), _part(t, p, 3), _part(t, p, 4),
                  _part(t, p, 5), _part(t, p, 6)),
    )


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE; else NULL."""
    t = F.trim(text)
    p = ISO_DATE_PATTERN
    return F.when(t.rlike(p), F.to_date(_make_ntz(_part(t, p, 1), _part(t, p, 2),
                                                  _part(t, p, 3), F.lit(0), F.lit(0), F.lit(0))))


def day_first_or_serial_date(text: Column) -> Column:
    """Tender dates: ``dd/MM/yyyy`` day-first, or a spreadsheet serial day number."""
    t = F.trim(text)
    p = DAY_FIRST_DATE_PATTERN
    dated = F.when(
        t.rlike(p),
        F.to_date(_make_ntz(_part(t, p, 3), _part(t, p, 2), _part(t, p, 1),
                            F.lit(0), F.lit(0), F.lit(0))),
    )
    days = F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))
    # Numbers beyond the year 9999 are no dates.
    serial = F.when(days <= LAST_SPREADSHEET_DAY, F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), days))
    return F.coalesce(dated, serial)


def decimal_text(text: Column, scale: int = 9) -> Column:
    """Trimmed plain decimal text as an exact DECIMAL; NULL, '-', 'NaN' and junk give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"),
                  t.try_cast(f"decimal(28,{scale})"))


def number_text(text: Column) -> Column:
    """Trimmed number text as DOUBLE; '-', empty and junk give NULL, non-finite too."""
    t = F.trim(text)
    value = t.try_cast("double")
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$") & (F.abs(value) < float("inf")), value)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from its wall-clock text, so neither the Python
    process's nor the session's time zone can shift it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
