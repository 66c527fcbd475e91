"""Column expressions for the lab's clock times, form timestamps and dates.

Times are kept as wall-clock text: an offset written on the form is carried
along but never applied, so a recording at 18:30 -08:00 stays on its own day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HH:mm or HH:mm:ss, optionally followed by a space and an offset +HH:MM / -HH:MM.
CLOCK_PATTERN = (
    r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?"
    r"( ([+-])([0-9]{2}):([0-9]{2}))?$"
)
# A date as yyyy-MM-dd or MM/dd/yyyy, then end of text or a space and the rest.
ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( (.*))?$"
US_DATE_PATTERN = r"^([0-9]{2}/[0-9]{2}/[0-9]{4})( (.*))?$"

DEFAULT_OFFSET = "-0700"


def normalize_clock(text: Column, default_offset: str = DEFAULT_OFFSET) -> Column:
    """``HH:mm:ss ±HHMM``; the default offset is added unless the time is midnight.

    Text that is not a clock time gives null.
    """
    ok = text.rlike(CLOCK_PATTERN)
    hh = F.regexp_extract(text, CLOCK_PATTERN, 1)
    mm = F.regexp_extract(text, CLOCK_PATTERN, 2)
    ss_raw = F.regexp_extract(text, CLOCK_PATTERN, 4)
    ss = F.when(ss_raw == "", F.lit("00")).otherwise(ss_raw)
    clock = F.concat_ws(":", hh, mm, ss)
    sign = F.regexp_extract(text, CLOCK_PATTERN, 6)
    offset = F.concat(sign, F.regexp_extract(text, CLOCK_PATTERN, 7),
                      F.regexp_extract(text, CLOCK_PATTERN, 8))
    with_offset = (
        F.when(sign != "", F.concat_ws(" ", clock, offset))
        .when(clock == "00:00:00", clock)
        .otherwise(F.concat_ws(" ", clock, F.lit(default_offset)))
    )
    return F.when(ok, with_offset)


def date_part(text: Column) -> Column:
    """The calendar date written at the start of a form date, offset ignored."""
    iso = F.regexp_extract(text, ISO_DATE_PATTERN, 1)
    us = F.regexp_extract(text, US_DATE_PATTERN, 1)
    return F.coalesce(
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd")),
        F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(us, "MM/dd/yyyy")),
    )


def _time_part(text: Column) -> Column:
    return F.coalesce(
        F.when(text.rlike(ISO_DATE_PATTERN), F.regexp_extract(text, ISO_DATE_PATTERN, 3)),
        F.when(text.rlike(US_DATE_PATTERN), F.regexp_extract(text, US_DATE_PATTERN, 3)),
    )


def normalize_form_timestamp(text: Column, default_offset: str = DEFAULT_OFFSET) -> Column:
    """``yyyy-MM-dd HH:mm:ss ±HHMM`` from a form date; a bare date is midnight."""
    day = date_part(text)
    rest = _time_part(text)
    clock = F.when(rest == "", F.lit("00:00:00")).otherwise(normalize_clock(rest, default_offset))
    return F.when(day.isNotNull() & clock.isNotNull(),
                  F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock))


def seconds_of_day(normalized: Column) -> Column:
    """Seconds since midnight of a normalised ``HH:mm:ss`` prefix."""
    clock = F.substring(normalized, 1, 8)
    parts = F.split(clock, ":")
    return (F.get(parts, 0).try_cast("int") * 3600 + F.get(parts, 1).try_cast("int") * 60
            + F.get(parts, 2).try_cast("int"))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` by time of day (negative across midnight)."""
    return (seconds_of_day(end) - seconds_of_day(start)) / F.lit(60.0)
