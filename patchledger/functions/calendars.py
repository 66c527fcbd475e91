"""Business-day and week arithmetic for choosing a report's default dates.

Holidays are a small DataFrame generated from rules (one row per holiday per
year), so the per-date lookups stay joins and date arithmetic on Spark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    first = dt.date(year, month, 1)
    shift = (weekday - first.weekday()) % 7
    return first + dt.timedelta(days=shift + 7 * (n - 1))


def _last_weekday(year: int, month: int, weekday: int) -> dt.date:
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def _observed(day: dt.date) -> dt.date:
    """Saturday holidays are observed on Friday, Sunday holidays on Monday."""
    if day.weekday() == 5:
        return day - dt.timedelta(days=1)
    if day.weekday() == 6:
        return day + dt.timedelta(days=1)
    return day


def us_federal_holidays(first_year: int, last_year: int) -> list[dt.date]:
    """US federal holidays as observed, by the statutory rules."""
    days = []
    for y in range(first_year, last_year + 1):
        fixed = [dt.date(y, 1, 1), dt.date(y, 7, 4), dt.date(y, 11, 11), dt.date(y, 12, 25)]
        if y >= 2021:
            fixed.append(dt.date(y, 6, 19))
        days.extend(_observed(d) for d in fixed)
        days.extend([
            _nth_weekday(y, 1, 0, 3),   # Martin Luther King Jr. Day
            _nth_weekday(y, 2, 0, 3),   # Washington's Birthday
            _last_weekday(y, 5, 0),     # Memorial Day
            _nth_weekday(y, 9, 0, 1),   # Labor Day
            _nth_weekday(y, 10, 0, 2),  # Columbus Day
            _nth_weekday(y, 11, 3, 4),  # Thanksgiving
        ])
    return sorted(set(days))


def holidays_frame(spark: SparkSession, holidays: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in holidays], "holiday date")


def _longest_closure(holidays: set[dt.date]) -> int:
    """Days from the first to the last of the longest run of weekend days and holidays."""
    longest = 2
    for day in holidays:
        start = end = day
        while (before := start - dt.timedelta(days=1)).weekday() > 4 or before in holidays:
            start = before
        while (after := end + dt.timedelta(days=1)).weekday() > 4 or after in holidays:
            end = after
        longest = max(longest, (end - start).days + 1)
    return longest


def previous_business_day(df: DataFrame, date_col: str, holidays: DataFrame | None = None,
                          out_col: str = "business_day") -> DataFrame:
    """Add the greatest date strictly before ``date_col`` that is a weekday and no holiday.

    ``holidays`` is a calendar (one row per closed day); by default the US federal holidays of
    all years that the dates fall in. The days before each date are tried as far back as the
    calendar's longest closure reaches.
    """
    if holidays is None:
        first, last = df.agg(F.year(F.min(date_col)), F.year(F.max(date_col))).first()
        holidays = holidays_frame(df.sparkSession, us_federal_holidays(first - 1, last + 1)
                                  if first else [])
    closed = {r["holiday"] for r in holidays.where("holiday is not null").distinct().collect()}
    cands = (
        df.select(date_col).distinct()
        .withColumn("_back", F.explode(F.sequence(F.lit(1), F.lit(_longest_closure(closed) + 1))))
        .withColumn("_cand", F.date_sub(F.col(date_col), F.col("_back")))
        .where(F.dayofweek("_cand").between(2, 6))
        .join(holidays.select(F.col("holiday").alias("_cand")), "_cand", "left_anti")
        .groupBy(date_col).agg(F.max("_cand").alias(out_col))
    )
    return df.join(cands, date_col, "left")


def week_start_before(day: Column) -> Column:
    """Monday of the week before the week holding ``day`` (weeks run Monday-Sunday)."""
    return F.date_sub(F.date_trunc("week", day).cast("date"), 7)
