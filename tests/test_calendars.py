import datetime as dt

from pyspark.sql import functions as F

from patchledger.functions import calendars as C


def test_previous_business_day_skips_weekend_and_holiday(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 16),), (dt.date(2024, 1, 15),),
                                  (dt.date(2024, 7, 5),)], "d date")
    got = {r["d"]: r["business_day"] for r in
           C.previous_business_day(days, "d").collect()}
    assert got[dt.date(2024, 1, 16)] == dt.date(2024, 1, 12)
    assert got[dt.date(2024, 1, 15)] == dt.date(2024, 1, 12)
    assert got[dt.date(2024, 7, 5)] == dt.date(2024, 7, 3)


def test_previous_business_day_beyond_a_long_closure_and_in_a_far_year(spark):
    closed = [dt.date(2024, 12, 9) + dt.timedelta(days=k) for k in range(20)]
    day = spark.createDataFrame([(dt.date(2024, 12, 30),)], "d date")
    got = C.previous_business_day(day, "d", C.holidays_frame(spark, closed)).first()
    assert got["business_day"] == dt.date(2024, 12, 6)
    day = spark.createDataFrame([(dt.date(2040, 12, 26),)], "d date")
    assert C.previous_business_day(day, "d").first()["business_day"] == dt.date(2040, 12, 24)


def test_observed_holidays():
    hol = set(C.us_federal_holidays(2021, 2022))
    assert dt.date(2021, 12, 31) in hol      # New Year 2022 fell on a Saturday
    assert dt.date(2022, 6, 20) in hol       # Juneteenth 2022 fell on a Sunday


def test_previous_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 17),), (dt.date(2024, 1, 15),)], "d date")
    start = C.week_start_before(F.col("d"))
    rows = df.select("d", start.alias("s"), F.date_add(start, 6).alias("e")).collect()
    got = {r["d"]: (r["s"], r["e"]) for r in rows}
    assert got[dt.date(2024, 1, 17)] == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
    assert got[dt.date(2024, 1, 15)] == (dt.date(2024, 1, 8), dt.date(2024, 1, 14))
