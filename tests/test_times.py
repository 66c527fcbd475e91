from pyspark.sql import functions as F

from patchledger.functions import times as T


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r["r"] for r in df.select(fn(F.col("x")).alias("r")).collect()]


def test_clock_times_keep_or_add_offset(spark):
    got = apply(spark, T.normalize_clock,
                ["09:22:57 -07:00", "13:11", "00:00:00", "00:00", "24:00:00", "??", None,
                 "12:17:37", "18:30:00 -08:00"])
    assert got == ["09:22:57 -0700", "13:11:00 -0700", "00:00:00", "00:00:00", None, None,
                   None, "12:17:37 -0700", "18:30:00 -0800"]


def test_form_timestamps(spark):
    got = apply(spark, T.normalize_form_timestamp,
                ["2017-09-11 09:22:57 -07:00", "04/22/2018 10:15", "2024-01-05",
                 "2024-02-30 10:00:00", "yesterday", "2024-01-05 junk"])
    assert got == ["2017-09-11 09:22:57 -0700", "2018-04-22 10:15:00 -0700",
                   "2024-01-05 00:00:00", None, None, None]


def test_durations_go_negative_across_midnight(spark):
    df = spark.createDataFrame([("23:59:00 -0700", "00:01:00")], "a string, b string")
    got = df.select(T.minutes_between(F.col("a"), F.col("b")).alias("m")).first()["m"]
    assert got == -1438.0
