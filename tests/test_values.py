import datetime as dt

from pyspark.sql import functions as F

from patchledger.functions import values as V


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strict_number_rejects_suffixes_and_nan(spark):
    df = spark.createDataFrame([(t,) for t in ["-32.46", "0.25", "n/a", "NaN", "1d", "", None,
                                                "1e3", "5.", ".5", "+3"]], "x string")
    got = [r["n"] for r in df.select(V.strict_number(F.col("x")).alias("n")).collect()]
    assert got == [-32.46, 0.25, None, None, None, None, None, None, 5.0, 0.5, 3.0]


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(32.46,), (0.25,), (0.35,), (1.015,)], "x double")
    got = [r["r"] for r in df.select(V.round_half_even(F.col("x"), 1).alias("r")).collect()]
    assert got == [32.5, 0.2, 0.4, 1.0]
    assert one(spark, V.round_half_even(F.col("x"), 2), 1.015, "x double") == 1.01


def test_versions_compare_as_integers(spark):
    parts = V.version_parts(F.col("x"))
    assert one(spark, V.version_at_least(parts, "2.0.2"), "2.0.10") is True
    assert one(spark, V.version_at_least(parts, "2"), None) is False
    assert one(spark, V.version_at_least(parts, "2.1.3"), "2.1.1") is False


def test_tube_parts(spark):
    t = F.col("x")
    assert one(spark, V.tube_date(t), "P2S4_240105_107_A01") == dt.date(2024, 1, 5)
    assert one(spark, V.tube_date(t), "P2S4_241305_107_A01") is None
    assert one(spark, V.tube_number(t), "P2S4_240105_1107_A01") == 1107
    assert one(spark, V.tube_number(t), "P2S4_240105_1x7_A01") is None
    assert one(spark, V.tube_team_number(t), "P2S4_240105_1107_A01") == 107
    assert one(spark, V.tube_prefix(t), "P2") is None
    assert one(spark, V.tube_operator_code(t), "P2") == "P2"
