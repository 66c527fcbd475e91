from pyspark.sql import functions as F

from patchledger.functions import regions as R


def test_reference_rules_on_worked_cases(spark):
    df = spark.createDataFrame([(v,) for v in ["VISp, layer 2/3", "MH", "Visp1", "None, None",
                                               "ILA"]], "roi string")
    norm = R.normalize_region(F.col("roi"))
    rows = df.select(R.region_major(norm).alias("major"), R.region_minor(norm).alias("minor"),
                     R.classify_region(R.region_major(norm)).alias("cls")).collect()
    assert [tuple(r) for r in rows] == [
        ("VISp", "L2-3", "Cortical"), ("EPI", "MH", "Subcortical"), ("VISp", "L1", "Cortical"),
        ("NA", "NA", "Unknown"), ("ILA", "L", "ILA")]


def test_rewrites_test_the_value_before_rewriting(spark):
    # a plain chain of replaces would turn VISp_L1 into VISp_L_L1
    df = spark.createDataFrame([("Visp1",)], "roi string")
    assert df.select(R.normalize_region(F.col("roi")).alias("r")).first()["r"] == "VISp_L1"
