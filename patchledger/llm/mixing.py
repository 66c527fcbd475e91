"""Mixing sources to target weights by drawing each document's number of copies.

Each document is repeated a Poisson-distributed number of times whose mean is its source's
target share over its present share. The draw inverts the distribution at a hash of the
document, so a rerun gives the same mixture and no state passes between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import documents, store
from patchledger.sources.tables import small

# Larger means are sums of draws of at most this mean; more than TERMS copies in one draw have a
# probability below 2**-53, the step of the hashes.
PART_MEAN = 16.0
TERMS = 70


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text for each source, and one for each document's end."""
    return docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights that lift small sources: a source's size to a power below one."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, growth: float = 1.0) -> DataFrame:
    """How often documents of each source recur on average (source, rate), so that the mixture
    has the given weights and ``growth`` times the present size. Sources without a weight or with
    a negative one have the rate 0."""
    given = weights.groupBy("source").agg(F.sum(F.greatest("weight", F.lit(0.0))).alias("__weight"))
    both = store(sizes.join(given.withColumnRenamed("source", "__source"),
                            F.col("source").eqNullSafe(F.col("__source")), "left")
                 .select("source", "size", F.coalesce("__weight", F.lit(0.0)).alias("weight")),
                 "mixing")
    size, weight = both.agg(F.sum("size"), F.sum("weight")).first()
    if not weight:
        return both.select("source", F.lit(0.0).alias("rate"))
    return both.select("source", (F.col("weight") / weight * size * growth / F.col("size"))
                       .alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat documents at their source's rate and shuffle the copies over all partitions.

    Returns the columns of ``docs`` and copy (from 1; it replaces a column of that name). A null
    source is a source of its own; sources without a rate are left out. Rows repeated with the
    same doc_id and text get the same number of copies. Null and empty texts are mixed like others.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(TERMS)),
        F.struct(F.exp(-F.col("mean")).alias("p"), F.array(F.exp(-F.col("mean"))).alias("cdf")),
        lambda a, k: F.struct(
            (a["p"] * F.col("mean") / k).alias("p"),
            F.concat(a["cdf"], F.array(F.element_at(a["cdf"], -1) + a["p"] * F.col("mean") / k))
            .alias("cdf")),
        lambda a: a["cdf"])
    table = store(rates.where("rate > 0").withColumn("parts", parts)
                  .withColumn("mean", F.col("rate") / F.col("parts"))
                  .select(F.col("source").alias("__source"), F.col("parts").alias("__parts"),
                          steps.alias("__cdf")), "mixing")

    def draw(part: F.Column) -> F.Column:
        chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed), part), 11) / 2.0**53
        return F.size(F.filter("__cdf", lambda c: c <= chance))

    copies = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.col("__parts")), F.lit(0),
                         lambda total, part: total + draw(part))
    names = [c for c in docs.columns if c != "copy"]
    return (docs.join(small(table), F.col("source").eqNullSafe(F.col("__source")))
            .select(*names, copies.alias("__copies")).where("__copies > 0")
            .select(*names, F.explode(F.sequence(F.lit(1), "__copies")).alias("copy"))
            .withColumn("__order", F.xxhash64("doc_id", F.lit(seed), "copy", "text"))
            .repartition("__order").sortWithinPartitions("__order").drop("__order"))


def mixed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its small sources lifted, at its present size."""
    return mix_tempered(documents(spark, base_dir))


def mix_tempered(docs: DataFrame) -> DataFrame:
    sizes = store(source_sizes(docs), "mixing")
    return mix_sources(docs, repetition_rates(sizes, tempered_weights(sizes)))
