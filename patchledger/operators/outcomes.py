"""Operators for the master table: outcome sets, registry enrichment and congruency labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.functions.values import equal_or_false, exact_recode, first_match
from patchledger.operators.attempts import is_no_tube


def raw_extract_sets(labelled: DataFrame) -> DataFrame:
    """Every row once under ``all`` and once more under its success label, if any."""
    extracts = F.when(F.col("outcome").isin("success_tube", "success_no_tube"),
                      F.array(F.lit("all"), F.col("outcome"))).otherwise(F.array(F.lit("all")))
    return labelled.withColumn("extract", F.explode(extracts))


def recombine_outcomes(extracts: DataFrame) -> DataFrame:
    """Successes with tube, tubeless successes with tube ``NA``, and the other rows.

    Status is recoded in every set, so no row is lost to a spelling.
    """
    keep = ((F.col("extract") == "success_tube") | (F.col("extract") == "success_no_tube")
            | ((F.col("extract") == "all") & (F.col("outcome") == "other")))
    tube = F.when((F.col("extract") == "success_no_tube") & is_no_tube(F.col("tube_id")),
                  F.lit("NA")).otherwise(F.col("tube_id"))
    return (extracts.where(keep)
            .withColumn("tube_id", tube)
            .withColumn("status", exact_recode(F.col("status"), rules.STATUS_RECODES)))


def enrich_with_registry(attempts: DataFrame, registry: DataFrame) -> DataFrame:
    """Left match on equal tube id; null and ``NA`` tubes never match; k matches give k rows.

    Tubeless attempts would all share one key (``NA`` or null) and land in a
    single join task; they get a unique never-matching key instead, so they
    spread evenly and the input is still read once.
    """
    reg = registry.select(F.col("tube_id").alias("registry_tube"),
                          F.col("cell_name").alias("registry_cell"),
                          *[F.col(c) for c in registry.columns
                            if c not in ("tube_id", "cell_name")])
    matchable = F.col("tube_id").isNotNull() & (F.col("tube_id") != "NA")
    keyed = attempts.withColumn("_key", F.when(matchable, F.col("tube_id")).otherwise(
        F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string"))))
    return (keyed.join(reg, F.col("_key") == F.col("registry_tube"), "left").drop("_key"))


def label_congruency(enriched: DataFrame) -> DataFrame:
    """How the attempt's cell and tube agree with the registry row it matched."""
    same_cell = equal_or_false(F.col("form_cell"), F.col("registry_cell"))
    same_tube = equal_or_false(F.col("tube_id"), F.col("registry_tube"))
    return enriched.withColumn("label", first_match([
        (same_cell & same_tube, F.lit("Matching JEM & LIMS Information")),
        (F.col("form_cell").isNull(), F.lit("Missing JEM Cell Specimen ID")),
        (F.col("registry_cell").isNull(), F.lit("Missing LIMS Cell Specimen ID")),
        (~same_cell, F.lit("Mismatching JEM & LIMS Cell Specimen ID")),
    ], F.lit("Unsure")))
