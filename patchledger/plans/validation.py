"""Validation jobs: declared field rules over every ingestible form and its attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchledger.operators import validate
from patchledger.plans.lab import Lab

COLUMNS = ("form_path", "attempt", "field", "rule", "value", "message")


def _forms(lab: Lab) -> DataFrame:
    return lab.good_forms().select("path", "content", "vparts", "form_version")


def validate_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-rule violations of every form, one row each."""
    return validate.validate_forms(_forms(Lab(spark, base_dir))).select(*COLUMNS)


def validate_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempt-rule violations, by form and attempt."""
    return validate.validate_attempts(_forms(Lab(spark, base_dir))).select(*COLUMNS)


def validate_tubes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extraction-rule violations of successful attempts that passed attempt validation."""
    lab = Lab(spark, base_dir)
    return validate.validate_tubes(lab.good_forms(), lab.table("rig_operators")).select(*COLUMNS)
