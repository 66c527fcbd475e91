"""Jobs that watch the lab's work: each reads a folder of tables and returns a table to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.operators import analysis
from patchledger.operators import attempts as att
from patchledger.operators import qc
from patchledger.plans.lab import Lab


def _tubes(lab: Lab) -> DataFrame:
    """Successful attempts with a patch tube."""
    return att.filter_successful(att.classify_tube_status(att.recode_values(lab.ingested())))


def attempt_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attempt field that an edited copy of a form changed."""
    return analysis.attempt_changes(Lab(spark, base_dir).ingested())


def tube_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many patch tubes of each cohort and month were registered, recorded and sequenced."""
    lab = Lab(spark, base_dir)
    stages = analysis.tube_stages(
        lab.table("specimens"), lab.table("ephys_roi_results"),
        qc.extract_qc_flags(qc.scan_sidecars(lab.table("sidecar_files"))),
        qc.union_sequencing(lab.table("sequencing_results")))
    return analysis.tube_funnel(_tubes(lab), stages)


def stimulus_pass_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly pass rate of every stimulus."""
    lab = Lab(spark, base_dir)
    return analysis.stimulus_pass_rates(*[lab.table(n) for n in (
        "ephys_sweeps", "ephys_stimuli", "specimens", "ephys_roi_results")])


def feature_outliers(spark: SparkSession, base_dir: str, k: float = 3) -> DataFrame:
    """Electrophysiology values far outside those of the same species, such as in a wrong unit."""
    lab = Lab(spark, base_dir)
    species = analysis.cell_species(*[lab.table(n) for n in ("specimens", "donors", "organisms")])
    return analysis.feature_outliers(lab.table("ephys_features"), species, k)


def solution_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amplification failures by batch of blank, internal and bath solution."""
    lab = Lab(spark, base_dir)
    dates = {"blank": F.col("blank_fill_date"), "internal": att.h("internalFillDate"),
             "acsf": att.h("acsfProductionDate")}
    batches = F.explode(F.array(*[F.struct(
        F.lit(name).alias("solution"), F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(
            text, "yyyy-MM-dd")).alias("batch_date")) for name, text in dates.items()]))
    uses = _tubes(lab).select("tube_id", F.col("experiment_date").alias("day"), batches.alias("b")).select(
        "tube_id", "day", "b.*")
    cells = lab.table("specimens").select(F.col("patched_cell_container").alias("tube_id"),
                                          F.col("name").alias("cell_name"))
    return analysis.solution_batches(uses, cells, qc.union_sequencing(lab.table("sequencing_results")))


def qc_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings and sweeps on which result files and the registry disagree."""
    lab = Lab(spark, base_dir)
    results = lab.table("ephys_roi_results").select(
        F.col("id").alias("ephys_roi_result_id"), F.col("storage_directory").alias("directory"),
        "workflow_state")
    cells = lab.table("specimens").select(F.col("id").alias("cell_id"), "ephys_roi_result_id").join(
        results, "ephys_roi_result_id")
    files = qc.scan_sidecars(lab.table("sidecar_files"))
    return analysis.qc_conflicts(
        cells, lab.table("ephys_sweeps"), lab.table("ephys_features"), qc.extract_qc_flags(files),
        qc.extract_feature_states(files), qc.extract_sweep_tags(files))


def suggest_matches(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    """Registry cells that patch tubes without one were probably meant to be."""
    lab = Lab(spark, base_dir)
    return analysis.suggest_matches(_tubes(lab), lab.table("specimens"), max_distance)
