"""Runnable jobs: each takes a SparkSession and the folder of the lab's tables.

Every function here reads the tables from ``base_dir`` and returns a
DataFrame; jobs that publish files write them under the session's shared
work folder (see :mod:`patchledger.sources.sinks`) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.functions import calendars
from patchledger.operators import attempts as att
from patchledger.operators import qc
from patchledger.operators import reconcile as rec
from patchledger.operators import registry as reg
from patchledger.plans.lab import Lab, clean_attempts
from patchledger.sources import forms
from patchledger.sources.sinks import materialize

KEY = ("form_path", "attempt")


# ---- forms and attempts ------------------------------------------------------------------

def scan_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form files young enough for a run on 2025-01-01 (123-day window)."""
    return forms.scan_forms(Lab(spark, base_dir).form_files())


def form_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form files quarantined with the first reason that applies."""
    return forms.form_rejects(Lab(spark, base_dir).parsed_forms)


def compact_form_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form files compacted to one row per path with parsed header fields."""
    return forms.compact_form_files(Lab(spark, base_dir).form_files())


def flatten_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per attempt of every good form."""
    return Lab(spark, base_dir).flat_attempts().select(
        "form_path", "slice_name", "form_version", "experiment_date", "attempt", "cell_id",
        "status", "tube_raw")


def harmonize_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Migrated attempt fields read from the location each form version used."""
    df = att.harmonize_versions(Lab(spark, base_dir).flat_attempts())
    return df.where(F.col("attempt").isNotNull()).select(
        *KEY, F.col("depth_text").alias("depth"),
        F.col("retraction_end_text").alias("retraction_end"), "blank_fill_date",
        F.col("bath_time_start_text").alias("bath_time_start"),
        F.col("break_in_end_text").alias("break_in_end"),
        F.col("bath_resistance_text").alias("bath_resistance"))


def normalize_operator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator login of every form."""
    lab = Lab(spark, base_dir)
    form_level = (lab.good_forms().select(
        F.col("path").alias("form_path"), "vparts",
        F.col("doc").alias("h")))
    return (att.normalize_operator(form_level, lab.table("rig_operators"))
            .select("form_path", "rig_operator_raw", "rig_operator", "p_user"))


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form timestamp and attempt times in one text format with an offset."""
    df = att.normalize_timestamps(att.harmonize_versions(Lab(spark, base_dir).flat_attempts()))
    return df.where(F.col("attempt").isNotNull()).select(
        *KEY, "form_timestamp", "time_start", "time_whole_cell_start", "time_extraction_start",
        "time_extraction_end", "time_retraction_end")


def resolve_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brain-region text of each attempt."""
    return att.resolve_roi(Lab(spark, base_dir).flat_attempts()).select(*KEY, "roi")


def build_tube_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full tube id of each attempt."""
    return Lab(spark, base_dir).ingested().select(*KEY, "tube_id")


INGEST_COLUMNS = ("form_path", "slice_name", "form_version", "experiment_date", "form_timestamp",
                  "rig_operator", "attempt", "cell_id", "status", "tube_id", "roi", "project",
                  "slice_level_project")


def ingest_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingest job: attempts and rejects written, attempts read back."""
    from patchledger.plans.ingest import run_ingest
    return run_ingest(spark, base_dir)


def recode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical status, reporter, post-patch state and project name."""
    df = att.recode_values(Lab(spark, base_dir).flat_attempts())
    return df.select(*KEY, "status_recoded", "reporter", "post_patch",
                     F.col("project_name").alias("project"))


def classify_tube_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patch tube, success without tube, or no experiment."""
    df = att.classify_tube_status(att.recode_values(Lab(spark, base_dir).ingested()))
    return df.select(*KEY, "tube_status")


def classify_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species of each form's slice by name prefix."""
    forms_df = Lab(spark, base_dir).good_forms().select(
        F.col("path").alias("form_path"), F.col("doc.limsSpecName").alias("slice_name"))
    return att.classify_species(forms_df).select("form_path", "slice_name", "species")


def merge_channel_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """One project nucleus value from the old and new fields."""
    df = att.merge_channel_project(Lab(spark, base_dir).flat_attempts())
    return df.where(F.col("attempt").isNotNull()).select(*KEY, "project_nucleus")


def derive_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, time and display parts of each form's timestamp."""
    lab = Lab(spark, base_dir)
    form_level = lab.good_forms().select(F.col("path").alias("form_path"),
                                         F.col("doc").alias("h"))
    df = form_level.withColumn("form_timestamp",
                               att.normalize_form_timestamp(att.h("date")))
    return att.derive_date_parts(df).select("form_path", "date_iso", "time_text", "year",
                                            "month", "day", "date_us")


def derive_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extraction wait, extraction and retraction durations in minutes."""
    df = att.normalize_timestamps(att.harmonize_versions(Lab(spark, base_dir).flat_attempts()))
    return att.derive_durations(df).where(F.col("attempt").isNotNull()).select(
        *KEY, "extraction_wait", "extraction_duration", "retraction_duration")


def clean_numerics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, pressures and resistances as absolute numbers with one decimal."""
    df = att.clean_numerics(att.harmonize_versions(Lab(spark, base_dir).flat_attempts()))
    return df.where(F.col("attempt").isNotNull()).select(
        *KEY, "depth", "pressure_applied", "retraction_pressure", "bath_resistance",
        "end_pipette_resistance")


def normalize_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised region text split into major and minor parts."""
    df = att.normalize_roi(att.resolve_roi(Lab(spark, base_dir).flat_attempts()))
    return df.select(*KEY, "roi_major_minor", "roi_major", "roi_minor")


def classify_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broad class of each normalised major region."""
    df = att.classify_roi(att.normalize_roi(att.resolve_roi(Lab(spark, base_dir).flat_attempts())))
    return df.select(*KEY, "roi_major", "roi_class")


def clean_attempts_ivscc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main (ivscc) cleaning profile over every ingested attempt."""
    df = clean_attempts(Lab(spark, base_dir).ingested(), "ivscc", tubes_only=False)
    return df.select(
        *INGEST_COLUMNS, "status_recoded", "tube_status", "species", "reporter", "post_patch",
        F.col("project_name").alias("project_name_recoded"), "project_nucleus", "date_iso",
        "time_text", "date_us", "blank_fill_date", "depth", "pressure_applied",
        "retraction_pressure", "bath_resistance", "end_pipette_resistance", "extraction_wait",
        "extraction_duration", "retraction_duration", "roi_major_minor", "roi_major",
        "roi_minor", "roi_class")


def filter_successful(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful attempts with a patch tube."""
    df = att.filter_successful(att.classify_tube_status(att.recode_values(
        Lab(spark, base_dir).ingested())), tubes_only=True)
    return df.select(*KEY, "cell_id", "tube_id", "experiment_date")


def filter_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts of the last 120 days before 2025-01-01."""
    df = att.filter_period(Lab(spark, base_dir).ingested(), dt.date(2024, 9, 3),
                           dt.date(2024, 12, 31))
    return df.select(*KEY, "experiment_date", "cell_id", "tube_id")


def split_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success with tube, success without tube, or other."""
    return att.split_by_outcome(Lab(spark, base_dir).ingested()).select(*KEY, "outcome")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts of every form generation in one ordered column set."""
    return att.conform_schema(att.resolve_roi(Lab(spark, base_dir).flat_attempts()))


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts of the three team folders in one column set; only collaborators' forms have types.

    The forms are read and parsed once for all folders."""
    df = Lab(spark, base_dir).ingested().where(F.col("cohort").isin("ivscc", "hct", "collab"))
    collab = F.col("cohort") == "collab"
    return df.select("cohort", "form_path", "attempt", "cell_id", "tube_id",
                     *[F.when(collab, att.h(c)).alias(c) for c in ("prep_type", "expt_type")])


def previous_business_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The previous business day of every experiment date."""
    days = Lab(spark, base_dir).ingested().select("experiment_date").distinct()
    return calendars.previous_business_day(days, "experiment_date")


def previous_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday and Sunday of the last complete week before each experiment date."""
    days = Lab(spark, base_dir).ingested().select("experiment_date").distinct()
    start = calendars.week_start_before(F.col("experiment_date"))
    return days.select("experiment_date", start.alias("week_start"),
                       F.date_add(start, 6).alias("week_end"))


def late_form_days(spark: SparkSession, base_dir: str, lag_days: int = 1) -> DataFrame:
    """Cohort-days with forms that arrived more than ``lag_days`` after the experiment."""
    lab = Lab(spark, base_dir)
    form_level = lab.good_forms().select(
        att.form_cohort(F.col("path")).alias("cohort"), "experiment_date", "modified_at")
    late = F.datediff(F.to_date("modified_at"), F.col("experiment_date")) > lag_days
    return (form_level.groupBy("cohort", "experiment_date")
            .agg(F.count(F.lit(1)).alias("n_forms"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.max(F.when(late, F.col("modified_at"))).alias("last_arrival"))
            .where(F.col("n_late") > 0))


def read_operator_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The operator lookup per login, with ambiguous mappings flagged."""
    return reg.read_operator_lookup(Lab(spark, base_dir).table("rig_operators"))


# ---- registry ----------------------------------------------------------------------------

def registry_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct flattened registry cells."""
    return Lab(spark, base_dir).registry_cells()


def parse_tube_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry tube ids split into operator code, prefix, date and number."""
    return reg.parse_tube_ids(Lab(spark, base_dir).table("specimens"))


def normalize_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cells with report species, genotype text and specimen id."""
    return Lab(spark, base_dir).normalized_registry().select(
        "cell_name", "tube_id", "species", "genotype", "specimen_id")


def select_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cells of every day, split into the ivscc and hct cohorts."""
    return reg.select_cohort(Lab(spark, base_dir).normalized_registry()).select(
        "cohort", "report_date", "cell_name", "tube_id", "species", "specimen_id",
        "project_code", "structure")


def cohort_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collaborator registry cells since 2017-10-01."""
    return reg.cohort_registry(*Lab(spark, base_dir).registry_tables())


def distinct_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell names held by more than one registry cell."""
    return reg.distinct_cells(Lab(spark, base_dir).table("specimens"))


def order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry tube's position in report order."""
    return reg.order_report(reg.parse_tube_ids(Lab(spark, base_dir).table("specimens")))


# ---- reconciliation ----------------------------------------------------------------------

class Reconciliation:
    """The matched frames of the daily reconciliation, built once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, days=None):
        self.lab = Lab(spark, base_dir)
        cleaned = clean_attempts(self.lab.ingested(), "ivscc", tubes_only=False)
        self.forms = rec.form_side(cleaned)
        if days is not None:
            self.forms = reg.restrict_days(self.forms, "report_date", days)
        cohort_rows = reg.select_cohort(self.lab.normalized_registry(), days)
        self.registry = rec.registry_side(cohort_rows)
        self.forms = materialize(self.forms.select(
            "cohort", "report_date", "form_cell", "form_tube", "cell_id", "tube_id",
            F.col("project_name").alias("form_project"), "slice_level_project",
            "blank_fill_date", "experiment_date", "roi_major", "roi_minor", "post_patch"))
        self.registry = materialize(self.registry.select(
            "cohort", "report_date", "registry_cell", "registry_tube", "cell_name", "tube_id",
            F.col("project_code").alias("registry_project"), "structure", "species",
            "specimen_id", "genotype"))
        self.rebuild()

    def rebuild(self) -> None:
        """(Re)derive the two matches from the current form and registry sides."""
        form_extra = ("form_project", "slice_level_project", "blank_fill_date",
                      "experiment_date", "roi_major", "roi_minor", "post_patch")
        registry_extra = ("registry_project", "structure", "species", "specimen_id", "genotype")
        self.by_cell = rec.reconcile_by_cell(self.forms, self.registry, form_extra,
                                             registry_extra)
        self.by_tube = rec.reconcile_by_tube(self.forms, self.registry)

    def issues(self) -> DataFrame:
        return rec.data_quality_issues(self.by_cell, self.by_tube, self.registry)

    def numbered_issues(self) -> DataFrame:
        return rec.number_issues(rec.suppress_secondary_issues(self.issues()))

    def gate(self) -> DataFrame:
        return rec.quality_gate(self.forms, self.registry, self.issues())

    def report(self, gate: DataFrame | None = None,
               codes: dict[str, str] | None = None) -> DataFrame:
        """Reconciled tubes of ready days, in the daily report's columns."""
        gate = self.gate() if gate is None else gate
        ready = gate.where(F.col("state") == "ready").select("cohort", "report_date")
        rows = self.by_cell.where(F.col("_f").isNotNull()).join(
            ready, ["cohort", "report_date"], "left_semi")
        ivscc = rec.assign_project_code(rows.where(F.col("cohort") == "ivscc"),
                                        rules.IVSCC_PROJECT_RULES, rules.DEFAULT_PROJECT_KEY,
                                        codes)
        hct = rec.assign_project_code(rows.where(F.col("cohort") == "hct"),
                                      rules.HCT_PROJECT_RULES, rules.DEFAULT_PROJECT_KEY, codes)
        return ivscc.unionByName(hct).select(
            "cohort", "report_date", F.col("form_tube").alias("tube_id"), "blank_fill_date",
            F.col("experiment_date").alias("patch_date"),
            F.lit(None).cast("date").alias("library_prep_date"), "species", "specimen_id",
            F.col("genotype").alias("cell_line"), "roi_major", "roi_minor",
            F.col("post_patch").alias("comments"), "project_code",
            F.col("registry_cell").alias("cell_specimen_id"))


RECONCILE_COLUMNS = ("cohort", "report_date", "form_cell", "form_tube", "registry_cell",
                     "registry_tube", "label")


def reconcile_by_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form tubes matched with registry cells by cell id, per cohort-day."""
    return Reconciliation(spark, base_dir).by_cell.select(*RECONCILE_COLUMNS)


def reconcile_by_tube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form tubes matched with registry cells by tube id, per cohort-day."""
    return Reconciliation(spark, base_dir).by_tube.select(*RECONCILE_COLUMNS)


def data_quality_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reconciliation problem of each cohort-day."""
    return Reconciliation(spark, base_dir).issues().select(*rec.ISSUE_COLUMNS)


def suppress_secondary_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues with missing-record ones flagged on days that have mismatches."""
    issues = rec.suppress_secondary_issues(Reconciliation(spark, base_dir).issues())
    return issues.select("cohort", "report_date", "check", "form_cell", "form_tube",
                         "registry_cell", "registry_tube", "suppressed")


def number_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issues numbered within cohort, day and check."""
    return Reconciliation(spark, base_dir).numbered_issues().select(
        "cohort", "report_date", "check", "issue_no", "suppressed", "form_cell", "form_tube",
        "registry_cell", "registry_tube")


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each cohort-day's daily report may be published."""
    return Reconciliation(spark, base_dir).gate()


def daily_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every ready cohort-day's daily report (no files written)."""
    return Reconciliation(spark, base_dir).report()


def assign_project_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounting project code of every reported tube."""
    return Reconciliation(spark, base_dir).report().select(
        "cohort", "report_date", "tube_id", "cell_specimen_id", "project_code")


def count_tubes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every published daily report per cohort and day."""
    return (Reconciliation(spark, base_dir).report()
            .groupBy("cohort", "report_date").agg(F.count(F.lit(1)).alias("n_tubes")))


# ---- QC metrics --------------------------------------------------------------------------

def scan_sidecars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result files of recording directories with kind and ids."""
    return qc.scan_sidecars(Lab(spark, base_dir).table("sidecar_files"))


def extract_qc_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """QC state, fail tags and tag flags per recording directory."""
    return qc.extract_qc_flags(qc.scan_sidecars(Lab(spark, base_dir).table("sidecar_files")))


def extract_sweep_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell tags and tagged sweeps per recording directory."""
    return qc.extract_sweep_tags(qc.scan_sidecars(Lab(spark, base_dir).table("sidecar_files")))


def extract_feature_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-extraction states per recording directory."""
    return qc.extract_feature_states(
        qc.scan_sidecars(Lab(spark, base_dir).table("sidecar_files")))


def _recordings(lab: Lab) -> DataFrame:
    return qc.recording_features(lab.table("specimens"), lab.table("ephys_roi_results"),
                                 lab.table("projects"))


def recording_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry cells with their recording result, project and slice."""
    return _recordings(Lab(spark, base_dir)).select(*qc.RECORDING_COLUMNS)


def _with_results(lab: Lab) -> DataFrame:
    results = qc.extract_results(qc.scan_sidecars(lab.table("sidecar_files")))
    return qc.attach_sidecars(_recordings(lab).select(*qc.RECORDING_COLUMNS), results)


def attach_sidecars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings with their QC, sweep-tag and feature-extraction columns."""
    out = _with_results(Lab(spark, base_dir))
    return out.select("cell_id", "storage_dir", "qc_status", "cell_tags", "cell_fx",
                      *[c for c in out.columns if c not in
                        ("cell_id", "storage_dir", "qc_status", "cell_tags", "cell_fx")])


def union_sequencing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mouse and human sequencing results stacked."""
    return qc.union_sequencing(Lab(spark, base_dir).table("sequencing_results"))


def attach_sequencing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings with their sequencing batch, region and amplification result."""
    lab = Lab(spark, base_dir)
    out = qc.attach_sequencing(_recordings(lab),
                               qc.union_sequencing(lab.table("sequencing_results")))
    return out.select("cell_id", "cell_name", "batch_vendor_name", "patchseq_roi",
                      "rna_amplification_pass_fail")


def sweep_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sweep of every cell with stimulus description, type and state."""
    lab = Lab(spark, base_dir)
    return qc.sweep_catalog(lab.table("ephys_sweeps"), lab.table("ephys_stimuli"),
                            lab.table("specimens"))


def _sweep_states(lab: Lab, cells: DataFrame | None = None) -> DataFrame:
    return qc.latest_sweep_states(lab.table("ephys_sweeps"), lab.table("ephys_stimuli"),
                                  lab.table("specimens"), cells=cells)


def latest_sweep_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """State of the last sweep of each core stimulus per cell."""
    return _sweep_states(Lab(spark, base_dir)).where("prefix is not null")


def pivot_sweep_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cell with a state column per core stimulus."""
    return qc.pivot_sweep_states(_sweep_states(Lab(spark, base_dir)))


def attach_sweep_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings with the latest state of each core stimulus."""
    lab = Lab(spark, base_dir)
    recordings = _recordings(lab)
    states = qc.pivot_sweep_states(_sweep_states(lab, recordings.select("cell_name")))
    out = qc.attach_sweep_states(recordings.select("cell_id", "cell_name"), states)
    first = ("cell_id", "cell_name", "x1ps_subthresh", "x7ramp", "c2md_lp_neg70")
    return out.select(*first, *[c for c in out.columns if c not in first])


def format_for_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recording dates, fail tags and storage paths as exported text."""
    return qc.format_for_export(_with_results(Lab(spark, base_dir))).select("cell_id", "recording_date_text", "fail_tags_text",
                                            "storage_dir_text")
