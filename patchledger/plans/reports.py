"""Report jobs: daily reconciliation reports, weekly and operator reports, raw extracts,
the master table and collaborator shipments.

Each job computes all periods in one pass and writes one ordered report per
period (partitioned output), then returns what it published, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger import rules
from patchledger.functions import calendars
from patchledger.operators import attempts as att
from patchledger.operators import outcomes as out
from patchledger.operators import reconcile as rec
from patchledger.operators import registry as reg
from patchledger.plans.ingest import ATTEMPT_COLUMNS
from patchledger.plans.jobs import Reconciliation
from patchledger.plans.lab import Lab, clean_attempts
from patchledger.sources.sinks import (
    materialize, read_csv_table, run_dir, with_position, write_csv_table, write_partitioned,
)

REPORT_KEYS = ["cohort", "report_date"]


# ---- daily reconciliation report ---------------------------------------------------------

def publish_daily(spark: SparkSession, base_dir: str, days=None, out_dir: str | None = None,
                  codes: dict[str, str] | None = None) -> str:
    """Write issues, gate and the reports of ready cohort-days; return the output folder.

    The matched rows are computed once and kept (memory, then disk) for the
    three writes. ``days`` limits the run (default every day); ``codes`` maps
    project keys to accounting codes.
    """
    out_dir = out_dir or run_dir(spark, "daily_report")
    recon = Reconciliation(spark, base_dir, days)
    kept = [recon.by_cell.persist(), recon.by_tube.persist()]
    issues = materialize(recon.numbered_issues())
    gate = materialize(rec.quality_gate(recon.forms, recon.registry, issues))
    publish_days(out_dir, gate, issues, recon.report(gate, codes), days)
    for df in kept:
        df.unpersist()
    return out_dir


def publish_days(out_dir: str, gate: DataFrame, issues: DataFrame, report: DataFrame,
                 days=None) -> None:
    """Publish one run over ``days``: its gate, issues, and a report for each ready cohort-day.

    Gate and issues are one small table per run; readers take the newest run of each day. Reports
    have a folder per cohort and day. A run replaces those of its ready days, and empties those of
    days that it covers and doesn't find ready. Other days stay as they are.
    """
    report = with_position(report, REPORT_KEYS, ["tube_id", "cell_specimen_id"])
    _keep_columns(report, f"{out_dir}/reports")
    write_partitioned(report, f"{out_dir}/reports", REPORT_KEYS, ["position"])
    published = reg.restrict_days(read_daily_reports(gate.sparkSession, out_dir), "report_date", days)
    stale = published.select(*REPORT_KEYS).distinct().join(
        gate.where(F.col("state") == "ready"), REPORT_KEYS, "left_anti").collect()
    empty = report.drop(*REPORT_KEYS).limit(0)
    for cohort, day in stale:  # usually none, and never more than the days of the run
        empty.write.mode("overwrite").parquet(
            f"{out_dir}/reports/cohort={cohort}/report_date={day}")
    _run_table(issues, f"{out_dir}/issues")
    before = _newest_gate(_run_table(gate, f"{out_dir}/gate"))
    gone = reg.restrict_days(before, "report_date", days).join(gate, REPORT_KEYS, "left_anti")
    none = F.lit(0).cast("bigint")
    gone = gone.select(*REPORT_KEYS, none, none, none, F.lit("no_data"))
    run = before.agg(F.max("run")).first()[0] or 0
    for df, name in ((issues, "issues"), (gate.union(gone), "gate")):
        (df.withColumn("run", F.lit(run + 1).cast("bigint"))
         .write.mode("append").parquet(f"{out_dir}/{name}"))


def _run_table(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` that holds the rows of all runs; created with the columns of ``df``."""
    columns = df.limit(0).withColumn("run", F.lit(0).cast("bigint"))
    columns.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(columns.schema).parquet(path)


def _newest_gate(gate: DataFrame) -> DataFrame:
    newest = gate.groupBy(*REPORT_KEYS).agg(F.max("run").alias("run"))
    return gate.join(newest, [*REPORT_KEYS, "run"]).select(*gate.columns)


def read_gate(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current state of every cohort-day, with the run that found it."""
    return _newest_gate(spark.read.parquet(f"{out_dir}/gate"))


def read_issues(spark: SparkSession, out_dir: str) -> DataFrame:
    """The issues that the newest run of each cohort-day found."""
    current = read_gate(spark, out_dir).select(*REPORT_KEYS, "run")
    return spark.read.parquet(f"{out_dir}/issues").join(current, [*REPORT_KEYS, "run"], "left_semi")


def _keep_columns(df: DataFrame, path: str) -> None:
    """Note the columns of a table beside it; one without any day has no file to tell them."""
    df.limit(0).write.mode("overwrite").parquet(f"{path}_columns")


def read_daily_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all published reports."""
    path = f"{out_dir}/reports"
    return spark.read.schema(spark.read.parquet(f"{path}_columns").schema).parquet(path)


DAILY_COLUMNS = ("cohort", "report_date", "tube_id", "blank_fill_date", "patch_date",
                 "library_prep_date", "species", "specimen_id", "cell_line", "roi_major",
                 "roi_minor", "comments", "project_code", "cell_specimen_id")


def daily_report(spark: SparkSession, base_dir: str, days=None,
                 codes: dict[str, str] | None = None) -> DataFrame:
    """The daily job over ``days`` (default every day): reports of ready cohort-days, read back."""
    out_dir = publish_daily(spark, base_dir, days, codes=codes)
    return read_daily_reports(spark, out_dir).select(*DAILY_COLUMNS)


def publish_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job's published reports with each row's position in its report."""
    out_dir = publish_daily(spark, base_dir)
    return read_daily_reports(spark, out_dir).select(
        "cohort", "report_date", "position", "tube_id", "cell_specimen_id")


# ---- weekly and operator reports ---------------------------------------------------------

WEEKLY_COLUMNS = ("tube_id", "date", "rig_operator", "rig_number", "blank_fill_date",
                  "internal_fill_date", "pilot_name", "cre_cell", "roi_major_minor",
                  "cell_depth", "time_whole_cell_start", "time_extraction_start",
                  "pressure_applied", "time_extraction_end", "retraction_pressure",
                  "time_retraction_end", "post_patch", "end_pipette_resistance",
                  "virus_enhancer")
WEEKLY_HCT_COLUMNS = ("tube_id", "date", "rig_operator", "rig_number", "blank_fill_date",
                      "internal_fill_date", "roi_major_minor", "post_patch")


def weekly_rows(lab: Lab, cohort: str, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """Successful patch tubes of a team folder, cleaned, with the weekly report's columns."""
    df = clean_attempts(lab.ingested(), "ivscc", tubes_only=True)
    df = att.filter_period(df.where(F.col("form_path").startswith(f"/lab/forms/{cohort}/")),
                           start, end)
    eight = lambda c: F.substring(F.col(c), 1, 8)  # first eight characters: the clock
    return df.select(
        "cohort", "experiment_date",
        calendars.week_start_before(F.date_add("experiment_date", 7)).alias("week_start"),
        "tube_id", F.date_format("experiment_date", "MM/dd/yyyy").alias("date"),
        "rig_operator", att.h("rigNumber").alias("rig_number"), "blank_fill_date",
        att.h("internalFillDate").alias("internal_fill_date"),
        F.col("project_name").alias("pilot_name"), F.col("reporter").alias("cre_cell"),
        "roi_major_minor", F.col("depth").alias("cell_depth"),
        eight("break_in_end").alias("time_whole_cell_start"),
        eight("time_extraction_start").alias("time_extraction_start"),
        "pressure_applied", eight("time_extraction_end").alias("time_extraction_end"),
        "retraction_pressure", eight("time_retraction_end").alias("time_retraction_end"),
        "post_patch", "end_pipette_resistance",
        F.coalesce(att.h("virus_enhancer"), F.lit("None")).alias("virus_enhancer"))


def _published(df: DataFrame, job: str, keys: list[str], order: list[str]) -> DataFrame:
    """Write one ordered report per key and read all of them back; there may be none."""
    out_dir = run_dir(df.sparkSession, job)
    write_partitioned(df, out_dir, keys, order)
    return df.sparkSession.read.schema(df.schema).parquet(out_dir)


def _weekly(spark: SparkSession, base_dir: str, cohort: str, columns, start, end) -> DataFrame:
    rows = weekly_rows(Lab(spark, base_dir), cohort, start, end)
    rows = rows.select("cohort", "week_start", "experiment_date", *columns)
    return _published(rows, f"weekly_report_{cohort}", ["cohort", "week_start"],
                      ["experiment_date", "tube_id"]).select(*columns)


def weekly_report(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """The ivscc weekly job: one ordered report per week from ``start`` to ``end``."""
    return _weekly(spark, base_dir, "ivscc", WEEKLY_COLUMNS, start, end)


def weekly_report_hct(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """The hct weekly job: eight columns, one ordered report per week."""
    return _weekly(spark, base_dir, "hct", WEEKLY_HCT_COLUMNS, start, end)


OPERATOR_DAILY_COLUMNS = ("rig_operator", "patch_date", "patch_time", "blank_fill_date",
                          "species", "project_code", "form_cell", "registry_cell", "form_tube",
                          "registry_tube", "post_patch", "reporter", "roi_major_minor",
                          "roi_major", "roi_minor", "virus_enhancer", "pilot_name",
                          "retrograde_hemisphere", "retrograde_region", "retrograde_exp")


def operator_daily_rows(lab: Lab, days=None) -> DataFrame:
    """Each day's ivscc successes (with or without tube), left-joined to the registry by tube."""
    df = clean_attempts(lab.ingested(), "ivscc", tubes_only=False)
    df = df.where(F.col("form_path").startswith("/lab/forms/ivscc/")
                  & (F.col("status_recoded") == "SUCCESS"))
    df = reg.restrict_days(df, "experiment_date", days)
    none = lambda c: F.coalesce(c.cast("string"), F.lit("None"))  # null shown as 'None'
    attempts = df.select(
        "form_path", "attempt", "rig_operator", F.col("experiment_date").alias("patch_date"),
        F.col("time_text").alias("patch_time"), "blank_fill_date", "species",
        F.col("cell_id").alias("form_cell"), "tube_id", "post_patch", "reporter",
        "roi_major_minor", "roi_major", "roi_minor",
        none(att.h("virus_enhancer")).alias("virus_enhancer"),
        F.col("project_name").alias("pilot_name"),
        none(att.a("approach.project_retrograde_labeling_hemisphere"))
        .alias("retrograde_hemisphere"),
        none(att.a("approach.project_retrograde_labeling_region")).alias("retrograde_region"),
        none(att.a("approach.project_retrograde_labeling_exp")).alias("retrograde_exp"))
    registry = lab.normalized_registry().select("tube_id", "cell_name", "project_code")
    enriched = out.enrich_with_registry(attempts, registry)
    return enriched.withColumn("form_tube", F.col("tube_id"))


def operator_daily(spark: SparkSession, base_dir: str, days=None) -> DataFrame:
    """The operator daily job over ``days`` (default every day): one ordered report per day."""
    rows = operator_daily_rows(Lab(spark, base_dir), days).select(*OPERATOR_DAILY_COLUMNS)
    return _published(rows, "operator_daily", ["patch_date"],
                      ["patch_time", "form_cell", "form_tube"]).select(*OPERATOR_DAILY_COLUMNS)


# ---- raw extracts, outcomes and the master table -----------------------------------------

RAW_COLUMNS = ("extract", "form_path", "attempt", "experiment_date", "cell_id", "status",
               "tube_id")


def raw_extract_rows(lab: Lab, start: dt.date | None = dt.date(2017, 10, 1),
                     end: dt.date | None = None) -> DataFrame:
    """Uncleaned attempts since ``start`` as three sets: all, success with and without tube."""
    df = att.filter_period(lab.ingested(), start, end)
    return out.raw_extract_sets(att.split_by_outcome(df))


def raw_extracts(spark: SparkSession, base_dir: str, start: dt.date | None = dt.date(2017, 10, 1),
                 end: dt.date | None = None) -> DataFrame:
    """Write the three extracts as headed CSVs ordered by date; return their main columns.

    The files hold every ingest column. Forms are parsed once for all three.
    """
    rows = materialize(raw_extract_rows(Lab(spark, base_dir), start, end)
                       .select("extract", *ATTEMPT_COLUMNS))
    out_dir = run_dir(spark, "raw_extracts")
    schema = rows.drop("extract").schema
    order = [F.col("experiment_date").asc_nulls_last(), "form_path",
             F.col("attempt").asc_nulls_first()]
    parts = []
    for name in ("all", "success_tube", "success_no_tube"):
        path = f"{out_dir}/{name}"
        write_csv_table(rows.where(F.col("extract") == name).drop("extract"), path, order)
        parts.append(read_csv_table(spark, path, schema).withColumn("extract", F.lit(name)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(*RAW_COLUMNS)


def recombine_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One attempt set rebuilt from the three extracts, with no row lost."""
    rows = raw_extract_rows(Lab(spark, base_dir))
    return out.recombine_outcomes(rows).select("form_path", "attempt", "status", "tube_id")


def _enriched(lab: Lab) -> DataFrame:
    rows = out.recombine_outcomes(raw_extract_rows(lab)).select(
        "form_path", "attempt", "status", "tube_id", F.col("cell_id").alias("form_cell"))
    registry = lab.normalized_registry()
    return out.enrich_with_registry(rows, registry)


def enrich_with_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recombined attempts with the registry columns of cells with the same tube."""
    return _enriched(Lab(spark, base_dir)).select(
        "form_path", "attempt", "tube_id", "registry_cell", "species", "specimen_id",
        "project_code")


def label_congruency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each enriched attempt agrees with its registry row."""
    return out.label_congruency(_enriched(Lab(spark, base_dir))).select(
        "form_path", "attempt", "form_cell", "registry_cell", "label")


def _text_fields(kind: T.StructType, path: str, name: str) -> list[Column]:
    """All fields of a nested struct as flat columns, named by their path."""
    out = []
    for field in kind.fields:
        at, flat = f"{path}.{field.name}", f"{name}_{field.name}"
        if isinstance(field.dataType, T.StructType):
            out += _text_fields(field.dataType, at, flat)
        else:
            out.append(F.col(at).alias(flat))
    return out


# What the master table leaves out: steps on the way to a cleaned value, and entries whose cleaned
# value it has. Entries of the patching robot ("auto" in their name) are left out too.
MASTER_OMITS = frozenset("""
modified_at tube_raw depth_text retraction_end_text bath_time_start_text break_in_end_text
bath_resistance_text rig_operator_raw p_user date_iso year month day
header_formVersion header_limsSpecName header_date header_rigOperator header_blankFillDate
header_slice_level_project attempt_pipetteSpecName attempt_status attempt_depth attempt_manualRoi
attempt_approach_creCell attempt_approach_pilotName attempt_approach_anatomicalLocation
attempt_approach_manualRoi attempt_approach_depth attempt_apporach_previous_profile
attempt_recording_timeStart attempt_recording_timeWholeCellStart attempt_recording_pipetteR
attempt_extraction_tubeID attempt_extraction_postPatch attempt_extraction_endPipetteR
attempt_extraction_pressureApplied attempt_extraction_retractionPressureApplied
attempt_extraction_timeExtractionStart attempt_extraction_timeExtractionEnd
attempt_extraction_timeRetractionEnd attempt_extraction_timeEnd attempt_extraction_blankFillDate
attempt_extraction_project_level_nucleus attempt_experiment_in_bath_in_bath_time_start
attempt_experiment_in_bath_in_bath_resistance attempt_experiment_break_in_break_in_time_end
registry_external_donor_name registry_donor_name
""".split())


def master_rows(ingested: DataFrame, registry: DataFrame,
                start: dt.date | None = dt.date(2017, 10, 1)) -> DataFrame:
    """Every attempt outcome since ``start``, cleaned and joined by tube to the registry.

    Columns come in four groups: ingested and cleaned values, the form's header fields
    (``header_...``), the attempt's fields as entered (``attempt_...``) and the registry's
    (``registry_...``), 106 in all; the congruency label is last. Outcomes are recombined before cleaning,
    so that a success without a tube has the tube id ``NA`` and the tube status ``No Tube``.
    """
    labelled = att.split_by_outcome(att.filter_period(ingested, start, None))
    rows = out.recombine_outcomes(out.raw_extract_sets(labelled)).drop("extract", "outcome")
    cleaned = clean_attempts(rows, "ivscc", tubes_only=False)
    own = [c for c in cleaned.columns if c not in ("h", "a", "vparts") and not c.startswith("_")]
    wide = cleaned.select(*own, *_text_fields(cleaned.schema["h"].dataType, "h", "header"),
                          *_text_fields(cleaned.schema["a"].dataType, "a", "attempt"))
    cells = registry.select("tube_id", "cell_name", *[
        F.col(c).alias(f"registry_{c}") for c in registry.columns if c not in ("tube_id", "cell_name")])
    rows = out.label_congruency(out.enrich_with_registry(
        wide.withColumnRenamed("cell_id", "form_cell"), cells))
    return rows.select(*[c for c in rows.columns if c not in MASTER_OMITS and "_auto" not in c])


def master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table, ordered by date (newest first), slice and cell."""
    lab = Lab(spark, base_dir)
    return master_rows(lab.ingested(), lab.normalized_registry()).orderBy(
        F.col("experiment_date").desc_nulls_last(), F.col("slice_name").asc_nulls_last(),
        F.col("form_cell").asc_nulls_last())


SHIPMENT_COLUMNS = ("tube_id", "blank_fill_date", "patch_date", "library_prep_date", "species",
                    "specimen_id", "cell_line", "roi_major", "roi_minor", "comments", "project_code",
                    "cell_specimen_id", "prep_type", "expt_type")


def shipment_rows(ingested: DataFrame, cells: DataFrame,
                  codes: dict[str, str] | None = None) -> DataFrame:
    """Collaborator tubes by shipment folder, each with the registry cells of its cell id.

    ``cells`` has cell_name, species, external_donor_name and genotype. Without any registry cell
    nothing is reported. position counts a shipment's rows by date, tube and cell.
    """
    shipment = F.regexp_extract("form_path", r"^/lab/forms/collab/([^/]+)/", 1)
    df = clean_attempts(ingested, "collab").withColumns(
        {"shipment": shipment, "form_tube": F.col("tube_id")}).where("shipment != ''").drop("species")
    df = rec.assign_project_code(df, rules.COLLAB_PROJECT_RULES,
                                 rules.COLLAB_DEFAULT_PROJECT_KEY, codes)
    if cells.isEmpty():
        df = df.where(F.lit(False))
    fill_date = att.h("blankFillDate")
    rows = df.join(cells, F.col("cell_id") == F.col("cell_name"), "left").select(
        "shipment", "tube_id",
        F.when(fill_date.rlike(r"^\d{4}-\d\d-\d\d$"), F.try_to_date(fill_date, "yyyy-MM-dd"))
        .alias("blank_fill_date"),
        F.col("experiment_date").alias("patch_date"),
        F.lit(None).cast("date").alias("library_prep_date"), "species",
        F.col("external_donor_name").alias("specimen_id"), F.col("genotype").alias("cell_line"),
        "roi_major", "roi_minor", F.col("post_patch").alias("comments"), "project_code",
        F.col("cell_id").alias("cell_specimen_id"), att.h("prep_type").alias("prep_type"),
        att.h("expt_type").alias("expt_type"))
    order = ["patch_date", "tube_id", "cell_specimen_id"]
    return with_position(rows, ["shipment"],
                         order + [c for c in SHIPMENT_COLUMNS if c not in order])


def publish_shipments(spark: SparkSession, base_dir: str, shipments: Sequence[str] | None = None,
                      out_dir: str | None = None, ranges=rules.COLLAB_RANGES,
                      codes: dict[str, str] | None = None) -> DataFrame:
    """Publish one ordered report per collaborator shipment and return all reports in ``out_dir``.

    ``shipments`` limits the run to some folders (default all); reports of others stay as they are.
    ``ranges`` limits the registry's tube numbers, ``codes`` maps project keys to accounting codes.
    """
    lab = Lab(spark, base_dir)
    cells = reg.cohort_registry(
        *lab.registry_tables(), prefixes=rules.COLLAB_REGISTRY_PREFIXES, ranges=ranges,
        columns=("cell_name", "species", "external_donor_name", "genotype"))
    rows = shipment_rows(lab.ingested(), cells, codes)
    if shipments is not None:
        rows = rows.where(F.col("shipment").isin(*shipments))
    out_dir = out_dir or run_dir(spark, "shipments")
    write_partitioned(rows, out_dir, ["shipment"], ["position"])
    return spark.read.schema(rows.schema).parquet(out_dir).select(
        "shipment", "position", *SHIPMENT_COLUMNS)


def shipment_report(spark: SparkSession, base_dir: str, ranges=rules.COLLAB_RANGES,
                    codes: dict[str, str] | None = None) -> DataFrame:
    """The fourteen report columns of every collaborator tube, with its shipment folder."""
    return publish_shipments(spark, base_dir, ranges=ranges, codes=codes).select(
        "shipment", *SHIPMENT_COLUMNS)


def write_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the ingested attempts as headed CSV, in order, and return the rows read back."""
    rows = Lab(spark, base_dir).ingested().select("form_path", "attempt", "cell_id", "status",
                                                  "tube_id")
    path = run_dir(spark, "write_csv_table")
    write_csv_table(rows, path, ["form_path", "attempt"])
    return read_csv_table(spark, path, rows.schema)
