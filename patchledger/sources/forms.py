"""Slice forms as delivered files: scanning, compaction, parsing and quarantine.

A form is one JSON document per slice, holding header fields and an array of
recording attempts. Form generations differ in where fields live, so every
form is parsed once against one superset schema with text leaves, and the
version decides which location an operator reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger.functions.times import date_part
from patchledger.functions.values import first_match, version_at_least, version_parts
from patchledger.sources.sinks import stored
from patchledger.sources.tables import small

FORM_SUFFIX = "PS.json"
FORMS_ROOT = "/lab/forms/"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


ATTEMPT_SCHEMA = T.StructType(
    _strings("pipetteSpecName", "status", "depth", "autoRoi", "manualRoi", "cellNotes",
             "freeFailureNotes", "qcNotes", "hypCellType", "stimulusSet")
    + [
        T.StructField("approach", T.StructType(_strings(
            "creCell", "pilotName", "cellHealth", "sliceHealth", "anatomicalLocation",
            "autoRoi", "manualRoi", "depth", "pilotTest05", "virusCell",
            "project_icv_injection_fluorescent_roi", "project_retrograde_labeling_hemisphere",
            "project_retrograde_labeling_region", "project_retrograde_labeling_exp",
            "automation", "pipette_cleaned", "recycled_pipette", "previous_profile"))),
        # A misspelt section name some forms carry; read as an alias of approach.
        T.StructField("apporach", T.StructType(_strings("previous_profile"))),
        T.StructField("recording", T.StructType(_strings(
            "timeStart", "timeWholeCellStart", "pipetteR"))),
        T.StructField("extraction", T.StructType(_strings(
            "tubeID", "postPatch", "nucleus", "endPipetteR", "pressureApplied",
            "retractionPressureApplied", "timeExtractionStart", "timeExtractionEnd",
            "timeRetractionEnd", "timeEnd", "blankFillDate", "project_level_nucleus",
            "fillquality", "extractionObservations", "sampleObservations",
            "timeChannelRecordingEnd", "visualConfirmation", "extractionNotes", "autoExtract",
            "autoNucProfile", "autoExtractStatus", "autoExtractFailure",
            "autoExtractTechFailure", "autoExtractGenFailure", "autoExtractNotes",
            "autoNucDeposit", "autoNucDepositStatus", "autoNucDepositFailure"))),
        T.StructField("experiment_in_bath", T.StructType(_strings(
            "in_bath_time_start", "in_bath_resistance", "in_bath_clog"))),
        T.StructField("experiment_cell_attached", T.StructType(_strings(
            "seal_time_start", "cell_attached_dimple", "cell_attached_status",
            "cell_attached_time_start", "cell_attached_status_failure", "auto_cell_attached"))),
        T.StructField("experiment_break_in", T.StructType(_strings(
            "break_in_status", "break_in_time_start", "break_in_pressure_max",
            "break_in_zap_max", "break_in_zap_use", "break_in_time_end", "break_in_reseal",
            "break_in_status_failure", "auto_break_in"))),
    ]
)

FORM_SCHEMA = T.StructType(
    _strings("formVersion", "limsSpecName", "date", "rigOperator", "rigNumber",
             "acsfProductionDate", "acsfType", "blankFillDate", "internalFillDate", "flipped",
             "slice_level_project", "virus_enhancer", "sliceNotes", "dic", "misinformation",
             "prep_type", "expt_type")
    + [
        T.StructField("slice_quality", T.StructType(_strings(
            "score", "surface", "timeSliceEval", "sliceHealth", "sliceHealthObservations",
            "sliceObservations", "sliceComments"))),
        T.StructField("pipettes", T.ArrayType(ATTEMPT_SCHEMA)),
        T.StructField("pipettesPatchSeqPilot", T.ArrayType(ATTEMPT_SCHEMA)),
    ]
)


def form_files_matching(files: DataFrame, suffix: str = FORM_SUFFIX,
                        root: str | None = None) -> DataFrame:
    """Rows whose path ends with ``suffix`` (case-sensitive) and lies under ``root``."""
    cond = F.col("path").endswith(suffix)
    if root:
        cond = cond & F.col("path").startswith(root)
    return files.where(cond)


def latest_per_path(files: DataFrame) -> DataFrame:
    """One row per path, the one with the latest ``modified_at``.

    Repeated deliveries are identical, so any row of the latest time will do;
    the content breaks ties to keep the choice deterministic. Few paths are
    delivered more than once. Only those are found out first, by a hash, and
    compared; all other files stay in their tasks.
    """
    files = files.withColumn("_name", F.xxhash64("path"))
    repeated = small(stored(files.groupBy("_name").count().where("count > 1").select("_name"),
                            "repeated_paths"))
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("content").desc())
    latest = (files.join(repeated, "_name", "left_semi")
              .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank"))
    return files.join(repeated, "_name", "left_anti").unionByName(latest).drop("_name")


def scan_forms(files: DataFrame, suffix: str = FORM_SUFFIX,
               as_of: dt.datetime = dt.datetime(2025, 1, 1),
               max_age_days: int = 123, root: str = FORMS_ROOT) -> DataFrame:
    """Form files young enough for a run: one row per path with its latest file time.

    Age is the whole number of days between file time and ``as_of``, truncated
    toward zero and taken as an absolute value. Contents are not read, so the
    scan prunes the content column away.
    """
    micros_per_day = 86_400_000_000
    age = F.abs(F.expr(
        f"timestampdiff(MICROSECOND, modified_at, TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S}')"
        f" div {micros_per_day}"))
    return (form_files_matching(files.select("path", "modified_at"), suffix, root)
            .where(age < max_age_days)
            .groupBy("path").agg(F.max("modified_at").alias("modified_at")))


def parse_forms(files: DataFrame, suffix: str = FORM_SUFFIX,
                dedupe: bool = True) -> DataFrame:
    """Parse each form file once and say whether, and why not, it can be ingested.

    Columns: path, modified_at, content, is_object, doc (the parsed form),
    form_version, vparts (the version as integers), attempts (the array the
    version uses), experiment_date and reason (null for a good form).
    """
    forms = form_files_matching(files, suffix)
    if dedupe:
        forms = latest_per_path(forms)
    doc = F.from_json("content", FORM_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = (
        forms
        .withColumn("doc", doc)
        .withColumn("is_object", F.json_object_keys("content").isNotNull())
        .withColumn("vparts", version_parts(F.col("doc.formVersion")))
        .withColumn("form_version", F.coalesce(F.col("doc.formVersion"), F.lit("1.0.0")))
        .withColumn("attempts", F.when(version_at_least(F.col("vparts"), "2"),
                                       F.col("doc.pipettes"))
                    .otherwise(F.col("doc.pipettesPatchSeqPilot")))
        .withColumn("experiment_date", date_part(F.col("doc.date")))
    )
    return parsed.withColumn("reason", reject_reason())


def keep_parsed(parsed: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> DataFrame:
    """Parsed forms for several readers, computed once and kept until unpersisted.

    Without it every reader parses again, and filters on the reason parse a form several times
    more, as they move below the parsing. The text and the arrays that ``attempts`` repeats are
    left out.
    """
    doc = F.col("doc").dropFields("pipettes", "pipettesPatchSeqPilot")
    return parsed.withColumn("doc", doc).drop("content").persist(level)


def reject_reason() -> Column:
    """The first reason a parsed form cannot be ingested, or null."""
    return first_match([
        (~F.col("is_object"), F.lit("bad_json")),
        (F.col("doc.limsSpecName").isNull(), F.lit("no_slice")),
        (F.col("experiment_date").isNull(), F.lit("bad_date")),
        (F.col("attempts").isNull(), F.lit("no_attempts")),
    ])


def form_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined form files with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "reason")


def good_forms(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def compact_form_files(files: DataFrame) -> DataFrame:
    """One row per path (latest file time) with the parsed header fields and content.

    Every file is kept, whatever its name or contents, so the compacted table
    can replace the many small files as the input of later runs.
    """
    latest = latest_per_path(files)
    doc = F.from_json("content", FORM_SCHEMA, {"mode": "PERMISSIVE"})
    with_doc = latest.withColumn("doc", doc).withColumn(
        "parsed", F.json_object_keys("content").isNotNull())
    vparts = version_parts(F.col("doc.formVersion"))
    attempts = F.when(version_at_least(vparts, "2"), F.col("doc.pipettes")) \
        .otherwise(F.col("doc.pipettesPatchSeqPilot"))
    return with_doc.select(
        "path", "modified_at", "parsed",
        F.when(F.col("parsed"), F.col("doc.formVersion")).alias("form_version"),
        F.when(F.col("parsed"), F.col("doc.limsSpecName")).alias("slice_name"),
        F.when(F.col("parsed"), F.col("doc.date")).alias("date_text"),
        F.when(F.col("parsed"), F.size(attempts)).cast("int").alias("n_attempts"),
        "content",
    ).withColumn("n_attempts", F.when(F.col("n_attempts") >= 0, F.col("n_attempts")))


# DuckDB SQL stating the same result over the tables registered under their names;
# the tests compare the operator with it.

SCAN_FORMS_SQL = """
SELECT path, max(modified_at) AS modified_at
FROM form_files
WHERE suffix(path, 'PS.json') AND starts_with(path, '/lab/forms/')
  AND abs(trunc(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(modified_at))
          / 86400000000) < 123
GROUP BY path
"""
