"""Operators over recording attempts: one row per attempt of a slice form.

``flatten_attempts`` produces the base frame; it carries the parsed header
(``h``) and attempt (``a``) structs so later operators read any field without
parsing again. Each operator adds columns with native expressions only, so a
whole cleaning profile runs as one narrow stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger import rules
from patchledger.functions import regions
from patchledger.functions.times import minutes_between, normalize_clock, normalize_form_timestamp
from patchledger.functions.values import (
    exact_recode, first_match, round_half_even, starts_with_any, strict_number, version_at_least,
)
from patchledger.sources.tables import small

def h(name: str) -> Column:
    """A header field of the parsed form."""
    return F.col(f"h.{name}")


def a(name: str) -> Column:
    """A field of the attempt."""
    return F.col(f"a.{name}")


def _v(version: str) -> Column:
    return version_at_least(F.col("vparts"), version)


def any_success(attempts: str) -> Column:
    """Whether any attempt of a form has a status containing ``SUCCESS``."""
    return F.exists(attempts, lambda x: F.coalesce(x["status"].contains("SUCCESS"), F.lit(False)))


def flatten_attempts(forms: DataFrame) -> DataFrame:
    """One row per attempt of each good form, with a 1-based ordinal.

    A form with an empty attempt array gives one row with a null ordinal and
    status ``NO ATTEMPTS``. ``_any_success`` is computed before the explode.
    """
    base = forms.select(
        F.col("path").alias("form_path"), "modified_at",
        F.col("doc.limsSpecName").alias("slice_name"), "form_version", "vparts",
        "experiment_date",
        F.col("doc").dropFields("pipettes", "pipettesPatchSeqPilot").alias("h"),
        any_success("attempts").alias("_any_success"),
        F.posexplode_outer("attempts").alias("_pos", "a"),
    )
    attempt = (F.col("_pos") + 1).cast("int")
    return base.select(
        *[c for c in base.columns if c not in ("_pos", "a")], "a",
        attempt.alias("attempt"), a("pipetteSpecName").alias("cell_id"),
        F.when(attempt.isNull(), F.lit("NO ATTEMPTS")).otherwise(a("status")).alias("status"),
        a("extraction.tubeID").alias("tube_raw"))


def harmonize_versions(df: DataFrame) -> DataFrame:
    """Read each migrated field from the location the form's version used.

    Adds text columns depth_text, retraction_end_text, blank_fill_date,
    bath_time_start_text, break_in_end_text and bath_resistance_text. The
    version decides even when the chosen location is empty.
    """
    v109 = F.col("form_version") == "1.0.9"
    new_bath = _v("2.1.3")
    return df.select(
        "*",
        F.when(v109, a("approach.depth")).otherwise(a("depth")).alias("depth_text"),
        F.when(v109, a("extraction.timeEnd")).otherwise(a("extraction.timeRetractionEnd"))
        .alias("retraction_end_text"),
        F.when(_v("2.1.1"), a("extraction.blankFillDate")).otherwise(h("blankFillDate"))
        .alias("blank_fill_date"),
        F.when(new_bath, a("experiment_in_bath.in_bath_time_start"))
        .otherwise(a("recording.timeStart")).alias("bath_time_start_text"),
        F.when(new_bath, a("experiment_break_in.break_in_time_end"))
        .otherwise(a("recording.timeWholeCellStart")).alias("break_in_end_text"),
        F.when(new_bath, a("experiment_in_bath.in_bath_resistance"))
        .otherwise(a("recording.pipetteR")).alias("bath_resistance_text"),
    )


def normalize_operator(df: DataFrame, operators: DataFrame) -> DataFrame:
    """Operator login for every form: old forms' full names go through the lookup.

    Adds rig_operator_raw, rig_operator and p_user. Names match exactly; when a
    name or login maps to several rows the smallest value wins. The lookup is
    a hand-kept table and is broadcast only behind a size check.
    """
    by_name = operators.groupBy("name").agg(F.min("login").alias("_login"))
    by_login = operators.groupBy("login").agg(F.min("p_user").alias("p_user"))
    raw = h("rigOperator")
    out = (df.withColumn("rig_operator_raw", raw)
           .join(small(by_name), F.col("rig_operator_raw") == F.col("name"), "left")
           .withColumn("rig_operator",
                       F.when(~_v("2") & F.col("_login").isNotNull(), F.col("_login"))
                       .otherwise(F.col("rig_operator_raw")))
           .drop("name", "_login"))
    return (out.join(small(by_login), F.col("rig_operator") == F.col("login"), "left")
            .drop("login"))


def normalize_timestamps(df: DataFrame, default_offset: str = "-0700") -> DataFrame:
    """Form timestamp and attempt clock times in one text format with an offset."""
    def clock(c: Column) -> Column:
        return normalize_clock(c, default_offset)

    return df.select(
        "*",
        normalize_form_timestamp(h("date"), default_offset).alias("form_timestamp"),
        clock(a("recording.timeStart")).alias("time_start"),
        clock(a("recording.timeWholeCellStart")).alias("time_whole_cell_start"),
        clock(a("extraction.timeExtractionStart")).alias("time_extraction_start"),
        clock(a("extraction.timeExtractionEnd")).alias("time_extraction_end"),
        clock(F.col("retraction_end_text")).alias("time_retraction_end"),
        clock(F.col("break_in_end_text")).alias("break_in_end"),
    )


def _roi_or_none(c: Column) -> Column:
    return F.when(c.isNull() | (c == "None"), F.lit("None, None")).otherwise(c)


def resolve_roi(df: DataFrame) -> DataFrame:
    """Brain-region text per attempt: automatic entry unless empty, else the manual one."""
    auto = F.when(_v("2.0.2"), a("autoRoi")).otherwise(a("approach.autoRoi"))
    manual = F.when(_v("2.0.2"), a("manualRoi")).otherwise(a("approach.manualRoi"))
    auto, manual = _roi_or_none(auto), _roi_or_none(manual)
    roi = (F.when(F.col("attempt").isNull(), F.lit(None).cast("string"))
           .when(~_v("2"), _roi_or_none(a("approach.anatomicalLocation")))
           .when(auto != "None, None", auto)
           .otherwise(manual))
    return df.withColumn("roi", roi)


def build_tube_ids(df: DataFrame, project: str = "MET") -> DataFrame:
    """Full tube id per attempt; old forms stitch operator code, date and number.

    Needs ``p_user`` from :func:`normalize_operator`.
    """
    raw = F.col("tube_raw")
    number = F.when(F.length(raw) >= 3, raw).otherwise(F.lpad(raw, 3, "0"))
    stitched = F.concat(F.col("p_user"), F.lit("S4_"),
                        F.date_format("experiment_date", "yyMMdd"), F.lit("_"), number,
                        F.lit("_A01"))
    tube = (F.when(F.lit(project == "ME") | ~F.col("_any_success"), F.lit(None).cast("string"))
            .when(_v("2.0.2"), raw)
            .when(raw.rlike(r"^[0-9]+$"), stitched)
            .otherwise(raw))
    return df.withColumn("tube_id", tube)


def recode_values(df: DataFrame) -> DataFrame:
    """Canonical status, reporter, post-patch state and project name (exact matches)."""
    pilot = a("approach.pilotName")
    return df.select(
        "*",
        exact_recode(F.col("status"), rules.STATUS_RECODES).alias("status_recoded"),
        exact_recode(a("approach.creCell"), rules.REPORTER_RECODES).alias("reporter"),
        exact_recode(a("extraction.postPatch"), rules.POST_PATCH_RECODES).alias("post_patch"),
        F.when(pilot.isNull() | pilot.isin(*rules.PROJECT_TO_NONE), F.lit("None"))
        .otherwise(pilot).alias("project_name"),
    )


def classify_tube_status(df: DataFrame) -> DataFrame:
    """``Patch Tube``, ``No Tube`` or ``No Experiment``; runs after recode and tube ids."""
    ok = F.col("status_recoded") == "SUCCESS"
    return df.withColumn("tube_status", first_match([
        (ok & F.col("tube_id").startswith("P"), F.lit("Patch Tube")),
        (ok & (F.col("tube_id") == "NA"), F.lit("No Tube")),
    ], F.lit("No Experiment")))


def species_of(slice_name: Column,
               prefix_rules: Sequence[tuple[Sequence[str], str]] | None = None,
               default: str = rules.DEFAULT_SPECIES) -> Column:
    prefix_rules = rules.SPECIES_PREFIXES if prefix_rules is None else prefix_rules
    pairs = [(starts_with_any(slice_name, prefixes), F.lit(label))
             for prefixes, label in prefix_rules]
    return F.when(slice_name.isNotNull(), first_match(pairs, F.lit(default)))


def classify_species(df: DataFrame, prefix_rules=None, default: str = rules.DEFAULT_SPECIES
                     ) -> DataFrame:
    """Species from the first matching slice-name prefix group; null name gives null."""
    return df.withColumn("species", species_of(F.col("slice_name"), prefix_rules, default))


def merge_channel_project(df: DataFrame) -> DataFrame:
    """One project nucleus value from the old (pilotName) and new project fields."""
    new, old = a("extraction.project_level_nucleus"), a("approach.pilotName")
    cr = rules.CHANNEL_RECORDING
    return df.withColumn("project_nucleus", first_match([
        ((new == cr) | (old == cr), F.lit(cr)),
        (new.isNotNull(), new),
    ], F.lit("None")))


def derive_date_parts(df: DataFrame) -> DataFrame:
    """Date and time text, zero-padded year, month and day, and a US display date."""
    ts = F.col("form_timestamp")
    date_iso = F.get(F.split(ts, " ", 2), 0)
    day = F.try_to_date(date_iso, "yyyy-MM-dd")
    return df.select(
        "*",
        date_iso.alias("date_iso"),
        F.get(F.split(ts, " ", 2), 1).alias("time_text"),
        F.substring(date_iso, 1, 4).alias("year"),
        F.substring(date_iso, 6, 2).alias("month"),
        F.substring(date_iso, 9, 2).alias("day"),
        F.date_format(day, "MM/dd/yyyy").alias("date_us"),
    )


def derive_durations(df: DataFrame) -> DataFrame:
    """Extraction wait, extraction and retraction durations in minutes (2 places)."""
    def dur(start: str, end: str) -> Column:
        return round_half_even(minutes_between(F.col(start), F.col(end)), 2)

    return df.select(
        "*",
        dur("break_in_end", "time_extraction_start").alias("extraction_wait"),
        dur("time_extraction_start", "time_extraction_end").alias("extraction_duration"),
        dur("time_extraction_end", "time_retraction_end").alias("retraction_duration"),
    )


def clean_numerics(df: DataFrame) -> DataFrame:
    """Depth, pressures and resistances as absolute numbers with one decimal."""
    def num(c: Column) -> Column:
        return round_half_even(F.abs(strict_number(c)), 1)

    return df.select(
        "*",
        num(F.col("depth_text")).alias("depth"),
        num(a("extraction.pressureApplied")).alias("pressure_applied"),
        num(a("extraction.retractionPressureApplied")).alias("retraction_pressure"),
        num(F.col("bath_resistance_text")).alias("bath_resistance"),
        num(a("extraction.endPipetteR")).alias("end_pipette_resistance"),
    )


def normalize_roi(df: DataFrame, aliases=None, rewrites=None) -> DataFrame:
    """Normalised region text, split into a major region and a minor (layer) part."""
    norm = regions.normalize_region(F.col("roi"), aliases, rewrites)
    step = df.withColumn("roi_major_minor", norm)
    mm = F.col("roi_major_minor")
    return step.withColumns({
        "roi_major": regions.region_major(mm),
        "roi_minor": F.when(mm.isNotNull(), regions.region_minor(mm)),
    })


def classify_roi(df: DataFrame, classes=None) -> DataFrame:
    """Broad class of the major region: cortical, subcortical, brainstem or unknown."""
    return df.withColumn("roi_class", regions.classify_region(F.col("roi_major"), classes))


def filter_successful(df: DataFrame, tubes_only: bool = True) -> DataFrame:
    """Successful attempts, optionally only those with a patch tube."""
    cond = F.col("status_recoded") == "SUCCESS"
    if tubes_only:
        cond = cond & (F.col("tube_status") == "Patch Tube")
    return df.where(cond)


def filter_period(df: DataFrame, start: dt.date | None, end: dt.date | None,
                  col: str = "experiment_date") -> DataFrame:
    """Rows whose date lies in the inclusive range; either end may be open."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def is_no_tube(tube: Column) -> Column:
    return tube.isNull() | tube.isin(*rules.NO_TUBE_TOKENS)


def split_by_outcome(df: DataFrame) -> DataFrame:
    """``success_tube``, ``success_no_tube`` or ``other`` from the raw status and tube."""
    success = F.coalesce(F.col("status").contains("SUCCESS"), F.lit(False))
    return df.withColumn("outcome", first_match([
        (success & is_no_tube(F.col("tube_id")), F.lit("success_no_tube")),
        (success, F.lit("success_tube")),
    ], F.lit("other")))


def form_cohort(path: Column) -> Column:
    """The team folder of a form path: ivscc, hct or collab (any collaborator site)."""
    folder = F.regexp_extract(path, r"^/lab/forms/([^/]+)/", 1)
    return F.when(folder == "", F.lit(None).cast("string")).otherwise(folder)


# Default column spec of conform_schema: (output name, source column or None, constant).
DEFAULT_CONFORM_SPEC = (
    ("form_path", "form_path", None),
    ("attempt", "attempt", None),
    ("cell_id", "cell_id", None),
    ("status", "status", None),
    ("roi", "roi", None),
    ("post_patch", "a.extraction.postPatch", None),
    ("nucleus", "a.extraction.nucleus", None),
    ("sweep_set", None, None),
)


def conform_schema(df: DataFrame, spec=DEFAULT_CONFORM_SPEC) -> DataFrame:
    """One ordered column set: each column is a source field as text, or a constant.

    A field the frame lacks comes out null, so tables from different form
    generations line up. Extra fields are dropped.
    """
    cols = []
    for name, source, constant in spec:
        if source is None:
            value = F.lit(constant)
        else:
            value = F.col(source) if _has_field(df.schema, source) else F.lit(None)
        cols.append(value.cast("int" if name == "attempt" else "string").alias(name))
    return df.select(*cols)


def _has_field(kind: T.DataType, path: str) -> bool:
    """Whether a frame's schema has a column, or a field inside structs, of this dotted path."""
    for name in path.split("."):
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return False
        kind = kind[name].dataType
    return True


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack attempt batches aligned by column name; absent columns become null."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
