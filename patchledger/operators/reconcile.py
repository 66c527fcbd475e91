"""Reconciling form tubes with registry cells, the nine data-quality checks and the gate.

All requested report days are handled in one job: cohort and each side's own
date are part of every join key, so one day's rows never meet another's and
one blocked day never affects another.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.functions.values import equal_or_false, first_match, tube_date, tube_prefix

FORM_COLS = ("form_cell", "form_tube")
REGISTRY_COLS = ("registry_cell", "registry_tube")


def form_side(attempts: DataFrame, cohorts: Sequence[str] = ("ivscc", "hct")) -> DataFrame:
    """Successful patch tubes of forms filed under a daily-report team folder.

    Needs ``cohort`` (from the form path), ``status_recoded`` and ``tube_status``.
    """
    return (attempts.where((F.col("status_recoded") == "SUCCESS")
                           & (F.col("tube_status") == "Patch Tube")
                           & F.col("cohort").isin(*cohorts))
            .withColumn("report_date", F.col("experiment_date"))
            .withColumn("form_cell", F.col("cell_id"))
            .withColumn("form_tube", F.col("tube_id")))


def registry_side(cohort_rows: DataFrame) -> DataFrame:
    """Registry cells of a cohort-day (from ``select_cohort``)."""
    return (cohort_rows.withColumn("registry_cell", F.col("cell_name"))
            .withColumn("registry_tube", F.col("tube_id")))


def _full_match(forms: DataFrame, registry: DataFrame, form_key: str, registry_key: str,
                form_cols: Sequence[str], registry_cols: Sequence[str]) -> DataFrame:
    f = forms.select("cohort", "report_date", *form_cols).withColumn("_f", F.lit(True))
    r = registry.select(F.col("cohort").alias("_rc"), F.col("report_date").alias("_rd"),
                        *registry_cols).withColumn("_r", F.lit(True))
    cond = ((F.col("cohort") == F.col("_rc")) & (F.col("report_date") == F.col("_rd"))
            & (F.col(form_key) == F.col(registry_key)))
    return (f.join(r, cond, "full")
            .withColumn("cohort", F.coalesce("cohort", "_rc"))
            .withColumn("report_date", F.coalesce("report_date", "_rd"))
            .drop("_rc", "_rd"))


def _label(df: DataFrame, mismatch: Column, mismatch_label: str) -> DataFrame:
    both = (equal_or_false(F.col("form_cell"), F.col("registry_cell"))
            & equal_or_false(F.col("form_tube"), F.col("registry_tube")))
    return df.withColumn("label", first_match([
        (both, F.lit("Both")),
        (F.col("_f").isNull(), F.lit("LIMS")),
        (F.col("_r").isNull(), F.lit("JEM")),
        (mismatch, F.lit(mismatch_label)),
    ], F.lit("Unsure")))


def reconcile_by_cell(forms: DataFrame, registry: DataFrame, form_extra: Sequence[str] = (),
                      registry_extra: Sequence[str] = ()) -> DataFrame:
    """Full outer match on cohort, day and cell id, labelled by agreement.

    Null keys never match. ``_f`` / ``_r`` mark which sides are present.
    """
    out = _full_match(forms, registry, "form_cell", "registry_cell",
                      [*FORM_COLS, *form_extra], [*REGISTRY_COLS, *registry_extra])
    return _label(out, ~equal_or_false(F.col("form_tube"), F.col("registry_tube")),
                  "Mismatched Patch Tube")


def reconcile_by_tube(forms: DataFrame, registry: DataFrame) -> DataFrame:
    """Full outer match on cohort, day and tube id, labelled by agreement."""
    out = _full_match(forms, registry, "form_tube", "registry_tube", FORM_COLS, REGISTRY_COLS)
    return _label(out, ~equal_or_false(F.col("form_cell"), F.col("registry_cell")),
                  "Mismatched Specimen ID")


ISSUE_COLUMNS = ("cohort", "report_date", "check", "form_cell", "form_tube", "registry_cell",
                 "registry_tube", "detail")


def _prefix_check(code: str, suffix: str, prefix: str) -> tuple[Column, Column]:
    proj = F.col("registry_project")
    form_ok = F.coalesce(F.col("form_tube").startswith(prefix), F.lit(False))
    reg_ok = F.coalesce(F.col("registry_tube").startswith(prefix), F.lit(False))
    applies = F.coalesce(proj.endswith(suffix), F.lit(False)) & ~(form_ok & reg_ok)
    detail = first_match([(~form_ok & ~reg_ok, F.lit("both")), (~form_ok, F.lit("form"))],
                         F.lit("registry"))
    return applies, detail


def data_quality_issues(by_cell: DataFrame, by_tube: DataFrame, registry: DataFrame,
                        pilots: Iterable[str] = rules.PILOT_PROJECTS) -> DataFrame:
    """Every reconciliation problem of each cohort-day, one row per offending row and check.

    ``by_cell`` must carry ``registry_project`` (the registry project code) and
    ``form_project`` (the recoded project name). The checks over ``by_cell``
    are one projection and one explode, so the matched rows are read once.
    """
    pilots = list(pilots)
    date_of_tube = tube_date(F.col("form_tube"))
    v6, v6_detail = _prefix_check("V6", "c", "PCS4")
    v7, v7_detail = _prefix_check("V7", "x", "PXS4")
    px = F.coalesce(F.col("form_tube").startswith("PXS4"), F.lit(False))
    proj = F.col("form_project")
    v8 = (proj.isin(*pilots) & ~px) | ((proj == "None") & px)
    no_detail = F.lit(None).cast("string")
    def check(code: str, hit: Column, detail: Column) -> Column:
        return F.struct(F.lit(code).alias("check"), hit.alias("hit"), detail.alias("detail"))

    checks = F.array(
        check("V1", F.col("form_tube").isNotNull()
              & (date_of_tube.isNull() | ~equal_or_false(date_of_tube, F.col("report_date"))),
              no_detail),
        check("V2", F.col("label") == "JEM", no_detail),
        check("V3", F.col("label") == "LIMS", no_detail),
        check("V5", F.col("label") == "Mismatched Patch Tube", no_detail),
        check("V6", v6, v6_detail),
        check("V7", v7, v7_detail),
        check("V8", F.coalesce(v8, F.lit(False)), no_detail),
    )
    cell_issues = (by_cell.select("cohort", "report_date", *FORM_COLS, *REGISTRY_COLS,
                                  F.explode(F.filter(checks, lambda c: F.coalesce(
                                      c["hit"], F.lit(False)))).alias("_c"))
                   .select("cohort", "report_date", F.col("_c.check").alias("check"),
                           *FORM_COLS, *REGISTRY_COLS, F.col("_c.detail").alias("detail")))
    tube_issues = (by_tube.where(F.col("label") == "Mismatched Specimen ID")
                   .select("cohort", "report_date", F.lit("V4").alias("check"), *FORM_COLS,
                           *REGISTRY_COLS, no_detail.alias("detail")))
    structure_issues = (registry.where(F.col("structure").isNotNull())
                        .select("cohort", "report_date", F.lit("V9").alias("check"),
                                F.lit(None).cast("string").alias("form_cell"),
                                F.lit(None).cast("string").alias("form_tube"),
                                F.col("cell_name").alias("registry_cell"),
                                F.col("tube_id").alias("registry_tube"),
                                no_detail.alias("detail")))
    return cell_issues.unionByName(tube_issues).unionByName(structure_issues)


def suppress_secondary_issues(issues: DataFrame) -> DataFrame:
    """Flag V2/V3 issues of a report that has any V4 or V5 issue; rows are kept.

    The per-day flag is a partial aggregate joined back on (cohort, day), so
    a day with very many issues is never gathered into one window task.
    """
    keys = ["cohort", "report_date"]
    flagged = (issues.where(F.col("check").isin("V4", "V5")).select(*keys).distinct()
               .withColumn("_mismatch", F.lit(True)))
    return (issues.join(flagged, keys, "left")
            .withColumn("suppressed", F.col("check").isin("V2", "V3")
                        & F.coalesce(F.col("_mismatch"), F.lit(False)))
            .drop("_mismatch"))


def number_issues(issues: DataFrame) -> DataFrame:
    """Number issues from 1 within cohort, day and check, in a stable order."""
    w = Window.partitionBy("cohort", "report_date", "check").orderBy(
        F.col("registry_tube").asc_nulls_last(), F.col("form_tube").asc_nulls_last(),
        F.col("registry_cell").asc_nulls_last(), F.col("form_cell").asc_nulls_last())
    return issues.withColumn("issue_no", F.row_number().over(w).cast("int"))


def quality_gate(forms: DataFrame, registry: DataFrame, issues: DataFrame) -> DataFrame:
    """Per cohort and day: ``no_data``, ``blocked`` or ``ready``, with the counts behind it.

    Counts are partial aggregates of each side, joined on the small
    (cohort, day) key set.
    """
    keys = ["cohort", "report_date"]
    n_forms = forms.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_forms"))
    n_registry = registry.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_registry"))
    counted = issues.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    gate = (n_forms.join(n_registry, keys, "full").join(counted, keys, "left")
            .fillna(0, ["n_forms", "n_registry"]))
    empty = (F.col("n_forms") == 0) | (F.col("n_registry") == 0)
    return (gate.withColumn("n_issues", F.when(empty, F.lit(0))
                            .otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("long"))
            .withColumn("state", first_match([(empty, F.lit("no_data")),
                                              (F.col("n_issues") > 0, F.lit("blocked"))],
                                             F.lit("ready")))
            .select("cohort", "report_date", "n_forms", "n_registry", "n_issues", "state"))


def assign_project_code(df: DataFrame, rule_list, default_key: str,
                        codes: dict[str, str] | None = None) -> DataFrame:
    """Accounting project code by ordered first-match rules with a default.

    Conditions may test ``slice_level_project``, ``form_prefix``,
    ``registry_prefix`` and ``registry_project``; ``codes`` maps rule keys to
    the codes reported (the key itself when absent).
    """
    codes = codes or {}
    tests = {
        "slice_level_project": lambda v: F.col("slice_level_project") == v,
        "form_prefix": lambda v: F.col("form_tube").startswith(v),
        "registry_prefix": lambda v: F.col("registry_tube").startswith(v),
        "registry_project": lambda v: F.col("registry_project") == v,
    }
    pairs = []
    for conditions, key in rule_list:
        cond = F.lit(True)
        for field, value in conditions.items():
            cond = cond & F.coalesce(tests[field](value), F.lit(False))
        pairs.append((cond, F.lit(codes.get(key, key))))
    return df.withColumn("project_code",
                         first_match(pairs, F.lit(codes.get(default_key, default_key))))


def registry_prefix_of(col: str) -> Column:
    return tube_prefix(F.col(col))
