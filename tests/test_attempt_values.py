"""Recodes, classes and filters of attempts on single made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.operators import attempts as att
from patchledger.operators import outcomes
from patchledger.operators import reconcile as rec
from patchledger.operators import registry as reg


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_species_by_prefix(spark):
    names = {"H20.03.001": "Human", "QM19.1": "NHP-Macaca mulatta", "Q21.26.003.1": "NHP-Macaca mulatta",
             "QN20": "NHP-Macaca nemestrina", "Q19.1": "NHP-Macaca nemestrina", "QF1": "NHP-Macaca fascicularis",
             "SC2": "NHP-Saimiri sciureus", "Q21.26.020": "NHP-Saimiri sciureus", "h20": "Mouse", "Sst-1": "Mouse",
             None: None}
    df = spark.createDataFrame([(n,) for n in names], "slice_name string")
    assert dict(values(att.classify_species(df), "slice_name", "species")) == names


def attempt(spark, rows):
    """Attempts of (status, creCell, pilotName, postPatch, project_level_nucleus)."""
    return spark.createDataFrame(rows, "status string, cre string, pilot string, patch string, new string").select(
        "status", F.struct(F.struct(F.col("cre").alias("creCell"), F.col("pilot").alias("pilotName")).alias("approach"),
                           F.struct(F.col("patch").alias("postPatch"), F.col("new").alias("project_level_nucleus"))
                           .alias("extraction")).alias("a"))


def test_recodes(spark):
    df = attempt(spark, [("SUCCESS (high confidence)", "Cre+", "Channel_Recording", "Nucleated", None),
                         ("Failure", "Cre-", None, "Partial-Nucleus", None), ("NO ATTEMPTS", "human", "x", "entire_cell", None),
                         (" SUCCESS", "None", "None", "No-Seal", None), (None, "cre+", "pilot_long", "nucleus_absent", None)])
    assert values(att.recode_values(df), "status_recoded", "reporter", "project_name", "post_patch") == [
        ("SUCCESS", "Positive", "None", "nucleus_present"), ("FAILURE", "Negative", "None", "nucleus_present"),
        ("FAILURE", None, "x", "nucleus_present"), (" SUCCESS", None, "None", "nucleus_absent"),
        (None, "cre+", "pilot_long", "nucleus_absent")]


def test_channel_project(spark):
    channel = rules.CHANNEL_RECORDING
    df = attempt(spark, [(None, None, old, None, new) for old, new in
                         [(channel, "n"), ("o", channel), ("o", "n"), ("o", None), (None, None)]])
    assert values(att.merge_channel_project(df), "project_nucleus") == [(channel,), (channel,), ("n",), ("None",), ("None",)]


def test_date_parts(spark):
    df = spark.createDataFrame([("2024-01-05 09:08:07 -0700",), (None,)], "form_timestamp string")
    assert values(att.derive_date_parts(df), "date_iso", "time_text", "year", "month", "day", "date_us") == [
        ("2024-01-05", "09:08:07 -0700", "2024", "01", "05", "01/05/2024"), (None,) * 6]


def test_period_includes_both_ends(spark):
    days = [dt.date(2020, 1, n) for n in range(1, 6)]
    df = spark.createDataFrame([(d,) for d in [*days, None]], "experiment_date date")
    for start, end, expected in ((days[1], days[3], days[1:4]), (None, days[0], days[:1]), (days[4], None, days[4:])):
        assert [d for d, in values(att.filter_period(df, start, end), "experiment_date")] == expected


def test_successes_with_and_without_tube(spark):
    rows = [("SUCCESS", "P1S4_x"), ("SUCCESS", "NA"), ("SUCCESS", None), ("FAILURE", "P1S4_x"), (None, "P1S4_x")]
    df = att.classify_tube_status(spark.createDataFrame(rows, "status_recoded string, tube_id string"))
    assert values(att.filter_successful(df), "status_recoded", "tube_id") == rows[:1]
    assert values(att.filter_successful(df, tubes_only=False), "status_recoded", "tube_id") == rows[:3]


def test_congruency_labels(spark):
    rows = {("c", "t", "c", "t"): "Matching JEM & LIMS Information", (None, "t", "c", "t"): "Missing JEM Cell Specimen ID",
            ("c", "t", None, None): "Missing LIMS Cell Specimen ID", ("c", "t", "d", "t"): "Mismatching JEM & LIMS Cell Specimen ID",
            ("c", "t", "c", "u"): "Unsure"}
    df = spark.createDataFrame(list(rows), "form_cell string, tube_id string, registry_cell string, registry_tube string")
    assert {tuple(r)[:4]: r.label for r in outcomes.label_congruency(df).collect()} == rows


def test_registry_values(spark):
    df = spark.createDataFrame([("Mus musculus", None, "ext", "Sst-1"), ("Homo Sapiens", "wt", "ext", "H20"), ("Macaca", "", None, "QM")],
                               "species string, genotype string, external_donor_name string, donor_name string")
    assert values(reg.normalize_registry(df), "species", "genotype", "specimen_id") == [
        ("Mouse", "", "ext"), ("Human", "wt", "H20"), ("Macaca", "", "QM")]


def test_project_codes_take_the_first_rule(spark):
    df = spark.createDataFrame([("s", "PXS4_1", None, "mMET"), (None, "PXS4_1", None, None), (None, None, "P1", "mMET"), (None,) * 4],
                               "slice_level_project string, form_tube string, registry_tube string, registry_project string")
    found = rec.assign_project_code(df, [({"slice_level_project": "s", "form_prefix": "PXS4"}, "A"), ({"form_prefix": "PX"}, "B"),
                                         ({"registry_prefix": "P1", "registry_project": "mMET"}, "C")], "D", {"B": "102-01", "D": "0"})
    assert values(found, "project_code") == [("A",), ("102-01",), ("C",), ("0",)]


@pytest.mark.parametrize("project,form,registry,detail", [
    ("mMETx", "PXS4_a", "P1S4_a", "registry"), ("mMETx", "P1S4_a", "PXS4_a", "form"), ("mMETx", None, "P1S4_a", "both"),
    ("mMETc", "PCS4_a", "P1S4_a", "registry"), ("mMETx", "PXS4_a", "PXS4_b", None), ("mMET", "P1S4_a", "P1S4_a", None)])
def test_prefixes_by_registry_project(spark, project, form, registry, detail):
    found = issues(spark, form, registry, project, "None" if not (form or "").startswith("PXS4") else "pilot_long")
    expected = [("V6" if project.endswith("c") else "V7", detail)] if detail else []
    assert [(r["check"], r.detail) for r in found if r["check"] in ("V6", "V7", "V8")] == expected


def issues(spark, form, registry, project, form_project, cells=("c", "c")):
    """The issues of one made-up day with a form tube and a registry cell."""
    day = dt.date(2024, 1, 5)
    f = spark.createDataFrame([("hct", day, cells[0], form, form_project)],
                              "cohort string, report_date date, form_cell string, form_tube string, form_project string")
    r = spark.createDataFrame([("hct", day, cells[1], registry, cells[1], registry, project, None)],
                              "cohort string, report_date date, registry_cell string, registry_tube string, cell_name string,"
                              " tube_id string, registry_project string, structure string")
    by_cell = rec.reconcile_by_cell(f, r, ["form_project"], ["registry_project"])
    return rec.data_quality_issues(by_cell, rec.reconcile_by_tube(f, r), r).collect()


def test_pilot_projects_and_their_prefix(spark):
    tube, pilot = "P1S4_240105_1_A01", "PXS4_240105_1_A01"
    for form, project, wrong in ((tube, "pilot_morph", True), (pilot, "None", True), (pilot, "pilot_morph", False), (tube, "x", False)):
        assert ("V8" in {r["check"] for r in issues(spark, form, form, "mMET", project)}) == wrong


def test_one_tube_on_two_cells(spark):
    tube = "P1S4_240105_1_A01"
    found = issues(spark, tube, tube, "mMET", "None", ("c", "d"))
    assert {(r["check"], r.form_cell, r.form_tube, r.registry_cell, r.registry_tube) for r in found} == {
        ("V2", "c", tube, None, None), ("V3", None, None, "d", tube), ("V4", "c", tube, "d", tube)}


def test_batches_with_different_columns(spark):
    first = spark.createDataFrame([("a", 1), ("a", 1)], "form_path string, attempt int")
    second = spark.createDataFrame([("slice", "b")], "prep_type string, form_path string")
    assert sorted(values(att.union_batches(first, second), "form_path", "attempt", "prep_type")) == [
        ("a", 1, None), ("a", 1, None), ("b", None, "slice")]
