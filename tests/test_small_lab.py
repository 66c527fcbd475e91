"""Whole jobs over a small made-up lab: two forms of each team and four registry cells."""

import datetime as dt
import json

import pytest

from patchledger.plans import analysis, jobs, metrics, reports, validation

DAY, NEXT = dt.date(2021, 3, 4), dt.date(2021, 3, 5)


def attempt(cell, tube, status="SUCCESS", roi="VISp, layer 2/3", **more):
    return {"pipetteSpecName": cell, "status": status, "depth": "-52.25", "autoRoi": roi, "manualRoi": "None",
            "approach": {"creCell": "Cre+", "pilotName": "pilot_long", "project_retrograde_labeling_region": "MOp"},
            "recording": {"timeStart": "10:00:00 -07:00", "timeWholeCellStart": "10:05:30 -07:00", "pipetteR": 4},
            "extraction": {"tubeID": tube, "postPatch": "Nucleated", "endPipetteR": "7", "pressureApplied": -30,
                           "retractionPressureApplied": "20", "timeExtractionStart": "10:10:00 -07:00",
                           "timeExtractionEnd": "10:12:00 -07:00", "timeRetractionEnd": "10:20:00 -07:00"}, **more}


def form(path, day, attempts, **header):
    content = {"formVersion": "2.0.10", "limsSpecName": "Sst-000001.01", "date": f"{day} 09:30:00 -07:00",
               "rigOperator": "adae", "rigNumber": "7", "acsfProductionDate": "2021-03-01", "blankFillDate": "2021-03-02",
               "internalFillDate": "2021-03-03", "flipped": "Yes", "pipettes": attempts, **header}
    return path, dt.datetime(2021, 3, 6), json.dumps(content)


FORMS = [
    form("/lab/forms/ivscc/a_PS.json", DAY, [attempt("Sst-000001.01.01", "P1S4_210304_002_A01"),
                                             attempt("Sst-000001.01.02", "P1S4_210304_001_A01", roi="None, None"),
                                             attempt("Sst-000001.01.03", "NA"), attempt("x", "P1S4_210304_009_A01", "FAILURE")],
         virus_enhancer="AAV"),
    form("/lab/forms/hct/b_PS.json", NEXT, [attempt("H21.001.01", "P1S4_210305_101_A01", approach={"pilotName": "None"})],
         limsSpecName="H21.001.01"),
    form("/lab/forms/collab/site1/one/c_PS.json", NEXT, [
        attempt("Q1", "PGS4_210305_601_A01"), attempt("Q2", "PDS4_210305_602_A01")], prep_type="slice", blankFillDate="March 2"),
    form("/lab/forms/collab/site2/d_PS.json", DAY, [attempt("Q3", "PGS4_210304_603_A01")], limsSpecName="Q20")]

TABLES = {
    "form_files": ("path string, modified_at timestamp_ntz, content string", FORMS),
    "rig_operators": ("name string, login string, p_user string", [("Ada Example", "adae", "P1")]),
    "organisms": ("id bigint, name string", [(1, "Mus musculus"), (2, "Homo Sapiens")]),
    "projects": ("id bigint, code string", [(1, "mMET"), (2, "hMET")]),
    "structures": ("id bigint, acronym string", [(1, "VISp")]),
    "donors": ("id bigint, name string, external_donor_name string, full_genotype string, organism_id bigint",
               [(1, "Sst-000001", "000001", "Sst/wt", 1), (2, "H21.001", None, None, 2)]),
    "specimens": (
        "id bigint, name string, patched_cell_container string, cell_depth double, histology_well_name string,"
        " workflow_state string, parent_id bigint, donor_id bigint, project_id bigint, structure_id bigint,"
        " cell_reporter string, ephys_roi_result_id bigint",
        [(1, "Sst-000001.01", None, None, "well", "ok", None, 1, 1, None, None, None),
         (2, "H21.001.01-slice", None, None, None, "ok", None, 2, 2, None, None, None),
         (11, "Sst-000001.01.01", "P1S4_210304_002_A01", 50.0, None, "ok", 1, 1, 1, None, "Cre reporter positive", 5),
         (12, "Sst-000001.01.02", "P1S4_210304_001_A01", 60.0, None, "ok", 1, 1, 1, None, None, 6),
         (13, "H21.001.01", "P1S4_210305_101_A01", None, None, "ok", 2, 2, 2, None, None, None),
         (14, "Q1", "PGS4_210305_601_A01", None, None, "ok", 2, 2, 2, None, None, None),
         (15, "Q1", "PGS4_210305_604_A01", None, None, "ok", 2, 2, 2, None, None, None),
         (16, "Q2", "PGS4_210305_060_A01", None, None, "ok", 2, 2, 2, None, None, None),
         (17, "old", "P1S4_170930_001_A01", None, None, "ok", 1, 1, None, None, None, None)]),
    "ephys_roi_results": (
        "id bigint, storage_directory string, workflow_state string, created_at timestamp_ntz, recording_date timestamp_ntz,"
        " electrode_0_pa double, input_resistance_mohm double, initial_access_resistance_mohm double,"
        " input_access_resistance_ratio double, seal_gohm double, failed_electrode_0 boolean, failed_no_seal boolean,"
        " failed_bad_rs boolean, failed_other boolean",
        [(5, "/d/ephys_roi_result_5/", "auto_passed", dt.datetime(2021, 3, 5), dt.datetime(2021, 3, 4, 10),
          1.0, 2.0, 3.0, 4.0, 5.0, False, False, False, False),
         (6, "/d/ephys_roi_result_6/", "auto_passed", dt.datetime(2017, 8, 1), None, *[None] * 9)]),
    "ephys_stimuli": ("id bigint, description string, stimulus_type string", [(1, "X7RAMP_1", "ramp")]),
    "ephys_sweeps": ("id bigint, specimen_id bigint, ephys_stimulus_id bigint, sweep_number int, workflow_state string",
                     [(1, 11, 1, 0, "auto_failed"), (2, 11, 1, 1, "auto_passed")]),
    "sidecar_files": ("path string, modified_at timestamp_ntz, content string",
                      [("/d/ephys_roi_result_5/5_EPHYS_QC_V3_QUEUE_5_output.json", dt.datetime(2021, 3, 5),
                        '{"cell_state": {"failed_qc": false, "fail_tags": []}}')])}


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lab"))
    for name, (schema, data) in TABLES.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_weekly_reports(spark, lab):
    rows = [tuple(r) for r in reports.weekly_report(spark, lab).collect()]
    dates = ("03/04/2021", "adae", "7", "2021-03-02", "2021-03-03")
    rest = (52.2, "10:05:30", "10:10:00", 30.0, "10:12:00", 20.0, "10:20:00", "nucleus_present", 7.0, "AAV")
    assert rows == [("P1S4_210304_001_A01", *dates, "pilot_long", "Positive", "NA_NA", *rest),
                    ("P1S4_210304_002_A01", *dates, "pilot_long", "Positive", "VISp_L2-3", *rest)]
    assert [tuple(r) for r in reports.weekly_report_hct(spark, lab).collect()] == [
        ("P1S4_210305_101_A01", "03/05/2021", *dates[1:], "VISp_L2-3", "nucleus_present")]
    assert reports.weekly_report(spark, lab, NEXT).count() == 0


def test_operator_daily(spark, lab):
    got = [tuple(r) for r in reports.operator_daily(spark, lab, [DAY]).collect()]
    first, last = ("adae", DAY, "09:30:00 -0700", "2021-03-02", "Mouse"), ("AAV", "pilot_long", "None", "MOp", "None")
    cells = ["Sst-000001.01.01", "Sst-000001.01.02", "Sst-000001.01.03"]
    tubes = ["P1S4_210304_002_A01", "P1S4_210304_001_A01"]
    both = ("nucleus_present", "Positive")
    assert got == [(*first, "mMET", cells[0], cells[0], tubes[0], tubes[0], *both, "VISp_L2-3", "VISp", "L2-3", *last),
                   (*first, "mMET", cells[1], cells[1], tubes[1], tubes[1], *both, "NA_NA", "NA", "NA", *last),
                   (*first, None, cells[2], None, "NA", None, *both, "VISp_L2-3", "VISp", "L2-3", *last)]


def test_shipments(spark, lab, tmp_path):
    out = str(tmp_path / "shipments")
    got = [tuple(r) for r in reports.publish_shipments(spark, lab, out_dir=out).orderBy("shipment", "position").collect()]
    human, rest = ("Homo Sapiens", None, None), ("VISp", "L2-3", "nucleus_present")
    # Q2's registry tube has a number of another team; Q1 has two registry cells.
    assert got == [
        ("site1", 1, "PDS4_210305_602_A01", None, NEXT, None, None, None, None, *rest, "PGA", "Q2", "slice", None),
        *[("site1", n, "PGS4_210305_601_A01", None, NEXT, None, *human, *rest, "HMBA", "Q1", "slice", None) for n in (2, 3)],
        ("site2", 1, "PGS4_210304_603_A01", dt.date(2021, 3, 2), DAY, None, None, None, None, *rest, "HMBA", "Q3", None, None)]
    again = reports.publish_shipments(spark, lab, ["site2"], out, codes={"HMBA": "code"})
    assert {(r.shipment, r.project_code) for r in again.collect()} == {("site1", "PGA"), ("site1", "HMBA"), ("site2", "code")}
    assert reports.publish_shipments(spark, lab, ranges=[(1, 2)]).count() == 0
    assert reports.shipment_report(spark, lab).count() == 4


def test_registry(spark, lab):
    cells = {r.tube_id: tuple(r) for r in jobs.registry_cells(spark, lab).collect()}
    assert len(cells) == 6 and cells["P1S4_210304_002_A01"] == (
        "Sst-000001.01.01", "P1S4_210304_002_A01", 50.0, "well", "000001", "Sst/wt", "Sst-000001", "Mus musculus", "mMET",
        None, "Cre reporter positive")
    assert sorted(map(tuple, jobs.cohort_registry(spark, lab).collect())) == [
        (name, f"PGS4_210305_{n:03d}_A01", NEXT, "PGS4", n, "Homo Sapiens", "H21.001", "hMET")
        for name, n in (("Q1", 601), ("Q1", 604), ("Q2", 60))]


def test_daily_report_and_its_count(spark, lab):
    # The hct tube agrees with the registry; ivscc has a pilot project without its tube prefix.
    gate = {(r.cohort, r.report_date): r.state for r in jobs.quality_gate(spark, lab).collect()}
    assert gate[("ivscc", DAY)] == "blocked" and gate[("hct", NEXT)] == "ready"
    assert [tuple(r) for r in jobs.count_tubes(spark, lab).collect()] == [("hct", NEXT, 1)]
    assert [tuple(r) for r in reports.daily_report(spark, lab).collect()] == [
        ("hct", NEXT, "P1S4_210305_101_A01", "2021-03-02", NEXT, None, "Human", "H21.001", "", "VISp", "L2-3",
         "nucleus_present", "PGA", "H21.001.01")]


def test_metrics(spark, lab):
    # Only the recording created since the start date is listed.
    row, = metrics.stimulus_metrics(spark, lab).collect()
    assert (row.cell_name, row.recording_date_text, row.qc_status, row.x7ramp, row.x3lp_rheo, row.project_code) == (
        "Sst-000001.01.01", "2021-03-04", "Passed", "auto_passed", None, "mMET")
    assert row.storage_dir_text == "\\\\d\\ephys_roi_result_5\\" and "batch_vendor_name" not in row.asDict()
    assert {r.cell_id for r in jobs.recording_features(spark, lab).collect()} == {11, 12, 13, 14, 15, 16}


def violations(df):
    return sorted((r.attempt or 0, r.field, r.rule, r.value) for r in df.collect())


def test_validation(spark, tmp_path):
    good = attempt("c", "P1S4_210304_002_A01", manualRoi="MOp")
    odd = attempt("d", "P1S4_21_1", manualRoi="MOp")
    odd["extraction"] |= {"postPatch": "Nucleated", "nucleus": "maybe", "endPipetteR": "7 M", "timeExtractionEnd": "10:12"}
    del odd["extraction"]["pressureApplied"]
    bad = attempt("e", "bad", "Success", roi=None)
    bad["approach"] |= {"creCell": "+", "cellHealth": "6", "pilotName": None}
    bad["recording"] |= {"pipetteR": "n/a", "timeStart": 10}
    good["extraction"]["postPatch"] = "entire_cell"
    files = [form("/lab/forms/ivscc/a_PS.json", DAY, [good, odd, bad], limsSpecName="short", flipped="yes", rigNumber=7,
                  date="2021-03-04", acsfProductionDate=None, formVersion="2.1.1", blankFillDate="later", internalFillDate="soon"),
             form("/lab/forms/ivscc/b_PS.json", DAY, [], formVersion="1.0.9", rigNumber=7, pipettesPatchSeqPilot=[], rigOperator=None,
                  blankFillDate=None, internalFillDate=5)]
    folder = str(tmp_path)
    for name, data in (("form_files", files), ("rig_operators", TABLES["rig_operators"][1])):
        spark.createDataFrame(data, TABLES[name][0]).write.parquet(f"{folder}/{name}.parquet")
    found = validation.validate_forms(spark, folder)
    assert violations(found.where("form_path like '%a_PS.json'")) == [
        (0, "acsfProductionDate", "required", None), (0, "blankFillDate", "pattern", '"later"'), (0, "date", "pattern", '"2021-03-04"'),
        (0, "flipped", "allowed", '"yes"'), (0, "internalFillDate", "pattern", '"soon"'), (0, "limsSpecName", "min_length", '"short"'),
        (0, "rigNumber", "type", "7")]
    assert violations(found.where("form_path like '%b_PS.json'")) == [
        (0, "internalFillDate", "type", "5"), (0, "rigOperator", "required", None)]
    assert violations(validation.validate_attempts(spark, folder)) == [
        (3, "approach.cellHealth", "allowed", '"6"'), (3, "approach.creCell", "allowed", '"+"'),
        (3, "approach.pilotName", "required", None), (3, "autoRoi", "required", None), (3, "recording.pipetteR", "type", '"n/a"'),
        (3, "recording.timeStart", "type", "10"), (3, "status", "allowed", '"Success"')]
    assert violations(validation.validate_tubes(spark, folder)) == [
        (2, "extraction.endPipetteR", "type", '"7 M"'), (2, "extraction.nucleus", "allowed", '"maybe"'),
        (2, "extraction.postPatch", "allowed", '"Nucleated"'), (2, "extraction.pressureApplied", "required", None),
        (2, "extraction.timeExtractionEnd", "pattern", '"10:12"'), (2, "extraction.tubeID", "pattern", '"P1S4_21_1"')]


def test_forms_without_copies_have_no_changes(spark, lab):
    assert analysis.attempt_changes(spark, lab).count() == 0
