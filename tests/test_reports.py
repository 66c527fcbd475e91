import datetime as dt
import json

from patchledger.operators import attempts as att
from patchledger.plans import reports
from patchledger.sources import forms

# A made-up form: one success with a tube, one without and one failure.
FORM = {"formVersion": "2.0.10", "limsSpecName": "Mouse-0001.01.01", "date": "2020-04-22 10:15:00 -07:00",
        "rigOperator": "adae", "rigNumber": "7", "pipettes": [
            {"pipetteSpecName": "c1", "status": "SUCCESS", "extraction": {"tubeID": "P1S4_200422_001_A01"}},
            {"pipetteSpecName": "c2", "status": "SUCCESS (high confidence)", "extraction": {}},
            {"pipetteSpecName": "c3", "status": "FAILURE", "extraction": {}}]}


def ingested(spark):
    files = spark.createDataFrame(
        [("/lab/forms/ivscc/a_PS.json", dt.datetime(2020, 4, 23), json.dumps(FORM))],
        "path string, modified_at timestamp_ntz, content string")
    operators = spark.createDataFrame([("Ada Example", "adae", "P1")],
                                      "name string, login string, p_user string")
    df = att.flatten_attempts(forms.good_forms(forms.parse_forms(files)))
    df = att.normalize_timestamps(att.normalize_operator(att.harmonize_versions(df), operators))
    return att.build_tube_ids(att.resolve_roi(df))


def test_master_rows_clean_after_recombining(spark):
    registry = spark.createDataFrame([("P1S4_200422_001_A01", "c1", "Mouse")],
                                     "tube_id string, cell_name string, species string")
    rows = reports.master_rows(ingested(spark), registry)
    got = {r.form_cell: (r.tube_status, r.tube_id, r.registry_species, r.label)
           for r in rows.collect()}
    missing = "Missing LIMS Cell Specimen ID"
    assert got == {
        "c1": ("Patch Tube", "P1S4_200422_001_A01", "Mouse", "Matching JEM & LIMS Information"),
        "c2": ("No Tube", "NA", None, missing), "c3": ("No Experiment", None, None, missing)}
    assert {r.header_rigNumber for r in rows.collect()} == {"7"}
    assert rows.columns[-1] == "label" and len({c.lower() for c in rows.columns}) == len(rows.columns)


def test_reports_of_a_range_without_forms_are_empty(spark, sf001):
    day = dt.date(1999, 1, 1)
    assert reports.weekly_report(spark, sf001, day, day).count() == 0
    assert reports.operator_daily(spark, sf001, [day]).count() == 0


def test_raw_extracts_keep_every_row(spark, sf001):
    got = reports.raw_extracts(spark, sf001)
    rows = reports.raw_extract_rows(reports.Lab(spark, sf001)).select(*got.columns)
    assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty()


def test_shipments_are_published_once_per_tube(spark, sf001):
    rows = reports.shipment_report(spark, sf001)
    assert len(rows.columns) == 15 and rows.count() > 0
    assert reports.shipment_report(spark, sf001, ranges=[(-2, -1)]).count() == 0
