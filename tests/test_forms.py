import datetime as dt
import json

from patchledger.operators import attempts as att
from patchledger.sources import forms

# Made-up forms for the test: names, tubes and operators are invented.
GOOD_OLD = {"formVersion": "1.0.9", "limsSpecName": "Mouse-0001.01.01", "date": "2018-01-10 07:09:43 -08:00",
            "rigOperator": "Ada Example", "pipettesPatchSeqPilot": [
                {"pipetteSpecName": "Mouse-0001.01.01.01", "status": "SUCCESS",
                 "approach": {"anatomicalLocation": None, "depth": "56.89", "pilotName": "None"},
                 "extraction": {"tubeID": "7", "timeEnd": "13:17:01 -08:00"}},
                {"pipetteSpecName": None, "status": "FAILURE", "approach": {}}]}
GOOD_NEW = {"formVersion": "2.0.10", "limsSpecName": "H20.00.065.01.01", "date": "04/22/2020 10:15",
            "rigOperator": "adae", "pipettes": [
                {"pipetteSpecName": "H20.00.065.01.01.01", "status": "SUCCESS (high confidence)",
                 "autoRoi": None, "manualRoi": "VISp, layer 4", "depth": "-12.34",
                 "extraction": {"tubeID": "PXS4_200422_001_A01"}}]}
EMPTY = {"limsSpecName": "Mouse-0002.01.01", "date": "2018-02-01", "pipettesPatchSeqPilot": []}
FILES = [
    ("/lab/forms/ivscc/a_PS.json", dt.datetime(2018, 1, 11), json.dumps(GOOD_OLD)),
    ("/lab/forms/ivscc/a_PS.json", dt.datetime(2018, 1, 11), json.dumps(GOOD_OLD)),
    ("/lab/forms/hct/b_PS.json", dt.datetime(2020, 4, 22), json.dumps(GOOD_NEW)),
    ("/lab/forms/hct/c_PS.json", dt.datetime(2018, 2, 2), json.dumps(EMPTY)),
    ("/lab/forms/hct/d_PS.json", dt.datetime(2018, 2, 2), '{"limsSpecName": "x", "date": '),
    ("/lab/forms/hct/e_PS.json", dt.datetime(2018, 2, 2), json.dumps({"date": "2018-02-01"})),
    ("/lab/forms/hct/f_PS.json", dt.datetime(2018, 2, 2),
     json.dumps({"limsSpecName": "s", "date": "02/30/2018"})),
    ("/lab/forms/hct/g_PS.json", dt.datetime(2018, 2, 2),
     json.dumps({"limsSpecName": "s", "date": "2018-02-01", "pipettes": []})),
    ("/lab/forms/hct/h_draft.json", dt.datetime(2018, 2, 2), "not json"),
]


def files(spark):
    return spark.createDataFrame(FILES, "path string, modified_at timestamp_ntz, content string")


def test_rejects_name_the_first_reason(spark):
    parsed = forms.parse_forms(files(spark))
    got = {r["path"].split("/")[-1]: r["reason"] for r in forms.form_rejects(parsed).collect()}
    assert got == {"d_PS.json": "bad_json", "e_PS.json": "no_slice", "f_PS.json": "bad_date",
                   "g_PS.json": "no_attempts"}


def test_flatten_reads_either_generation_and_keeps_empty_forms(spark):
    parsed = forms.parse_forms(files(spark))
    rows = att.flatten_attempts(forms.good_forms(parsed)).select(
        "form_path", "attempt", "cell_id", "status", "tube_raw", "form_version",
        "experiment_date").collect()
    got = sorted((r["form_path"][-10:], r["attempt"], r["status"]) for r in rows)
    assert got == [("/a_PS.json", 1, "SUCCESS"), ("/a_PS.json", 2, "FAILURE"),
                   ("/b_PS.json", 1, "SUCCESS (high confidence)"),
                   ("/c_PS.json", None, "NO ATTEMPTS")]
    dates = {r["form_path"][-10:]: r["experiment_date"] for r in rows}
    assert dates["/b_PS.json"] == dt.date(2020, 4, 22)
    assert {r["form_version"] for r in rows if r["form_path"].endswith("c_PS.json")} == {"1.0.0"}


def test_ingest_columns_on_made_up_forms(spark):
    operators = spark.createDataFrame([("Ada Example", "adae", "P9"), ("Ada Example", "zed", "PZ")],
                                      "name string, login string, p_user string")
    df = att.flatten_attempts(forms.good_forms(forms.parse_forms(files(spark))))
    df = att.harmonize_versions(df)
    df = att.normalize_operator(df, operators)
    df = att.normalize_timestamps(df)
    df = att.resolve_roi(df)
    df = att.build_tube_ids(df)
    df = att.clean_numerics(att.recode_values(df))
    got = {(r["form_path"][-10:], r["attempt"]): r for r in df.collect()}
    old = got[("/a_PS.json", 1)]
    assert old["rig_operator"] == "adae" and old["p_user"] == "P9"
    assert old["tube_id"] == "P9S4_180110_007_A01"
    assert old["roi"] == "None, None"
    assert old["depth"] == 56.9
    assert old["time_retraction_end"] == "13:17:01 -0800"
    new = got[("/b_PS.json", 1)]
    assert new["tube_id"] == "PXS4_200422_001_A01"
    assert new["roi"] == "VISp, layer 4"
    assert new["status_recoded"] == "SUCCESS"
    assert new["depth"] == 12.3
    assert new["form_timestamp"] == "2020-04-22 10:15:00 -0700"
    assert got[("/c_PS.json", None)]["roi"] is None


def test_scan_forms_age_window(spark):
    got = forms.scan_forms(files(spark), as_of=dt.datetime(2018, 2, 3), max_age_days=2).collect()
    assert sorted(r["path"][-10:] for r in got) == [f"/{c}_PS.json" for c in "cdefg"]
