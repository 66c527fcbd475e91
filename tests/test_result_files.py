"""What is read from the result files of recordings, and how it is joined and shown."""

import datetime as dt
import json

import pytest

from patchledger.operators import qc

MOMENT = dt.datetime(2021, 1, 1)
KINDS = {"qc": "EPHYS_QC", "tags": "EPHYS_NWB_STIMULUS_SUMMARY", "fx": "EPHYS_FEATURE_EXTRACTION"}


def file(folder, kind, content, queue=None):
    """A made-up result file; its queue id is the folder's unless given."""
    text = content if isinstance(content, str) else json.dumps(content)
    return f"/data/ephys_roi_result_{folder}/{folder}_{KINDS[kind]}_V3_QUEUE_{queue or folder}_output.json", MOMENT, text


def scanned(spark, *files):
    return qc.scan_sidecars(spark.createDataFrame(
        list(files), "path string, modified_at timestamp_ntz, content string"))


def by_folder(df):
    return {r.directory.split("_")[-1].strip("/"): tuple(r)[1:] for r in df.collect()}


def test_scan(spark):
    path = "/data/x_12/a_EPHYS_QC_V3_QUEUE_13_output.json"
    got = scanned(spark, (path, MOMENT, "{}"), ("/data/x_12/a_ephys_qc_V3_QUEUE_13_output.json", MOMENT, ""),
                  ("/data/x_y/EPHYS_QC_V3_QUEUE_5_output.json", MOMENT, "z"), ("/data/x_12/run.log", MOMENT, ""))
    assert sorted(map(tuple, got.collect())) == [
        (path, "/data/x_12/", "EPHYS_QC", 13, 12, False, "{}"),
        ("/data/x_y/EPHYS_QC_V3_QUEUE_5_output.json", "/data/x_y/", "EPHYS_QC", 5, None, False, "z")]


def test_qc_flags(spark):
    def state(failed, tags):
        return {"cell_state": {"failed_qc": failed, "fail_tags": tags}}
    got = by_folder(qc.extract_qc_flags(scanned(
        spark, file(1, "qc", state(True, ["Rs too high", "other"])), file(2, "qc", state(False, [])),
        file(3, "qc", state(None, None)), file(4, "qc", '{"cell_state": {"fai'), file(5, "qc", state(True, []), queue=6),
        file(1, "tags", {}))))
    no = [False] * 6
    assert got == {"1": ("Failed", ["Rs too high", "other"], *no[:5], True), "2": ("Passed", [], *no),
                   "3": (None,) * 8, "4": (None,) * 8}


def test_sweep_tags(spark):
    ignored, noise = "Ignore: pre-break-in", "Noise too high"
    sweeps = [{"sweep_number": 7, "tags": [noise, "Vm delta out of range"]}, {"sweep_number": 3, "tags": [noise]},
              {"sweep_number": 4}, {"sweep_number": 5, "tags": ["noise too high"]}]
    got = by_folder(qc.extract_sweep_tags(scanned(
        spark, file(1, "tags", {"cell_tags": [ignored, "x", ignored], "sweep_features": sweeps}),
        file(2, "tags", {"cell_tags": [], "sweep_features": []}), file(3, "tags", {"cell_tags": [ignored]}),
        file(4, "tags", "{"))))
    assert got == {"1": (["x"], [7], [7, 3], [], [], []), "2": (None, [], [], [], [], []),
                   "3": ([], [], [], [], [], []), "4": (None,) * 6}


def test_feature_states(spark):
    passed, failed = {"failed_fx": False, "fail_fx_message": None}, {"failed_fx": True, "fail_fx_message": "no spikes"}
    states = {"long_squares_state": passed, "short_squares_state": failed, "ramps_state": {}}
    got = by_folder(qc.extract_feature_states(scanned(
        spark, file(1, "fx", {"cell_state": passed, "feature_states": states,
                              "cell_features": {"long_squares": {"a": 1}, "short_squares": None}}),
        file(2, "fx", {"cell_state": failed, "cell_features": {"ramps": {}}}),
        file(3, "fx", {"cell_state": passed, "feature_states": states}), file(4, "fx", "no JSON"))))
    families = ("Passed", None, "Failed", "no spikes", None, None)
    assert got == {"1": ("Passed", None, *families, "Passed", "Failed", "Failed"),
                   "2": ("Failed", "no spikes", *(None,) * 9), "3": ("Passed", None, *families, None, None, None),
                   "4": (None,) * 11}


def test_results_are_joined_once_per_recording(spark):
    files = scanned(spark, file(1, "qc", {"cell_state": {"failed_qc": True, "fail_tags": ["a", "b"]}}),
                    file(1, "fx", {"cell_state": {"failed_fx": False}}))
    recordings = spark.createDataFrame(
        [(1, "/data/ephys_roi_result_1/", dt.datetime(2020, 1, 2, 3)), (2, None, None), (3, "/data/other/", None)],
        "cell_id bigint, storage_dir string, recording_date timestamp_ntz")
    out = qc.attach_sidecars(recordings, qc.extract_results(files))
    assert sorted(map(tuple, out.select("cell_id", "qc_status", "cell_fx", "noise").collect())) == [
        (1, "Failed", "Passed", None), (2, None, None, None), (3, None, None, None)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("Aggregate") == 1
    shown = qc.format_for_export(out).select("cell_id", "recording_date_text", "fail_tags_text", "storage_dir_text")
    assert sorted(map(tuple, shown.collect())) == [
        (1, "2020-01-02", "['a', 'b']", "\\\\data\\ephys_roi_result_1\\"), (2, None, None, None),
        (3, None, None, "\\\\data\\other\\")]


def test_sequencing_matches_exact_names(spark):
    recordings = spark.createDataFrame([(1, "c1"), (2, "c2"), (3, "c3")], "cell_id bigint, cell_name string")
    results = spark.createDataFrame([("c1", "b1", "mouse"), ("c1", "b2", "human"), ("c2 ", "b3", "mouse"),
                                     ("C3", "b4", "mouse"), ("c3", "b5", "other")],
                                    "cell_name string, batch_vendor_name string, mapping string")
    results = results.selectExpr("*", "null as patchseq_roi", "'Pass' as rna_amplification_pass_fail")
    got = qc.attach_sequencing(recordings, qc.union_sequencing(results)).select("cell_id", "batch_vendor_name")
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, "b1"), (1, "b2"), (2, None), (3, None)]


@pytest.fixture
def states(spark):
    stimuli = spark.createDataFrame([(1, "X7RAMP_1"), (2, "X4PS_SupraThresh_DA_1"), (3, "test")],
                                    "id bigint, description string")
    specimens = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "id bigint, name string")
    sweeps = spark.createDataFrame(
        # Two cells share a name; equal numbers are decided by id, also above 32 bits; a last state may be null.
        [(5, 1, 1, 9, "auto_passed"), (1 << 40, 2, 1, 9, "auto_failed"), (7, 1, 1, 8, "manual_passed"),
         (8, 1, 2, 3, "auto_passed"), (9, 2, 2, 4, None), (10, 3, 3, 1, "auto_passed")],
        "id bigint, specimen_id bigint, ephys_stimulus_id bigint, sweep_number int, workflow_state string")
    return qc.latest_sweep_states(sweeps, stimuli, specimens)


def test_latest_sweep_states(spark, states):
    assert sorted(map(tuple, states.where("prefix is not null").collect())) == [
        ("a", "X4PS_SupraThresh", None), ("a", "X4PS_SupraThresh_DA_1", None), ("a", "X7RAMP", "auto_failed")]
    wide = qc.pivot_sweep_states(states)
    assert sorted(map(tuple, wide.select("cell_name", "x7ramp", "x4ps_suprathresh", "x6sp_rheo").collect())) == [
        ("a", "auto_failed", None, None), ("b", None, None, None)]
    recordings = spark.createDataFrame([(1, "a"), (2, "z")], "cell_id bigint, cell_name string")
    attached = qc.attach_sweep_states(recordings, wide).select("cell_id", "x7ramp")
    assert sorted(map(tuple, attached.collect())) == [(1, "auto_failed"), (2, None)]


def test_sweeps_are_reduced_by_hashing(states):
    plan = qc.pivot_sweep_states(states)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
