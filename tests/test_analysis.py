"""The operators that watch the lab's work, on small tables made up here."""

import datetime as dt
import re

import numpy as np
import pytest

from patchledger.operators import analysis

DAY = dt.date(2021, 3, 4)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_between_copies_of_a_form(spark):
    def at(n):
        return dt.datetime(2021, 3, n)
    same = ("SUCCESS", "t1", "VISp")
    table = spark.createDataFrame([
        # The second copy changes a status, loses attempt 2 and gains attempt 3; the third changes nothing.
        ("a", at(5), "s", DAY, 1, "c1", *same), ("a", at(5), "s", DAY, 2, "c2", None, None, None),
        ("b", at(6), "s", DAY, 1, "c1", "FAILURE", "t1", "VISp"), ("b", at(6), "s", DAY, 3, None, None, "t3", None),
        ("0", at(7), "s", DAY, 1, "c1", "FAILURE", "t1", "VISp"), ("0", at(7), "s", DAY, 3, None, None, "t3", None),
        # Another slice, and a copy without attempts.
        ("x", at(5), "other", DAY, 1, "c9", *same), ("y", at(5), "other", DAY, None, None, "NO ATTEMPTS", None, None),
    ], "form_path string, modified_at timestamp_ntz, slice_name string, experiment_date date, attempt int,"
       " cell_id string, status string, tube_id string, roi string")
    got = {(r.form_path, r.previous_path, r.attempt, r.field): (r.old_value, r.new_value)
           for r in analysis.attempt_changes(table).collect()}
    assert got == {("b", "a", 1, "status"): ("SUCCESS", "FAILURE"), ("b", "a", 2, "cell_id"): ("c2", None),
                   ("b", "a", 3, "tube_id"): (None, "t3"), ("y", "x", 1, "cell_id"): ("c9", None),
                   ("y", "x", 1, "status"): ("SUCCESS", None), ("y", "x", 1, "tube_id"): ("t1", None),
                   ("y", "x", 1, "roi"): ("VISp", None)}


def test_funnel_of_a_tube_with_two_cells(spark):
    specimens = spark.createDataFrame(
        # t1 has two cells: one recorded and passed, the other sequenced. t3's result is missing.
        [("c1", "t1", 1), ("c2", "t1", None), ("c3", "t2", 2), ("c4", "t3", 9), ("c5", None, 1)],
        "name string, patched_cell_container string, ephys_roi_result_id bigint")
    results = spark.createDataFrame([(1, "/d1/"), (2, None)], "id bigint, storage_directory string")
    flags = spark.createDataFrame([("/d1/", "Passed"), ("/d2/", "Passed")], "directory string, qc_status string")
    sequencing = spark.createDataFrame([("c2", "Fail"), ("c2", "pass"), ("c3 ", "Pass"), ("c4", None)],
                                       "cell_name string, rna_amplification_pass_fail string")
    stages = analysis.tube_stages(specimens, results, flags, sequencing)
    assert rows(stages) == [("t1", True, True, True, True), ("t2", True, False, False, False),
                            ("t3", False, False, True, False)]
    tubes = spark.createDataFrame(
        [("ivscc", DAY, "t1"), ("ivscc", DAY, "t1"), ("ivscc", dt.date(2021, 3, 30), "t4"),
         ("ivscc", DAY, "t3"), ("hct", dt.date(2021, 4, 1), "t2"), (None, DAY, "t2")],
        "cohort string, experiment_date date, tube_id string")
    assert rows(analysis.tube_funnel(tubes, stages)) == [
        ("hct", dt.date(2021, 4, 1), 1, 1, 1, 0, 0, 0), ("ivscc", dt.date(2021, 3, 1), 3, 2, 1, 1, 2, 1)]


def test_pass_rates_across_a_gap(spark):
    specimens = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id bigint, ephys_roi_result_id bigint")
    results = spark.createDataFrame([(1, dt.datetime(2021, 1, 9)), (2, dt.datetime(2021, 6, 2))],
                                    "id bigint, recording_date timestamp_ntz")
    stimuli = spark.createDataFrame([(1, "ramp"), (2, "ramp"), (3, "test")], "id bigint, description string")
    sweeps = spark.createDataFrame(
        [(1, 1, "auto_passed"), (1, 2, "manual_failed"), (1, 1, None), (2, 1, "manual_passed"), (2, 3, "other"),
         (3, 1, "auto_failed")], "specimen_id bigint, ephys_stimulus_id bigint, workflow_state string")
    june, january = dt.date(2021, 6, 1), dt.date(2021, 1, 1)
    got = rows(analysis.stimulus_pass_rates(sweeps, stimuli, specimens, results))
    assert got == [(None, "ramp", 1, 0, 1, 0.0, None), (january, "ramp", 3, 1, 1, 0.5, None),
                   (june, "ramp", 1, 1, 0, 1.0, 0.5), (june, "test", 1, 0, 0, None, None)]


@pytest.mark.parametrize("k", [3, 0.5])
def test_outliers_by_exact_quartiles(spark, k):
    rng = np.random.default_rng(0)
    species = {i: ("mouse" if i % 3 else "human") if i < 70 else None for i in range(80)}
    table = [(i, float(rng.normal()), float(rng.integers(3)) if i % 5 else None, i % 2 == 0) for i in species]
    table += [(100, 50.0, float("nan"), True), (101, float("inf"), 40.0, None), (102, None, None, None)]
    species |= {100: "mouse", 101: "human", 102: "mouse"}
    features = spark.createDataFrame(table, "specimen_id bigint, a double, b double, c boolean")
    known = spark.createDataFrame([x for x in species.items() if x[1]], "specimen_id bigint, species string")
    expected = set()
    for place, name in ((1, "a"), (2, "b")):
        for kind in (None, "mouse", "human"):
            own = {r[0]: r[place] for r in table if species[r[0]] == kind and r[place] is not None
                   and np.isfinite(r[place])}
            q1, q3 = np.quantile(list(own.values()), [0.25, 0.75])
            low, high = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            expected |= {(i, name, kind, v, round(low, 9), round(high, 9)) for i, v in own.items()
                         if v < low or v > high}
    got = {(*r[:4], round(r.low, 9), round(r.high, 9))
           for r in analysis.feature_outliers(features, known, k).collect()}
    assert got == expected and got


def test_solution_batches(spark):
    one, two, three = (dt.date(2021, 1, n) for n in (1, 2, 3))
    day, later = dt.date(2021, 2, 1), dt.date(2021, 2, 2)
    uses = spark.createDataFrame(
        [("t1", day, "blank", one), ("t2", day, "blank", two), ("t3", day, "blank", two), ("t4", later, "blank", three),
         ("t5", day, "acsf", one), ("t6", day, "blank", two), ("t1", day, "blank", None),
         # Used with both batches, so it is no other tube for either.
         ("t7", day, "blank", one), ("t7", day, "blank", two)],
        "tube_id string, day date, solution string, batch_date date")
    cells = spark.createDataFrame([(f"t{i}", f"c{i}") for i in range(1, 8)] + [("t2", "c2b")],
                                  "tube_id string, cell_name string")
    sequencing = spark.createDataFrame(
        [("c1", "Fail"), ("c2", "fail"), ("c2b", "PASS"), ("c3", "Fail"), ("c4", "pass"), ("c5", "pass"), ("c6", None),
         ("c7", "pass")], "cell_name string, rna_amplification_pass_fail string")
    assert rows(analysis.solution_batches(uses, cells, sequencing)) == [
        ("acsf", one, 1, 0, 0.0, 0, None), ("blank", one, 2, 1, 0.5, 2, 0.5),
        ("blank", two, 3, 1, 1 / 3, 1, 1.0), ("blank", three, 1, 0, 0.0, 0, None)]


def test_conflicts_of_files_and_registry(spark):
    cells = spark.createDataFrame([(1, "/a/", "auto_passed"), (2, "/b/", "auto_failed"), (3, "/c/", "manual_passed"),
                                   (4, None, "auto_passed")], "cell_id bigint, directory string, workflow_state string")
    flags = spark.createDataFrame([("/a/", "Failed"), ("/b/", "Passed"), ("/c/", "Failed")],
                                  "directory string, qc_status string")
    states = spark.createDataFrame([("/a/", "Passed"), ("/b/", "Failed"), ("/c/", None)],
                                   "directory string, cell_fx string")
    tags = spark.createDataFrame([("/a/", ["x"], [5, 6, 7, 7], [5]), ("/b/", None, None, [])],
                                 "directory string, cell_tags array<string>, noise array<int>, baseline array<int>")
    sweeps = spark.createDataFrame([(50, 1, 5, "auto_passed"), (60, 1, 6, "auto_failed"), (51, 1, 5, "auto_passed"),
                                    (70, 2, 7, "auto_passed")],
                                   "id bigint, specimen_id bigint, sweep_number int, workflow_state string")
    features = spark.createDataFrame([(2,), (3,)], "specimen_id bigint")
    assert rows(analysis.qc_conflicts(cells, sweeps, features, flags, states, tags)) == sorted([
        (1, "recording", None, None, "Failed", "auto_passed"), (2, "recording", None, None, "Passed", "auto_failed"),
        (1, "features", None, None, "Passed", "absent"), (2, "features", None, None, "Failed", "present"),
        *[(1, "sweep", i, 5, name, "auto_passed") for i in (50, 51) for name in ("noise", "baseline")],
        (1, "missing_sweep", None, 7, "noise", None)], key=repr)


def test_conflicts_move_only_keys_and_ids_of_sweeps(spark, tmp_path):
    cells = spark.createDataFrame([(1, "/a/", "auto_passed")], "cell_id bigint, directory string, workflow_state string")
    flags = spark.createDataFrame([], "directory string, qc_status string")
    states = spark.createDataFrame([], "directory string, cell_fx string")
    tags = spark.createDataFrame([("/a/", [5, 6, 7, 8, None])], "directory string, noise array<int>")
    # A sweep that comes twice, states that are null or unknown, and rows without a cell or number.
    sweeps = spark.createDataFrame(
        [(50, 1, 5, "auto_passed"), (50, 1, 5, "auto_passed"), (60, 1, 6, None), (70, 1, 7, "other"),
         (80, None, 8, "auto_passed"), (81, 1, None, "auto_passed"), (82, 2, 8, "auto_passed")],
        "id bigint, specimen_id bigint, sweep_number int, workflow_state string")
    # Tables read from files can be pruned.
    sweeps.write.parquet(str(tmp_path / "sweeps"))
    features = spark.createDataFrame([(1,)], "specimen_id bigint")
    found = analysis.qc_conflicts(cells, spark.read.parquet(str(tmp_path / "sweeps")), features, flags, states, tags)
    assert rows(found) == [(1, "missing_sweep", None, 8, "noise", None), (1, "sweep", 50, 5, "noise", "auto_passed"),
                           (1, "sweep", 50, 5, "noise", "auto_passed")]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Relation [" in line and "specimen_id" in line)
    moved = next(line for line in reversed(plan[:scan]) if "Project [" in line)
    assert "sweep_number" in moved and not re.search(r"workflow_state#\d+( AS \w+#\d+)?[],]", moved)


@pytest.mark.parametrize("most", [2, 1])
def test_suggested_matches(spark, most):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    rng = np.random.default_rng(1)
    tubes = {"".join(rng.choice(list("ab1é"), rng.integers(1, 7))) for _ in range(80)}
    forms = [("f", i, f"c{i % 9}" if i % 4 else None, t) for i, t in enumerate(sorted(tubes)[::2])]
    forms += [("g", 1, "c1", "taken"), ("g", 2, "named", "quite another")]
    cells = [(i, f"c{i % 11}", t) for i, t in enumerate(sorted(tubes)[1::2])]
    cells += [(100, "c1", "taken"), (101, "named", "far from all"), (102, "c2", None), (103, "c3", forms[5][3])]
    known = {t for *_, t in cells}
    claimed = {t for *_, t in forms}
    expected = []
    for path, attempt, cell, tube in forms:
        found = [(edits(cell, name) if cell else None, edits(tube, t), i) for i, name, t in cells
                 if tube not in known and t and t not in claimed and (edits(tube, t) <= most or name == cell)]
        found.sort(key=lambda f: (f[0] is None, f[0] or 0, f[1], f[2]))
        expected += [(path, attempt, i, t, n, k) for k, (n, t, i) in enumerate(found, 1)]
    table = spark.createDataFrame(forms, "form_path string, attempt int, cell_id string, tube_id string")
    specimens = spark.createDataFrame(cells, "id bigint, name string, patched_cell_container string")
    got = analysis.suggest_matches(table, specimens, most).select(
        "form_path", "attempt", "registry_id", "tube_distance", "name_distance", "position")
    assert rows(got) == sorted(expected, key=repr) and expected


def test_shortened_tubes_are_never_broadcast(spark, tmp_path):
    tubes = spark.createDataFrame([("f", 1, "c", "P1S4_210304_001_A01")],
                                  "form_path string, attempt int, cell_id string, tube_id string")
    specimens = spark.createDataFrame([(1, "d", "P1S4_210304_002_A01")],
                                      "id bigint, name string, patched_cell_container string")
    # Tables read from files have a known, small size.
    for name, df in (("tubes", tubes), ("specimens", specimens)):
        df.write.parquet(str(tmp_path / name))
    found = analysis.suggest_matches(*[spark.read.parquet(str(tmp_path / n)) for n in ("tubes", "specimens")])
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [short#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [r.registry_id for r in found.collect()] == [1]
