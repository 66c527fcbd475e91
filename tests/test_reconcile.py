import datetime as dt

from patchledger.operators import reconcile as rec

D = dt.date(2024, 1, 5)
# Made-up form and registry sides of one cohort-day plus one other day.
FORMS = [("ivscc", D, "c1", "P1S4_240105_001_A01", "None"),
         ("ivscc", D, "c2", "P1S4_240105_002_A01", "None"),
         ("ivscc", D, "c3", "P1S4_240106_003_A01", "None"),
         ("ivscc", D, None, "P1S4_240105_009_A01", "None"),
         ("hct", dt.date(2024, 1, 8), "h1", "P1S4_240108_101_A01", "None")]
REGISTRY = [("ivscc", D, "c1", "P1S4_240105_001_A01", "mMET", None),
            ("ivscc", D, "c2", "P1S4_240105_002_A02", "mMET", None),
            ("ivscc", D, "c4", "P1S4_240105_004_A01", "mMETc", "VISp"),
            ("hct", dt.date(2024, 1, 8), "h1", "P1S4_240108_101_A01", "mMET", None)]


def sides(spark):
    f = spark.createDataFrame(FORMS, "cohort string, report_date date, form_cell string, "
                                     "form_tube string, form_project string")
    r = spark.createDataFrame(REGISTRY, "cohort string, report_date date, registry_cell string, "
                                        "registry_tube string, registry_project string, "
                                        "structure string")
    r = r.withColumn("cell_name", r.registry_cell).withColumn("tube_id", r.registry_tube)
    return f, r


def test_labels_by_cell_and_by_tube(spark):
    f, r = sides(spark)
    by_cell = {(x["form_cell"], x["registry_cell"]): x["label"] for x in
               rec.reconcile_by_cell(f, r, ["form_project"], ["registry_project"]).collect()}
    assert by_cell[("c1", "c1")] == "Both"
    assert by_cell[("c2", "c2")] == "Mismatched Patch Tube"
    assert by_cell[("c3", None)] == "JEM"
    assert by_cell[(None, None)] == "JEM"     # a null cell id never matches
    assert by_cell[(None, "c4")] == "LIMS"
    by_tube = rec.reconcile_by_tube(f, r).collect()
    assert sum(1 for x in by_tube if x["label"] == "Both") == 2
    assert len(f.collect()) + len(r.collect()) >= len(by_tube)


def test_issues_gate_and_suppression(spark):
    f, r = sides(spark)
    by_cell = rec.reconcile_by_cell(f, r, ["form_project"], ["registry_project"])
    by_tube = rec.reconcile_by_tube(f, r)
    issues = rec.data_quality_issues(by_cell, by_tube, r)
    checks = sorted(x["check"] for x in issues.collect())
    assert checks.count("V1") == 1 and checks.count("V5") == 1 and checks.count("V9") == 1
    assert "V6" in checks
    sup = rec.suppress_secondary_issues(issues).collect()
    assert all(x["suppressed"] for x in sup if x["check"] in ("V2", "V3"))
    numbered = rec.number_issues(issues).collect()
    assert sorted(x["issue_no"] for x in numbered if x["check"] == "V2") == [1, 2]
    gate = {(x["cohort"], x["report_date"]): x["state"] for x in
            rec.quality_gate(f, r, issues).collect()}
    assert gate[("ivscc", D)] == "blocked"
    assert gate[("hct", dt.date(2024, 1, 8))] == "ready"
