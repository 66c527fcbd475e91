import datetime as dt
import os

from patchledger.plans import reports

DAYS = [dt.date(2021, 5, n) for n in (3, 4, 5)]


def publish(spark, out, states, days=None, issues=(), tube="t"):
    """One made-up run: the state of each day, and a report of two tubes for each ready one."""
    gate = spark.createDataFrame([("hct", d, 2, 2, int(s == "blocked"), s) for d, s in states.items()],
                                 "cohort string, report_date date, n_forms bigint, n_registry bigint,"
                                 " n_issues bigint, state string")
    report = spark.createDataFrame(
        [("hct", d, f"{tube}{n}", "c") for d, s in states.items() if s == "ready" for n in (2, 1)],
        "cohort string, report_date date, tube_id string, cell_specimen_id string")
    found = spark.createDataFrame([("hct", d, "a check") for d in issues],
                                  "cohort string, report_date date, check string")
    reports.publish_days(out, gate, found, report, days)


def published(spark, out):
    rows = reports.read_daily_reports(spark, out).orderBy("report_date", "position").collect()
    return [(r.report_date, r.position, r.tube_id) for r in rows]


def test_a_day_that_becomes_blocked_has_no_report(spark, tmp_path):
    out = str(tmp_path)
    publish(spark, out, dict.fromkeys(DAYS, "ready"))
    assert published(spark, out) == [(d, n, f"t{n}") for d in DAYS for n in (1, 2)]
    publish(spark, out, {DAYS[1]: "blocked"}, [DAYS[1]], [DAYS[1]])
    assert published(spark, out) == [(d, n, f"t{n}") for d in (DAYS[0], DAYS[2]) for n in (1, 2)]
    assert spark.read.parquet(f"{out}/reports/cohort=hct/report_date={DAYS[1]}").count() == 0
    states = {r.report_date: (r.state, r.run) for r in reports.read_gate(spark, out).collect()}
    assert states == {DAYS[0]: ("ready", 1), DAYS[1]: ("blocked", 2), DAYS[2]: ("ready", 1)}
    assert [r.report_date for r in reports.read_issues(spark, out).collect()] == [DAYS[1]]
    # Ready again, with other tubes; and a day whose forms and cells are gone.
    publish(spark, out, {DAYS[1]: "ready"}, DAYS[:2], tube="u")
    assert published(spark, out) == [(DAYS[1], 1, "u1"), (DAYS[1], 2, "u2"), (DAYS[2], 1, "t1"), (DAYS[2], 2, "t2")]
    assert {r.report_date: r.state for r in reports.read_gate(spark, out).collect()} == {
        DAYS[0]: "no_data", DAYS[1]: "ready", DAYS[2]: "ready"}
    assert reports.read_issues(spark, out).isEmpty()
    assert not any(name.startswith("cohort=") for name in os.listdir(f"{out}/gate"))


def test_a_run_without_a_ready_day_has_no_rows(spark, sf001):
    out = reports.publish_daily(spark, sf001, [dt.date(1999, 1, 1)])
    assert reports.read_daily_reports(spark, out).count() == 0
