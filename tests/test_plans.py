"""Plan properties: no Python UDFs, no cartesian products, and cleaning adds no shuffle."""

from patchledger.plans import jobs, validation
from patchledger.plans.lab import Lab, clean_attempts
from patchledger.sources import forms
from patchledger.sources.registry import read_registry


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_profile_adds_no_shuffle(spark, sf001):
    ingested = Lab(spark, sf001).ingested()
    cleaned = clean_attempts(ingested, "ivscc", tubes_only=False)
    assert plan_text(cleaned).count("Exchange hashpartitioning") == \
        plan_text(ingested).count("Exchange hashpartitioning")


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    for name in ("reconcile_by_cell", "latest_sweep_state", "attach_sidecars", "clean_attempts_ivscc",
                 "data_quality_issues"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_form_scan_prunes_content(spark, sf001):
    text = jobs.scan_forms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_only_repeated_paths_are_shuffled(spark, sf001):
    files = Lab(spark, sf001).form_files()
    text = plan_text(forms.latest_per_path(files))
    once, repeated = text.index("LeftAnti"), text.index("LeftSemi")
    # The one exchange by path lies on the way from the repeated paths to their comparison.
    assert text.count("Exchange hashpartitioning") == 1
    assert once < text.index("Exchange hashpartitioning") < repeated
    assert files.select("path").distinct().count() == forms.latest_per_path(files).count()


def test_a_snapshot_reads_its_table_once(spark, sf001):
    table = Lab(spark, sf001).table("specimens")
    copy = read_registry(spark, table)
    assert plan_text(copy).count("FileScan") == 1
    assert copy.exceptAll(table).isEmpty() and table.exceptAll(copy).isEmpty()


def test_forms_are_read_twice_at_most(spark, sf001):
    # Once for all paths and once for repeated ones, however many folders or rules there are.
    for job in (jobs.union_batches, validation.validate_tubes):
        assert plan_text(job(spark, sf001)).count("content#") and \
            plan_text(job(spark, sf001)).split("== Initial Plan ==")[0].count("form_files.parquet") == 2
