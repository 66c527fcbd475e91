"""QC metrics jobs: one row per recording with registry, result-file, sequencing and
sweep-state columns, replacing a per-cell lookup loop with joins and one aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger import rules
from patchledger.operators import qc
from patchledger.plans.lab import Lab


def metrics_frame(lab: Lab, since: dt.date, with_features: bool = True,
                  with_sequencing: bool = True) -> DataFrame:
    """Recordings created on or after ``since`` with their QC columns, in creation order."""
    recordings = qc.recording_features(lab.table("specimens"), lab.table("ephys_roi_results"),
                                       lab.table("projects"))
    recordings = recordings.where(F.col("created_at") >= F.lit(since))
    scanned = qc.scan_sidecars(lab.table("sidecar_files"))
    kinds = () if with_features else ("EPHYS_QC", "EPHYS_NWB_STIMULUS_SUMMARY")
    out = qc.attach_sidecars(recordings, qc.extract_results(scanned, *kinds))
    if with_features:
        out = qc.attach_features(out, lab.table("ephys_features"))
    if with_sequencing:
        results = qc.union_sequencing(lab.table("sequencing_results"))
        out = qc.attach_sequencing(out, qc.one_result_per_cell(results))
    states = qc.pivot_sweep_states(qc.latest_sweep_states(
        lab.table("ephys_sweeps"), lab.table("ephys_stimuli"), lab.table("specimens"),
        cells=recordings.select("cell_name")))
    out = qc.attach_sweep_states(out, states)
    out = out.withColumn("recording_date_text", F.date_format("recording_date", "yyyy-MM-dd")) \
             .withColumn("fail_tags_text", qc.list_text(F.col("fail_tags"))) \
             .withColumn("storage_dir_text", qc.windows_path(F.col("storage_dir")))
    return out


STATE_COLUMNS = tuple(qc.state_column(p) for p in rules.CORE_STIMULI)


def recording_qc_metrics(spark: SparkSession, base_dir: str,
                         since: dt.date = dt.date(2017, 10, 1)) -> DataFrame:
    """The QC metrics job: recordings since ``since`` with every QC column."""
    out = metrics_frame(Lab(spark, base_dir), since)
    first = ("recording_date_text", "created_at", "cell_name", "cell_id", "tube_id",
             "rig_operator", "roi_result_id", "specimen_workflow_state", "roi_workflow_state",
             "project_code", "storage_dir_text")
    rest = [c for c in out.columns if c not in first and c not in STATE_COLUMNS
            and c not in ("storage_dir", "recording_date", "slice_name")]
    return out.orderBy("created_at", "cell_id").select(*first, *rest, *STATE_COLUMNS)


def stimulus_metrics(spark: SparkSession, base_dir: str,
                     since: dt.date = dt.date(2017, 9, 1)) -> DataFrame:
    """The stimulus QC job: QC-file flags and core sweep states, no features or sequencing."""
    out = metrics_frame(Lab(spark, base_dir), since, with_features=False,
                        with_sequencing=False)
    first = ("recording_date_text", "cell_name", "cell_id", "tube_id", "rig_operator",
             "roi_result_id", "roi_workflow_state", "project_code", "storage_dir_text")
    drop = {"storage_dir", "recording_date", "slice_name", "created_at",
            "specimen_workflow_state"}
    rest = [c for c in out.columns if c not in first and c not in STATE_COLUMNS
            and c not in drop]
    return out.orderBy("created_at", "cell_id").select(*first, *rest, *STATE_COLUMNS)
