"""Snapshot jobs: registry tables copied by id ranges, and form files compacted.

Report jobs read these snapshots instead of the live database or the many
small delivered files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.sources import forms
from patchledger.sources.registry import read_registry
from patchledger.sources.sinks import run_dir
from patchledger.sources.tables import read_table

REGISTRY_TABLES = ("specimens", "donors", "organisms", "projects", "structures",
                   "ephys_roi_results", "ephys_sweeps", "ephys_stimuli")


def snapshot_tables(spark: SparkSession, base_dir: str, out_dir: str,
                    tables=REGISTRY_TABLES, as_of: dt.date | None = None) -> dict[str, str]:
    """Copy each registry table, in ranges of its id, into a dated snapshot folder."""
    day = (as_of or dt.date.today()).isoformat()
    written = {}
    for name in tables:
        source = read_table(spark, base_dir, name)
        copy = read_registry(spark, source)
        path = f"{out_dir}/{day}/{name}"
        copy.write.mode("overwrite").parquet(path)
        written[name] = path
    return written


def snapshot_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot every registry table and return the specimens snapshot, read back."""
    out_dir = run_dir(spark, "snapshot_registry")
    written = snapshot_tables(spark, base_dir, out_dir)
    return spark.read.parquet(written["specimens"])


def compact_form_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the form files into a table partitioned by month of file time; read it back.

    A month's files are written by as many tasks as their size takes."""
    out_dir = run_dir(spark, "compact_form_files")
    compacted = forms.compact_form_files(read_table(spark, base_dir, "form_files"))
    (compacted.withColumn("month", F.date_format("modified_at", "yyyy-MM"))
     .hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(out_dir))
    return spark.read.parquet(out_dir).drop("month")
