"""The ingest job: delivered form files to a typed attempts table and a rejects table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger.plans.lab import Lab
from patchledger.sources import forms
from patchledger.sources.sinks import run_dir

ATTEMPT_TABLE_SCHEMA = T.StructType([
    T.StructField("form_path", T.StringType()),
    T.StructField("slice_name", T.StringType()),
    T.StructField("form_version", T.StringType()),
    T.StructField("form_timestamp", T.StringType()),
    T.StructField("rig_operator", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tube_id", T.StringType()),
    T.StructField("roi", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("slice_level_project", T.StringType()),
    T.StructField("experiment_date", T.DateType()),
])

ATTEMPT_COLUMNS = ("form_path", "slice_name", "form_version", "experiment_date",
                   "form_timestamp", "rig_operator", "attempt", "cell_id", "status", "tube_id",
                   "roi", "project", "slice_level_project")


def ingest_frames(lab: Lab) -> tuple[DataFrame, DataFrame]:
    """The attempts and rejects of one ingest, as plans over the same parsed forms."""
    attempts = lab.ingested().select(*ATTEMPT_COLUMNS)
    rejects = forms.form_rejects(lab.parsed_forms)
    return attempts, rejects


def write_ingest(attempts: DataFrame, rejects: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write attempts partitioned by experiment date, and rejects beside them.

    Both are overwritten as a whole, so a rerun on the same files gives the
    same rows and never duplicates.
    """
    attempts_path, rejects_path = f"{out_dir}/attempts", f"{out_dir}/rejects"
    tasks = attempts.sparkSession.sparkContext.defaultParallelism
    (attempts.repartition(tasks, "experiment_date").write.mode("overwrite")
     .partitionBy("experiment_date").parquet(attempts_path))
    rejects.write.mode("overwrite").parquet(rejects_path)
    return attempts_path, rejects_path


def read_attempts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ATTEMPT_TABLE_SCHEMA).parquet(path).select(*ATTEMPT_COLUMNS)


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the forms of ``base_dir`` into ``out_dir`` and return the attempts table."""
    lab = Lab(spark, base_dir)
    out_dir = out_dir or run_dir(spark, "ingest_forms")
    # Finding the latest file of each path takes three looks at the files, which are read only once.
    files = forms.form_files_matching(lab.form_files()).persist()
    parsed = forms.keep_parsed(forms.parse_forms(files), StorageLevel.MEMORY_AND_DISK_DESER)
    lab.__dict__["parsed_forms"] = parsed
    attempts, rejects = ingest_frames(lab)
    attempts_path, _ = write_ingest(attempts, rejects, out_dir)
    parsed.unpersist()
    files.unpersist()
    return read_attempts(spark, attempts_path).withColumn(
        "experiment_date", F.col("experiment_date").cast("date"))
