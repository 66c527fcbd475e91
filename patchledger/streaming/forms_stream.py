"""Incremental ingest: new form files stream into the attempts table once each.

Each micro-batch of delivered files is compared with the paths stored so far, so a path delivered
again is left out and nothing has to be remembered between batches. What a batch adds is written
under its own number, below the experiment dates; a batch that runs again after a failure replaces
just that, so a restart from the checkpoint neither loses nor repeats rows, however late a form
arrives. Rejected forms go to a second table in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchledger.operators import attempts as att
from patchledger.plans.ingest import ATTEMPT_COLUMNS, read_attempts
from patchledger.sources import forms
from patchledger.sources.sinks import materialize, run_dir
from patchledger.sources.tables import read_table, small, table_path

FORM_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])


def new_form_files(spark: SparkSession, source: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered form-file rows from the Parquet files under ``source``.

    ``source`` may be a pattern; only as such can it name a single file."""
    reader = spark.readStream.schema(FORM_FILE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingested_frames(parsed: DataFrame, operators: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attempts and rejects of some parsed forms."""
    df = att.flatten_attempts(forms.good_forms(parsed))
    df = att.harmonize_versions(df)
    df = att.normalize_operator(df, operators)
    df = att.normalize_timestamps(df)
    df = att.resolve_roi(df)
    df = att.build_tube_ids(df)
    attempts = (df.withColumn("project", att.a("approach.pilotName"))
                .withColumn("slice_level_project", att.h("slice_level_project"))
                .select(*ATTEMPT_COLUMNS))
    return attempts, forms.form_rejects(parsed)


def add_form_files(files: DataFrame, batch: int, operators: DataFrame, out_dir: str) -> None:
    """Add the forms of one batch of files to the tables in ``out_dir``, but for paths there already.

    Batches count from 0. Doing one again gives the same tables."""
    files = forms.form_files_matching(files)
    tables = ((f"{out_dir}/attempts", "form_path", ["experiment_date", "batch"]),
              (f"{out_dir}/rejects", "path", ["batch"]))
    paths = files.select("path").distinct()
    for table, name, _ in tables if batch else ():
        known = (files.sparkSession.read.schema(f"{name} string, batch bigint").parquet(table)
                 .where(F.col("batch") != batch).select(F.col(name).alias("path")))
        files = files.join(known.join(small(paths), "path", "left_semi").distinct(), "path", "left_anti")
    parsed = forms.keep_parsed(forms.parse_forms(materialize(files)))
    for (table, _, keys), df in zip(tables, ingested_frames(parsed, operators)):
        (df.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(table))
    parsed.unpersist()


def ingest_new_forms(spark: SparkSession, source: str, operators: DataFrame, out_dir: str,
                     glob: str | None = None, max_files_per_trigger: int | None = None
                     ) -> tuple[str, str]:
    """Process every form file not yet seen, then stop; return the two table folders.

    Running it again (or after a failure) resumes from the checkpoint.
    """
    files = new_form_files(spark, source, glob, max_files_per_trigger)
    (files.writeStream.foreachBatch(lambda df, batch: add_form_files(df, batch, operators, out_dir))
     .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return f"{out_dir}/attempts", f"{out_dir}/rejects"


def ingest_new_forms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the form files of ``base_dir`` into a fresh attempts table; return it."""
    out_dir = run_dir(spark, "ingest_new_forms")
    operators = read_table(spark, base_dir, "rig_operators")
    # As a pattern, the table's path may be a file or a folder of files.
    source = table_path(base_dir, "form_files")
    attempts_path, _ = ingest_new_forms(spark, f"{source[:-1]}[{source[-1]}]", operators, out_dir)
    return read_attempts(spark, attempts_path).withColumn(
        "experiment_date", F.col("experiment_date").cast("date"))
