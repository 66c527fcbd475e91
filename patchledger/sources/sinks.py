"""Writing results: work folders, CSV exports and partitioned report tables.

Jobs write under the cluster's shared folder named by ``spark.checkpoint.dir``
(a fresh sub-folder per run), never a machine-local path. Reports are
partitioned by their keys and replaced per partition, so rewriting one day
leaves every other day untouched.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as ``spark.checkpoint.dir`` names it.

    A session on a single machine may leave it unset and gets a sub-folder of its SQL warehouse;
    on a cluster that is an error, as no other folder is known to be shared.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not re.fullmatch(r"local(\[[^]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir") + "/_patchledger_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared work folder."""
    return f"{shared_dir(spark)}/patchledger/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    With a checkpoint folder configured this is a reliable checkpoint (it
    survives the loss of executors); otherwise the rows are persisted to
    memory and disk, and lost blocks are recomputed from lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back, so that later joins know its size."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_FORMAT = {"header": True, "quote": '"', "escape": '"'}


def write_csv_table(df: DataFrame, path: str, order=(), one_file: bool = False) -> None:
    """A headed CSV (no index column) that round-trips text with commas, quotes and
    line breaks, and keeps null apart from empty text. Replaces the previous export.

    The export is a folder of part files that follow each other in the sequence of ``order``,
    each with the heading. With ``one_file`` a single task writes it, for exports that a person
    opens and one machine can hold.
    """
    rows = df.orderBy(*order) if order else df
    if one_file:
        rows = df.repartition(1)
        rows = rows.sortWithinPartitions(*order) if order else rows
    (rows.write.mode("overwrite").options(**CSV_FORMAT)
     .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def read_csv_table(spark: SparkSession, path: str,
                   columns: T.StructType | Sequence[str] | None = None) -> DataFrame:
    """Columns of a headed CSV, found by their heading: those of a schema with its types, or names
    for text; by default all.

    A wanted column that the file lacks is an error. An unquoted empty field is null and a quoted
    one (``""``) is empty text; the null marker is set to a character no export contains so the
    reader keeps the two apart.
    """
    reader = spark.read.options(multiLine=True, nullValue="\u0000", **CSV_FORMAT)
    heading = reader.csv(path).columns
    if not isinstance(columns, T.StructType):
        names = heading if columns is None else columns
        columns = T.StructType([T.StructField(name, T.StringType()) for name in names])
    if missing := [name for name in columns.names if name not in heading]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {field.name: field.dataType for field in columns}
    return reader.schema(T.StructType([
        T.StructField(name, types.get(name, T.StringType())) for name in heading])).csv(path).select(
        *columns.names)


def write_partitioned(df: DataFrame, path: str, keys: list[str], order: list[str],
                      fmt: str = "parquet") -> None:
    """Write one ordered file per key combination, replacing only the partitions written.

    Rows are clustered by the keys (each report is written by one task) and
    sorted within each, so every report file is in report order (keys that are
    literals would lose it, as Spark then sorts again by the keys alone). The number
    of writer tasks is pinned to the cluster's parallelism so that run-time
    coalescing of small shuffles does not leave one task writing every file.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    (df.repartition(tasks, *keys).sortWithinPartitions(*keys, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).format(fmt).save(path))


def with_position(df: DataFrame, keys: list[str], order: list[str],
                  out_col: str = "position") -> DataFrame:
    """1-based rank of each row within its key group, in report order."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(out_col, F.row_number().over(w).cast("int"))
