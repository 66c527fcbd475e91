"""Reading the lab's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-size lookup tables; growing tables are never broadcast on a hint.
LOOKUP_TABLES = ("organisms", "projects", "structures", "ephys_stimuli", "rig_operators")

# Upper bound for broadcasting a side whose size the optimizer has estimated.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def table_path(base_dir: str, name: str) -> str:
    path = os.path.join(base_dir, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in base_dir else os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the lab's snapshot folder."""
    return spark.read.parquet(table_path(base_dir, name))


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df``, or None when it is unknown."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is within ``limit``.

    Otherwise the plan is left to the optimizer (sort-merge or shuffled hash
    join, re-planned at run time by adaptive execution).
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df
