"""Reading registry tables in parallel ranges of their id.

A relational source is read through Spark's JDBC reader with one predicate
per id range. The ranges are half-open and cover the whole number line, and
one extra predicate takes rows with a null id, so no row is lost or read
twice. A snapshot DataFrame is read once and split at sampled ids, into ranges
of about equal size however the ids are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_range_predicates(low: int, high: int, partitions: int, col: str = "id") -> list[str]:
    """SQL predicates splitting ``col`` into ``partitions`` ranges plus a null bucket."""
    partitions = max(1, partitions)
    step = max(1, -(-(high - low + 1) // partitions))
    bounds = [low + i * step for i in range(1, partitions) if low + i * step <= high]
    preds = []
    prev = None
    for b in bounds:
        preds.append(f"{col} < {b}" if prev is None else f"{col} >= {prev} AND {col} < {b}")
        prev = b
    preds.append(f"{col} >= {prev}" if prev is not None else f"{col} IS NOT NULL")
    preds.append(f"{col} IS NULL")
    return preds


def read_registry(spark: SparkSession, source, table: str | None = None,
                  partitions: int = 16, properties: dict | None = None,
                  col: str = "id") -> DataFrame:
    """A registry table read in parallel id ranges.

    ``source`` is either a JDBC URL (then ``table`` names the table or a
    parenthesised query) or a DataFrame snapshot of the table.
    """
    if isinstance(source, str):
        props = dict(properties or {})
        bounds_sql = f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b"
        b = spark.read.jdbc(source, bounds_sql, properties=props).first()
        if b["lo"] is None:
            return spark.read.jdbc(source, table, properties=props)
        preds = id_range_predicates(int(b["lo"]), int(b["hi"]), partitions, col)
        return spark.read.jdbc(source, table, predicates=preds, properties=props)
    return source.repartitionByRange(col)
