"""Reading, storing and grouping corpus tables; shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.sources.sinks import run_dir
from patchledger.sources.tables import read_table

# Bytes of text that numpy code works on at a time; its temporary arrays take about 50 times that.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def store(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the cluster's shared work folder and read it back.

    This cuts the lineage: a lost executor costs only its running tasks, and rows keep the
    values they were written with. The files' size is known, so later joins can be planned by it.
    Texts take a third less room with ``zstd``, and more time to write.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str,
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most ``most`` bytes of text, or one longer text."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.r_[0, np.cumsum(sizes, dtype=np.int64)], 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
    # Workers live on between tasks; what a batch took goes back to the system.
    pa.default_memory_pool().release_unused()


def map_groups(df: DataFrame, key: str, schema: str,
               work: Callable[[pa.Table, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Apply ``work`` to whole groups of rows that share ``key``, many groups at a time.

    ``work`` gets rows sorted by key and the bounds of the groups among them. The caller keeps
    groups within a size that one task can hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = table.column(key).to_numpy()
            return work(table, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
                yield done([*held, batch.slice(0, cut)] if cut else held)
                held = []
            elif cut:
                yield done([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held:
            yield done(held)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def linked_labels(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first index that each row reaches by links."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label[None, :], len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def pair_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For links between n items, as pairs of indices, the first index that each item reaches."""
    label = np.arange(n)
    while len(i):
        least = label.copy()
        np.minimum.at(least, i, label[j])
        np.minimum.at(least, j, label[i])
        least = least[least]
        if (least == label).all():
            break
        label = least
    return label


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are among ``kept`` (doc_id, text_hash).

    Null ids and texts match each other; rows repeated with the same id and text come once.
    """
    missing = F.lit(-(1 << 63))
    own = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("bigint"), missing),
                            "__hash": F.xxhash64("text")})
    right = kept.select(F.coalesce("doc_id", missing).alias("__id"),
                        F.col("text_hash").alias("__hash"))
    return (own.join(right, ["__id", "__hash"], "left_semi")
            .dropDuplicates(["__id", "__hash"]).select(*docs.columns))
