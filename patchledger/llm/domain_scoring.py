"""How much a document resembles a target domain: the difference of two cross-entropies.

A target and a background model predict each byte of lower-case text from the four before it.
Both are built from counts over whole corpora and share one vocabulary, the n-grams seen in
either. The models may be of any size: documents are dealt into blocks, each block asks for
the losses of the n-grams that it holds, and scores its documents with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import documents, slices, store
from patchledger.llm.shingles import text_bytes
from patchledger.sources.tables import read_table, small

ORDER = 5
# Weight of the shorter context's prediction, in observations.
BACKOFF = 5.0
BLOCK_BYTES = 4 << 20


def byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of lower-case text the ORDER bytes that end there, as one number (bytes
    before a text's start are 0), and the bounds of each text."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    inside = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = data.copy()
    for k in range(1, min(ORDER, len(data))):
        grams[k:] |= np.where(inside[k:] >= k, data[:-k], 0) << (8 * k)
    return grams, bounds


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number blocks of neighbouring documents with about BLOCK_BYTES of text each."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for part in slices(batch, "text"):
            yield part.append_column("block", pa.array(np.full(part.num_rows, block)))
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0


def _block_counts(block: int, grams: list[np.ndarray]) -> pa.RecordBatch:
    both = np.sort(np.concatenate(grams))
    names = both >> 1
    edges = np.flatnonzero(np.r_[True, names[1:] != names[:-1], True])
    targets = np.r_[0, np.cumsum(both & 1)][edges]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(edges) - 1, block)), pa.array(names[edges[:-1]]),
         pa.array(np.diff(edges)), pa.array(np.diff(targets))],
        ["block", "gram", "n", "n_target"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each block of neighbouring rows, also of one that spans batches.

    Each n-gram comes once for a block, as every row is later joined with its losses."""
    block, held = -1, []
    for batch in batches:
        for part in slices(batch, "text", BLOCK_BYTES):
            grams, bounds = byte_ngrams(part.column("text"))
            grams = grams << 1 | np.repeat(part.column("target").to_numpy(zero_copy_only=False),
                                           np.diff(bounds))
            blocks = part.column("block").to_numpy()
            edges = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True])
            for start, stop in zip(edges[:-1], edges[1:]):
                if bounds[start] == bounds[stop]:
                    continue
                if held and blocks[start] != block:
                    yield _block_counts(block, held)
                    held = []
                block = blocks[start]
                held.append(grams[bounds[start]:bounds[stop]])
    if held:
        yield _block_counts(block, held)


def ngram_losses(counts: DataFrame) -> DataFrame:
    """Losses of each n-gram's last byte under both models: (gram, target_loss, background_loss).

    ``counts`` has gram, n and n_target. A context of four bytes is interpolated with one of two
    bytes, that with none, and that with an even chance for every byte.
    """
    sums = [F.sum("n").alias("n"), F.sum("n_target").alias("n_target")]
    total = counts.agg(*sums).first()
    pairs = (("n", "background"), ("n_target", "target"))
    single = counts.groupBy(F.col("gram").bitwiseAND(255).alias("gram")).agg(*sums)
    chances = single.select("gram", *[
        ((F.col(n) + 1) / ((total[n] or 0) + 256)).alias(name) for n, name in pairs])
    shorter = 1
    for length in (3, ORDER):
        grams = counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("gram")).agg(
            *sums).withColumn("context", F.shiftright("gram", 8))
        contexts = grams.groupBy("context").agg(F.sum("n").alias("all_n"),
                                                F.sum("n_target").alias("all_n_target"))
        below = chances.withColumnRenamed("gram", "short")
        chances = (grams.withColumn("short", F.col("gram").bitwiseAND((1 << 8 * shorter) - 1))
                   .join(contexts, "context").join(below, "short")
                   .select("gram", *[((F.col(n) + BACKOFF * F.col(name))
                                      / (F.col(f"all_{n}") + BACKOFF)).alias(name)
                                     for n, name in pairs]))
        shorter = length
    return chances.select("gram", *[(-F.log(name)).cast("float").alias(f"{name}_loss")
                                    for _, name in pairs])


class _Places:
    """Finds numbers among many by hashing; those whose place is taken go to a smaller table."""

    def __init__(self, names: np.ndarray) -> None:
        self.names, self.tables = names, []
        rest = np.arange(len(names))
        while len(rest):
            shift = np.uint64(62 - len(rest).bit_length())
            table = np.zeros(1 << int(64 - shift), dtype=np.int32)
            at = self._hash(names[rest], shift, len(self.tables))
            table[at] = rest
            self.tables.append((shift, table))
            rest = rest[table[at] != rest]

    @staticmethod
    def _hash(names: np.ndarray, shift: np.uint64, number: int) -> np.ndarray:
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * number + 1)) % (1 << 64))
        return (names.view(np.uint64) * odd >> shift).view(np.int64)

    def find(self, names: np.ndarray) -> np.ndarray:
        out, rest = np.zeros(len(names), dtype=np.int32), None
        for number, (shift, table) in enumerate(self.tables):
            own = names if rest is None else names[rest]
            found = table[self._hash(own, shift, number)]
            out[slice(None) if rest is None else rest] = found
            missed = np.flatnonzero(self.names[found] != own)
            rest = missed if rest is None else rest[missed]
        return out


def _score(texts: pa.Table, losses: pa.Table) -> pa.Table:
    names, first = np.unique(losses.column("gram").to_numpy(), return_index=True)
    both = [losses.column(c).to_numpy()[first] for c in ("target_loss", "background_loss")]
    places, out = _Places(names), []
    for batch in texts.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            grams, bounds = byte_ngrams(part.column("text"))
            size, means = np.diff(bounds), []
            at = places.find(grams) if len(grams) else grams
            for loss in both:
                sums = np.zeros(len(size))
                if len(at):
                    sums[size > 0] = np.add.reduceat(loss[at], bounds[:-1][size > 0],
                                                     dtype=np.float64)
                means.append(pa.array(sums / np.maximum(size, 1), mask=size == 0))
            out.append(pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), *means],
                ["doc_id", "n_tokens", "target_loss", "background_loss"]))
    return pa.Table.from_batches(out)


def score_domain(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Score every document against the domain of those whose doc_id is in ``targets``.

    Returns one row per row of ``docs``: doc_id, n_tokens (bytes), target_loss and background_loss
    (mean natural-log loss of a byte) and score, their difference; the lower, the closer to the
    target. The background is all of ``docs``. Null and empty texts have no tokens and null scores.
    Without any target document the target model is even, and scores follow the background alone.
    """
    ids = small(store(targets.select("doc_id").where("doc_id is not null").distinct()
                      .withColumn("target", F.lit(True)), "domain"))
    dealt = store(docs.select(F.col("doc_id").cast("bigint"), "text").join(ids, "doc_id", "left")
                  .select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                          F.coalesce("target", F.lit(False)).alias("target"))
                  .mapInArrow(_deal, "doc_id bigint, text string, target boolean, block bigint"),
                  "domain", "zstd")
    grams = store(dealt.mapInArrow(_count, "block bigint, gram bigint, n bigint, n_target bigint"),
                  "domain", "zstd")
    counts = store(grams.groupBy("gram").agg(F.sum("n").alias("n"),
                                             F.sum("n_target").alias("n_target")), "domain", "zstd")
    asked = grams.select("block", "gram").join(ngram_losses(counts), "gram")
    return (dealt.select("block", "doc_id", "text").groupBy("block")
            .cogroup(asked.groupBy("block"))
            .applyInArrow(_score, "doc_id bigint, n_tokens bigint, target_loss double,"
                                  " background_loss double")
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def good_text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document of the corpus resembles those labelled as good."""
    labels = read_table(spark, base_dir, "labels").where("quality = 1")
    return score_domain(documents(spark, base_dir), labels)
