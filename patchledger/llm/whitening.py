"""Whitening embeddings: their main directions, and each vector's place along them in deviations.

The directions are singular vectors of the centred rows, found by Golub-Kahan-Lanczos
bidiagonalisation. Each step is one pass over the rows, which multiplies them by a vector and its
result by their transpose; only vectors as long as a row leave the tasks. New vectors are made
orthogonal to all before them, so that a few dozen steps give full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import store
from patchledger.sources.tables import read_table

COMPONENTS = 4
# Embeddings are rounded down to this fraction of one, so that sums are exact in any order.
STEPS_PER_UNIT = 256
# Singular values below this share of the largest are rounding errors.
LEAST_SHARE = 1e-7
CONVERGED = 1e-15


@dataclass
class Whitening:
    """What a fit found: rows, sums by dimension, directions (a column each) and variances."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


def rounded_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps; without vectors that aren't finite throughout.

    Vectors shorter than the longest are padded with zeros."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"), steps.alias("x"))
    longest, least, most = rows.agg(F.max(F.size("x")), F.min(F.array_min("x")),
                                    F.max(F.array_max("x"))).first()
    if max(-(least or 0), most or 0) >= 1 << 31:
        raise ValueError(f"embeddings with entries of {(1 << 31) // STEPS_PER_UNIT} or more")
    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(longest or 0) - F.size("x"))
    return store(rows.select("vec_id", F.concat("x", padding).cast("array<int>").alias("x")),
                 "whitening")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(fit: DataFrame, mean: np.ndarray, work) -> np.ndarray:
    """The sum over all rows of what ``work`` makes of each batch of centred rows, a flat array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(_matrix(batch.column("x")) - mean)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(total)], ["place", "value"])

    found = (fit.mapInArrow(run, "place int, value double").groupBy("place")
             .agg(F.sum("value").alias("value")).toArrow())
    out = np.zeros(found.num_rows)
    out[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return out


def _unit(size: int, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A random unit vector orthogonal to the columns of ``others``."""
    v = rng.standard_normal(size)
    for _ in range(2):
        v -= others @ (others.T @ v)
        v /= np.linalg.norm(v)
    return v


def singular_directions(fit: DataFrame, mean: np.ndarray, total: float, most: int
                        ) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors of the centred rows with the largest values, and these values.

    ``total`` is the sum of all squared singular values. With the rows X, the steps build
    orthonormal V and U with X V = U B for a bidiagonal B. Each u is kept as the vector g with
    u = X g, so nothing as long as the table is stored. Steps end when the wanted values are exact
    and no unseen direction can hold a larger one, at the latest after one for each dimension.
    """
    size, rng = len(mean), np.random.default_rng(0)
    v, g, z = (np.zeros((size, 0)) for _ in range(3))
    alphas, betas = [], []
    new, beta = _unit(size, v, rng), 0.0
    while True:
        v = np.column_stack([v, new])
        start = new - beta * g[:, -1] if betas else new

        def both(rows: np.ndarray, start: np.ndarray = start) -> np.ndarray:
            u = rows @ start
            return np.append(rows.T @ u, u @ u)

        *back, square = _summed(fit, mean, both)
        # The part of the new u along the earlier ones is taken out of u, and so of all made from it.
        along = g.T @ np.array(back)
        start, back = start - g @ along, np.array(back) - z @ along
        alpha = float(np.sqrt(max(square - along @ along, 0.0)))
        if alpha <= CONVERGED * np.sqrt(total):
            alpha, start, back = 0.0, 0 * start, 0 * back
        g = np.column_stack([g, start / (alpha or 1)])
        z = np.column_stack([z, back / (alpha or 1)])
        alphas.append(alpha)
        rest = z[:, -1] - alpha * new
        for _ in range(2):
            rest -= v @ (v.T @ rest)
        beta = float(np.linalg.norm(rest))
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        open_ends = beta * np.abs(left[-1, :most])
        unseen = total - np.square(alphas).sum() - np.square(betas).sum()
        if len(alphas) == size or (len(alphas) >= most and unseen < values[most - 1] ** 2
                                   and open_ends.max() <= CONVERGED * values[0]):
            return v @ right[:most].T, values[:most]
        if beta <= CONVERGED * np.sqrt(total):
            beta, new = 0.0, _unit(size, v, rng)
        else:
            new = rest / beta
        betas.append(beta)


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Find the ``most`` directions of largest variance of the rows' vectors ``x``.

    Directions without variance are left out. ``fit`` should be a stored table."""
    entries = fit.select(F.posexplode("x").alias("place", "c"))
    exact = F.col("c").cast("decimal(20,0)")
    sums = entries.groupBy("place").agg(F.count("*").alias("n"), F.sum(exact).alias("sum"),
                                        F.sum(exact * exact).alias("squares")).orderBy("place").collect()
    if not sums:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, total = sums[0]["n"], [int(r["sum"]) for r in sums]
    spread = sum(n * int(r["squares"]) - s * s for r, s in zip(sums, total)) / n
    if not spread:
        return Whitening(n, total, np.zeros((len(total), 0)), np.zeros(0), 0.0)
    out = Whitening(n, total, np.zeros((0, 0)), np.zeros(0), spread / n)
    directions, values = singular_directions(fit, out.mean, spread, min(most, len(total)))
    real = values > LEAST_SHARE * values[0]
    out.directions, out.variances = directions[:, real], np.square(values[real]) / n
    return out


def whiten(rows: DataFrame, fit: DataFrame, found: Whitening) -> DataFrame:
    """Each row's place along each direction: vec_id, component (from 1), n, deviation, whitened,
    explained and identity_error.

    deviation is the sum over dimensions of (n * x - sum)**2, exact; explained the direction's share
    of all variance; identity_error how far the whitened rows' covariance is from the identity.
    """
    mean, scaled = found.mean if found.rows else np.zeros(0), found.directions / np.sqrt(found.variances)
    count = len(found.variances)
    error = 0.0
    if count:
        def covariance(part: np.ndarray) -> np.ndarray:
            white = part @ scaled
            return (white.T @ white).ravel()

        error = float(np.abs(_summed(fit, mean, covariance).reshape(count, count) / found.rows
                             - np.eye(count)).max())
    sums = np.array(found.sums, dtype=object)
    fits = all(abs(s) < 1 << 30 for s in found.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (count and batch.num_rows):
                continue
            x = _matrix(batch.column("x")).astype(np.int64)
            # Sums of products stay whole numbers; beyond 64 bits they are Python's.
            small = fits and max(int(x.max()), -int(x.min())) < 1 << 20
            own = x if small else x.astype(object)
            squares, across = (own * own).sum(axis=1), own @ (sums.astype(np.int64) if small else sums)
            white = (x - mean) @ scaled
            repeated = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(repeated)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 *(pa.array([str(v) for v in part.tolist()]).take(pa.array(repeated))
                   for part in (squares, across)), pa.array(white.ravel())],
                ["vec_id", "component", "squares", "across", "whitened"])

    def whole(value: int):
        return F.lit(str(value)).cast("decimal(38,0)")

    deviation = (whole(found.rows ** 2) * F.col("squares").cast("decimal(38,0)")
                 - whole(2 * found.rows) * F.col("across").cast("decimal(38,0)")
                 + whole(sum(s * s for s in found.sums)))
    share = F.element_at(F.array(*[F.lit(float(e / found.total_variance)) for e in found.variances],
                                 F.lit(0.0)), F.col("component"))
    return rows.mapInArrow(run, "vec_id bigint, component int, squares string, across string, "
                                "whitened double").select(
        "vec_id", "component", F.lit(found.rows).cast("bigint").alias("n"),
        deviation.alias("deviation"), "whitened", share.alias("explained"),
        F.lit(error).alias("identity_error"))


def whiten_vectors(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Whiten the vectors of (vec_id, embedding) along their ``most`` main directions.

    Directions are fitted to the different rounded vectors, each taken once, so repeated rows don't
    weigh more; all rows are whitened, also repeated ones and those without a vec_id. Vectors that
    are null or hold null, NaN or infinite entries are left out. Without any variance, as in a table
    of fewer than two different vectors, nothing is returned. Other columns aren't read. deviation is
    null beyond 64 bits. An entry of 2**23 or more in size is an error.
    """
    rows = rounded_vectors(vectors)
    fit = store(rows.select("x").distinct(), "whitening")
    return whiten(rows, fit, fit_whitening(fit, most)).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings along their four main directions."""
    return whiten_vectors(read_table(spark, base_dir, "embeddings"))
