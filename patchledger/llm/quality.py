"""Document quality by a regularised quadratic discriminant over statistics of the text.

Each class of labelled documents is a normal distribution over a few transformed statistics;
its covariance is shrunk towards a diagonal one. The score is the probability of the good
class, from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import documents, slices
from patchledger.llm.shingles import mix, span_hashes, text_bytes, word_spans
from patchledger.sources.tables import read_table

THRESHOLD = 0.3
SHRINKAGE = 0.1

STATISTICS = ("words", "word_length", "capitals", "symbols", "stops", "digits", "distinct_words",
              "repeated_words", "line_length", "letterless_words", "short_words")

_LETTERS, _CAPITALS, _DIGITS, _STOPS, _LINES, _SPACES = range(6)
_KINDS = np.zeros((6, 256), dtype=np.uint8)
_KINDS[_LETTERS, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[_CAPITALS, 65:91] = 1
_KINDS[_DIGITS, 48:58] = 1
_KINDS[_STOPS, [ord(c) for c in ".,;:?'\"-"]] = 1
_KINDS[_LINES, 10] = 1
_KINDS[_SPACES, [32, *range(9, 14)]] = 1


def _statistics(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    size = np.diff(bounds)
    totals = [np.r_[0, np.cumsum(kind[data], dtype=np.int64)] for kind in _KINDS]
    letters, capitals, digits, stops, lines, spaces = (np.diff(t[bounds]) for t in totals)

    begin, end = word_spans(data, bounds)
    edges = np.searchsorted(begin, bounds)
    n_words = np.diff(edges)
    words = span_hashes(data, begin, end)
    owner = np.repeat(np.arange(len(size)), n_words)
    again = np.r_[False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])][:len(words)]
    own = np.unique(mix(words + mix(owner.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(owner[own], minlength=len(size))

    def among_words(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][edges])

    full, some = np.maximum(size - spaces, 1), np.maximum(n_words, 1)
    return np.stack([
        np.log1p(n_words), np.log1p((size - spaces) / some), np.sqrt(capitals / full),
        np.sqrt((size - spaces - letters - digits - stops) / full), np.sqrt(stops / full),
        np.sqrt(digits / full), distinct / some, np.sqrt(among_words(again) / some),
        np.log1p(size / (lines + 1)),
        np.sqrt(among_words(totals[_LETTERS][end] == totals[_LETTERS][begin]) / some),
        among_words(end - begin <= 3) / some], axis=1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null counts as empty."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [_statistics(part.column("text")) for part in slices(batch, "text")]
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 and 1): log prior and density constant, mean, inverse Cholesky factor."""

    constants: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        logs = [c - 0.5 * np.square((rows - m) @ f.T).sum(axis=1)
                for c, m, f in zip(self.constants, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes to rows of (quality, statistics); only their moments leave the cluster.

    Labels other than 0 and 1 are ignored. A class without rows takes the moments of the other
    and half a row's weight, so the score is then nearly constant.
    """
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    moments = {r["quality"]: r for r in labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*[F.avg(a) for a in x]).alias("mean"),
        F.array(*[F.covar_pop(x[i], x[j]) for i in range(n) for j in range(i + 1)]).alias("cov"),
    ).collect()}
    constants, means, factors = [], [], []
    for label in (0, 1):
        own = moments.get(label) or moments.get(1 - label)
        mean, cov = np.zeros(n), np.eye(n)
        if own:
            mean = np.array(own["mean"])
            cov[np.tril_indices(n)] = own["cov"]
            cov = np.tril(cov) + np.tril(cov, -1).T
        spread = np.diag(np.diag(cov) + 1e-4)
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * spread
                                                  + 1e-6 * np.eye(n)))
        rows = moments[label]["n"] if label in moments else 0.5
        constants.append(np.log(rows) + np.log(np.diag(factor)).sum())
        means.append(mean)
        factors.append(factor)
    return Discriminant(np.array(constants), np.array(means), np.array(factors))


def train(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit the discriminant to the documents that have a label, by doc_id."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = text_statistics(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(STATISTICS)).cast(
            pa.list_(pa.float64()))

    own = docs.select("doc_id", statistics("text").alias("statistics"))
    return fit(own.join(labels.select("doc_id", "quality"), "doc_id"))


def quality_score(model: Discriminant, text: str = "text") -> F.Column:
    """Probability from 0 to 1 that a text is of the good class; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(F.col(text))


def _held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their ids, takes no part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(spark: SparkSession, docs: DataFrame, base_dir: str) -> Discriminant:
    return train(docs, read_table(spark, base_dir, "labels").where(~_held_out()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (not trained on), score, predicted."""
    docs = documents(spark, base_dir)
    model = train_on_labels(spark, docs, base_dir)
    return docs.select("doc_id", _held_out().alias("held_out"),
                       quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that score at least THRESHOLD."""
    model = train_on_labels(spark, docs, base_dir)
    return docs.withColumn("__score", quality_score(model)).where(
        F.col("__score") >= THRESHOLD).drop("__score")
