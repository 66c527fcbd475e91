"""Language of whole texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import documents, slices

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
UNKNOWN = "und"


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of lower-case texts, and the bounds of each text's."""
    texts = pc.utf8_lower(texts.fill_null(""))
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    # As many places for each order as characters; an n-gram past the text's end is shortened.
    left = np.repeat(bounds[1:], sizes) - np.arange(len(chars))
    out = np.empty((len(chars), len(ORDERS)), dtype=np.int32)
    value = np.zeros(len(chars), dtype=np.uint32)
    for k in range(max(ORDERS)):
        follow = np.r_[chars[k:], np.zeros(min(k, len(chars)), np.uint32)]
        value = (value ^ np.where(left > k, follow + np.uint32(1), np.uint32(0))) \
            * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if k + 1 in ORDERS:
            out[:, ORDERS.index(k + 1)] = value & np.uint32(BUCKETS - 1)
    return out.ravel(), bounds * len(ORDERS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order of name, their log priors and log probabilities of each bucket."""

    languages: list[str]
    priors: np.ndarray
    logs: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language (the first of equals) and its probability."""
        buckets, bounds = ngram_buckets(texts)
        total = np.tile(self.priors, (len(texts), 1))
        full = np.flatnonzero(np.diff(bounds))
        for k, logs in enumerate(self.logs):
            if len(full):
                total[full, k] += np.add.reduceat(logs[buckets], bounds[:-1][full])
        best = total.argmax(axis=1)
        return best, 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)


def train(docs: DataFrame) -> LanguageModel:
    """Count n-grams by language over all rows of (text, lang) that have a lang.

    Each task adds up its texts first, so at most one row for each task, language and bucket is
    shuffled, and one for each language and bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds = ngram_buckets(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                own = np.repeat(langs.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
                table = np.bincount(own * BUCKETS + buckets,
                                    minlength=len(langs.dictionary) * BUCKETS)
                docs_of = np.bincount(langs.indices.to_numpy(), minlength=len(langs.dictionary))
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    row = np.r_[table[k * BUCKETS:(k + 1) * BUCKETS], docs_of[k]]
                    totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])],
                ["lang", "bucket", "n"])

    rows = (docs.where("lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(languages), BUCKETS + 1))
    which = np.searchsorted(np.array(languages, dtype=object), rows.column("lang").to_pylist()) \
        if languages else np.zeros(0, np.int64)
    counts[which, rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    grams = counts[:, :-1] + SMOOTHING
    return LanguageModel(languages, np.log(counts[:, -1] / max(counts[:, -1].sum(), 1)),
                         np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, replacing columns of these names.

    The whole text counts. A text that is null or has no letter is ``und`` with score 0, as are
    all texts if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        own, langs, scores = shared.value, [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            column = part.column("text")
            known = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_pylist()
            if not own.languages:
                known = [False] * len(column)
                best, score = [0] * len(column), [0.0] * len(column)
            else:
                best, score = own.predict(column)
            langs += [own.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += [float(s) if k else 0.0 for s, k in zip(score, known)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()),
                                           pa.array(scores, pa.float64())], ["lang", "score"])

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("__found", predict("text")).select(
        *names, F.col("__found.lang").alias("lang_pred"), F.col("__found.score").alias("score"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a quarter, by a checksum of the ids, is held out of training."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
