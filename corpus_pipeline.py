"""From a raw corpus to packed training sequences, in five stages.

Each stage gets the documents that the stage before it kept and returns a table, which is
written and read again before the next stage begins:

1. documents that look like junk are dropped, by a classifier trained on the labelled ones;
2. of documents with the same text one stays;
3. of each group of near copies one stays;
4. documents are repeated or left out so that sources reach their target weights;
5. what is left is tokenized and packed into sequences of 2,048 tokens.

The first four return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patchledger.llm import chunk_recipes, mixing, near_copies, packing, quality
from patchledger.llm.corpus import documents, store


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that score as junk. Null and empty texts are scored as empty ones; repeated
    rows get the same score; without labels nothing can be told apart and all stay."""
    return quality.drop_low_quality(spark, docs, base_dir)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of each text, up to white space. Null texts count as empty, so one of
    them stays; rows without an id give way to those with one."""
    return chunk_recipes.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies. Texts without words are in no group, nor
    are rows without an id: all of them stay."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents by their source, a null source being one of its own. Null and
    empty texts are mixed like others."""
    return mixing.mix_tempered(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' tokens. Null and empty texts are one token; repeated documents are packed
    as often as they come."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_junk),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = documents(spark, base_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), "pipeline")
    return docs
