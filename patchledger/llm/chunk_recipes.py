"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own letters say so, and each chunk gets a 64-bit identifier that is
accepted only if no other chunk of the corpus, told apart by its SHA-256 digest, has the same
one. Two texts are equal when their ordered lists of identifiers are. Only identifiers and
digests are moved between machines, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.corpus import documents, keep_rows, store

SPACES = r"[\x20\x09-\x0D]+"
# A chunk of at least 128 characters ends after five vowels that take turns with other
# characters, at some 500 characters on average, or else after 4,096 characters.
CHUNK = r"(?s).{128,4096}?(?<=[aeiou].[aeiou].[aeiou].[aeiou].[aeiou].)|.{1,4096}"

# The same result for small tables, in plain SQL.
EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS sha
  FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY sha) AS keep_id,
       count(*) OVER (PARTITION BY sha) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY sha) AS kept, sha AS text_sha256
FROM texts
"""


def chunk_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Per row: doc_id, text_hash, text_sha256 of the text with each run of ASCII white space
    as one space (null is empty), and its chunks as (id, digest) in order."""
    body = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")

    def named(chunk: F.Column) -> F.Column:
        short = F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits) if id_bits < 64 \
            else F.xxhash64(chunk)
        return F.struct(short.alias("id"),
                        F.unhex(F.substring(F.sha2(chunk, 256), 1, 32)).alias("digest"))

    return (docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"),
                        body.alias("body"))
            .select("doc_id", "text_hash", F.sha2("body", 256).alias("text_sha256"),
                    F.transform(F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)), named)
                    .alias("chunks")))


def exact_copies(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal up to the kind and length of white space.

    Returns per row doc_id, keep_id (smallest doc_id with that text), group_size, kept, text_sha256
    and text_hash. Null texts count as empty and equal each other. In a group without any doc_id
    keep_id is null and all rows are kept; rows repeated with the same doc_id are all kept, too.
    Other columns of ``docs`` are not read. ``id_bits`` shortens the identifiers, for tests.
    """
    recipes = store(chunk_recipes(docs, id_bits), "recipes")
    chunks = recipes.select("text_sha256", F.explode("chunks").alias("chunk"))
    shared = store(chunks.select("chunk.id", "chunk.digest").distinct()
                   .groupBy("id").count().where("count > 1").select("id"), "recipes")
    keyed = recipes.select("doc_id", "text_hash", "text_sha256", F.col("chunks.id").alias("recipe"),
                           F.array().cast("array<binary>").alias("digests"))
    if not shared.isEmpty():
        # Identifiers that stand for several chunks are told apart by the chunks' digests.
        unsure = (chunks.select("text_sha256", "chunk.id").join(shared, "id", "left_semi")
                  .select("text_sha256").distinct().withColumn("unsure", F.lit(True)))
        keyed = recipes.join(unsure, "text_sha256", "left").select(
            "doc_id", "text_hash", "text_sha256", F.col("chunks.id").alias("recipe"),
            F.when(F.col("unsure"), F.col("chunks.digest"))
            .otherwise(F.array().cast("array<binary>")).alias("digests"))
    groups = keyed.groupBy("recipe", "digests").agg(F.min("doc_id").alias("keep_id"),
                                                    F.count("*").alias("group_size"))
    return keyed.join(groups, ["recipe", "digests"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "text_hash")


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies in the corpus, one row per document."""
    return exact_copies(documents(spark, base_dir)).drop("text_hash")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents of which each group of equal texts keeps the one with the smallest id."""
    return keep_rows(docs, exact_copies(docs).where("kept"))
