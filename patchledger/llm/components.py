"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchledger.llm.corpus import store


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")))
                 .first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked id with the smallest id reachable from it: (id, component_id).

    Every round points all larger neighbours of an id at its smallest neighbour, then does the
    same for the smaller ones, until only stars around the smallest ids remain. The number of
    rounds grows with the logarithm of the longest chain; links never grow in number. An id with
    very many neighbours is reduced by partial minima, and its join partition can be split.
    Links with a null end and links from an id to itself are ignored.
    """
    links = store(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
                  .distinct(), "components")
    mark = _mark(links)
    while mark[0]:
        both = links.select(F.col("child").alias("u"), F.col("parent").alias("v")).union(
            links.select(F.col("parent").alias("u"), F.col("child").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("child"), F.col("m").alias("parent")).distinct())
        least = large.groupBy("child").agg(F.min("parent").alias("m"))
        small = (large.join(least, "child")
                 .select(F.explode(F.array(
                     F.struct(F.col("child"), F.col("m").alias("parent")),
                     F.struct(F.col("parent").alias("child"), F.col("m").alias("parent"))))
                     .alias("x"))
                 .select("x.*").where("child != parent").distinct())
        links = store(small, "components")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    roots = links.select(F.col("parent").alias("id"), F.col("parent").alias("component_id"))
    return links.select(F.col("child").alias("id"), F.col("parent").alias("component_id")).union(
        roots.distinct())
