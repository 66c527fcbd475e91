"""Near-duplicate documents by a chosen-path similarity join of their shingle sets.

Several independent trees branch the distinct shingle sets. A set goes to the node of its
smallest shingle under the tree's hash function, so two sets with Jaccard similarity s share a
node with probability s. Nodes with few sets are compared exhaustively. Larger ones branch
twice by further minwise tokens, which each tree has of its own, so that a pair at the threshold
meets in one and a half children on average and its line seldom dies out. A node that hardly parts
is compared block by block, which takes fewer copies than branching on. Tokens cannot part a large group of
near copies, so the sets of a large node are first compared with the most typical one.
Those linked by that share a label, and from then on only sets with different labels are
compared: a node under one label is done. Comparison is in two steps: byte
sketches single out the sets that may have a partner in their node, and only those sets are
fetched whole and confirmed. At a similarity of 0.75 a pair
is parted in one tree with a probability of a third however deep it is, and in all thirteen with one
of about one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.components import components
from patchledger.llm.corpus import (documents, keep_rows, linked_labels, map_groups, slices,
                                    store)
from patchledger.llm.shingles import mix, shingle_sets
from patchledger.sources.tables import small

TREES = 13
FUNCTIONS = 48
# Functions by which the nodes of one tree branch.
BRANCHINGS = 24
NODE_LIMIT = 1000
DEPTH = 12
MIN_PERCENT = 75
# Equal sketch bytes of 48: five standard deviations below the mean at a similarity of 0.75.
SKETCH_MATCHES = 21

_ODD = mix(np.arange(1, FUNCTIONS + TREES * BRANCHINGS + 1, dtype=np.uint64)) | np.uint64(1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size and fingerprint of its shingle set, tree tokens and byte sketch."""
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            mins = np.zeros((len(sizes), FUNCTIONS), dtype=np.uint64)
            turns = np.zeros((len(sizes), TREES * BRANCHINGS), dtype=np.uint8)
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(full):
                at = bounds[:-1][full]
                for k in range(FUNCTIONS):
                    mins[full, k] = np.minimum.reduceat(tokens * _ODD[k], at)
                for k in range(TREES * BRANCHINGS):
                    least = np.minimum.reduceat(tokens * _ODD[FUNCTIONS + k], at)
                    turns[full, k] = least.astype(np.uint8)
                for k in range(2):
                    prints[k, full] = np.add.reduceat(mix(tokens + _ODD[k]), at)
            roots = pa.FixedSizeListArray.from_arrays(
                pa.array(mins[:, :TREES].ravel().view(np.int64)), TREES).cast(pa.list_(pa.int64()))
            sketch = np.ascontiguousarray(mins.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"), pa.array(sizes),
                 *(pa.array(x.view(np.int64)) for x in prints), roots,
                 pa.array([row.tobytes() for row in sketch], pa.binary()),
                 pa.array([row.tobytes() for row in turns], pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "print1", "print2", "roots", "sketch", "turns"])


def _plausible(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Of each node, the groups of sets not yet linked whose sketches agree well enough."""
    ids, labels = rows.column("rep").to_numpy(), rows.column("label").to_numpy()
    data = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8)
    data = data.reshape(len(ids), FUNCTIONS)
    found, group = [], []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start < 2:
            continue
        own = data[start:stop]
        if len(own) <= 64:
            near = (own[:, None] == own[None]).sum(axis=2)
        else:
            near = np.zeros((len(own), len(own)), dtype=np.int8)
            for k in range(FUNCTIONS):
                near += own[:, k, None] == own[None, :, k]
        known = labels[start:stop]
        label = linked_labels((near >= SKETCH_MATCHES) & (known[:, None] != known[None]))
        count = np.bincount(label, minlength=len(own))
        for first in np.flatnonzero(count > 1):
            members = np.unique(ids[start:stop][label == first])
            if len(members) > 1:
                found.append(members)
                name = mix(members.view(np.uint64) + _ODD[0]).sum(dtype=np.uint64)
                group.append(np.full(len(members), name.view(np.int64)))
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(group or [none])), pa.array(np.concatenate(found or [none]))],
        ["node", "rep"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, bounds = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([x.tobytes() for x in np.split(tokens, bounds[1:-1])], pa.binary())],
                ["rep", "tokens"])


def _fetch_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            tokens, bounds = shingle_sets(part.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                            pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["id", "set"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a few sorted sets."""
    if len(sets) == 2:
        both = np.intersect1d(*sets, assume_unique=True).size
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    joint = np.concatenate(sets)
    order = np.argsort(joint, kind="stable")
    joint, owner = joint[order], owner[order]
    fresh = np.r_[True, joint[1:] != joint[:-1]]
    column = np.cumsum(fresh) - 1
    often = np.bincount(column) > 1
    column, owner = (np.cumsum(often) - 1)[column][often[column]], owner[often[column]]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for start in range(0, int(often.sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[lo:hi], column[lo:hi] - start] = 1
        out += has @ has.T
    np.fill_diagonal(out, sizes)
    return out.astype(np.int64)


def _confirm(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Compare whole sets within each group; link each set to the first one that it reaches."""
    ids, tokens = rows.column("rep").to_numpy(), rows.column("tokens")
    child, parent = [], []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start < 2:
            continue
        sets = [np.frombuffer(tokens[i].as_buffer(), np.uint64) for i in range(start, stop)]
        both = shared_counts(sets)
        size = np.diag(both)
        label = linked_labels(100 * both >= MIN_PERCENT * (size[:, None] + size[None, :] - both))
        moved = np.flatnonzero(label != np.arange(len(label)))
        child.append(ids[start:stop][moved])
        parent.append(ids[start:stop][label[moved]])
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(child or [none])), pa.array(np.concatenate(parent or [none]))],
        ["a", "b"])


def _linked_to_pivots(large: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between the sets of large nodes and the most typical set of each such node.

    Changed copies of one text are more like that text than like each other. Its sketch has the
    most frequent byte of the node in nearly every place. Ties fall differently in each tree.
    """
    own = [F.hex(F.substring("sketch", k + 1, 1)) for k in range(FUNCTIONS)]
    usual = small(store(large.groupBy("node").agg(
        F.array(*[F.mode(x) for x in own]).alias("usual")), "near-copies"))
    agreeing = sum(((x == F.col("usual")[k]).cast("int") for k, x in enumerate(own)), F.lit(0))
    rank = agreeing + F.pmod(F.xxhash64("node", "rep"), F.lit(1 << 20)) / F.lit(1 << 20)
    pivots = small(store(large.join(usual, "node").groupBy("node").agg(
        F.max_by("rep", rank).alias("pivot")), "near-copies"))
    pairs = store(large.join(pivots, "node").where("rep != pivot").select("rep", "pivot")
                  .distinct(), "near-copies")

    def sets(ids: DataFrame, name: str) -> DataFrame:
        wanted = small(store(ids.distinct(), "near-copies"))
        return (texts.join(wanted, F.col("doc_id") == F.col(name), "left_semi")
                .mapInArrow(_fetch_arrays, "id bigint, set array<bigint>")
                .toDF(name, f"{name}_set"))

    both = F.size(F.array_intersect("rep_set", "pivot_set"))
    union = F.size("rep_set") + F.size("pivot_set") - both
    return (pairs.join(sets(pairs.select("rep"), "rep"), "rep")
            .join(small(store(sets(pairs.select("pivot"), "pivot"), "near-copies")), "pivot")
            .where(100 * both.cast("bigint") >= MIN_PERCENT * union.cast("bigint"))
            .select(F.col("rep").alias("a"), F.col("pivot").alias("b")))


def _leaves(reps: DataFrame, texts: DataFrame, limit: int,
            depth: int) -> tuple[DataFrame, DataFrame | None]:
    """Branch all trees until nodes hold about ``limit`` sets: (node, rep, label, sketch).

    Sets with the same label are known to be linked, by the links that are returned beside.
    """
    columns = ["node", "rep", "label", "sketch"]
    own = F.substring("turns", F.col("tree") * BRANCHINGS + 1, F.lit(BRANCHINGS))
    level = (reps.select("rep", "sketch", "turns", F.posexplode("roots").alias("tree", "token"))
             .select(F.xxhash64("tree", "token").alias("node"), "rep",
                     F.col("rep").alias("label"), "sketch", own.alias("turns")))
    sizes = level.groupBy("node").count().where("count > 1")
    level = store(level.join(sizes, "node"), "near-copies")
    out = level.where(F.col("count") <= limit).select(*columns)
    level = level.where(F.col("count") > limit)
    if level.isEmpty():
        return out, None
    links = store(_linked_to_pivots(level, texts), "near-copies")
    known = small(store(components(links, "a", "b"), "near-copies"))
    level = (level.join(known, F.col("rep") == F.col("id"), "left")
             .select("node", "rep", F.coalesce("component_id", "rep").alias("label"), "sketch",
                     "turns", F.lit(None).cast("bigint").alias("before")))

    half = max(limit // 2, 1)
    for deep in range(depth + 1):
        level = store(level, "near-copies")
        sizes = (level.groupBy("node", "label").count().groupBy("node")
                 .agg(F.sum("count").alias("count"), F.max("count").alias("most"),
                      F.max_by("label", "count").alias("main")).where("count > most"))
        level = level.join(small(store(sizes, "near-copies")), "node")
        out = out.union(level.where(F.col("count") <= limit).select(*columns))
        level = level.where(F.col("count") > limit)
        # One label and a few other sets: these meet every block of that label.
        blocks = F.ceil(F.col("most") / half)
        own = F.when(F.col("label") == F.col("main"),
                     F.array(F.pmod(F.xxhash64("rep"), blocks))).otherwise(
            F.sequence(F.lit(0).cast("bigint"), blocks - 1))
        few = F.col("count") - F.col("most") <= limit
        out = out.union(level.where(few).withColumn("block", F.explode(own)).select(
            F.xxhash64("node", "block").alias("node"), "rep", "label", "sketch"))
        level = level.where(~few)
        if level.isEmpty():
            break
        # What tokens hardly part is compared block by block, each with each.
        hard = F.lit(True) if deep == depth else F.coalesce(
            2 * F.col("count") > F.col("before"), F.lit(False))
        blocks = F.ceil(2 * F.col("count") / limit)
        block = F.pmod(F.xxhash64("rep"), blocks)
        other = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
        out = out.union(level.where(hard).select(*columns, block.alias("own"), other.alias("other"))
                        .select(F.xxhash64("node", F.least("own", "other"),
                                           F.greatest("own", "other")).alias("node"),
                                "rep", "label", "sketch"))
        if deep == depth:
            break
        first = F.pmod(F.xxhash64("node", F.lit(deep)), F.lit(BRANCHINGS))
        second = F.pmod(first + BRANCHINGS // 2, F.lit(BRANCHINGS))
        children = F.array(*[F.xxhash64("node", which, F.substring(
            "turns", which.cast("int") + 1, F.lit(1))) for which in (first, second)])
        level = level.where(~hard).select("rep", "label", "sketch", "turns",
                                          F.col("count").alias("before"),
                                          F.explode(children).alias("node"))
    return out, links


def near_copies(docs: DataFrame, node_limit: int = NODE_LIMIT, depth: int = DEPTH) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns per document doc_id, n_shingles, component_id (smallest doc_id reachable over links),
    kept (doc_id = component_id) and text_hash. Texts that are null or have no words have an
    empty set and link with nothing. Rows that share a doc_id count as one document, so their
    groups are joined. Rows without a doc_id take part in no group: component_id is null and kept
    is true. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = store(texts.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sign, "doc_id bigint, text_hash bigint, n_shingles bigint, print1 bigint, print2 bigint,"
               " roots array<bigint>, sketch binary, turns binary"), "near-copies")
    same = ["print1", "print2", "n_shingles"]
    reps = store(signed.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("rep"), F.first("roots").alias("roots"),
        F.first("sketch").alias("sketch"), F.first("turns").alias("turns")), "near-copies")
    leaves, known = _leaves(reps, texts, node_limit, depth)
    groups = store(map_groups(leaves, "node", "node bigint, rep bigint", _plausible).distinct(),
                   "near-copies")
    wanted = small(store(groups.select("rep").distinct(), "near-copies"))
    sets = (texts.join(wanted, F.col("doc_id") == F.col("rep"), "left_semi")
            .mapInArrow(_fetch, "rep bigint, tokens binary").distinct())
    links = map_groups(groups.join(sets, "rep").select("node", "rep", "tokens"), "node",
                       "a bigint, b bigint", _confirm)
    # Ids that stand on rows with different texts tie the groups of those texts together.
    several = (signed.where("n_shingles > 0").groupBy("doc_id")
               .agg(F.min("print1").alias("low"), F.max("print1").alias("high"))
               .where("low != high").select("doc_id"))
    repeated = (signed.join(several, "doc_id").join(reps.select(*same, "rep"), same)
                .select(F.col("rep").alias("a"), F.col("doc_id").alias("b")))
    links = links.union(repeated)
    found = components(links if known is None else links.union(known), "a", "b")
    named = (reps.select(*same, "rep").join(found, F.col("rep") == F.col("id"), "left")
             .select(*same, F.coalesce("component_id", "rep").alias("group_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (signed.drop("roots", "sketch", "turns").join(named, same, "left")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
                    "text_hash"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, one row per document."""
    return near_copies(documents(spark, base_dir))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents of which each group of near copies keeps the one with the smallest id."""
    return keep_rows(docs, near_copies(docs).where("kept"))
