"""All pairs of embeddings above a cosine threshold, by traversing pairs of cover trees.

Unit vectors at a cosine of at least t are at most sqrt(2 - 2t) apart. The corpus is split into
cells around a few centres, and cells into blocks that fit in a task. Each block is covered by
nested levels of nodes with halving radii. A pair of cells, and then of nodes from level to
level, is dropped when its centres are farther apart than both covering radii and the
threshold's distance together. What is left is compared exactly, so no link is missed. How much
is dropped depends on how clustered the vectors are; without clusters the work grows with the
square of the number of different vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchledger.llm.components import components
from patchledger.llm.corpus import map_groups, pair_labels, store
from patchledger.sources.tables import read_table, small

MIN_COSINE = 0.9
BLOCK = 4096
# Centres are chosen among at most so many vectors; every vector joins a cell.
CENTRE_SAMPLE = 4096
MOST_CELLS = 512
RADII = (1.0, 0.5, 0.25)
# Allowance for rounding where bounds decide; links themselves are decided by the cosine.
SLACK = 1e-6


def _unit(column: pa.Array) -> np.ndarray:
    rows = pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(cosines: np.ndarray, radius: float) -> np.ndarray:
    """For each point the first of a greedy net's centres within ``radius``, as a point's index."""
    near = cosines >= 1 - radius ** 2 / 2
    centre = np.full(len(near), -1)
    for i in range(len(near)):
        if centre[i] < 0:
            centre[near[i] & (centre < 0)] = i
            centre[i] = i
    return centre


def cover_levels(points: np.ndarray) -> np.ndarray:
    """For each level of a cover tree, from the top, every point's centre as a point's index.

    A level that has more than half as many nodes as the one below could not prune enough to pay
    for itself and is left out."""
    levels, centres, node = [], np.arange(len(points)), np.arange(len(points))
    cosines = points @ points.T
    for radius in reversed(RADII):
        kept, parent = np.unique(net(cosines, radius), return_inverse=True)
        if 2 * len(kept) > len(centres):
            continue
        node, centres = parent[node], centres[kept]
        cosines = cosines[np.ix_(kept, kept)]
        levels.insert(0, centres[node])
    return np.array(levels, dtype=np.int64).reshape(-1, len(points))


class CoverTree:
    """Nested levels over a block's points: centres, covering radii and each lower node's parent."""

    def __init__(self, points: np.ndarray, levels: np.ndarray) -> None:
        self.points, self.levels = points, []
        below = np.arange(len(points))
        for own in levels[::-1]:
            centres, node = np.unique(own, return_inverse=True)
            away = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[own]), 0))
            cover = np.zeros(len(centres))
            np.maximum.at(cover, node, away)
            self.levels.insert(0, (centres, cover, node[below]))
            below = centres


def linked_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of points with at least this cosine, by descending both trees."""
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    trees, depth = (a, b), max(len(a.levels), len(b.levels))
    keep = np.ones((1, 1), dtype=bool)
    # Where each tree's current nodes hang; a tree with fewer levels waits at its top.
    for step in range(depth):
        nodes = []
        for side, tree in enumerate(trees):
            at = step - depth + len(tree.levels)
            if at < 0:
                nodes.append(None)
                continue
            centres, cover, _ = tree.levels[at]
            up = tree.levels[at - 1][2] if at else np.zeros(len(centres), dtype=int)
            keep = keep[up] if side == 0 else keep[:, up]
            nodes.append((centres, cover))
        if None not in nodes:
            (ca, ra), (cb, rb) = nodes
            keep &= distances(a.points[ca], b.points[cb]) <= ra[:, None] + rb + reach
    ups = [t.levels[-1][2] if t.levels else np.zeros(len(t.points), dtype=int) for t in trees]
    if keep.all():
        return np.nonzero(a.points @ b.points.T >= cosine)
    keep = keep[ups[0]][:, ups[1]]
    rows, columns = np.flatnonzero(keep.any(axis=1)), np.flatnonzero(keep.any(axis=0))
    close = (a.points[rows] @ b.points[columns].T >= cosine) & keep[np.ix_(rows, columns)]
    i, j = np.nonzero(close)
    return rows[i], columns[j]


def _cover(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Add each vector's place in its block and the places of its centres in the block's tree."""
    places, nodes = [], []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        levels = cover_levels(_unit(rows.column("embedding").slice(start, stop - start)))
        places.append(np.arange(stop - start))
        nodes += list(levels.T)
    return (rows.append_column("place", pa.array(np.concatenate(places)))
            .append_column("nodes", pa.array(nodes, pa.list_(pa.int64())))
            .combine_chunks().to_batches()[0])


def _tree(rows: pa.Table, units: np.ndarray, own: np.ndarray) -> CoverTree:
    """The tree of a block whose rows stand at ``own``, in any order."""
    rows = rows.take(pa.array(own))
    at = np.argsort(rows.column("place").to_numpy())
    nodes = pc.list_flatten(rows.column("nodes")).to_numpy()
    return CoverTree(units[own], at[nodes.reshape(len(own), len(nodes) // len(own)).T])


def _compare(cosine: float):
    def work(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        ids, blocks = rows.column("rep").to_numpy(), rows.column("block").to_numpy()
        copies = rows.column("copies").to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            units = _unit(rows.column("embedding").slice(start, stop - start))
            side = blocks[start:stop] == blocks[start]
            one, two = np.flatnonzero(side), np.flatnonzero(~side)
            trees = rows.select(["place", "nodes"]).slice(start, stop - start)
            tree = _tree(trees, units, one)
            i, j = linked_pairs(tree, _tree(trees, units, two) if len(two) else tree, cosine)
            i, j = one[i], two[j] if len(two) else one[j]
            i, j = i[i != j], j[i != j]
            if len(two):
                i, j = np.r_[i, j], np.r_[j, i]
            links = np.bincount(i, copies[start:stop][j], minlength=stop - start)
            root = pair_labels(stop - start, i, j)
            own = np.flatnonzero(links)
            out.append((ids[start:stop][own], links[own].astype(np.int64),
                        ids[start:stop][root[own]]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                          ["rep", "links", "root"])
    return work


def _cells(classes: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Give each vector its cell's number and its distance from the cell's centre."""
    n = classes.count()
    wanted = min(max(n // BLOCK, 1), MOST_CELLS)
    sample = classes.select("embedding").limit(CENTRE_SAMPLE).toArrow().column("embedding")
    points = _unit(sample.combine_chunks())
    # The coarsest level that has enough centres; its first ones if it has more.
    for radius in RADII:
        centres = np.unique(net(points @ points.T, radius))
        if len(centres) >= wanted:
            break
    centres = points[centres[:wanted]]

    @F.arrow_udf("struct<cell: int, away: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        away = distances(_unit(vectors), centres)
        cell = away.argmin(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(cell, pa.int32()), pa.array(away[np.arange(len(cell)), cell])],
            ["cell", "away"])

    celled = store(classes.withColumn("found", nearest("embedding")).select(
        *classes.columns, "found.cell", "found.away"), "vectors")
    return celled, centres


def _partners(celled: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """Per cell the cells that can hold linked vectors, with their numbers of blocks.

    At most the square of MOST_CELLS pairs."""
    cells = {r["cell"]: r for r in celled.groupBy("cell").agg(
        F.max("away").alias("cover"), F.count("*").alias("n")).collect()}
    blocks = {k: -(-r["n"] // BLOCK) for k, r in cells.items()}
    apart = distances(centres, centres)
    pairs = [(a, b, blocks[a], blocks[b]) for a in cells for b in cells
             if apart[a, b] <= cells[a]["cover"] + cells[b]["cover"] + reach + SLACK]
    return celled.sparkSession.createDataFrame(
        pairs, "cell int, other_cell int, blocks bigint, other_blocks bigint")


def link_vectors(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Link all pairs of rows of (vec_id, embedding) with at least this cosine.

    Returns per row vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable, its own included) and kept (vec_id = component_id). Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing, nor do vectors of different
    lengths. Rows that share a vec_id count as linked rows of one component. Equal vectors are
    compared once and counted as often as they occur. Other columns are not read.
    """
    x = F.col("embedding")
    finite = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))),
                        F.lit(False))
    sound = finite & F.exists(x, lambda v: v != 0)
    rows = store(vectors.select(F.col("vec_id").cast("bigint"), F.when(sound, x).alias("embedding")),
                 "vectors")
    classes = store(rows.where("embedding is not null and vec_id is not null").groupBy("embedding")
                    .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    linked = None
    for (width,) in classes.select(F.size("embedding")).distinct().collect():
        one = _link_classes(classes.where(F.size("embedding") == width), cosine)
        linked = one if linked is None else linked.union(one)
    if linked is None:
        linked = rows.limit(0).select(*(F.col("vec_id").alias(c) for c in ("rep", "links", "root")))
    linked = store(linked, "vectors")
    counts = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    found = components(linked, "rep", "root")
    named = (classes.join(counts, "rep", "left")
             .join(found, F.col("rep") == F.col("id"), "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component_id", "rep").alias("group_id")))
    component = F.coalesce("group_id", "vec_id")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0)))
        .otherwise(0).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _link_classes(classes: DataFrame, cosine: float) -> DataFrame:
    celled, centres = _cells(classes)
    partners = small(store(_partners(celled, centres, float(np.sqrt(2 - 2 * cosine))), "vectors"))
    blocks = celled.join(partners.where("cell = other_cell").select("cell", "blocks"), "cell").select(
        "rep", "copies", "embedding", "cell",
        F.xxhash64("cell", F.pmod(F.xxhash64("rep"), F.col("blocks"))).alias("block"))
    # A block is compared with many others, so its tree is built before it is copied to them.
    kind = celled.schema["embedding"].dataType.simpleString()
    covered = map_groups(blocks, "block", f"rep bigint, copies bigint, embedding {kind}, cell int,"
                                          " block bigint, place bigint, nodes array<bigint>", _cover)
    other = F.xxhash64("other_cell", "k")
    dealt = covered.join(partners, "cell").withColumn(
        "k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("other_blocks") - 1)))
    return map_groups(
        dealt.select("rep", "copies", "embedding", "block", "place", "nodes",
                     F.xxhash64(F.least("block", other), F.greatest("block", other)).alias("task")),
        "task", "rep bigint, links bigint, root bigint", _compare(cosine))


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the corpus, one row per vector."""
    return link_vectors(read_table(spark, base_dir, "embeddings"))
