"""The trie of conversation beginnings: which turns many conversations share, and what that saves.

A node is a distinct sequence of first turns. Totals over subtrees come from parallel tree
contraction: each round takes all leaves off and adds them to their parents (rake), then replaces
each chain of nodes with one child by its last node (compress). A few rounds empty even very deep
trees, and the nodes of chains get their totals back in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchledger.llm.corpus import store

# Ids that are written into one text at a time, for the check sums of conversations that end alike.
IDS_PER_BLOCK = 1 << 16
KEY = ["depth", "key", "key2"]


def turn_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's beginnings: conv_id, depth, key and key2 (what names the sequence), the
    same of one turn less, text_bytes of the last turn, and ends (whether nothing follows)."""
    empty = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    turns = turns.select("conv_id", "turn", "role", "text").withColumns(empty)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text",
                          F.lead(F.lit(1)).over(order).isNull().alias("ends"))
    # A sequence is named by the joint hash of its turns, each hashed with its place.
    hashed = placed.select("conv_id", "depth", "ends", F.xxhash64("depth", "role", "text").alias("own"),
                           F.xxhash64("text", "role", "depth").alias("own2"),
                           F.octet_length("text").cast("bigint").alias("text_bytes"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    named = hashed.withColumns({"key": F.bit_xor("own").over(so_far),
                                "key2": F.bit_xor("own2").over(so_far)})
    columns = ["conv_id", *KEY, F.col("key").bitwiseXOR(F.col("own")).alias("up"),
               F.col("key2").bitwiseXOR(F.col("own2")).alias("up2"), "text_bytes", "ends"]
    named = store(named.select(*columns), "trie")
    some = named.where("depth = 1").select("conv_id", F.lit(False).alias("none"))
    known = some if conversations is None else conversations.select("conv_id").distinct().join(
        some, "conv_id", "left")
    zero, null = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    return named.union(known.select("conv_id", F.lit(0), zero, zero, null, null, zero,
                                    F.coalesce("none", F.lit(True))))


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For each sequence the SHA-256 of the ids of conversations that are just it, ascending.

    Ids are joined to texts in blocks, which then pass through the hash in order, so that a
    sequence with very many conversations is never held as a whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            rows, digests = [], []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*KEY, "ids"])):
                if key == last:
                    digest.update(b",")
                else:
                    if last:
                        rows.append(last)
                        digests.append(digest.hexdigest())
                    last, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield result(rows, digests)
        if last:
            yield result([last], [digest.hexdigest()])

    def result(rows: list[list[int]], digests: list[str]) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)),
             pa.array(digests, pa.string())], [*KEY, "ends_sha256"])

    blocks = (prefixes.where("ends").groupBy(*KEY, F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
                   .alias("ids")))
    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
            .mapInArrow(run, "depth int, key bigint, key2 bigint, ends_sha256 string"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """For each node the sums of ``values`` over its subtree, itself included.

    ``tree`` has node and parent (null for a root), n_children, and chain and depth: nodes that
    share a chain lie on one path downwards, in order of depth. It should be a stored table.
    Returns node and the sums, under the values' names.
    """
    def total(c: str, over) -> Column:
        return F.sum(F.col(c) + F.col(f"{c}_above")).over(over)

    above = [f"{c}_above" for c in values]
    live = tree.select("node", "parent", "chain", "depth", "n_children", *values,
                       *[F.lit(0).cast("bigint").alias(c) for c in above])
    path = Window.partitionBy("chain").orderBy(F.desc("depth"))
    run = Window.partitionBy("chain", "run").orderBy(F.desc("depth"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    done, chains = [], []
    while not live.isEmpty():
        # Rake: a leaf's values are its totals, and go to its parent with those of the edge above.
        leaves = live.where("n_children = 0")
        done.append(leaves.select("node", *values))
        given = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("raked"),
            *[F.sum(F.col(c) + F.col(f"{c}_above")).alias(f"{c}_given") for c in values])
        rest = live.where("n_children > 0").join(given, "node", "left").withColumns({
            "n_children": F.col("n_children") - F.coalesce("raked", F.lit(0)),
            **{c: F.col(c) + F.coalesce(f"{c}_given", F.lit(0)) for c in values}})
        # Compress: a run of nodes whose only child comes next on their chain ends in one that stays.
        single = (F.col("n_children") == 1) & F.col("parent").isNotNull() & (
            F.lag("parent").over(path) == F.col("node"))
        runs = (rest.withColumn("stays", ~F.coalesce(single, F.lit(False)))
                .withColumn("run", F.sum(F.col("stays").cast("int")).over(path)))
        level = store(runs.select(
            "node", "chain", "depth", "n_children", "stays", *values,
            F.last("parent").over(whole).alias("parent"), F.first("node").over(run).alias("heir"),
            *[(total(c, whole) - F.first(c).over(run)).alias(f"{c}_above") for c in values],
            *[(total(c, run) - F.first(c).over(run) - F.col(f"{c}_above")).alias(f"{c}_more")
              for c in values]), "trie")
        chains.append(level.where("not stays").select(
            "node", "heir", *[f"{c}_more" for c in values]))
        live = level.where("stays").select(*live.columns)
    # Re-expand: what a node of a chain has more than the last node of its run is known.
    known = done[0] if done else tree.select("node", *values)
    for part in done[1:]:
        known = known.union(part)
    for level in reversed(chains):
        heirs = known.select(F.col("node").alias("heir"), *values)
        known = known.union(store(level.join(heirs, "heir").select(
            "node", *[(F.col(c) + F.col(f"{c}_more")).alias(c) for c in values]), "trie"))
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations' beginnings, one row per node.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists ids, to count those without
    turns too. Turns are in order of ``turn``, nulls first, then of role and text; null roles and
    texts count as empty, repeated rows as repeated turns. Other columns aren't read. Returns conv_id
    (the smallest of the conversations that begin so), depth (turns), parent_conv_id (null for the
    root, at depth 0), n_convs, n_children, n_leaves (nodes of the subtree without children),
    saved_tokens (bytes of text in the subtree that sharing its nodes saves) and ends_sha256 (of the
    comma-joined ids of conversations that end here). Without conversations there is no node.
    """
    prefixes = turn_prefixes(turns, conversations)
    nodes = store(prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("up").alias("up"), F.max("up2").alias("up2"), F.max("text_bytes").alias("text_bytes"))
        .withColumn("node", F.monotonically_increasing_id()), "trie")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up"),
                           F.col("key2").alias("up2"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, ["depth", "up", "up2"], "left")
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # On the way down to a conversation's end, the nodes that it is the smallest of form a chain.
    tree = store(tree.join(children, "node", "left").join(_end_digests(prefixes), KEY, "left").select(
        "node", "parent", F.col("conv_id").alias("chain"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    return tree.drop("n_leaves", "saved_tokens").join(totals, "node").select(
        F.col("chain").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
