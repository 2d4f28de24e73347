"""The tree of shared beginnings of conversations, with totals of its subtrees.

Every distinct sequence of first turns is a node, named by a hash that grows
turn by turn; the node before its last turn is its parent, and the empty
sequence is the root. Serving or training on the conversations can reuse what
members of a node have in common.

Subtree totals come from contracting the tree in rounds of joins. Each round
first takes out all nodes with a single child left (a chain gives its sum to
the node below it, found by pointers that double their reach with every join)
and then all leaves, whose totals are thus known and pass to their parents.
Every round at least halves the tree, whatever its depth. At last the chains
are put back, latest first, each node adding its part of the chain to the total
below it. Parents with very many children and nodes with very many members are
summed before the shuffle.

Texts are hashed where they are read, so joins and sorts carry some 60 bytes a
turn. Turns are taken in their order (null first; equal numbers by the turns'
hashes). Null roles and texts count as empty. A table of no conversations gives
no nodes; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, functions as F

from fleetlens.llm.common import stored

ROOT = bytes(16)

#: What is summed over subtrees.
SUMS = ("leaves", "saved")


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, each after a row without hash, to the nodes they lead to."""
    conv_id = node = parent = None
    depth = size = 0
    names = ["conv_id", "depth", "node", "parent", "size", "ends"]
    for batch in batches:
        out = []
        for key, turn_hash, turn_size in zip(*[c.to_pylist() for c in batch.columns]):
            if conv_id is not None:
                out.append((conv_id, depth, node, parent, size, turn_hash is None))
            if turn_hash is None:
                conv_id, depth, node, parent, size = key, 0, ROOT, None, 0
            else:
                parent, size, depth = node, turn_size, depth + 1
                node = hashlib.blake2b(parent + turn_hash, digest_size=16).digest()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _types(batch))], names)
    if conv_id is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip((conv_id, depth, node, parent, size, True), _types(batch))], names)


def _types(batch: pa.RecordBatch) -> list[pa.DataType]:
    return [batch.schema.field("conv_id").type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]


def memberships(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, node, parent, size, ends)`` for every conversation and each of its beginnings.

    `size` counts the bytes of the node's last text; `ends` marks the whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), said.alias("hash"),
                        F.octet_length(text).cast("long").alias("size"))
    heads = conversations.select("conv_id").distinct()
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return (heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("hash").isNotNull(), "turn", "hash")
            .select("conv_id", "hash", "size")
            .mapInArrow(_prefixes, f"conv_id {kind}, depth long, node binary, parent binary, size long, ends boolean"))


def _stored_with_count(df: DataFrame, name: str, matching: Column) -> tuple[DataFrame, int]:
    """The rows written and reread, and how many of them match, counted as they are written."""
    seen = Observation()
    return stored(df.observe(seen, F.count_if(matching).alias("n")), name), seen.get["n"]


def _compress(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take out the nodes with one child; return the others, linked anew, and the chains.

    A chain row says that a node's totals are its own sums plus the totals of `below`.
    """
    single = live.where("kids = 1")
    child = live.select(F.col("node").alias("below"), F.col("parent").alias("node"), (F.col("kids") == 1).alias("more"),
                        *[F.col(f"{s}_above").alias(f"{s}_child") for s in SUMS])
    chains, unfinished = _stored_with_count(single.join(child, "node").select(
        "node", "parent", "depth", "below", "more", *[(F.col(s) + F.col(f"{s}_child")).alias(s) for s in SUMS],
        *[f"{s}_above" for s in SUMS]), "chains", F.col("more"))
    while unfinished:
        step = chains.select(F.col("node").alias("below"), F.col("below").alias("next"), F.col("more").alias("next_more"),
                             *[F.col(s).alias(f"{s}_next") for s in SUMS])
        chains, unfinished = _stored_with_count(chains.join(step, "below", "left").select(
            "node", "parent", "depth", F.coalesce("next", "below").alias("below"),
            F.coalesce("next_more", F.lit(False)).alias("more"),
            *[(F.col(s) + F.coalesce(f"{s}_next", F.lit(0))).alias(s) for s in SUMS],
            *[f"{s}_above" for s in SUMS]), "chains", F.col("more"))
    # A chain's top node hands its place, and the whole chain's sums, to the node below.
    top = (chains.groupBy(F.col("below").alias("node"))
           .agg(F.min_by(F.struct("parent", *[(F.col(s) + F.col(f"{s}_above")).alias(s) for s in SUMS]), "depth").alias("top")))
    rest = live.where("kids <> 1").join(top, "node", "left")
    moved = F.col("top").isNotNull()
    rest = rest.select("node", "depth", "kids", *SUMS, F.when(moved, F.col("top.parent")).otherwise(F.col("parent")).alias("parent"),
                       *[F.when(moved, F.col(f"top.{s}")).otherwise(F.col(f"{s}_above")).alias(f"{s}_above") for s in SUMS])
    return rest, chains.select("node", "below", *SUMS)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``(node, leaves, saved)`` summed over each node's subtree, itself included.

    `nodes` has ``(node, parent, depth, kids, leaves, saved)`` with the number of
    children and each node's own values; the root's parent is null.
    """
    live = nodes.withColumns({f"{s}_above": F.lit(0).cast("long") for s in SUMS})
    settled, chains = [], []
    while True:
        live, chain = _compress(live)
        live, inner = _stored_with_count(live, "tree", F.col("kids") > 0)
        chains.append(chain)
        leaves = live.where("kids = 0")
        settled.append(leaves.select("node", *SUMS))
        if not inner:
            break
        given = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(s) + F.col(f"{s}_above")).alias(f"{s}_given") for s in SUMS])
        live = live.where("kids > 0").join(given, "node", "left").select(
            "node", "parent", "depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *[(F.col(s) + F.coalesce(f"{s}_given", F.lit(0))).alias(s) for s in SUMS],
            *[f"{s}_above" for s in SUMS])
    totals = settled.pop()
    for chain in reversed(chains):
        below = totals.select(F.col("node").alias("below"), *[F.col(s).alias(f"{s}_below") for s in SUMS])
        totals = totals.unionByName(chain.join(below, "below").select(
            "node", *[(F.col(s) + F.col(f"{s}_below")).alias(s) for s in SUMS]))
        if settled:
            totals = totals.unionByName(settled.pop())
        totals = stored(totals, "totals")
    return totals


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        out = []
        for key, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
            if key != node:
                if digest:
                    out.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()),
                                          pa.array([r[1] for r in out], pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(members: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ascending ids of the conversations that end at a node."""
    return (members.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of ``turns (conv_id, turn, role, text)``.

    `conversations` lists all ids, also of conversations without turns. Returns
    the smallest member ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (a text's bytes
    count once for every member but one) and ``ends_sha256``.
    """
    members = stored(memberships(turns, conversations), "memberships")
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.first("size").alias("size"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0))), "nodes")
    totals = subtree_totals(nodes.select(
        "node", "parent", "depth", "kids", (F.col("kids") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved")))
    parents = nodes.where("kids > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(end_digests(members), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"),
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
