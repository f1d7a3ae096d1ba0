"""Prefix trie over whole conversations, without walking it level by level.

Each node stands for one distinct sequence of first turns.  Equal
conversations are collapsed into one weighted sequence.  Sequences that are
proper prefixes of others are dropped by an anti-join, which leaves the leaves
of the trie.  Everything else is sums over the prefixes of weighted sequences.

Texts stay in the task that reads them; only a digest for each turn goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aerolake.llm.repeats import stored

#: Conversation ids are digested in stretches of so many numbers.
STRETCH = 4096
_SEQUENCES = "conv_id long, node binary, path array<binary>, tails array<long>"


class Trie(NamedTuple):
    """``nodes``: one row for each node, known by ``node``, with ``parent``.
    ``ends``: the ``node`` at which each conversation (conv_id) ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """Conversations as paths from the root: a digest of the first d turns for
    each d, and the text bytes from turn d on (``tails``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, tails = [], []
            for turns in batch.column("turns"):
                path, sizes = [b""], [0]
                for turn in turns.as_py() or ():
                    role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                    role, text = role.encode(), text.encode()
                    path.append(hashlib.blake2b(path[-1] + b"%d " % len(role) + role + text, digest_size=16).digest())
                    sizes.append(len(text))
                paths.append(path)
                tails.append(np.cumsum(sizes[::-1])[::-1])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([p[-1] for p in paths], pa.binary()), pa.array(paths, pa.list_(pa.binary())),
                pa.array(tails, pa.list_(pa.int64()))], names=["conv_id", "node", "path", "tails"])

    return conversations.select(F.col("conv_id").cast("long"), "turns").mapInArrow(run, _SEQUENCES)


def conversation_trie(conversations: DataFrame) -> Trie:
    """The trie of ``conversations`` (conv_id, turns: an array of role and text).

    Each row is one conversation, repeated rows too.  Null roles, texts and
    turns are empty; one without turns ends at the root.  Nodes have:

    - ``conv_id``: the smallest id of its members, the conversations that
      start with it; ``parent_conv_id`` is that of its parent, null at the root
    - ``depth``: its turns; ``n_convs``: its members
    - ``n_children``; ``n_leaves``: nodes without children in its subtree,
      itself included
    - ``saved_bytes``: text bytes of its subtree that need not be stored again
      if members share their common turns

    Rows without an id are members like others.  No conversations, no nodes.
    """
    sequences = stored(turn_sequences(conversations), "turn-sequences")
    whole = stored(sequences.groupBy("node").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("least"), F.first("path").alias("path"), F.first("tails").alias("tails")), "whole-sequences")
    inner = whole.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("node")).distinct()
    leaves = stored(whole.join(inner, "node", "left_anti").select(F.col("node").alias("leaf"), "path", "tails"), "leaf-sequences")

    at = lambda column, depth: F.try_element_at(column, depth + 1)
    weighted = whole.select("weight", "least", "path", "tails", F.posexplode("path").alias("depth", "node")).select(
        "node", "depth", F.when(F.col("depth") > 0, at("path", F.greatest("depth", F.lit(1)) - 1)).alias("parent"), "weight", "least",
        (F.col("weight") * at("tails", F.col("depth"))).alias("bytes"), F.lit(None).cast("binary").alias("leaf"))
    counted = leaves.select("leaf", F.posexplode("path").alias("depth", "node")).withColumn("weight", F.lit(0))
    nodes = stored(weighted.unionByName(counted, allowMissingColumns=True).groupBy("node").agg(
        F.min("least").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent").alias("parent"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"), F.sum("bytes").alias("bytes"), F.min("leaf").alias("owner")), "trie-nodes")

    # A node's own text is counted once below each of its ancestors: on the path of the smallest leaf under it.
    owned = nodes.groupBy(F.col("owner").alias("leaf")).agg(F.min("depth").alias("from"))
    once = leaves.join(owned, "leaf").select("from", "tails", F.posexplode("path").alias("depth", "node")).select(
        "node", at("tails", F.greatest("depth", "from")).alias("kept"), F.lit(0).alias("child"))
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(0).cast("long").alias("kept"), F.lit(1).alias("child"))
    below = once.unionByName(children).groupBy("node").agg(F.sum("kept").alias("kept"), F.sum("child").alias("n_children"))
    # Stored, so that the join can split the many children of one node over tasks.
    full = stored(nodes.join(below, "node").select(
        "node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", "n_children", "n_leaves",
        (F.col("bytes") - F.col("kept")).alias("saved_bytes")), "counted-nodes")
    parents = full.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(full.join(parents, "parent", "left"), sequences.select("node", "conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """By ``node``, the SHA-256 of the ids of conversations that end there, in
    order and joined by commas.  Ids are joined in stretches first, and a
    node's stretches pass through its digest one after another."""
    stretch = F.floor(F.col("conv_id") / F.lit(STRETCH)).alias("stretch")
    ids = ends.where("conv_id IS NOT NULL").groupBy("node", stretch).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = ids.select("node", "stretch", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for other, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if other != node:
                    if digest:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = other, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ordered = joined.repartition("node").sortWithinPartitions("node", "stretch")
    return ordered.select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def describe_trie(trie: Trie) -> DataFrame:
    """The nodes, each with a digest of the conversations that end there."""
    none = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(end_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
