"""The trie of conversations that share their first turns, and what sharing saves.

A node stands for one distinct sequence of first turns.  Its key is the exclusive or of
a 128-bit hash of every (position, role, text), so keys of long conversations need no
single task.  The Euler tour of the trie enters and leaves every node once, and its arcs
form a linked list, see :mod:`furrow.llm.list_ranking`.  A subtree is the stretch between
a node's two arcs, so running sums along the tour give its leaves and savings, however
deep or wide the trie is.

Defined results for odd rows: turns are ordered by turn number, null first, then by role
and text; null roles and texts are empty; rows without a conversation id belong to no
conversation; a table without conversations has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm import flat
from furrow.llm.list_ranking import positions
from furrow.llm.lookup import lookup
from furrow.llm.store import written
from furrow.operators.running import running_sum, running_xor

#: Turns, siblings or arcs whose numbers agree but for this many bits are ordered in one piece.
PIECE_BITS = 16
NODE = ["depth", "key_a", "key_b"]


def numbered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows (conversation, position, role, text), with positions from 1 in each conversation."""
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"), F.lit(1).cast("long").alias("position")
    )
    # The first block holds the rows without a turn number.
    block = F.coalesce(F.shiftright("turn", PIECE_BITS), F.lit(-(1 << 62)))
    return running_sum(rows, ["conversation"], block, [F.asc_nulls_first("turn"), F.col("role"), F.col("text")], ["position"]).drop("turn")


def _first_turns(numbered: DataFrame) -> DataFrame:
    """For every turn, the node of the turns up to it and the node of those before it."""
    own = [F.xxhash64(F.lit(seed), "position", "role", "text") for seed in (11, 23)]
    rows = numbered.select("conversation", F.col("position").alias("depth"), own[0].alias("key_a"), own[1].alias("key_b"), own[0].alias("own_a"), own[1].alias("own_b"), F.octet_length("text").cast("long").alias("bytes"))
    rows = running_xor(rows, ["conversation"], F.shiftright("depth", PIECE_BITS), [F.col("depth")], ["key_a", "key_b"])
    return rows.select("conversation", *NODE, F.expr("key_a ^ own_a").alias("up_a"), F.expr("key_b ^ own_b").alias("up_b"), "bytes")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted rows of one node as (node, first id, comma-joined ids)."""
    for batch in batches:
        if batch.num_rows:
            starts = flat.group_starts(batch, 3)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), batch.column(3).cast(pa.string()))
            columns = [c.take(pa.array(starts)) for c in batch.columns]
            yield pa.record_batch([*columns, pc.binary_join(lists, ",")], [*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for the runs of each node, which follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if node:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((*3 * [pa.int64()], pa.string()))], [*NODE, "ends_sha256"])


def _ends(first_turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node where conversations end, the digest of their ids in ascending order."""
    last = first_turns.groupBy("conversation").agg(F.max("depth").alias("depth"), *(F.max_by(k, "depth").alias(k) for k in NODE[1:]))
    ends = conversations.join(last, "conversation", "left").select(*(F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in NODE), "conversation")
    runs = written(ends, "ends").repartitionByRange(*NODE, "conversation").sortWithinPartitions(*NODE, "conversation")
    runs = runs.mapInArrow(_joined_ids, "depth long, key_a long, key_b long, first long, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, "depth long, key_a long, key_b long, ends_sha256 string")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour: node ``i`` is entered by arc ``2 i`` and left by ``2 i + 1``."""
    children = nodes.where("parent is not null").select("parent", "id", F.shiftright("id", PIECE_BITS).alias("piece"))
    heads = children.groupBy("parent", "piece").agg(F.min("id").alias("head"))
    heads = heads.select("parent", "piece", F.lead("head").over(Window.partitionBy("parent").orderBy("piece")).alias("next_head"))
    following = F.lead("id").over(Window.partitionBy("parent", "piece").orderBy("id"))
    siblings = children.withColumn("following", following).join(heads, ["parent", "piece"]).select("id", F.coalesce("following", "next_head").alias("sibling"))
    first = children.groupBy("parent").agg(F.min("id").alias("child")).withColumnRenamed("parent", "id")
    arcs = nodes.select("id", "parent").join(siblings, "id", "left").join(first, "id", "left")
    enter = "struct(2 * id as item, coalesce(2 * child, 2 * id + 1) as next)"
    leave = "struct(2 * id + 1 as item, coalesce(2 * sibling, 2 * parent + 1) as next)"
    return arcs.selectExpr(f"inline(array({enter}, {leave}))")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie; ``conversations`` adds ids of conversations without turns.

    ``conv_id`` is the smallest conversation that starts with the node's turns, of which
    there are ``n_convs``; ``saved_tokens`` counts the UTF-8 bytes that its subtree spares
    if shared turns are kept once; ``ends_sha256`` digests the ids of conversations that
    end here.
    """
    ids = turns.select(conversation) if conversations is None else turns.select(conversation).union(conversations.select(conversation))
    ids = written(ids.select(F.col(conversation).cast("long").alias("conversation")).where("conversation is not null").distinct(), "conversations")
    shared = written(_first_turns(numbered_turns(turns, conversation, turn, role, text)), "first-turns")

    nodes = shared.groupBy(*NODE).agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conversation").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(k) for k in NODE), "conv_id", "n_convs", zero.alias("bytes"), *(F.lit(None).cast("long").alias(k) for k in ("up_a", "up_b")))
    nodes = written(nodes.unionByName(root).withColumn("id", F.monotonically_increasing_id()), "nodes")

    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(families, NODE).select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    placed = lookup(nodes, written(parents, "parents"), ["depth", "up_a", "up_b"], "n_children", nodes.count(), F.col("id")).drop("n_children")
    placed = placed.join(parents.select(F.col("parent").alias("id"), "n_children"), "id", "left").withColumn("n_children", F.coalesce("n_children", zero))
    placed = written(placed, "placed-nodes")

    arcs = positions(_tour(placed)).select(F.expr("item div 2").alias("id"), (F.col("item") % 2 == 1).alias("leaves_node"), "position")
    weights = placed.select("id", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    own = arcs.join(weights, "id").select("id", "leaves_node", "position", *(F.when(F.col("leaves_node"), 0).otherwise(F.col(c)).alias(c) for c in ("leaf", "saved")))
    sums = running_sum(written(own, "tour"), [], F.shiftright("position", PIECE_BITS), [F.col("position")], ["leaf", "saved"])
    # A node's own weight lies on the arc that enters it, which its running sum includes.
    subtree = sums.groupBy("id").agg(*(F.sum(F.when(F.col("leaves_node"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaf", "saved")))
    found = placed.join(subtree, "id").join(weights.withColumnsRenamed({"leaf": "own_leaf", "saved": "own_saved"}), "id").join(_ends(shared, ids), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaf") + F.col("own_leaf")).alias("n_leaves"), (F.col("saved") + F.col("own_saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
