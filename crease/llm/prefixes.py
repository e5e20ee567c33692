"""The trie of conversation beginnings: which turns conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.contraction import subtree_totals
from crease.llm.text import join_frequent, known_id, original_id
from crease.session import checkpointed

_STEPS = pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
                    ("up_a", pa.int64()), ("up_b", pa.int64()), ("chars", pa.int64()), ("last", pa.bool_())])
_STEPS_DDL = "conv bigint, depth bigint, a bigint, b bigint, up_a bigint, up_b bigint, chars bigint, last boolean"
_ROOT = bytes(16)


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, and ``ends``: for each conversation (``member``) the node at which it ends.

    A node is named by ``conv_id``, its smallest member, and ``depth``.
    """
    nodes: DataFrame
    ends: DataFrame


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> PrefixTrie:
    """Every distinct sequence of first turns is a node, from the root without turns down to whole conversations.

    ``nodes`` has ``conv_id`` and ``depth``, ``parent_conv_id`` (NULL for the root), ``n_convs`` (conversations that
    begin so), ``n_children``, and two totals over the node and all below it: ``n_leaves``, nodes without children,
    and ``saved_chars``, the characters that needn't be stored or computed again if shared turns are kept once.

    ``ids`` may name all conversations in a column ``conv_id``, also those without turns.  Turns are ordered by
    number, a missing one first; rows with the same number by role, then by a hash of the text.  A NULL role or text
    is empty, and repeated rows are repeated turns.  Rows without a conversation id are one conversation, whose
    NULL id counts as the smallest.  Without conversations there are no nodes.  The turns of a conversation pass
    through one task one after the other, as hashes; none are held.
    """
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in (role_col, text_col))
    turns = conversations.select(
        known_id(conversations, conv_col).alias("conv"), F.lit(1).alias("kind"), conversations[turn_col].cast("long").alias("turn"),
        role.alias("role"), F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256).alias("said"),
        F.length(text).cast("long").alias("chars"))
    named = turns.select("conv") if ids is None else ids.select(known_id(ids, "conv_id").alias("conv")).union(turns.select("conv"))
    starts = named.distinct().select("conv", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                                     F.lit("").alias("said"), F.lit(0).cast("long").alias("chars"))
    steps = checkpointed(starts.union(turns).repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "said")
                         .select("conv", "kind", "said", "chars").mapInArrow(_beginnings, _STEPS_DDL))
    shared = checkpointed(steps.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("up_a").alias("up_a"),
        F.min("up_b").alias("up_b"), F.min("chars").alias("chars")).withColumn("node", F.monotonically_increasing_id()))
    parents = shared.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    linked = checkpointed(join_frequent(shared.where("depth > 0").drop("a", "b"), parents, "up_a", "up_b")
                          .select("node", "parent", "parent_conv")
                          .union(shared.where("depth = 0").select("node", F.lit(None).cast("long"), F.lit(None).cast("long"))))
    children = linked.where("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(shared.select("node", "conv", "depth", "n_convs", "chars").join(linked, "node")
                         .join(children, F.col("node") == F.col("of"), "left").drop("of").fillna(0, ["n_children"]))
    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")), ["n_leaves", "saved_chars"])
    ends = join_frequent(steps.where("last").select("a", "b", F.col("conv").alias("member")), shared.select("a", "b", "conv", "depth"), "a", "b")
    return PrefixTrie(
        nodes.join(totals, "node").select(original_id("conv").alias("conv_id"), "depth", original_id("parent_conv").alias("parent_conv_id"),
                                          "n_convs", "n_children", "n_leaves", "saved_chars"),
        ends.select(original_id("conv").alias("conv_id"), "depth", original_id("member").alias("member")))


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``members_sha256``: the hash of the ids of conversations ending at a node, comma-joined.

    Ids ascend.  They are first put together in blocks of neighbouring ids, and the blocks of a node pass
    through one hash in order, so no list of all its members is ever held.  A member without an id is left out.
    """
    blocks = (ends.where("member IS NOT NULL").groupBy("conv_id", "depth", F.shiftright("member", 12).alias("block"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda i: i.cast("string")), ",").alias("ids")))
    return (blocks.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "block")
            .mapInArrow(_joined_digests, "conv_id bigint, depth bigint, members_sha256 string"))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by conversation and turn, a row per beginning, each hashed from the one before it."""
    before, made = None, []
    for batch in batches:
        for conv, kind, said, chars in zip(*[column.to_pylist() for column in batch.columns]):
            if before:
                made.append((*before, kind == 0))
            if kind == 0:
                name, before = _ROOT, (conv, 0, 0, 0, None, None, 0)
            else:
                up, name = name, hashlib.blake2b(name + said.encode(), digest_size=16).digest()
                before = (conv, before[1] + 1, *struct.unpack("<qq", name), *struct.unpack("<qq", up), chars)
        if made:
            yield _batch(made, _STEPS)
            made = []
    if before:
        yield _batch([(*before, True)], _STEPS)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("members_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        made = []
        for conv, depth, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if node == (conv, depth):
                digest.update(b"," + ids.encode())
                continue
            if node:
                made.append((*node, digest.hexdigest()))
            node, digest = (conv, depth), hashlib.sha256(ids.encode())
        if made:
            yield _batch(made, kind)
    if node:
        yield _batch([(*node, digest.hexdigest())], kind)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)
