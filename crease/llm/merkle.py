"""Merkle manifests: one digest for a whole dataset, and for each row the proof that it belongs to it."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.ranking import group_row_number
from crease.session import checkpointed

#: Levels of a tree that one task climbs before its digests are dealt out again.
LEVELS = 10
_PROOF = "array<struct<before: binary, after: binary>>"


def row_digest(row: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of values: each is ``-`` if NULL, else its length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in row]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def merkle_manifest(rows: DataFrame, digest_col: str = "leaf", group_col: str = "lang", order_col: str = "doc_id") -> DataFrame:
    """All rows and columns, with ``subroot``, ``root`` and ``proof``.

    The rows of a group, a NULL group included, are the leaves of a tree in ascending order (NULL first, then by
    digest).  Pairs of neighbours are hashed to their parent, a last one without a neighbour by itself, until one
    node is left: the ``subroot``.  The subroots, in order of their group, make the tree above them with the ``root``.  A single
    node is its own root.  ``proof`` has what stands before and after the node's digest at each level on the way from leaf to
    root; :func:`folded_root` needs no more.

    Digests go to parents in label order: within a block of 2**10 neighbours through a priority queue, and between
    blocks through a shuffle, so a tree of a billion leaves takes three rounds and no task holds more than a block.
    Then the blocks are passed in reverse, and hand the proof from their own top upwards on to the nodes below.
    Repeated rows are leaves of their own, and an empty table has no rows.  Input columns named like an added one are replaced.
    """
    others = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.struct(F.col(group_col).isNotNull().alias("known"), F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("name"))
    leaves = group_row_number(
        rows.select(name.alias("tree"), F.col(order_col).alias("place"), F.unhex(digest_col).alias("digest"),
                    F.struct(*[rows[c] for c in others]).alias("row")),
        ["tree"], [F.col("place").asc_nulls_first(), F.col("digest").asc()], "number")
    forest = _climbed(leaves)
    subroots = group_row_number(forest.tops.select(F.lit(0).alias("all"), F.col("tree").alias("row"), "digest"),
                                ["all"], [F.col("row").asc()], "number").withColumnRenamed("all", "tree")
    top = _climbed(subroots)
    proved = _proved(top, top.tops.select("tree", F.array().cast(_PROOF).alias("upper"), F.struct(F.col("digest").alias("root")).alias("known")))
    done = _proved(forest, proved.select(F.col("row").alias("tree"), F.col("proof").alias("upper"),
                                         F.struct(F.col("digest").alias("subroot"), F.col("known.root").alias("root")).alias("known")))
    return done.select(*[F.col("row")[c].alias(c) for c in others], *[F.lower(F.hex(F.col("known")[c])).alias(c) for c in ("subroot", "root")], "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to by way of a proof; it differs from the true one if the row was changed."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(_hex(level["before"]), node, _hex(level["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours' digests in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(_hex(level["before"]), _hex(level["after"]))), ""), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


@dataclass
class _Forest:
    """``levels``: blocks of nodes from the leaves up, one entry a round; ``tops``: the digest of each tree's top."""
    levels: list[DataFrame]
    tops: DataFrame


def _climbed(leaves: DataFrame) -> _Forest:
    """Climb all trees at once.  ``leaves`` has ``tree``, ``number`` (from 1), ``digest`` and ``row``."""
    leaves = checkpointed(leaves.select("tree", (F.col("number") - 1).alias("number"), "digest", "row"))
    sizes = checkpointed(leaves.groupBy("tree").agg(F.count("*").alias("size")))
    left = sizes.agg(F.max("size")).first()[0] or 1
    nodes, levels = leaves, []
    while left > 1 or not levels:
        blocks = (nodes.groupBy("tree", F.shiftright("number", LEVELS).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct(*[c for c in nodes.columns if c != "tree"]))).alias("nodes")))
        width = F.shiftright(F.col("size") - 1, LEVELS * len(levels)) + 1  # of the tree, at this height
        blocks = blocks.join(sizes, "tree").select("tree", "block", "nodes", width.alias("width"))
        levels.append(blocks)
        nodes = checkpointed(blocks.select("tree", F.col("block").alias("number"),
                                           F.arrow_udf(_tops, "binary")("nodes.digest", "width").alias("digest")))
        left = (left - 1 >> LEVELS) + 1
    return _Forest(levels, nodes.select("tree", "digest"))


def _proved(forest: _Forest, known: DataFrame) -> DataFrame:
    """``row``, ``digest``, ``proof`` and ``known`` of every leaf.

    ``known`` has for each ``tree`` the proof ``upper`` of its top, and what else all its leaves get to know.
    """
    known = known.withColumn("number", F.lit(0).cast("long"))
    for blocks in reversed(forest.levels):
        above = checkpointed(known).select(F.col("tree").alias("of"), F.col("number").alias("at"), "upper", "known")
        inside = F.arrow_udf(_proofs, f"array<{_PROOF}>")("nodes.digest", "width")
        told = (blocks.join(above, (F.col("tree") == F.col("of")) & (F.col("block") == F.col("at")))
                .select("tree", "upper", "known", F.explode(F.arrays_zip(F.col("nodes").alias("node"), inside.alias("proof"))).alias("one")))
        known = told.select("tree", "one.node.*", F.concat("one.proof", "upper").alias("upper"), "known")
    return known.withColumnRenamed("upper", "proof")


def _swept(digests: list[bytes], width: int) -> list[tuple[int, int, list[bytes]]]:
    """The inner nodes of a block in label order, each with its level, place and its children's digests.

    Digests wait in a queue ordered by the label of the parent they are sent to.  A tree that is wider than
    the block is climbed by :data:`LEVELS` levels, any other up to its top.  The last entry has the top itself.
    """
    height, done = min(LEVELS, (width - 1).bit_length()), []
    queue = [(1, place >> 1, place, digest) for place, digest in enumerate(digests)]
    heapify(queue)
    while queue[0][0] <= height:
        level, place, _, digest = heappop(queue)
        children = [digest]
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        done.append((level, place, children))
        digest = hashlib.sha256("".join(map(bytes.hex, children)).encode()).digest()
        heappush(queue, (level + 1, place >> 1, place, digest))
    return [*done, (height + 1, 0, [queue[0][3]])]


def _tops(blocks: pa.Array, widths: pa.Array) -> pa.Array:
    return pa.array([_swept(digests, width)[-1][2][0] for digests, width in zip(blocks.to_pylist(), widths.to_pylist())], pa.binary())


def _proofs(blocks: pa.Array, widths: pa.Array) -> pa.Array:
    """For every node of each block, the neighbours on the way up to the block's top, handed down from there."""
    found = []
    for digests, width in zip(blocks.to_pylist(), widths.to_pylist()):
        *inner, (top, _, _) = _swept(digests, width)
        proofs: dict[tuple[int, int], tuple] = {(top - 1, 0): ()}
        for level, place, children in reversed(inner):
            upper = proofs.pop((level, place))
            for i in range(len(children)):
                beside = {"before": b"".join(children[:i]), "after": b"".join(children[i + 1:])}
                proofs[level - 1, 2 * place + i] = (beside, *upper)
        found.append([proofs[0, i] for i in range(len(digests))])
    return pa.array(found, pa.list_(pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))))
