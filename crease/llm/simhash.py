"""Near-duplicate detection with 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.text import join_frequent, known_id, original_id
from crease.session import checkpointed

#: Fingerprints compared at a time; a larger bucket is compared as pairs of blocks of this size.
BLOCK = 4096


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` (below 8) bits; a group is
    all that links reach.  Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group.  A NULL, empty or blank text has fingerprint
    zero and is linked like any other.  A missing id counts as the smallest; where it names a group,
    ``component_id`` is NULL.
    """
    prints = checkpointed(docs.select(known_id(docs, id_col).alias("doc"),
                                      fingerprint_udf(shingle_words)(docs[text_col]).alias("fingerprint"),
                                      F.xxhash64(docs[text_col]).alias("content")))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    groups = connected_components(linked_fingerprints(smallest, max_bits))
    named = (smallest.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "doc", F.coalesce("root", "fingerprint").alias("root")))
    first = named.groupBy("root").agg(F.min("doc").alias("component_id"))
    members = join_frequent(named, first, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.join(members, "fingerprint").select(
        original_id("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        original_id("component_id").alias("component_id"), "group", "content")


def fingerprint_udf(shingle_words: int):
    """SimHash of a text: each bit is the majority over the XXH64 hashes of its word shingles.

    Words have A-Z lower-cased; a text with fewer words than a shingle is one shingle.
    """
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        prints = [_simhash((t.as_py() or b""), shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(prints, np.uint64).view(np.int64))
    return fingerprint


def _simhash(text: bytes, shingle_words: int, step: int = 1 << 16) -> int:
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), step):
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42)
                           for i, j in zip(starts[at:at + step], ends[at:at + step])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Two such fingerprints share at least ``8 - max_bits`` of their eight bytes in place.  The index
    lists every fingerprint under small sets of positional bytes, chosen so that any two that share
    enough bytes meet under one of them.  Those that meet are compared: shared bytes are tallied,
    then bits.  A dense bucket yields no more links than it has members.  Large buckets are dealt
    out as pairs of blocks, which meet like any others.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("bytes"))
                      for i, mask in enumerate(_byte_masks(8 - max_bits))])
    index = prints.select("fingerprint", F.explode(masks).alias("key")).select("fingerprint", "key.*")
    sizes = index.groupBy("place", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    dealt = (index.join(sizes, ["place", "bytes"])
             .withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    buckets = (dealt.groupBy("place", "bytes", F.least("own", "other"), F.greatest("own", "other"))
               .agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1))
    return buckets.select(F.explode(_links_udf(max_bits)("prints")).alias("link")).select("link.*").distinct()


def _byte_masks(shared: int) -> list[int]:
    """Masks of up to three bytes of eight, such that any ``shared`` bytes include those of one mask."""
    size = min(3, shared)
    open_sets = {frozenset(s) for s in combinations(range(8), shared)}
    masks = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda c: sum(s.issuperset(c) for s in open_sets))
        open_sets = {s for s in open_sets if not s.issuperset(best)}
        value = sum(0xFF << 8 * i for i in best)
        masks.append(value - (1 << 64) if value >> 63 else value)
    return masks


def _links_udf(max_bits: int):
    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        found = [_spanning_links(bucket.values.to_numpy(), max_bits) for bucket in buckets]
        ends = np.cumsum([0, *map(len, found)])
        pairs = np.array([pair for some in found for pair in some], np.int64).reshape(-1, 2)
        values = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return links


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints of a bucket that chains of near ones connect.

    Each fingerprint is compared with those that no link has reached yet, so a dense bucket is soon used up.
    """
    rest, found, reached = np.unique(prints), [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        one = reached.pop()
        differing = rest ^ one
        near = np.count_nonzero(differing.view(np.uint8).reshape(-1, 8), axis=1) <= max_bits
        near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
        if near.any():
            linked, rest = rest[near], rest[~near]
            found += [(int(one), int(other)) for other in linked]
            reached += list(linked)
    return found
