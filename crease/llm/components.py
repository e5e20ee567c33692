"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.text import join_frequent
from crease.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the links ``a``-``b``: the smallest node it can reach.

    Two steps alternate until nothing changes: every node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Both keep the graph connected as before and turn each
    component into one star around its smallest node after a few rounds, with never more links than
    at the start.  The links of each round are checkpointed.  Links from a node to itself are ignored.
    """
    stars = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .where(F.col("node") != F.col("root")).distinct())
    before, now = None, _digest(stars)
    while now != before:
        both = _pairs(stars, ("node", "root"), ("root", "node"))
        larger = _pairs(join_frequent(both, _smallest(both), "node").where(F.col("root") > F.col("node")), ("root", "least"))
        stars = checkpointed(_pairs(join_frequent(larger, _smallest(larger), "node"), ("root", "least"), ("node", "least"))
                             .where(F.col("node") != F.col("root")))
        before, now = now, _digest(stars)
    return _pairs(stars, ("node", "root"), ("root", "root"))


def _pairs(links: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """The distinct pairs that the named columns of each row make, as ``node`` and ``root``."""
    pairs = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("root")) for a, b in columns])
    return links.select(F.explode(pairs).alias("pair")).select("pair.*").distinct()


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest of a node's neighbours and itself."""
    return links.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))


def _digest(links: DataFrame) -> tuple:
    """Count and order-free hash sum of the links, to tell whether a round changed them."""
    hashed = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.sum(F.shiftrightunsigned(hashed, 24)), F.bit_xor(hashed)).first())
