"""Totals over all subtrees of a large forest by parallel tree contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.session import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(``node``, *values): each value summed over the node and all below it.

    ``tree`` has the longs ``node`` (unique) and ``parent`` (NULL for a root), and the values.  Every round
    takes out all chains of nodes with a single child (compress), then all leaves (rake).  So at most half of the
    leaves are left after it, and the number of rounds grows with the logarithm of the tree's size, however deep
    it is.  What is taken out is kept, and gets its totals in a last pass over the rounds in reverse.

    A node in a round holds its own value and those of all raked children.  ``up_`` values are what taking
    out a chain has left between a node and its present parent; they count for the parent but not for the node.
    """
    nodes = tree.select("node", "parent", *[F.col(v).cast("long").alias(v) for v in values],
                        *[F.lit(0).cast("long").alias(f"up_{v}") for v in values], F.lit(False).alias("leaf"))
    raked, chains = [], []
    while not (active := stored(_with_children(nodes, values))).isEmpty():
        single = active.where("children = 1").select(
            "node", "parent", "below", *[f"up_{v}" for v in values], *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        chain = _followed(single, values)
        chains.append(chain.select("node", "below", *values))
        upper_ends = chain.join(single.select(F.col("below").alias("inside")), F.col("node") == F.col("inside"), "left_anti")
        nodes = stored(_closed_up(active.where("children != 1"), upper_ends, values))
        raked.append(nodes.where("leaf").select("node", *values))
    totals = nodes.select("node", *values).limit(0)
    for leaves, chain in zip(reversed(raked), reversed(chains)):
        totals = totals.union(leaves)
        ends = totals.select(F.col("node").alias("end"), *[F.col(v).alias(f"end_{v}") for v in values])
        totals = totals.union(stored(chain.join(ends, F.col("below") == F.col("end")).select(
            "node", *[(F.col(v) + F.col(f"end_{v}")).alias(v) for v in values])))
    return totals


def _with_children(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Nodes that aren't leaves, with their leaves' values added, and how many other children they have.

    ``below`` is the child of a node that has only one, and the ``below_`` values what lies between the two.
    """
    def of_leaves(value: Column) -> Column:
        return F.sum(F.when(F.col("leaf"), value).otherwise(0))

    def of_others(value: Column) -> Column:
        return F.sum(F.when(F.col("leaf"), 0).otherwise(value))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(
        F.count_if(~F.col("leaf")).alias("children"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("below"),
        *[of_leaves(F.col(v) + F.col(f"up_{v}")).alias(f"raked_{v}") for v in values],
        *[of_others(F.col(f"up_{v}")).alias(f"below_{v}") for v in values])
    return nodes.where("not leaf").join(children, F.col("node") == F.col("of"), "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"), "below",
        *[(F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values],
        *[f"up_{v}" for v in values], *[f"below_{v}" for v in values])


def _followed(chain: DataFrame, values: list[str]) -> DataFrame:
    """Chain nodes with ``below`` moved on to the first node under the chain, and values summed on the way.

    Every step doubles the distance.
    """
    others = [c for c in chain.columns if c not in ("below", *values)]
    moved = True
    while moved:
        further = chain.select(F.col("node").alias("at"), F.col("below").alias("next"), *[F.col(v).alias(f"next_{v}") for v in values])
        chain = stored(chain.join(further, F.col("below") == F.col("at"), "left").select(
            *others, F.coalesce("next", "below").alias("below"), F.col("at").isNotNull().alias("moved"),
            *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]))
        moved = not chain.where("moved").isEmpty()
    return chain


def _closed_up(nodes: DataFrame, upper_ends: DataFrame, values: list[str]) -> DataFrame:
    """Nodes other than those in chains; one under a chain gets the parent of the chain's upper end."""
    above = upper_ends.select(F.col("below").alias("under"), F.col("parent").alias("above"),
                              *[(F.col(v) + F.col(f"up_{v}")).alias(f"chain_{v}") for v in values])
    return nodes.join(above, F.col("node") == F.col("under"), "left").select(
        "node", F.when(F.col("under").isNull(), F.col("parent")).otherwise(F.col("above")).alias("parent"),
        *values, *[F.coalesce(f"chain_{v}", f"up_{v}").alias(f"up_{v}") for v in values], (F.col("children") == 0).alias("leaf"))
