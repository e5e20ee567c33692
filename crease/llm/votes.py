"""Counts of set hash bits with plain SQL functions, a long to each bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits counted of each hash.
BITS = 63


def bit_counts(hashed: Column) -> list[Column]:
    """Aggregates ``bit0`` to ``bit62``: the number of rows with that bit of a hash set."""
    return [F.sum(F.getbit(hashed, F.lit(i))).alias(f"bit{i}") for i in range(BITS)]
