"""Fingerprints of texts as multisets of passages, which can be added, taken away and compared.

Every passage is hashed to a wide vector of small numbers, and a text's fingerprint is the sum of its
passages' vectors.  So the order of passages doesn't matter, equal texts have equal fingerprints, and
adding or subtracting the fingerprints of edited passages keeps a text's up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.votes import BITS, bit_counts

#: A passage ends at a line end, or at white space after the end of a sentence.
PASSAGE_END = r"\n|(?<=[.!?|])[\x20\x09-\x0D]+"
_HALF = 0xFFFFFFFF


def fingerprints(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the column ``text_col`` by ``fingerprint``, an array of longs; other columns and all rows stay.

    Its entries are the number of passages, four sums of 32-bit hashes, which tell different texts apart, and
    63 bit counts, which :func:`likeness` compares.  A NULL, empty or blank text has no passages and
    an all-zero fingerprint.
    """
    others = [c for c in texts.columns if c not in (text_col, "fingerprint")]
    passages = F.filter(F.split(texts[text_col], PASSAGE_END), lambda passage: F.trim(passage) != "")
    # Rows are told apart by their contents alone, so a task that runs again finds the same groups.  Equal rows are
    # summed together: each passage occurs once for each of them.
    content = [F.xxhash64(F.lit(i), texts[text_col]).alias(f"content{i}") for i in (3, 4)]
    rows = (texts.select(F.struct(*content, F.greatest(F.size(passages), F.lit(1)).alias("n_passages"),
                                  *[texts[c].alias(f"other_{c}") for c in others]).alias("row"), passages.alias("passages"))
            .select("row", F.explode_outer("passages").alias("passage"))
            .select("row", F.col("passage").isNotNull().cast("long").alias("one"),
                    F.xxhash64("passage").alias("a"), F.xxhash64(F.lit(1), "passage").alias("b"),
                    F.xxhash64(F.lit(2), "passage").alias("c")))
    halves = [F.sum(F.col("one") * half).alias(f"sum{i}") for i, half in enumerate(
        part for h in ("a", "b") for part in (F.col(h).bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(h, 32)))]
    sums = rows.groupBy("row").agg(F.expr("count(*) div row.n_passages").alias("copies"),
                                   F.sum("one").alias("n"), *halves, *bit_counts(F.col("c") * F.col("one")))
    fields = ["n", *[f"sum{i}" for i in range(4)], *[f"bit{i}" for i in range(BITS)]]
    single = F.array(*[F.expr(f"{field} div copies") for field in fields])
    return (sums.select("row", "copies", single.alias("fingerprint"))
            .select("row", "fingerprint", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*[F.col("row")[f"other_{c}"].alias(c) for c in others], "fingerprint"))


def plus(one: Column, other: Column) -> Column:
    """The fingerprint of both texts' passages together."""
    return F.zip_with(one, other, lambda a, b: a + b)


def minus(one: Column, other: Column) -> Column:
    """The fingerprint without the passages of the other text, all of which must be in it."""
    return F.zip_with(one, other, lambda a, b: a - b)


def as_hex(fingerprint: Column) -> Column:
    """16 hex digits for each entry."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of passages, 0 to 1, that two texts have in common, from their fingerprints.

    Take a set bit as 1 and an unset one as -1.  The squared difference of two texts' sums for a bit is then
    expected to be the number of passages that only one of them has; the mean over all bits estimates it.
    """
    n, m = F.get(one, 0), F.get(other, 0)

    def squared(a: Column, b: Column) -> Column:
        difference = (2 * (a - b) - (n - m)).cast("double")
        return difference * difference

    squares = F.zip_with(F.slice(one, 6, BITS), F.slice(other, 6, BITS), squared)
    differing = F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / BITS
    return F.when(n + m == 0, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), 1 - differing / (n + m)))
