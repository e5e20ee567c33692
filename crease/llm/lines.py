"""Removal of lines that many documents share, such as menus, notices and slogans."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.text import join_frequent, known_id


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each line found in at least ``min_docs`` documents, except in the one with the largest id.

    Lines are compared without surrounding ASCII white space and with A-Z lower-cased; only those of
    at least ``min_chars`` characters count.  Each is hashed to 128 bits, the distinct documents of a
    hash are counted, and what is left of a document is joined in its old order.

    Returns the input rows and columns with the text replaced, plus ``n_lines`` (before dropping) and
    ``n_dropped``; input columns of these two names are overwritten.  A NULL or empty text is one empty
    line and becomes ''.  Rows that share an id count as one document, and so do rows without an id,
    whose id counts as the smallest.
    """
    packed = docs.select(known_id(docs, id_col).alias("doc"), docs[text_col].alias("text"),
                         F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("others"))
    key_of = _line_key(min_chars)
    lines = (packed.select("doc", F.explode(_keys_udf(key_of)("text")).alias("key"))
             .select("doc", "key.high", "key.low"))
    shared = (lines.groupBy("high", "low")
              .agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (join_frequent(lines, shared, "high", "low").where(F.col("doc") < F.col("keeper"))
               .groupBy("doc").agg(F.collect_set(F.struct("high", "low")).alias("dropped")))
    kept = (packed.join(dropped.hint("shuffle_hash"), "doc", "left")
            .select("others", _kept_udf(key_of)("text", "dropped").alias("kept")))
    columns = {c: F.col("others")[c] for c in docs.columns if c != text_col}
    columns |= {text_col: F.col("kept.text"), "n_lines": F.col("kept.n_lines"), "n_dropped": F.col("kept.n_dropped")}
    order = [*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]]
    return kept.select(*[columns[c].alias(c) for c in order])


def _line_key(min_chars: int) -> Callable[[bytes], bytes | None]:
    """The function from a line to its 128-bit key, or to None if it is too short to count."""
    def key(line: bytes) -> bytes | None:
        if len(line) < min_chars:
            return None
        line = line.strip().lower()
        if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
            return None
        return xxhash.xxh3_128_digest(line)
    return key


def _keys_udf(key_of: Callable[[bytes], bytes | None]):
    @F.arrow_udf("array<struct<high: bigint, low: bigint>>")
    def line_keys(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts.cast(pa.binary()):
            found.extend({key_of(line) for line in (text.as_py() or b"").split(b"\n")} - {None})
            ends.append(len(found))
        pairs = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        values = pa.StructArray.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["high", "low"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return line_keys


def _kept_udf(key_of: Callable[[bytes], bytes | None]):
    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def kept_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, keys in zip(texts.cast(pa.binary()), dropped):
            lines = (text.as_py() or b"").split(b"\n")
            kept = lines
            if keys.is_valid:
                high, low = keys.values.flatten()
                gone = {k.tobytes() for k in np.stack([high.to_numpy(), low.to_numpy()], axis=1)}
                kept = [line for line in lines if key_of(line) not in gone]
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        text, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])
    return kept_lines
