"""Removal of long word sequences that already occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.text import join_frequent, known_id, original_id, slices, window_hashes, word_hashes
from crease.session import checkpointed

#: Difference covers: any two positions, moved on together by less than the period, both fall on the cover.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def drop_repeated_passages(docs: DataFrame, window: int = 50,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that also occurs in a document with a smaller id.

    Only words at difference-cover positions start an anchor, a shorter run that is hashed.  Two equal
    windows always have an anchor in common at the same place, so only windows around anchors found in
    several documents are extended to full length, hashed to 96 bits and compared.

    Returns one row per input row: ``doc_id``, ``text`` (kept words joined by one space), ``n_words``
    (before) and ``n_removed``.  A NULL text has no words.  Rows that share an id are one document and
    never repeat each other; a missing id counts as the smallest.  ``window`` is at least 10.
    """
    if window < 10:
        raise ValueError("a window has at least 10 words")
    texts = (docs.select(known_id(docs, id_col).alias("doc"), docs[text_col].alias("text"))
             .join(_later_copies(docs, id_col, text_col).hint("shuffle_hash"), "doc", "left")
             .select("doc", "text", F.coalesce(F.array_contains("copies", F.xxhash64("text")), F.lit(False)).alias("copy")))
    first_texts = texts.where(~F.col("copy")).select("doc", "text")
    anchors = first_texts.select(F.explode(_anchors_udf(window)("text")).alias("anchor"), "doc")
    common = (anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
              .where(F.col("first") < F.col("last")).select("anchor"))
    marked = join_frequent(anchors, common, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    windows = (first_texts.join(marked.hint("shuffle_hash"), "doc")
               .select("doc", F.explode(_windows_udf(window)("text", "anchors")).alias("run")).select("run.*", "doc"))
    earliest = (windows.groupBy("low", "high").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                .where(F.col("first") < F.col("last")).drop("last"))
    repeated = (join_frequent(windows, earliest, "high", "low").where(F.col("doc") > F.col("first"))
                .groupBy("doc").agg(F.collect_set("high").alias("repeated")))
    return (texts.join(repeated.hint("shuffle_hash"), "doc", "left")
            .select("doc", _kept_udf(window)("text", "repeated", "copy").alias("kept"))
            .select(original_id("doc").alias("doc_id"), "kept.*"))


def _later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per ``doc`` the hashes (``copies``) of those of its texts that a document with a smaller id has too.

    These lose all their windows anyway, and the others then rarely have any in common.
    """
    contents = checkpointed(docs.select(known_id(docs, id_col).alias("doc"), F.xxhash64(docs[text_col]).alias("copy"),
                                        F.xxhash64(F.lit(1), docs[text_col]).alias("check")))
    first = (contents.groupBy("copy", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where(F.col("first") < F.col("last")).drop("last"))
    return (join_frequent(contents, first, "copy", "check").where(F.col("doc") > F.col("first"))
            .groupBy("doc").agg(F.collect_set("copy").alias("copies")))


def _cover(window: int) -> tuple[int, np.ndarray]:
    """The period and the cover whose anchors keep at least a third of the window."""
    period = max(p for p in COVERS if window - p + 1 >= window / 3)
    return period, np.isin(np.arange(period), COVERS[period])


def _starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words that starts at each word stays inside its row."""
    sizes = np.diff(rows)
    left = np.repeat(rows[1:], sizes) - np.arange(rows[-1])
    return left >= length


def _anchors(words: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of the anchors of all rows.

    The hashes have 48 bits, which are enough to pick windows and take less room in shuffles.
    """
    period, covered = _cover(window)
    length = window - period + 1
    place = np.arange(rows[-1]) - np.repeat(rows[:-1], np.diff(rows))
    at = np.flatnonzero(covered[place % period] & _starts(rows, length))
    return at, window_hashes(words, at, length).view(np.int64) & -(1 << 16)


def _lists(values: list[pa.Array], sizes: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays([pa.array([], kind), *values]))


def _counts(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(at, rows))


def _anchors_udf(window: int):
    @F.arrow_udf("array<bigint>")
    def anchors(texts: pa.Array) -> pa.Array:
        values, sizes = [], []
        for start, stop in slices(texts):
            words, rows = word_hashes(texts[start:stop])
            at, hashes = _anchors(words, rows, window)
            values.append(pa.array(hashes))
            sizes.append(_counts(at, rows))
        return _lists(values, sizes, pa.int64())
    return anchors


def _windows_udf(window: int):
    run = pa.struct([("low", pa.int64()), ("high", pa.int64())])

    @F.arrow_udf("array<struct<low: bigint, high: bigint>>")
    def windows(texts: pa.Array, marked: pa.Array) -> pa.Array:
        values, sizes = [], []
        for start, stop in slices(texts):
            words, rows = word_hashes(texts[start:stop])
            at, hashes = _anchors(words, rows, window)
            near = np.zeros(rows[-1] + 1, np.int64)
            period, _ = _cover(window)
            for i, anchors in enumerate(marked[start:stop]):
                own = slice(*np.searchsorted(at, rows[i:i + 2]))
                hits = at[own][np.isin(hashes[own], anchors.values.to_numpy())]
                np.add.at(near, np.maximum(hits - period + 1, rows[i]), 1)
                np.add.at(near, hits + 1, -1)
            runs = np.flatnonzero((np.cumsum(near[:-1]) > 0) & _starts(rows, window))
            low = window_hashes(words, runs, window, 2).view(np.int64) & -(1 << 32)
            high = window_hashes(words, runs, window).view(np.int64)
            values.append(pa.StructArray.from_arrays([pa.array(low), pa.array(high)], fields=list(run)))
            sizes.append(_counts(runs, rows))
        return _lists(values, sizes, run)
    return windows


def _kept_udf(window: int):
    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def kept_words(texts: pa.Array, repeated: pa.Array, copies: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, runs, copy in zip(texts, repeated, copies):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            n_words = len(words)
            if copy.as_py() and n_words >= window:
                words = []
            elif runs.is_valid:
                hashes, rows = word_hashes(pa.array([text]))
                at = np.flatnonzero(_starts(rows, window))
                hits = at[np.isin(window_hashes(hashes, at, window).view(np.int64), runs.values.to_numpy())]
                edges = np.zeros(n_words + 1, np.int64)
                edges[hits] += 1
                edges[hits + window] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            kept.append(b" ".join(words))
            counts.append((n_words, n_words - len(words)))
        n_words, n_removed = np.array(counts, np.int64).reshape(-1, 2).T
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words.copy()), pa.array(n_removed.copy())],
            ["text", "n_words", "n_removed"])
    return kept_words
