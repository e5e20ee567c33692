"""Helpers shared by the corpus operators: document ids, and words hashed a batch at a time.

Words are runs of characters other than ASCII white space.  White space is a single
byte in UTF-8, so words can be found and hashed on the bytes of an Arrow batch
without decoding it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Stands for a missing document id while ids are compared; it sorts before every other id.
NO_ID = -(1 << 63)

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def known_id(docs: DataFrame, id_col: str) -> Column:
    """The document id as a long, with :data:`NO_ID` for a missing one."""
    return F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID))


def original_id(column: str) -> Column:
    """Undo :func:`known_id`."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """``expression`` of a value that is computed once, not at each of its mentions."""
    return F.get(F.transform(F.array(value), expression), 0)


def join_frequent(rows: DataFrame, frequent: DataFrame, key: str, *more: str) -> DataFrame:
    """Inner join with a table grouped by the long ``key`` and ``more``, in which few keys may have most rows.

    Spark would leave the grouped table where it is and send all rows of a key to it.  Joined by the
    inverted key, both sides are dealt out anew, and the hot keys' rows can be split over many tasks.
    """
    inverted = frequent.select(F.bitwise_not(key).alias("_inverted"), *[F.col(c).alias(f"_{c}") for c in more],
                               *[c for c in frequent.columns if c not in (key, *more)])
    same = [F.bitwise_not(rows[key]) == F.col("_inverted"), *[rows[c] == F.col(f"_{c}") for c in more]]
    return rows.join(inverted, same).drop("_inverted", *[f"_{c}" for c in more])


def slices(texts: pa.Array, limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of a string array with at most ``limit`` bytes each, or one longer row."""
    offsets = _offsets(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows as one array, and where each row starts (one entry more than rows)."""
    offsets = _offsets(texts)
    data = texts.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all rows in order, and the number of the first word of each row."""
    data, rows = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    space = np.concatenate((_SPACE[data], [True]))
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    edge[1:] |= space[:-1]  # nothing of the same word before this byte
    starts = np.flatnonzero(edge[:-1] & ~space[:-1])
    edge[:-1] |= space[:-1]
    edge[-1] = True
    ends = np.flatnonzero((edge | space)[1:] & ~space[:-1]) + 1
    hashes = _mixed(_span_hashes(_BYTE_CODES[data], starts, ends, 0) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, rows)


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int, kind: int = 1) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at ``starts``; ``kind`` 1 and 2 are independent."""
    return _mixed(_span_hashes(words, starts, starts + length, kind))


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of codes[start:end], from one running sum."""
    powers, inverses = _powers(kind, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


@lru_cache(maxsize=8)
def _powers(kind: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = _BASES[kind]
    series = []
    for factor in (base, pow(base, -1, 1 << 64)):
        values = np.full(1 << bits, factor, np.uint64)
        values[0] = 1
        series.append(np.cumprod(values, dtype=np.uint64))
    return series[0], series[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
