"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.text import slices, text_bytes

#: The longest context, in bytes.
ORDER = 3
UNKNOWN = "und"
_LINE_END = 10
#: Bits for a byte that no context has seen.
_NEW_BYTE = np.log2(257)
_PIECE = 1 << 20


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics of one language: for contexts of 0 to ORDER bytes, what is needed to code the next byte.

    ``seen`` holds the sequences of a context and its next byte, ``escapes`` the contexts alone.  Each is a sorted array
    with code lengths in bits beside it.  Only what occurred in training is stored.
    """

    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    def code_lengths(self, sequences: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each sequence of ORDER + 1 bytes, given those before it."""
        bits = np.zeros(len(sequences))
        left = np.arange(len(sequences))
        for order in range(ORDER, -1, -1):
            length, found = _look_up(self.seen[order], _last_bytes(sequences[left], order + 1))
            bits[left] += length
            left = left[~found]
            bits[left] += _look_up(self.escapes[order], _last_bytes(sequences[left] >> 8, order))[0]
        bits[left] += _NEW_BYTE
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language."""

    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each row of the bytes; rows start after line ends."""
        padded = np.concatenate((np.full(ORDER, _LINE_END, np.uint8), data))
        total = np.zeros((len(rows) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(rows))
        firsts = rows[:-1][filled]
        for start in range(0, len(data), _PIECE):
            stop = min(start + _PIECE, len(data))
            sequences = np.zeros(stop - start, np.uint32)
            for back in range(ORDER, -1, -1):
                before = padded[start + ORDER - back:stop + ORDER - back].copy()
                for inside in range(back):  # the first bytes of a row don't see the row before
                    at = firsts + inside
                    before[at[(at >= start) & (at < stop)] - start] = _LINE_END
                sequences = sequences << 8 | before
            different, places = np.unique(sequences, return_inverse=True)
            own = slice(np.searchsorted(firsts, start, side="right") - 1, np.searchsorted(firsts, stop))
            edges = np.maximum(firsts[own] - start, 0)
            for i, tree in enumerate(self.trees):
                total[filled[own], i] += np.add.reduceat(tree.code_lengths(different)[places], edges)
        return total


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       docs_per_language: int = 400) -> LanguageModel:
    """Learn from a sample of about ``docs_per_language`` different labelled texts of each language, or all if there are fewer.

    The sample is picked by a hash of the text, and copies of a text count once.  Byte counts are summed in Spark; the driver gets the
    counts of the sample's four-byte sequences, all of which stay in the model.  Rows without a text or label are
    ignored; if there are no others, the model knows no language.
    """
    labelled = docs.select(docs[text_col].alias("text"), docs[lang_col].alias("lang"), F.xxhash64(docs[text_col]).alias("hash")).dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    # The share of a language's texts is that of all 64-bit hashes which lie up to its limit.
    limits = [F.lit(x) for lang, n in sizes.items() for x in (lang, (min(docs_per_language, n) << 64) // n - (1 << 63) - 1)]
    picked = F.col("hash") <= F.element_at(F.create_map(*limits), F.col("lang"))
    sequences = F.arrow_udf(_sequences, "array<struct<bytes: bigint, count: bigint>>")
    counts = (labelled.where(picked).dropDuplicates(["lang", "hash"]).select("lang", F.explode(sequences("text")).alias("seen"))
              .groupBy("lang", "seen.bytes").agg(F.sum("seen.count").alias("count")))
    by_language = dict(list(counts.toPandas().groupby("lang")))
    none = pd.DataFrame({"bytes": [], "count": []})
    return LanguageModel(sorted(sizes), [_tree(by_language.get(lang, none)) for lang in sorted(sizes)])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1): the language whose model codes the text in the fewest bits.

    The score is the language's probability if all are as likely beforehand.  A NULL text and one without a
    letter are 'und' with score 0, and so is every text if the model knows no language.  Ties go to the first
    language by name.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    frozen = model

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start, stop in slices(texts, _PIECE):
            some = texts[start:stop]
            bits = frozen.code_lengths(*text_bytes(some))
            best = bits.argmin(axis=1)
            sure = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            lettered = [t.is_valid and regex.search(r"\p{L}", t.as_py()) is not None for t in some]
            languages += [frozen.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
            scores += [float(s) if ok else 0.0 for s, ok in zip(sure, lettered)]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])
    return identify(text)


def _sequences(texts: pa.Array) -> pa.Array:
    """The sequences of ORDER + 1 bytes of each text, which starts after line ends, with their counts."""
    keys, counts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
    for text in texts.cast(pa.binary()):
        data = np.frombuffer(bytes([_LINE_END] * ORDER) + text.as_py(), np.uint8).astype(np.int64)
        size = len(data) - ORDER
        found, n = np.unique(sum(data[i:i + size] << 8 * (ORDER - i) for i in range(ORDER + 1)), return_counts=True)
        keys.append(found)
        counts.append(n)
        ends.append(ends[-1] + len(found))
    fields = [pa.array(np.concatenate(some)) for some in (keys, counts)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["bytes", "count"]))


def _tree(counts: pd.DataFrame) -> ContextTree:
    """The tree of a language from the counts of its sequences.

    A context escapes to the next shorter one with the weight of the different bytes seen after it.
    """
    sequences = counts["bytes"].to_numpy(np.int64).astype(np.uint32)
    amounts = counts["count"].to_numpy(np.float64)
    seen, escapes = [], []
    for order in range(ORDER + 1):
        known, places = np.unique(_last_bytes(sequences, order + 1), return_inverse=True)
        times = np.bincount(places, amounts, len(known))
        contexts, parents, followers = np.unique(known >> 8, return_inverse=True, return_counts=True)
        weight = np.bincount(parents, times, len(contexts)) + followers
        seen.append((known, np.log2(weight[parents] / times).astype(np.float32)))
        escapes.append((contexts, np.log2(weight / followers).astype(np.float32)))
    return ContextTree(seen, escapes)


def _last_bytes(sequences: np.ndarray, n: int) -> np.ndarray:
    return sequences & np.uint32((1 << 8 * n) - 1)


def _look_up(table: tuple[np.ndarray, np.ndarray], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code length of each key, 0 for an unknown one, and whether it is known."""
    keys, bits = table
    if not len(keys):
        return np.zeros(len(asked)), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    found = keys[at] == asked
    return np.where(found, bits[at], 0), found
