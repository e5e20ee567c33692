"""Token counts that follow edits without encoding the whole text again.

A text is cut into pre-tokens (words with their leading space, numbers, punctuation, white space), which a
byte-pair vocabulary encodes one by one.  Each document keeps a segment tree over runs of pre-tokens, with the
characters and tokens below every node.  An edit encodes only the runs it touches, and changes the sums above
them.  Long insertions become runs of their own, so that later edits inside them stay as cheap.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens below a leaf of a new tree; after edits a leaf has less than twice as many.
RUN = 64
#: A pre-token's match can depend on this many characters after its end.
LOOK_AHEAD = 1
COUNTS = "n_tokens bigint, chars array<int>, tokens array<int>"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """The contents of a rank file: a line per token with its bytes in base64 and its rank."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def token_counts(text: Column, vocabulary: bytes) -> Column:
    """Struct of ``n_tokens`` and the tree's sums of ``chars`` and ``tokens``, the root at 1; NULL is an empty text."""
    def count(texts: pa.Array) -> pa.Array:
        pieces = _pieces(vocabulary)
        return _structs([_tree(text.as_py() or "", pieces) for text in texts])
    return F.arrow_udf(count, COUNTS)(text)


def edited_counts(text: Column, counts: Column, edits: Column, vocabulary: bytes) -> Column:
    """The same struct after edits, plus the new ``text`` and ``encoded``, the characters that had to be encoded.

    ``edits`` is an array of structs ``start``, ``end`` and ``new``: the characters from start to end (exclusive)
    are replaced.  They apply in order, each to the text that the one before left; places beyond the text
    mean its end.  A NULL array has no edits.
    """
    def recount(texts: pa.Array, chars: pa.Array, tokens: pa.Array, changes: pa.Array) -> pa.Array:
        pieces, rows = _pieces(vocabulary), []
        for one, c, t, some in zip(texts, chars, tokens, changes):
            new, tree, encoded = one.as_py() or "", (c.as_py(), t.as_py()), 0
            for edit in some.as_py() or []:
                new, n = _edit(new, *tree, edit["start"], edit["end"], edit["new"] or "", pieces)
                encoded += n
            rows.append((new, encoded, tree))
        counted = _structs([tree for _, _, tree in rows])
        return pa.StructArray.from_arrays(
            [*counted.flatten(), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
            ["n_tokens", "chars", "tokens", "text", "encoded"])
    return F.arrow_udf(recount, f"{COUNTS}, text string, encoded bigint")(
        text, counts["chars"], counts["tokens"], edits)


class _Pieces:
    """Token counts of pre-tokens; those of recent ones are kept."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.count = lru_cache(maxsize=1 << 17)(lambda piece: len(self._encoding.encode_ordinary(piece)))


@lru_cache(maxsize=2)
def _pieces(vocabulary: bytes) -> _Pieces:
    return _Pieces(vocabulary)


def _structs(trees: list[tuple[list[int], list[int]]]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([tokens[1] for _, tokens in trees], pa.int64()), pa.array([chars for chars, _ in trees], kind),
         pa.array([tokens for _, tokens in trees], kind)], ["n_tokens", "chars", "tokens"])


def _tree(text: str, pieces: _Pieces) -> tuple[list[int], list[int]]:
    """Sums of characters and tokens in heap order: node i is above 2i and 2i + 1, and the leaves come last."""
    found = PRE_TOKEN.findall(text)
    runs = [found[i:i + RUN] for i in range(0, len(found), RUN)]
    return _sums([sum(map(len, run)) for run in runs]), _sums([sum(map(pieces.count, run)) for run in runs])


def _sums(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for i in range(width - 1, 0, -1):
        nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
    return nodes


def _edit(text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str,
          pieces: _Pieces) -> tuple[str, int]:
    """Apply an edit to the text and its tree; returns the new text and how many characters were encoded."""
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    width = len(chars) // 2
    leaf, begin = _leaf_at(chars, max(start - LOOK_AHEAD - 1, 0))
    edited, moved = text[:start] + new + text[end:], len(new) - (end - start)
    stop, after = begin + chars[width + leaf], leaf + 1  # the first unchanged leaf and where it begins in the old text
    at, found = begin, []
    while True:
        while after < width and (stop < end or stop + moved < at):
            stop, after = stop + chars[width + after], after + 1
        if at == stop + moved and stop >= end or at == len(edited):
            break
        piece = PRE_TOKEN.match(edited, at).group()
        found.append((len(piece), pieces.count(piece)))
        at += len(piece)
    if at == len(edited):
        after = width
    n_runs = max(len(found) // RUN, 1)
    cuts = [i * len(found) // n_runs for i in range(n_runs + 1)]
    for place, sums in enumerate((chars, tokens)):
        _replace(sums, leaf, after, [sum(piece[place] for piece in found[i:j]) for i, j in zip(cuts, cuts[1:])])
    return edited, at - begin


def _leaf_at(chars: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds a character, or the last with any before the end, and where it begins."""
    node, begin, width = 1, 0, len(chars) // 2
    place = min(place, max(chars[1] - 1, 0))
    while node < width:
        node *= 2
        if place - begin >= chars[node]:
            begin += chars[node]
            node += 1
    return node - width, begin


def _replace(sums: list[int], leaf: int, after: int, new: list[int]) -> None:
    """Put new leaves in place of some; the tree is built anew from its leaves if they need more room."""
    width = len(sums) // 2
    if len(new) > after - leaf:
        sums[:] = _sums([n for n in (*sums[width:width + leaf], *new, *sums[width + after:]) if n])
        return
    for i in range(after - leaf):
        _put(sums, width + leaf + i, new[i] if i < len(new) else 0)


def _put(sums: list[int], node: int, value: int) -> None:
    change = value - sums[node]
    while change and node:
        sums[node] += change
        node //= 2
