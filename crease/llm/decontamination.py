"""Search of documents for the items of an evaluation benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.text import known_id, once, original_id
from crease.session import checkpointed

#: Item shingles, 16 bytes each, up to which their table is sent to all executors; a larger one is joined by shuffle.
MOST_SENT = 1_000_000


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents hold benchmark items, word for word or nearly.

    Windows as long as an item are placed where a document shares a word shingle with it.  Those count whose
    shingles, weighted by how often they occur, have a Jaccard similarity of at least ``similarity`` with the
    item's.  Such a window shares at least that part of the item's shingles, so documents that share fewer are
    left out before windows are compared.  Words are runs of letters and digits in lower case; an item with fewer
    than a shingle is one shingle, and is found wherever all its words follow each other.

    Returns the best window of each matching pair: ``doc_id``, ``item_id``, ``start`` (word, from 0),
    ``n_words``, ``similarity`` and ``content`` (hash of the document's text).  NULL and wordless texts match
    nothing.  Rows alike in id and text are reported once.
    """
    # An item without an id is still one, so items are joined as structs, which are never NULL.
    known = checkpointed(items.select(F.struct(items[item_col].alias("id")).alias("item"), _words(items[item_text_col]).alias("words"))
                         .where(F.size("words") > 0).withColumn("shingles", _shingles(F.col("words"), shingle_words)))
    texts = docs.select(known_id(docs, id_col).alias("doc"), F.xxhash64(docs[text_col]).alias("content"),
                        docs[text_col].alias("text"))
    places = known.select("item", F.size("words").alias("n_words"), F.size("shingles").alias("n_shingles"),
                          F.posexplode("shingles").alias("offset", "shingle"))
    if places.count() <= MOST_SENT:
        places = F.broadcast(places)
    short = known.where(F.size("words") < shingle_words).select(F.size("words").alias("n")).distinct().collect()
    windows = (texts.select("doc", "content", _words(F.col("text")).alias("words"))
               .select("doc", "content", "words", F.explode(F.array(*[F.lit(n) for n in (shingle_words, *[r["n"] for r in short])])).alias("n"))
               .select("doc", "content", F.posexplode(_shingles(F.col("words"), F.col("n"))).alias("at", "shingle"))
               .join(places, "shingle").groupBy("doc", "content", "item", "n_words", "n_shingles")
               .agg(F.collect_set("at").alias("shared"), F.collect_set(F.greatest(F.col("at") - F.col("offset"), F.lit(0))).alias("starts"))
               .where(F.size("shared") / F.col("n_shingles") >= similarity)
               .groupBy("doc", "content").agg(F.collect_list(F.struct("item", "n_words", "starts")).alias("windows")))
    placed = checkpointed(
        texts.join(windows.hint("shuffle_hash"), ["doc", "content"])
        .select("doc", "content", _words(F.col("text")).alias("all"), "windows")
        .select("doc", "content", "all", F.inline("windows"))
        .select("doc", "content", "item", F.explode(F.transform("starts", lambda start: F.struct(
            start.alias("start"), F.slice("all", start + 1, F.col("n_words")).alias("words")))).alias("window"))
        .select("doc", "content", "item", "window.*").where(F.size("words") > 0))
    near = placed.select("words", "item").distinct()
    window_shingles = _shingles(F.col("words"), shingle_words)
    alike = (near.join(known.select("item", "shingles"), "item")
             .withColumn("similarity", _weighted_jaccard(window_shingles, F.col("shingles")))
             .where(F.col("similarity") >= similarity).select("words", "item", "similarity"))
    best = F.max_by(F.struct("start", F.size("words").alias("n_words")), F.struct("similarity", -F.col("start")))
    return (placed.join(alike, ["words", "item"]).groupBy("doc", "content", "item").agg(best.alias("best"), F.max("similarity").alias("similarity"))
            .select(original_id("doc").alias("doc_id"), F.col("item.id").alias("item_id"), "best.*", "similarity", "content"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(words: Column, length: int | Column) -> Column:
    """Hashes of all runs of ``length`` words, or of all words if they are fewer; NULL without words."""
    def hashes(all_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_words) - length + 1, F.lit(1)))
        return F.when(F.size(all_words) > 0,
                      F.transform(starts, lambda i: F.xxhash64(F.slice(all_words, i, length))))
    return once(words, hashes)


def _weighted_jaccard(one: Column, other: Column) -> Column:
    def times(shingles: Column, shingle: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == shingle))

    shared = F.aggregate(F.array_intersect(one, other), F.lit(0),
                         lambda total, s: total + F.least(times(one, s), times(other, s)))
    return shared / (F.size(one) + F.size(other) - shared)
