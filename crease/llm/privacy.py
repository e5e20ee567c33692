"""Personal data in texts, and the terms beside it that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.text import join_frequent, known_id, once, original_id
from crease.session import checkpointed

#: What is searched for, in the order in which spans with the same start are listed.  Matches are as long as they
#: can be; possessive quantifiers and the conditions on where one starts only spare futile attempts.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])?"
_NOT_LETTER = r"[^\p{L}]"
_BLOCK = 128


def personal_data(docs: DataFrame, disclosure: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of e-mail and IP addresses, card and phone numbers, and of terms that reveal them.

    Each address or number is a protected entity.  For every term of a text that holds one, the corpus tells how
    much of the entity's information, -log p(entity), is given away by seeing the term: log p(entity | term) /
    p(entity).  Terms that give away at least the share ``disclosure`` are to be generalised there too, wherever
    they stand in the text.  Probabilities are shares of the different texts, so copies of a text count once.
    Terms are runs of letters, whatever their case.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``start``, ``kind`` (position in the
    patterns; terms come last), ``end`` (characters, exclusive), sorted.  NULL is an empty text.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    read = docs.select(known_id(docs, id_col).alias("doc"), F.xxhash64(text).alias("content"), text.alias("text"))
    base = read.select("doc", "content", "text", F.concat(
        *[_spans(F.col("text"), kind, place) for place, kind in enumerate(PATTERNS)]).alias("found"))
    found = checkpointed(base.select(
        "doc", "content", F.when(F.size("found") > 0, F.col("text")).alias("text"),
        F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
        .alias("own"), F.transform("found", lambda s: F.xxhash64(s["kind"], s["value"])).alias("entities")))
    private = checkpointed(found.where("text IS NOT NULL").drop("doc").dropDuplicates(["content"]))
    n_texts = found.select("content").distinct().count()
    terms = (_revealing(read, private, n_texts, disclosure)
             .groupBy("content").agg(F.collect_set("word").alias("words")))
    spans = private.join(terms, "content", "left").select("content", F.array_sort(F.when(
        F.col("words").isNull(), F.col("own")).otherwise(F.concat("own", _places(F.col("text"), F.col("words"), F.col("own")))))
        .alias("spans"))
    return (found.where("text IS NULL").select("doc", F.col("own").alias("spans"))
            .union(join_frequent(found.where("text IS NOT NULL").select("doc", "content"), spans, "content").select("doc", "spans"))
            .select(original_id("doc").alias("doc_id"), "spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, [*PATTERNS, TERM]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first counts."""
    names = F.array(*[F.lit(f"[{kind}]") for kind in [*PATTERNS, TERM]])
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.aggregate(
        spans, start, lambda so_far, s: F.when(s["start"] < so_far["at"], so_far).otherwise(F.struct(
            F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]),
                     F.get(names, s["kind"])).alias("done"), s["end"].alias("at"))),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, F.length(text))))


def _spans(text: Column, kind: str, place: int) -> Column:
    """Valid matches of one kind with their place: what lies before a match is the gaps and matches before it."""
    pattern = F.lit(PATTERNS[kind])
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"), F.split(text, PATTERNS[kind]).alias("gap"))
    span = "start int, kind int, end int, value string"

    def step(at: Column, p: Column) -> tuple[Column, Column]:
        start = at + F.length(p["gap"])
        return start + F.length(p["value"]), F.struct(start.alias("start"), F.lit(place).alias("kind"),
                                                      (start + F.length(p["value"])).alias("end"), p["value"].alias("value"))

    walked = _walked(F.filter(pairs, lambda p: p["value"].isNotNull()), span, step)
    return F.when(text.rlike(PATTERNS[kind]), F.filter(walked, lambda s: _valid(s["value"], kind))).otherwise(
        F.array().cast(f"array<struct<{span}>>"))


def _blocks(items: Column) -> Column:
    """The items in arrays of up to :data:`_BLOCK`."""
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / _BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * _BLOCK + 1, _BLOCK))


def _walked(items: Column, span: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step`` makes of a place and the item there; it also gives the place after the item, and NULL for no span.

    Adding to an array copies it, so spans are first gathered in short blocks, whose starts come from a pass of their own.
    """
    def after(block: Column, at: Column) -> Column:
        return F.aggregate(block, at, lambda place, item: step(place, item)[0])

    def spans(block: Column, at: Column) -> Column:
        none = F.struct(at.alias("at"), F.array().cast(f"array<struct<{span}>>").alias("spans"))

        def add(so_far: Column, item: Column) -> Column:
            place, found = step(so_far["at"], item)
            return F.struct(place.alias("at"), F.when(found.isNull(), so_far["spans"]).otherwise(
                F.array_append(so_far["spans"], found)).alias("spans"))
        return F.aggregate(block, none, add, lambda so_far: so_far["spans"])

    def starts(blocks: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.aggregate(blocks, none, lambda so_far, block: F.struct(
            after(block, so_far["at"]).alias("at"), F.array_append(so_far["starts"], so_far["at"]).alias("starts")),
            lambda so_far: so_far["starts"])

    return once(once(items, _blocks), lambda blocks: F.flatten(F.zip_with(blocks, starts(blocks), spans)))


def _valid(value: Column, kind: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _words(text: Column) -> Column:
    """Hashes of the different terms of a text."""
    words = F.filter(F.split(text, f"{_NOT_LETTER}+"), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(F.lower(word))))


def _places(text: Column, words: Column, own: Column) -> Column:
    """Spans of the terms with the given hashes, except inside the spans in ``own``."""
    def step(at: Column, word: Column) -> tuple[Column, Column]:
        after = at + F.length(word)
        span = F.struct(at.alias("start"), F.lit(len(PATTERNS)).alias("kind"), after.alias("end"))
        listed = (word != "") & F.array_contains(words, F.xxhash64(F.lower(word)))
        return after + 1, F.when(listed, span)

    def outside(blocks: Column) -> Column:
        # Most blocks of spans lie wholly before or after a term, which their outer bounds tell.
        bounded = F.transform(blocks, lambda some: F.struct(
            F.array_min(some["start"]).alias("start"), F.array_max(some["end"]).alias("end"), some.alias("spans")))
        return once(bounded, lambda all_blocks: F.filter(
            _walked(F.split(text, _NOT_LETTER), "start int, kind int, end int", step), lambda term: ~F.exists(
                all_blocks, lambda some: _overlap(some, term) & F.exists(some["spans"], lambda s: _overlap(s, term)))))

    return once(_blocks(own), outside)


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _revealing(read: DataFrame, private: DataFrame, n_texts: int, disclosure: float) -> DataFrame:
    """``content`` and ``word`` (hash) of the terms that give away an entity in the same text.

    Entities that occur in the same texts are given away by the same terms, so they are looked at as one group.
    """
    def given(both: Column) -> Column:
        n = F.lit(float(max(n_texts, 2)))
        return F.log(both / F.col("uses") * n / F.col("known")) / F.log(n / F.col("known"))

    holders = private.select("content", F.explode("entities").alias("entity")).distinct()
    known = (holders.groupBy("entity").agg(F.count("*").alias("known"), F.bit_xor("content").alias("group"))
             .where(F.col("known") < n_texts))
    groups = checkpointed(join_frequent(holders, known, "entity").select("content", "group", "known").distinct())
    most_known = F.lit(groups.agg(F.max("known")).first()[0] or 1)
    # A term stands by an entity in no more texts than hold either, which rules out most terms before pairs are made.
    uses = (read.select("content", "text").dropDuplicates(["content"]).select(F.explode(_words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("uses")).withColumn("known", most_known)
            .where(given(F.least("uses", "known")) >= disclosure).drop("known"))
    spoken = join_frequent(private.select("content", F.explode(_words(F.col("text"))).alias("word")), uses, "word")
    pairs = checkpointed(spoken.join(groups, "content").where(given(F.least("uses", "known")) >= disclosure))
    revealing = (pairs.groupBy("group", "word", "uses", "known").agg(F.count("*").alias("both"))
                 .where(given(F.col("both")) >= disclosure).select("group", "word"))
    return join_frequent(pairs, revealing, "group", "word").select("content", "word").distinct()
