"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.chat import format_conversations, read_conversation
from crease.llm.decontamination import benchmark_matches
from crease.llm.language import fit_language_model, language_of
from crease.llm.licenses import license_notices
from crease.llm.lines import drop_repeated_lines
from crease.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest
from crease.llm.mixing import mix_sources, weights_in_turn
from crease.llm.passages import drop_repeated_passages
from crease.llm.prefixes import member_digests, prefix_trie
from crease.llm.privacy import PATTERNS, personal_data, span_list
from crease.llm.simhash import near_duplicates


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id``, ``fingerprint``, ``component_id``."""
    return near_duplicates(documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping shared lines leaves of every document: line counts and the SHA-256 of the kept text."""
    kept = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping repeated passages leaves of every document: word counts and the SHA-256 of the kept text."""
    kept = drop_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document in a mix of one and a half times all words, at source weights 5, 2, 1 in turn."""
    docs = documents(spark, data_dir)
    mixed = mix_sources(docs, weights_in_turn(docs, (5, 2, 1)), share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(docs["text"], model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the item, the place and the similarity."""
    return benchmark_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document's notices name, and the known licence sentences in it."""
    return license_notices(documents(spark, data_dir))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: a count per kind, a digest of these spans, and all spans with revealing terms."""
    found = personal_data(documents(spark, data_dir))

    def of_kind(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *[of_kind(place).alias(f"n_{kind}") for place, kind in enumerate(PATTERNS)],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation as a chat-format text, read back: digests of its turns and of what the loss mask covers."""
    pages = format_conversations(conversations)
    read = pages.select("conv_id", "formatted", read_conversation(F.col("formatted"), F.col("loss")).alias("read"))
    turns = F.array_join(F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read.turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("read.loss").cast("long").alias("loss_chars"), F.sha2("read.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def shared_beginnings(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The trie of conversation beginnings, with a digest of the conversations that end at each node."""
    trie = prefix_trie(conversations, ids)
    ends = member_digests(trie.ends).select(F.col("conv_id").alias("end_conv"), F.col("depth").alias("end_depth"), "members_sha256")
    same = F.col("conv_id").eqNullSafe(F.col("end_conv")) & (F.col("depth") == F.col("end_depth"))
    return trie.nodes.join(ends, same, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("members_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """Whether documents that were ``received`` are those of the manifest, by folding each one's proof up to the root.

    ``received`` is a struct of the columns of ``documents`` beside the originals.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in columns]).alias("leaf"),
                         row_digest([F.col("received")[c] for c in columns]).alias("received"))
    proved = merkle_manifest(leaves).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                                            folded_root(F.col("received"), F.col("proof")).alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
