"""From raw documents to a training mix, one operator after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns of the
``documents`` table; the last one adds ``copy``.  ``run`` writes every stage's documents to the shared folder
before the next one reads them, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.decontamination import benchmark_matches
from crease.llm.language import UNKNOWN, fit_language_model, language_of
from crease.llm.lines import drop_repeated_lines
from crease.llm.mixing import mix_sources, weights_in_turn
from crease.llm.simhash import near_duplicates
from crease.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, such as empty ones and those without letters; name missing languages."""
    found = language_of(docs["text"], fit_language_model(docs))
    columns = [F.coalesce("doc.lang", "found.lang").alias("lang") if c == "lang" else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return (docs.select(F.struct("*").alias("doc"), found.alias("found"))
            .where(F.col("found.lang") != UNKNOWN).select(*columns))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least five documents share from all but one of them."""
    return drop_repeated_lines(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    first = (near_duplicates(docs, shingle_words=4, max_bits=4).groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "content")).alias("first")).select("first.*"))
    same = Window.partitionBy("id", "text_hash").orderBy(F.lit(0))
    return (_packed(docs).join(first.hint("shuffle_hash"), _same_document(first))
            .withColumn("repeat", F.row_number().over(same)).where("repeat = 1").select("doc.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id", "content").distinct()
    return _packed(docs).join(leaks.hint("shuffle_hash"), _same_document(leaks), "left_anti").select("doc.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by ``copy`` from 1."""
    mixed = (mix_sources(docs, weights_in_turn(docs, (5, 2, 1)), share=1.5, max_repeats=2).where("copies > 0")
             .select("doc_id", "content", F.col("source").alias("of"), "copies").distinct())
    alike = _same_document(mixed) & F.col("doc.source").eqNullSafe(F.col("of"))
    return (_packed(docs).join(mixed.hint("shuffle_hash"), alike)
            .select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near-duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in a folder of corpus tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """The documents as structs, beside what identifies them, so that no column names can clash."""
    return docs.select(F.struct("*").alias("doc"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash"))


def _same_document(decisions: DataFrame) -> Column:
    return F.col("id").eqNullSafe(decisions["doc_id"]) & (F.col("text_hash") == decisions["content"])
