"""Corpus jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyload.llm.decontamination import find_leaks
from steadyload.llm.exact_dedup import exact_duplicates
from steadyload.llm.lexical_search import ranked_documents
from steadyload.llm.licenses import license_scan
from steadyload.llm.mixing import mix_sources
from steadyload.llm.quality import quality_scores
from steadyload.llm.reference_parsing import without_copied_passages
from steadyload.llm.repeated_text import without_repeats
from steadyload.llm.samples import fold
from steadyload.llm.sharding import shard_of, with_shards
from steadyload.llm.similarity import similar_groups
from steadyload.llm.toxicity import toxicity_scores

SHARDS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix weighted 5, 2, 1 by source takes."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 24 and its place there, and its shard if there were one more."""
    records = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return with_shards(records, "doc_id", [1.0] * SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one fifth of the labels is held out."""
    held_out = fold("doc_id", 5) == 0
    scored = toxicity_scores(documents(spark, data_dir).select("doc_id", "text"), labels(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; one third of the labels is held out."""
    held_out = fold("doc_id", 3) == 1
    scored = quality_scores(documents(spark, data_dir).select("doc_id", "text"), labels(spark, data_dir), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices each document carries."""
    return license_scan(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: each document's group, named by its smallest id."""
    return similar_groups(documents(spark, data_dir))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings that occur earlier are cut, as sizes and a digest."""
    cut = without_repeats(documents(spark, data_dir))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones, as word counts and a digest."""
    cut = without_copied_passages(documents(spark, data_dir))
    removed = F.aggregate("factors", F.lit(0).cast("bigint"), lambda total, factor: total + factor["words"])
    return cut.select("doc_id", "n_words", F.coalesce(removed, F.lit(0)).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return ranked_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
