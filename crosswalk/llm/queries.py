"""Queries that run each operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    octet_length,
    sha2,
    size,
    try_sum,
)

from crosswalk.llm.bpe import encode_and_decode
from crosswalk.llm.clustering import KMeans, cluster_vectors
from crosswalk.llm.columns import normalize_whitespace, sanitize_text
from crosswalk.llm.embeddings import group_similar_vectors
from crosswalk.llm.lexical_search import search_documents
from crosswalk.llm.lm_scoring import score_documents
from crosswalk.llm.minhash import find_near_duplicates
from crosswalk.llm.mixing import Recipe, mix_sources
from crosswalk.llm.quality import judge_quality
from crosswalk.llm.sharding import SHARD_BYTES, write_shards
from crosswalk.llm.substrings import remove_repeats
from crosswalk.llm.suffix_dedup import remove_later_repeats
from crosswalk.llm.token_counts import count_tokens
from crosswalk.llm.vocabulary import resolve_tokenizer_path
from crosswalk.sources.scratch import new_scratch_path
from crosswalk.sources.tables import get_table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
FOLDS, HELD_OUT_FOLD = 7, 2
MIX_CONFIG = Recipe(weights=(5, 2, 1), budget=1.5, max_passes=2)
KMEANS_CONFIG = KMeans(dimensions=64, clusters=8, iterations=10, scale=1024, seed=3)


def read_table(
    spark: SparkSession, corpus_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a corpus table, optionally selecting only the given columns."""
    return spark.read.parquet(get_table_path(corpus_dir, table)).select(*columns or "*")


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at a cosine similarity of 0.9 or higher."""
    return group_similar_vectors(read_table(spark, corpus_dir, "embeddings"))


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 hashes of its token ids and decoded text."""
    documents_df = read_table(spark, corpus_dir, "documents", "doc_id", "text")
    return encode_and_decode(
        documents_df, resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's size and target."""
    return mix_sources(
        read_table(spark, corpus_dir, "documents", "doc_id", "text", "source"),
        MIX_CONFIG,
    ).usage


def document_shards(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards, by default to the shared scratch directory, and return each one's location."""
    written_df, manifest_df = write_shards(
        read_table(spark, corpus_dir, "documents"),
        output_dir or new_scratch_path(spark),
        max_bytes,
    )
    sizes_df = written_df.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "shard",
    )
    return sizes_df.join(manifest_df, "shard").select(
        "doc_id", "n_bytes", *manifest_df.columns
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a language model and with word counts, both fitted with one of seven folds held out."""
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    )
    documents_df = read_table(spark, corpus_dir, "documents")
    return score_documents(
        documents_df,
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir),
        is_held_out,
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return each document's removed word count and remaining text's SHA-256."""
    deduped_df = remove_repeats(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    )
    digest = sha2(normalize_whitespace(sanitize_text("text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_lengths(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context window."""
    documents_df = read_table(spark, corpus_dir, "documents", "doc_id", "text")
    counts_df = count_tokens(
        documents_df, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flag and a summary of its removed lines."""
    quality_df = judge_quality(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    )
    return quality_df.drop("text", "clean_text").withColumn(
        "broken_rules", array_join("broken_rules", ",")
    )


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each valid vector's k-means cluster (k=8), squared distance to the centroid and cluster statistics."""
    assignments_df, clusters_df = cluster_vectors(
        read_table(spark, corpus_dir, "embeddings"), KMEANS_CONFIG
    )
    summary_df = clusters_df.select(
        "cluster",
        "cluster_inertia",
        assignments_df.agg(try_sum("distance")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # The summary has one row per cluster, so it is small enough to broadcast.
    return assignments_df.join(broadcast(summary_df), "cluster").select(
        "vec_id", "cluster", "distance", *summary_df.columns[1:]
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search_documents(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return each document's removed byte count and the remainder's SHA-256."""
    deduped_df = remove_later_repeats(
        read_table(spark, corpus_dir, "documents", "doc_id", "text")
    )
    n_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )
