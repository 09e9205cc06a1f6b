"""Command-line interface for the corpus operators. Each command reads one Parquet table and writes a new one."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from crosswalk.llm.bpe import decode_texts, encode_texts
from crosswalk.llm.cells import CELL_ROWS
from crosswalk.llm.clustering import KMeans, cluster_vectors
from crosswalk.llm.embeddings import group_similar_vectors
from crosswalk.llm.lexical_search import Ranking, search_documents
from crosswalk.llm.lm_scoring import score_documents
from crosswalk.llm.minhash import Similarity, drop_near_duplicates
from crosswalk.llm.mixing import Recipe, Weights, mix_sources
from crosswalk.llm.quality import judge_quality
from crosswalk.llm.sharding import SHARD_BYTES, write_shards
from crosswalk.llm.substrings import RepeatSearch, remove_repeats
from crosswalk.llm.suffix_dedup import SuffixSort, remove_later_repeats
from crosswalk.llm.token_counts import count_tokens
from crosswalk.llm.url_lists import apply_url_lists
from crosswalk.session import build_session
from crosswalk.sources import files


def clean(rows: DataFrame, output: str) -> None:
    """Write the documents that pass the quality rules, with failing lines removed."""
    passed_df = judge_quality(rows).filter("kept")
    passed_df.withColumn("text", col("clean_text")).drop("clean_text").write.parquet(
        output
    )


def filter_urls(rows: DataFrame, output: str, lists: str) -> None:
    """Write the captures whose URLs were not blocklisted at fetch time."""
    apply_url_lists(rows, rows.sparkSession.read.parquet(lists)).filter(
        "NOT blocked"
    ).write.parquet(output)


def drop_copies(
    rows: DataFrame, output: str, threshold: float = Similarity.threshold
) -> None:
    """Write one document from each group of near duplicates."""
    drop_near_duplicates(rows, Similarity.at_least(threshold)).write.parquet(output)


def cut_repeats(
    rows: DataFrame, output: str, min_words: int = RepeatSearch.min_words
) -> None:
    """Write the documents with repeated passages removed."""
    remove_repeats(
        rows, RepeatSearch(min_words, min(min_words, RepeatSearch.anchor_words))
    ).write.parquet(output)


def cut_later_repeats(
    rows: DataFrame, output: str, min_bytes: int = SuffixSort.min_bytes
) -> None:
    """Write the documents, keeping only the first occurrence of each long substring."""
    config = SuffixSort(
        min_bytes,
        whole_characters=True,
        phrase_bytes=min(min_bytes, SuffixSort.phrase_bytes),
    )
    deduped_df = remove_later_repeats(rows, config)
    deduped_df.withColumn("text", col("kept_bytes").cast("string")).drop(
        "kept_bytes"
    ).write.parquet(output)


def group_vectors(
    rows: DataFrame, output: str, threshold: float = 0.9, exact: bool = True
) -> None:
    """Write each embedding's near-duplicate group."""
    group_similar_vectors(
        rows, threshold, cell_rows=None if exact else CELL_ROWS
    ).write.parquet(output)


def cluster(
    rows: DataFrame,
    output: str,
    dimensions: int,
    clusters: int,
    iterations: int = KMeans.iterations,
) -> None:
    """Write k-means assignments to the members subfolder and centroids to the clusters subfolder."""
    for name, result_df in (
        cluster_vectors(rows, KMeans(dimensions, clusters, iterations))
        ._asdict()
        .items()
    ):
        result_df.write.parquet(f"{output}/{name}")


def search(
    rows: DataFrame, output: str, queries: str, hits: int = Ranking.hits
) -> None:
    """Write the top documents for each query, ranked by BM25."""
    search_documents(
        rows, rows.sparkSession.read.parquet(queries), Ranking(hits)
    ).write.parquet(output)


def score(
    rows: DataFrame, output: str, tokenizer: str, held_out: str = "false"
) -> None:
    """Train a language model on the documents and write each document's probability."""
    score_documents(rows, tokenizer, expr(held_out)).write.parquet(output)


def count(rows: DataFrame, output: str, tokenizer: str) -> None:
    """Write each document's token count in place of its text."""
    count_tokens(rows, tokenizer).drop("text").write.parquet(output)


def encode(rows: DataFrame, output: str, tokenizer: str) -> None:
    """Write each document's token ids in place of its text."""
    encode_texts(rows, tokenizer).drop("text").write.parquet(output)


def decode(rows: DataFrame, output: str, tokenizer: str) -> None:
    """Write each document's text in place of its token ids."""
    decoded_df = decode_texts(rows, tokenizer).withColumn(
        "text", col("decoded").cast("string")
    )
    decoded_df.drop("token_ids", "decoded").write.parquet(output)


def mix(
    rows: DataFrame,
    output: str,
    weights: Weights,
    budget: float = 1.0,
    max_passes: float = 1.0,
) -> None:
    """Write fixed-length text sequences with their positions in a training order that follows the source weights."""
    mix_sources(rows, Recipe(weights, budget, max_passes)).sequences.write.parquet(
        output
    )


def shard(rows: DataFrame, output: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write the documents as size-limited shards, along with a shard index."""
    write_shards(rows, output, max_bytes)


COMMANDS = (
    *(clean, filter_urls, drop_copies, cut_repeats, cut_later_repeats),
    *(group_vectors, cluster, search, score),
    *(count, encode, decode, mix, shard),
)

# Each command parameter maps to the CLI option of the same name, which is required if it has no default.
OPTIONS: dict[str, dict[str, Any]] = {
    "output": {"help": "the folder to create"},
    "lists": {"help": "a Parquet table of list, pattern, action and listed_at"},
    "threshold": {
        "type": float,
        "help": "the least similarity of near duplicates; by default %(default)s",
    },
    "min_words": {
        "type": int,
        "help": "the shortest passage to remove; by default %(default)s",
    },
    "min_bytes": {
        "type": int,
        "help": "the shortest string to remove; by default %(default)s",
    },
    "exact": {
        "action": argparse.BooleanOptionalAction,
        "help": "find every link (the default), or use an index",
    },
    "dimensions": {"type": int, "help": "the components of a usable vector"},
    "clusters": {"type": int, "help": "the number of centroids"},
    "iterations": {
        "type": int,
        "help": "how often the centroids move at most; by default %(default)s",
    },
    "queries": {"help": "a Parquet table of item_id and text"},
    "hits": {"type": int, "help": "the documents per query; by default %(default)s"},
    "tokenizer": {"help": "a .tiktoken file; for counting, a .json or .model file"},
    "held_out": {
        "help": "an SQL condition for the rows that are scored but not learned from"
    },
    "weights": {"type": json.loads, "help": "JSON with the weight of each source"},
    "budget": {
        "type": float,
        "help": "the words to take, as a multiple of all; by default %(default)s",
    },
    "max_passes": {
        "type": float,
        "help": "how often a source may be read; by default %(default)s",
    },
    "max_bytes": {
        "type": int,
        "help": "the most bytes of text in a shard; by default %(default)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="crosswalk.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, help="a Parquet file or folder"
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **OPTIONS[name], **default_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. An output that exists already is refused before any work is done."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    input_path = options.pop("input")
    spark = build_session(f"crosswalk.llm {command.__name__}")
    if files.exists(spark, options["output"]):
        parser.error(f"{options['output']} exists already")
    command(spark.read.parquet(input_path), **options)
