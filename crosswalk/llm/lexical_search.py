"""Exact BM25 ranking, implemented as maximum inner product search over ball trees.

A query is a vector of IDF weights, and a document is a vector of saturated term frequencies. Queries are processed in
blocks of bounded size. For each block:

1. Record each document's full length, but count only the block's terms, since no other term affects the score.
2. Aggregate the corpus statistics: document count, total length and each term's document frequency.
3. In each task, build ball trees over its documents (see ``ball_tree``) and search them for all queries in the block.
   Scores from earlier trees prune later ones, and the task emits only its top-k documents per query.

Document text and postings are never shuffled, so frequent terms and large groups of duplicates cause no skew.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    spark_partition_id,
)

from crosswalk.llm.ball_tree import BallTree, SparseRows
from crosswalk.llm.batches import (
    WordBatch,
    array_from_bytes,
    make_list_array,
    map_texts,
    sizes_to_offsets,
    cache_per_worker,
    get_byte_buffers,
    make_struct_array,
)
from crosswalk.llm.columns import sanitize_text
from crosswalk.operators.mutations import union_all
from crosswalk.operators.ordered import OrderedGroups, RunningSum, sample_split_points
from crosswalk.sources.scratch import stage

# Byte translation table: lowercases A-Z and maps non-alphanumeric ASCII to a space.
TERM_BYTE_TABLE = np.array(
    [
        ord(
            chr(byte).lower()
            if chr(byte) in string.ascii_letters + string.digits
            else " "
        )
        for byte in range(128)
    ]
    + list(range(128, 256)),
    np.uint8,
)

# Approximate maximum number of nonzero term counts per tree, and the number of queries searched at a time.
MAX_TREE_NONZEROS = 1 << 19
QUERIES_PER_SEARCH = 256

# Hits are first merged in groups of this many tasks, so that the final ranking stays small on any corpus.
TASKS_PER_MERGE = 1024

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Ranking:
    """BM25 scoring and search partitioning settings. The last three attributes never affect the result.

    Given ``N`` documents with at least one term and ``L`` terms in total, a term with document frequency ``df`` has
    weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document with ``n`` terms has the length normalization factor
    ``m = 100 - b + (b * n * N) div L``, and a term that occurs in it ``tf`` times contributes
    ``(10**9 * tf) div (1000 * tf + k1 * m)`` times its weight.

    Attributes:
        hits: Maximum number of documents to return per query.
        k1: Term frequency saturation, in tenths. Higher values saturate more slowly.
        b: Strength of document length normalization, in percent.
        block_bytes: Bytes of query text per block, excluding its last query. A block's terms are broadcast.
        tree_rows: Maximum number of documents per tree.
        leaf_rows: Maximum number of documents per leaf.
    """

    hits: int = 10
    k1: int = 8
    b: int = 90
    block_bytes: int = 4 << 20
    tree_rows: int = 4096
    leaf_rows: int = 16

    def __post_init__(self) -> None:
        if min(self.hits, self.block_bytes, self.tree_rows, self.leaf_rows - 1) < 1:
            raise ValueError(
                "All sizes must be positive, and a leaf needs room for two documents"
            )
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    ranking: Ranking = Ranking(),
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return the top documents for each query by BM25 score.

    A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased, and query terms are
    deduplicated. Null and empty texts have no terms, and long texts are not truncated. Only positive scores count as
    hits, so a query may have few or none, and the result is empty if either input is. Ties are broken by ascending id,
    nulls last. Duplicate rows are treated as separate documents or queries. Other columns are not read.

    Returns:
        One row per hit: the query id, ``rank`` (1-based), the document id and ``score``.
    """
    queries_df = _assign_query_blocks(
        queries.select(
            col(query_id).alias("query_id"), sanitize_text(text).alias("text")
        ),
        ranking,
    )
    texts = documents.select(col(doc_id).alias("id"), sanitize_text(text).alias("text"))
    blocks = [row.block for row in queries_df.select("block").distinct().collect()] or [
        0
    ]
    hits = union_all(
        _search_block(texts, queries_df.filter(col("block") == block), ranking)
        for block in blocks
    )
    result_df = hits.join(queries_df.select("query", "query_id"), "query")
    return result_df.select("query_id", "rank", "id", "score").toDF(
        query_id, "rank", doc_id, "score"
    )


def split_terms(texts: pa.Array) -> WordBatch:
    """Tokenize a batch of texts into terms."""
    data, offsets = get_byte_buffers(texts)
    return WordBatch(array_from_bytes(TERM_BYTE_TABLE[data], offsets))


def count_terms(terms: WordBatch, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    columns = pc.index_in(terms.strings, vocabulary).fill_null(-1).to_numpy()
    row_keys = np.arange(len(terms.bounds)) << 32
    keys, counts = np.unique(
        (np.repeat(row_keys[:-1], terms.counts) + columns)[columns >= 0],
        return_counts=True,
    )
    return SparseRows(
        np.searchsorted(keys, row_keys), keys.astype(np.int32), counts.astype(np.int32)
    )


class Scorer:
    """Converts term counts into BM25 query and document vectors using corpus statistics."""

    def __init__(
        self, ranking: Ranking, documents: int, length: int, holders: np.ndarray
    ) -> None:
        self._ranking = ranking
        self._documents = documents
        self._length = length
        idfs = (
            math.log((2 * documents + 2) / (2 * doc_freq + 1))
            for doc_freq in holders.tolist()
        )
        self._weights = np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def queries(self, counts: SparseRows) -> SparseRows:
        """Build IDF-weighted query vectors."""
        return SparseRows(counts.offsets, counts.columns, self._weights[counts.columns])

    def tree(self, counts: SparseRows, lengths: np.ndarray) -> BallTree:
        """Build a ball tree over the document vectors."""
        k1 = self._ranking.k1
        b = self._ranking.b
        term_freqs = counts.values.astype(np.int64)
        length_norms = np.array(
            [
                100 - b + b * length * self._documents // self._length
                for length in lengths.tolist()
            ]
        )
        saturated = (
            10**9
            * term_freqs
            // (1000 * term_freqs + k1 * counts.per_cell(length_norms))
        )
        vectors = SparseRows(counts.offsets, counts.columns.astype(np.intp), saturated)
        return BallTree(vectors, len(self._weights), self._ranking.leaf_rows)


def _assign_query_blocks(queries: DataFrame, ranking: Ranking) -> DataFrame:
    """Assign each query a surrogate key, ``query``, and a ``block`` based on the starting byte offset of its text."""
    indexed_df = stage(
        queries.withColumns(
            {"query": monotonically_increasing_id(), "whole": lit(True)}
        )
    )
    ordered_groups = OrderedGroups(
        sample_split_points(indexed_df), ["whole"], ["query"]
    )
    query_bytes = octet_length("text") + 1
    cumulative_df = ordered_groups.scan(
        indexed_df, cheap_to_reread=True, end=RunningSum(query_bytes)
    )
    return stage(
        cumulative_df.withColumn(
            "block", floor((col("end") - query_bytes) / ranking.block_bytes)
        )
    )


def _search_block(texts: DataFrame, block_df: DataFrame, ranking: Ranking) -> DataFrame:
    """Return the ranked hits for one block of queries."""
    spark = texts.sparkSession
    queries = block_df.select("query", "text").toArrow()
    terms = split_terms(queries["text"].combine_chunks())
    vocabulary = terms.strings.unique()
    query_counts = count_terms(terms, vocabulary)

    get_vocabulary = cache_per_worker(spark, pa.array, vocabulary)
    schema = "length long, terms array<int>, counts array<int>"
    counts = map_texts(
        lambda: partial(_build_term_count_array, get_vocabulary()), schema, col("text")
    )
    term_counts_df = stage(
        texts.select("id", counts.alias("counts")).select("id", "counts.*")
    )

    get_scorer = cache_per_worker(
        spark,
        partial(Scorer, ranking),
        *_compute_corpus_stats(term_counts_df, len(vocabulary)),
    )
    get_query_counts = cache_per_worker(
        spark,
        SparseRows,
        query_counts.offsets,
        query_counts.columns,
        query_counts.values,
    )
    search = partial(
        _search_partition,
        ranking,
        get_scorer,
        get_query_counts,
        queries["query"].to_numpy(),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    hits = term_counts_df.filter(size("terms") > 0).mapInArrow(
        search, f"query long, id {id_type}, score long"
    )
    merged_df = _rank_hits(
        hits.withColumn("merge", floor(spark_partition_id() / TASKS_PER_MERGE)),
        ranking,
        "merge",
    )
    return stage(_rank_hits(merged_df, ranking).drop("merge"))


def _build_term_count_array(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    counts = count_terms(terms, vocabulary)
    columns, values = (
        make_list_array(array, counts.offsets)
        for array in (counts.columns, counts.values)
    )
    return make_struct_array(length=terms.counts, terms=columns, counts=values)


def _compute_corpus_stats(
    term_counts_df: DataFrame, vocab_size: int
) -> tuple[int, int, np.ndarray]:
    """Return the number of documents with terms, their total length, and each block term's document frequency."""
    num_docs, total_length = term_counts_df.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    doc_freq_table = (
        term_counts_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return num_docs, total_length or 0, doc_freqs


def _search_partition(
    ranking: Ranking,
    scorer: Callable[[], Scorer],
    wanted: Callable[[], SparseRows],
    numbers: np.ndarray,
    batches: Batches,
) -> Batches:
    """Yield the top-k documents for each query within one partition."""
    queries = scorer().queries(wanted())
    top_scores = np.zeros((len(numbers), ranking.hits), np.int64)
    top_hits = []
    for batch in _split_batches_for_trees(batches, ranking.tree_rows):
        offsets = sizes_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
        counts = SparseRows(
            offsets,
            batch["terms"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
        tree = scorer().tree(counts, batch["length"].to_numpy())
        for start in range(0, len(numbers), QUERIES_PER_SEARCH):
            query_slice = slice(start, start + QUERIES_PER_SEARCH)
            results = tree.search(
                queries.take(np.arange(len(numbers))[query_slice]),
                top_scores[query_slice],
            )
            query_idx, doc_idx, scores = map(np.concatenate, zip(*results, strict=True))
            hits = pa.record_batch(
                {
                    "query": numbers[query_slice][query_idx],
                    "id": batch["id"].take(doc_idx),
                    "score": scores,
                }
            )
            top_hits.append(_select_top_hits(hits, ranking.hits))
        top_hits = [_select_top_hits(pa.concat_batches(top_hits), ranking.hits)]
    yield from top_hits


def _split_batches_for_trees(batches: Batches, max_rows: int) -> Batches:
    for batch in batches:
        offsets = sizes_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
        start = 0
        while start < len(batch):
            end = min(
                start + max_rows,
                int(np.searchsorted(offsets, offsets[start] + MAX_TREE_NONZEROS)),
            )
            yield batch[start:end]
            start = end


def _select_top_hits(hits: pa.RecordBatch, top_k: int) -> pa.RecordBatch:
    hits = hits.sort_by(
        [("query", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    queries = hits["query"].to_numpy()
    return hits.filter(
        np.arange(len(queries)) - np.searchsorted(queries, queries) < top_k
    )


def _rank_hits(hits: DataFrame, ranking: Ranking, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("query", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= ranking.hits
    )
