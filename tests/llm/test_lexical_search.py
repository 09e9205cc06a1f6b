"""Test ranked search against brute-force scoring, and the ball tree against dense inner products."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalk.llm.ball_tree import BallTree, SparseRows
from crosswalk.llm.lexical_search import Ranking, search_documents
from crosswalk.llm.queries import benchmark_matches
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import assert_same_rows, run_reference_sql


def extract_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(texts, ids, queries, query_ids, config):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in zip(ids, texts)
        if extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(t for _, counts in doc_term_counts for t in counts)

    def compute_bm25_score(counts, query_terms):
        length_norm = (
            100
            - config.b
            + config.b * counts.total() * len(doc_term_counts) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + config.k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    hits = Counter()
    for query_id, text in zip(query_ids, queries):
        query_terms = set(extract_terms(text))
        scored_docs = [
            (-compute_bm25_score(counts, query_terms), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        ]
        top_docs = sorted(row for row in scored_docs if row[0])[: config.hits]
        hits.update(
            (query_id, rank, doc_id, -negated_score)
            for rank, (negated_score, _, doc_id) in enumerate(top_docs, 1)
        )
    return hits


def search(spark, texts, queries, config=Ranking(), ids=None, query_ids=None):
    conflicting_columns = ["id", "query", "score", "rank", "terms", "block"]
    queries_df = documents(
        spark, queries, query_ids, conflicting_columns
    ).withColumnRenamed("doc_id", "item_id")
    actual = search_documents(
        documents(spark, texts, ids, [*conflicting_columns, "item_id"]),
        queries_df,
        config,
    ).collect()
    expected = reference_search(
        texts,
        ids or range(len(texts)),
        queries,
        query_ids or range(len(queries)),
        config,
    )
    assert Counter(map(tuple, actual)) == expected
    return sorted(map(tuple, actual), key=repr)


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)),
        columns,
        matrix[rows, columns],
    )


def assert_top_k_matches_brute_force(points, queries, k, leaf_rows):
    tree = BallTree(to_sparse_rows(points), points.shape[1], leaf_rows)
    products = queries @ points.T
    batches = tree.search(
        to_sparse_rows(queries), np.zeros((len(queries), k), np.int64)
    )
    actual = {
        (query, row): product
        for batch in batches
        for query, row, product in zip(*batch)
    }
    assert all(products[pair] == product for pair, product in actual.items())
    thresholds = np.maximum(np.sort(products)[:, -min(k, len(points))], 1)
    assert set(zip(*np.nonzero(products >= thresholds[:, None]))) <= actual.keys()
    return tree


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 70),
    st.integers(1, 9),
    st.sampled_from([2, 10**6]),
    st.integers(2, 5),
)
def test_ball_tree_finds_top_k_inner_products_including_ties(
    seed, num_points, dimensions, upper_bound, leaf_rows
):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(1, upper_bound, (n, dimensions))
        * (rng.random((n, dimensions)) < 0.5)
        for n in (num_points, 6)
    )
    assert_top_k_matches_brute_force(points, queries, 3, leaf_rows)


def test_ball_tree_prunes_when_all_rows_share_query_columns():
    rng = np.random.default_rng(0)
    topics = rng.integers(1, 1000, (16, 20))
    points = topics[rng.integers(0, 16, 2048)] + rng.integers(0, 20, (2048, 20))
    tree = assert_top_k_matches_brute_force(points, topics, 10, 16)
    assert tree.scored < 0.3 * len(points) * len(topics)


def test_score_matches_manual_calculation(spark):
    # With 2 indexed documents and 4 terms in total, "cat" has IDF floor(1000 ln 2) = 693. The first document's length norm is 10 + 540 // 4 = 145.
    assert search(spark, ["Cat, cat dog", "dog", "?!"], ["CAT cat bird"]) == [
        (0, 1, 0, 693 * (2 * 10**9 // 3160))
    ]


@pytest.mark.parametrize(
    "ranking",
    [Ranking(), Ranking(4, k1=12, b=75, block_bytes=150, tree_rows=23, leaf_rows=2)],
)
def test_handles_edge_case_and_long_texts_ties_null_ids_and_duplicates(spark, ranking):
    texts = [generate_text(seed, 5 + seed % 40, vocabulary=60) for seed in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["w1 w2 twin"] * 30,
        generate_text("long", 200_000) + " needle",
        "ünïcödé οδος a_b",
    ]
    ids = [*range(len(texts) - 6, 0, -1), 7, 7, None, None, -1, 2**40]
    queries = [
        *(generate_text(-seed, 6, vocabulary=70) for seed in range(1, 6)),
        *EDGE_CASE_TEXTS,
        "twin",
        "twin",
        "needle b",
        "zzz",
    ]
    search(
        spark,
        texts,
        queries,
        ranking,
        ids,
        [*range(len(queries) - 4), 50, 50, None, None],
    )


def test_null_id_ranks_last_on_tied_scores(spark):
    hits = search(spark, ["a", "a", "a", "b"], ["a"], ids=[None, 9, 2, 1])
    assert [doc_id for _, _, doc_id, _ in hits] == [2, 9, None]


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), (["a"], []), ([None, "..."], ["a", None])]
)
def test_empty_tables_and_tables_without_terms(spark, texts, queries):
    assert search(spark, texts, queries) == []


def test_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        benchmark_matches(spark, sample), run_reference_sql(sample, "benchmark_matches")
    )
