"""Test ProbMinHash and near-duplicate clustering against exact probability Jaccard similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalk.llm import minhash
from crosswalk.llm.minhash import Similarity, drop_near_duplicates, find_near_duplicates
from crosswalk.llm.queries import near_duplicate_classes
from crosswalk.llm.shingles import Shingles, Sketches
from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
    collect_rows,
    split_words,
)


def weighted_shingles(text, width=5):
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        frequency
        / sum(count * max(c / a, d / b) for (c, d), count in weight_pair_counts.items())
        for (a, b), frequency in weight_pair_counts.items()
        if a and b
    )


def brute_force_clusters(texts):
    weights = [weighted_shingles(text) for text in texts]
    shingle_hashes = [set(map(hash, shingles)) for shingles in weights]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not shingle_hashes[a].isdisjoint(shingle_hashes[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    return reference_connected_components(len(texts), edges)


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from("abC"), max_size=30).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_similarity_is_exact_and_within_upper_bound(texts):
    shingles = Shingles(pa.array(texts), 2)
    expected = probability_jaccard(*(weighted_shingles(text, 2) for text in texts))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.may_reach(expected - 1e-9)[0, 1] == (expected > 0)
    if expected:
        assert Sketches(shingles.sketches(np.array([1, 1]))).partners(
            0, 1, expected - 1e-9
        ).tolist() == [1]


@pytest.mark.parametrize(
    "pair",
    [
        (generate_text(1, 400), replace_random_words(generate_text(1, 400), 1, 40)),
        ("a a a a a a a b c", "a b b b c d"),
        ("a", "a b"),
    ],
)
def test_signature_match_rate_approximates_similarity(pair):
    shingles = Shingles(pa.array(pair), 1)
    left_signature, right_signature = shingles.signatures(4096)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        shingles.similarity(0, 1), abs=0.03
    )
    assert np.array_equal(
        right_signature, Shingles(pa.array([pair[1], ""]), 1).signatures(4096)[0]
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(block_texts=8)],
    ids=["one block", "many blocks"],
)
def test_clusters_match_brute_force(spark, similarity):
    passage = generate_text("passage", 70)
    base_text = generate_text("base", 150)
    texts = [f"{passage} {generate_text(seed, 8 + seed % 30)}" for seed in range(80)]
    texts += [replace_random_words(texts[seed], seed, 1) for seed in range(20, 30)]
    texts += [replace_random_words(base_text, seed, seed % 6) for seed in range(70)]
    texts += [
        replace_random_words(replace_random_words(base_text, seed, seed % 6), -seed, 1)
        for seed in range(70)
        if seed % 6 > 3
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    actual = collect_rows(
        find_near_duplicates(documents(spark, texts), similarity).orderBy("doc_id")
    )
    expected = brute_force_clusters(texts)
    assert [row["class_id"] for row in actual] == expected
    assert [row["class_size"] for row in actual] == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert [row["doc_id"] for row in actual if row["kept"]] == sorted(set(expected))


@pytest.fixture
def moved(monkeypatch):
    """Record the number of texts passed to each verification step."""
    original_verify, counts = minhash._verify, []

    def count_and_verify(members, *args):
        counts.append(members.count())
        return original_verify(members, *args)

    monkeypatch.setattr(minhash, "_verify", count_and_verify)
    return counts


def test_template_variants_avoid_all_pairs_comparison(spark, moved):
    # Edits within a variant are at least five words apart, and any two variants share at most one edit position.
    template = generate_text("template", 350).split()
    slots = range(17)
    edits = [
        {5 + 5 * (17 * n + (a + b * n) % 17) for n in range(4)}
        for a in slots
        for b in slots
    ]
    texts = [
        " ".join(
            f"{variant}x{pos}" if pos in positions else word
            for pos, word in enumerate(template)
        )
        for variant, positions in enumerate(edits)
    ]
    texts += [replace_random_words(text, 0, 1) for text in texts[:5]]
    result_df = find_near_duplicates(
        documents(spark, texts), Similarity(0.87, block_texts=10)
    ).orderBy("doc_id")
    assert [row["class_id"] for row in collect_rows(result_df)] == [
        *range(289),
        *range(5),
    ]
    assert sum(moved) < 2 * len(texts)


def test_sketches_prune_candidates_that_pass_rare_shingle_filter(spark, moved):
    # The last variant is similar enough to the template to be a candidate match for every other variant.
    template = generate_text("template", 400)
    texts = [replace_random_words(template, seed, 14) for seed in range(300)] + [
        replace_random_words(template, -1, 3)
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), Similarity(block_texts=10)
    ).orderBy("doc_id")
    assert [row["class_id"] for row in collect_rows(result_df)] == brute_force_clusters(
        texts
    )
    assert moved[1] > 200 and moved[2] < 30


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text(1, 44),
        generate_text(1, 54),
        generate_text(2, 44),
        generate_text(2, 55),
    ]
    actual = collect_rows(
        find_near_duplicates(documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["class_id"] for row in actual] == [0, 0, 2, 3]


@pytest.mark.parametrize("threshold", [0.02, 0.3, 0.5, 0.8, 0.95, 1])
def test_lsh_bands_derived_from_threshold_have_low_false_negative_rate(threshold):
    config = Similarity.at_least(threshold)
    assert (1 - threshold**config.band_size) ** config.bands <= 1e-4
    assert (config == Similarity()) == (threshold == 0.8)


def test_finds_all_pairs_at_low_threshold(spark):
    texts = [
        generate_text(seed, num_words) for seed in range(40) for num_words in (54, 104)
    ]
    actual = collect_rows(
        find_near_duplicates(documents(spark, texts), Similarity.at_least(0.5)).orderBy(
            "doc_id"
        )
    )
    assert [row["class_id"] for row in actual] == [
        doc_id // 2 * 2 for doc_id in range(80)
    ]


def test_deduplicates_edge_case_and_long_texts_with_conflicting_column_names(spark):
    long_text = generate_text("long", 250_000)
    texts = [
        None,
        "",
        "Two  words",
        "two\nWORDS",
        "twice",
        "twice",
        "same id",
        "no id",
        "twice",
    ]
    texts = [*texts, long_text, replace_random_words(long_text, 1, 9)]
    ids = [1, 2, 4, 3, 5, 5, 5, None, None, 6, 7]
    documents_df = documents(
        spark, texts, ids, clashing=["id", "key", "row", "digest", "node"]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(
        [
            (1, None),
            (3, "two\nWORDS"),
            (5, "twice"),
            (5, "same id"),
            (None, "no id"),
            (6, long_text),
        ]
    )


def test_assigns_cluster_to_every_edge_case_row(spark):
    texts = [None, "", " ", "twice", "twice", "TWICE", "no id"]
    ids = [1, 2, 3, 5, 5, None, None]
    result_df = find_near_duplicates(
        documents(
            spark, texts, ids, clashing=["id", "digest", "node", "class_id", "kept"]
        )
    )
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        *[(5, 5, 3, True)] * 2,
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [*expected, (None, 5, 3, False), (None, None, 1, True)]
    )


def test_empty_table(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_sample_clusters_match_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    expected = (
        table["doc_id"]
        .take(brute_force_clusters(table["text"].to_pylist()))
        .to_pylist()
    )
    assert [
        row["class_id"]
        for row in collect_rows(near_duplicate_classes(spark, sample).orderBy("doc_id"))
    ] == expected
