"""Test the attention model's probabilities and gradients, the unigram baseline, and trained model quality."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crosswalk.llm import lm_scoring
from crosswalk.llm.attention import Architecture, Model
from crosswalk.llm.batches import sizes_to_offsets
from crosswalk.llm.bigrams import adjacent_pairs
from crosswalk.llm.lm_scoring import TrainingConfig, score_documents
from crosswalk.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    RANKS_FILE,
    language_model_scores,
)
from crosswalk.llm.vocabulary import (
    parse_ranks,
    read_tokenizer_file,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows,
    split_words,
)

TINY_ARCHITECTURE = Architecture(
    context=6,
    stride=4,
    width=4,
    hidden=5,
    classes=3,
    embeddings=8,
    direct=4,
    batch_windows=3,
)


@pytest.fixture
def model():
    model = Model(
        TINY_ARCHITECTURE,
        np.array([50, 20, 9, 9, 3, 1, 0, 0, 0, 5]),
        np.arange(10) % 2 == 0,
    )
    model.flat = np.random.default_rng(0).normal(0, 0.6, len(model.flat))
    model.connect(np.random.default_rng(0).poisson(1, (model.symbols.max() + 1,) * 2))
    return model


def next_token_probabilities(model, context):
    """Compute the next-token distribution for a single context, without batching."""
    weights = TINY_ARCHITECTURE.unpack(model.flat)
    prev_symbol = model.symbols[context[-1]]
    inputs = weights["embedding"][model._row[context]]
    attention = np.exp(
        inputs @ weights["query"] @ inputs[-1]
        + weights["distance_bias"][: len(context)][::-1]
    )
    hidden = weights["hidden"] @ np.append(
        inputs[-1], attention @ inputs / attention.sum()
    )
    odds = (
        np.exp(weights["output"] @ np.append(np.maximum(hidden, 0), 1))
        * model._direct_odds[prev_symbol]
    )
    log_within_class = (
        model.log_within_class[prev_symbol, model.symbols] + model._log_within_symbol
    )
    return (odds / odds.sum())[model._class] * np.exp(log_within_class)


def test_batched_windows_score_each_token_once_from_preceding_tokens_in_same_document(
    model,
):
    sequences = [
        np.random.default_rng(size).integers(9, size=size)
        for size in [0, 1, 3, 4, 5, 8, 31]
    ]
    expected = []
    for sequence in sequences:
        padded = [model.end_id] * 3 + [*sequence, model.end_id]
        distributions = [
            next_token_probabilities(model, padded[pos // 4 * 4 : pos + 3])
            for pos in range(len(sequence) + 1)
        ]
        assert np.sum(distributions, axis=1) == pytest.approx(1)
        expected.append(
            sum(
                math.log10(probs[target])
                for probs, target in zip(distributions, padded[3:], strict=True)
            )
        )
    actual = model.log10_probabilities(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    ids = np.random.default_rng(1).integers(9, size=19)
    offsets = np.array([0, 5, 19])
    windows, starts, valid_targets = model._windows(ids, offsets)
    gradient = model.gradient(
        TINY_ARCHITECTURE.unpack(model.flat), windows[starts], valid_targets
    )
    initial_weights = model.flat

    def compute_loss(delta):
        model.flat = initial_weights + delta
        return -model.log10_probabilities(ids, offsets).sum() * math.log(10) / 21

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in np.eye(len(initial_weights)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("frequent_share", [lm_scoring.FREQUENT_SHARE, 0.0002])
def test_unigram_baseline_counts_all_words_in_edge_case_long_and_duplicate_texts(
    spark, monkeypatch, frequent_share
):
    monkeypatch.setattr(lm_scoring, "FREQUENT_SHARE", frequent_share)
    texts = [
        *EDGE_CASE_TEXTS,
        *reversed(EDGE_CASE_TEXTS),
        "Twice É",
        "twice é",
        "x" * 500,
        generate_text(1, 60_000),
        generate_text(2, 200),
        "new",
    ]
    texts, ids = [*texts, "no id", "no id"], [*range(len(texts)), None, None]
    documents_df = documents(
        spark, texts, ids, clashing=["id", "held_out", "ids", "score"]
    )
    actual = collect_rows(
        score_documents(
            documents_df, resolve_tokenizer_path(RANKS_FILE), col("doc_id") % 4 == 1
        )
    )

    tokens = [
        [
            *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
            None,
        ]
        for text in texts
    ]
    counts = Counter(
        token
        for doc_id, doc_tokens in zip(ids, tokens)
        if doc_id is None or doc_id % 4 != 1
        for token in doc_tokens
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(ids)
    for row in actual:
        doc_tokens = tokens[ids.index(row["doc_id"])]
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(baseline_score),
        )
        assert -math.inf < row["score"] < 0


def test_learns_word_order_across_shards_without_held_out_leakage(spark):
    days = "monday tuesday wednesday thursday friday saturday sunday".split() * 20
    rng = random.Random(0)
    ordered = [" ".join(days[i % 7 :][: 60 + i % 50]) for i in range(600)]
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in ordered[:20]
    ]

    def compute_scores(df):
        config = TrainingConfig(Architecture(batch_windows=16), shard_tokens=20_000)
        scored_df = score_documents(
            df, resolve_tokenizer_path(RANKS_FILE), col("doc_id") >= 600, config
        )
        return [
            row["score"]
            for row in sorted(collect_rows(scored_df), key=lambda row: row["doc_id"])
        ]

    scores = compute_scores(documents(spark, ordered + ordered[:20] + shuffled))
    assert all(
        2 * ordered_score > shuffled_score
        for ordered_score, shuffled_score in zip(
            scores[600:620], scores[620:], strict=True
        )
    )
    assert compute_scores(documents(spark, ordered).repartition(2)) == pytest.approx(
        scores[:600], rel=1e-3
    )


def test_token_distribution_is_uniform_without_training_rows(spark):
    (row,) = collect_rows(
        score_documents(
            documents(spark, ["the cat"]), resolve_tokenizer_path(RANKS_FILE), lit(True)
        )
    )
    assert (row["n_known"], row["base_score"], row["perplexity"]) == (
        0,
        0,
        pytest.approx(50257, rel=1e-4),
    )
    assert (
        collect_rows(
            score_documents(
                documents(spark, []), resolve_tokenizer_path(RANKS_FILE), lit(False)
            )
        )
        == []
    )


@pytest.fixture(scope="module")
def sample_ids(sample):
    """Return the BPE ranks and the training and held-out token IDs, with an end token after each document."""
    ranks = parse_ranks(
        read_tokenizer_file(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    )
    encoding = tiktoken.Encoding(
        "test",
        pat_str=lm_scoring.WORD_PIECE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    table = pq.read_table(f"{sample}/documents.parquet")
    ids_by_split = {False: [], True: []}
    for doc_id, text in zip(
        table["doc_id"].to_pylist(),
        pc.ascii_lower(table["text"]).to_pylist(),
        strict=True,
    ):
        normalised_text = "".join(f" {word}" for word in split_words(text))
        ids_by_split[zlib.crc32(str(doc_id).encode()) % 7 == 2] += [
            *encoding.encode_ordinary(normalised_text),
            encoding.n_vocab,
        ]
    return ranks, ids_by_split[False], ids_by_split[True]


def test_sample_held_out_perplexity_beats_unigram_and_bigram_baselines(
    spark, sample, sample_ids
):
    _, train_ids, held_out_ids = sample_ids
    unigram_counts = np.bincount(train_ids) + 1
    bigram_counts = Counter(pairwise(train_ids))
    unigram_probs = unigram_counts / unigram_counts.sum()
    successor_counts = Counter(first for first, _ in bigram_counts)
    bigram_probs = [
        (
            max(bigram_counts[a, b] - 0.75, 0)
            + (0.75 * successor_counts[a] + 1) * unigram_probs[b]
        )
        / unigram_counts[a]
        for a, b in pairwise(held_out_ids)
    ]
    unigram_perplexity, bigram_perplexity = (
        math.exp(-np.log(probs).mean())
        for probs in (unigram_probs[held_out_ids], bigram_probs)
    )

    held_out_df = language_model_scores(spark, sample).filter("held_out")
    total_score, num_subwords = held_out_df.agg(
        F.sum("score"), F.sum("n_subwords")
    ).first()
    assert num_subwords == len(held_out_ids)
    assert 10 ** (-total_score / num_subwords) < min(
        unigram_perplexity / 4, 0.9 * bigram_perplexity
    )


def test_disabling_attention_increases_perplexity(sample_ids):
    ranks, *splits = sample_ids
    counts = np.bincount(splits[0])
    is_word_start = np.isin(
        np.arange(len(counts)),
        [rank for token, rank in ranks.items() if token.startswith(b" ")],
    )

    def to_ids_and_offsets(ids):
        end_positions = np.flatnonzero(np.array(ids) == len(counts) - 1)
        return np.delete(ids, end_positions), np.append(
            0, end_positions - np.arange(len(end_positions))
        )

    def compute_perplexity(max_distance):
        model = Model(Architecture(), counts, is_word_start)
        model._causal_mask &= model._distance <= max_distance
        num_symbols = model.symbols.max() + 1
        train_data = to_ids_and_offsets(splits[0])
        model.connect(
            np.bincount(
                adjacent_pairs(model.symbols, *train_data), minlength=num_symbols**2
            ).reshape(num_symbols, num_symbols)
        )
        model.train(*train_data, (0.02, 0.002), 0)
        return 10 ** (
            -model.log10_probabilities(*to_ids_and_offsets(splits[1])).sum()
            / len(splits[1])
        )

    assert compute_perplexity(max_distance=math.inf) < 0.9 * compute_perplexity(
        max_distance=0
    )
