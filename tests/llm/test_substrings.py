"""Tests for seed-and-extend substring deduplication, checked against brute-force n-gram counting."""

import random
from collections import Counter

import pytest

from crosswalk.llm.queries import repeated_passages
from crosswalk.llm.substrings import RepeatSearch, remove_repeats
from crosswalk.specs import build_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
    collect_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, run_sql


def find_duplicate_positions(texts, ngram_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(split_words(text)))
    starts_by_doc = [
        [
            start
            for start, ngram in enumerate(get_ngrams(split_words(text)))
            if counts[ngram] > 1
        ]
        for text in texts
    ]
    return [
        {start + offset for start in starts for offset in range(ngram_size)}
        for starts in starts_by_doc
    ]


def assert_matches_reference(spark, texts, config):
    actual = collect_rows(remove_repeats(documents(spark, texts), config))
    assert len(actual) == len(texts)
    expected = find_duplicate_positions(texts, config.min_words)
    for row in actual:
        words, removed_positions = (
            split_words(texts[row["doc_id"]]),
            expected[row["doc_id"]],
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert {
            position
            for span in row["repeats"]
            for position in range(span["start"], span["end"])
        } == removed_positions
        assert all(span["end"] not in removed_positions for span in row["repeats"])


@pytest.mark.parametrize(
    "search",
    [RepeatSearch(12, 3, 10**6), RepeatSearch(12, 5, 40), RepeatSearch(12, 12, 1)],
)
def test_handles_two_word_vocabulary_with_many_partial_matches(spark, search):
    assert_matches_reference(
        spark,
        [generate_text(seed, seed % 70, vocabulary=2) for seed in range(140)],
        search,
    )


def test_handles_frequent_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 80).split()
    excerpts = [
        " ".join(passage[rng.randrange(30) : rng.randrange(45, 81)]) for _ in range(300)
    ]
    texts = [
        f"{generate_text(seed, seed % 9)} {excerpt} {generate_text(-seed - 1000, seed % 7)}"
        for seed, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_random_words(generate_text("base", 300), seed, 6) for seed in range(5)
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d e " * 500,
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 250_000)} {generate_text('base', 50)}",
    ]
    assert_matches_reference(spark, texts, RepeatSearch())


def test_removes_35_word_repeats_and_keeps_34_word_repeats(spark):
    at_threshold = generate_text(1, 35)
    below_threshold = generate_text(2, 34)
    texts = [
        f"A\n\n{at_threshold}  B\tC",
        at_threshold.replace(" ", "\n"),
        f"D {below_threshold} E",
        f"F {below_threshold} G",
    ]
    actual = collect_rows(remove_repeats(documents(spark, texts)).orderBy("doc_id"))
    assert [row["text"] for row in actual] == ["A\n\nB\tC", "", *texts[2:]]


@pytest.mark.parametrize("crowd", [1, 100])
def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, crowd):
    texts = [
        generate_text(1, 40),
        generate_text(1, 40),
        generate_text(2, 40),
        generate_text(3, 40),
        None,
    ]
    docs_df = documents(
        spark,
        texts,
        [5, 5, 5, None, None],
        clashing=["id", "hash", "row", "seeds", "n_words"],
    )
    actual = collect_rows(remove_repeats(docs_df, RepeatSearch(crowd=crowd)))
    assert Counter(row["text"] for row in actual) == Counter(["", "", *texts[2:]])
    assert all(row["hash"] == "hash" and row["row"] == "row" for row in actual)


def test_empty_table(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []


def test_filtering_result_evaluates_udf_once(spark):
    filtered_df = remove_repeats(documents(spark, [generate_text(1, 40)])).filter(
        "n_removed < n_words"
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_sample_matches_sql_spec_and_shuffles_texts_once(spark, sample, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = repeated_passages(spark, sample)
    plan = get_executed_plan(result_df)
    assert plan.count("ReusedExchange") == 2
    assert_same_rows(result_df, run_sql(sample, build_spec_sql("repeated_passages")))
