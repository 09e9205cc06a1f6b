"""Tests comparing suffix deduplication with a brute-force reference, and the radix sort with Python's sort."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalk.llm import suffix_dedup
from crosswalk.llm.queries import repeated_bytes
from crosswalk.llm.suffix_dedup import SuffixSort, remove_later_repeats
from crosswalk.llm.suffixes import compute_signature_runs, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
    collect_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"a" * 9, b"abcab"]), max_size=30
).map(b"".join)


def reference_dedup(texts, window_size):
    """Yield each text's byte count, removed byte count, removed spans and kept bytes. Texts must be in ID order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removed_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield {
            "n_bytes": len(data),
            "n_removed": sum(removed_mask),
            "spans": spans,
            "kept_bytes": kept_bytes,
        }


def assert_matches_reference(spark, texts, config):
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    result_df = remove_later_repeats(
        documents(spark, [texts[doc_id] for doc_id in ids], ids), config
    )
    sorted_rows = sorted(
        collect_rows(result_df.drop("text")), key=lambda row: row.pop("doc_id")
    )
    assert sorted_rows == list(reference_dedup(texts, config.min_bytes))


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.integers(1, 27), st.integers(1, 200))
def test_radix_sort_is_stable_and_groups_by_window(data, window_size, bucket_size):
    starts = np.arange(max(0, len(data) - window_size + 1))
    keys = [
        (start // bucket_size, data[start : start + window_size]) for start in starts
    ]
    order, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts // bucket_size, window_size
    )
    assert order.tolist() == sorted(starts.tolist(), key=keys.__getitem__)
    assert is_group_start.tolist() == [
        i == 0 or keys[order[i]] != keys[order[i - 1]] for i in starts
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 12), st.integers(0, 12))
def test_equal_windows_have_same_signature_and_distinct_runs(
    texts, phrase_bytes, extra_bytes
):
    window_size = phrase_bytes + extra_bytes
    occurrences_by_window = {}
    runs = compute_signature_runs(
        pa.array(texts, pa.binary()), window_size, phrase_bytes
    )
    for run_index, (text_index, run_start, run_length, signature) in enumerate(
        zip(*runs)
    ):
        for start in range(run_start, run_start + run_length):
            occurrences_by_window.setdefault(
                texts[text_index][start : start + window_size], []
            ).append((run_index, signature))
    assert sum(map(len, occurrences_by_window.values())) == sum(
        max(0, len(text) - window_size + 1) for text in texts
    )
    for window, occurrences in occurrences_by_window.items():
        assert (
            len(window) == window_size
            and len(dict(occurrences)) == len(occurrences)
            and len(set(dict(occurrences).values())) == 1
        )


@pytest.mark.parametrize("crowd", [0, 25, 10**6])
def test_handles_small_alphabet_with_buckets_spanning_batches(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 300)
    rng = random.Random(crowd)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_reference(spark, texts, SuffixSort(11, phrase_bytes=4, crowd=crowd))


def test_handles_frequent_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = [
        generate_text(seed, seed % 9)
        + passage[rng.randrange(99) : rng.randrange(190, 350)]
        for seed in range(300)
    ]
    texts += [
        replace_random_words(generate_text("base", 300), seed, 6) for seed in range(5)
    ]
    texts += [
        "a" * 100,
        "b" * 101,
        "漢字 " * 9000,
        *EDGE_CASE_TEXTS * 2,
        f"{generate_text('long', 250_000)} {generate_text('base', 50)}",
    ]
    assert_matches_reference(spark, texts, SuffixSort(crowd=50))


def test_removes_later_100_byte_repeat_without_crossing_document_boundaries(spark):
    at_threshold, below_threshold, split_text = (
        generate_text(seed, 40)[:size] for seed, size in enumerate([100, 99, 120])
    )
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        split_text[:60],
        split_text[60:],
        split_text,
    ]
    actual = collect_rows(
        remove_later_repeats(documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["kept_bytes"].decode() for row in actual] == [
        texts[0],
        "CD",
        *texts[2:],
    ]


@pytest.mark.parametrize(
    ("whole", "kept"), [(False, b"\xc2\xa8"), (True, "©è".encode())]
)
def test_match_can_start_and_end_inside_multibyte_character(spark, whole, kept):
    result_df = remove_later_repeats(
        documents(spark, ["éabcé", "©abcè"]), SuffixSort(4, whole, phrase_bytes=2)
    )
    assert result_df.filter("doc_id = 1").first().kept_bytes == kept


@pytest.mark.parametrize("crowd", [0, 1000])
def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, crowd):
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, f"<{text_c}", f">{text_c}", None]
    ids = [5, 5, 6, None, 2**62, 8, 8, None]
    docs_df = documents(
        spark, texts, ids, clashing=["id", "key", "row", "buckets", "spans"]
    )
    actual = collect_rows(remove_later_repeats(docs_df, SuffixSort(crowd=crowd)))
    removed_counts = {
        doc_id: sorted(row["n_removed"] for row in actual if row["doc_id"] == doc_id)
        for doc_id in ids
    }
    assert removed_counts == {
        5: [0, 0],
        6: [len(text_a)],
        2**62: [0],
        None: [0, len(text_b)],
        8: [0, len(text_c)],
    }
    assert all(
        row["key"] == "key" and row["row"] == "row" and row["spans"] != "spans"
        for row in actual
    )


def test_empty_table(spark):
    assert collect_rows(remove_later_repeats(documents(spark, []))) == []


def test_sample_matches_reference_and_shuffles_texts_once(spark, sample, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    result_df = repeated_bytes(spark, sample)
    assert get_executed_plan(result_df).count("ReusedExchange") == 1
    expected = [
        (
            doc_id,
            deduped["n_bytes"],
            deduped["n_removed"],
            len(deduped["spans"]),
            hashlib.sha256(deduped["kept_bytes"]).hexdigest(),
        )
        for doc_id, deduped in zip(
            table["doc_id"].to_pylist(), reference_dedup(table["text"].to_pylist(), 100)
        )
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
