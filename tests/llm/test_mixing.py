"""Tests for source mixing: per-source targets, the block schedule and the output documents."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct, xxhash64

from crosswalk.llm import mixing
from crosswalk.llm.mixing import Recipe, golden_step, mix_sources
from crosswalk.llm.queries import source_mix
from crosswalk.operators import ordered
from tests.llm.corpus import documents, generate_text, collect_rows, split_words


def reference_token_targets(sizes, weight_cycle, budget, max_passes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[index % len(weight_cycle)]
        for index, name in enumerate(names)
    }
    capped_targets = {}
    while True:
        remaining_budget, remaining_weight = budget * sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        shares = {
            name: remaining_budget * weight / remaining_weight
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > max_passes * sizes[name]]
        if not over_cap:
            return capped_targets | shares
        for name in over_cap:
            capped_targets[name] = max_passes * sizes[name]
            del weights[name]


def test_sample_word_counts_match_source_targets(spark, sample):
    usage = collect_rows(source_mix(spark, sample))
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = reference_token_targets(sizes, (5, 2, 1), Fraction(3, 2), 2)
    assert sampled_words == {name: int(target) for name, target in targets.items()}
    for row in usage:
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["source_size"] == sizes[row["source"]]
        )
        assert row["taken"] <= 2 * row["size"]


def test_result_is_independent_of_slice_size_with_many_sources(spark, monkeypatch):
    sizes = {None: 9} | {f"site{i}": 1 + i * 7 % 40 for i in range(400)}
    docs_df = documents(
        spark,
        [generate_text(name, size) for name, size in sizes.items()],
        source=list(sizes),
    )
    config = Recipe((5, 2, 1), budget=1.5, max_passes=2, block_words=16)
    expected_blocks = collect_rows(
        mix_sources(docs_df, config).blocks.orderBy("slot", "position")
    )
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 10)
    sliced_mix = mix_sources(docs_df, config)
    assert (
        collect_rows(sliced_mix.blocks.orderBy("slot", "position")) == expected_blocks
    )
    targets = {row["source"]: row["target"] for row in collect_rows(sliced_mix.sources)}
    assert targets == pytest.approx(
        reference_token_targets(sizes, (5, 2, 1), Fraction(3, 2), 2)
    )


def test_blocks_are_full_and_evenly_interleaved_regardless_of_partitioning(spark):
    texts = [generate_text(seed, 5 + seed * 7 % 90) for seed in range(300)] + [
        generate_text(0, 5000)
    ]
    docs_df = documents(
        spark,
        texts,
        source=[["big", "big", "small", None][seed % 4] for seed in range(301)],
    )
    config = Recipe(
        {"big": 6, "small": 3, None: 1}, budget=1.2, max_passes=3, block_words=16
    )
    segments = collect_rows(
        mix_sources(docs_df, config).blocks.orderBy("slot", "position")
    )
    assert segments == collect_rows(
        mix_sources(docs_df.repartition(5), config).blocks.orderBy("slot", "position")
    )

    words_per_slot = Counter()
    source_by_slot = {}
    word_offsets = defaultdict(int)
    for segment in segments:
        assert segment["position"] == words_per_slot[segment["slot"]]
        assert (
            segment["first_word"] == word_offsets[segment["doc_id"], segment["epoch"]]
        )
        assert (
            source_by_slot.setdefault(segment["slot"], segment["source"])
            == segment["source"]
        )
        words_per_slot[segment["slot"]] += segment["n_words"]
        word_offsets[segment["doc_id"], segment["epoch"]] += segment["n_words"]
    assert (
        list(words_per_slot) == list(range(len(words_per_slot)))
        and sum(n_words != 16 for n_words in words_per_slot.values()) <= 3
    )
    for name, share in {"big": 0.6, "small": 0.3, None: 0.1}.items():
        assert (
            np.abs(
                np.cumsum(
                    [(source == name) - share for source in source_by_slot.values()]
                )
            ).max()
            < 4
        )


def reference_schedule(shuffled_by_source, sizes, quotas, block_words):
    """Compute the slot and position of each sampled word sequentially, keyed by document ID and epoch."""
    blocks = {}
    for source, doc_epochs in sorted(shuffled_by_source.items()):
        words = [
            doc_epoch for doc_epoch in doc_epochs for _ in range(sizes[doc_epoch[0]])
        ][: quotas[source]]
        blocks[source] = [
            words[start : start + block_words]
            for start in range(0, len(words), block_words)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    positions = defaultdict(list)
    for slot in range(len(block_sources)):
        for position, doc_epoch in enumerate(
            blocks[
                block_sources[
                    slot * golden_step(len(block_sources)) % len(block_sources)
                ]
            ].pop(0)
        ):
            positions[doc_epoch].append((slot, position))
    return positions


def test_schedule_matches_reference_and_depends_on_golden_step(spark, monkeypatch):
    sizes = [3 + i * 7 % 30 for i in range(90)]
    sources = ["a", "b", "c"] * 30
    docs_df = documents(
        spark,
        [generate_text(seed, size) for seed, size in enumerate(sizes)],
        source=sources,
    )
    config = Recipe((5, 2, 1), budget=1.5, max_passes=2, block_words=16)
    sort_key = xxhash64(
        struct("doc_id", "source", xxhash64("text")), "epoch", lit(config.seed)
    )
    shuffled_by_source = defaultdict(list)
    for row in (
        docs_df.selectExpr("*", "explode(array(0L, 1L)) AS epoch")
        .orderBy("epoch", sort_key)
        .collect()
    ):
        shuffled_by_source[row.source].append((row.doc_id, row.epoch))
    targets = reference_token_targets(
        {name: sum(sizes[i::3]) for i, name in enumerate("abc")},
        (5, 2, 1),
        Fraction(3, 2),
        2,
    )
    positions = reference_schedule(
        shuffled_by_source,
        sizes,
        {name: int(target) for name, target in targets.items()},
        16,
    )

    mix = mix_sources(docs_df, config)
    for row in collect_rows(mix.usage):
        slots = [
            slot for epoch in (0, 1) for slot, _ in positions[row["doc_id"], epoch]
        ]
        expected = len(slots), min(slots, default=None), max(slots, default=None)
        assert (row["taken"], row["first_slot"], row["last_slot"]) == expected
    expected_order = sorted(
        (*doc_positions[0], doc_id)
        for (doc_id, _), doc_positions in positions.items()
        if 2 * len(doc_positions) >= sizes[doc_id]
    )
    assert (
        sorted(mix.scheduled.select("slot", "position", "doc_id").collect())
        == expected_order
    )

    monkeypatch.setattr(mixing, "golden_step", lambda slots: 1)
    assert (
        sorted(
            mix_sources(docs_df, config)
            .scheduled.select("slot", "position", "doc_id")
            .collect()
        )
        != expected_order
    )


def test_block_texts_reconstruct_original_documents(spark):
    texts = [
        generate_text(seed, 1 + seed * 7 % 40).replace("1 ", "1\n\t")
        for seed in range(40)
    ]
    texts += [generate_text(0, 3000), "é 😀\r\n"]
    docs_df = documents(
        spark, [*texts, None], source=[["a", None][i % 2] for i in range(43)]
    )
    sequences = collect_rows(
        mix_sources(docs_df, Recipe([1], block_words=16)).sequences.orderBy("slot")
    )
    assert [block["slot"] for block in sequences] == list(range(len(sequences)))
    assert sum(block["n_words"] != 16 for block in sequences) <= 2
    reconstructed = defaultdict(str)
    for block in sequences:
        assert (
            sum(len(split_words(segment)) for segment in block["texts"])
            == block["n_words"]
        )
        for doc_id, segment in zip(block["doc_ids"], block["texts"], strict=True):
            assert block["source"] == ["a", None][doc_id % 2]
            reconstructed[doc_id] += segment
    assert reconstructed == dict(enumerate(texts))


@pytest.mark.parametrize("slots", [1, 2, 6, 210, 1000, 30030, 1 << 20])
def test_golden_step_yields_low_discrepancy_permutation(slots):
    points = np.arange(slots) * golden_step(slots) % slots
    assert len(np.unique(points)) == slots
    assert np.abs(np.cumsum((points < slots // 3) - slots // 3 / slots)).max() < 6


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    texts = ["a b c", "a b c", None, "", "d e", "f"]
    sources = ["x", "x", "x", "empty", None, "unnamed"]
    docs_df = documents(
        spark,
        texts,
        [1, 1, 2, 3, None, 4],
        clashing=["key", "size", "row", "passes"],
        source=sources,
    )
    mix = mix_sources(
        docs_df, Recipe({"x": 1, "empty": 1, None: 1}, budget=10, max_passes=2)
    )
    usage_counts = Counter(
        (row["doc_id"], row["taken"]) for row in collect_rows(mix.usage)
    )
    assert usage_counts == {(1, 6): 2, (2, 0): 1, (3, 0): 1, (None, 4): 1, (4, 0): 1}
    assert mix.documents.columns == docs_df.columns
    assert Counter(row["text"] for row in collect_rows(mix.documents)) == {
        "a b c": 4,
        "d e": 2,
    }
    assert {row["source"]: row["texts"] for row in collect_rows(mix.sequences)} == {
        "x": ["a b c"] * 4,
        None: ["d e"] * 2,
    }


def test_handles_empty_table_and_rejects_negative_weights(spark):
    mix = mix_sources(documents(spark, [], source=[]), Recipe([1]))
    assert (
        collect_rows(mix.usage)
        == collect_rows(mix.blocks)
        == collect_rows(mix.sequences)
        == collect_rows(mix.documents)
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        Recipe([1, -1])
