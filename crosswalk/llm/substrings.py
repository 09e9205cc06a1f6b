"""Remove passages that occur more than once in a corpus using seed-and-extend matching.

A *window* is a sequence of ``min_words`` words, and its *anchor* is the n-gram in it with the lowest hash
(winnowing). Identical windows have the same anchor at the same offset, and adjacent windows usually share an anchor,
so one row represents about a dozen windows without missing any repeats.

1. **Seed.** Join documents on their anchors. Each occurrence of an anchor that appears more than once is a seed.
2. **Extend.** Shuffle the seeds and their surrounding words by anchor, then extend them left and right one word at
   a time. Seeds are extended together as equivalence classes, which avoids pairwise comparisons.
3. **Chain.** Merge matches of at least ``min_words`` words into maximal repeats and remove them.

A *hot* anchor (flagged as ``crowded``) has too many seeds for one task. Each of its seeds is expanded to full windows
within its own document, and the windows are counted by 128-bit digest with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from crosswalk.llm.batches import (
    WordBatch,
    array_from_bytes,
    make_list_array,
    map_texts,
    sizes_to_offsets,
    hash_ngrams,
    ranges,
    rebatch,
    reduce_sliding_windows,
    make_struct_array,
)
from crosswalk.llm.columns import pack_input_columns, sanitize_text, unpack
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.sources.scratch import stage

# Documents are keyed by both id and text, so ids may be duplicated or null.
DOCUMENT_KEY = ["id", "hash"]
KEY_SCHEMA = "id int, hash long"

# A run of ``windows`` consecutive windows, beginning at word offset ``start`` in the document.
RUN_SCHEMA = f"{KEY_SCHEMA}, start int, windows int"

# ``lead`` is the number of words between the run's start and its anchor.
SEED_SCHEMA = f"{RUN_SCHEMA}, anchor long, lead int"

DIGESTS_PER_BATCH = 20_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RepeatSearch:
    """Matching and performance settings for the repeat search. Only ``min_words`` affects the result.

    Attributes:
        min_words: Minimum length of a passage to remove, in words.
        anchor_words: Anchor length in words. Longer anchors give fewer chance matches, but more of them are needed.
        crowd: Skew threshold. An anchor with more seeds than this is treated as hot.
    """

    min_words: int = 35
    anchor_words: int = 10
    crowd: int = 100

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor needs at least one word and must fit in the shortest passage"
            )

    @property
    def reach(self) -> int:
        """Number of words needed to extend a seed to a full window, left and right combined."""
        return self.min_words - self.anchor_words


def remove_repeats(
    rows: DataFrame,
    search: RepeatSearch = RepeatSearch(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs at another position in any document.

    All occurrences are removed, so no tie-breaking is needed, and duplicate rows count as copies of each other.
    Whitespace does not affect matching; a passage is removed with its trailing whitespace and the remaining text is
    unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``, the removed word ranges
    ``[start, end)``.

    Returns one row per input row, including rows with a null id, so empty input gives empty output. Null, empty and
    short texts are unchanged; long texts are searched in full. Other columns pass through unless an output column
    of the same name replaces them.
    """
    # Every join below reads this entire DataFrame, so Spark shuffles the texts once and reuses the exchange.
    packed = pack_input_columns(
        rows, id=F.hash(doc_id), hash=xxhash64(sanitize_text(text))
    )
    sanitized_text = sanitize_text(f"row.`{text}`")

    def join_text(seeds: DataFrame) -> DataFrame:
        return packed.join(seeds, DOCUMENT_KEY).withColumn(
            "row", col("row").withField(f"`{text}`", sanitized_text)
        )

    texts = packed.select(*DOCUMENT_KEY, sanitized_text.alias("text"))
    seeds = stage(
        _collect_seeds(
            stage(texts.mapInArrow(partial(_winnow, search), SEED_SCHEMA)), search.crowd
        )
    )
    matched_runs = (
        join_text(seeds.filter("NOT crowded"))
        .mapInArrow(
            partial(_attach_seed_context, search, text), f"{SEED_SCHEMA}, words string"
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_extend_seeds, search), RUN_SCHEMA)
    )
    # Assume all windows of hot anchors are repeats, then subtract the few that occur only once.
    hot_runs = (
        seeds.filter("crowded")
        .select(*DOCUMENT_KEY, inline("seeds"))
        .select(matched_runs.columns)
    )
    false_positives = (
        join_text(seeds.filter("crowded"))
        .mapInArrow(
            partial(_hash_seed_windows, search, text),
            f"{KEY_SCHEMA}, start int, digest binary",
        )
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            *(F.min(name).alias(name) for name in [*DOCUMENT_KEY, "start"]),
        )
        .filter("copies = 1")
        .select(*DOCUMENT_KEY, "start", lit(1).alias("windows"), lit(-1).alias("vote"))
    )
    weighted_runs = union_all(
        [
            union_all([matched_runs, hot_runs]).withColumn("vote", lit(1)),
            false_positives,
        ]
    )
    runs = weighted_runs.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "windows", "vote")).alias("runs")
    )

    result_schema = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
    dedup_result = map_texts(
        lambda: partial(_remove_repeats, search),
        result_schema,
        sanitized_text,
        col("runs"),
    )
    output_cols = {
        name: col("cut")[name] for name in ["n_words", "n_removed", "repeats"]
    }
    output_cols[text] = when(col("row")[text].isNotNull(), col("cut.text"))
    return unpack(
        packed.join(runs, DOCUMENT_KEY, "left").withColumn("cut", dedup_result),
        **output_cols,
    )


def _collect_seeds(anchors: DataFrame, skew_threshold: int) -> DataFrame:
    """Collect each document's ``seeds`` into separate lists for hot and non-hot anchors."""
    shared_anchors = anchors.groupBy("anchor").count().filter("count > 1")
    shared_anchors = shared_anchors.select(
        "anchor", (col("count") > skew_threshold).alias("crowded")
    )
    seeds = join_skewed(anchors, shared_anchors, ["anchor"])
    seed = struct("start", "windows", "anchor", "lead")
    return seeds.groupBy(*DOCUMENT_KEY, "crowded").agg(collect_set(seed).alias("seeds"))


def _winnow(search: RepeatSearch, batches: Batches) -> Batches:
    """Yield one row per run of windows with the same anchor. Hash ties resolve to the leftmost n-gram."""
    position_mask = np.uint64(2**32 - 1)
    for batch in rebatch(batches, "text"):
        words = WordBatch(batch["text"])
        windows = ranges(
            words.bounds[:-1], np.maximum(words.counts - search.min_words + 1, 0)
        )
        if not len(windows):
            continue
        ngram_hashes = hash_ngrams(words.hashes(), search.anchor_words)
        sort_keys = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchors = (
            reduce_sliding_windows(sort_keys, search.reach + 1, np.minimum)[windows]
            & position_mask
        ).astype(np.int64)
        first_indices = np.flatnonzero(np.diff(anchors, prepend=-1))
        starts = windows[first_indices]
        anchors = anchors[first_indices]
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        yield _build_keyed_batch(
            batch,
            row_indices,
            start=(starts - words.bounds[row_indices]).astype(np.int32),
            windows=np.diff(first_indices, append=len(windows)).astype(np.int32),
            anchor=ngram_hashes[anchors].view(np.int64),
            lead=(anchors - starts).astype(np.int32),
        )


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | columns
    )


def _unnest(list_array: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs, returning each struct's parent row index and one array per field."""
    items = list_array.flatten()
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    fields = {
        field.name: values.to_numpy()
        for field, values in zip(items.type, items.flatten(), strict=True)
    }
    return np.repeat(np.arange(len(list_array)), sizes), fields


def _with_words(
    batches: Batches, text: str
) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
    for batch in rebatch(
        (batch.append_column("text", batch["row"].field(text)) for batch in batches),
        "text",
    ):
        yield batch, WordBatch(batch["text"])


def _attach_seed_context(search: RepeatSearch, text: str, batches: Batches) -> Batches:
    """Attach the words covered by each seed's windows, which is all the context needed to extend it."""
    for batch, words in _with_words(batches, text):
        row_indices, seeds = _unnest(batch["seeds"])
        context = words.phrases(
            words.bounds[row_indices] + seeds["start"],
            seeds["windows"] + search.min_words - 1,
        )
        yield _build_keyed_batch(batch, row_indices, **seeds, words=context)


def _hash_seed_windows(search: RepeatSearch, text: str, batches: Batches) -> Batches:
    """Explode each seed into one row per window, with a digest of the window's words."""
    for batch, words in _with_words(batches, text):
        row_indices, seeds = _unnest(batch["seeds"])
        windows = np.stack(
            [
                np.repeat(row_indices, seeds["windows"]),
                ranges(seeds["start"], seeds["windows"]),
            ]
        )
        for offset in range(0, windows.shape[1], DIGESTS_PER_BATCH):
            row_indices, starts = windows[:, offset : offset + DIGESTS_PER_BATCH]
            phrases = words.phrases(
                words.bounds[row_indices] + starts,
                np.full(len(starts), search.min_words),
            )
            digests = map(
                xxhash.xxh3_128_digest,
                phrases.cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
            yield _build_keyed_batch(
                batch,
                row_indices,
                start=starts.astype(np.int32),
                digest=pa.array(digests, pa.binary()),
            )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Rebatch rows so that no anchor is split across batches. The input must be sorted by anchor."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        anchors = batch["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        carryover = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from carryover


def _extend_seeds(search: RepeatSearch, batches: Batches) -> Batches:
    """Yield the runs of windows in which a seed matches another seed with the same anchor."""
    for batch in _rebatch_by_anchor(rebatch(batches, "words")):
        words = WordBatch(batch["words"])
        word_ids, vocabulary = words.numbered()
        anchor_offsets = batch["lead"].to_numpy()
        window_counts = batch["windows"].to_numpy()
        anchor_positions = words.bounds[:-1] + anchor_offsets

        # Two seeds of an anchor have the same id in left_classes[n] if the n words before the anchor match.
        left_classes = [_dictionary_encode(batch["anchor"].to_numpy())]
        for step in range(1, search.reach + 1):
            left_classes.append(
                _dictionary_encode(
                    left_classes[-1] * len(vocabulary)
                    + word_ids.take(anchor_positions - step, mode="clip")
                )
            )
        right_classes = left_classes[:1]
        for step in range(search.min_words):
            right_classes.append(
                _dictionary_encode(
                    right_classes[-1] * len(vocabulary)
                    + word_ids.take(anchor_positions + step, mode="clip")
                )
            )

        # One column per window of a seed, plus a padding column that separates the runs of adjacent seeds.
        is_repeat = np.zeros((len(batch), search.reach + 2), bool)
        for n_left in range(search.reach + 1):
            seeds = np.flatnonzero(
                (n_left <= anchor_offsets) & (anchor_offsets - n_left < window_counts)
            )
            window_classes = _dictionary_encode(
                left_classes[n_left][seeds] * len(batch)
                + right_classes[search.min_words - n_left][seeds]
            )
            is_repeat[seeds, anchor_offsets[seeds] - n_left] = (
                np.bincount(window_classes)[window_classes] > 1
            )

        starts, ends = _find_true_runs(is_repeat.ravel())
        seeds, window_offsets = np.divmod(starts, is_repeat.shape[1])
        word_starts = batch["start"].to_numpy()[seeds] + window_offsets
        yield _build_keyed_batch(
            batch,
            seeds,
            start=word_starts.astype(np.int32),
            windows=(ends - starts).astype(np.int32),
        )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _compute_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None, size: int
) -> np.ndarray:
    """Return a mask of the positions whose covering ranges have a positive total weight."""
    return (
        np.cumsum(
            np.bincount(starts, weights, size + 1)
            - np.bincount(ends, weights, size + 1)
        )[:size]
        > 0
    )


def _remove_repeats(search: RepeatSearch, texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Merge each text's repeated windows into maximal repeats and remove them."""
    words = WordBatch(texts)
    row_indices, runs = _unnest(runs)
    # Pad each text by one position so that a repeat cannot extend into the next text.
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    run_starts = padded_offsets[row_indices] + runs["start"]
    starts, ends = _find_true_runs(
        _compute_coverage_mask(
            run_starts, run_starts + runs["windows"], runs["vote"], padded_offsets[-1]
        )
    )
    starts, ends = _find_true_runs(
        _compute_coverage_mask(
            starts, ends + search.min_words - 1, None, padded_offsets[-1]
        )
    )
    bounds = np.searchsorted(starts, padded_offsets)

    byte_offsets = np.insert(words.starts, words.bounds[1:], words.offsets[1:])
    removed_sizes = byte_offsets[ends] - byte_offsets[starts]
    remaining_bytes = np.delete(words.data, ranges(byte_offsets[starts], removed_sizes))
    text_starts = np.repeat(padded_offsets[:-1], np.diff(bounds))
    return make_struct_array(
        text=array_from_bytes(
            remaining_bytes, words.offsets - sizes_to_offsets(removed_sizes)[bounds]
        ),
        n_words=words.counts,
        n_removed=np.diff(sizes_to_offsets(ends - starts)[bounds]),
        repeats=make_list_array(
            make_struct_array(start=starts - text_starts, end=ends - text_starts),
            bounds,
        ),
    )
