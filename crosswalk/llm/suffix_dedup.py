"""Deduplicate long byte strings with a depth-limited radix sort of all suffixes, keeping the first occurrence.

Detecting whether a *window* of ``min_bytes`` bytes has occurred before does not require a full suffix array. Sorting
suffixes to that depth is enough: those that still compare equal are exactly the occurrences of one window. The sort
starts at the most significant digit and drops a suffix as soon as it is the only one in its group.

1. The leading digit is the window's *signature* (see ``suffixes``). Identical windows share a signature, as do a few
   dozen adjacent windows, which are therefore shuffled as one row. This pass shuffles no text.
2. Suffixes with the same signature are shuffled to the same *bucket*, with adjacent suffixes stored as one text span.
   The window bytes supply the remaining digits. The first suffix of each final group is kept; the rest are repeats.
3. Each document's repeats are merged into spans and removed.

A *hot* bucket (listed in ``crowded``) is too large for one task. Its suffixes are first sorted map-side, which marks
all but one per group as repeats. The remaining suffixes are then redistributed into single-window buckets. Hashes are
used only for bucketing; equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from crosswalk.llm.batches import (
    array_from_bytes,
    make_list_array,
    map_texts,
    sizes_to_offsets,
    ranges,
    get_byte_buffers,
    rebatch,
    make_struct_array,
)
from crosswalk.llm.columns import pack_input_columns, unpack
from crosswalk.llm.suffixes import (
    compute_signature_runs,
    sort_suffixes,
    hash_byte_windows,
)
from crosswalk.operators.joins import join_skewed, flag_matches
from crosswalk.sources.scratch import short_lived_shuffles, stage

# Bytes of text that a task suffix-sorts at a time. Each suffix uses about 100 bytes of memory during the sort.
SORT_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SuffixSort:
    """Matching and performance settings for the suffix sort. ``phrase_bytes`` and ``crowd`` never affect the result.

    Attributes:
        min_bytes: Minimum length of a byte string to remove, which is also the sort depth.
        whole_characters: Keep a UTF-8 character unless all its bytes are removed, so the output remains valid text.
        phrase_bytes: Number of bytes hashed per signature. Longer phrases give fewer chance matches but more rows.
        crowd: Skew threshold. A bucket with more runs of adjacent suffixes than this is treated as hot.
    """

    min_bytes: int = 100
    whole_characters: bool = False
    phrase_bytes: int = 32
    crowd: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.phrase_bytes <= self.min_bytes:
            raise ValueError(
                "A phrase needs at least one byte and must fit in the shortest string"
            )


def remove_later_repeats(
    rows: DataFrame,
    sort: SuffixSort = SuffixSort(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a window that also occurs under a lower id or earlier in the same text.

    Windows may overlap, never cross documents, and are matched against the original input. Nothing is removed from
    null, empty or short texts, and null is treated as empty; long texts are searched in full. Null ids sort last.
    Different texts with the same id are ordered by a hash of the text, and duplicate rows count as one document and
    all receive the same result. There is one output row per input row, so empty input gives empty output. Other
    columns pass through unless an output column of the same name replaces them.

    Returns:
        The rows with ``n_bytes`` (before removal), ``n_removed``, the maximal removed byte ranges ``[start, end)`` as
        ``spans``, and the remaining bytes as ``kept_bytes``.
    """

    def to_bytes(column: Column) -> Column:
        return coalesce(column.cast("binary"), lit(b""))

    # Both joins read this entire DataFrame, so Spark shuffles the texts once and reuses the exchange.
    packed = pack_input_columns(
        rows, id=col(doc_id), key=xxhash64(doc_id, to_bytes(col(text)))
    )
    text_bytes = to_bytes(col("row")[text])
    id_type = packed.schema["id"].dataType.simpleString()
    position_schema = f"key long, id {id_type}, start long"

    with short_lived_shuffles(rows.sparkSession):
        buckets = stage(
            _find_shared_buckets(packed.select("key", text_bytes.alias("text")), sort)
        )
    repeats = (
        join_skewed(packed, buckets, ["key"])
        .withColumn("row", col("row").withField(f"`{text}`", text_bytes))
        .mapInArrow(
            partial(_distribute_to_buckets, sort, text),
            f"{position_schema}, bucket long, text binary, settled long",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_sort_buckets, sort), f"{position_schema}, settled long")
        .groupBy("key")
        .agg(collect_set(struct("id", "start", "settled")).alias("repeats"))
    )

    # Also match on id, because the join key is a hash and will have collisions across billions of documents.
    doc_repeats = F.filter("repeats", lambda repeat: repeat.id.eqNullSafe(col("id")))
    result_schema = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"
    dedup_result = map_texts(
        lambda: partial(_cut, sort), result_schema, text_bytes, doc_repeats
    )
    deduplicated = join_skewed(packed, repeats, ["key"], "left").withColumn(
        "cut", dedup_result
    )
    return unpack(
        deduplicated,
        **{
            name: col("cut")[name] for name in deduplicated.schema["cut"].dataType.names
        },
    )


def _find_shared_buckets(texts: DataFrame, sort: SuffixSort) -> DataFrame:
    """Return each document's ``buckets`` that contain multiple suffix runs, with the hot subset as ``crowded``."""
    signatures = texts.mapInArrow(
        partial(_compute_signatures, sort), "key long, bucket long, runs int"
    )
    # Only one row per batch represents a signature. The others are already known to be shared, so salt their keys.
    partition_key = when(col("runs") > 0, col("bucket")).otherwise(
        xxhash64("key", "bucket")
    )
    group_size = count("*").over(Window.partitionBy("spread"))
    signatures = signatures.withColumn("spread", partition_key).withColumn(
        "company", group_size
    )
    shared_buckets = stage(
        signatures.filter("runs <> 1 OR company > 1").select("key", "bucket", "runs")
    )
    hot_buckets = (
        shared_buckets.groupBy("bucket")
        .agg(F.sum("runs").alias("runs"))
        .filter(col("runs") > sort.crowd)
    )
    return (
        flag_matches(shared_buckets, hot_buckets, ["bucket"], "is_crowded")
        .groupBy("key")
        .agg(
            collect_set("bucket").alias("buckets"),
            collect_set(when(col("is_crowded"), col("bucket"))).alias("crowded"),
        )
    )


def _compute_signatures(sort: SuffixSort, batches: Batches) -> Batches:
    """Yield one row per document and signature. A signature's first row in a batch holds its batch total ``runs``."""
    for batch in rebatch(batches, "text"):
        runs = compute_signature_runs(batch["text"], sort.min_bytes, sort.phrase_bytes)
        keys = batch["key"].to_numpy()[runs.owners]
        order = np.lexsort((keys, runs.signatures))
        signatures = runs.signatures[order]
        keys = keys[order]
        group_starts = _find_group_starts(signatures)
        run_counts = np.zeros(len(order), np.int32)
        run_counts[group_starts] = np.diff(group_starts, append=len(order))
        distinct_indices = _find_group_starts(signatures, keys)
        yield pa.record_batch(
            {
                "key": keys[distinct_indices],
                "bucket": signatures[distinct_indices],
                "runs": run_counts[distinct_indices],
            }
        )


def _distribute_to_buckets(sort: SuffixSort, text: str, batches: Batches) -> Batches:
    """Yield ``text`` spans to shuffle by bucket, and repeat runs found map-side with window counts in ``settled``."""
    combiner = _Combiner(sort.min_bytes)
    for batch in rebatch(
        (batch.append_column("text", batch["row"].field(text)) for batch in batches),
        "text",
    ):
        spans = _extract_spans(batch, sort)
        is_hot = pc.is_in(spans["bucket"], batch["crowded"].flatten())
        yield spans.filter(pc.invert(is_hot))
        for hot_spans in rebatch([spans.filter(is_hot)], "text", SORT_BYTES // 2):
            yield from combiner.add(hot_spans)
    yield from combiner.settle(room=0)


def _extract_spans(batch: pa.RecordBatch, sort: SuffixSort) -> pa.RecordBatch:
    """Extract the bytes covered by the windows of each suffix run in a shared bucket."""
    runs, (data, offsets) = compute_signature_runs(
        batch["text"], sort.min_bytes, sort.phrase_bytes
    ), get_byte_buffers(batch["text"])
    is_shared = pc.is_in(runs.signatures, batch["buckets"].flatten()).to_numpy(
        zero_copy_only=False
    )
    row_indices, starts, sizes, buckets = (values[is_shared] for values in runs)
    # Merge adjacent runs: in periodic text a signature recurs every few bytes, so its spans would overlap heavily.
    group_starts = _find_group_starts(
        row_indices,
        buckets,
        starts - sizes_to_offsets(sizes)[:-1],
        starts // (SORT_BYTES // 8),
    )
    row_indices = row_indices[group_starts]
    starts = starts[group_starts]
    buckets = buckets[group_starts]
    sizes = np.add.reduceat(sizes, group_starts)
    span_bytes = _pieces(
        data, offsets[row_indices] + starts, sizes + sort.min_bytes - 1
    )
    return _build_position_batch(
        batch,
        row_indices,
        starts,
        bucket=buckets,
        text=span_bytes,
        settled=np.zeros_like(starts),
    )


def _split_duplicate_spans(
    spans: pa.RecordBatch, depth: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate spans by text, returning the first occurrences and the duplicates as repeat runs.

    Duplicates can skip the sort because their suffixes would directly follow those of the first occurrence.
    """
    text_ids = spans["text"].dictionary_encode().indices.to_numpy()
    first_indices = np.unique(text_ids, return_index=True)[1]
    keys, starts = (spans[name].to_numpy() for name in ("key", "start"))
    duplicate_indices = np.flatnonzero(
        (keys != keys[first_indices[text_ids]])
        | (starts != starts[first_indices[text_ids]])
    )
    sizes = np.diff(get_byte_buffers(spans["text"])[1])[duplicate_indices] - depth + 1
    return spans.take(first_indices), _build_position_batch(
        spans, duplicate_indices, starts[duplicate_indices], settled=sizes
    )


class _SortedWindows:
    """Sorts the windows in a batch of spans and marks all but the first occurrence of each as a repeat."""

    def __init__(self, spans: pa.RecordBatch, depth: int) -> None:
        self.depth = depth
        sorted_spans = spans.sort_by(
            [(name, "ascending") for name in ("bucket", "id", "key", "start")]
        )
        self.stretches, self._copies = _split_duplicate_spans(sorted_spans, depth)
        self.data, offsets = get_byte_buffers(self.stretches["text"])
        sizes = np.diff(offsets) - depth + 1
        self.owners = np.repeat(np.arange(len(sizes)), sizes)
        self.positions = ranges(offsets[:-1], sizes)
        buckets, keys = (
            np.repeat(self.stretches[name].to_numpy(), sizes)
            for name in ("bucket", "key")
        )
        self.starts = ranges(self.stretches["start"].to_numpy(), sizes)

        order, is_group_start = sort_suffixes(self.data, self.positions, buckets, depth)
        first_occurrence = np.empty_like(order)
        first_occurrence[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        self.is_repeat = (keys != keys[first_occurrence]) | (
            self.starts != self.starts[first_occurrence]
        )

    def repeats(self) -> pa.RecordBatch:
        """Return the runs of repeated windows in each span, with their window counts in ``settled``."""
        windows = np.flatnonzero(self.is_repeat)
        run_starts = _find_group_starts(
            windows - np.arange(len(windows)), self.owners[windows]
        )
        sizes = np.diff(run_starts, append=len(windows))
        run_starts = windows[run_starts]
        runs = _build_position_batch(
            self.stretches,
            self.owners[run_starts],
            self.starts[run_starts],
            settled=sizes,
        )
        return pa.concat_batches([self._copies, runs])

    def leaders(self) -> pa.RecordBatch:
        """Return the spans that contain the first occurrence of at least one window."""
        span_indices = self.owners[~self.is_repeat]
        return self.stretches.take(span_indices[_find_group_starts(span_indices)])

    def singly(self) -> Batches:
        """Yield each first-occurrence window as its own span, bucketed by a hash of all its bytes."""
        hashes = hash_byte_windows(self.data, self.depth).view(np.int64)
        first_occurrences = np.flatnonzero(~self.is_repeat)
        for chunk in np.array_split(
            first_occurrences, 1 + len(first_occurrences) * self.depth // SORT_BYTES
        ):
            text = _pieces(
                self.data, self.positions[chunk], np.full(len(chunk), self.depth)
            )
            columns = {
                "bucket": hashes[self.positions[chunk]],
                "text": text,
                "settled": np.zeros_like(chunk),
            }
            yield _build_position_batch(
                self.stretches, self.owners[chunk], self.starts[chunk], **columns
            )


class _Combiner:
    """Map-side combiner that incrementally sorts hot-bucket spans, buffering those with a window's first occurrence."""

    def __init__(self, depth: int) -> None:
        self._depth = depth
        self._held = []
        self._held_bytes = 0

    def add(self, spans: pa.RecordBatch) -> Batches:
        """Buffer the spans and call ``settle`` once the buffer reaches ``SORT_BYTES``."""
        self._held.append(spans)
        self._held_bytes += spans["text"].nbytes
        if self._held_bytes >= SORT_BYTES:
            yield from self.settle(room=SORT_BYTES // 2)

    def settle(self, room: int) -> Batches:
        """Yield the repeats in the buffer, then flush the remainder as single windows if it exceeds ``room`` bytes."""
        if not self._held:
            return
        windows = _SortedWindows(pa.concat_batches(self._held), self._depth)
        repeats = windows.repeats()
        retained_spans = windows.leaders()
        empty_text = pa.repeat(pa.scalar(b""), len(repeats))
        yield repeats.add_column(3, "bucket", repeats["key"]).add_column(
            4, "text", empty_text
        )
        self._held, self._held_bytes = [retained_spans], retained_spans["text"].nbytes
        if self._held_bytes > room:
            self._held, self._held_bytes = [], 0
            yield from windows.singly()


def _sort_buckets(sort: SuffixSort, batches: Batches) -> Batches:
    """Sort each bucket's suffixes and yield the runs of repeated windows.

    When a bucket continues into the next batch, only spans that may contain a first occurrence are carried over.
    """
    carryover = []
    for batch in rebatch(batches, "text", SORT_BYTES):
        is_known_repeat = pc.greater(batch["settled"], 0)
        yield batch.filter(is_known_repeat).drop_columns(["bucket", "text"])
        windows = _SortedWindows(
            pa.concat_batches([*carryover, batch.filter(pc.invert(is_known_repeat))]),
            sort.min_bytes,
        )
        yield windows.repeats()
        retained_spans = windows.leaders()
        carryover = [
            retained_spans.filter(
                pc.equal(retained_spans["bucket"], batch["bucket"][-1])
            )
        ]


def _cut(sort: SuffixSort, texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Merge each text's repeats into spans and remove them."""
    (data, offsets), runs = get_byte_buffers(texts), repeats.flatten()
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts = offsets[row_indices] + runs.field("start").to_numpy()
    order = np.argsort(starts)
    row_indices, starts = row_indices[order], starts[order]
    ends = np.maximum.accumulate(
        starts + runs.field("settled").to_numpy()[order] + sort.min_bytes - 1
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_indices[1:] != row_indices[:-1])
    row_indices, starts, ends = (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
    if sort.whole_characters:
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts = char_offsets[np.searchsorted(char_offsets, starts)]
        ends = np.minimum(
            ends, char_offsets[np.searchsorted(char_offsets, ends, "right") - 1]
        )
        row_indices, starts, ends = (
            values[starts < ends] for values in (row_indices, starts, ends)
        )

    segment_sizes = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    remaining_bytes = data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cumulative_removed = sizes_to_offsets(ends - starts)[bounds]
    return make_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(cumulative_removed),
        spans=make_list_array(
            make_struct_array(
                start=starts - offsets[row_indices], end=ends - offsets[row_indices]
            ),
            bounds,
        ),
        kept_bytes=array_from_bytes(
            remaining_bytes, offsets - cumulative_removed, pa.binary()
        ),
    )


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous row in any column."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_group_start)


def _pieces(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Gather byte ranges into a binary array, in chunks because the indices use eight times the memory of the data."""
    chunks = np.array_split(np.arange(len(starts)), 1 + sizes.sum() // SORT_BYTES)
    gathered = (
        (data[ranges(starts[chunk], sizes[chunk])], sizes_to_offsets(sizes[chunk]))
        for chunk in chunks
    )
    return pa.concat_arrays(
        [array_from_bytes(*chunk, pa.binary()) for chunk in gathered]
    )


def _build_position_batch(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    **columns: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": rows["key"].take(row_indices),
            "id": rows["id"].take(row_indices),
            "start": starts,
            **columns,
        }
    )
