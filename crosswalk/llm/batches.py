"""Text processing within Spark tasks: size-bounded batching and word tokenization using NumPy and Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

# Working memory is a few dozen times this size. A batch exceeds the limit only if a single text does.
BATCH_BYTES = 1 << 20

# 2**64 / φ, an odd constant whose multiples are evenly distributed.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of values delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, 0), offsets[:-1])
    return np.where(np.diff(offsets) > 0, sums, 0)


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow string or binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    offsets, start = get_byte_buffers(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``column``, targeting ``limit`` bytes per batch."""
    for batch in batches:
        for chunk in slice_by_bytes(batch[column], limit):
            yield batch[chunk]


def map_texts(
    transform_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text_col: Column,
    *extra_cols: Column,
    limit: int = BATCH_BYTES,
) -> Column:
    """Compute a column with an Arrow UDF that processes about ``limit`` bytes of text at a time.

    Args:
        transform_factory: Called once per non-empty task. Returns a function that maps input arrays to a result array.
        return_type: Result type as a DDL string.
        text_col: First argument to the transform; must not contain nulls.
        extra_cols: Additional arguments to the transform.
        limit: Target bytes of text per batch.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            arrays = batch.flatten()
            for chunk in slice_by_bytes(arrays[0], limit):
                yield transform(*(array[chunk] for array in arrays))

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its result.
    return arrow_udf(transform_batches, return_type).asNondeterministic()(
        struct(text_col, *extra_cols)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *inputs: object
) -> Callable[[], Built]:
    """Return a getter that lazily computes ``factory(*inputs)`` and caches the result on each Python worker.

    The inputs are broadcast, so their size must be bounded. Workers retain broadcast values across tasks, so the
    result is cached in the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_resource() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["inputs"])
        return broadcast.value["built"]

    return get_resource


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining pairs of smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words."""
    return reduce_sliding_windows(
        word_hashes, ngram_size, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


class WordBatch:
    """A batch of texts tokenized on whitespace, with words indexed across the whole batch.

    Attributes:
        data: Concatenated bytes of all texts.
        offsets: Start offset of each text in ``data``, followed by the end offset of the last text.
        starts: Start offset of each word in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
        strings: All words as an Arrow string array.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = get_byte_buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.strings = array_from_bytes(
            self.data[is_word_byte], sizes_to_offsets(ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the batch vocabulary."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        indices, vocab = self.numbered()
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab)
        )[indices]

    def phrases(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join each span of consecutive words with single spaces."""
        return pc.binary_join(
            make_list_array(
                self.strings.take(ranges(start_indices, sizes)), sizes_to_offsets(sizes)
            ),
            " ",
        )
