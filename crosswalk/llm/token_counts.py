"""Count the tokens in each text without transferring token IDs.

An Arrow UDF processes batches balanced by byte size and returns only counts. Texts are split at *safe boundaries*,
where the tokenizer always starts a new token. Segment counts therefore sum to the count for the full text, and
duplicate segments within a batch are encoded only once.

Most splits are at plain spaces. Segments that are still long, in any script, are split before other whitespace, before
punctuation, or between two characters that are never adjacent in a vocabulary token. Safe boundaries are derived from
the tokenizer file. Only spans with no safe boundary, such as a single repeated letter, are tokenized unsplit.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cached_property, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from crosswalk.llm.batches import (
    slice_by_bytes,
    array_from_bytes,
    map_texts,
    get_byte_buffers,
    sum_segments,
)
from crosswalk.llm.columns import sanitize_text
from crosswalk.llm.vocabulary import read_tokenizer_file

# Batch sizes for deduplicating segments and for each tokenizer call, respectively.
SCAN_BYTES = 8 << 20
ENCODE_BYTES = 16 << 10

# Segments over ENCODE_BYTES are split into chunks that end at the first safe boundary after this many characters.
CHUNK_CHARS = 2 << 10

# Number of characters inspected on each side of a candidate boundary.
CONTEXT_CHARS = 8

WHITE_SPACE = " \t\n\r"

# Pre-tokenizer pattern for CLIP-style vocabularies. Matches are kept and the whitespace between them is dropped.
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Normalizers that give the same result whether applied to the full text or to each segment.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class JsonTokenCounter:
    """Token counter backed by a ``tokenizers`` JSON file. Segments keep their leading space."""

    restores_space = False

    def __init__(self, content: bytes) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self.splits_at_spaces = _splits_at_spaces(config)
        self._merges_bytes_only = _merges_bytes_only(config)
        self._added_pairs = _get_char_bigrams(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._as_bytes = tokenizers.normalizers.ByteLevel().normalize_str

    def lengths(self, segments: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(segments, add_special_tokens=False),
            )
        )

    def is_boundary(self, before: str, after: str) -> bool:
        """Return whether a token always ends between the strings and one character of left context is sufficient."""
        last, first = before[-1], after[0]
        # An apostrophe may start a contraction, which introduces its own token boundary.
        if (
            last.isspace()
            or "'" in before
            or not self._added_pairs.isdisjoint([before[-2:], last + first])
        ):
            return False
        if first in WHITE_SPACE or (
            last.isalpha() and unicodedata.category(first).startswith("P")
        ):
            return True
        return (
            self._merges_bytes_only
            and self._as_bytes(last)[-1] + self._as_bytes(first)[0] not in self._joined
        )

    @cached_property
    def _joined(self) -> set[str]:
        return _get_char_bigrams(self._tokenizer.get_vocab())


class SentencePieceTokenCounter:
    """Token counter backed by a SentencePiece model, which automatically prepends a space to each segment."""

    restores_space = True

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self._joined = _get_char_bigrams(pieces)
        spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) or " " in piece for piece in pieces
        )
        self.splits_at_spaces = (
            not spans_words
            and self._model.normalize("a b") == f"{SPACE_MARK}a{SPACE_MARK}b"
        )

    def lengths(self, segments: list[str]) -> list[int]:
        return list(map(len, self._model.encode(segments, num_threads=1)))

    def is_boundary(self, before: str, after: str) -> bool:
        """Return True if no vocabulary piece can span the boundary between the strings after normalization."""
        if before[-1] + after[0] in self._joined:
            return False
        last, left, full = map(
            self._model.normalize, [before[-1], before, before + after]
        )
        is_stable = (
            last == SPACE_MARK + before[-1]
            and left.endswith(before[-1])
            and full.startswith(left)
        )
        return (
            is_stable
            and len(full) > len(left)
            and full[len(left) - 1 : len(left) + 1] not in self._joined
        )


COUNTERS_BY_EXTENSION = {".json": JsonTokenCounter, ".model": SentencePieceTokenCounter}


def count_tokens(
    df: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` columns using a ``.json`` or ``.model`` tokenizer.

    No BOS/EOS tokens, truncation or padding are applied, regardless of text length. Special tokens within a text
    are counted as the tokenizer library counts them. Null or empty text yields 0 for both columns. Each input row
    produces one output row, so duplicates are preserved and empty input yields empty output. Other columns pass
    through, including nulls, except that existing columns with an output column's name are overwritten.
    """
    counter = COUNTERS_BY_EXTENSION.get(Path(tokenizer_file).suffix)
    if counter is None:
        raise ValueError(
            f"A tokenizer file ends in one of {sorted(COUNTERS_BY_EXTENSION)}, unlike {tokenizer_file}"
        )
    content = df.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_file)
    )
    n_tokens = map_texts(
        lambda: partial(count_batch, counter(content.value)),
        "long",
        sanitize_text(text_col),
        limit=SCAN_BYTES,
    )
    return df.withColumns(
        {
            "n_bytes": octet_length(sanitize_text(text_col)).cast("long"),
            "n_tokens": n_tokens,
        }
    )


def count_batch(
    counter: JsonTokenCounter | SentencePieceTokenCounter, texts: pa.Array
) -> pa.Array:
    """Return the token count of each text in a batch."""
    data, offsets = get_byte_buffers(texts)
    spaces = (
        _find_isolated_spaces(data, offsets)
        if counter.splits_at_spaces
        else np.empty(0, np.int64)
    )
    spaces_before = np.searchsorted(spaces, offsets)
    split_offsets = np.insert(spaces, spaces_before, offsets)
    if counter.restores_space:
        data = np.delete(data, spaces)
        split_offsets = split_offsets - np.searchsorted(spaces, split_offsets)
    segments = array_from_bytes(data, split_offsets).dictionary_encode()
    token_counts = np.empty(len(segments.dictionary), np.int64)
    for batch_slice in slice_by_bytes(segments.dictionary, ENCODE_BYTES):
        strings = (
            segments.dictionary[batch_slice].to_numpy(zero_copy_only=False).tolist()
        )
        is_long = len(strings) == 1 and counter.splits_at_spaces
        token_counts[batch_slice] = (
            _count_tokens_in_chunks(counter, *strings)
            if is_long
            else counter.lengths(strings)
        )
    return pa.array(
        sum_segments(
            token_counts[segments.indices.to_numpy()],
            spaces_before + np.arange(len(offsets)),
        )
    )


def _count_tokens_in_chunks(
    counter: JsonTokenCounter | SentencePieceTokenCounter, segment: str
) -> int:
    """Count the tokens in a long segment by splitting it into chunks at safe boundaries.

    Each chunk is encoded with its preceding character as a prefix, and the prefix's token count is then subtracted.
    This cancels out anything the tokenizer inserts at the start of its input.
    """
    total = start = 0
    while start < len(segment):
        end = start + CHUNK_CHARS
        while end < len(segment) and not counter.is_boundary(
            segment[max(0, end - CONTEXT_CHARS) : end],
            segment[end : end + CONTEXT_CHARS],
        ):
            end += 1
        prefix = segment[max(0, start - 1) : start]
        combined_count, prefix_count = counter.lengths(
            [prefix + segment[start:end], prefix]
        )
        total = total + combined_count - prefix_count
        start = end
    return total


def _get_char_bigrams(tokens: Iterable[str]) -> set[str]:
    return {token[i : i + 2] for token in tokens for i in range(len(token) - 1)}


def _find_isolated_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces between two known non-whitespace characters of the same text.

    The recognized ranges are printable ASCII, U+00C0 to U+07FF (two bytes) and U+4000 to U+D7FF (three bytes).
    """
    is_ascii, is_lead2, is_lead3 = (
        (data >= low) & (data <= high)
        for low, high in [(0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xED)]
    )
    is_char_start = np.append(is_ascii | is_lead2 | is_lead3, False)
    is_char_end = np.append(False, is_ascii)
    is_char_end[2:] |= is_lead2[:-1]
    is_char_end[3:] |= is_lead3[:-2]
    is_char_start[offsets] = is_char_end[offsets] = False
    return np.flatnonzero((data == 0x20) & is_char_end[:-1] & is_char_start[1:])


def _splits_at_spaces(config: Mapping[str, Any]) -> bool:
    """Return whether a ``tokenizers`` config is known to start a new token at every isolated space."""

    def get_steps(section: str, steps_key: str) -> list[Mapping[str, Any]]:
        return (
            config[section].get(steps_key, [config[section]])
            if config.get(section)
            else []
        )

    first, *remaining = get_steps("pre_tokenizer", "pretokenizers") or [{"type": None}]
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (
            first == word_splitter
            or (first["type"] == "ByteLevel" and first.get("use_regex", True))
        )
        and all(step["type"] == "ByteLevel" for step in remaining)
        and all(
            step in LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


def _merges_bytes_only(config: Mapping[str, Any]) -> bool:
    """Return whether a config is plain byte-level BPE, with no normalizer or extra model options."""
    model = config["model"]
    options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_byte_level = (config.get("pre_tokenizer") or {}).get(
        "type"
    ) == "ByteLevel" and not config.get("normalizer")
    return is_byte_level and "merges" in model and not any(map(model.get, options))
