"""Byte-level BPE encoding in linear time, and decoding.

Two tokens are *compatible* if applying BPE merges to their concatenated bytes yields the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible, so every prefix of a text
has one such sequence. The encoder searches for it instead of merging: an Aho-Corasick automaton finds the longest
match, shorter ones are tried next, and the search backtracks at a dead end. No dead end is visited twice.

Every operator here is a narrow transformation with no shuffle. Ids are packed as little-endian unsigned 32-bit
integers, which a training data loader reads with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, when

from crosswalk.llm.batches import (
    make_list_array,
    map_texts,
    cache_per_worker,
    get_byte_buffers,
    make_struct_array,
)
from crosswalk.llm.columns import sanitize_text, expand_struct
from crosswalk.llm.vocabulary import parse_ranks, read_tokenizer_file

# GPT-2 style pre-tokenization pattern. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken splits them as symbols.
NEW_UNICODE_LETTER_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEW_UNICODE_LETTER_PATTERN = regex.sub(
    r"\s*(\w+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{NEW_UNICODE_LETTER_RANGES}]",
)

ID_BYTES = 4

# Separates two tokens in a cache key. It is outside Latin-1, so no token contains it.
PIECE_SEPARATOR = "\u0100"

# Size limit for each cache in a Python worker, and the estimated cost per entry and per key character.
MAX_CACHE_BYTES = 100 << 20
ENTRY_BYTES, CHARACTER_BYTES = 130, 4


class BoundedCache(dict):
    """A memoization cache that is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[str], Any]) -> None:
        super().__init__()
        self._compute, self._bytes = compute, 0

    def __missing__(self, key: str) -> Any:
        value = self._compute(key)
        if self._bytes > MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += ENTRY_BYTES + CHARACTER_BYTES * len(key)
        self[key] = value
        return value


class Codec:
    """Encodes and decodes Arrow batches. Bytes are stored as Latin-1 text, since the automaton matches characters."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._packed = {
            token: rank.to_bytes(ID_BYTES, "little")
            for token, rank in self._ranks.items()
        } | {"": b""}
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)],
            pa.binary(),
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._longest_token = max(map(len, ranks))
        self._leading_token = BoundedCache(self._find_leading_token)
        self._compatible = BoundedCache(self._survives_merging)
        self._pieces = BoundedCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        split_texts = map(
            self._split,
            texts.to_pylist(),
            pc.match_substring_regex(texts, NEW_UNICODE_LETTER_PATTERN).to_pylist(),
        )
        return pa.array(
            [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in split_texts],
            pa.binary(),
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes, or to null if it contains an out-of-vocabulary id."""
        data, offsets = get_byte_buffers(packed_ids)
        tokens = self._spellings.take(
            data.view("<u4").clip(max=len(self._spellings) - 1)
        )
        return pc.binary_join(make_list_array(tokens, offsets // ID_BYTES), b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids and the bytes they decode to."""
        packed_ids = self.encode(texts)
        return make_struct_array(token_ids=packed_ids, decoded=self.decode(packed_ids))

    def _split(self, text: str, has_new_unicode_letter: bool) -> list[str]:
        if not has_new_unicode_letter:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(
            NEW_UNICODE_LETTER_PATTERN, "\N{REPLACEMENT CHARACTER}", text
        )
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        if piece in self._packed:
            return self._packed[piece]
        tokens, dead_ends, pos = [""], set(), 0
        while pos < len(piece):
            lookahead = piece[pos : pos + self._longest_token]
            token = self._leading_token[
                lookahead[: self._automaton.longest_prefix(lookahead)]
            ]
            while (
                pos + len(token) in dead_ends
                or not self._compatible[tokens[-1] + PIECE_SEPARATOR + token]
            ):
                while len(token) == 1:
                    dead_ends.add(pos)
                    token = tokens.pop()
                    pos -= len(token)
                token = self._leading_token[token[:-1]]
            tokens.append(token)
            pos += len(token)
        return b"".join(map(self._packed.__getitem__, tokens))

    def _find_leading_token(self, match: str) -> str:
        """Return the longest token that is a prefix of ``match``."""
        return match if match in self._ranks else self._leading_token[match[:-1]]

    def _survives_merging(self, pair_key: str) -> bool:
        """Check whether two tokens are compatible. The first token is empty at the start of a piece."""
        pair = pair_key.split(PIECE_SEPARATOR)
        get_rank = self._ranks.get
        parts = list("".join(pair))
        ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            pos = ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank(parts[pos - 1] + parts[pos], math.inf)
            if pos < len(ranks):
                ranks[pos] = get_rank(parts[pos] + parts[pos + 1], math.inf)
        return parts == [token for token in pair if token]


def encode_texts(
    df: DataFrame, ranks_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add each text's packed ``token_ids`` and its token count ``n_tokens``.

    Each match of ``pattern`` is encoded independently, with no special tokens. Null or empty texts produce no ids,
    and long texts are not truncated. Merges of equal rank are applied leftmost first. There is one output row per
    input row, so duplicates are preserved and empty input gives empty output. Other columns pass through, even if
    null, unless a result column of the same name replaces them.
    """
    packed_ids = _apply_codec(
        df, ranks_file, pattern, Codec.encode, "binary", sanitize_text(text_col)
    )
    return _add_token_count(df.withColumn("token_ids", packed_ids))


def decode_texts(
    df: DataFrame, ranks_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's packed token ids into a binary ``decoded`` column.

    The result is null if the ids are null, are truncated mid-id, or include an out-of-vocabulary id.
    Rows and other columns are handled as in ``encode_texts``.
    """
    is_aligned = octet_length(token_ids_col) % ID_BYTES == 0
    packed_ids = when(is_aligned, col(token_ids_col)).otherwise(lit(b""))
    decoded = _apply_codec(
        df, ranks_file, SPLIT_PATTERN, Codec.decode, "binary", packed_ids
    )
    return df.withColumn("decoded", when(is_aligned, decoded))


def encode_and_decode(
    df: DataFrame, ranks_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_texts`` in one pass, to show that the encoding is lossless."""
    return_type = "token_ids binary, decoded binary"
    return _add_token_count(
        expand_struct(
            df,
            _apply_codec(
                df,
                ranks_file,
                pattern,
                Codec.round_trip,
                return_type,
                sanitize_text(text_col),
            ),
        )
    )


def _apply_codec(
    df: DataFrame,
    ranks_file: str,
    pattern: str,
    method: Callable,
    return_type: str,
    input_col: Column,
) -> Column:
    get_codec = cache_per_worker(
        df.sparkSession, Codec, parse_ranks(read_tokenizer_file(ranks_file)), pattern
    )
    return map_texts(
        lambda: partial(_map_distinct_values, partial(method, get_codec())),
        return_type,
        input_col,
    )


def _map_distinct_values(
    function: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Apply ``function`` to a batch's distinct values and reuse the results for duplicates, e.g. from oversampling."""
    dict_array = values.dictionary_encode()
    return function(dict_array.dictionary).take(dict_array.indices)


def _add_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_BYTES).cast("long")
    )
