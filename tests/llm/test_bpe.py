"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswalk.llm.bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_texts,
    encode_and_decode,
    encode_texts,
)
from crosswalk.llm.queries import RANKS_FILE, token_digests
from crosswalk.llm.vocabulary import parse_ranks, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    collect_rows,
)

VOCABULARIES = [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@cache
def encoders(name):
    ranks = parse_ranks(Path(resolve_tokenizer_path(name)).read_bytes())
    return Codec(ranks), make_tiktoken_encoder(ranks)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text("aeht n's.=-\n0é"))
def test_encoding_matches_tiktoken_and_round_trips(name, text):
    codec, reference = encoders(name)
    assert codec.round_trip(pa.array([text])).to_pylist() == [
        {"token_ids": reference(text), "decoded": text.encode()}
    ]


def test_code_point_splitting_matches_tiktoken():
    codec, reference = encoders(RANKS_FILE)
    code_points = [cp for cp in range(0x40000) if not 0xD800 <= cp <= 0xDFFF]
    texts = [f"{chr(cp)}'s\n\n{chr(cp)}" for cp in code_points]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        hex(cp)
        for cp, text, ids in zip(code_points, texts, actual)
        if ids != reference(text)
    ] == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", max_size=40),
)
def test_merges_match_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, text
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert Codec(ranks).encode(pa.array([text]))[0].as_py() == make_tiktoken_encoder(
        ranks
    )(text)


def test_round_trips_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text(1, 300_000),
        "ab" * 20_000,
        "=" * 20_000,
    ]
    df = documents(
        spark,
        texts,
        [None, *[7] * (len(texts) - 1)],
        clashing=["row", "result", "n_tokens", "a.b"],
    )
    reference = encoders(RANKS_FILE)[1]
    path = resolve_tokenizer_path(RANKS_FILE)
    actual = collect_rows(encode_and_decode(df, path))
    assert [row["token_ids"] for row in actual] == [reference(text) for text in texts]
    assert [row["decoded"] for row in actual] == [
        (text or "").encode() for text in texts
    ]
    assert all(
        row["n_tokens"] * 4 == len(row["token_ids"]) and row["row"] == "row"
        for row in actual
    )
    assert collect_rows(decode_texts(encode_texts(df, path), path)) == actual


def test_invalid_token_ids_decode_to_null(spark):
    packed_ids = [None, b"\x01", (60_000).to_bytes(4, "little"), b"", bytes(4)]
    df = spark.createDataFrame(pa.table({"token_ids": packed_ids})).coalesce(1)
    actual = collect_rows(decode_texts(df, resolve_tokenizer_path(RANKS_FILE)))
    assert [row["decoded"] for row in actual] == [None, None, None, b"", b"!"]


def test_empty_table(spark):
    assert (
        collect_rows(
            encode_and_decode(documents(spark, []), resolve_tokenizer_path(RANKS_FILE))
        )
        == []
    )


def test_token_digests_match_reference_and_run_in_single_pass(spark, sample):
    reference = encoders(RANKS_FILE)[1]
    digests = token_digests(spark, sample)
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    actual = {
        row["doc_id"]: (row["ids_sha256"], row["decoded_sha256"])
        for row in collect_rows(digests)
    }
    assert actual == {
        doc_id: (
            hashlib.sha256(reference(text)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    }
    plan = get_executed_plan(digests)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
