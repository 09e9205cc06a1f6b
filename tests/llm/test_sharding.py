"""Tests for sharding by extendible hashing, checked against recursive bucket splitting."""

from collections import Counter
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64

from crosswalk.llm.queries import document_shards
from crosswalk.llm.sharding import (
    SHARD_BYTES,
    assign_shards,
    build_shard_directory,
    write_shards,
)
from tests.llm.corpus import documents, collect_rows


def reference_shard_assignments(bytes_by_hash, max_bytes, prefix=""):
    """Return the shard for each hash, given a mapping from hash bit strings to sizes in bytes."""
    if sum(bytes_by_hash.values()) <= max_bytes or len(bytes_by_hash) == 1:
        return dict.fromkeys(bytes_by_hash, f"h{prefix}")
    children = [
        {bits: size for bits, size in bytes_by_hash.items() if bits[len(prefix)] == bit}
        for bit in "01"
    ]
    return reference_shard_assignments(
        children[0], max_bytes, f"{prefix}0"
    ) | reference_shard_assignments(children[1], max_bytes, f"{prefix}1")


def test_splits_only_oversized_buckets_at_any_depth(spark):
    docs_df = documents(spark, ["é" * (i * 37 % 50) for i in range(1500)])
    directory_df = build_shard_directory(docs_df, 120)
    actual = collect_rows(
        assign_shards(docs_df, directory_df).withColumn(
            "bits", lpad(F.bin(xxhash64("doc_id")), 64, "0")
        )
    )
    expected = reference_shard_assignments(
        {row["bits"]: len(row["text"].encode()) for row in actual}, 120
    )
    assert {row["bits"]: row["shard"] for row in actual} == expected
    shards = collect_rows(directory_df)
    assert {shard["shard"]: shard["shard_rows"] for shard in shards} == Counter(
        expected.values()
    )
    assert (
        max(shard["shard_bytes"] for shard in shards) == 120
        and max(shard["depth"] for shard in shards) > 10
    )


def test_corpus_growth_only_splits_existing_shards(spark):
    small_df, large_df = (documents(spark, ["x" * 10] * size) for size in (400, 440))
    directories = (
        build_shard_directory(docs_df, 300) for docs_df in (small_df, large_df)
    )
    before, after = (
        collect_rows(assign_shards(small_df, directory_df).orderBy("doc_id"))
        for directory_df in directories
    )
    assert all(
        new["shard"].startswith(old["shard"])
        for old, new in zip(before, after, strict=True)
    )
    assert sum(new == old for old, new in zip(before, after)) > 200


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    texts = [None, "", "long" * 100_000, "twice", "twice", "no id", "no id either"]
    ids = [1, 2, 3, 4, 4, None, None]
    docs_df = documents(spark, texts, ids, clashing=["hash", "entry", "row", "shard"])
    written_df, directory_df = write_shards(
        docs_df, str(tmp_path / "out"), max_bytes=20
    )
    assert Counter(written_df.drop("shard").collect()) == Counter(
        docs_df.drop("shard").collect()
    )
    assert Counter(assign_shards(docs_df, directory_df).collect()) == Counter(
        written_df.collect()
    )
    assert [
        shard["shard_bytes"]
        for shard in collect_rows(directory_df)
        if shard["oversized"]
    ] == [400_000]


def test_empty_table(spark, tmp_path):
    written_df, directory_df = write_shards(documents(spark, []), str(tmp_path / "out"))
    assert collect_rows(written_df) == collect_rows(directory_df) == []


@pytest.mark.parametrize("max_bytes", [SHARD_BYTES, 60_000])
def test_sample_shard_assignments_match_reference(spark, sample, max_bytes):
    actual = collect_rows(document_shards(spark, sample, max_bytes=max_bytes))
    columns = (
        "doc_id",
        "lpad(bin(xxhash64(doc_id)), 64, '0')",
        "coalesce(octet_length(text), 0)",
    )
    input_rows = (
        spark.read.parquet(f"{sample}/documents.parquet").selectExpr(*columns).collect()
    )
    shard_by_hash = reference_shard_assignments(
        {bits: size for _, bits, size in input_rows}, max_bytes
    )
    shard_sizes = Counter()
    for _, bits, size in input_rows:
        shard_sizes[shard_by_hash[bits]] += size
    row_counts = Counter(shard_by_hash.values())
    shard_stats = {
        name: (name, len(name) - 1, row_counts[name], shard_sizes[name])
        for name in shard_sizes
    }
    get_fields = itemgetter(
        "doc_id", "n_bytes", "shard", "depth", "shard_rows", "shard_bytes"
    )
    assert sorted(map(get_fields, actual)) == sorted(
        (doc_id, size, *shard_stats[shard_by_hash[bits]])
        for doc_id, bits, size in input_rows
    )
    assert (len(shard_sizes) > 40) == (max_bytes < SHARD_BYTES)
