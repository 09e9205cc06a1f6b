"""Tests for the pipeline stages from documents to token IDs, using a corpus with known defects."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, length, raise_error

import corpus_pipeline
from corpus_pipeline import STAGES, TRAINING_ORDER_COLUMNS, run
from crosswalk.llm.bpe import decode_texts
from crosswalk.llm.queries import RANKS_FILE
from crosswalk.llm.vocabulary import resolve_tokenizer_path
from crosswalk.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_rows,
)


def corpus(spark, texts, ids=None, **kwargs):
    docs_df = documents(
        spark,
        texts,
        ids,
        lang=[None] * len(texts),
        source=[None] * len(texts),
        **kwargs,
    )
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [f"{generate_text(seed, 200)}." for seed in range(6)]
    passage = f"{generate_text('passage', 60)}."
    texts = [
        *clean_texts[:3],
        f"Home | News | About\n{clean_texts[3]}",
        f"{passage}\n{clean_texts[4]}",
        f"{passage}\n{clean_texts[5]}",
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 2),
        generate_text("junk", 50).replace(" ", "### "),
        None,
    ]
    docs_df = source_df = corpus(spark, texts)
    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for _, function in STAGES[:-1]:
        docs_df = stage(function(spark, docs_df, str(tmp_path)))
        assert docs_df.drop(*TRAINING_ORDER_COLUMNS).dtypes == source_df.dtypes
        stage_outputs.append(collect_rows(docs_df.orderBy("doc_id")))
        assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    cleaned, near_deduped, substring_deduped, mixed = stage_outputs
    assert [row["doc_id"] for row in cleaned] == list(range(8))
    assert [row["doc_id"] for row in near_deduped] == list(range(6))
    assert [row["text"] for row in substring_deduped] == clean_texts
    assert len(mixed) == 9 and {row["text"] for row in mixed} == set(clean_texts)

    encoded = collect_rows(
        decode_texts(run(spark, str(tmp_path)), resolve_tokenizer_path(RANKS_FILE))
    )
    assert sorted(row["decoded"].decode() for row in encoded) == sorted(
        row["text"] for row in mixed
    )
    assert all(row["round_trip"] for row in encoded)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def fail_on_write(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    texts = [f"{generate_text(seed, 60)}." for seed in (1, 1, 2)]
    output_dir = str(tmp_path / "output")
    corpus(spark, [*texts, None]).write.parquet(str(tmp_path / "documents.parquet"))
    failing_stages = [(name, fail_on_write) for name, _ in STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        run(spark, str(tmp_path), output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + STAGES[2:])
    encoded = collect_rows(
        decode_texts(
            run(spark, str(tmp_path), output_dir), resolve_tokenizer_path(RANKS_FILE)
        )
    )
    assert {row["decoded"].decode() for row in encoded} == set(texts)
    manifests = [
        json.loads((tmp_path / "output" / f"{name}.json").read_text())
        for name, _ in STAGES
    ]
    assert [manifest["rows"] for manifest in manifests] == [3, 2, 2, 3, 3]

    corpus(spark, ["A late one."]).write.mode("append").parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="other documents"):
        run(spark, str(tmp_path), output_dir)


def test_every_training_order_prefix_preserves_source_proportions(spark):
    sources = ["a"] * 250 + ["b"] * 100 + ["c"] * 50
    docs_df = documents(
        spark,
        [generate_text(seed, 256) for seed in range(400)],
        lang=sources,
        source=sources,
    )
    mixed_df = stage(
        corpus_pipeline.mix(spark, docs_df.withColumn("n_chars", length("text")), "")
    )
    encoded = collect_rows(
        corpus_pipeline.encode(spark, mixed_df, "")
        .drop("token_ids")
        .orderBy(*TRAINING_ORDER_COLUMNS)
    )
    assert (
        len({(row["slot"], row["position"]) for row in encoded}) == len(encoded) == 600
    )
    for name, share in {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}.items():
        assert (
            np.abs(
                np.cumsum([(row["source"] == name) - share for row in encoded])
            ).max()
            < 3 * 2048 / 256
        )


TWICE = f"{generate_text(1, 40)}."
LONG = f"{generate_text(2, 50_000)}."
EDGE_CASE_ROWS = list(
    zip([None, *range(7), 8, 8, 9], [*EDGE_CASE_TEXTS, TWICE, TWICE, LONG], strict=True)
)

# Expected output of each stage. Null and empty texts count as duplicates; the row with a non-null ID is kept.
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": EDGE_CASE_ROWS[8:],
    "minhash_near_dedup": [*EDGE_CASE_ROWS[1:9], EDGE_CASE_ROWS[10]],
    "substring_dedup": [*EDGE_CASE_ROWS[:8], EDGE_CASE_ROWS[10]],
    "source_mixing": EDGE_CASE_ROWS[3:],
    "bpe_encoding": [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
}


@pytest.mark.parametrize(("name", "function"), STAGES, ids=list(dict(STAGES)))
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, tmp_path, name, function
):
    ids, texts = zip(*EDGE_CASE_ROWS, strict=True)
    result_df = function(
        spark,
        corpus(spark, texts, ids, clashing=["kept", "row", "key", "token_ids", "slot"]),
        "",
    )
    if name == "bpe_encoding":
        result_df = decode_texts(
            result_df, resolve_tokenizer_path(RANKS_FILE)
        ).withColumn("text", col("decoded").cast("string"))
    actual = Counter((row["doc_id"], row["text"]) for row in collect_rows(result_df))
    expected = Counter(EXPECTED_ROWS_BY_STAGE[name])
    assert (
        expected
        <= actual
        <= (expected + expected if name == "source_mixing" else expected)
    )
    assert collect_rows(function(spark, corpus(spark, []), str(tmp_path))) == []
