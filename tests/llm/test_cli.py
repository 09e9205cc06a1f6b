"""End-to-end tests for the corpus CLI commands, using Parquet input and output directories."""

from collections import Counter
from datetime import datetime

import pytest

from crosswalk.llm import cli
from crosswalk.llm.queries import RANKS_FILE, TOKENIZER_FILE
from crosswalk.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    collect_rows,
)

TEXTS = [
    f"{generate_text(1, 100)}.",
    replace_random_words(f"{generate_text(1, 100)}.", 1, 4),
    f"Home | News | About\n{generate_text(2, 100)}.",
    "Short.",
]


@pytest.fixture
def corpus(spark):
    return documents(spark, TEXTS, source=["web", "web", "books", "web"])


@pytest.fixture
def run(spark, monkeypatch, tmp_path_factory):
    """Return a helper that runs a CLI command on a DataFrame and reads back its output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(input_df, *args, subdir=""):
        work_dir = tmp_path_factory.mktemp("command")
        input_df.write.parquet(f"{work_dir}/input")
        cli.main(
            [*args, "--input", f"{work_dir}/input", "--output", f"{work_dir}/output"]
        )
        return spark.read.parquet(f"{work_dir}/output/{subdir}")

    return run_command


def collect_column(df, column_name):
    return [row[column_name] for row in collect_rows(df.orderBy(df.columns[0]))]


def test_cleaning_and_deduplication_commands(run, corpus):
    assert collect_column(run(corpus, "clean"), "text") == [
        *TEXTS[:2],
        f"{generate_text(2, 100)}.",
    ]
    assert collect_column(
        run(corpus, "drop_copies", "--threshold", "0.5"), "doc_id"
    ) == [0, 2, 3]
    assert list(
        map(
            bool,
            collect_column(run(corpus, "cut_repeats", "--min-words", "8"), "n_removed"),
        )
    ) == [1, 1, 0, 0]


def test_tokenization_and_scoring_commands(run, corpus):
    tokenizer_args = "--tokenizer", resolve_tokenizer_path(RANKS_FILE)
    encoded_df = run(corpus, "encode", *tokenizer_args)
    token_counts_df = run(
        corpus, "count", "--tokenizer", resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert collect_column(run(encoded_df, "decode", *tokenizer_args), "text") == TEXTS
    assert collect_column(token_counts_df, "n_tokens") == collect_column(
        encoded_df, "n_tokens"
    )
    assert collect_column(
        run(corpus, "score", *tokenizer_args, "--held-out", "source = 'books'"),
        "held_out",
    ) == [0, 0, 1, 0]


def test_mix_and_shard_commands(run, corpus):
    mixed_df = run(corpus, "mix", "--weights", '{"books": 1}', "--max-passes", "2")
    assert collect_column(mixed_df, "texts") == [[TEXTS[2]] * 2]
    shard_sizes = Counter()
    for row in collect_rows(
        run(corpus, "shard", "--max-bytes", "700", subdir="shards")
    ):
        shard_sizes[row["shard"]] += len(row["text"])
    assert max(shard_sizes.values()) <= 700 and shard_sizes.total() == len(
        "".join(TEXTS)
    )


def test_group_vectors_and_filter_urls_commands(run, spark, tmp_path):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])], ["vec_id", "embedding"]
    )
    assert collect_column(
        run(vectors_df, "group_vectors", "--threshold", "0.7", "--exact"),
        "component_id",
    ) == [1, 1, 3]
    blocklist_entry = "spam", "example.com", "block", datetime(2024, 2, 1)
    spark.createDataFrame(
        [blocklist_entry], ["list", "pattern", "action", "listed_at"]
    ).write.parquet(f"{tmp_path}/lists")
    capture_rows = [
        (month, "https://example.com/", datetime(2024, month, 1)) for month in (1, 3)
    ]
    captures_df = spark.createDataFrame(capture_rows, ["page_id", "url", "fetched_at"])
    assert collect_column(
        run(captures_df, "filter_urls", "--lists", f"{tmp_path}/lists"), "page_id"
    ) == [1]


def test_cluster_search_and_cut_later_repeats_commands(run, spark, corpus, tmp_path):
    vectors_df = spark.createDataFrame(
        [(1, [0.0]), (2, [0.5]), (3, [9.0])], ["vec_id", "embedding"]
    )
    clusters_df = run(
        vectors_df, "cluster", "--dimensions", "1", "--clusters", "2", subdir="clusters"
    )
    assert sorted(collect_column(clusters_df, "centroid")) == [[256], [9216]]
    spark.createDataFrame([(7, "short")], ["item_id", "text"]).write.parquet(
        f"{tmp_path}/queries"
    )
    assert collect_column(
        run(corpus, "search", "--queries", f"{tmp_path}/queries"), "doc_id"
    ) == [3]
    assert (
        collect_column(
            run(
                documents(spark, ["éabcé", "©abcè"]),
                "cut_later_repeats",
                "--min-bytes",
                "4",
            ),
            "text",
        )[1]
        == "©è"
    )


def test_rejects_existing_output_path(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean", "--input", f"{tmp_path}/unread", "--output", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
