"""Test that every operator preserves extra input columns, regardless of name or type."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from crosswalk.llm.bpe import encode_and_decode
from crosswalk.llm.columns import make_names_unique
from crosswalk.llm.minhash import drop_near_duplicates
from crosswalk.llm.mixing import Recipe, mix_sources
from crosswalk.llm.quality import judge_quality
from crosswalk.llm.queries import RANKS_FILE, TOKENIZER_FILE
from crosswalk.llm.sharding import write_shards
from crosswalk.llm.substrings import remove_repeats
from crosswalk.llm.token_counts import count_tokens
from crosswalk.llm.url_lists import apply_url_lists
from crosswalk.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_text

EXTRA_COLUMNS = [
    ("note", 1),
    ("note", 2),
    ("NOTE", 3),
    ("a.b", 4),
    ("a`b", 5),
    ("tags", {"k": 6}),
]

OPERATORS = {
    "quality": judge_quality,
    "near duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "mix": lambda df: mix_sources(df, Recipe([1])).documents,
    "encoding": lambda df: encode_and_decode(df, resolve_tokenizer_path(RANKS_FILE)),
    "token counts": lambda df: count_tokens(df, resolve_tokenizer_path(TOKENIZER_FILE)),
    "lists": lambda df: apply_url_lists(
        df,
        df.selectExpr(
            "source AS list",
            "url AS pattern",
            "'block' AS action",
            "fetched_at AS listed_at",
        ),
    ),
}


@pytest.fixture
def rows(spark):
    texts = [
        f"{generate_text('passage', 40)} {generate_text(seed, 40)}" for seed in range(2)
    ]
    base_df = documents(spark, texts, source=["web"] * 2, url=["example.com"] * 2)
    extra_columns = [lit(value).alias(name) for name, value in EXTRA_COLUMNS[:-1]]
    return base_df.select(
        *extra_columns,
        expr("map('k', 6) AS tags"),
        "*",
        lit(datetime(2024, 1, 1)).alias("fetched_at"),
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=list(OPERATORS))
def test_preserves_extra_column_names_and_values(rows, operator):
    result_df = operator(rows)
    assert [
        list(zip(result_df.columns, row, strict=True))[: len(EXTRA_COLUMNS)]
        for row in result_df.collect()
    ] == [EXTRA_COLUMNS] * 2


def test_output_column_replaces_all_input_columns_with_same_name(rows):
    quality_df = judge_quality(
        rows.select("*", lit("a").alias("n_words"), lit("b").alias("N_WORDS"))
    )
    assert [row.n_words for row in quality_df.select("n_words").collect()] == [80, 80]


def test_write_shards_renames_duplicate_columns(rows, tmp_path):
    shards_df, _ = write_shards(rows, str(tmp_path))
    assert tuple(shards_df.select("note", "note_", "NOTE__").first()) == (1, 2, 3)


def test_suffixed_name_does_not_collide_with_later_column():
    assert make_names_unique(["a", "A", "a_", "b"], "_") == ["a", "A__", "a_", "b"]
