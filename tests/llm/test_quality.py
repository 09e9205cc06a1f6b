"""Tests for quality filtering: line rules, document metrics and the keep/reject verdict."""

import random
import re
import unicodedata

import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col

from crosswalk.llm.quality import (
    BOILERPLATE_PHRASES,
    QualityRules,
    first_failed_rule,
    judge_quality,
)
from crosswalk.llm.queries import quality_verdicts
from crosswalk.specs import build_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    collect_rows,
    split_words,
)
from tests.support.tables import assert_same_rows, run_sql

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SENTENCE = "The river rose overnight, and by morning the lower field was gone."

EXPECTED_RULE_BY_LINE = {
    SENTENCE: None,
    "": None,
    " \t": None,
    "Stop!": None,
    "“Is that all?”": None,
    "It ended well. Mostly": None,
    "雨が降っています。": None,
    "Prices rose by 5% in the first quarter.": None,
    "Home | News | Contact us.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "This site uses COOKIES.": "boilerplate",
    f"{SENTENCE * 3} Their privacy policy said nothing of floods.": None,
    "win$$$ big### now***.": "noise",
    "buy!! this!! today!!": "noise",
    "Read more about version 2.0": "punctuation",
    "THE BEST OFFER OF THE YEAR.": "shouting",
}


def test_returns_expected_failed_rule_for_each_line(spark):
    result_df = documents(spark, list(EXPECTED_RULE_BY_LINE)).select(
        "text", first_failed_rule(col("text"), QualityRules())
    )
    assert dict(result_df.collect()) == EXPECTED_RULE_BY_LINE


def reference_failed_rule(line):
    """Return the first rule the line fails, or None, using plain Python string operations."""
    if not (words := split_words(line)):
        return None
    n_items = len(re.split(" [|>»›·•] ", line))
    categories = set(map(unicodedata.category, line))
    has_sentence_end = any(
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…؟।")) for word in words
    ) or set(line) & set("。！？")
    failed_by_rule = {
        "navigation": n_items >= 3 and len(line) <= 25 * n_items,
        "boilerplate": len(line) <= 200
        and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        "noise": 10 * sum(map(line.removesuffix("!").count, "#*$%&<>!")) > len(line),
        "punctuation": not has_sentence_end,
        "shouting": len(line) >= 20 and categories & {"Lu", "Ll", "Lo"} == {"Lu"},
    }
    return next((name for name, failed in failed_by_rule.items() if failed), None)


def test_cleaned_texts_and_verdicts_match_reference(spark, sample):
    rng = random.Random(0)
    fragments = [
        *EXPECTED_RULE_BY_LINE,
        *EXPECTED_RULE_BY_LINE,
        " | ",
        "!",
        " ",
        "É",
        *["\n"] * 25,
        *filter(None, EDGE_CASE_TEXTS),
    ]
    texts = [
        "".join(rng.choices(fragments, k=12)) + f"\n{generate_text(seed, seed % 40)}."
        for seed in range(400)
    ]
    texts += pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()
    for row in collect_rows(judge_quality(documents(spark, texts))):
        line_results = [
            (line, reference_failed_rule(line))
            for line in (row["text"] or "").split("\n")
        ]
        removed_chars = sum(len(line) for line, rule in line_results if rule)
        total_chars = sum(len(line) for line, _ in line_results)
        assert row["clean_text"] == "\n".join(
            line for line, rule in line_results if not rule
        )
        assert row["broken_rules"] == sorted({rule for _, rule in line_results if rule})
        assert row["kept"] == (
            not row["base_failed"] and 10 * removed_chars <= 4 * total_chars
        )


def test_removes_failed_lines_and_rejects_documents_over_removal_limit(spark):
    texts = [f"Home | News | About\n{SENTENCE}\n\nAll rights reserved."]
    texts += [f"{SENTENCE}\n{'x' * removed_chars}" for removed_chars in (44, 45)]
    cleaned, at_limit, over_limit = collect_rows(judge_quality(documents(spark, texts)))
    assert (cleaned["kept"], cleaned["clean_text"]) == (True, f"{SENTENCE}\n")
    assert (cleaned["n_removed_lines"], cleaned["broken_rules"]) == (
        2,
        ["boilerplate", "navigation"],
    )
    assert (at_limit["kept"], over_limit["kept"], over_limit["base_failed"]) == (
        True,
        False,
        False,
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a a a a a a",
        "a b c d e x a b c d e",
        "#é😀\n\n\n#é😀\n#é😀 ",
        f"a b c d e {generate_text(1, 40)}. a b c d e",
    ]
    actual = [
        tuple(row)
        for row in judge_quality(documents(spark, texts))
        .select(METRIC_COLUMNS[1:])
        .collect()
    ]
    assert actual[:3] == [
        (6, 6, 0, 0, 6, True),
        (11, 11, 0, 0, 10, True),
        (3, 9, 3, 1, 0, True),
    ]
    assert (actual[3][0], *actual[3][4:]) == (50, 10, False)


def test_edge_case_long_and_repetitive_texts_match_sql_spec(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EXPECTED_RULE_BY_LINE,
        generate_text(1, 100_000, 30),
        *(generate_text(seed, 60, 3) for seed in range(20)),
    ]
    documents(spark, texts).toPandas().to_parquet(tmp_path / "documents.parquet")
    expected = run_sql(str(tmp_path), build_spec_sql("quality_measures"))
    assert_same_rows(
        quality_verdicts(spark, str(tmp_path)).select(METRIC_COLUMNS), expected
    )


def test_handles_null_ids_duplicate_rows_column_name_collisions_and_empty_table(spark):
    docs_df = documents(
        spark,
        [SENTENCE, SENTENCE, None],
        [None] * 3,
        clashing=["row", "words", "lines", "KEPT"],
    )
    actual = [
        (row["kept"], row["clean_text"], row["words"])
        for row in collect_rows(judge_quality(docs_df))
    ]
    assert actual == [
        (True, SENTENCE, "words"),
        (True, SENTENCE, "words"),
        (False, "", "words"),
    ]
    assert collect_rows(judge_quality(documents(spark, []))) == []


def test_sample_matches_sql_spec_and_quality_labels(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    assert_same_rows(
        verdicts_df.select(METRIC_COLUMNS),
        run_sql(sample, build_spec_sql("quality_measures")),
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_verdict_filter_computes_metrics_once_without_python_udfs(spark, sample):
    plan = get_executed_plan(quality_verdicts(spark, sample).filter("kept"))
    assert plan.count("Generate") == 1 and not any(
        node in plan for node in ["Python", "Arrow", "Exchange"]
    )
    assert all("regexp" not in line for line in plan.splitlines() if "Filter " in line)
