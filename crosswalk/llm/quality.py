"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

Uses only built-in, row-wise expressions, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crosswalk.llm.columns import (
    WORD_PATTERN,
    bind_once,
    pack_input_columns,
    sanitize_text,
    unpack,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&<>!]"
MENU_SEPARATOR_PATTERN = r" [|>»›·•] "
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""

# Lowercase phrases found in cookie banners, legal footers, sign-up prompts and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document-level and line-level quality rules.

    Attributes:
        min_words: Documents with fewer words are rejected.
        repeat_window: Size of the word n-grams used to detect repetition within a document.
        max_repeat_percent: Documents with a higher percentage of words in repeated n-grams are rejected.
        max_lost_percent: Documents with a higher percentage of line characters in failed lines are rejected.
        max_noise_percent: Lines with a higher percentage of symbols and exclamation marks fail.
        menu_item_chars: Maximum average item length for a line of three or more delimited items to be navigation.
        min_shouting_chars: Minimum length at which an all-uppercase line fails.
        max_boilerplate_chars: Longer lines are exempt from the boilerplate rule.
        boilerplate_phrases: Phrases that mark a line as boilerplate, matched case-insensitively.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_lost_percent: int = 40
    max_noise_percent: int = 10
    menu_item_chars: int = 25
    min_shouting_chars: int = 20
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def judge_quality(
    rows: DataFrame, text: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    Metrics of the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that duplicate an earlier line), ``n_repeat_words`` (words in repeated n-grams,
    including the first occurrence) and ``base_failed`` (too short or too repetitive). Results of the line rules:
    ``n_removed_lines``, ``removed_chars``, ``broken_rules`` and ``clean_text``. ``kept`` marks documents that pass.

    A value exactly at a threshold passes. Lines without words are never removed. Null or empty texts get 0 for all
    metrics and are rejected; long texts are not truncated. There is one output row per input row, so duplicates are
    preserved and empty input returns no rows. Other columns pass through, including nulls, but any column with the
    same name as an output column is overwritten.
    """
    # Predicate pushdown copies an expression into every filter on it; a generator prevents that.
    metrics_df = pack_input_columns(rows, text=sanitize_text(text)).select(
        "row",
        inline(
            array(
                struct(
                    _compute_word_metrics(rules).alias("words"),
                    _compute_line_metrics(rules).alias("lines"),
                )
            )
        ),
    )
    word_metrics = col("words")
    line_metrics = col("lines")
    too_repetitive = (
        100 * word_metrics.n_repeat_words
        > rules.max_repeat_percent * word_metrics.n_words
    )
    base_failed = (word_metrics.n_words < rules.min_words) | too_repetitive
    return unpack(
        metrics_df,
        n_words=word_metrics.n_words,
        word_chars=word_metrics.word_chars,
        n_symbols=word_metrics.n_symbols,
        n_dup_lines=line_metrics.n_dup_lines,
        n_repeat_words=word_metrics.n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (
            100 * line_metrics.removed_chars
            <= rules.max_lost_percent * line_metrics.line_chars
        ),
        n_removed_lines=line_metrics.n_removed_lines,
        removed_chars=line_metrics.removed_chars,
        broken_rules=line_metrics.broken_rules,
        clean_text=line_metrics.clean_text,
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes all of them."""
    line_length = length(line).cast("long")
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    item_count = _count_matches(line, MENU_SEPARATOR_PATTERN) + 1
    is_menu = bind_once(
        item_count,
        lambda count: (count > 2) & (line_length <= rules.menu_item_chars * count),
    )
    is_uppercase = ~line.rlike(r"[\p{Ll}\p{Lo}]") & line.rlike(r"\p{Lu}")
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu, "navigation")
        .when(
            (line_length <= rules.max_boilerplate_chars)
            & line.rlike(f"(?iu){boilerplate_pattern}"),
            "boilerplate",
        )
        .when(
            100 * (_count_matches(line, NOISE_PATTERN) - line.endswith("!").cast("int"))
            > rules.max_noise_percent * line_length,
            "noise",
        )
        .when(~line.rlike(SENTENCE_END_PATTERN), "punctuation")
        .when(is_uppercase & (line_length >= rules.min_shouting_chars), "shouting")
    )


def _compute_word_metrics(rules: QualityRules) -> Column:
    def build_metrics(words: Column) -> Column:
        return struct(
            _size(words).alias("n_words"),
            _count_chars(words).alias("word_chars"),
            _count_matches(col("text"), SYMBOL_PATTERN).alias("n_symbols"),
            _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
        )

    return bind_once(split_words(col("text")), build_metrics)


def _compute_line_metrics(rules: QualityRules) -> Column:
    def check_line(line: Column) -> Column:
        return struct(line.alias("line"), first_failed_rule(line, rules).alias("rule"))

    def build_metrics(checked_lines: Column) -> Column:
        failed_lines = F.filter(checked_lines, lambda x: x.rule.isNotNull())
        lines_with_words = F.filter(
            checked_lines.line, lambda line: line.rlike(WORD_PATTERN)
        )
        return struct(
            bind_once(
                lines_with_words,
                lambda lines: _size(lines) - _size(array_distinct(lines)),
            ).alias("n_dup_lines"),
            _count_chars(checked_lines.line).alias("line_chars"),
            _size(failed_lines).alias("n_removed_lines"),
            _count_chars(failed_lines.line).alias("removed_chars"),
            sort_array(array_distinct(failed_lines.rule)).alias("broken_rules"),
            array_join(
                F.filter(checked_lines, lambda x: x.rule.isNull()).line, "\n"
            ).alias("clean_text"),
        )

    return bind_once(transform(split("text", "\n"), check_line), build_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts that have none."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).window == ngram.window) | (
                get(sorted_ngrams, i + 1).window == ngram.window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - ngram_size + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, ngram_size), " ")
    )
    return (
        when(size(words) > ngram_size, bind_once(ngrams, count_from_ngrams))
        .otherwise(0)
        .cast("long")
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _size(items: Column) -> Column:
    return size(items).cast("long")


def _count_chars(strings: Column) -> Column:
    return length(array_join(strings, "")).cast("long")
