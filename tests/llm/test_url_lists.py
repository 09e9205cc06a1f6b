"""Tests for the point-in-time URL list join, checked against replaying each list up to the fetch time."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from crosswalk.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from crosswalk.llm.urls import canonical
from crosswalk.operators.literals import create_parameter_table
from crosswalk.sources.schemas import TEXT, make_schema
from tests.llm.corpus import collect_rows

ENTRY_SCHEMA = make_schema(list=TEXT, pattern=TEXT, action=TEXT, listed_at=TEXT)
CAPTURE_SCHEMA = make_schema(url=TEXT, fetched_at=TEXT)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(day_of_month):
    return datetime(2024, 3, day_of_month, 2, 30)


def create_timestamped_df(spark, schema, rows, time_type="timestamp_ntz"):
    """Create a DataFrame from the rows, parsing the last column as a UTC timestamp."""
    timestamp_col = schema.names[-1]
    return create_parameter_table(spark, rows, schema).withColumn(
        timestamp_col, concat(timestamp_col, lit("Z")).cast(time_type)
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTPS://Shop.Example.com/", "Block", day(1)),
        ("spam", "shop.example.com", "remove", day(5)),
        ("spam", "shop.example.com", "allow", day(9)),
        ("spam", "shop.example.com", "block", day(9)),
        ("spam", "shop.example.com", "block", day(9)),
        (None, "shop.example.com", "allow", day(2)),
        *[("spam", None, "block", day(1)), ("spam", "", "block", day(1))],
        *[
            ("spam", "a.test", None, day(1)),
            ("spam", "a.test", "warn", day(1)),
            ("spam", "a.test", "block", None),
        ],
    ]
    actual = collect_rows(
        build_validity_intervals(create_timestamped_df(spark, ENTRY_SCHEMA, entries))
    )
    assert {row["pattern"] for row in actual} == {"shop.example.com"}
    intervals = Counter(
        (row["list"], row["action"], row["valid_from"], row["valid_to"])
        for row in actual
    )
    expected = [
        ("spam", "block", day(1), day(5)),
        ("spam", "block", day(9), None),
        (None, "allow", day(2), None),
    ]
    assert intervals == Counter(expected)


def test_blocked_flags_match_hand_computed_values(spark):
    entries = [
        ("spam", "example.com", "block", day(10)),
        ("spam", "example.com", "remove", day(20)),
        ("partners", "example.com/docs", "allow", day(12)),
    ]
    expected = {
        ("http://example.com/", day(10) - ONE_MICROSECOND): False,
        ("http://example.com/", day(10)): True,
        ("http://example.com/", day(20) - ONE_MICROSECOND): True,
        ("http://example.com/", day(20)): False,
        ("https://guest@WWW.Example.COM.:8443/a?b#c", day(15)): True,
        ("example.com:80/" + "a/" * 50_000, day(15)): True,
        ("http://notexample.com/", day(15)): False,
        ("http://example.com.example.net/example.com", day(15)): False,
        ("http://example.com/docs/start", day(11)): True,
        ("http://example.com/docs/start", day(12)): False,
        ("http://example.com/docsearch", day(12)): True,
        ("http://example.com/", None): False,
        (None, day(15)): False,
        ("", day(15)): False,
    }
    captures_df = create_timestamped_df(
        spark, CAPTURE_SCHEMA, [*expected, *expected]
    ).selectExpr("*", "1 AS at", "2 AS pattern", "3 AS blocked")
    actual = collect_rows(
        apply_url_lists(
            captures_df, create_timestamped_df(spark, ENTRY_SCHEMA, entries)
        )
    )
    assert len(actual) == 2 * len(expected) and all(
        (row["at"], row["pattern"]) == (1, 2) for row in actual
    )
    assert {
        (row["url"], row["fetched_at"]): row["blocked"] for row in actual
    } == expected


def test_patterns_match_query_parameters_and_equivalent_url_forms(spark):
    blocked_patterns = [
        "blog.test/?p=7",
        "video.test/watch?v=bad",
        "f.test/t?id=1",
        "f.test/t?id=2",
        "q.test/s?b=2&a=x+y",
    ]
    entries = [
        ("spam", pattern, "block", day(1))
        for pattern in [*blocked_patterns, "a.test/spam", "Bücher.test/é"]
    ]
    entries += [
        ("spam", "f.test/t?id=2", "remove", day(2)),
        ("ours", "a.test/spam?keep", "allow", day(2)),
    ]
    expected = {
        **{"blog.test/?p=7": True, "blog.test?utm=x&p=7#top": True},
        **{"blog.test/": False, "blog.test/?p=70": False, "blog.test/about?p=7": False},
        **{"www.video.test/watch?v=%62ad": True, "video.test/watch?v=good": False},
        **{"f.test/t?id=1": True, "f.test/t?id=2": False},
        **{"q.test/s?a=x%20y&c=3&b=2": True, "q.test/s?b=2": False},
        **{
            "a.test/%73pam": True,
            "a.test/%2573pam": True,
            "a.test/x/../spam": True,
            "a.test/./%2e%2e//spam/1": True,
        },
        **{
            "a.test/spam/../ham": False,
            "a.test/spam?other": True,
            "a.test/spam?keep=": False,
        },
        **{
            "xn--bcher-kva.test/%C3%A9": True,
            "B%C3%9CCHER。test/%c3%a9": True,
            "bucher.test/é": False,
        },
    }
    captures_df = create_timestamped_df(
        spark, CAPTURE_SCHEMA, [(f"https://{url}", day(3)) for url in expected]
    )
    actual = collect_rows(
        apply_url_lists(
            captures_df, create_timestamped_df(spark, ENTRY_SCHEMA, entries)
        )
    )
    assert {
        row["url"].removeprefix("https://"): row["blocked"] for row in actual
    } == expected


@given(
    st.lists(
        st.sampled_from(
            [*"/\\.?&=#+ %aü", "%25", "%2F", "%3F", "%26", "%2B", "%ff", ".."]
        )
    ).map("".join)
)
def test_url_canonicalization_is_idempotent(url_suffix):
    labels, segments, parameters = parts = canonical(f"Ü.test/{url_suffix}")
    assert (
        canonical(f"{'/'.join(['.'.join(labels), *segments])}?{'&'.join(parameters)}")
        == parts
    )


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_long_random_histories_match_reference_replay(spark, time_type):
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.a.test", "b.test"]
    paths = ["", "/x", "/x/y", "/y"]

    def generate_timestamp():
        return datetime(1970, 1, 1) + ONE_MICROSECOND * rng.choice(
            [-1, 1]
        ) * rng.randrange(10 ** rng.randrange(1, 16))

    entries = [
        (*map(rng.choice, ["pq", hosts, paths, ACTIONS]), generate_timestamp())
        for _ in range(900)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), generate_timestamp()) for _ in range(600)
    ]
    entries.sort(key=lambda entry: (entry[4], ACTIONS.index(entry[3])))

    def reference_is_blocked(host, path, fetched_at):
        latest_actions = {
            entry[:3]: entry[3] for entry in entries if entry[4] <= fetched_at
        }
        matching_rules = [
            (len(listed_host), len(listed_path), action == "block")
            for (_, listed_host, listed_path), action in latest_actions.items()
            if action != "remove"
            and f".{host}".endswith(f".{listed_host}")
            and path.startswith(listed_path)
        ]
        return max(matching_rules, default=[False])[-1]

    indexed_captures = [
        (f"http://{host}{path}#{index:03}", fetched_at)
        for index, (host, path, fetched_at) in enumerate(captures)
    ]
    result_df = apply_url_lists(
        create_timestamped_df(spark, CAPTURE_SCHEMA, indexed_captures, time_type),
        create_timestamped_df(
            spark,
            ENTRY_SCHEMA,
            [
                (name, host + path, action, listed_at)
                for name, host, path, action, listed_at in entries
            ],
        ),
    )
    sorted_rows = sorted(collect_rows(result_df), key=lambda row: row["url"][-3:])
    assert [row["blocked"] for row in sorted_rows] == [
        reference_is_blocked(*capture) for capture in captures
    ]


def test_handles_empty_captures_or_entries(spark):
    entries = [("spam", "a.test", "block", day(1))]
    captures = [("http://a.test", day(2))]
    assert (
        collect_rows(
            apply_url_lists(
                create_timestamped_df(spark, CAPTURE_SCHEMA, []),
                create_timestamped_df(spark, ENTRY_SCHEMA, entries),
            )
        )
        == []
    )
    (row,) = collect_rows(
        apply_url_lists(
            create_timestamped_df(spark, CAPTURE_SCHEMA, captures),
            create_timestamped_df(spark, ENTRY_SCHEMA, []),
        )
    )
    assert (row["blocked"], row["rule_pattern"]) == (False, None)
