"""Evaluate web captures against URL blocklists and allowlists as of each page's fetch time.

A list is a history of timestamped entries. Each entry is valid until the next one for the same pattern, which yields
non-overlapping validity intervals. An as-of join then finds the intervals containing a capture's timestamp.

The as-of join is implemented as an equi-join. Each interval maps to at most two cells of a time grid whose cell size
is close to the interval's length, so a cell holds few intervals per pattern, and a capture probes one cell in each grid
the pattern uses. Even a hot host with a long history therefore joins only a few entries per capture, and its captures
are never sorted in a single task.

Patterns and captures are compared in canonical form (see ``urls``), so URL variants cannot bypass an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    nullif,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from crosswalk.llm.columns import pack_input_columns, unpack
from crosswalk.llm.urls import URL_PART_FIELDS, parse_url_parts
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.ordered import NextValue, OrderedGroups, sample_split_points
from crosswalk.sources.scratch import stage

# Supported entry actions, in ascending order of precedence for breaking ties.
ACTIONS = ["remove", "allow", "block"]

# Sentinel end time for open-ended intervals, in epoch microseconds. It is later than any timestamp.
OPEN_END_MICROS = 2**58

# Cell size grows by a factor of 2**4 per grid level, so a cell overlaps at most 17 intervals per pattern.
GRID_STEP_BITS = 4


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals during which each list blocked or allowed each pattern.

    Args:
        entries: ``list``, ``pattern`` (a host with an optional path and query), ``action`` (block, allow or remove)
            and ``listed_at``. Entries missing a host, a known action or a timestamp are ignored, as are duplicates.
            A null ``list`` is treated as its own list. On timestamp ties, block overrides allow, which overrides remove.

    Returns:
        ``list``, the canonical ``pattern``, ``action``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive; null
        if the entry is still active).
    """
    pattern = _pattern(
        _place(col("url.labels"), col("url.segments")), col("url.parameters")
    )
    priority = array_position(lit(ACTIONS), lower(trim("action")))
    changes = stage(
        entries.select(
            "list", "action", "listed_at", parse_url_parts("pattern").alias("url")
        )
        .filter(
            (size("url.labels") > 0) & (priority > 0) & col("listed_at").isNotNull()
        )
        .groupBy("list", pattern.alias("pattern"), col("listed_at").alias("valid_from"))
        .agg(element_at(lit(ACTIONS), F.max(priority).cast("int")).alias("action"))
    )
    histories = OrderedGroups(
        sample_split_points(changes), ["list", "pattern"], ["valid_from"]
    )
    intervals = histories.scan(
        changes, cheap_to_reread=True, valid_to=NextValue(col("valid_from"))
    )
    return intervals.filter("action <> 'remove'").select(
        "list", "pattern", "action", "valid_from", "valid_to"
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the applied rule's ``rule_list``, ``rule_pattern``, ``rule_from`` and ``rule_to``.

    A pattern matches its host and all subdomains, and its path and all subpaths. A pattern with a query matches only
    the exact path, and the parameters it names must have exactly the listed values; other parameters are ignored.
    Entries active at fetch time are ranked by longest host, then longest path, then most parameters. Ties are broken
    by preferring block over allow, then the list and pattern that sort last. Timestamps without a time zone are
    treated as UTC.

    A capture with no URL, timestamp or active matching entry is not blocked and has no rule. URLs may be any length.
    Each input row produces one output row, so duplicates are preserved, and either input may be empty. Other columns
    pass through, except that existing columns with an output column's name are overwritten.
    """
    intervals = _index_intervals(build_validity_intervals(entries))
    cells = intervals.selectExpr(
        "*",
        "explode(sequence(shiftright(start, grid), shiftright(end - 1, grid))) AS cell",
    )
    pattern_index = intervals.select("place", "names", "grid").distinct()

    packed = pack_input_columns(
        captures, url=col(url_col), at=_to_epoch_micros(captures, fetched_at_col)
    )
    max_depths = intervals.agg(F.max("labels"), F.max("segments")).first()
    host_path_keys = _build_host_path_keys(
        col("parts"), *(depth or 0 for depth in max_depths)
    )
    parsed = (
        packed.select("url", "at").dropna().withColumn("parts", parse_url_parts("url"))
    )
    matching_params = F.filter(
        "parameters", lambda param: array_contains("names", _get_parameter_name(param))
    )
    probes = (
        join_skewed(
            parsed.select("url", "at", "parts.parameters", inline(host_path_keys)),
            pattern_index,
            ["place"],
        )
        .filter("is_whole_path OR size(names) = 0")
        .select(
            "url",
            "at",
            "grid",
            _pattern(col("place"), matching_params).alias("pattern"),
        )
        .withColumn("cell", expr("shiftright(at, grid)"))
    )
    active_matches = join_skewed(probes, cells, ["pattern", "grid", "cell"]).filter(
        "start <= at AND at < end"
    )

    is_block = (col("action") == "block").alias("blocks")
    precedence = struct(
        "labels",
        "segments",
        "parameters",
        is_block,
        "list",
        "pattern",
        "valid_from",
        "valid_to",
    )
    rules = active_matches.groupBy("url", "at").agg(F.max(precedence).alias("rule"))
    return unpack(
        join_skewed(packed, rules, ["url", "at"], "left"),
        blocked=col("rule.blocks").eqNullSafe(True),
        rule_list=col("rule.list"),
        rule_pattern=col("rule.pattern"),
        rule_from=col("rule.valid_from"),
        rule_to=col("rule.valid_to"),
    )


def _index_intervals(intervals: DataFrame) -> DataFrame:
    """Add epoch bounds, the ``grid`` level, and the pattern's host/path key, parameter names and component counts."""
    parts = col("parts")
    indexed = intervals.withColumn("parts", parse_url_parts("pattern")).select(
        *intervals.columns,
        _to_epoch_micros(intervals, "valid_from").alias("start"),
        coalesce(_to_epoch_micros(intervals, "valid_to"), lit(OPEN_END_MICROS)).alias(
            "end"
        ),
        _place(parts.labels, parts.segments).alias("place"),
        array_distinct(transform(parts.parameters, _get_parameter_name)).alias("names"),
        *(size(parts[name]).alias(name) for name in URL_PART_FIELDS),
    )
    grid = expr(
        f"int(ceil(length(bin(end - start)) / {GRID_STEP_BITS}) * {GRID_STEP_BITS})"
    )
    return stage(indexed.withColumn("grid", grid))


def _get_parameter_name(parameter: Column) -> Column:
    return substring_index(parameter, "=", 1)


def _place(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _pattern(host_path: Column, parameters: Column) -> Column:
    return concat_ws("?", host_path, nullif(array_join(parameters, "&"), lit("")))


def _build_host_path_keys(
    url_parts: Column, max_labels: int, max_segments: int
) -> Column:
    """Build a join key for every combination of host suffix and path prefix, up to the given maximum depths."""
    labels = url_parts.labels
    segments = url_parts.segments

    def build_keys_for_host(n_labels: Column) -> Column:
        def build_key(depth: Column) -> Column:
            host_path = _place(
                F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, depth)
            )
            return struct(
                host_path.alias("place"),
                (depth == size(segments)).alias("is_whole_path"),
            )

        return transform(
            sequence(lit(0), least(size(segments), lit(max_segments))), build_key
        )

    label_limit = least(size(labels), lit(max_labels))
    return when(
        label_limit > 0,
        flatten(transform(sequence(lit(1), label_limit), build_keys_for_host)),
    )


def _to_epoch_micros(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, TimestampType):
        return unix_micros(column)
    since_epoch = col(column).try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("long")
