"""Mix sources by target weight, keeping the proportions stable throughout the training order.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The training order
is a sequence of slots, one per block. Slot ``i`` maps to the point ``i / phi mod 1`` of the golden-ratio sequence, and
the cumulative weights assign that point to a source. A source's ``n``-th slot is then joined to its ``n``-th block.
In any contiguous range of slots, each source is within a few blocks of its target share, whereas the error of random
sampling would grow with the square root of the range's length.

Planning uses only ids and sizes. Neither a source nor a long list of sources is sorted in a single task, and only
a few aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crosswalk.llm.columns import (
    WORD_PATTERN,
    bind_once,
    pack_input_columns,
    sanitize_text,
    unpack,
)
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    RunningSum,
    sample_split_points,
    row_number,
)
from crosswalk.sources.scratch import stage

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Running sums are partitioned: a source's shuffled documents into 2**12 hash ranges, its slots into runs of 2**16.
SHUFFLE_RANGE_BITS = 12
SLOT_RUN_BITS = 16

# Bin size for the range join that assigns points to sources.
POINTS_PER_CELL = 1024

WORD_AND_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources.

    Attributes:
        weights: Weight per source; unlisted sources get 0. A plain sequence is instead assigned cyclically to
            the sources, sorted by code point with null last.
        budget: Number of words to sample, as a multiple of the total word count.
        max_passes: Maximum number of epochs per source. Any shortfall is redistributed by weight.
        block_words: Number of words per block. Only a source's last block may have fewer.
        seed: Random seed for shuffling documents.
    """

    weights: Weights
    budget: float = 1.0
    max_passes: float = 1.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_passes) < 0
            or self.block_words < 1
        ):
            raise ValueError(
                "A recipe needs weights, no negative number, and at least one word per block"
            )


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a planned mix.

    Attributes:
        sources: One row per source, with ``source_size``, ``weight`` and ``target``. Each source supplies its target
            rounded down to whole words.
        blocks: The training order. Each row places ``n_words`` words of a document, starting at ``first_word``, at
            ``position`` in the block for ``slot``; ``epoch`` is the pass over its source. All indices are zero-based.
        sequences: The text of each block. One row per ``slot``, with its source, ``n_words``, and the ``doc_ids`` and
            ``texts`` of its chunks in order. Whitespace after each word is preserved.
        usage: One row per input row, with its id, ``size``, ``source_size``, ``target``, sampled word count
            (``taken``), source, and the ``first_slot`` and ``last_slot`` that contain any of its words.
        documents: The input rows, repeated once for each epoch that samples at least half of their words.
        scheduled: ``documents`` with each row's starting ``slot`` and ``position``, which define the training order.
    """

    sources: DataFrame
    blocks: DataFrame
    sequences: DataFrame
    usage: DataFrame
    documents: DataFrame
    scheduled: DataFrame


def mix_sources(
    rows: DataFrame,
    config: Recipe,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Build a mix plan that is deterministic for the given data and seed, regardless of row order or partitioning.

    Null is treated as a regular source, and ids may be null. Null or empty texts have size 0 and are never sampled;
    long texts span as many blocks as needed. Duplicate rows count as separate documents. Ties in the shuffled order
    are broken by id. Empty input returns an empty mix. Other columns are not read and are passed through to
    ``MixPlan.documents``; rows with the same id, source and text are assumed to match in those columns too.
    """
    key = struct(
        col(doc_id).alias("id"),
        col(source).alias("source"),
        xxhash64(sanitize_text(text)).alias("hash"),
    )
    word_count = regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = stage(
        rows.select(
            key.alias("key"),
            word_count.alias("size"),
            monotonically_increasing_id().alias("number"),
        )
    )
    doc_sizes_df = doc_sizes_df.withColumn("origin", struct("key.source"))
    sources_df = stage(
        _allocate_source_targets(
            stage(
                doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
            ),
            config,
        )
    )
    doc_sizes_df = join_skewed(doc_sizes_df, sources_df, ["origin"])

    chunks_df = _split_into_blocks(doc_sizes_df, config).join(
        _build_slot_schedule(sources_df), ["source_index", "block"]
    )
    sampled_words = F.sum("n_words").alias("taken")
    slot_bounds = F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    usage_df = doc_sizes_df.join(
        chunks_df.groupBy("number").agg(sampled_words, *slot_bounds), "number", "left"
    ).fillna(0, ["taken"])

    # Only a document's first chunk in each epoch can start mid-block, so the max position is its start position.
    start_aggs = F.min("slot").alias("slot"), F.max("position").alias("position")
    doc_epochs_df = (
        chunks_df.groupBy("number", "epoch", "key", "size")
        .agg(sampled_words, *start_aggs)
        .filter("2 * taken >= size")
    )
    sampled_df = (
        pack_input_columns(rows, key=key)
        .dropDuplicates(["key"])
        .join(doc_epochs_df.select("key", "slot", "position"), "key")
    )
    texts_df = rows.select(
        key.alias("key"), sanitize_text(text).alias("text")
    ).distinct()
    id_col = col("key.id").alias(doc_id)
    source_col = col("key.source").alias(source)
    return MixPlan(
        sources=sources_df.select(
            col("origin.source").alias(source), "source_size", "weight", "target"
        ),
        blocks=chunks_df.select(
            "slot", "position", source_col, id_col, "epoch", "first_word", "n_words"
        ),
        sequences=_build_block_texts(chunks_df, texts_df).withColumnRenamed(
            "source", source
        ),
        usage=usage_df.select(
            id_col,
            "size",
            "source_size",
            "target",
            "taken",
            source_col,
            "first_slot",
            "last_slot",
        ),
        documents=unpack(sampled_df),
        scheduled=unpack(sampled_df, slot=col("slot"), position=col("position")),
    )


def golden_step(num_slots: int) -> int:
    """Return the step ``g`` such that ``i * g mod num_slots`` is a discrete golden-ratio sequence.

    The step is coprime with ``num_slots``, so each point is visited once and each source gets its exact slot count.
    Among steps near ``num_slots / phi``, it minimizes the sum of continued-fraction terms, which bounds the discrepancy.
    """

    def discrepancy_bound(step: int) -> float:
        dividend, term_sum = num_slots, 0
        while step:
            term_sum, dividend, step = (
                term_sum + dividend // step,
                step,
                dividend % step,
            )
        return term_sum if dividend == 1 else math.inf

    ideal_step = round(num_slots / GOLDEN_RATIO)
    return min(
        range(max(1, ideal_step - 64), ideal_step + 65),
        key=lambda step: (discrepancy_bound(step), abs(step - ideal_step)),
    )


def _get_source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_index") % len(weights)
        ]
    cases = (
        when(col("origin.source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _allocate_source_targets(sources: DataFrame, config: Recipe) -> DataFrame:
    """Add each source's target word count and point range, using water-filling allocation.

    Sources saturate in order of size per unit weight. For each source, assume all earlier ones are saturated and
    divide the remaining budget by the remaining weight. The highest of these levels spends the budget exactly.
    """
    num_sources, total_words = sources.agg(count("*"), F.sum("source_size")).first()

    def scan_in_order(
        rows: DataFrame, order: list[Column], **measures: WindowMeasure
    ) -> DataFrame:
        rows = rows.withColumns({"whole": lit(True), "order": struct(*order)})
        ordered_groups = OrderedGroups(
            sample_split_points(rows), ["whole"], ["order"], largest=num_sources
        )
        return ordered_groups.scan(rows, cheap_to_reread=True, **measures).drop(
            "whole", "order"
        )

    name = col("origin.source")
    size = col("source_size")
    weight = col("weight")
    sources = scan_in_order(sources, [name.isNull(), name], source_index=row_number())
    sources = sources.withColumn("source_index", (col("source_index") - 1).cast("int"))
    sources = stage(sources.withColumn("weight", _get_source_weight(config.weights)))

    weighted_df = sources.filter(weight > 0)
    max_passes = float(config.max_passes)
    saturated_words = (weighted_df.agg(F.sum(size)).first()[0] or 0) - col("open_words")
    reverse_saturation_order = [-size / weight, col("source_index")]
    cumulative_df = scan_in_order(
        weighted_df,
        reverse_saturation_order,
        open_words=RunningSum(size),
        open_weight=RunningSum(weight),
    )
    remaining_budget = (total_words or 0) * float(
        config.budget
    ) - saturated_words * max_passes
    words_per_weight = (
        cumulative_df.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )

    sources = (
        sources.withColumn(
            "target", least(size * max_passes, weight * words_per_weight)
        )
        .withColumn("quota", floor(F.round("target", 6)))
        .withColumn("points", ceil(col("quota") / config.block_words))
    )
    offsets_df = scan_in_order(
        sources, [col("source_index")], first_point=RunningSum(col("points"))
    )
    return offsets_df.withColumn("first_point", col("first_point") - col("points"))


def _build_slot_schedule(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` the ``source_index`` whose range contains its point, and that source's next ``block``."""
    num_slots = sources.agg(F.sum("points")).first()[0] or 0
    point = (
        col("slot").cast("decimal(19)")
        * golden_step(max(num_slots, 1))
        % max(num_slots, 1)
    )
    points_df = (
        sources.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )

    def get_cell(value: Column) -> Column:
        return floor(value / POINTS_PER_CELL)

    first_point = col("first_point")
    last_point = col("first_point") + col("points") - 1
    source_cells_df = sources.filter("points > 0").withColumn(
        "cell", explode(sequence(get_cell(first_point), get_cell(last_point)))
    )
    assigned_df = (
        points_df.withColumn("cell", get_cell(col("point")))
        .join(source_cells_df, "cell")
        .filter(col("point").between(first_point, last_point))
        .select(
            "slot",
            "source_index",
            shiftright("slot", SLOT_RUN_BITS).alias("range"),
            lit(1).alias("size"),
        )
    )
    return _add_start_offset(assigned_df, ["source_index"], ["slot"]).select(
        "slot", "source_index", col("start").alias("block")
    )


def _split_into_blocks(doc_sizes_df: DataFrame, config: Recipe) -> DataFrame:
    """Split each document into one chunk per ``block`` of its source that it overlaps, reshuffling every epoch."""
    last_epoch = expr("(quota - 1) div source_size")
    doc_epochs_df = (
        doc_sizes_df.filter("size > 0 AND quota > 0")
        .select("number", "key", "size", "source_index", "source_size", "quota")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64("key", "epoch", lit(config.seed)))
        .withColumn("range", shiftright("turn", 64 - SHUFFLE_RANGE_BITS))
    )
    start = col("epoch") * col("source_size") + col("start")
    end = least(start + col("size"), "quota")
    blocks = sequence(
        floor(start / config.block_words), floor((end - 1) / config.block_words)
    )
    block_start = col("block") * config.block_words
    chunk_start = greatest(start, block_start)
    chunk_end = least(end, block_start + config.block_words)
    return (
        _add_start_offset(
            doc_epochs_df, ["source_index", "epoch"], ["turn", "key", "number"]
        )
        .filter(start < end)
        .withColumn("block", explode(blocks))
        .withColumn("position", chunk_start - block_start)
        .withColumns(
            {"first_word": chunk_start - start, "n_words": chunk_end - chunk_start}
        )
    )


def _build_block_texts(chunks_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Assemble the text for each slot. Each document is joined and split once, however many blocks it spans."""

    def extract_chunks(words: Column) -> Column:
        def with_text(chunk: Column) -> Column:
            return chunk.withField(
                "text",
                array_join(F.slice(words, chunk.first_word + 1, chunk.n_words), ""),
            )

        return transform("pieces", with_text)

    chunk = struct(
        "slot",
        "position",
        *(col(name).cast("int").alias(name) for name in ["first_word", "n_words"]),
    )
    doc_chunks_df = chunks_df.groupBy("number", "key").agg(
        collect_list(chunk).alias("pieces")
    )
    sorted_chunks = sort_array(collect_list(struct("position", "id", "text")))
    return (
        join_skewed(doc_chunks_df, texts, ["key"])
        .select(
            "key.id",
            "key.source",
            inline(
                bind_once(
                    regexp_extract_all("text", lit(WORD_AND_WHITESPACE_PATTERN), 0),
                    extract_chunks,
                )
            ),
        )
        .groupBy("slot", "source")
        .agg(F.sum("n_words").alias("n_words"), sorted_chunks.alias("parts"))
        .selectExpr(
            "slot", "source", "n_words", "parts.id AS doc_ids", "parts.text AS texts"
        )
    )


def _add_start_offset(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``start``, the exclusive running sum of ``size`` per group. ``range`` partitions each group across tasks."""

    def sum_preceding(partition_cols: list[str], sort_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    range_keys = [*group, "range"]
    totals_df = rows.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    offsets_df = totals_df.select(
        *range_keys, sum_preceding(group, ["range"]).alias("start")
    )
    return rows.join(offsets_df, range_keys).withColumn(
        "start", col("start") + sum_preceding(range_keys, order)
    )
