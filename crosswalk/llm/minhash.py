"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are collapsed into one node, whose ProbMinHash signature is split into LSH bands.
2. Nodes that share a bucket, directly or transitively, form a candidate group (the ``family`` column). Each node is
   linked only to the minimum node in its bucket, which avoids generating all pairs within a bucket.
3. A group that fits in one block is verified in a single task, which returns a spanning forest of the verified edges.

Larger groups are also verified without losing any edges. Prefix filtering splits up groups that are connected only
by a common passage: members must also share one of their rarest shingles, as all similar texts do. Groups that are
still too large are partitioned into blocks, with the most representative member (the pivot) replicated to each block.
This connects a group of near duplicates in linear time. Members not connected to the pivot are compared with the
others using compact sketches, which give an upper bound on similarity. A text is shuffled again only for comparisons
that its sketch cannot rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
)

from crosswalk.llm.batches import (
    make_list_array,
    map_texts,
    sizes_to_offsets,
    rebatch,
    mix64,
    make_struct_array,
)
from crosswalk.llm.classes import collapse_exact_duplicates, add_connected_components
from crosswalk.llm.columns import pack_input_columns, sanitize_text, unpack
from crosswalk.llm.shingles import SKETCH_SCHEMA, Shingles, Sketches
from crosswalk.operators.components import connected_components
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.sources.scratch import stage

# Even a one-word text needs over a thousand random draws, so signature batches are capped by text count and by bytes.
SIGNATURE_BATCH_SIZE = 128

# A sketch is one eighth the size of its text, so one task can compare two groups of this many blocks.
BLOCKS_PER_FILTER_GROUP = 8

# Floating-point tolerance, so that a similarity exactly at the threshold passes.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: Minimum probability Jaccard similarity for two texts to match, with shingles weighted by count.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands per signature.
        band_size: Number of registers per band. A pair shares no band with probability ``(1 - s**band_size)**bands``:
            by default 6 in 100,000 at a similarity of 0.8, and 3 in 10 million at 0.85.
        block_shingles: Approximate number of shingles per block. Does not affect which candidates are verified.
        block_texts: Approximate maximum number of texts per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_shingles: int = 200_000
    block_texts: int = 500

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_size,
            self.block_shingles,
            self.block_texts,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive"
            )

    @classmethod
    def at_least(cls, threshold: float, max_miss_rate: float = 1e-4) -> Similarity:
        """Build a config whose false negative rate at the threshold is at most ``max_miss_rate``.

        The default bands are tuned for 0.8 and would miss most pairs at 0.5. This picks the largest (most selective)
        band size that meets the target within the default signature length. If none does, it falls back to as many
        single-register bands as needed.
        """
        if not (0 < threshold <= 1 and 0 < max_miss_rate < 1):
            raise ValueError(
                "The threshold must lie in (0, 1], and the chance of a miss in (0, 1)"
            )
        num_registers = cls.bands * cls.band_size
        for band_size in range(num_registers, 0, -1):
            if (1 - threshold**band_size) ** (
                bands := num_registers // band_size
            ) <= max_miss_rate:
                return cls(threshold, bands=bands, band_size=band_size)
        return cls(
            threshold,
            bands=math.ceil(math.log(max_miss_rate) / math.log1p(-threshold)),
            band_size=1,
        )


def find_near_duplicates(
    rows: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group the documents that are near duplicates, directly or through others. Case and white space do not count.

    Null and empty texts are copies of each other; any other text without words matches only itself. Long texts are
    compared whole. Repeated rows are copies and get the same result. A null id counts as the highest, and ties
    between ids go by a hash of the text. An empty table gives no rows. Other columns are not read.

    Returns:
        Per row: its id, ``class_id`` (the lowest id of its class), ``class_size`` (rows) and ``kept``, which is true
        for the one document that stands for the class.
    """
    hashed_df, clusters_df = _cluster_documents(rows, similarity, doc_id, text)
    joined_df = join_skewed(
        hashed_df.select(col("id").alias("own_id"), "digest"), clusters_df, ["digest"]
    )
    is_representative = (col("node") == col("leader")) & col("own_id").eqNullSafe(
        col("class_id")
    )
    return joined_df.select(
        col("own_id").alias(doc_id),
        "class_id",
        "class_size",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    rows: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one copy of each row that ``find_near_duplicates`` keeps, with all columns unchanged."""
    _, clusters_df = _cluster_documents(rows, similarity, doc_id, text)
    representatives_df = clusters_df.filter("node = leader").select(
        struct("id", "digest").alias("key")
    )
    packed_df = pack_input_columns(
        rows, key=struct(col(doc_id).alias("id"), _hash_text(sanitize_text(text)))
    )
    return unpack(
        packed_df.dropDuplicates(["key"]).join(representatives_df, "key", "left_semi")
    )


def _hash_text(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def _cluster_documents(
    rows: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ``id`` and ``digest`` of each row, and the cluster assignment of each digest."""
    texts_df = rows.select(
        col(doc_id).alias("id"),
        _hash_text(sanitize_text(text)),
        sanitize_text(text).alias("text"),
    )
    sketch = map_texts(
        lambda: partial(_compute_lsh_buckets, similarity),
        "buckets array<long>, load double",
        col("text"),
    )
    hashed_df = stage(
        texts_df.withColumn("sketch", sketch).select("id", "digest", "sketch.*")
    )
    nodes_df = collapse_exact_duplicates(hashed_df, "digest")

    groups_df = _families(nodes_df.select("node", explode("buckets").alias("bucket")))
    candidates_df = _assign_blocks(
        stage(groups_df.join(nodes_df.drop("buckets"), "node")), ["family"]
    )
    # Include the id in the join key to avoid skew from many copies of the same text.
    join_key = struct("id", "digest").alias("key")
    candidates_df = candidates_df.select(join_key, "node", "load", "family", "blocks")
    candidates_df = stage(
        texts_df.select(join_key, "text")
        .dropDuplicates(["key"])
        .join(candidates_df, "key")
    )

    edges_df = _verify(candidates_df.filter("blocks = 1"), ["family"], similarity)
    if not (oversized_df := candidates_df.filter("blocks > 1")).isEmpty():
        edges_df = edges_df.unionByName(
            _verify_in_blocks(
                _regroup_by_prefix_filter(oversized_df, similarity), similarity
            )
        )
    return hashed_df, add_connected_components(
        nodes_df.select("node", "digest", "id", "copies"), edges_df
    )


def _compute_lsh_buckets(similarity: Similarity, texts: pa.Array) -> pa.Array:
    """Compute each text's LSH bucket per band (none if it has no words) and the fraction of a block it occupies."""
    results = []
    for start in range(0, len(texts), SIGNATURE_BATCH_SIZE):
        shingles = Shingles(
            texts[start : start + SIGNATURE_BATCH_SIZE], similarity.shingle_words
        )
        shingle_counts = np.diff(shingles.bounds)
        signatures = shingles.signatures(similarity.bands * similarity.band_size)[
            shingle_counts > 0
        ]
        buckets = np.arange(similarity.bands, dtype=np.uint64)
        for registers in np.split(signatures, similarity.band_size, axis=1):
            buckets = mix64(buckets + registers)
        buckets = make_list_array(
            buckets.ravel().view(np.int64),
            sizes_to_offsets((shingle_counts > 0) * similarity.bands),
        )
        load = np.maximum(
            shingle_counts / similarity.block_shingles, 1 / similarity.block_texts
        )
        results.append(make_struct_array(buckets=buckets, load=load))
    return pa.concat_arrays(results)


def _families(node_buckets_df: DataFrame) -> DataFrame:
    """Return the candidate group (``family``) and summed bucket sizes (``company``) of nodes that share a bucket."""
    hubs_df = node_buckets_df.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("company")
    )
    total_bucket_size = F.sum("company").alias("company")
    edges_df = stage(
        join_skewed(node_buckets_df, hubs_df.filter("company > 1"), ["bucket"])
        .groupBy("node", "hub")
        .agg(total_bucket_size)
    )
    components_df = connected_components(
        edges_df.filter("hub <> node").selectExpr("hub AS a", "node AS b")
    )
    return (
        edges_df.groupBy("node")
        .agg(total_bucket_size)
        .join(components_df.withColumnRenamed("component", "family"), "node")
    )


def _block_count() -> Column:
    return least(ceil(F.sum("load")), count("*")).alias("blocks")


def _assign_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """Hash-partition each group, adding its block count (``blocks``) and each member's ``block``."""
    counted_df = join_skewed(
        members, members.groupBy(*group).agg(_block_count()), group
    )
    return counted_df.withColumn("block", pmod(xxhash64("node"), col("blocks")))


def _regroup_by_prefix_filter(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Regroup members by their rarest shingles (prefix filtering), dropping members that share none.

    Two similar texts share at least ``threshold`` of their weight. In each text, the rarest shared shingle and all
    more frequent ones therefore have a cumulative weight of at least ``threshold``, so only shingles that reach it
    need to be matched. Given cumulative weights ``a`` and ``b``, the similarity is at most ``1 / (1/a + 1/b - 1)``.
    A text is pruned from a shingle's posting list if this bound is below the threshold even against the list's
    maximum weight. This removes most documents generated from the same template.
    """

    def build_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text"):
            shingles = Shingles(batch["text"], similarity.shingle_words)
            order, (unique_hashes, counts) = np.argsort(shingles.hashes), np.unique(
                shingles.hashes, return_counts=True
            )
            postings = make_struct_array(
                node=batch["node"].take(shingles.owners[order]),
                share=shingles.shares[order],
            )
            yield pa.record_batch(
                {
                    "bucket": unique_hashes.view(np.int64),
                    "holders": make_list_array(postings, sizes_to_offsets(counts)),
                }
            )

    # Near duplicates share most shingles, so posting lists let each be counted and looked up once per batch.
    postings_schema = "bucket long, holders array<struct<node: long, share: double>>"
    postings_df = stage(
        members.select("node", "text").mapInArrow(build_posting_lists, postings_schema)
    )
    shared_shingles_df = (
        postings_df.groupBy("bucket")
        .agg(F.sum(size("holders")).alias("count"))
        .filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    prefix_df = (
        join_skewed(postings_df, shared_shingles_df, ["bucket"])
        .select("bucket", "count", inline("holders"))
        .withColumn(
            "weight",
            F.sum("share").over(
                frequency_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(col("weight") >= similarity.threshold - 2 * ROUNDING_MARGIN)
    )
    prefix_df = stage(prefix_df.select("node", "bucket", "weight"))
    joined_df = join_skewed(
        prefix_df,
        prefix_df.groupBy("bucket").agg(F.max("weight").alias("best")),
        ["bucket"],
    )
    candidates_df = joined_df.filter(
        expr("1 / (1 / weight + 1 / best - 1)")
        >= similarity.threshold - 2 * ROUNDING_MARGIN
    )
    groups_df = _families(stage(candidates_df.select("node", "bucket")))
    return stage(members.select("node", "load", "text").join(groups_df, "node"))


def _verify_in_blocks(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a spanning forest of the verified edges within candidate groups of any size."""
    pivots_df = members.groupBy("family").agg(
        F.max(struct("company", "node")).node.alias("node"), _block_count()
    )
    pivots_df = stage(pivots_df)
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    replicated_pivots_df = pivots_df.join(
        members.select("node", "company", "text"), "node"
    ).withColumn("block", all_blocks)
    block_members_df = _assign_blocks(members, ["family"]).select(
        replicated_pivots_df.columns
    )
    initial_edges_df = stage(
        _verify(
            block_members_df.unionByName(replicated_pivots_df),
            ["family", "block"],
            similarity,
            "company",
        )
    )

    oversized_df = pivots_df.filter("blocks > 1")
    pivot_edges_df = initial_edges_df.join(
        oversized_df, col("a") == oversized_df.node, "left_semi"
    )
    connected_df = pivot_edges_df.select(explode(array("a", "b")).alias("node"))
    members = members.join(oversized_df, "family", "left_semi")
    members = members.join(
        connected_df.distinct().withColumn("side", lit(-1)), "node", "left"
    ).fillna(1, ["side"])
    members = stage(_assign_blocks(members, ["family", "side"]))
    candidates_df = _filter_candidates_by_sketch(members, similarity).join(
        members.select("node", "family", "text"), "node"
    )
    return union_all(
        [
            initial_edges_df,
            _verify(candidates_df, ["family", "low", "high"], similarity),
        ]
    )


def _filter_candidates_by_sketch(
    members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``node`` with every block pair (``low``, ``high``) in which its sketch has a candidate match.

    Blocks and block groups of members already connected to the pivot are numbered from -1 down and need not be
    compared with each other. The rest are numbered from 1 up. Each task compares two block groups.
    """
    group = expr(f"side * (block div {BLOCKS_PER_FILTER_GROUP} + 1)")
    block = expr("side * (block + 1)")
    members = members.withColumns({"group": group, "block": block})
    sketch_size = ceil(avg(octet_length("text")) / 64).alias("words")
    group_bounds_df = members.groupBy("family").agg(
        F.min("group").alias("lowest"), F.max("group").alias("highest"), sketch_size
    )
    min_similarity = similarity.threshold - 2 * ROUNDING_MARGIN

    def compute_sketches(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        return Shingles(texts, similarity.shingle_words).sketches(sizes.to_numpy())

    def compare_sketches(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        nodes, blocks, groups = (
            rows[name].to_numpy() for name in ("node", "block", "group")
        )
        _, low_group, high_group = map(int, rows["tile"][0].as_py().split())
        block_ids, block_indices = np.unique(blocks, return_inverse=True)
        sketches = Sketches(rows["sketch"].combine_chunks())
        has_match = np.zeros((len(rows), len(block_ids)), bool)
        for member in np.flatnonzero(groups == low_group):
            matches = sketches.partners(
                member,
                max(member + 1, np.searchsorted(groups, high_group)),
                min_similarity,
            )
            has_match[member, block_indices[matches]] = has_match[
                matches, block_indices[member]
            ] = True
        row_indices, other_block_indices = np.nonzero(has_match)
        low_blocks, high_blocks = np.sort(
            [blocks[row_indices], block_ids[other_block_indices]], axis=0
        )
        return pa.table(
            {"node": nodes[row_indices], "low": low_blocks, "high": high_blocks}
        )

    sketch = map_texts(
        lambda: compute_sketches, SKETCH_SCHEMA, col("text"), col("words")
    )
    sketches_df = join_skewed(
        members, group_bounds_df.filter("highest > 0"), ["family"]
    ).withColumn("sketch", sketch)
    tile = concat_ws(
        " ", "family", least("group", "partner"), greatest("group", "partner")
    )
    return (
        sketches_df.withColumn(
            "partner", explode(sequence(expr("IF(side > 0, lowest, 1)"), "highest"))
        )
        .filter("partner <> 0")
        .select(tile.alias("tile"), "node", "block", "group", "sketch")
        .groupBy("tile")
        .applyInArrow(compare_sketches, "node long, low long, high long")
    )


def _verify(
    members: DataFrame, tile: list[str], similarity: Similarity, *precedence: str
) -> DataFrame:
    """Verify similarities per tile and return edges ``(a, b)`` from each component's root to its other members."""
    sort_cols = [*precedence, "node"]
    min_similarity = similarity.threshold - ROUNDING_MARGIN

    def build_spanning_forest(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "descending") for name in sort_cols])
        shingles = Shingles(rows["text"].combine_chunks(), similarity.shingle_words)
        candidate_mask = shingles.may_reach(min_similarity)
        roots = np.full(len(rows), -1)
        for start in range(len(rows)):
            if roots[start] < 0:
                roots[start], frontier = start, [start]
                for member in frontier:
                    candidates = np.flatnonzero(candidate_mask[member] & (roots < 0))
                    matches = [
                        other
                        for other in candidates
                        if shingles.similarity(member, other) >= min_similarity
                    ]
                    roots[matches] = start
                    frontier += matches
        nodes = rows["node"].to_numpy()
        return pa.table({"a": nodes[roots], "b": nodes}).filter(nodes[roots] != nodes)

    # Group by a derived key to force a shuffle. Otherwise, members just joined on ``family`` would stay in one task.
    keyed_df = members.select(concat_ws(" ", *tile).alias("tile"), *sort_cols, "text")
    return keyed_df.groupBy("tile").applyInArrow(
        build_spanning_forest, "a long, b long"
    )
