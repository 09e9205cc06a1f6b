"""Near-duplicate detection for embeddings, using int8 dot products as a prefilter.

A unit vector ``u`` is quantized as ``scale * codes + residual``, where the codes are int8 and ``error`` is the norm of
the residual. By the Cauchy-Schwarz inequality, cosine similarity differs from the quantized dot product by at most
``error_u + error_v + error_u * error_v``. This bound places nearly all pairs definitively above or below the threshold.
Only the uncertain pairs are recomputed in double precision, so every compared pair is classified exactly.

The distinct vectors are partitioned into blocks. Each task multiplies one *tile*: a block of indexed vectors (*hosts*)
by a block of query vectors (*guests*). Every pair of blocks shares a tile, so no edge is missed. A tile returns edge
counts and a spanning forest rather than pairs, so its output is linear even when all vectors are similar. Only codes
are shuffled to the tiles. A second pass sends a full vector only to tiles where it is part of an uncertain pair.

Callers that can tolerate lower recall may enable an approximate index (see ``cells``). A tile's hosts then belong to
one cell, and its guests probe that cell. Skewed cells are split into more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    forall,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from crosswalk.llm.batches import (
    array_from_bytes,
    sizes_to_offsets,
    get_byte_buffers,
    make_struct_array,
)
from crosswalk.llm.cells import get_probe_cells
from crosswalk.llm.classes import collapse_exact_duplicates, add_connected_components
from crosswalk.operators.joins import join_skewed
from crosswalk.sources.scratch import stage

MAX_QUANTIZED_VALUE = 127

# Each vector is replicated to one tile per block, so use just enough blocks for parallelism and add more only once
# each holds BLOCK_BYTES of codes.
MIN_BLOCKS = 8
BLOCK_BYTES = 8 << 20

# Approximate maximum number of vectors per block within an index cell.
CELL_BLOCK_ROWS = 8192

# Tiles are processed in chunks of about MAX_CHUNK_CELLS dot products (or vector components during verification),
# with at most MAX_CHUNK_PROBES guest vectors per chunk.
MAX_CHUNK_CELLS = 1 << 20
MAX_CHUNK_PROBES = 4096

# Allows for single-precision rounding error in the prefilter itself.
ROUNDING_MARGIN = 1e-5

# A tile's pairs, one chunk at a time: the two row indices of each pair, and whether it is a confirmed edge.
PairBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def group_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
    cell_rows: int | None = None,
    probe_factor: float = 3.0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and group them into connected components.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows link to each other. A null id is never chosen as the minimum id
    and is never kept. Empty input returns no rows. Other columns are not read.

    Args:
        df: The input DataFrame.
        threshold: Minimum cosine similarity. Pairs below it are never linked.
        vec_id: Name of the id column.
        vector: Name of the vector column.
        block_rows: Approximate maximum vectors per block, derived from the data by default. Does not affect results.
        cell_rows: By default the search is exact, and its cost is quadratic in the number of distinct vectors.
            A value such as 1024 enables an index with up to one cell per that many vectors, which may miss links.
        probe_factor: Each vector probes ``probe_factor * k**0.25`` of the ``k`` cells. More probes improve recall.

    Returns:
        One row per input row: its id, ``n_links`` (number of other directly linked rows), ``component_id`` (the
        minimum id in its connected component) and ``kept`` (whether its id equals ``component_id``).
    """
    if (
        not 0 < threshold <= 1
        or (block_rows is not None and block_rows < 1)
        or probe_factor <= 0
        or (cell_rows or 0) < 0
    ):
        raise ValueError(
            "The threshold must lie in (0, 1], and all sizes must be positive"
        )
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    vectors = df.select(
        col(vec_id).alias("id"), when(is_valid, col(vector)).alias("vector")
    )
    nodes = collapse_exact_duplicates(vectors.dropna(subset="vector"), "vector")
    quantize_udf = arrow_udf(quantised, "codes binary, scale double, error double")
    quantized_df = stage(
        nodes.select("node", "copies", quantize_udf("vector").alias("coded")).select(
            "node", "copies", "coded.*"
        )
    )
    if cell_rows:
        quantized_df = stage(
            quantized_df.withColumn(
                "cells",
                get_probe_cells(quantized_df, threshold, cell_rows, probe_factor),
            )
        )
        tiles = _build_cell_tiles(quantized_df, block_rows or CELL_BLOCK_ROWS)
    else:
        quantized_df = stage(_assign_blocks(quantized_df, block_rows))
        tiles = _build_all_pairs_tiles(quantized_df)
    forest_df = _find_similarity_edges(
        tiles, quantized_df, nodes.select("node", "vector"), threshold
    )

    edges = forest_df.filter("node <> root").selectExpr("root AS a", "node AS b")
    components = (
        add_connected_components(
            nodes.select("node", "id", "copies", _hash_vector("vector")), edges
        )
        .join(
            forest_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .select(
            "digest",
            "class_id",
            expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
    )
    invalid_df = vectors.filter("vector IS NULL").selectExpr(
        "id", "id AS class_id", "0L AS n_links"
    )
    digests = vectors.dropna(subset="vector").select("id", _hash_vector("vector"))
    result_df = (
        join_skewed(digests, components, ["digest"])
        .drop("digest")
        .unionByName(invalid_df)
    )
    is_representative = (col("id") == col("class_id")).eqNullSafe(True)
    return result_df.select("id", "n_links", "class_id", is_representative).toDF(
        vec_id, "n_links", "component_id", "kept"
    )


def quantised(vectors: pa.Array) -> pa.Array:
    """Normalize and quantize each vector, returning its int8 ``codes``, ``scale`` and ``error``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = sizes_to_offsets(lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
        * MAX_QUANTIZED_VALUE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
    error = scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets[:-1]))
    return make_struct_array(
        codes=array_from_bytes(codes.astype(np.int8), offsets, pa.binary()),
        scale=scale,
        error=error,
    )


def _hash_vector(vector: str) -> Column:
    """Return a 128-bit hash of the vector column for use as a join key."""
    return struct(
        xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
    ).alias("digest")


def _find_similarity_edges(
    tiles: DataFrame, quantized_df: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(node, root, links)`` rows that span every connected component and count each edge once per endpoint."""

    def link_tiles(
        tiles_df: DataFrame, pairs: Callable[[pa.RecordBatch, float], PairBatches]
    ) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            (tile,) = tile.sort_by("is_guest").combine_chunks().to_batches()
            return _link_tile(tile, pairs(tile, threshold))

        schema = "tile string, is_guest boolean, node long, root long, links long, in_doubt boolean"
        return stage(tiles_df.groupBy("tile").applyInArrow(process_tile, schema))

    prefiltered_df = link_tiles(tiles, _find_candidate_pairs)
    uncertain_df = prefiltered_df.filter("in_doubt").select("node", "tile", "is_guest")
    verified_df = link_tiles(
        uncertain_df.join(quantized_df, "node").join(vectors, "node"),
        _verify_uncertain_pairs,
    )
    return prefiltered_df.unionByName(verified_df).select("node", "root", "links")


def _assign_blocks(df: DataFrame, block_rows: int | None) -> DataFrame:
    """Add ``blocks`` (the block count for the vector's dimension) and ``cells`` (an array of just its block id)."""
    num_blocks_expr = (
        f"count(*) / {block_rows}"
        if block_rows
        else f"greatest(sum(length) / {BLOCK_BYTES}, {MIN_BLOCKS})"
    )
    df = df.withColumn("length", octet_length("codes"))
    block_counts = stage(
        df.groupBy("length").agg(expr(f"ceil({num_blocks_expr}) AS blocks"))
    )
    return join_skewed(df, block_counts, ["length"]).withColumn(
        "cells", expr("array(int(pmod(xxhash64(node), blocks)))")
    )


def _build_all_pairs_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each vector in block ``i`` as a guest of blocks ``<= i`` and as a host to blocks ``>= i``."""
    tile_expr = "concat_ws(' ', length, IF(is_guest, turn, cells[0]), IF(is_guest, cells[0], turn - 1)) AS tile"
    return (
        blocked_df.withColumn("turn", expr("explode(sequence(0, blocks))"))
        .withColumn("is_guest", expr("turn <= cells[0]"))
        .selectExpr(tile_expr, "is_guest", *blocked_df.drop("length", "blocks").columns)
    )


def _build_cell_tiles(quantized_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every ``tile`` it participates in, with ``is_guest`` marking its role."""
    cells_by_role = concat(array(col("cells")[0]), "cells")
    exploded_df = quantized_df.select(
        "*", posexplode(cells_by_role).alias("role", "cell")
    ).withColumn("is_guest", col("role") > 0)
    exploded_df = exploded_df.withColumn(
        "cell", concat_ws(" ", octet_length("codes"), "cell")
    )

    def count_blocks(condition: str) -> Column:
        return expr(f"ceil(count_if({condition}) / {block_rows})")

    block_counts = stage(
        exploded_df.groupBy("cell").agg(
            count_blocks("NOT is_guest").alias("hosts"),
            count_blocks("is_guest").alias("guests"),
        )
    )
    tile_expr = "concat_ws(' ', cell, IF(is_guest, partner, block), IF(is_guest, block, partner)) AS tile"
    return (
        join_skewed(exploded_df, block_counts.filter("hosts > 0"), ["cell"])
        .withColumn("block", expr("pmod(xxhash64(node), IF(is_guest, guests, hosts))"))
        .withColumn(
            "partner", expr("explode(sequence(0, IF(is_guest, hosts, guests) - 1))")
        )
        .selectExpr(tile_expr, "is_guest", *quantized_df.columns)
    )


def _link_tile(tile: pa.RecordBatch, pairs: PairBatches) -> pa.Table:
    """Return each paired node's count of confirmed linked rows, its ``root``, and whether it has an uncertain pair."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    is_uncertain = np.zeros(len(tile), bool)
    for src, dst, is_confirmed in pairs:
        is_uncertain[src[~is_confirmed]] = is_uncertain[dst[~is_confirmed]] = True
        src, dst = src[is_confirmed], dst[is_confirmed]
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = _union_components(roots, src, dst)
    key_columns = {name: tile[name] for name in ("tile", "is_guest", "node")}
    result = pa.table(
        key_columns | {"root": nodes[roots], "links": degrees, "in_doubt": is_uncertain}
    )
    return result.filter((degrees > 0) | is_uncertain)


def _find_candidate_pairs(tile: pa.RecordBatch, threshold: float) -> PairBatches:
    """Yield the host-guest pairs that pass the quantized prefilter, excluding those handled by another tile."""
    dim = int(tile["tile"][0].as_py().split()[0])
    num_hosts = tile["is_guest"].false_count
    if num_hosts in (0, len(tile)):
        return
    nodes, scale, error = (tile[name].to_numpy() for name in ("node", "scale", "error"))
    cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1)
    primary_cells, primary_cell_idx = np.unique(cells[:, 0], return_inverse=True)
    # BLAS has no integer matrix multiply, so use a float type that represents every partial sum exactly.
    dtype = np.float32 if dim * MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
    codes = (
        get_byte_buffers(tile["codes"])[0].view(np.int8).reshape(-1, dim).astype(dtype)
    )
    rounded_scale = scale.astype(dtype)
    min_product = (
        (threshold - _compute_error_bound(error, error.max())) / scale
    ).astype(dtype)

    chunk_rows = MAX_CHUNK_CELLS // min(len(tile) - num_hosts, MAX_CHUNK_PROBES)
    for guest_start, host_start in product(
        range(num_hosts, len(tile), MAX_CHUNK_PROBES), range(0, num_hosts, chunk_rows)
    ):
        host_slice = slice(host_start, min(host_start + chunk_rows, num_hosts))
        guest_slice = slice(guest_start, guest_start + MAX_CHUNK_PROBES)
        products = codes[host_slice] @ codes[guest_slice].T
        candidate_idx = np.flatnonzero(
            products * rounded_scale[guest_slice] >= min_product[host_slice, None]
        )
        src = candidate_idx // products.shape[1] + host_start
        dst = candidate_idx % products.shape[1] + guest_start
        # Keep rounding independent of row order, so that both passes agree on which pairs are confirmed.
        excess = products.ravel()[candidate_idx] * (scale[src] * scale[dst]) - threshold
        margin = _compute_error_bound(error[src], error[dst])
        # Vectors that probe each other's cells are compared twice. Keep the pair whose host has the lower node id.
        is_mutual = _visits(cells[host_slice], primary_cells)[
            src - host_start, primary_cell_idx[dst]
        ]
        is_candidate = (excess >= -margin) & (~is_mutual | (nodes[src] < nodes[dst]))
        yield src[is_candidate], dst[is_candidate], (excess >= margin)[is_candidate]


def _visits(cells: np.ndarray, primary_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which of the sorted ``primary_cells`` appear in each row of ``cells``."""
    positions = np.searchsorted(primary_cells, cells).clip(max=len(primary_cells) - 1)
    rows, columns = np.nonzero(primary_cells[positions] == cells)
    probe_mask = np.zeros((len(cells), len(primary_cells)), bool)
    probe_mask[rows, positions[rows, columns]] = True
    return probe_mask


def _verify_uncertain_pairs(tile: pa.RecordBatch, threshold: float) -> PairBatches:
    """Recompute uncertain pairs in double precision and yield those that meet the threshold."""
    vectors = tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
    for src, dst, is_confirmed in _find_candidate_pairs(tile, threshold):
        uncertain_idx = np.flatnonzero(~is_confirmed)
        for chunk in np.array_split(
            uncertain_idx, 1 + len(uncertain_idx) * vectors.shape[1] // MAX_CHUNK_CELLS
        ):
            matches = chunk[
                _compute_cosines(vectors[src[chunk]], vectors[dst[chunk]]) >= threshold
            ]
            yield src[matches], dst[matches], np.ones(len(matches), bool)


def _compute_error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + ROUNDING_MARGIN


def _compute_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in float64. Scaling by a power of two is lossless and prevents overflow."""
    left, right = (side.astype(np.float64) for side in (left, right))
    left, right = (
        np.ldexp(side, -np.frexp(np.abs(side).max(axis=1, keepdims=True))[1])
        for side in (left, right)
    )
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges (union-find) and return the lowest row index in each row's component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
