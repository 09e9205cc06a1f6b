"""Partition a corpus into size-bounded shards using extendible hashing.

Each shard contains the documents whose hash starts with its bit prefix. Sharding begins with a single shard with an
empty prefix. A shard that exceeds the size limit splits on the next bit, leaving all others unchanged. As the corpus
grows, only documents in overflowing shards move, and the directory maps each id to a single shard.

The directory is computed from hashes and sizes alone and is kept as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from crosswalk.llm.columns import (
    make_names_unique,
    pack_input_columns,
    sanitize_text,
    unpack,
)
from crosswalk.operators.joins import join_skewed
from crosswalk.operators.mutations import union_all
from crosswalk.sources.scratch import stage

HASH_BITS = 60

# Number of split levels resolved in one pass over the document sizes.
BITS_PER_PASS = 10

SHARD_BYTES = 64 << 20


def build_shard_directory(
    rows: DataFrame,
    max_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per non-empty shard with ``shard``, ``depth``, ``prefix``, ``shard_rows`` and ``shard_bytes``.

    A document's size is the UTF-8 byte length of its text, or 0 for null or empty text. ``max_bytes`` is inclusive.
    Rows with the same id, including duplicates, go to the same shard; rows with a null id are hashed by text. If
    such a group or a single long text exceeds the limit on its own, it gets a dedicated shard flagged as
    ``oversized``. Empty input produces no shards. Other columns are not read.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte")
    unassigned = stage(
        rows.select(
            _hash_document(doc_id, text).alias("hash"),
            octet_length(sanitize_text(text)).alias("bytes"),
        )
    )
    shards = []
    for max_depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        buckets = stage(
            _aggregate_buckets(
                unassigned,
                max_depth - BITS_PER_PASS + 1 if shards else 0,
                max_depth,
                max_bytes,
            )
        )
        shards.append(buckets.filter("parent_splits AND NOT splits"))
        prefixes_to_split = buckets.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("prefix")
        if prefixes_to_split.isEmpty():
            break
        unassigned = unassigned.withColumn(
            "prefix", _hash_prefix("hash", lit(max_depth))
        )
        unassigned = unassigned.join(prefixes_to_split, "prefix", "left_semi")

    # Prepend a sentinel 1 bit to preserve leading zeros in the shard name, then strip it.
    prefix_bits = substring(F.bin(expr("shiftleft(1L, depth) | prefix")), 2, HASH_BITS)
    shard_name = concat(lit("h"), prefix_bits).alias("shard")
    oversized = (col("shard_bytes") > max_bytes).alias("oversized")
    directory = union_all(shards).select(
        shard_name, "depth", "prefix", "shard_rows", "shard_bytes", oversized
    )
    return stage(directory.hint("rebalance"))


def assign_shards(
    rows: DataFrame, directory: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add or replace ``shard`` by looking up each row's hash in the directory. Unmatched rows get null."""
    # Join on a prefix of the minimum shard depth. Hashes are uniformly distributed, so few shards share a join key.
    min_depth = lit(directory.agg(F.min("depth")).first()[0] or 0)
    join_key = call_function("shiftright", col("prefix"), col("depth") - min_depth)
    candidates = collect_list(struct("shard", "depth", "prefix")).alias("shards")
    shard_lookup = directory.groupBy(join_key.alias("entry")).agg(candidates)
    hashed = pack_input_columns(rows, hash=_hash_document(doc_id, text)).withColumn(
        "entry", _hash_prefix("hash", min_depth)
    )
    matching_shards = F.filter(
        "shards", lambda shard: _hash_prefix("hash", shard.depth) == shard.prefix
    )
    return unpack(
        join_skewed(hashed, stage(shard_lookup), ["entry"], "left"),
        shard=get(matching_shards, 0).shard,
    )


def write_shards(
    rows: DataFrame,
    output: str,
    max_bytes: int = SHARD_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Write the rows as Parquet to ``output/shards/shard=<name>``, then the shard directory to ``output/directory``.

    Existing data is never overwritten. The directory is written last, so its presence marks the output as complete.
    See ``build_shard_directory`` for edge cases. All columns are written unchanged, except that an existing ``shard``
    column is replaced. Parquet does not allow duplicate column names, so underscores are added to later duplicates.

    Returns:
        The rows with their ``shard`` column and the shard directory, both read back from the output.
    """
    directory = build_shard_directory(rows, max_bytes, doc_id, text)
    sharded = assign_shards(rows, directory, doc_id, text)
    sharded = sharded.toDF(*make_names_unique(sharded.columns, "_"))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        f"{output}/shards", compression="zstd"
    )
    directory.write.parquet(f"{output}/directory")
    spark = rows.sparkSession
    return spark.read.schema(sharded.schema).parquet(
        f"{output}/shards"
    ), spark.read.parquet(f"{output}/directory")


def _hash_document(doc_id: str, text: str) -> Column:
    full_hash = when(col(doc_id).isNull(), xxhash64(sanitize_text(text))).otherwise(
        xxhash64(doc_id)
    )
    return shiftrightunsigned(full_hash, 64 - HASH_BITS)


def _hash_prefix(hash_col: str, depth: Column) -> Column:
    return call_function("shiftright", col(hash_col), HASH_BITS - depth)


def _aggregate_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate every bucket in a depth range and flag whether the bucket and its parent need to split."""
    agg_funcs = {
        "shard_rows": F.sum,
        "shard_bytes": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    buckets = (
        doc_sizes.selectExpr(
            "1 AS shard_rows",
            "bytes AS shard_bytes",
            "hash AS lowest",
            "hash AS highest",
        )
        .groupBy(_hash_prefix("lowest", lit(max_depth)))
        .agg(*aggregates)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", _hash_prefix("lowest", col("depth")).alias("prefix"))
        .agg(*aggregates)
    )

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    split_cols = ["shard_bytes", "lowest", "highest"]
    parent_splits = (col("depth") == 0) | should_split(
        *(agg_funcs[name](name).over(sibling_window) for name in split_cols)
    )
    return buckets.withColumns(
        {"splits": should_split(*map(col, split_cols)), "parent_splits": parent_splits}
    )
