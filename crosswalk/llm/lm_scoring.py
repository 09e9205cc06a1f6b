"""Document scoring with a self-attention model trained on the corpus itself, plus a unigram baseline.

1. Count the words in the training documents.
2. Encode every text once as subword ids. The same pass looks up frequent words in a broadcast table; only rare words
   are joined with the counts.
3. Count token unigrams and bigrams, then train for one epoch with local SGD, both over *all* training documents. In
   each phase, tasks train model replicas on shards of bounded size, and Spark averages their weights. Shards are
   assigned by hash, so failed tasks can be retried, and input partitioning matters only if there are duplicate rows.
4. Score every document with the averaged model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from crosswalk.llm.attention import Architecture, Model
from crosswalk.llm.batches import (
    WordBatch,
    array_from_bytes,
    make_list_array,
    sizes_to_offsets,
    cache_per_worker,
    get_byte_buffers,
    rebatch,
    sum_segments,
)
from crosswalk.llm.bigrams import adjacent_pairs
from crosswalk.llm.columns import sanitize_text
from crosswalk.llm.vocabulary import parse_ranks, read_tokenizer_file
from crosswalk.operators.joins import join_skewed
from crosswalk.sources.scratch import stage

# Bytes of text per batch. Each distinct word is counted and encoded once per batch.
SCAN_BYTES = 24 << 20

# Minimum corpus share and maximum size of a frequent word. These cap the lookup table at 2**21 words of 24 bytes.
FREQUENT_SHARE = 2**-21
FREQUENT_WORD_BYTES = 24

# Each word is encoded separately with a leading space. Very long words are split into chunks.
WORD_PIECE_PATTERN = " [^ ]{0,64}|[^ ]{1,64}"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingConfig:
    """Model training settings.

    Attributes:
        architecture: The model architecture.
        phase_shares: The relative share of the training documents in each phase. Early phases are short,
            because replicas diverge fastest when starting from random weights.
        shard_tokens: Approximate number of training tokens per task in each phase.
        seed: Random seed for weight initialization and data order.
    """

    architecture: Architecture = Architecture()
    phase_shares: tuple[int, ...] = (1, 3, 12)
    shard_tokens: int = 2_000_000
    seed: int = 0


def score_documents(
    rows: DataFrame,
    ranks_file: str,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Texts are split into words with A-Z lowercased, followed by one end token. A null or empty text has only the end
    token, and long texts are not truncated. Each input row produces one output row, even if its id is null. Duplicate
    rows each count in training and receive the same score. Without training rows, all tokens are equally likely.
    Empty input returns no rows. Other columns are not read.

    Returns:
        One row per input row: its id, ``held_out``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen
        in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one
        smoothing), ``score`` (log10 probability under the trained model), ``n_subwords`` (number of ids the model
        scored) and ``perplexity``.
    """
    texts = rows.select(doc_id, held_out.eqNullSafe(True), sanitize_text(text)).toDF(
        "id", "held_out", "text"
    )
    partial_counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_words, "word string, count long")
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    totals = word_counts.selectExpr(
        "sum(count)", "count(*)", "max(IF(word = '', count, 0))"
    ).first()
    total_tokens, vocab_size, num_end_tokens = (value or 0 for value in totals)

    is_short = octet_length("word") <= FREQUENT_WORD_BYTES
    frequent_words = word_counts.filter(
        (col("count") >= total_tokens * FREQUENT_SHARE) & is_short
    )
    ranks = parse_ranks(read_tokenizer_file(ranks_file))
    get_encoder = cache_per_worker(
        rows.sparkSession, TextEncoder, ranks, frequent_words.toArrow()
    )
    hashed_df = texts.select(
        "id", "held_out", xxhash64("id", "text", lit(config.seed)).alias("turn"), "text"
    )
    encoded_df = hashed_df.mapInArrow(
        lambda batches: (
            encoded
            for batch in _salt_duplicate_rows(batches)
            for encoded in get_encoder().read(batch)
        ),
        f"{hashed_df.drop('text').schema.toDDL()}, {TextEncoder.COLUMNS}",
    )
    encoded_df = stage(encoded_df.withColumn("number", monotonically_increasing_id()))

    model = _train_model(
        encoded_df.filter("NOT held_out").select("turn", "ids"), ranks, config
    )
    unscored_df = encoded_df.drop("turn", "rare_words")
    scored_schema = (
        f"{unscored_df.drop('ids').schema.toDDL()}, score double, n_subwords long"
    )
    rare_words = encoded_df.select("number", explode("rare_words").alias("word"))
    rare_word_stats = (
        join_skewed(rare_words, word_counts, ["word"])
        .groupBy("number")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts") + col("rare_log_counts") + math.log10(num_end_tokens + 1)
    )
    return (
        unscored_df.mapInArrow(partial(_score_batches, model), scored_schema)
        .join(rare_word_stats, "number", "left")
        .fillna(0, ["rare_known", "rare_log_counts"])
        .select(
            col("id").alias(doc_id),
            "held_out",
            n_tokens.alias("n_tokens"),
            (col("n_frequent") + col("rare_known") + min(num_end_tokens, 1)).alias(
                "n_known"
            ),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(total_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
            "score",
            "n_subwords",
            F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
        )
    )


class TextEncoder:
    """Encodes texts as packed subword ids and sums ``log10(count + 1)`` over their frequent words."""

    COLUMNS = "ids binary, n_words long, n_frequent long, log_counts double, rare_words array<string>"

    def __init__(self, ranks: dict[bytes, int], frequent_words: pa.Table) -> None:
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=WORD_PIECE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 2, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._frequent = frequent_words["word"].combine_chunks().cast(pa.string())
        self._frequent_ids = self._encode(self._frequent)
        self._log_counts = np.append(
            np.log10(frequent_words["count"].to_numpy() + 1), 0
        )

    def read(self, batch: pa.RecordBatch) -> Batches:
        """Yield encoded batches with the ``text`` column replaced by ``COLUMNS``."""
        chunks = list(rebatch([batch], "text"))
        words, bounds = zip(
            *(_split_lowercase_words(chunk["text"]) for chunk in chunks), strict=True
        )
        # Dictionary-encode with the frequent words first, so that counts and token ids can be looked up by index.
        dict_encoded = (
            pa.chunked_array([self._frequent, *words])
            .dictionary_encode()
            .combine_chunks()
        )
        num_frequent = len(self._frequent)
        sizes = list(map(len, words))
        del words
        ids_by_word = pa.concat_arrays(
            [self._frequent_ids, self._encode(dict_encoded.dictionary[num_frequent:])]
        )
        indices_by_chunk = np.split(
            dict_encoded.indices.to_numpy()[num_frequent:],
            sizes_to_offsets(sizes)[1:-1],
        )
        for chunk, word_idx, chunk_bounds in zip(
            chunks, indices_by_chunk, bounds, strict=True
        ):
            ids, word_offsets = get_byte_buffers(ids_by_word.take(word_idx))
            rare_positions = np.flatnonzero(word_idx >= num_frequent)
            rare_bounds = np.searchsorted(rare_positions, chunk_bounds)
            yield _with_columns(
                chunk.drop_columns("text"),
                ids=array_from_bytes(ids, word_offsets[chunk_bounds], pa.binary()),
                n_words=np.diff(chunk_bounds),
                n_frequent=np.diff(chunk_bounds - rare_bounds),
                log_counts=sum_segments(
                    self._log_counts.take(word_idx, mode="clip"), chunk_bounds
                ),
                rare_words=make_list_array(
                    dict_encoded.dictionary.take(word_idx[rare_positions]), rare_bounds
                ),
            )

    def _encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, using a single tokenizer call."""
        data, offsets = get_byte_buffers(words)
        joined_text = np.insert(data, offsets[:-1], ord(" ")).tobytes().decode()
        ids = self._encoding.encode_to_numpy(joined_text, disallowed_special=())
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets + np.arange(len(offsets))
        )
        packed = ids.astype(_get_id_dtype(len(self._token_bytes)))
        return array_from_bytes(packed, bounds * packed.itemsize, pa.binary())


def _salt_duplicate_rows(batches: Batches) -> Batches:
    """Salt the ``turn`` hash of duplicate rows within each batch, so that they do not all land in one shard."""
    for batch in rebatch(batches, "text", SCAN_BYTES):
        hashes = batch["turn"].to_numpy().copy()
        order = np.argsort(hashes)
        hashes[order] += np.arange(len(hashes)) - np.searchsorted(
            hashes[order], hashes[order]
        )
        yield _with_columns(batch, turn=hashes)


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))
    return words.strings, words.bounds


def _with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )


def _score_batches(model: Model, batches: Batches) -> Batches:
    for batch in rebatch(batches, "ids"):
        ids, offsets = _unpack_token_ids(batch["ids"], model.end_id + 1)
        score = model.log10_probabilities(ids, offsets)
        yield _with_columns(
            batch.drop_columns("ids"), score=score, n_subwords=np.diff(offsets) + 1
        )


def _count_words(batches: Batches) -> Batches:
    """Yield word counts for each batch. The end token is represented by the empty string."""
    for batch in rebatch(batches, "text", SCAN_BYTES):
        word_chunks = [
            _split_lowercase_words(chunk["text"])[0]
            for chunk in rebatch([batch], "text")
        ]
        words, counts = pa.chunked_array(word_chunks).value_counts().flatten()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": [""], "count": [len(batch)]})


def _get_id_dtype(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 2**16 else "<u4")


def _unpack_token_ids(
    packed: pa.Array, vocabulary: int
) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = get_byte_buffers(packed), _get_id_dtype(vocabulary)
    return data.view(dtype), offsets // dtype.itemsize


def _compute_histogram(
    texts: DataFrame,
    vocabulary: int,
    size: int,
    get_bins: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute a histogram with ``size`` bins, using ``get_bins`` to map token ids and offsets to bin indices."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(size, np.int64)
        for batch in rebatch(batches, "ids"):
            np.add.at(totals, get_bins(*_unpack_token_ids(batch["ids"], vocabulary)), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = texts.select("ids").mapInArrow(
        count_partition, "cell long, count long"
    )
    bins, counts = partial_counts.groupBy("cell").sum("count").toArrow()
    return np.bincount(bins.to_numpy(), counts.to_numpy(), size)


def _train_model(
    texts: DataFrame, ranks: dict[bytes, int], config: TrainingConfig
) -> Model:
    """Train for one epoch, decaying the learning rate linearly across phases to 10% of its initial value."""
    vocab_size = max(ranks.values()) + 2
    counts = _compute_histogram(
        texts,
        vocab_size,
        vocab_size,
        lambda ids, offsets: np.insert(ids, offsets[1:], vocab_size - 1),
    )
    starts_word = np.isin(
        np.arange(len(counts)),
        [rank for token, rank in ranks.items() if token.startswith(b" ")],
    )
    model = Model(config.architecture, counts, starts_word, config.seed)
    num_symbols = int(model.symbols.max()) + 1
    model.connect(
        _compute_histogram(
            texts, vocab_size, num_symbols**2, partial(adjacent_pairs, model.symbols)
        ).reshape(num_symbols, -1)
    )
    phase_bounds = sizes_to_offsets(config.phase_shares).tolist()
    learning_rates = (
        np.linspace(1, 0.1, len(phase_bounds)) * config.architecture.learning_rate
    ).tolist()
    for phase, share in enumerate(config.phase_shares):
        num_shards = 1 + int(
            counts.sum() * share / phase_bounds[-1] / config.shard_tokens
        )
        phase_df = texts.filter(
            pmod("turn", lit(phase_bounds[-1])).between(
                phase_bounds[phase], phase_bounds[phase + 1] - 1
            )
        )
        sharded_df = phase_df.withColumn(
            "shard", pmod(xxhash64("turn"), lit(num_shards))
        )
        _train_phase(
            model,
            sharded_df,
            (learning_rates[phase], learning_rates[phase + 1]),
            config.seed,
        )
    return model


def _train_phase(
    model: Model, sharded_df: DataFrame, learning_rates: tuple[float, float], seed: int
) -> None:
    """Train one replica per shard and set the model's weights to their average, weighted by token count."""
    initial_weights, replica = model.flat, copy(model)
    replica.log_within_class = None

    def train_replica(shard: pa.Table) -> pa.Table:
        ids, offsets = _unpack_token_ids(
            shard.sort_by("turn")["ids"].combine_chunks(), replica.end_id + 1
        )
        replica.flat = initial_weights.copy()
        replica.train(ids, offsets, learning_rates, seed)
        return pa.table(
            {
                "weights": make_list_array(
                    replica.flat, np.array([0, len(initial_weights)])
                ),
                "tokens": [len(ids) + len(shard)],
            }
        )

    averaged_weights = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_replica, "weights array<float>, tokens long")
        .select(posexplode("weights").alias("index", "weight"), "tokens")
        .groupBy("index")
        .agg(expr("float(sum(double(weight) * tokens) / sum(tokens))").alias("weight"))
        .toArrow()
    )
    if len(averaged_weights):
        model.flat = averaged_weights.sort_by("index")["weight"].to_numpy()
