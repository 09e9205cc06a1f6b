"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

Texts are processed in sliding windows of ``context`` tokens that advance by ``stride``. Only the last ``stride``
positions of a window make predictions, so every token is scored once with at least ``context - stride`` tokens of
context. Each of these positions attends to itself and earlier positions with a learned relative position bias. A hidden
layer takes the token embedding and the attention output as input.

The output is a softmax factored by frequency class (Mikolov et al., "Extensions of recurrent neural network language
model", 2011): predict the next token's class, then the token within that class. This gives a normalized distribution
over the whole vocabulary using only a few dozen logits. The previous token has direct connections to both steps (see
``bigrams``), supplying the within-class probabilities and a class prior so the network can focus on longer context.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import wraps

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crosswalk.llm.batches import sizes_to_offsets, ranges, sum_segments
from crosswalk.llm.bigrams import adjacent_pairs, smooth_bigram_counts

# exp2 is the cheapest exponential, so the weights that produce attention scores and logits are rescaled to base 2.
LOG2_E = 1 / math.log(2)

# Clip scores and logits to this magnitude so their exponentials can neither overflow nor all underflow to zero.
LOGIT_LIMIT = 30 * LOG2_E

# At this chunk size, BLAS multiplies by a small matrix without copying the columns, which is nearly twice as fast.
MATMUL_CHUNK_COLUMNS = 1008

# Tile a single window's gate this many times first, so the batch gate is built from longer contiguous copies.
GATES_PER_COPY = 5

# Adam hyperparameters: beta1, beta2 and epsilon.
MOMENTUM = 0.9
VARIANCE_DECAY = 0.99
EPSILON = 1e-8


@dataclass(frozen=True)
class Architecture:
    """Model and optimizer hyperparameters. The defaults cost about one microsecond per token on one core.

    Attributes:
        context: Number of tokens per window.
        stride: Number of tokens scored per window.
        width: Embedding dimension.
        hidden: Number of hidden units.
        classes: Number of output frequency classes.
        embeddings: Number of input embeddings. The most frequent tokens get their own; the rest share the last quarter.
        direct: Number of most frequent tokens with their own direct connections. The rest share one per class.
        batch_windows: Number of windows per batch. Powers of two cause CPU cache conflicts between matrix rows.
        learning_rate: Initial learning rate for Adam.
    """

    context: int = 24
    stride: int = 16
    width: int = 16
    hidden: int = 24
    classes: int = 32
    embeddings: int = 1024
    direct: int = 1536
    batch_windows: int = 125
    learning_rate: float = 0.02

    def __post_init__(self) -> None:
        if (
            not 1 <= self.stride <= self.context
            or self.embeddings < 4
            or self.width % 2
        ):
            raise ValueError(
                "A model needs a stride within its context, and at least four embeddings of even width"
            )

    def unpack(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into views keyed by weight name."""
        shapes = self.shapes()
        parts = np.split(
            flat_weights,
            np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1],
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts, strict=True)
        }

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the shape of each weight array.

        With a single head, the key projection is absorbed into ``query`` and the value projection into ``hidden``.
        """
        return {
            "embedding": (self.embeddings, self.width),
            "query": (self.width, self.width),
            "distance_bias": (self.context,),
            "hidden": (self.hidden, 2 * self.width),
            "output": (self.classes, self.hidden + 1),
        }


def _with_small_buffer(method: Callable) -> Callable:
    """Run a method with a ufunc buffer smaller than one row. A larger buffer makes NumPy copy broadcast rows."""

    @wraps(method)
    def wrapper(*args: object) -> object:
        with np.errstate():
            np.setbufsize(256)
            return method(*args)

    return wrapper


class Model:
    """A randomly initialized language model. The last id in the vocabulary is the end-of-text token.

    Word-initial and continuation tokens go in separate classes, since context predicts that distinction best.

    Attributes:
        flat: Flat vector of all weights. Training updates it in place, and callers may replace it.
        symbols: Mapping from token id to its symbol index in the direct (bigram) connections.
        log_within_class: Log probability of a symbol given its class and the previous symbol, indexed by
            ``[previous, next]``. Used only for scoring.
    """

    def __init__(
        self,
        architecture: Architecture,
        token_counts: np.ndarray,
        starts_word: np.ndarray,
        seed: int = 0,
    ) -> None:
        self.architecture = arch = architecture
        self.end_id = len(token_counts) - 1
        probs = (token_counts + 1) / (token_counts + 1).sum()
        rank = np.argsort(np.argsort(-probs, kind="stable"))
        class_order = np.lexsort([-probs, starts_word])
        num_shared = arch.embeddings // 4
        self._row = np.where(
            rank < arch.embeddings, rank, arch.embeddings - 1 - rank % num_shared
        )
        self._class = _split_frequency_classes(probs[class_order], arch.classes)[
            np.argsort(class_order)
        ]
        self.symbols = np.unique(
            np.where(rank < arch.direct, rank, len(rank) + self._class),
            return_inverse=True,
        )[1]
        self._symbol_share = np.bincount(self.symbols, probs)
        self._log_within_symbol = np.log(probs / self._symbol_share[self.symbols])
        self.connect(np.zeros((len(self._symbol_share),) * 2))

        distance = (
            np.arange(arch.context - arch.stride, arch.context)
            - np.arange(arch.context)[:, None]
        )
        self._causal_mask = distance >= 0
        self._distance = distance.clip(min=0)
        self._first_targets = np.tri(arch.stride, dtype=bool)
        self._embedding_pairs = np.arange(arch.embeddings * arch.width // 2).reshape(
            arch.embeddings, -1
        )

        num_params = sum(math.prod(shape) for shape in arch.shapes().values())
        self.flat = (
            np.random.default_rng(seed)
            .normal(0, arch.width**-0.5, num_params)
            .astype(np.float32)
        )
        weights = arch.unpack(self.flat)
        weights["distance_bias"][:] = -np.log1p(np.abs(np.arange(arch.context) - 1)) * 2
        weights["output"][:] = 0

    def connect(self, bigram_counts: np.ndarray) -> None:
        """Set the direct connections from a matrix of symbol bigram counts."""
        classes = np.empty(len(bigram_counts), np.int64)
        classes[self.symbols] = self._class
        bigram_probs = smooth_bigram_counts(bigram_counts, self._symbol_share)
        class_probs = bigram_probs @ np.eye(self.architecture.classes)[classes]
        self._direct_odds = class_probs.astype(np.float32)
        self.log_within_class = np.log(
            bigram_probs / class_probs[:, classes], dtype=np.float32
        )

    @_with_small_buffer
    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, including its end-of-text token. ``offsets`` delimits the texts."""
        windows, starts, target_counts = self._windows(ids, offsets)
        weights = self.architecture.unpack(self.flat)
        arch = self.architecture
        gate = self._gate(weights, arch.batch_windows)
        class_probs = []
        for batch_start in range(0, len(starts), arch.batch_windows):
            batch = windows[starts[batch_start : batch_start + arch.batch_windows]]
            exp_logits = self._forward(weights, gate, batch)[-1]
            class_probs.append(
                exp_logits.take(self._target_cells(batch)) / _row_sums(exp_logits)
            )
        class_logp = np.log(
            np.concatenate(class_probs)[self._scored(target_counts)], dtype=np.float64
        )
        symbol_logp = class_logp + self.log_within_class.take(
            adjacent_pairs(self.symbols, ids, offsets)
        )
        within_symbol = (
            sum_segments(self._log_within_symbol.take(ids), offsets)
            + self._log_within_symbol[self.end_id]
        )
        return (
            sum_segments(symbol_logp, offsets + np.arange(len(offsets))) + within_symbol
        ) / math.log(10)

    @_with_small_buffer
    def train(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        lr_range: tuple[float, float],
        seed: int,
    ) -> None:
        """Run one epoch of Adam over shuffled windows, with a linear learning rate schedule across ``lr_range``."""
        windows, starts, target_counts = self._windows(ids, offsets)
        order = np.random.default_rng(seed).permutation(len(starts))
        batches = np.array_split(
            order, math.ceil(len(order) / self.architecture.batch_windows)
        )
        weights, mean, variance = self.architecture.unpack(self.flat), *np.zeros(
            (2, len(self.flat)), np.float32
        )
        for step, (batch, lr) in enumerate(
            zip(batches, np.linspace(*lr_range, len(batches)).tolist(), strict=True), 1
        ):
            # The offset keeps the moving averages of unused weights from decaying into denormals, which are very slow.
            gradient = (
                self.gradient(weights, windows[starts[batch]], target_counts[batch])
                + EPSILON**2
            )
            mean += (1 - MOMENTUM) * (gradient - mean)
            variance += (1 - VARIANCE_DECAY) * (gradient * gradient - variance)
            lr *= math.sqrt(1 - VARIANCE_DECAY**step) / (1 - MOMENTUM**step)
            self.flat -= lr * mean / (np.sqrt(variance) + EPSILON)

    def gradient(
        self,
        weights: dict[str, np.ndarray],
        windows: np.ndarray,
        target_counts: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of mean negative log-likelihood over each window's first ``target_counts`` targets."""
        gate = self._gate(weights, len(windows))
        rows, inputs, queries, attention, features, hidden, d_logits = self._forward(
            weights, gate, windows
        )
        # Apply each position's loss scale to its column of hidden activations instead of its row of logits.
        normalizers = _row_sums(d_logits)
        loss_scale = self._scored(target_counts) / (
            normalizers * int(target_counts.sum())
        )
        d_logits.ravel()[self._target_cells(windows)] -= normalizers

        # Reuse activation buffers for gradients once they are no longer needed, so the batch stays in the CPU cache.
        hidden *= loss_scale
        d_output = _sum_outer_products(hidden, d_logits.T).T
        relu_mask = hidden[:-1] > 0
        width = self.architecture.width
        d_hidden = _chunked_matmul(weights["output"][:, :-1].T, d_logits.T, hidden[:-1])
        d_hidden *= relu_mask
        d_hidden *= loss_scale
        d_attn_output = _chunked_matmul(
            weights["hidden"][:, width:].T / LOG2_E, d_hidden, np.empty_like(queries)
        )
        d_scores = _matmul_per_window(inputs, d_attn_output, gate)
        d_scores -= np.einsum("ij,ij->j", d_attn_output, features[width:])
        d_scores *= attention
        d_queries = _matmul_per_window(inputs.mT, d_scores, d_attn_output)

        # Inputs have one row per position. Transposes are free in BLAS, so compute their gradient in that layout.
        window_shape = len(rows), -1, width
        d_context = _chunked_row_matmul(d_hidden, weights["hidden"][:, width:])
        d_inputs = _split(attention, len(rows)) @ d_context.reshape(window_shape)
        d_inputs += _split(d_scores, len(rows)) @ _split(queries, len(rows)).mT
        d_current = _chunked_row_matmul(d_queries, weights["query"] * LOG2_E)
        d_current += _chunked_row_matmul(d_hidden, weights["hidden"][:, :width])
        d_inputs[:, -self.architecture.stride :] += d_current.reshape(window_shape)
        d_position_bias = np.ones(len(rows), inputs.dtype) @ d_scores.reshape(
            len(d_scores), len(rows), -1
        )
        gradients = {
            "embedding": self._sum_by_row(rows.ravel(), d_inputs),
            "query": _sum_outer_products(d_queries, features[:width]) * LOG2_E,
            "distance_bias": np.bincount(
                self._distance.ravel(), d_position_bias.ravel()
            )
            * LOG2_E,
            "hidden": _sum_outer_products(d_hidden, features),
            "output": d_output,
        }
        return np.concatenate(
            [gradients[name].ravel() for name in weights], dtype=inputs.dtype
        )

    def _gate(self, weights: dict[str, np.ndarray], num_windows: int) -> np.ndarray:
        """Build the multiplicative attention gate: the exponentiated distance bias, or 0 for future positions."""
        gate = np.exp(weights["distance_bias"])[self._distance] * self._causal_mask
        return np.tile(
            np.tile(gate, GATES_PER_COPY), math.ceil(num_windows / GATES_PER_COPY)
        )[:, : num_windows * gate.shape[1]]

    def _forward(
        self, weights: dict[str, np.ndarray], gate: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass on a batch of windows.

        Returns the embedding row indices and all activations, ending with the unnormalized class probabilities. From
        the queries onward, activations have one column per scored position. The class probabilities instead have one
        row per position, matching the bigram priors they are multiplied by.
        """
        arch = self.architecture
        rows = self._row.take(ids[:, :-1])
        inputs = weights["embedding"].take(rows, axis=0)

        def allocate_buffer(num_rows: int) -> np.ndarray:
            return np.empty((num_rows, len(rows) * arch.stride), inputs.dtype)

        features = allocate_buffer(2 * arch.width)
        current = features[: arch.width]
        attn_output = features[arch.width :]
        _split(current, len(rows))[:] = inputs[:, -arch.stride :].mT
        queries = _chunked_matmul(
            weights["query"] * LOG2_E, current, allocate_buffer(arch.width)
        )
        attention = _exp2_in_place(
            _matmul_per_window(inputs, queries, allocate_buffer(arch.context))
        )
        attention *= gate[:, : attention.shape[1]]
        attention *= 1 / attention.sum(axis=0)
        _matmul_per_window(inputs.mT, attention, attn_output)

        # The last hidden unit is fixed at 1 to provide the output bias.
        hidden = allocate_buffer(arch.hidden + 1)
        _chunked_matmul(weights["hidden"], features, hidden[:-1])
        hidden[-1] = 1
        np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)
        exp_logits = _exp2_in_place(
            _chunked_row_matmul(
                hidden, np.multiply(weights["output"].T, LOG2_E, order="C")
            )
        )
        exp_logits *= self._direct_odds.take(
            self.symbols.take(ids[:, -arch.stride - 1 : -1]).ravel(), axis=0
        )
        return rows, inputs, queries, attention, features, hidden, exp_logits

    def _scored(self, target_counts: np.ndarray) -> np.ndarray:
        """Return a flat mask of the non-padding targets."""
        return self._first_targets.take(target_counts - 1, axis=0).ravel()

    def _target_cells(self, windows: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened class probabilities."""
        classes = self._class.take(windows[:, -self.architecture.stride :]).ravel()
        return classes + np.arange(
            0, len(classes) * self.architecture.classes, self.architecture.classes
        )

    def _sum_by_row(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Scatter-add values by embedding row, viewing them as complex numbers to process two at a time."""
        pairs = values.ravel().view(np.result_type(values, np.complex64))
        sums = np.zeros(self._embedding_pairs.size, pairs.dtype)
        np.add.at(sums, self._embedding_pairs.take(rows, axis=0).ravel(), pairs)
        return sums.view(values.dtype)

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build sliding windows, padding both sides of each text with end-of-text tokens so no window spans two texts.

        Returns:
            A sliding view of all spans of ``context + 1`` ids, each window's start index, and its number of targets.
        """
        context = self.architecture.context
        stride = self.architecture.stride
        lengths = np.diff(offsets)
        left_pad = context - stride + 1
        window_counts = lengths // stride + 1
        padded_offsets = sizes_to_offsets(left_pad + window_counts * stride)
        padded_ids = np.full(padded_offsets[-1], self.end_id, np.int32)
        run_lengths = np.stack(
            [
                np.full_like(lengths, left_pad),
                lengths,
                window_counts * stride - lengths,
            ],
            axis=1,
        )
        padded_ids[
            np.repeat(
                np.tile([False, True, False], len(run_lengths)), run_lengths.ravel()
            )
        ] = ids
        shifts = ranges(np.zeros_like(window_counts), window_counts) * stride
        target_counts = np.minimum(
            np.repeat(lengths + 1, window_counts) - shifts, stride
        )
        return (
            sliding_window_view(padded_ids, context + 1),
            np.repeat(padded_offsets[:-1], window_counts) + shifts,
            target_counts,
        )


def _split_frequency_classes(probs: np.ndarray, num_classes: int) -> np.ndarray:
    """Partition tokens into contiguous, non-empty classes of roughly equal probability mass."""
    if len(probs) < num_classes:
        raise ValueError("The vocabulary has fewer ids than the model has classes")
    cum_probs, starts = np.cumsum(probs) - probs, [0]
    for remaining in range(num_classes, 1, -1):
        cutoff = cum_probs[starts[-1]] + (1 - cum_probs[starts[-1]]) / remaining
        starts.append(
            int(
                np.searchsorted(cum_probs + probs / 2, cutoff).clip(
                    starts[-1] + 1, len(probs) - remaining + 1
                )
            )
        )
    return np.searchsorted(starts, np.arange(len(probs)), "right") - 1


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    # Checking for out-of-range values is several times faster than clipping unconditionally.
    if max(values.max(), -values.min()) > LOGIT_LIMIT:
        values.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=values)
    return np.exp2(values, out=values)


def _chunked_matmul(
    matrix: np.ndarray, columns: np.ndarray, out: np.ndarray
) -> np.ndarray:
    for chunk in _chunk_column_slices(columns):
        np.matmul(matrix, columns[:, chunk], out=out[:, chunk])
    return out


def _chunked_row_matmul(columns: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    rows = np.empty((columns.shape[1], matrix.shape[1]), columns.dtype)
    for chunk in _chunk_column_slices(columns):
        np.matmul(columns[:, chunk].T, matrix, out=rows[chunk])
    return rows


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[1], rows.dtype)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding columns."""
    return sum(
        left[:, chunk] @ right[:, chunk].T for chunk in _chunk_column_slices(left)
    )


def _chunk_column_slices(columns: np.ndarray) -> list[slice]:
    return [
        slice(start, start + MATMUL_CHUNK_COLUMNS)
        for start in range(0, columns.shape[1], MATMUL_CHUNK_COLUMNS)
    ]


def _split(columns: np.ndarray, num_windows: int) -> np.ndarray:
    """Return a view that splits the columns into one matrix per window."""
    return columns.reshape(len(columns), num_windows, -1).transpose(1, 0, 2)


def _matmul_per_window(
    matrices: np.ndarray, columns: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Multiply each window's matrix by that window's columns."""
    np.matmul(matrices, _split(columns, len(matrices)), out=_split(out, len(matrices)))
    return out
