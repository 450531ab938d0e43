"""A small causal self-attention network in NumPy, with forward and backward passes.

One attention head with learned relative position biases and one feed-forward layer, both residual, feed a
class-factored softmax that predicts a class and then a member of that class. Factoring keeps the cost per token near
the square root of the vocabulary size, which makes it affordable to score a whole corpus on CPUs.

Results are written into reusable buffers. `take` makes an extra copy in "raise" mode, so "wrap" is used instead; like
plain indexing, it maps PADDING to the last row. Training amplifies rounding errors, so summation order matters.
"""

import math
from collections.abc import Hashable, Iterable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import iadd
from types import SimpleNamespace

import numpy as np

from proofmill.llm.batches import sizes_to_offsets, enumerate_runs

PADDING = -1

_LOGIT_LIMIT = 40
_CACHE_LINE = 64
_CACHE_BLOCK_ROWS = 480
_OUTPUT_ROWS = 240
_MOMENTUM, _MEMORY = 0.9, 0.99
_SPREAD = math.sqrt(1 - _MEMORY)
_LAYER_MATRICES = ("query_key", "value", "expand", "contract")
_TRANSPOSED_PARAMS = (*_LAYER_MATRICES, "class_weights")
_DENSE_PARAMS = (*_TRANSPOSED_PARAMS, "class_bias", "distance_bias")
_SPARSE_PARAMS = ("embedding", "member_weights", "member_bias")

RowGradients = dict[str, tuple[np.ndarray, np.ndarray]]
"""Sparse gradients by parameter table: the indices of the rows used by a batch, and the gradients of those rows."""


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Overlapping windows of `context` tokens predict the next token at their last `stride` steps."""

    classes: int = 64
    class_size: int = 64
    width: int = 32
    hidden: int = 64
    context: int = 24
    stride: int = 16

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("the stride must fit the context")

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def lead(self) -> int:
        """The number of tokens in a window before its first target."""
        return self.context - self.stride + 1

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.symbols, self.width),
            "query_key": (self.width, self.width),
            "distance_bias": (self.context,),
            "value": (self.width, self.width),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "class_weights": (self.classes, self.width),
            "class_bias": (self.classes,),
            "member_weights": (self.classes, self.class_size, self.width),
            "member_bias": (self.classes, self.class_size),
        }

    def with_room_for(self, vocab_size: int) -> "Architecture":
        """Return an architecture that fits `vocab_size` tokens, growing to a square grid (the cheapest) if needed."""
        if vocab_size <= self.symbols:
            return self
        class_size = math.ceil(math.sqrt(vocab_size))
        return replace(
            self, classes=math.ceil(vocab_size / class_size), class_size=class_size
        )

    def views(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named views of a flat parameter vector."""
        return _split_into_views(flat, self.shapes)

    def initial_parameters(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution regardless of context."""
        flat = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        weights = self.views(flat)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        for matrix in (
            weights.query_key,
            weights.value,
            weights.expand,
            weights.contract,
        ):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(len(matrix)), matrix.shape)
        weights.distance_bias[:] = -np.log1p(np.abs(np.arange(self.context) - 1)) * 2
        grid = np.maximum(frequencies, 1e-20).reshape(self.classes, self.class_size)
        weights.class_bias[:] = np.log(grid.sum(axis=1))
        weights.member_bias[:] = np.log(grid / grid.sum(axis=1, keepdims=True))
        return flat

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray, start: int
    ) -> np.ndarray:
        """Build sliding windows of `context` + 1 tokens, with each token exactly once in the last `stride` columns.

        Each text `tokens[offsets[i]:offsets[i + 1]]` is left-padded with `start` and right-padded with PADDING.
        """
        return self.windows_at(*self.laid_out(tokens, offsets, start))

    def laid_out(
        self, tokens: np.ndarray, offsets: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded texts as one array, along with the start offset of each window."""
        sizes = np.diff(offsets)
        window_counts = -(-sizes // self.stride)
        padded_offsets = sizes_to_offsets(self.lead + window_counts * self.stride)
        padded = np.full(padded_offsets[-1] + self.context + 1, PADDING, np.int32)
        padded[padded_offsets[:-1, None] + np.arange(self.lead)] = start
        padded[
            np.arange(len(tokens))
            + np.repeat(padded_offsets[:-1] + self.lead - offsets[:-1], sizes)
        ] = tokens
        text_idx, window_idx = enumerate_runs(window_counts)
        return padded, padded_offsets[text_idx] + window_idx * self.stride

    def windows_at(self, padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)[
            starts
        ]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. Small matrix products take up to twice as long on unaligned arrays."""
    nbytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(nbytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:nbytes].view(dtype).reshape(shape)
    )


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_zeros(values.shape, values.dtype)
    copy[:] = values
    return copy


def _split_into_views(
    flat: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> SimpleNamespace:
    parts = (
        flat[start:end]
        for start, end in pairwise(
            accumulate(map(math.prod, shapes.values()), initial=0)
        )
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
    )


class _ScratchBuffers:
    """Scratch buffers that are reused across batches so they stay in the CPU cache."""

    def __init__(self, dtype: np.dtype):
        self._dtype, self._held = dtype, {}

    def __call__(self, name: Hashable, *shape: int) -> np.ndarray:
        """Return a buffer with arbitrary contents. Buffers with the same name may share memory."""
        size = math.prod(shape)
        if name not in self._held or len(self._held[name]) < size:
            self._held[name] = _aligned_zeros((size + size // 8,), self._dtype)
        return self._held[name][:size].reshape(shape)


class _Layers:
    """Attention and feed-forward layers for a chunk of windows. Instances with the same `slot` share buffers."""

    def __init__(self, network: "Network", num_windows: int, slot: int):
        shape = network.shape
        scratch = network.scratch
        num_rows = num_windows * network.shape.stride
        self._shape = shape
        self._weights = network.weights
        self._turned = network.transposed
        self._mask = network.causal_mask
        self._summing = network.summing
        self._by_window = (num_windows, shape.stride, shape.width)
        self._keys = scratch(("keys", slot), num_windows, shape.context, shape.width)
        self._attention = scratch(
            ("attention", slot), num_windows, shape.stride, shape.context
        )
        self._hidden = scratch(("hidden", slot), num_rows, shape.hidden)
        self._own, self._queries, self._attended, self._mixed = (
            scratch((name, slot), num_rows, shape.width)
            for name in ("own", "queries", "attended", "mixed")
        )
        grad_shapes = {name: shape.shapes[name] for name in _LAYER_MATRICES} | {
            "scores": self._mask.shape
        }
        self._gradient = scratch(
            ("gradient", slot), sum(map(math.prod, grad_shapes.values()))
        )
        self._into = _split_into_views(self._gradient, grad_shapes)
        self._narrow = [scratch(("narrow", i), num_rows, shape.width) for i in range(3)]
        self._d_hidden = scratch(("wide", 0), num_rows, shape.hidden)
        self._scores = [scratch(("wide", i), num_rows, shape.context) for i in range(2)]
        self._spare_keys = scratch(("wide", 1), *self._keys.shape)

    def forward(self, inputs: np.ndarray, states: np.ndarray) -> None:
        """Run the forward pass, writing one hidden state per target position to `states`."""
        weights = self._weights
        keys = self._keys
        attention = self._attention
        batch_shape = self._by_window
        weights.embedding.take(inputs, 0, keys, "wrap")
        self._own.reshape(batch_shape)[:] = keys[:, -self._shape.stride :]
        np.matmul(self._own, weights.query_key, self._queries)
        _clipped_exp(
            np.matmul(
                self._queries.reshape(batch_shape), keys.swapaxes(1, 2), attention
            )
        )
        attention *= self._mask
        flat_attention = attention.reshape(-1, self._shape.context)
        flat_attention /= np.matmul(flat_attention, self._summing, self._scores[0])
        np.matmul(attention, keys, self._attended.reshape(batch_shape))
        np.matmul(self._attended, weights.value, self._mixed)
        self._mixed += self._own
        np.matmul(self._mixed, weights.expand, self._hidden)
        self._hidden.clip(0, np.inf, out=self._hidden)
        np.matmul(self._hidden, weights.contract, states)
        states += self._mixed

    def backward(self, d_states: np.ndarray, d_keys: np.ndarray) -> np.ndarray:
        """Return the flat gradient of the weights and attention scores. Write input embedding gradients to `d_keys`."""
        transposed = self._turned
        keys = self._keys
        attention = self._attention
        batch_shape = self._by_window
        (d_mixed, d_attended, d_queries), d_hidden, grads = (
            self._narrow,
            self._d_hidden,
            self._into,
        )
        np.matmul(self._hidden.T, d_states, grads.contract)
        np.matmul(d_states, transposed.contract, d_hidden)
        d_hidden *= self._hidden > 0
        np.matmul(self._mixed.T, d_hidden, grads.expand)
        np.matmul(d_hidden, transposed.expand, d_mixed)
        d_mixed += d_states
        np.matmul(self._attended.T, d_mixed, grads.value)
        np.matmul(d_mixed, transposed.value, d_attended)
        d_flat, row_sums = self._scores
        d_scores = np.matmul(
            d_attended.reshape(batch_shape),
            keys.swapaxes(1, 2),
            d_flat.reshape(attention.shape),
        )
        d_scores *= attention
        np.matmul(d_flat, self._summing, row_sums)
        row_sums *= attention.reshape(row_sums.shape)
        d_flat -= row_sums
        np.add.reduce(d_scores, 0, None, grads.scores)
        np.matmul(d_scores, keys, d_queries.reshape(batch_shape))
        np.matmul(self._own.T, d_queries, grads.query_key)
        np.matmul(attention.swapaxes(1, 2), d_attended.reshape(batch_shape), d_keys)
        d_keys += np.matmul(
            d_scores.swapaxes(1, 2),
            self._queries.reshape(batch_shape),
            self._spare_keys,
        )
        d_mixed += np.matmul(d_queries, transposed.query_key, d_attended)
        d_query_inputs = d_keys[:, -self._shape.stride :]
        d_query_inputs += d_mixed.reshape(batch_shape)
        return self._gradient


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place. Clipping prevents overflow more cheaply than subtracting each row's maximum."""
    return np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return the log probability of each row's target. Numerically stable for logits of any magnitude."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted[np.arange(len(logits)), targets] - np.log(
        np.exp(shifted).sum(axis=1)
    )


def _logits_to_gradients(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite the logits with the gradient of each row's cross-entropy loss."""
    probs = _clipped_exp(logits)
    probs *= (1 / (probs @ np.ones(probs.shape[1], probs.dtype)))[:, None]
    probs.ravel()[np.arange(0, probs.size, probs.shape[1]) + targets] -= 1
    return probs


def _sum_by_key(
    keys: np.ndarray, rows: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each. Keys must be less than `limit`."""
    seen = np.zeros(limit, bool)
    key_to_idx = np.empty(limit, np.intp)
    seen[keys] = True
    distinct = np.flatnonzero(seen)
    key_to_idx[distinct] = np.arange(len(distinct))
    # Scatter-add cost is per element, so a complex view adds two columns at a time.
    packed = rows if rows.shape[1] % 2 else rows.view(f"c{2 * rows.itemsize}")
    sums = np.zeros((len(distinct), packed.shape[1]), packed.dtype)
    flat_idx = (
        np.arange(sums.size).reshape(sums.shape).take(key_to_idx.take(keys), axis=0)
    )
    np.add.at(sums.ravel(), flat_idx.ravel(), packed.ravel())
    return distinct, sums.view(rows.dtype)


class Network:
    """A model with its own copy of the parameters, applied to windows from `Architecture.windows`.

    `tables` stores sparse parameters by token or class. Parameters used by every batch form the single row of "dense".
    Not thread-safe, because scratch buffers are reused between calls.
    """

    def __init__(self, shape: Architecture, parameters: np.ndarray):
        views = vars(shape.views(parameters))
        shapes = shape.shapes
        dtype = parameters.dtype
        self.shape = shape
        self.scratch = _ScratchBuffers(dtype)
        self._dtype = dtype
        self.tables = {name: _aligned_copy(views[name]) for name in _SPARSE_PARAMS}
        self.tables["dense"] = _aligned_copy(
            np.concatenate([views[name].ravel() for name in _DENSE_PARAMS])[None]
        )
        self.weights = self._named(self.tables)

        self.distances = np.arange(shape.context - shape.stride, shape.context)[
            :, None
        ] - np.arange(shape.context)
        self._past = self.distances >= 0
        # Multiplying by ones fills each row with its sum, much faster than reducing and broadcasting short rows.
        self.summing = _aligned_copy(np.ones((shape.context, shape.context), dtype))
        self.causal_mask = _aligned_zeros(self.distances.shape, dtype)
        # Small matrix products are much faster on contiguous copies than on transposed views.
        self.transposed = SimpleNamespace(
            **{
                name: _aligned_zeros(shapes[name][::-1], dtype)
                for name in _TRANSPOSED_PARAMS
            }
        )
        self._layers, self._outputs = {}, {}
        self.refresh()

    def _named(self, tables: dict[str, np.ndarray]) -> SimpleNamespace:
        dense = _split_into_views(
            tables["dense"][0],
            {name: self.shape.shapes[name] for name in _DENSE_PARAMS},
        )
        return SimpleNamespace(
            **vars(dense), **{name: tables[name] for name in _SPARSE_PARAMS}
        )

    def flattened(self, tables: dict[str, np.ndarray]) -> np.ndarray:
        """Flatten values laid out like `self.tables` into a parameter vector."""
        views = self._named(tables)
        return np.concatenate(
            [getattr(views, name).ravel() for name in self.shape.shapes]
        )

    def refresh(self) -> None:
        """Refresh cached values derived from the weights. Call this after modifying `tables`."""
        np.multiply(
            np.exp(self.weights.distance_bias.take(self.distances)),
            self._past,
            self.causal_mask,
        )
        for name, transposed in vars(self.transposed).items():
            transposed[:] = getattr(self.weights, name).T
        self._outputs.clear()

    def _forward(
        self, inputs: np.ndarray, remember: bool
    ) -> tuple[np.ndarray, list[tuple[_Layers, slice]]]:
        """Return one hidden state per target position, and the layers and window slice used for each chunk."""
        stride = self.shape.stride
        chunk_size = max(_CACHE_BLOCK_ROWS // self.shape.stride, 1)
        chunk_layers = []
        states = self.scratch("states", len(inputs) * stride, self.shape.width)
        for chunk_idx, offset in enumerate(range(0, len(inputs), chunk_size)):
            chunk = inputs[offset : offset + chunk_size]
            if (key := (len(chunk), chunk_idx if remember else 0)) not in self._layers:
                self._layers[key] = _Layers(self, *key)
            self._layers[key].forward(
                chunk, states[offset * stride : (offset + chunk_size) * stride]
            )
            chunk_layers.append((self._layers[key], slice(offset, offset + chunk_size)))
        return states, chunk_layers

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return each target token's log probability, in order. Matrix products are sized to fit the CPU cache."""
        states, _ = self._forward(windows[:, :-1].astype(np.intp), remember=False)
        log_probs, (order, classes, members, runs) = np.zeros(
            len(states)
        ), self._sorted_targets(windows)
        log_probs[order] = self._output_logs(states, order, classes, members, runs)
        return log_probs[windows[:, -self.shape.stride :].ravel() != PADDING]

    def _output_layer(self, class_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the class weights stacked with one class's member weights, and their exponentiated biases."""
        if class_id not in self._outputs:
            weights, split = self.weights, self.shape.classes
            stacked = _aligned_copy(
                np.concatenate(
                    (weights.class_weights, weights.member_weights[class_id])
                ).T
            )
            priors = _aligned_zeros((2, stacked.shape[1]), self._dtype)
            priors[0, :split], priors[1, split:] = np.exp(weights.class_bias), np.exp(
                weights.member_bias[class_id]
            )
            self._outputs[class_id] = stacked, priors
        return self._outputs[class_id]

    def _output_logs(
        self,
        states: np.ndarray,
        order: np.ndarray,
        classes: np.ndarray,
        members: np.ndarray,
        runs: list[tuple],
    ) -> np.ndarray:
        """Compute both log-softmaxes in one matrix product. Overflow is rare, so it is detected and fixed afterwards."""
        shape = self.shape
        weights = self.weights
        num_cols = self.shape.classes + self.shape.class_size
        rows = self.scratch("sorted", _OUTPUT_ROWS, shape.width)
        logits = self.scratch("logits", _OUTPUT_ROWS, num_cols)
        (class_logits, member_logits), normalizers = np.empty(
            (2, 2, len(order)), self._dtype
        )
        member_offsets = np.arange(0, logits.size, num_cols) + shape.classes
        flat_logits = logits.ravel()
        with np.errstate(all="ignore"):
            for class_id, run in runs:
                stacked, priors = self._output_layer(class_id)
                for offset in range(run.start, run.stop, _OUTPUT_ROWS):
                    size = min(run.stop - offset, _OUTPUT_ROWS)
                    chunk = slice(offset, offset + size)
                    block = np.matmul(
                        states.take(order[chunk], 0, rows[:size], "wrap"),
                        stacked,
                        logits[:size],
                    )
                    class_logits[chunk] = block[:, class_id]
                    flat_logits.take(
                        member_offsets[:size] + members[chunk],
                        0,
                        member_logits[chunk],
                        "wrap",
                    )
                    np.matmul(priors, np.exp(block, block).T, normalizers[:, chunk])
            log_probs = (
                class_logits + member_logits - np.add(*np.log(normalizers, normalizers))
            )
            overflowed_classes = np.unique(classes[~np.isfinite(log_probs)]).tolist()
            log_probs += weights.class_bias.take(classes)
            log_probs += weights.member_bias.take(classes * shape.class_size + members)
        for class_id, run in (
            (class_id, run) for class_id, run in runs if class_id in overflowed_classes
        ):
            rows = states.take(order[run], axis=0)
            bias = weights.member_bias[class_id]
            log_probs[run] = _log_softmax(
                rows @ weights.class_weights.T + weights.class_bias, class_id
            )
            log_probs[run] += _log_softmax(
                rows @ weights.member_weights[class_id].T + bias, members[run]
            )
        return log_probs

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as the parameters."""
        tables = {name: np.zeros_like(table) for name, table in self.tables.items()}
        gradients, num_targets = self.row_gradients(windows)
        for name, (rows, values) in gradients.items():
            tables[name][rows] = values
        return self.flattened(tables) / num_targets

    def row_gradients(self, windows: np.ndarray) -> tuple[RowGradients, int]:
        """Return the sparse gradients of the summed cross-entropy loss, and the number of targets.

        The next call overwrites the returned gradients.
        """
        shape = self.shape
        inputs = windows[:, :-1].astype(np.intp)
        states, layers = self._forward(inputs, remember=True)
        gradients, d_classes, num_targets = self._output_gradients(windows, states)

        d_states = states.reshape(len(windows), -1)
        d_keys = self.scratch("logits", *inputs.shape, shape.width)
        partials = (
            layer.backward(d_states[chunk].reshape(-1, shape.width), d_keys[chunk])
            for layer, chunk in layers
        )
        total = reduce(iadd, partials)
        d_matrices = total[: -self._past.size]
        d_scores = total[-self._past.size :].reshape(self._past.shape)
        d_distances = np.bincount(self.distances[self._past], d_scores[self._past])
        d_dense = np.concatenate(
            (d_matrices, *d_classes, d_distances), dtype=self._dtype
        )
        gradients["dense"] = np.arange(1), d_dense[None]
        tokens = np.maximum(
            inputs, 0
        ).ravel()  # Nothing is predicted from padding, so its gradient is zero.
        gradients["embedding"] = _sum_by_key(
            tokens, d_keys.reshape(-1, shape.width), shape.symbols
        )
        return gradients, num_targets

    def _output_gradients(
        self, windows: np.ndarray, states: np.ndarray
    ) -> tuple[RowGradients, tuple, int]:
        """Backpropagate through both softmaxes, sorting positions by class so only the matrix products run per class.

        Returns the member gradients, the flattened class weight and bias gradients, and the number of targets.
        `states` is overwritten with its gradient.
        """
        shape = self.shape
        weights = self.weights
        scratch = self.scratch
        order, classes, members, runs = self._sorted_targets(windows)
        size = len(order)
        class_ids = np.array([class_id for class_id, _ in runs])
        inputs = states.take(order, 0, scratch("sorted", size, shape.width), "wrap")
        ones = np.ones(size, self._dtype)

        member_logits = scratch("logits", size, shape.class_size)
        d_sorted = scratch("d_sorted", size + 1, shape.width)
        d_members = scratch("d_members", len(runs), shape.class_size, shape.width)
        d_biases = scratch("d_biases", len(runs), shape.class_size)
        by_class = [
            (weights.member_weights[class_id], inputs[run], member_logits[run], run)
            for class_id, run in runs
        ]
        for (matrix, rows, logits, _), bias in zip(
            by_class, weights.member_bias.take(class_ids, 0)
        ):
            rows.dot(matrix.T, logits)
            logits += bias
        _logits_to_gradients(member_logits, members)
        for (matrix, rows, d_logits, run), d_member, d_bias in zip(
            by_class, d_members, d_biases
        ):
            d_logits.dot(matrix, d_sorted[run])
            d_logits.T.dot(rows, d_member)
            ones[run].dot(d_logits, d_bias)

        class_logits = np.matmul(
            inputs,
            self.transposed.class_weights,
            scratch("logits", size, shape.classes),
        )
        class_logits += weights.class_bias
        _logits_to_gradients(class_logits, classes)
        d_classes = (class_logits.T @ inputs).ravel(), ones @ class_logits
        d_inputs = d_sorted[:size]
        d_inputs += np.matmul(class_logits, weights.class_weights, inputs)

        d_sorted[size], inverse_order = 0, np.full(len(states), size)
        inverse_order[order] = np.arange(size)
        d_sorted.take(inverse_order, 0, states, "wrap")
        return (
            {
                "member_weights": (class_ids, d_members),
                "member_bias": (class_ids, d_biases),
            },
            d_classes,
            size,
        )

    def _sorted_targets(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """Return target positions sorted by class, their class and member ids, and a (class id, slice) per class."""
        targets = windows[:, -self.shape.stride :].ravel()
        classes = targets // self.shape.class_size
        order = np.argsort(classes.astype(np.int16), kind="stable")[
            np.count_nonzero(targets == PADDING) :
        ]
        classes = classes.take(order)
        offsets = np.searchsorted(
            classes, np.arange(self.shape.classes + 1, dtype=classes.dtype)
        ).tolist()
        runs = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(pairwise(offsets))
            if start < end
        ]
        return (
            order,
            classes,
            targets.take(order) - classes * self.shape.class_size,
            runs,
        )


class _Adam:
    """Sparse Adam optimiser for one parameter table. Both moments are stored as unscaled decaying sums."""

    def __init__(self, table: np.ndarray, scratch: _ScratchBuffers):
        self._tables = (
            table,
            _aligned_zeros(table.shape, table.dtype),
            _aligned_zeros(table.shape, table.dtype),
        )
        self._scratch = scratch

    def step(self, rows: np.ndarray, grad: np.ndarray, step_size: float) -> None:
        """Update `rows` (sorted ascending), overwriting `grad`. The leading, most frequent rows need no gather."""
        prefix_len = np.count_nonzero(rows == np.arange(len(rows)))
        if prefix_len:
            self._update(
                *(table[:prefix_len] for table in self._tables),
                grad[:prefix_len],
                step_size,
            )
        if prefix_len < len(rows):
            rows, grad = rows[prefix_len:], grad[prefix_len:]
            table_buffers = list(
                zip(self._tables, self._scratch("logits", 3, *grad.shape))
            )
            self._update(
                *(
                    table.take(rows, 0, buffer, "wrap")
                    for table, buffer in table_buffers
                ),
                grad,
                step_size,
            )
            for table, buffer in table_buffers:
                table[rows] = buffer

    @staticmethod
    def _update(
        weights: np.ndarray,
        mean: np.ndarray,
        mean_sq: np.ndarray,
        grad: np.ndarray,
        step_size: float,
    ) -> None:
        mean *= _MOMENTUM
        mean += grad
        mean_sq *= _MEMORY
        mean_sq += np.square(grad, grad)
        update = np.sqrt(mean_sq, grad)
        update += 1e-5 / _SPREAD
        np.divide(mean, update, update)
        update *= step_size
        weights -= update


def descend(
    shape: Architecture,
    parameters: np.ndarray,
    batches: Iterable[np.ndarray],
    rates: np.ndarray,
) -> np.ndarray:
    """Run one Adam step per batch of windows at the given learning rates, and return the updated parameters.

    Each step updates only the tokens and classes in its batch, so its cost barely grows with the vocabulary size.
    """
    network = Network(shape, parameters)
    optimisers = {
        name: _Adam(table, network.scratch) for name, table in network.tables.items()
    }
    for step, (windows, rate) in enumerate(zip(batches, rates.tolist()), 1):
        gradients, num_targets = network.row_gradients(windows)
        # Moment scaling and bias correction are folded into the step size.
        step_size = (
            rate
            * math.sqrt(1 - _MEMORY**step)
            / (1 - _MOMENTUM**step)
            * (1 - _MOMENTUM)
            / _SPREAD
        )
        for name, (rows, grad) in gradients.items():
            grad *= 1 / num_targets
            optimisers[name].step(rows, grad, step_size)
        network.refresh()
    return network.flattened(network.tables)
