"""A small causal self-attention network in NumPy, with backpropagation and an Adam optimiser."""

import math
from dataclasses import dataclass

import numpy as np

from feedmill.llm.arrays import lengths_to_segment_ids, concat_ranges

# Scores are base-2 logits clipped to this magnitude, so softmax can skip subtracting each row's maximum.
_SCORE_LIMIT = np.float32(40)
_LN_2 = math.log(2)
_TOKENS_PER_MICROBATCH = 1024

# For equal scores, attention decays by this factor per position of distance (ALiBi; Press et al., 2022),
# which lets the network use local context from the first training step.
_RECENCY_BIAS = 0.6


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: ``inputs`` embeddings of size ``width``, context length ``window`` and ``classes`` outputs."""

    inputs: int = 2048
    width: int = 16
    window: int = 16
    classes: int = 48

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter, in the order they are stored in the flat weight vector."""
        return {
            "embedding": (self.inputs, self.width),
            "position": (self.window, self.width),
            **dict.fromkeys(["query", "value"], (self.width, self.width)),
            "output": (self.width, self.classes),
            "bias": (self.classes,),
        }

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return a flat vector of small random weights."""
        size = sum(map(math.prod, self.shapes.values()))
        return np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)

    def split(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into reshaped views, keyed by parameter name."""
        ends = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), np.split(weights, ends))
        }


def build_context_windows(
    offsets: np.ndarray, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index matrix of sliding windows over flat sequences, and a mask selecting each token exactly once.

    Windows within a sequence start ``stride`` apart. Tokens that overlap the previous window are context only.
    """
    lengths = np.diff(offsets)
    counts = 1 + (np.maximum(lengths - window, 0) + stride - 1) // stride
    seq_ids = lengths_to_segment_ids(counts)
    window_ids = concat_ranges(0, counts)
    positions = np.arange(window)
    indices = (offsets[seq_ids] + window_ids * stride)[:, None] + positions
    loss_mask = (indices < offsets[seq_ids + 1, None]) & (
        (window_ids == 0)[:, None] | (positions >= window - stride)
    )
    return np.minimum(indices, offsets[-1] - 1), loss_mask


class AttentionNetwork:
    """One block of masked attention with a residual connection, and a softmax over classes.

    With a single head, a key projection can be absorbed into the query projection, so the input states serve
    as keys. Batches are matrices with one row per window and one column per position.
    """

    def __init__(self, architecture: Architecture, weights: np.ndarray):
        self.architecture = architecture
        self.weights = weights.copy()
        self._parts = architecture.split(self.weights)
        positions = np.arange(architecture.window)
        self._causal = np.tril(
            _RECENCY_BIAS ** np.abs(positions[:, None] - positions)
        ).astype(weights.dtype)
        self._gradient = np.zeros_like(weights)
        self._slopes = architecture.split(self._gradient)
        self._embedding_cells = np.arange(self._parts["embedding"].size).reshape(
            -1, architecture.width
        )

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each selected target, given the inputs up to its position."""
        indices = np.flatnonzero(loss_mask)
        odds, priors = self._odds(self._attend(inputs)[-1].take(indices, axis=0))
        targets = targets.take(indices)
        return np.log(
            odds.take(_flat_target_indices(targets, odds))
            * priors.take(targets)
            / (odds @ priors)
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over the selected targets. The next call overwrites it."""
        self._gradient[:] = 0
        loss_weights = (loss_mask / np.count_nonzero(loss_mask)).astype(
            self.weights.dtype
        )
        for microbatch in self.portions(len(inputs)):
            self._add_gradient(
                inputs[microbatch],
                targets[microbatch].ravel(),
                loss_weights[microbatch].ravel(),
            )
        return self._gradient

    def portions(self, num_windows: int) -> list[slice]:
        """Return slices that split a batch into microbatches small enough for the CPU cache."""
        size = max(_TOKENS_PER_MICROBATCH // self.architecture.window, 1)
        return [slice(start, start + size) for start in range(0, num_windows, size)]

    def _add_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_weights: np.ndarray
    ) -> None:
        embedded, queries, values, attention, hidden = self._attend(inputs)
        params = self._parts
        grads = self._slopes
        states = embedded.reshape(hidden.shape)

        # A logit's gradient is its entry in ``errors`` times its row's scale and its column's prior.
        # Both factors are applied to the smaller matrices that ``errors`` is multiplied with.
        errors, priors = self._odds(hidden)
        normalizers = errors @ priors
        errors.ravel()[
            _flat_target_indices(targets, errors)
        ] -= normalizers / priors.take(targets)
        scales = loss_weights / normalizers
        grads["bias"] += scales @ errors * priors
        scales = scales.repeat(self.architecture.width).reshape(hidden.shape)
        grads["output"] += (hidden * scales).T @ errors * (priors * _LN_2)
        grad_states = errors @ (params["output"] * (priors * _LN_2)).T.copy()
        grad_states *= scales

        grad_context = grad_states.reshape(values.shape)
        grad_scores = grad_context @ values.mT
        grad_scores -= _broadcast_row_sums(grad_scores * attention)
        grad_scores *= attention
        grad_scores *= _LN_2
        projection_grads = {
            "query": grad_scores @ embedded,
            "value": attention.mT @ grad_context,
        }
        grad_states += (grad_scores.mT @ queries).reshape(states.shape)
        for name, grad in projection_grads.items():
            grads[name] += states.T @ grad.reshape(states.shape)
            grad_states += grad.reshape(states.shape) @ params[name].T.copy()

        grads["position"] += grad_states.reshape(values.shape).sum(axis=0)
        np.add.at(
            grads["embedding"].ravel(),
            self._embedding_cells.take(inputs, axis=0).ravel(),
            grad_states.ravel(),
        )

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        params = self._parts
        embedded = params["embedding"].take(inputs, axis=0)
        embedded += params["position"]
        states = embedded.reshape(-1, self.architecture.width)
        queries, values = (
            (states @ params[name]).reshape(embedded.shape)
            for name in ("query", "value")
        )
        attention = _exp2_in_place(queries @ embedded.mT)
        attention *= self._causal
        attention /= _broadcast_row_sums(attention)
        hidden = (attention @ values).reshape(states.shape)
        hidden += states
        return embedded, queries, values, attention, hidden

    def _odds(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-position odds and class priors, whose product is the unnormalised class probability."""
        return _exp2_in_place(hidden @ self._parts["output"]), np.exp(
            self._parts["bias"]
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weight vector in place."""

    def __init__(
        self,
        weights: np.ndarray,
        learning_rate: float,
        betas: tuple[float, float] = (0.9, 0.99),
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decays = betas
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step to the weights."""
        self._steps += 1
        beta1, beta2 = self._decays
        # The tiny offset keeps the moment estimates of unused weights from becoming subnormal floats, which are slow.
        gradient = gradient + 1e-15
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - beta2**self._steps) / (1 - beta1**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    return np.exp2(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores), out=scores)


def _broadcast_row_sums(values: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row, using a matrix product because it is much faster for short rows."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones((width, width), values.dtype)).reshape(
        values.shape
    )


def _flat_target_indices(targets: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the flat index of ``matrix[i, targets[i]]`` for each row ``i``."""
    return np.arange(0, matrix.size, matrix.shape[1]) + targets
