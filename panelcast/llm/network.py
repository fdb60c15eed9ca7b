"""Shared components for the small NumPy networks: an Adam optimiser and a bidirectional GRU."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from panelcast.llm.arrays import scatter_add_rows

Weights = dict[str, np.ndarray]

PADDING = -1


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise weights scaled by fan-in (LeCun normal) to roughly preserve input variance."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities that sum to 1 along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


class Adam:
    """Adam with gradient clipping and learning rate decay to zero. Updates weights in place."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = steps
        self.done = 0
        self.means = {name: np.zeros_like(param) for name, param in weights.items()}
        self.squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights."""
        learning_rate = self.rate * min(1, 2 * (1 - self.done / self.steps))
        self.done += 1
        norm = (
            sum(float(np.square(gradients[name]).sum()) for name in self.weights) ** 0.5
        )
        for name, param in self.weights.items():
            gradient = gradients[name] / max(norm, 1)
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (np.square(gradient) - self.squares[name])
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.done)) + 1e-6
            param -= learning_rate / (1 - 0.9**self.done) * self.means[name] / rms


@dataclass
class ForwardCache:
    """Inputs and per-step activations cached by the forward pass for backpropagation."""

    vectors: np.ndarray
    codes: np.ndarray
    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)


class BiGRU:
    """A bidirectional GRU layer that processes both directions of a batch at once.

    A batch is a ``codes`` array of shape (position, sequence), holding input vector indices or
    ``PADDING``. Sequences must be right-padded, so that padding does not affect other states.
    Weights are indexed by (gate, direction), with gates ordered update, reset, candidate. The
    activation is softsign, x / (1 + |x|), which is five times faster than tanh in NumPy.
    """

    def __init__(self, rng: np.random.Generator, input_size: int, hidden: int) -> None:
        self.hidden = hidden
        self.weights = {
            "gru_input": init_weights(rng, 3, 2, input_size, hidden),
            "gru_state": init_weights(rng, 3, 2, hidden, hidden),
            "gru_bias": np.zeros((3, 2, 1, hidden), np.float32),
        }

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Precompute each vector's gate projections, so each time step only needs a lookup."""
        projected = vectors @ self.weights["gru_input"] + self.weights["gru_bias"]
        return np.pad(projected, [(0, 0), (0, 0), (1, 0), (0, 0)]).reshape(
            3, -1, self.hidden
        )

    def states(
        self,
        projected: np.ndarray,
        codes: np.ndarray,
        cache: ForwardCache | None = None,
    ) -> np.ndarray:
        """Return both directions' concatenated hidden states, indexed by (position, sequence)."""
        indices = (
            np.stack([codes, codes[::-1] + projected.shape[1] // 2], axis=1) - PADDING
        )
        states = np.zeros(
            (len(codes) + 1, *indices.shape[1:], self.hidden), projected.dtype
        )
        for step, state in enumerate(states[:-1]):
            input_proj = projected.take(indices[step], axis=1, mode="clip")
            state_proj = state @ self.weights["gru_state"]
            gates = _softsign(input_proj[:2] + state_proj[:2])
            update, reset = 0.5 * gates + 0.5
            candidate = _softsign(input_proj[2] + reset * state_proj[2])
            np.add(state, update * (candidate - state), out=states[step + 1])
            if cache:
                cache.steps.append((state, gates, state_proj[2], candidate))
        return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=-1)

    def forward(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, ForwardCache]:
        """Return the hidden states and the cache required by ``backward``."""
        cache = ForwardCache(vectors, codes)
        return self.states(self.project(vectors), codes, cache), cache

    def backward(
        self, cache: ForwardCache, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input vector gradients."""
        hidden = self.hidden
        state_weights_t = self.weights["gru_state"].swapaxes(-1, -2)
        d_outputs = np.stack(
            [d_states[..., :hidden], d_states[::-1, :, hidden:]], axis=1
        )
        d_input_proj = np.zeros((3, 2, *cache.codes.shape, hidden), d_states.dtype)
        d_state = np.zeros_like(d_outputs[0])
        d_state_weights = np.zeros_like(state_weights_t)
        for step, (state, gates, state_proj, candidate) in reversed(
            list(enumerate(cache.steps))
        ):
            d_state = d_state + d_outputs[step]
            update, reset = 0.5 * gates + 0.5
            d_preact = np.stack(
                [d_state * (candidate - state), state_proj, d_state * update]
            )
            d_preact[2] *= _softsign_derivative(candidate)
            d_preact[1] *= d_preact[2]
            d_preact[:2] *= 0.5 * _softsign_derivative(gates)
            d_input_proj[:, :, step] = d_preact
            d_preact[2] *= reset
            d_state_weights += state.swapaxes(-1, -2) @ d_preact
            d_state = d_state * (1 - update) + (d_preact @ state_weights_t).sum(axis=0)
        d_input_proj[:, 1] = d_input_proj[:, 1, ::-1].copy()
        is_valid = cache.codes != PADDING
        codes = cache.codes[is_valid]
        d_input_proj = np.ascontiguousarray(d_input_proj[:, :, is_valid])
        gradients = {
            "gru_input": cache.vectors[codes].T @ d_input_proj,
            "gru_state": d_state_weights,
            "gru_bias": np.ones((1, len(codes)), d_input_proj.dtype) @ d_input_proj,
        }
        d_inputs = (d_input_proj @ self.weights["gru_input"].swapaxes(-1, -2)).sum(
            axis=(0, 1)
        )
        return gradients, scatter_add_rows(codes, d_inputs, len(cache.vectors))


def build_padded_batch(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Build a ``BiGRU`` batch from slices of a flat array, padded to ``max_length``."""
    positions = starts + np.arange(max_length)[:, None]
    return np.where(
        positions < ends, codes.take(positions, mode="clip"), np.int64(PADDING)
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    values /= np.abs(values) + 1
    return values


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations))
