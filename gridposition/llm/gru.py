"""A bidirectional GRU for per-byte classification, implemented in numpy.

Gates and candidate states use the softsign activation ``x / (1 + |x|)``, which numpy computes four
times as fast as ``tanh``. Both directions are computed in the same step: arrays are indexed
(gate, direction, window, unit).
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

PADDING = 256

_VOCAB_SIZE = PADDING + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTION_OFFSETS = np.array([0, _VOCAB_SIZE])[:, None]
_MOMENTUM, _SQUARES_MOMENTUM = 0.9, 0.99


class StepCache(NamedTuple):
    """Forward-pass values from one time step, cached for backpropagation."""

    inputs: np.ndarray
    before: np.ndarray
    carried: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class BidirectionalGru(NamedTuple):
    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            normal(0.3, 3, 2 * _VOCAB_SIZE, hidden_size),
            normal(hidden_size**-0.5, 3, 2, hidden_size, hidden_size),
            normal(hidden_size**-0.5, 2, num_classes, hidden_size),
            normal(0, num_classes, 1),
        )

    def probabilities(
        self, windows: np.ndarray, cache: list[StepCache] | None = None
    ) -> np.ndarray:
        """Return class probabilities (position, class, window) for symbols (window, position)."""
        batch_size, seq_len = windows.shape
        inputs = np.stack([windows.T, windows.T[::-1]], axis=1) + _DIRECTION_OFFSETS
        state = np.zeros((2, batch_size, self.recurrence.shape[-1]), self.bias.dtype)
        scores = np.empty((seq_len, 2, len(self.bias), batch_size), self.bias.dtype)
        for t in range(seq_len):
            step = self._advance(inputs[t], state)
            state = step.after
            np.matmul(self.readout, state.mT, out=scores[t])
            if cache is not None:
                cache.append(step)
        logits = scores[:, 0] + scores[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> StepCache:
        hidden_proj = state @ self.recurrence
        gates = self.embedding.take(inputs, axis=1, mode="clip")
        update_reset = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        update_reset += hidden_proj[:_CANDIDATE]
        _softsign(update_reset)
        update_reset += 1
        update_reset *= 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        _softsign(candidate)
        next_state = state - candidate
        next_state *= gates[_UPDATE]
        next_state += candidate
        return StepCache(inputs, state, hidden_proj, gates, next_state)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, Self]:
        """Return the mean cross-entropy over non-padding positions and its gradient (via BPTT)."""
        cache: list[StepCache] = []
        errors = self.probabilities(windows, cache)
        mask = windows.T != PADDING
        weights = (mask / mask.sum()).astype(errors.dtype)
        target_index = np.s_[:, labels, np.arange(len(labels))]
        loss = -(weights * np.log(errors[target_index] + 1e-30)).sum()
        errors[target_index] -= 1
        errors *= weights[:, None]
        errors = np.stack([errors, errors[::-1]], axis=1)

        grad = type(self)(*map(np.zeros_like, self))
        grad.bias[:, 0] = errors[:, 0].sum(axis=(0, 2))
        d_state = np.zeros_like(cache[0].before)
        d_inputs = []
        for step, error in zip(reversed(cache), errors[::-1], strict=True):
            grad.readout[:] += error @ step.after
            d_state += error.mT @ self.readout
            d_gates, d_hidden_proj = _backprop_gates(step, d_state)
            d_inputs.append(d_gates)
            grad.recurrence[:] += step.before.mT @ d_hidden_proj
            d_state = d_state * step.gates[_UPDATE] + (
                d_hidden_proj @ self.recurrence.mT
            ).sum(axis=0)

        symbols = np.stack([step.inputs for step in reversed(cache)]).ravel()
        per_gate = np.stack(d_inputs, axis=1).reshape(3, len(symbols), -1)
        for gate, unit in np.ndindex(3, per_gate.shape[-1]):
            sums = np.bincount(symbols, per_gate[gate, :, unit], 2 * _VOCAB_SIZE)
            grad.embedding[gate, :, unit] = sums
        return float(loss), grad


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _backprop_gates(
    step: StepCache, d_next_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of a step's input embeddings and hidden-state projection."""
    update, reset, candidate = step.gates
    d_candidate = d_next_state * (1 - update) * (1 - np.abs(candidate)) ** 2
    d_gates = np.stack(
        [
            d_next_state * (step.before - candidate),
            d_candidate * step.carried[_CANDIDATE],
            d_candidate,
        ]
    )
    d_gates[:_CANDIDATE] *= 0.5 * (1 - np.abs(2 * step.gates[:_CANDIDATE] - 1)) ** 2
    d_hidden_proj = d_gates.copy()
    d_hidden_proj[_CANDIDATE] *= reset
    return d_gates, d_hidden_proj


def train(
    network: BidirectionalGru,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train ``network`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, grads = network.gradient(*next_batch())
        step_size = learning_rate * (1 - (step - 1) / steps) / (1 - _MOMENTUM**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARES_MOMENTUM) * (grad * grad - v)
            weights -= (
                step_size * m / (np.sqrt(v / (1 - _SQUARES_MOMENTUM**step)) + 1e-8)
            )
