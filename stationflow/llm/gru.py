"""Inference and training for a bidirectional gated recurrent unit (GRU) network that labels each byte of a sequence.

Sequences are the columns of a (steps, batch) array of byte values. Shorter sequences are padded with
``PADDING``, which leaves the hidden state unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

PADDING = 256

_RESET, _KEEP, _CANDIDATE = range(3)


class _Step(NamedTuple):
    """The hidden state after one time step, with the activations cached for backpropagation."""

    state: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """Bidirectional GRU weights. The first axis of every array except ``bias`` is direction (forward, backward)."""

    inputs: np.ndarray
    """Input embeddings, including the gate biases, with shape (direction, gate, byte value, unit)."""
    recurrent: np.ndarray
    """Recurrent weights with shape (direction, gate, unit, unit)."""
    outputs: np.ndarray
    """Output weights with shape (direction, class, unit)."""
    bias: np.ndarray
    """Output bias with shape (class,)."""

    @classmethod
    def random(
        cls,
        n_units: int,
        n_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteGru:
        """Initialize random weights, biased towards retaining state and large enough for byte order to matter."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, n_units))
        inputs[:, _KEEP] += 1.5
        inputs[:, _KEEP, PADDING] = 1e4
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (2, 3, n_units, n_units))
        outputs = rng.normal(0, 0.3, (2, n_classes, n_units))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros(n_classes))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        """All weight arrays, in field order."""
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(
        self, sequences: np.ndarray, tape: list[list[_Step]] | None = None
    ) -> np.ndarray:
        """Return probabilities with shape (class, step, batch). If given, ``tape`` records each direction's steps."""
        logits = np.empty((len(self.bias), *sequences.shape), self.bias.dtype)
        logits[:] = self.bias[:, None, None]
        for direction in range(2):
            state = np.zeros((sequences.shape[1], self.inputs.shape[-1]), logits.dtype)
            for position in _positions(len(sequences), direction):
                step = self._step(direction, sequences[position], state)
                state = step.state
                logits[:, position] += self.outputs[direction] @ state.T
                if tape is not None:
                    tape[direction].append(step)
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits

    def _step(
        self, direction: int, symbols: np.ndarray, prev_state: np.ndarray
    ) -> _Step:
        gates = self.inputs[direction].take(symbols, axis=1)
        hidden_proj = prev_state @ self.recurrent[direction]
        # Compute the sigmoid via tanh, which is cheaper and cannot overflow.
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate = gates[_CANDIDATE]
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = prev_state - candidate
        state *= gates[_KEEP]
        state += candidate
        return _Step(state, prev_state, gates, hidden_proj[_CANDIDATE])

    def gradient(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return mean cross-entropy over non-padding positions and its gradient, via backpropagation through time."""
        tape: list[list[_Step]] = [[], []]
        probabilities = self.probabilities(sequences, tape)
        valid_mask = sequences != PADDING
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        loss = -np.log(probabilities[one_hot & valid_mask] + 1e-30).mean()
        d_logits = (probabilities - one_hot) * valid_mask / int(valid_mask.sum())
        gradient = ByteGru(*map(np.zeros_like, self.weights))
        gradient.bias[:] = d_logits.sum(axis=(1, 2))
        for direction, steps in enumerate(tape):
            d_state = np.zeros_like(steps[0].state)
            d_inputs = np.empty((3, len(steps), *d_state.shape), d_state.dtype)
            for position in reversed(_positions(len(steps), direction)):
                state, prev_state, (reset, update, candidate), hidden_proj = steps.pop()
                gradient.outputs[direction] += d_logits[:, position] @ state
                d_state = d_state + d_logits[:, position].T @ self.outputs[direction]
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_reset = d_candidate * hidden_proj * reset * (1 - reset)
                d_update = d_state * (prev_state - candidate) * update * (1 - update)
                d_inputs[:, position] = d_reset, d_update, d_candidate
                d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
                gradient.recurrent[direction] += prev_state.T @ d_hidden_proj
                d_state = d_state * update + (
                    d_hidden_proj @ self.recurrent[direction].transpose(0, 2, 1)
                ).sum(axis=0)
            for symbol in np.unique(sequences[valid_mask]):
                gradient.inputs[direction, :, symbol] = d_inputs[
                    :, sequences == symbol
                ].sum(axis=1)
        return float(loss), gradient


def _positions(length: int, direction: int) -> range:
    return range(length)[:: -1 if direction else 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with the gradient norm clipped to 1."""

    def __init__(self, network: ByteGru) -> None:
        self.network, self.steps = network, 0
        self.moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in network.weights
        ]

    def step(self, gradient: ByteGru, learning_rate: float) -> None:
        """Update the network's weights in place."""
        self.steps += 1
        norm = max(
            1.0, np.sqrt(sum(np.square(grad).sum() for grad in gradient.weights))
        )
        for weights, grad, (mean, mean_sq) in zip(
            self.network.weights, gradient.weights, self.moments, strict=True
        ):
            mean += 0.1 * (grad / norm - mean)
            mean_sq += 0.01 * (np.square(grad / norm) - mean_sq)
            weights -= (
                learning_rate
                * mean
                / (1 - 0.9**self.steps)
                / (np.sqrt(mean_sq / (1 - 0.99**self.steps)) + 1e-8)
            )
