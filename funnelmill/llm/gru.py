"""A bidirectional GRU (Cho et al., 2014) that predicts a label for every byte of a window."""

from typing import NamedTuple

import numpy as np

# Padding token for short windows. It drives the update gate to zero, leaving the hidden state unchanged.
PAD = 256

_UPDATE, _RESET, _PROPOSAL = range(3)
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights, indexed first by direction (except ``bias``), then by gate for ``inputs`` and ``recurrent``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        """Create a randomly initialised network with ``hidden_size`` units in each direction."""
        inputs = rng.normal(0, 0.3, (2, 3, PAD + 1, hidden_size))
        inputs[:, _UPDATE] -= 1
        inputs[:, _UPDATE, PAD] = -1000
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
            )
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (label, position, window) for ``tokens`` of shape (position, window)."""
        return self._softmax(
            [
                self._states(direction, tokens[order])[order]
                for direction, order in enumerate(_DIRECTION_SLICES)
            ]
        )

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradients of the mean per-position cross-entropy loss by backpropagation through time."""
        caches = [], []
        states = [
            self._states(direction, tokens[order], caches[direction])[order]
            for direction, order in enumerate(_DIRECTION_SLICES)
        ]
        grad_logits = self._softmax(states)
        grad_logits -= labels == np.arange(len(grad_logits))[:, None, None]
        grad_logits *= (tokens != PAD) / max(np.count_nonzero(tokens != PAD), 1)

        gradients = Network(*map(np.zeros_like, self))
        gradients.bias[:, 0] = grad_logits.sum((1, 2))
        for direction, order in enumerate(_DIRECTION_SLICES):
            gradients.outputs[direction] = np.tensordot(
                grad_logits, states[direction], 2
            )
            grad_states = np.tensordot(grad_logits, self.outputs[direction], (0, 0))[
                order
            ]
            gradients.inputs[direction], gradients.recurrent[direction] = self._unwind(
                direction, tokens[order], caches[direction], grad_states
            )
        return gradients

    def _states(
        self, direction: int, tokens: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each position, saving activations for backpropagation in ``cache`` if given."""
        states = np.empty(
            (*tokens.shape, self.recurrent.shape[-1]), self.recurrent.dtype
        )
        state = np.zeros_like(states[0])
        for position, step_tokens in enumerate(tokens):
            hidden_proj = state @ self.recurrent[direction]
            gates = self.inputs[direction].take(step_tokens, axis=1)
            sigmoid_gates = gates[:_PROPOSAL]
            candidate = gates[_PROPOSAL]
            sigmoid_gates += hidden_proj[:_PROPOSAL]
            _sigmoid_in_place(sigmoid_gates)
            hidden_proj[_PROPOSAL] *= gates[_RESET]
            candidate += hidden_proj[_PROPOSAL]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[_PROPOSAL]))
            delta = np.subtract(candidate, state, out=states[position])
            delta *= gates[_UPDATE]
            state = np.add(delta, state, out=delta)
        return states

    def _unwind(
        self, direction: int, tokens: np.ndarray, cache: list, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``grad_states`` through one direction and return its input and recurrent weight gradients."""
        grad_preactivations = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent[direction])
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        grad_from_next = 0
        for position in reversed(range(len(cache))):
            prev_state, (update, reset, candidate), gated_proj = cache[position]
            grad_state = grad_states[position] + grad_from_next
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_gates = np.stack(
                [grad_update, grad_candidate * gated_proj * (1 - reset), grad_candidate]
            )
            grad_preactivations[:, position] = grad_gates
            grad_gates[_PROPOSAL] *= reset
            grad_recurrent += prev_state.T @ grad_gates
            grad_from_next = grad_state * (1 - update) + (
                grad_gates @ recurrent_transposed
            ).sum(0)
        grad_inputs = np.zeros_like(self.inputs[direction])
        unique_tokens = np.unique(tokens)
        one_hot = (unique_tokens[:, None] == tokens.ravel()).astype(grad_states.dtype)
        grad_inputs[:, unique_tokens] = one_hot @ grad_preactivations.reshape(
            3, tokens.size, -1
        )
        return grad_inputs, grad_recurrent

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            weights @ state.transpose(0, 2, 1)
            for weights, state in zip(self.outputs, states)
        )
        logits = forward + backward + self.bias
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits.transpose(1, 0, 2)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place using tanh, which is faster than exp and cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
