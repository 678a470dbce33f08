"""Forward and backward passes for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays are laid out as [step, direction, unit, window], so both directions advance in one
call and NumPy's inner loops run over the window axis. The backward direction reads each window
reversed within its own length, so padding comes last in both directions and only needs to be
masked in the attention layer.
"""

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise weights with gates stacked as update, reset, candidate. The last input is a constant 1 for biases."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "readout": rng.normal(0, units**-0.5, (2, 2, units)),
        "bias": np.zeros(1),
    }
    # Spread the update gate biases so initial memory timescales range from one word to a few dozen.
    weights["input"][:, :, -1] = np.r_[np.linspace(-1, 4, units), np.zeros(2 * units)]
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows. Each column of `codes` is one window of row indices into `inputs`.

    If `training` is set, all activations are cached for use by `gradients`.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        codes: np.ndarray,
        lengths: np.ndarray,
        training=False,
    ):
        self._weights, self._inputs = weights, inputs
        step = np.arange(len(codes))[:, None]
        self._mirror = np.where(step < lengths, lengths - 1 - step, step)
        self._codes = np.stack([codes, self._mirrored(codes)], axis=1)

        # Attention scores and outputs are both linear in the hidden states, so two scalars per state suffice.
        self._tape, readouts = [], []
        for activations in self._steps():
            readouts.append(weights["readout"] @ activations[0])
            if training:
                self._tape.append(activations)
        forward, backward = np.stack(readouts, axis=2)
        attention, self._values = (
            fwd + self._mirrored(bwd) for fwd, bwd in zip(forward, backward)
        )
        attention = np.where(step < lengths, attention, -np.inf)
        attention = np.exp(attention - attention.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the gradients for the weights and the rows of `inputs`."""
        weights = self._weights
        state, prev_state, update, reset, recurrent_term, candidate = map(
            np.stack, zip(*self._tape)
        )
        grad_values = self._attention * grad_logits
        grad_forward = [grad_values * (self._values - self._pooled), grad_values]
        grad_readout = np.array(
            [grad_forward, [self._mirrored(grad) for grad in grad_forward]]
        ).transpose(2, 0, 1, 3)

        candidate_deriv = (1 - update) * (1 - candidate**2)
        gate_derivs = [
            (prev_state - candidate) * update * (1 - update),
            candidate_deriv * recurrent_term * reset * (1 - reset),
        ]
        input_proj_deriv = np.concatenate([*gate_derivs, candidate_deriv], axis=2)
        grad_state_proj = np.concatenate(
            [*gate_derivs, candidate_deriv * reset], axis=2
        )
        grad_state = weights["readout"].mT @ grad_readout
        grad_carry = 0
        for step in reversed(range(len(state))):
            grad_state[step] += grad_carry
            grad_state_proj[step] *= np.concatenate([grad_state[step]] * 3, axis=1)
            grad_carry = (
                grad_state[step] * update[step]
                + weights["state"].mT @ grad_state_proj[step]
            )
        grad_input_proj = input_proj_deriv * np.concatenate([grad_state] * 3, axis=2)

        grad_tokens = (weights["input"].mT @ grad_input_proj).transpose(2, 0, 1, 3)
        grad_inputs = [
            np.bincount(self._codes.ravel(), column.ravel(), len(self._inputs))
            for column in grad_tokens
        ]
        gradients = {
            "input": (grad_input_proj @ self._inputs[self._codes]).sum(axis=0),
            "state": (grad_state_proj @ prev_state.mT).sum(axis=0),
            "readout": (grad_readout @ state.mT).sum(axis=0),
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, np.stack(grad_inputs, axis=1)

    def _mirrored(self, sequences: np.ndarray) -> np.ndarray:
        return np.take_along_axis(sequences, self._mirror, axis=0)

    def _steps(self) -> Iterator[tuple[np.ndarray, ...]]:
        weights = self._weights
        units = weights["state"].shape[-1]
        state = np.zeros((2, units, self._codes.shape[-1]), self._inputs.dtype)
        for codes in self._codes:
            input_proj = weights["input"] @ self._inputs.take(codes, axis=0).mT
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
            update = gates[:, :units]
            reset = gates[:, units:]
            recurrent_term = state_proj[:, 2 * units :]
            candidate = np.tanh(input_proj[:, 2 * units :] + reset * recurrent_term)
            prev_state = state
            state = candidate + update * (state - candidate)
            yield state, prev_state, update, reset, recurrent_term, candidate


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), np.float32)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-5
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
