"""NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and the Adam optimiser.

Both directions are stacked along an axis of size 2 and computed in a single loop. The batch axis is last so that each
gate is contiguous in memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The `logits` for a batch and the cached activations needed by `backward`."""

    logits: np.ndarray
    sequences: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, inputs: np.ndarray) -> ForwardPass:
    """Run the forward pass on a batch of equal-length sequences. `inputs` has shape (seq_len, batch_size, input_size)."""
    seq_len, batch_size, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    sequences = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
    step_activations = []
    for step in range(seq_len):
        input_proj = (
            weights["input"] @ sequences[step].swapaxes(1, 2) + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_hidden_proj = hidden_proj[:, :hidden_size]
        candidate = np.tanh(input_proj[:, :hidden_size] + reset * candidate_hidden_proj)
        states[step + 1] = states[step] + update * (candidate - states[step])
        step_activations.append((update, reset, candidate_hidden_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights[
        "output_bias"
    ]
    return ForwardPass(logits, sequences, states, step_activations, outputs, attention)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the loss gradients with respect to the weights and the input vectors."""
    hidden_size = weights["recurrent"].shape[-1]
    d_values = cache.attention * d_logits
    d_attention_scores = d_values * (
        weights["output"] @ cache.outputs + weights["output_bias"] - cache.logits
    )
    d_outputs = (
        weights["output"][:, None] * d_values[:, None]
        + weights["attention"][:, None] * d_attention_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(cache.steps), 2, 3 * hidden_size, len(d_logits)), cache.states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state_next = 0
    for step, (update, reset, candidate_hidden_proj, candidate) in reversed(
        list(enumerate(cache.steps))
    ):
        d_state = d_states[step] + d_state_next
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_candidate, d_update, d_reset], axis=1)
        d_hidden_proj[step] = np.concatenate(
            [d_candidate * reset, d_update, d_reset], axis=1
        )
        d_state_next = (
            d_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ cache.sequences).sum(axis=0),
        "recurrent": (d_hidden_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("thb,tb->h", cache.outputs, d_attention_scores),
        "output": np.einsum("thb,tb->h", cache.outputs, d_values),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_sequences = d_input_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_sequences[:, 0] + d_sequences[::-1, 1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place, with an L2 penalty of strength `weight_decay`."""

    def __init__(self, weights: Weights, learning_rate: float, weight_decay: float):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, param in self._weights.items():
            gradient = gradients[name] + self._decay * param
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            param -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-3)
            )
