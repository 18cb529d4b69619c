"""A character-level bidirectional LSTM with a linear-chain CRF (Huang, Xu and Yu, 2015).

It runs on every character of a corpus, so the cells are kept cheap: they use hard sigmoid
activations and coupled input and forget gates (Greff et al., 2017). Windows are batched along the
last axis, and both directions are computed in a single matrix multiplication.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from tallyline.llm.numerics import Adam

HIDDEN_SIZE = 16
EMBEDDING_SIZE = 7

# Each step's input is the previous hidden state, the character embedding and a 1 for the bias.
_INPUT_SIZE = HIDDEN_SIZE + EMBEDDING_SIZE + 1
_NUM_GATES = 3
_LEARNING_RATE = 0.015
_MAX_GRADIENT = 1.0
_MAX_TRANSITION_SCORE = 2.0
# Outside spans, train tag 0 to a margin that transitions cannot offset, so decoding can be skipped.
_LEAD = 4 * _MAX_TRANSITION_SCORE
_LEAD_WEIGHT = 0.05


class Network(NamedTuple):
    """BiLSTM-CRF weights. The gate order is input gate, output gate, candidate cell state."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_symbols: int, num_tags: int) -> "Network":
        """Initialise random weights, biased towards retaining cell state and predicting tag 0."""
        rng = np.random.default_rng(0)
        gates = rng.normal(0, 0.08, (2, _NUM_GATES * HIDDEN_SIZE, _INPUT_SIZE))
        gates[:, :, -1] = np.repeat([0.3, 0.6, 0.5], HIDDEN_SIZE)
        weights = (
            rng.normal(0, 1, (num_symbols, EMBEDDING_SIZE)),
            gates,
            rng.normal(0, 1, (2, num_tags, HIDDEN_SIZE)),
            _LEAD * np.eye(num_tags, 1),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Run one optimiser step per (symbols, tags) batch, both indexed by (position, window)."""
        optimiser = Adam(self)
        for step, (symbols, tags) in zip(range(steps), batches):
            _, gradients = self.loss_and_gradients(symbols, tags)
            norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            clip_factor = _MAX_GRADIENT / max(norm, _MAX_GRADIENT)
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            optimiser.step(
                [clip_factor * gradient for gradient in gradients], learning_rate
            )
            self.transitions.clip(
                -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=self.transitions
            )

    def tag_scores(
        self, symbols: np.ndarray, positions: Iterable[slice]
    ) -> Iterator[np.ndarray]:
        """Encode full windows and yield each slice's emission scores by (position, tag, window)."""
        return map(partial(self._emit, self._recur(symbols)), positions)

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the mean loss per window and its gradients by backpropagation through time."""
        activations = []
        states = self._recur(symbols, activations)
        scores = self._emit(states, slice(None))
        crf_loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)
        margin_loss, d_scores_margin = _margin_loss(scores, tags)
        d_scores += d_scores_margin
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = self.output.mT @ d_scores
        d_gates = np.empty(
            (len(symbols), 2, _NUM_GATES * HIDDEN_SIZE, symbols.shape[1]), states.dtype
        )
        d_states, d_cell = np.zeros_like(states), 0
        for step in reversed(range(len(symbols))):
            gates, prev_cell, cell = activations[step]
            input_gate, output_gate, candidate = _split_gates(gates)
            d_output = d_hidden[step] + d_states[step + 1, :, :HIDDEN_SIZE]
            d_cell = d_cell + d_output * output_gate
            gate_grads = (
                d_cell * (2 * candidate - 1 - prev_cell),
                d_output * cell,
                2 * d_cell * input_gate,
            )
            d_gates[step] = np.concatenate(gate_grads, axis=1) * (
                (gates > 0) & (gates < 1)
            )
            d_states[step] = self.gates.mT @ d_gates[step]
            d_cell = d_cell * (1 - input_gate)
        d_input = d_states[:-1, 0, HIDDEN_SIZE:-1] + d_states[-2::-1, 1, HIDDEN_SIZE:-1]
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, symbols, d_input.mT)
        return crf_loss + margin_loss, Network(
            d_embedding,
            (d_gates @ states[:-1].mT).sum(axis=0),
            (d_scores @ states[1:, :, :HIDDEN_SIZE].mT).sum(axis=0),
            d_scores[:, 0].sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def _recur(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Run the LSTM and return each step's inputs by direction, previous hidden state first."""
        steps, batch_size = symbols.shape
        states = np.empty((steps + 1, 2, _INPUT_SIZE, batch_size), self.gates.dtype)
        states[0, :, :HIDDEN_SIZE], states[:, :, -1] = 0, 1
        states[:-1, 0, HIDDEN_SIZE:-1] = self.embedding.take(symbols, axis=0).mT
        states[:-1, 1, HIDDEN_SIZE:-1] = states[-2::-1, 0, HIDDEN_SIZE:-1]
        cell = np.zeros((2, HIDDEN_SIZE, batch_size), states.dtype)
        for step in range(steps):
            gates = self.gates @ states[step]
            input_gate, output_gate, candidate = _split_gates(
                gates.clip(0, 1, out=gates)
            )
            prev_cell, cell = cell, 2 * candidate
            cell -= 1
            cell -= prev_cell
            cell *= input_gate
            cell += prev_cell
            np.multiply(output_gate, cell, out=states[step + 1, :, :HIDDEN_SIZE])
            if activations is not None:
                activations.append((gates, prev_cell, cell))
        return states

    def _emit(self, states: np.ndarray, positions: slice) -> np.ndarray:
        scores = self.output[0] @ states[1:, 0, :HIDDEN_SIZE][positions]
        scores += self.output[1] @ states[:0:-1, 1, :HIDDEN_SIZE][positions]
        scores += self.bias
        return scores


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, _NUM_GATES, HIDDEN_SIZE, -1).swapaxes(0, 1)


def _margin_loss(scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the per-window hinge loss on tag 0's margin outside spans, and its gradient."""
    weight = _LEAD_WEIGHT / tags.shape[1]
    violations = (scores[:, 1:] - scores[:, :1] + _LEAD).clip(0) * (tags[:, None] == 0)
    d_span_scores = weight * np.sign(violations)
    gradient = np.concatenate(
        [-d_span_scores.sum(axis=1, keepdims=True), d_span_scores], axis=1
    )
    return weight * violations.sum(), gradient


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the per-window CRF loss and gradients with the scaled forward-backward algorithm."""
    steps, num_tags, batch_size = scores.shape
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = np.empty_like(emissions)
    scales = np.empty((steps, 1, batch_size))
    for step in range(steps):
        unscaled = emissions[step] * (
            exp_transitions.T @ forward[step - 1] if step else 1
        )
        scales[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scales[step]
    backward = np.ones_like(emissions)
    emissions = emissions / scales
    for step in reversed(range(steps - 1)):
        backward[step] = exp_transitions @ (emissions[step + 1] * backward[step + 1])
    one_hot = (tags[:, None] == np.c_[:num_tags]).astype(scores.dtype)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    gradients = forward * backward - one_hot, expected_counts - observed_counts
    return loss / batch_size, *(
        (gradient / batch_size).astype(scores.dtype) for gradient in gradients
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for segments bounded by tag 0 on both sides.

    ``scores`` has one row per position, with segments concatenated. They are decoded as one batch.
    """
    order = np.argsort(-lengths)
    starts = (lengths.cumsum() - lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    path_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    path_scores[starts] += transitions[0]
    for step, count in enumerate(active_counts, start=1):
        positions = starts[:count] + step
        candidates = path_scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidates.argmax(axis=1)
        path_scores[positions] += candidates.max(axis=1)
    tags = np.zeros(len(scores), np.int8)
    last_positions = starts + lengths - 1
    tags[last_positions] = (path_scores[last_positions] + transitions[:, 0]).argmax(
        axis=1
    )
    for step, count in enumerate(active_counts):
        positions = last_positions[:count] - step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
