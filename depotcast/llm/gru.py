"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

It predicts the next symbol of a fixed vocabulary as P(class) * P(symbol | class), where a class is
a block of consecutive symbols. Arrays are laid out as (step, feature, batch).
"""

import math
from typing import NamedTuple

import numpy as np

END = 0

_CLOSED_GATE_LOGIT = -1e4
_WINDOW_TOKENS = 4096
_SCORING_BATCH_SIZE = 256


class ModelShape(NamedTuple):
    """Model dimensions. The vocabulary has ``classes * class_size`` symbols."""

    embedding: int = 8
    hidden: int = 12
    classes: int = 16
    class_size: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size


class Weights:
    """Named views of the flat parameter vector that tasks exchange and the optimiser updates.

    Inputs and states end in a constant 1, so the last column of a matrix is its bias.
    """

    def __init__(self, shape: ModelShape, flat: np.ndarray | None = None) -> None:
        sizes = [
            (shape.symbols, shape.embedding),
            (3 * shape.hidden, shape.embedding + 1),
            (3 * shape.hidden, shape.hidden),
            (shape.classes, shape.hidden + 1),
            (shape.classes, shape.class_size, shape.hidden + 1),
        ]
        ends = np.cumsum([math.prod(size) for size in sizes])
        self.shape = shape
        self.flat = np.zeros(ends[-1], np.float32) if flat is None else flat
        views = (
            part.reshape(size)
            for part, size in zip(np.split(self.flat, ends[:-1]), sizes)
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_symbol,
        ) = views


def init_weights(shape: ModelShape, counts: np.ndarray, seed: int) -> np.ndarray:
    """Return small random weights, with output biases initialised to a unigram model."""
    weights = Weights(shape)
    weights.flat[:] = np.random.default_rng(seed).normal(0, 0.1, len(weights.flat))
    by_class = np.maximum(counts, 1e-3).reshape(shape.classes, shape.class_size)
    weights.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
    weights.to_symbol[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    weights.from_input[: shape.hidden, -1] = np.linspace(-0.5, 1.5, shape.hidden)
    return weights.flat


class ForwardPass:
    """The forward pass over one (step, batch) window, with its gradient computed on demand.

    An `END` input starts a new document: both gates are forced to 0, resetting the hidden state.
    """

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self.weights, self.inputs = weights, inputs
        self._recur(state)
        self._predict(targets.ravel())

    def _recur(self, state: np.ndarray) -> None:
        weights, dim, (steps, batch_size) = self.weights, len(state), self.inputs.shape
        table = np.column_stack(
            [weights.embedding, np.ones_like(weights.embedding[:, 0])]
        )
        self.embedded = table.take(self.inputs, axis=0)
        self.gates = weights.from_input @ self.embedded.transpose(0, 2, 1)
        step_idx, batch_idx = np.nonzero(self.inputs == END)
        self.gates[step_idx, : 2 * dim, batch_idx] = _CLOSED_GATE_LOGIT
        self.recalled = np.empty_like(self.gates)
        self.states = np.empty((steps + 1, dim, batch_size), state.dtype)
        self.states[0] = state
        for gates, state_proj, next_state in zip(
            self.gates, self.recalled, self.states[1:]
        ):
            np.dot(weights.from_state, state, out=state_proj)
            update_reset = gates[: 2 * dim]
            candidate = gates[2 * dim :]
            update_reset += state_proj[: 2 * dim]
            np.tanh(update_reset, out=update_reset)
            update_reset *= 0.5
            update_reset += 0.5
            candidate += update_reset[dim:] * state_proj[2 * dim :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=next_state)
            state *= update_reset[:dim]
            state += candidate
        self.state = state

    def _predict(self, targets: np.ndarray) -> None:
        """Compute both softmaxes, sorting tokens by class so each class is one matrix product."""
        weights, shape = self.weights, self.weights.shape
        self.order = np.argsort(targets, kind="stable")
        classes, members = np.divmod(
            targets[self.order].astype(np.intp), shape.class_size
        )
        offsets = np.searchsorted(classes, np.arange(shape.classes + 1)).tolist()
        self.blocks = [slice(*pair) for pair in zip(offsets, offsets[1:])]
        outputs = np.ones((*self.inputs.shape, shape.hidden + 1), self.states.dtype)
        outputs[:, :, :-1] = self.states[1:].transpose(0, 2, 1)
        self.outputs = outputs.reshape(len(targets), -1).take(self.order, axis=0)
        member_logits = np.empty((shape.class_size, len(targets)), outputs.dtype)
        for matrix, block in zip(weights.to_symbol, self.blocks):
            np.matmul(matrix, self.outputs[block].T, out=member_logits[:, block])
        self.of_class = _Softmax(weights.to_class @ self.outputs.T, classes)
        self.of_member = _Softmax(member_logits, members)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each target's probability, with shape (step, batch)."""
        logp = np.empty(len(self.order))
        logp[self.order] = (
            self.of_class.log_probabilities() + self.of_member.log_probabilities()
        )
        return logp.reshape(self.inputs.shape)

    def gradient(self, grads: Weights) -> None:
        """Write the gradient of the summed loss to `grads`, truncated at the window start."""
        weights, dim, (steps, batch_size) = (
            self.weights,
            len(self.state),
            self.inputs.shape,
        )
        d_class_logits = self.of_class.errors()
        d_member_logits = self.of_member.errors()
        np.matmul(d_class_logits, self.outputs, out=grads.to_class)
        d_output = d_class_logits.T @ weights.to_class[:, :dim]
        for matrix, grad, block in zip(weights.to_symbol, grads.to_symbol, self.blocks):
            np.matmul(d_member_logits[:, block], self.outputs[block], out=grad)
            d_output[block] += d_member_logits[:, block].T @ matrix[:, :dim]
        inverse = np.empty_like(self.order)
        inverse[self.order] = np.arange(len(self.order))
        d_state = (
            d_output.take(inverse, axis=0)
            .reshape(steps, batch_size, dim)
            .transpose(0, 2, 1)
        )

        # Derivatives of the new state w.r.t. update gate, reset gate, projected state, candidate.
        update, reset, candidate = np.split(self.gates, 3, axis=1)
        derivs = np.empty((steps, 4, dim, batch_size), self.states.dtype)
        candidate_weight = 1 - update
        np.multiply(candidate_weight, 1 - candidate * candidate, out=derivs[:, 3])
        np.multiply(derivs[:, 3], reset, out=derivs[:, 2])
        np.multiply(
            derivs[:, 2] * self.recalled[:, 2 * dim :], 2 - 2 * reset, out=derivs[:, 1]
        )
        np.multiply(self.states[1:] - candidate, 2 * candidate_weight, out=derivs[:, 0])
        d_next = 0
        from_state_t = weights.from_state.T.copy()
        for step in reversed(range(steps)):
            d_hidden = np.add(d_state[step], d_next, order="C")
            derivs[step] *= d_hidden
            d_next = from_state_t @ derivs[step, :3].reshape(3 * dim, batch_size)
            d_next += d_hidden * update[step]

        d_gates = derivs[:, :3].reshape(steps, 3 * dim, batch_size)
        np.sum(
            d_gates @ self.states[:-1].transpose(0, 2, 1), axis=0, out=grads.from_state
        )
        d_gates[:, 2 * dim :] = derivs[:, 3]
        np.sum(d_gates @ self.embedded, axis=0, out=grads.from_input)
        d_input = (
            (weights.from_input[:, :-1].T @ d_gates)
            .transpose(1, 0, 2)
            .astype(float, "C")
        )
        symbols = self.inputs.ravel().astype(np.intp)
        for grad, d_feature in zip(grads.embedding.T, d_input):
            grad[:] = np.bincount(symbols, d_feature.ravel(), len(grad))


class _Softmax:
    """A column-wise softmax with one target row per column. Overwrites `logits`."""

    def __init__(self, logits: np.ndarray, rows: np.ndarray) -> None:
        self.cells = rows * len(rows) + np.arange(len(rows))
        logits -= logits.max(axis=0)
        self.chosen = logits.take(self.cells)
        self.powers = np.exp(logits, out=logits)
        self.totals = self.powers.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self.chosen - np.log(self.totals)

    def errors(self) -> np.ndarray:
        d_logits = self.powers * (1 / self.totals)
        d_logits.ravel()[self.cells] -= 1
        return d_logits


def train(
    weights: Weights, stream: np.ndarray, steps: int, rate: float, min_updates: int = 0
) -> None:
    """Train `weights` in place on concatenated documents, each terminated by `END`.

    Uses truncated backpropagation through time: the stream is split into a batch of sequences and
    read in windows of `steps`, carrying the state but not the gradient between windows. Adam's
    learning rate decays linearly from `rate` to 0. Runs one epoch, or up to ten if needed to reach
    `min_updates`.
    """
    batch_size = int(
        np.clip(len(stream) // (steps * 200), 1, max(_WINDOW_TOKENS // steps, 1))
    )
    n_windows = math.ceil(len(stream) / (batch_size * steps))
    tiled = np.resize(np.roll(stream, 1), batch_size * n_windows * steps + 1)
    inputs, targets = (
        x.reshape(batch_size, n_windows, steps) for x in (tiled[:-1], tiled[1:])
    )
    n_updates = n_windows * int(np.clip(math.ceil(min_updates / n_windows), 1, 10))
    state = np.zeros((weights.shape.hidden, batch_size), np.float32)
    grads = Weights(weights.shape)
    m = np.zeros_like(grads.flat)
    v = np.zeros_like(grads.flat)
    for update in range(n_updates):
        idx = update % n_windows
        forward = ForwardPass(
            weights, state, inputs[:, idx].T.copy(), targets[:, idx].T
        )
        forward.gradient(grads)
        state = forward.state
        # The epsilon keeps the moments of unused weights from decaying into subnormal numbers.
        gradient = (
            grads.flat / max(batch_size * steps, float(np.linalg.norm(grads.flat)))
            + 1e-15
        )
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient * gradient - v)
        bias_correction = math.sqrt(1 - 0.99 ** (update + 1)) / (
            1 - 0.9 ** (update + 1)
        )
        weights.flat -= (
            rate * (1 - update / n_updates) * bias_correction * m / (np.sqrt(v) + 1e-5)
        )


def log_likelihoods(
    weights: Weights, stream: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-likelihood of each document ``stream[offsets[i]:offsets[i + 1]]``.

    Documents are batched by length. The hidden state carries over between windows, and finished
    documents are dropped from the batch.
    """
    lengths = np.diff(offsets)
    totals = np.zeros(len(lengths))
    padded = np.concatenate([np.full(1, END, stream.dtype), stream])
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), _SCORING_BATCH_SIZE):
        active = longest_first[start : start + _SCORING_BATCH_SIZE]
        consumed = 0
        state = np.zeros((weights.shape.hidden, len(active)), weights.flat.dtype)
        while len(active):
            steps = min(_WINDOW_TOKENS // len(active), lengths[active[0]] - consumed)
            pos = consumed + np.arange(steps + 1)[:, None]
            symbols = padded.take(offsets[active] + pos, mode="clip")
            forward = ForwardPass(weights, state, symbols[:-1], symbols[1:])
            totals[active] += forward.log_probabilities().sum(
                0, where=pos[:-1] < lengths[active]
            )
            consumed += steps
            active = active[lengths[active] > consumed]
            state = forward.state[:, : len(active)].copy()
    return totals
