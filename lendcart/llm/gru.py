"""A NumPy GRU language model with a class-factored softmax.

Symbol ``s`` is member ``s % members`` of class ``s // members``, and its probability is
``P(class) * P(member | class)``, so each step computes ``classes + members`` logits rather than
their product. Texts are concatenated, each terminated by ``END``. They are processed in parallel
lanes (the batch dimension), in windows of a few time steps. A lane's hidden state carries over
between windows and is reset after each ``END``. Hidden states have shape ``(hidden, lanes)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendcart.llm.arrays import find_runs, split_by_size

END = 0

BACKPROP_STEPS = 16
MAX_TRAINING_LANES = 512
MIN_UPDATES_PER_BLOCK = 100
SCORING_LANE_TOKENS = 512
SCORING_WINDOW_TOKENS = 8192

# Hidden states lie in [-1, 1], and each row of output weights is clipped to this L1 norm. Every
# exponential is then finite and positive, so the softmax can skip the two max-subtraction passes.
MAX_LOGIT = 60.0


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate rows are ordered update, reset, candidate state.

    The last column of each output matrix is its bias.
    """

    embedding: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    member_output: np.ndarray


@dataclass(frozen=True)
class Network:
    """Model dimensions. Parameters are stored as a flat vector so that they can be averaged."""

    hidden: int = 16
    classes: int = 64
    members: int = 32

    @property
    def symbols(self) -> int:
        """Vocabulary size."""
        return self.classes * self.members

    def weights(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter vector into named views."""
        shapes = self._shapes()
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution of ``frequencies``."""
        size = sum(map(math.prod, self._shapes()))
        parameters = np.zeros(size, np.float32)
        weights = self.weights(parameters)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input_gates, weights.state_gates):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        by_class = frequencies.reshape(self.classes, self.members)
        weights.class_output[:, -1] = np.log(by_class.sum(1) / by_class.sum())
        weights.member_output[:, :, -1] = np.log(
            by_class / by_class.sum(1, keepdims=True)
        )
        return parameters

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden = self.hidden
        classes = self.classes
        members = self.members
        gates = [(3 * hidden, hidden), (3 * hidden, hidden), (3 * hidden, 1)]
        outputs = [(classes, hidden + 1), (classes, members, hidden + 1)]
        return [(self.symbols, hidden), *gates, *outputs]


class ForwardPass:
    """A forward pass over ``(steps, lanes)`` symbols that caches activations for backprop."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._weights, self._inputs = weights, inputs
        self._embedded = weights.embedding.take(inputs, axis=0)
        outputs = self._recur(state)
        self.log_chances = self._predict(outputs, targets.ravel()).reshape(
            targets.shape
        )

    def _recur(self, state: np.ndarray) -> np.ndarray:
        """Return one row per token: the hidden state that predicts it, then a 1 for the bias."""
        weights, hidden = self._weights, len(state)
        self._carry, self._steps = (self._inputs != END).astype(state.dtype), []
        outputs = np.ones((*self._inputs.shape, hidden + 1), state.dtype)
        for embedded, carry_mask, output in zip(
            self._embedded, self._carry, outputs[:, :, :-1]
        ):
            prev_state = state * carry_mask
            state_proj = weights.state_gates @ prev_state
            preact = weights.input_gates @ embedded.T
            preact += weights.gate_bias
            gates = preact[:-hidden]
            candidate = preact[-hidden:]
            gates += state_proj[:-hidden]
            _sigmoid_inplace(gates)
            candidate += gates[hidden:] * state_proj[-hidden:]
            state = np.tanh(candidate, out=candidate) - prev_state
            state *= gates[:hidden]
            state += prev_state
            output[:] = state.T
            self._steps.append((prev_state, gates, state_proj[-hidden:], candidate))
        self.state = state
        return outputs.reshape(-1, hidden + 1)

    def _predict(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return target log probabilities, sorting tokens by class to use one matmul per class."""
        weights = self._weights
        n_members = self._weights.member_output.shape[1]
        self._order = order = np.argsort(targets // n_members, kind="stable")
        self._truths = classes, _ = np.divmod(targets[order], n_members)
        self._outputs = outputs = outputs.take(order, axis=0)
        starts, sizes = find_runs(classes)
        self._groups = list(
            zip(classes[starts].tolist(), map(slice, starts, starts + sizes))
        )
        member_logits = np.empty((n_members, len(order)), outputs.dtype)
        for class_id, tokens in self._groups:
            np.matmul(
                weights.member_output[class_id],
                outputs[tokens].T,
                out=member_logits[:, tokens],
            )
        log_probs, self._softmaxes = 0, []
        for logits, labels in zip(
            (weights.class_output @ outputs.T, member_logits), self._truths
        ):
            target_logits = logits[labels, np.arange(len(order))]
            normalizer = np.exp(logits, out=logits).sum(axis=0)
            log_probs += target_logits - np.log(normalizer)
            self._softmaxes.append((logits, normalizer))
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        return log_probs[self._places]

    def backward(self, token_weights: np.ndarray, gradient: Weights) -> None:
        """Write the gradient of the weighted negative log-likelihood into a zeroed ``gradient``.

        Backpropagation through time is truncated at the window's first step.
        """
        weights, hidden = self._weights, len(self.state)
        d_outputs = self._output_gradient(token_weights, gradient).reshape(
            self._embedded.shape
        )
        d_embedded = np.empty((hidden, *self._inputs.shape), self.state.dtype)
        d_state = np.zeros_like(self.state)
        d_preact = np.tile(self.state, (3, 1))
        for step in reversed(range(len(self._steps))):
            prev_state, gates, state_proj, candidate = self._steps[step]
            d_state += d_outputs[step].T
            d_candidate = d_state * gates[:hidden]
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_preact[-hidden:])
            np.multiply(d_state, candidate - prev_state, out=d_preact[:hidden])
            np.multiply(d_preact[-hidden:], state_proj, out=d_preact[hidden:-hidden])
            d_preact[:-hidden] *= gates * (1 - gates)
            gradient.gate_bias[:, 0] += d_preact.sum(axis=1)
            gradient.input_gates[:] += d_preact @ self._embedded[step]
            np.matmul(weights.input_gates.T, d_preact, out=d_embedded[:, step])
            # The hidden state's contribution to the candidate is scaled by the reset gate.
            d_preact[-hidden:] *= gates[hidden:]
            gradient.state_gates[:] += d_preact @ prev_state.T
            d_state += weights.state_gates.T @ d_preact - d_candidate
            d_state *= self._carry[step]
        symbols = self._inputs.ravel().astype(np.intp)
        for grad_column, d_feature in zip(gradient.embedding.T, d_embedded):
            grad_column[:] = np.bincount(symbols, d_feature.ravel(), len(grad_column))

    def _output_gradient(
        self, token_weights: np.ndarray, gradient: Weights
    ) -> np.ndarray:
        weights = self._weights
        outputs = self._outputs
        order = self._order
        scale = token_weights.ravel()[order].astype(outputs.dtype)
        for (exp_logits, normalizer), labels in zip(self._softmaxes, self._truths):
            exp_logits *= scale / normalizer
            exp_logits[labels, np.arange(len(order))] -= scale
        d_class, d_member = (d_logits for d_logits, _ in self._softmaxes)
        gradient.class_output[:] = d_class @ outputs
        d_outputs = d_class.T @ weights.class_output[:, :-1]
        for class_id, tokens in self._groups:
            error = d_member[:, tokens]
            gradient.member_output[class_id] = error @ outputs[tokens]
            d_outputs[tokens] += error.T @ weights.member_output[class_id, :, :-1]
        return d_outputs.take(self._places, axis=0)


def log_likelihoods(
    network: Network, parameters: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text. Texts are never split across lanes."""
    offsets = np.append(0, np.flatnonzero(symbols == END) + 1)
    first_texts = [
        first for first, _ in split_by_size(np.diff(offsets), SCORING_LANE_TOKENS)
    ]
    lane_offsets = np.append(offsets[first_texts], len(symbols))
    log_probs = np.empty(len(symbols))
    for forward, positions, valid in _iter_forward_passes(
        network.weights(parameters), symbols, lane_offsets
    ):
        log_probs[positions[valid]] = forward.log_chances[valid]
    return np.add.reduceat(log_probs, offsets[:-1])


def train(
    network: Network,
    parameters: np.ndarray,
    blocks: Iterable[np.ndarray],
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Run one epoch of Adam over blocks of symbols; return the new parameters and token count."""
    parameters = parameters.copy()
    gradient, first_moment, second_moment = np.zeros(
        (3, len(parameters)), parameters.dtype
    )
    weights = network.weights(parameters)
    gradient_views = network.weights(gradient)
    n_updates = n_tokens = 0
    for symbols in blocks:
        n_tokens += len(symbols)
        target_lanes = len(symbols) // (BACKPROP_STEPS * MIN_UPDATES_PER_BLOCK)
        lane_offsets = np.linspace(
            0, len(symbols), min(target_lanes, MAX_TRAINING_LANES - 1) + 2
        ).astype(int)
        for forward, _, valid in _iter_forward_passes(
            weights, symbols, lane_offsets, BACKPROP_STEPS
        ):
            gradient[:] = 0
            forward.backward(
                valid / (BACKPROP_STEPS * len(lane_offsets)), gradient_views
            )
            n_updates += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate * math.sqrt(1 - 0.99**n_updates) / (1 - 0.9**n_updates)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            for rows in (weights.class_output, weights.member_output):
                rows /= np.maximum(
                    np.abs(rows).sum(axis=-1, keepdims=True) / MAX_LOGIT, 1
                )
    return parameters, n_tokens


def _iter_forward_passes(
    weights: Weights,
    symbols: np.ndarray,
    lane_offsets: np.ndarray,
    steps: int | None = None,
) -> Iterator[tuple[ForwardPass, np.ndarray, np.ndarray]]:
    """Process the lanes delimited by ``lane_offsets`` window by window, dropping finished lanes.

    Yields each window's forward pass, its token positions in ``symbols``, and a non-padding mask.
    """
    longest_first = np.argsort(-np.diff(lane_offsets), kind="stable")
    starts = lane_offsets[longest_first]
    stops = lane_offsets[longest_first + 1]
    state = np.zeros((weights.embedding.shape[1], len(starts)), weights.embedding.dtype)
    while n_active := np.count_nonzero(starts < stops):
        starts = starts[:n_active]
        stops = stops[:n_active]
        state = state[:, :n_active]
        length = min(
            steps or -(-SCORING_WINDOW_TOKENS // n_active), stops[0] - starts[0]
        )
        raw_positions = starts + np.arange(length)[:, None]
        positions = np.minimum(raw_positions, stops - 1)
        # The first token's input wraps around to the last symbol, which is an END.
        forward = ForwardPass(
            weights, symbols[positions - 1], symbols[positions], state
        )
        yield forward, positions, raw_positions < stops
        starts, state = starts + length, forward.state


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the logistic function in place, in a form that cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
