"""A character-level bidirectional LSTM with a CRF layer (Lample et al., 2016), in NumPy.

The network is small and uses piecewise linear activations because it must process every character
in a corpus. Arrays have shape (time, direction, feature, window), so each time step takes only a
few vectorized operations. Tag 0 means "outside any span".
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from loadloom.llm.batches import lengths_to_offsets, concat_ranges, run_bounds

# Each window scores STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 336, 24

_SYMBOLS, _EMBEDDING, _HIDDEN = 128, 6, 12
_WINDOW_BATCH_SIZE = 256
_TRAINING_WIDTH, _TRAINING_WINDOWS = 64, 48
_LEARNING_RATE = 0.02
# With bounded transitions and an auxiliary emission loss, emission scores alone determine the tag
# of most characters. Decoding can skip those characters and still be exact.
_MAX_TRANSITION_SCORE = 0.75
_ZERO, _ONE = np.float32(0), np.float32(1)


def encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as its ASCII value, mapping all non-ASCII to a single symbol."""
    code_points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.minimum(code_points, _SYMBOLS - 1).astype(np.uint8)


@dataclass
class Tagger:
    """A BiLSTM-CRF sequence tagger.

    ``cells`` maps (embedding, previous hidden state, 1) to the input, forget, output and update
    gates.
    """

    embeddings: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_tags: int, rng: np.random.Generator) -> "Tagger":
        """Initialize random weights, with gates about half open and a higher forget gate bias."""
        cells = rng.normal(0, 0.1, (2, 4, _HIDDEN, _EMBEDDING + _HIDDEN + 1))
        cells[..., -1] = np.array([0.5, 0.8, 0.6, 0.0])[:, None]
        # Letters share one initial embedding and digits another, to generalize to rare ones.
        char_classes = [
            "a" if c.isalpha() else "0" if c.isdigit() else c
            for c in map(chr, range(127))
        ]
        embeddings = rng.normal(0, 1, (_EMBEDDING, _SYMBOLS))[
            :, list(map(ord, [*char_classes, "a"]))
        ]
        outputs = rng.normal(0, 0.3, (2, n_tags, _HIDDEN + 1))
        weights = (
            embeddings,
            cells.reshape(2, 4 * _HIDDEN, -1),
            outputs,
            np.zeros((n_tags,) * 2),
        )
        return cls(*(np.ascontiguousarray(array, np.float32) for array in weights))

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as their gradients."""
        return [self.embeddings, self.cells, self.outputs, self.transitions]

    def spans(self, texts: Sequence[str]) -> np.ndarray:
        """Return (text index, tag, start, end) rows for the best tag sequence of each text.

        Texts are scored in overlapping windows. Each character takes its scores from the window
        where it has context on both sides. A single path is then decoded over the whole text, so
        a span may cross any number of windows.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // STRIDE)
        text_offsets = lengths_to_offsets(window_counts * STRIDE + MARGIN) + MARGIN
        symbols = np.zeros(text_offsets[-1] + STRIDE + MARGIN, np.uint8)
        for offset, text in zip(text_offsets, texts):
            symbols[offset : offset + len(text)] = encode_symbols(text)
        window_starts = np.repeat(
            text_offsets[:-1], window_counts
        ) + STRIDE * concat_ranges(0, window_counts)

        positions, scores = self._undecided(symbols, window_starts)
        rows = np.searchsorted(text_offsets, positions, side="right") - 1
        in_bounds = positions < text_offsets[rows] + lengths[rows]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        run_ids = positions - np.arange(len(positions))
        tags = viterbi_decode(scores[in_bounds], run_bounds(run_ids), self.transitions)

        bounds = run_bounds(run_ids * len(self.transitions) + tags)
        first_indices = bounds[:-1]
        starts = positions[first_indices] - text_offsets[rows[first_indices]]
        spans = np.stack(
            [
                rows[first_indices],
                tags[first_indices],
                starts,
                starts + np.diff(bounds),
            ],
            axis=1,
        )
        return spans[tags[first_indices] > 0]

    def emissions(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (time, tag, window) from symbols (time, window).

        If given, ``cache`` collects the activations needed for backpropagation.
        """
        steps, batch_size = windows.shape
        dtype = self.cells.dtype
        states = np.empty((steps + 1, 2, _EMBEDDING + _HIDDEN + 1, batch_size), dtype)
        states[0, :, _EMBEDDING:], states[:, :, -1] = 0, 1
        embedded = self.embeddings.take(windows, axis=1).transpose(1, 0, 2)
        states[:-1, 0, :_EMBEDDING], states[:-1, 1, :_EMBEDDING] = (
            embedded,
            embedded[::-1],
        )
        cell_state = np.zeros((2, _HIDDEN, batch_size), dtype)
        for step in range(steps):
            gates = (self.cells @ states[step]).reshape(2, 4, _HIDDEN, batch_size)
            gates[:, :3].clip(_ZERO, _ONE, out=gates[:, :3])
            gates[:, 3].clip(-_ONE, _ONE, out=gates[:, 3])
            prev_cell_state = cell_state
            cell_state = gates[:, 1] * cell_state
            cell_state += gates[:, 0] * gates[:, 3]
            # Clip the cell state to prevent drift on windows longer than those used in training.
            cell_state.clip(-_ONE, _ONE, out=cell_state)
            np.multiply(gates[:, 2], cell_state, out=states[step + 1, :, _EMBEDDING:-1])
            if cache is not None:
                cache.append((gates, prev_cell_state, cell_state))
        if cache is not None:
            cache.append(states)
        scores = self.outputs @ states[1:, :, _EMBEDDING:]
        return scores[:, 0] + scores[::-1, 1]

    def gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the loss and gradients on labeled windows using backpropagation through time."""
        cache = []
        scores = self.emissions(windows, cache)
        states = cache.pop()
        loss, d_scores, d_transitions = _compute_loss_and_gradients(
            scores, tags, self.transitions
        )
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(scores.dtype)
        d_outputs = (d_scores @ states[1:, :, _EMBEDDING:].mT).sum(axis=0)
        d_hidden_from_scores = self.outputs[..., :-1].mT @ d_scores

        gates, prev_cell_states, cell_states = map(np.array, zip(*cache))
        input_gate, forget_gate, output_gate, update_gate = gates.transpose(
            2, 0, 1, 3, 4
        )
        lower_bounds = np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
        d_gates = np.stack(
            [update_gate, prev_cell_states, cell_states, input_gate], axis=2
        )
        d_gates *= (gates > lower_bounds) & (gates < 1)
        unclipped = np.abs(cell_states) < 1
        d_gates_flat = d_gates.reshape(len(windows), 2, 4 * _HIDDEN, -1)
        recurrent_weights = self.cells[..., _EMBEDDING:-1].mT.copy()
        d_hidden = d_cell_state = 0
        for step in reversed(range(len(windows))):
            d_hidden = d_hidden + d_hidden_from_scores[step]
            d_cell_state = (d_cell_state + d_hidden * output_gate[step]) * unclipped[
                step
            ]
            d_gates[step, :, :2] *= d_cell_state[:, None]
            d_gates[step, :, 2] *= d_hidden
            d_gates[step, :, 3] *= d_cell_state
            d_hidden = recurrent_weights @ d_gates_flat[step]
            d_cell_state = d_cell_state * forget_gate[step]

        d_cells = (d_gates_flat @ states[:-1].mT).sum(axis=0)
        d_inputs = self.cells[..., :_EMBEDDING].mT @ d_gates_flat
        d_inputs = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
        d_embeddings = [
            np.bincount(windows.ravel(), row.ravel(), _SYMBOLS) for row in d_inputs
        ]
        return loss, [np.array(d_embeddings), d_cells, d_outputs, d_transitions]

    def _undecided(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of characters that may receive a nonzero tag.

        If tag 0 leads by more than any two transitions can offset, the best path must use it.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, STRIDE + 2 * MARGIN)
        positions = [np.empty(0, np.int64)]
        candidate_scores = [np.empty((0, len(transitions)), np.float32)]
        for offset in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            batch_starts = window_starts[offset : offset + _WINDOW_BATCH_SIZE]
            scores = self.emissions(windows[batch_starts - MARGIN].T)[MARGIN:-MARGIN]
            best_span_scores = (scores[:, 1:] + max_gain[1:, None]).max(axis=1)
            window, step = np.nonzero((best_span_scores >= scores[:, 0]).T)
            positions.append(batch_starts[window] + step)
            candidate_scores.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(candidate_scores)


def train(
    symbols: np.ndarray, tags: np.ndarray, n_tags: int, steps: int, seed: int
) -> Tagger:
    """Train a tagger on labeled symbols with Adam, sampling half of the windows around spans."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(n_tags, rng)
    symbols, tags = (np.pad(sequence, _TRAINING_WIDTH) for sequence in (symbols, tags))
    span_positions = np.flatnonzero(tags)
    first_moments, second_moments = (
        [np.zeros(array.shape) for array in tagger.weights()] for _ in range(2)
    )
    for step in range(1, steps + 1):
        starts = rng.integers(len(tags) - _TRAINING_WIDTH, size=_TRAINING_WINDOWS)
        if len(span_positions):
            positives = rng.choice(span_positions, _TRAINING_WINDOWS // 2)
            starts[: len(positives)] = positives - rng.integers(
                _TRAINING_WIDTH, size=len(positives)
            )
        positions = starts + np.arange(_TRAINING_WIDTH)[:, None]
        _, gradients = tagger.gradients(symbols[positions], tags[positions])
        scale = max(
            np.sqrt(sum(np.square(array).sum() for array in gradients)),
            positions.size / 4,
        )
        learning_rate = _LEARNING_RATE * min(step / 20, 1, 2 * (1 - step / (steps + 1)))
        for weights, gradient, m, v in zip(
            tagger.weights(), gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / scale - m)
            v += 0.01 * ((gradient / scale) ** 2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            )
        tagger.transitions.clip(
            -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=tagger.transitions
        )
    return tagger


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode a batch of sequences from ``scores`` (position, tag), each bordered by tag 0."""
    order = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[order]
    lengths = np.diff(bounds)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    backpointers = np.zeros(scores.shape, np.uint8)
    tags = np.zeros(len(scores), np.int64)
    best_scores = scores[starts] + transitions[0]
    for step, n_active in enumerate(active_counts[1:], 1):
        path_scores = best_scores[:n_active, :, None] + transitions
        backpointers[starts[:n_active] + step] = path_scores.argmax(axis=1)
        best_scores[:n_active] = (
            path_scores.max(axis=1) + scores[starts[:n_active] + step]
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        n_active = active_counts[step]
        tags[starts[:n_active] + step] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[
            starts[:n_active] + step, current_tags[:n_active]
        ]
    return tags


def _compute_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF negative log-likelihood plus per-character cross-entropy, with gradients."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(float)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale_factors = np.empty((len(scores), 1, scores.shape[2]))
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scale_factors[step] = forward[step].sum(axis=0)
        forward[step] /= scale_factors[step]
    weighted_backward = exp_scores / scale_factors
    for step in reversed(range(1, len(scores))):
        weighted_backward[step] *= backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward[step]

    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (forward[:-1] @ weighted_backward[1:].mT).sum(
        axis=0
    )
    softmax_denom = exp_scores.sum(axis=1, keepdims=True)
    log_normalizer = np.log(scale_factors).sum() + np.log(softmax_denom).sum()
    loss = (
        log_normalizer
        - 2 * (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        forward * backward + exp_scores / softmax_denom - 2 * one_hot,
        expected_counts - observed_counts,
    )
