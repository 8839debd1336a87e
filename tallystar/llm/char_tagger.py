"""A character-level bidirectional LSTM with a linear-chain CRF, in numpy.

The network reads fixed-length windows of characters in both directions and
scores each character's tag; the CRF adds scores for tags that follow each other,
so a window gets its best whole sequence of tags.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallystar.llm import training

#: Character codes: ASCII as it is, 0 for padding, and one code for all else.
OTHER = 128


def char_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(codes, OTHER).astype(np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """``inputs``, ``cells`` and ``bias`` hold both directions' LSTM weights in turn."""

    inputs: list[np.ndarray]
    cells: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray
    follow: np.ndarray

    @classmethod
    def create(cls, tags: int, hidden: int = 16, seed: int = 1) -> CharTagger:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        return cls([draw(OTHER + 1, 4 * hidden) for _ in range(2)],
                   [draw(hidden, 4 * hidden) for _ in range(2)],
                   draw(2 * hidden, tags), np.zeros(tags, np.float32), draw(tags, tags))

    def _read(self, codes: np.ndarray, way: int, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states for ``codes`` (time, windows), read forwards only.

        The gates are input, forget, output (logistic) and candidate (tanh); the
        logistic function is written with tanh, so one call serves all of them.
        """
        size = len(self.cells[way])
        scale = np.repeat(np.array([0.5, 1], np.float32), [3 * size, size])
        hidden = state = np.zeros((codes.shape[1], size), np.float32)
        out, steps = np.empty((*codes.shape, size), np.float32), []
        for t, now in enumerate(codes):
            gates = np.tanh((self.inputs[way].take(now, axis=0) + hidden @ self.cells[way]) * scale)
            gates[:, :3 * size] = (gates[:, :3 * size] + 1) / 2
            i, f, o, g = np.split(gates, 4, axis=1)
            before, earlier = hidden, state
            state = f * state + i * g
            squashed = np.tanh(state)
            hidden = out[t] = o * squashed
            if keep:
                steps.append((gates, before, earlier, squashed))
        return out, steps

    def _read_back(self, codes: np.ndarray, way: int, steps: list,
                   error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``cells`` from those of the hidden states."""
        size = len(self.cells[way])
        d_inputs, d_cells = np.zeros_like(self.inputs[way]), np.zeros_like(self.cells[way])
        d_hidden = d_state = np.zeros_like(error[0])
        for t in range(len(codes) - 1, -1, -1):
            gates, before, earlier, squashed = steps[t]
            i, f, o, g = np.split(gates, 4, axis=1)
            d_hidden = d_hidden + error[t]
            d_state = d_state + d_hidden * o * (1 - squashed**2)
            d = np.concatenate([d_state * g, d_state * earlier, d_hidden * squashed, d_state * i], axis=1)
            d[:, :3 * size] *= gates[:, :3 * size] * (1 - gates[:, :3 * size])
            d[:, 3 * size:] *= 1 - g**2
            np.add.at(d_inputs, codes[t], d)
            d_cells += before.T @ d
            d_hidden, d_state = d @ self.cells[way].T, d_state * f
        return d_inputs, d_cells

    def _scores(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        forth, a = self._read(codes, 0, keep)
        back, b = self._read(codes[::-1], 1, keep)
        hidden = np.concatenate([forth, back[::-1]], axis=2)
        return hidden @ self.out + self.out_bias, hidden, [a, b]

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The best tags of each window (one row each), by the Viterbi algorithm."""
        scores, _, _ = self._scores(windows.T)
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.follow
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(len(windows)), tags[t]]
        return tags.T

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int) -> CharTagger:
        """Minimise the negative log-likelihood of whole tag sequences."""
        training.fit([*self.inputs, *self.cells, self.out, self.out_bias, self.follow],
                     lambda rows: self._gradients(windows[rows].T, tags[rows].T), len(windows),
                     steps, rate=0.02)
        return self

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        scores, hidden, kept = self._scores(codes, keep=True)
        length, n = codes.shape
        forth, back = np.empty_like(scores), np.zeros_like(scores)
        forth[0] = scores[0]
        for t in range(1, length):
            forth[t] = _log_sum(forth[t - 1][:, :, None] + self.follow, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(self.follow + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(forth[-1], 1)
        error = np.exp(forth + back - total[:, None])
        d_follow = np.zeros_like(self.follow)
        for t in range(1, length):
            d_follow += np.exp(forth[t - 1][:, :, None] + self.follow
                               + (scores[t] + back[t] - total[:, None])[:, None, :]).sum(axis=0)
        np.add.at(d_follow, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        error[np.arange(length)[:, None], np.arange(n), tags] -= 1
        error /= n
        d_hidden = error @ self.out.T
        size = len(self.cells[0])
        first = self._read_back(codes, 0, kept[0], d_hidden[:, :, :size])
        second = self._read_back(codes[::-1], 1, kept[1], d_hidden[::-1, :, size:])
        flat = hidden.reshape(-1, hidden.shape[2])
        return [first[0], second[0], first[1], second[1],
                flat.T @ error.reshape(-1, error.shape[2]), error.sum(axis=(0, 1)), d_follow / n]
