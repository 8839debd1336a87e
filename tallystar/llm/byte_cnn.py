"""A small convolutional network over bytes, trained and applied with numpy.

A text is cut into fixed-length windows that overlap by a few bytes and cover
all of it. Filters of several widths slide over every window; each filter's
strongest response in a window is kept (max pooling), the windows of a text are
averaged, and a softmax layer turns the result into class probabilities.

Because a byte has only 256 values, a filter of width ``w`` is ``w`` lookup
tables, so a convolution is ``w`` table lookups and additions per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallystar.llm import training

#: Windows that are convolved at once: few enough to stay in a core's cache.
BLOCK = 8


@dataclass
class ByteConvNet:
    """Filter tables, their biases and the output layer.

    ``tables[k]`` holds, for the byte ``k`` places into a filter, one column per
    filter. Filters are ordered from the widest to the narrowest, so the first
    columns of every table belong to the filters that reach that far.
    """

    widths: tuple[int, ...]
    window: int
    overlap: int
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def create(cls, classes: int, widths: tuple[int, ...], filters: int, window: int,
               overlap: int, seed: int) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        widths = tuple(sorted(widths, reverse=True))
        reach = [sum(filters for w in widths if w > k) for k in range(widths[0])]
        tables = [rng.normal(0, 0.3, (256, n)).astype(np.float32) for n in reach]
        total = filters * len(widths)
        # One more input than filters: how full the text's windows are.
        return cls(widths, window, overlap, tables, np.zeros(total, np.float32),
                   rng.normal(0, 0.1, (total + 1, classes)).astype(np.float32),
                   np.zeros(classes, np.float32))

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All windows of the texts, zero-padded, and each text's first window."""
        step = self.window - self.overlap
        counts = np.array([max(1, -(-(len(t) - self.overlap) // step)) for t in texts])
        first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
        rows = np.zeros((int(counts.sum()), self.window + self.widths[0] - 1), np.uint8)
        for text, at, n in zip(texts, first, counts, strict=True):
            data = np.zeros(n * step + self.overlap, np.uint8)
            data[:len(text)] = np.frombuffer(text, np.uint8)
            rows[at:at + n, :self.window] = np.lib.stride_tricks.sliding_window_view(
                data, self.window)[::step]
        return rows, first

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        acc = self.tables[0].take(rows[:, :self.window], axis=0)
        for k, table in enumerate(self.tables[1:], 1):
            acc[:, :, :table.shape[1]] += table.take(rows[:, k:k + self.window], axis=0)
        return acc

    def _pool(self, rows: np.ndarray, first: np.ndarray, peaks: np.ndarray) -> np.ndarray:
        """Mean over a text's windows of the rectified peaks, and of their fill."""
        full = (rows[:, :self.window] != 0).mean(axis=1, dtype=np.float32)
        per_window = np.column_stack([np.maximum(peaks + self.bias, 0), full])
        counts = np.diff(np.append(first, len(rows)))[:, None]
        return np.add.reduceat(per_window, first, axis=0) / counts

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.out_bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Class probabilities, one row per text; every byte of a text counts."""
        if not texts:
            return np.zeros((0, len(self.out_bias)), np.float32)
        rows, first = self.windows(texts)
        peaks = np.concatenate([self._responses(rows[i:i + BLOCK]).max(axis=1)
                                for i in range(0, len(rows), BLOCK)])
        return self._softmax(self._pool(rows, first, peaks))

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int) -> ByteConvNet:
        """Minimise the cross entropy; a peak's gradient goes to the bytes under it."""
        training.fit([*self.tables, self.bias, self.out, self.out_bias],
                     lambda rows: self._gradients([texts[i] for i in rows], labels[rows]),
                     len(texts), steps, rate=0.01)
        return self

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        rows, first = self.windows(texts)
        acc = self._responses(rows)
        at = acc.argmax(axis=1)
        peaks = np.take_along_axis(acc, at[:, None, :], axis=1)[:, 0]
        pooled = self._pool(rows, first, peaks)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        counts = np.diff(np.append(first, len(rows)))
        down = np.repeat((error @ self.out.T)[:, :-1] / counts[:, None], counts, axis=0)
        down = np.where(peaks + self.bias > 0, down, 0)
        tables = []
        for k, table in enumerate(self.tables):
            n = table.shape[1]
            seen = np.take_along_axis(rows, at[:, :n] + k, axis=1).astype(np.int64)
            tables.append(np.bincount((seen * n + np.arange(n)).ravel(), down[:, :n].ravel(),
                                      table.size).reshape(table.shape).astype(np.float32))
        return [*tables, down.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
