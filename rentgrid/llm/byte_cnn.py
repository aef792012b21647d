"""A small convolutional network over raw bytes, trained and applied in NumPy.

Filters of several widths slide over fixed-length windows of UTF-8 bytes. Each filter keeps its
largest response in the window (max pooling), and a softmax layer turns these into class
probabilities. A filter adds one learned weight for each byte under it, so two neighbouring bytes are
looked up as one entry of a table of pair sums when the network is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Windows evaluated together: their responses stay in the processor's cache.
WINDOWS_AT_ONCE = 64


def cut_windows(data: np.ndarray, offsets: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text number of the windows that cover each text wholly, one each ``step`` bytes."""
    size = np.diff(offsets)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - length) // step)), 0)
    text = np.repeat(np.arange(len(size)), count)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return offsets[text] + rank * step, text


def window_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The bytes of each window, filled with zeros where it reaches past ``end``."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, length)[start]
    room = end - start
    for k in np.flatnonzero(room < length):
        out[k, room[k] :] = 0
    return out


@dataclass
class ByteNetwork:
    """``filters[i]`` has shape (width, 256, filters); ``dense`` maps pooled responses to classes."""

    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def _tables(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_pairs"):
            self._pairs = [
                [
                    (w[j][:, None] + w[j + 1][None, :]).reshape(65536, -1) if j + 1 < len(w) else w[j]
                    for j in range(0, len(w), 2)
                ]
                for w in self.filters
            ]
        return self._pairs

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Largest response of every filter in every window, after bias and rectifier."""
        out = np.empty((len(windows), len(self.bias)), np.float32)
        for a in range(0, len(windows), WINDOWS_AT_ONCE):
            part = windows[a : a + WINDOWS_AT_ONCE].astype(np.intp)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            column = 0
            for weights, tables in zip(self.filters, self._tables()):
                width, _, n = weights.shape
                places = part.shape[1] - width + 1
                total = None
                for k, table in enumerate(tables):
                    source = pairs if len(table) == 65536 else part
                    looked = np.take(table, source[:, 2 * k : 2 * k + places], axis=0, mode="clip")
                    total = looked if total is None else np.add(total, looked, out=total)
                out[a : a + len(part), column : column + n] = total.max(axis=1)
                column += n
        return np.maximum(out + self.bias, 0)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows) @ self.dense + self.dense_bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def text_probabilities(self, data: np.ndarray, offsets: np.ndarray, length: int, step: int) -> np.ndarray:
        """Class probabilities of whole texts: the normalised geometric mean over their windows.

        A text without bytes gets equal probabilities.
        """
        classes = len(self.dense_bias)
        total = np.zeros((len(offsets) - 1, classes))
        start, text = cut_windows(data, offsets, length, step)
        for a in range(0, len(start), 4096):
            rows = text[a : a + 4096]
            found = self.log_probabilities(window_bytes(data, start[a : a + 4096], offsets[rows + 1], length))
            for c in range(classes):
                total[:, c] += np.bincount(rows, found[:, c], len(total))
        total /= np.maximum(np.bincount(text, minlength=len(total)), 1)[:, None]
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    classes: int,
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 12,
    epochs: int = 8,
    batch: int = 64,
    rate: float = 0.01,
    seed: int = 7,
) -> ByteNetwork:
    """Fit a network by Adam on the cross-entropy of single windows; repeatable for equal input."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3 / np.sqrt(w), (w, 256, filters)).astype(np.float32) for w in widths]
    for w in weights:
        w[:, 0] = 0
    units = filters * len(widths)
    rest = [np.zeros(units, np.float32), rng.normal(0, 0.3, (units, classes)).astype(np.float32), np.zeros(classes, np.float32)]
    params = [*weights, *rest]
    mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    steps, total = 0, epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for a in range(0, len(order), batch):
            rows = order[a : a + batch]
            x = windows[rows].astype(np.intp)
            tops, places = [], []
            for w in weights:
                n = x.shape[1] - len(w) + 1
                response = np.take(w[0], x[:, :n], axis=0)
                for j in range(1, len(w)):
                    response += np.take(w[j], x[:, j : j + n], axis=0)
                at = response.argmax(axis=1)
                places.append(at)
                tops.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            bias, dense, dense_bias = params[-3:]
            hidden = np.maximum(np.concatenate(tops, axis=1) + bias, 0)
            logits = hidden @ dense + dense_bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), labels[rows]] -= 1
            p /= len(rows)
            back = (p @ dense.T) * (hidden > 0)
            gradients = []
            for k, w in enumerate(weights):
                part = back[:, k * filters : (k + 1) * filters]
                own = np.arange(filters)
                g = np.zeros_like(w)
                for j in range(len(w)):
                    byte = np.take_along_axis(x, places[k] + j, axis=1)
                    g[j] = np.bincount((byte * filters + own).ravel(), part.ravel(), 256 * filters).reshape(256, filters)
                g[:, 0] = 0
                gradients.append(g)
            gradients += [back.sum(axis=0), hidden.T @ p + 1e-4 * dense, p.sum(axis=0)]
            steps += 1
            now = rate * min(1.0, 2 * (1 - steps / (total + 1)))
            for q, g, m, v in zip(params, gradients, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                q -= (now * m / (1 - 0.9**steps) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-7)).astype(np.float32)
    return ByteNetwork(weights, *params[-3:])
