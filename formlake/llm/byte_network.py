"""A small convolutional network over the bytes of a text, in numpy.

Filters slide over every byte.  A text is cut into overlapping chunks (two neighbouring
stretches each), so that they cover all of it however long it is.  Each filter's strongest
response in a chunk goes through a hidden layer, which can also notice what a chunk lacks,
such as variety.  The strongest hidden response over all chunks gives one probability.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a stretch; a chunk is two of them, the second being the next chunk's first.
STRETCH = 256
#: Bytes that a filter sees, numbers that describe a byte, filters, hidden units.
WIDTH, CODE, FILTERS, HIDDEN = 6, 6, 32, 16
#: Stands for what lies after the end of a text.
NOTHING = 256
#: Stretches computed at once when scoring.
AT_ONCE = 256


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All stretches, each with the bytes that its last filters reach into, and how many each text has."""
    counts = np.array([max(1, -(-len(t) // STRETCH)) for t in texts], np.int64)
    rows = np.full((counts.sum(), STRETCH + WIDTH - 1), NOTHING, np.int16)
    first = 0
    for text, count in zip(texts, counts):
        padded = np.full(count * STRETCH + WIDTH - 1, NOTHING, np.int16)
        padded[:len(text)] = np.frombuffer(text, np.uint8)
        rows[first:first + count] = np.lib.stride_tricks.sliding_window_view(padded, STRETCH + WIDTH - 1)[::STRETCH]
        first += count
    return rows, counts


def chunks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first stretch of every chunk, and the first chunk of every text.  The second
    stretch is the next one, or the same where a text has only one."""
    each = np.maximum(counts - 1, 1)
    first_chunk = np.cumsum(each) - each
    place = np.arange(each.sum()) - np.repeat(first_chunk, each)
    return np.repeat(np.cumsum(counts) - counts, each) + place, first_chunk


class ByteNetwork:
    """The network's weights, how to score texts with them and how to learn them."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def draw(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            "codes": rng.standard_normal((NOTHING + 1, CODE)).astype(np.float32), "filters": draw(WIDTH * CODE, FILTERS),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": draw(FILTERS, HIDDEN), "hidden_bias": np.zeros(HIDDEN, np.float32),
            "out": draw(HIDDEN), "out_bias": np.zeros(1, np.float32)}

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """What each filter position of each stretch sees, one line each."""
        codes = self.weights["codes"][rows]
        size = codes.itemsize
        seen = np.lib.stride_tricks.as_strided(
            codes, (len(rows), STRETCH, WIDTH * CODE), (codes.strides[0], CODE * size, size), writeable=False)
        return np.ascontiguousarray(seen).reshape(-1, WIDTH * CODE)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows @ self.weights["filters"]).reshape(-1, STRETCH, FILTERS)

    def _heads(self, pooled: np.ndarray, counts: np.ndarray):
        """From the strongest responses of all stretches to the logits, with what lies between."""
        w = self.weights
        first, bounds = chunks(counts)
        alone = np.repeat(counts, np.maximum(counts - 1, 1)) == 1
        second = first + ~alone
        chunk = np.maximum(pooled[first], pooled[second])
        hidden = np.maximum(chunk @ w["hidden"] + w["hidden_bias"], 0)
        strongest = np.maximum.reduceat(hidden, bounds)
        return first, second, bounds, chunk, hidden, strongest, strongest @ w["out"] + w["out_bias"]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of the positive label for each text."""
        if not texts:
            return np.zeros(0)
        rows, counts = stretches(texts)
        pooled = np.concatenate([self._responses(self._windows(rows[k:k + AT_ONCE])).max(1) for k in range(0, len(rows), AT_ONCE)])
        logits = self._heads(np.maximum(pooled + self.weights["filter_bias"], 0), counts)[-1].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))

    def gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss.  Where a maximum was taken, only its place counts."""
        w = self.weights
        rows, counts = stretches(texts)
        windows = self._windows(rows)
        responses = self._responses(windows)
        place = responses.argmax(1)
        pooled = np.maximum(np.take_along_axis(responses, place[:, None], 1)[:, 0] + w["filter_bias"], 0)
        first, second, bounds, chunk, hidden, strongest, logits = self._heads(pooled, counts)
        error = ((1 / (1 + np.exp(-np.clip(logits, -60, 60))) - labels) * importance / importance.sum()).astype(np.float32)

        to_hidden = np.zeros_like(hidden)
        for k, (start, end) in enumerate(zip(bounds, [*bounds[1:], len(hidden)])):
            to_hidden[start + hidden[start:end].argmax(0), np.arange(HIDDEN)] = error[k] * w["out"]
        to_hidden *= hidden > 0
        to_chunk = to_hidden @ w["hidden"].T
        to_pooled = np.zeros_like(pooled)
        left = pooled[first] >= pooled[second]
        np.add.at(to_pooled, first, to_chunk * left)
        np.add.at(to_pooled, second, to_chunk * ~left)
        to_pooled *= pooled > 0

        stretch, unit = np.nonzero(to_pooled)
        value, at = to_pooled[stretch, unit][:, None], place[stretch, unit]
        to_filters, to_codes = np.zeros((FILTERS, WIDTH * CODE), np.float32), np.zeros_like(w["codes"])
        np.add.at(to_filters, unit, value * windows[stretch * STRETCH + at])
        seen = rows[stretch[:, None], at[:, None] + np.arange(WIDTH)]
        np.add.at(to_codes, seen.ravel(), (value * w["filters"].T[unit]).reshape(-1, CODE))
        return {"codes": to_codes, "filters": to_filters.T, "filter_bias": to_pooled.sum(0), "hidden": chunk.T @ to_hidden,
                "hidden_bias": to_hidden.sum(0), "out": strongest.T @ error, "out_bias": error.sum(keepdims=True)}

    def learn(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray, *, epochs: int, batch: int = 32,
              rate: float = 3e-3, seed: int = 1) -> None:
        """Adam over shuffled batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        steps, step = epochs * -(-len(texts) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), batch):
                some = order[k:k + batch]
                step += 1
                now = rate * (1 - (step - 1) / steps)
                for name, g in self.gradients([texts[i] for i in some], labels[some], importance[some]).items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    self.weights[name] -= now * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
