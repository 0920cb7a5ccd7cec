"""A bidirectional gated recurrent network over the bytes of words, in numpy.

It reads a word forwards and backwards and gives each byte a distribution
over labels. Words of one length are handled together, so no batch is padded.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * (np.tanh(np.float32(0.5) * x) + np.float32(1))


class ByteLabeller:
    def __init__(self, labels: int, hidden: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "out": draw(2 * hidden, labels), "out_bias": np.zeros(labels, np.float32),
            **{f"in_{d}": draw(256, 3 * hidden) * 4 for d in "fb"}, **{f"own_{d}": draw(hidden, 3 * hidden) for d in "fb"}}

    def _read(self, letters: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte, in reading order, and what going back needs. letters: (words, length)."""
        h, inputs, own = self.hidden, self.weights[f"in_{way}"], self.weights[f"own_{way}"]
        state = np.zeros((len(letters), h), np.float32)
        states, trace = [], []
        for column in letters.T:
            given, kept = inputs[column], state @ own
            gates = _sigmoid(given[:, :2 * h] + kept[:, :2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * kept[:, 2 * h:])
            trace.append((column, state, keep, reset, new, kept[:, 2 * h:]))
            state = new + keep * (state - new)
            states.append(state)
        return np.stack(states, 1), trace

    def log_probabilities(self, letters: np.ndarray) -> np.ndarray:
        """For every byte of every word: (words, length, labels)."""
        return self._forward(letters)[0]

    def _forward(self, letters: np.ndarray):
        forwards, trace_f = self._read(letters, "f")
        backwards, trace_b = self._read(letters[:, ::-1], "b")
        both = np.concatenate([forwards, backwards[:, ::-1]], 2)
        logits = both @ self.weights["out"] + self.weights["out_bias"]
        logits -= logits.max(2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(2, keepdims=True)), both, trace_f, trace_b

    def gradients(self, letters: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        logs, both, trace_f, trace_b = self._forward(letters)
        error = np.exp(logs)
        error[np.arange(len(labels)), :, labels] -= 1
        error /= np.float32(letters.size)
        h = self.hidden
        found = {"out": np.tensordot(both, error, ([0, 1], [0, 1])), "out_bias": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        found |= self._go_back(trace_f, back[:, :, :h], "f") | self._go_back(trace_b, back[:, ::-1, h:], "b")
        return found

    def _go_back(self, trace: list, errors: np.ndarray, way: str) -> dict[str, np.ndarray]:
        own = self.weights[f"own_{way}"]
        d_in, d_own = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(own)
        carried = np.zeros_like(trace[0][1])
        for t in range(len(trace) - 1, -1, -1):
            column, before, keep, reset, new, kept = trace[t]
            error = errors[:, t] + carried
            d_new = error * (1 - keep) * (1 - new * new)
            d_keep = error * (before - new) * keep * (1 - keep)
            d_reset = d_new * kept * reset * (1 - reset)
            np.add.at(d_in, column, np.concatenate([d_keep, d_reset, d_new], 1))
            d_kept = np.concatenate([d_keep, d_reset, d_new * reset], 1)
            d_own += before.T @ d_kept
            carried = error * keep + d_kept @ own.T
        return {f"in_{way}": d_in, f"own_{way}": d_own}

    def fit(self, words: dict[int, tuple[np.ndarray, np.ndarray]], passes: int = 2, batch: int = 128,
            rate: float = 0.01, seed: int = 7) -> ByteLabeller:
        """Train with Adam. words: by length, the letters of all words and their labels."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        batches = [(length, part) for length, (letters, _) in sorted(words.items())
                   for part in np.array_split(rng.permutation(len(letters)), -(-len(letters) // batch))]
        steps = passes * len(batches)
        for step in range(steps):
            if step % len(batches) == 0:
                rng.shuffle(batches)
            length, part = batches[step % len(batches)]
            letters, labels = words[length]
            speed = rate * (1 - step / steps) * np.sqrt(1 - 0.999 ** (step + 1)) / (1 - 0.9 ** (step + 1))
            for k, g in self.gradients(letters[part], labels[part]).items():
                mean[k] += (g - mean[k]) * np.float32(0.1)
                square[k] += (g * g - square[k]) * np.float32(0.001)
                self.weights[k] -= np.float32(speed) * mean[k] / (np.sqrt(square[k]) + np.float32(1e-8))
        return self
