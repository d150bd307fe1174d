"""A character tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy.

Inputs are arrays of character classes, time first: (length, sequences).
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Tags sequences of ``classes`` character classes with ``tags`` tags."""

    def __init__(self, classes: int, tags: int, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": draw.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = draw.normal(0, 0.3, (classes, 4 * hidden))
            self.weights[f"{side}_back"] = draw.normal(0, 0.2, (hidden, 4 * hidden))

    def _read(self, x: np.ndarray, side: str):
        """Run one direction; returns its states and what the gradient needs."""
        size, back = self.hidden, self.weights[f"{side}_back"]
        given = self.weights[f"{side}_in"][x]
        states = np.zeros((len(x) + 1, x.shape[1], size))
        cells, gates = np.zeros_like(states), np.empty((*x.shape, 4 * size))
        for t in range(len(x)):
            z = given[t] + states[t] @ back
            gates[t, :, : 3 * size] = _sigmoid(z[:, : 3 * size])
            gates[t, :, 3 * size :] = np.tanh(z[:, 3 * size :])
            enter, keep, show, new = np.split(gates[t], 4, axis=1)
            cells[t + 1] = keep * cells[t] + enter * new
            states[t + 1] = show * np.tanh(cells[t + 1])
        return states, cells, gates

    def _read_gradient(self, x: np.ndarray, side: str, run, wanted: np.ndarray) -> dict[str, np.ndarray]:
        states, cells, gates = run
        back = self.weights[f"{side}_back"]
        slopes = np.empty_like(gates)
        to_state, to_cell = np.zeros_like(states[0]), np.zeros_like(cells[0])
        for t in range(len(x) - 1, -1, -1):
            enter, keep, show, new = np.split(gates[t], 4, axis=1)
            to_state = to_state + wanted[t]
            shown = np.tanh(cells[t + 1])
            to_cell = to_cell + to_state * show * (1 - shown**2)
            slopes[t] = np.concatenate(
                [
                    to_cell * new * enter * (1 - enter),
                    to_cell * cells[t] * keep * (1 - keep),
                    to_state * shown * show * (1 - show),
                    to_cell * enter * (1 - new**2),
                ],
                axis=1,
            )
            to_cell, to_state = to_cell * keep, slopes[t] @ back.T
        given = np.zeros_like(self.weights[f"{side}_in"])
        np.add.at(given, x, slopes)
        return {f"{side}_in": given, f"{side}_back": np.tensordot(states[:-1], slopes, ((0, 1), (0, 1)))}

    def _outputs(self, x: np.ndarray):
        left, right = self._read(x, "left"), self._read(x[::-1], "right")
        both = np.concatenate([left[0][1:], right[0][1:][::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, left, right

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` and its gradient by every weight."""
        scores, both, left, right = self._outputs(x)
        moves, (length, n, k) = self.weights["moves"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum_exp(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum_exp(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum_exp(ahead[-1], 1)
        true = np.eye(k)[tags]
        wanted = (np.exp(ahead + behind - total[:, None]) - true) / n
        pairs = ahead[:-1][:, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        seen = np.einsum("tni,tnj->ij", true[:-1], true[1:])
        loss = total.sum() - (scores * true).sum() - (moves * seen).sum()
        to_both = wanted @ self.weights["out"].T
        found = {
            "out": np.tensordot(both, wanted, ((0, 1), (0, 1))),
            "bias": wanted.sum(axis=(0, 1)),
            "moves": (np.exp(pairs).sum(axis=(0, 1)) - seen) / n,
        }
        found |= self._read_gradient(x, "left", left, to_both[:, :, : self.hidden])
        found |= self._read_gradient(x[::-1], "right", right, to_both[::-1, :, self.hidden :])
        return loss / n, found

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02, seed: int = 0) -> None:
        """Train with Adam on random batches of the given sequences."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, x.shape[1], min(batch, x.shape[1]))
            _, found = self.gradient(x[:, chosen], tags[:, chosen])
            for name, slope in found.items():
                slope = np.clip(slope, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                size = rate * (1 - step / (steps + 1))
                self.weights[name] -= size * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags of every sequence."""
        scores, moves = self._outputs(x)[0], self.weights["moves"]
        best, came_from = scores[0], np.zeros(scores.shape, dtype=np.int64)
        for t in range(1, len(x)):
            options = best[:, :, None] + moves
            came_from[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags, rows = np.empty(x.shape, dtype=np.int64), np.arange(x.shape[1])
        tags[-1] = best.argmax(axis=1)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = came_from[t, rows, tags[t]]
        return tags
