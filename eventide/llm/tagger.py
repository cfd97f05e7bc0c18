"""A character tagger in numpy: a bidirectional LSTM whose outputs are scored
with the transitions of a conditional random field."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags sequences of ``symbols`` with ``tags``; every array has a row for
    each sequence and a column for each place."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": small(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": small(tags, tags)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = small(symbols, 4 * hidden)
            self.weights[f"{way}_in"][:, hidden:2 * hidden] += 1  # remember by default
            self.weights[f"{way}_state"] = small(hidden, 4 * hidden)

    def _run(self, text: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction, place by place."""
        h = self.hidden
        given, state = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        out = np.zeros((text.shape[1], len(text), h), np.float32)
        short = cell = np.zeros((len(text), h), np.float32)
        for t in range(text.shape[1]) if way == "ahead" else reversed(range(text.shape[1])):
            gates = given[text[:, t]] + short @ state
            gates[:, :3 * h] = _sigmoid(gates[:, :3 * h])
            gates[:, 3 * h:] = np.tanh(gates[:, 3 * h:])
            before, cell = cell, gates[:, h:2 * h] * cell + gates[:, :h] * gates[:, 3 * h:]
            flat = np.tanh(cell)
            if keep is not None:
                keep.append((t, gates, before, flat, short))
            short = out[t] = gates[:, 2 * h:3 * h] * flat
        return out

    def emissions(self, text: np.ndarray) -> np.ndarray:
        """Score of each tag at each place: place, sequence, tag."""
        both = np.concatenate([self._run(text, "ahead"), self._run(text, "back")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, text: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags``, and its gradients."""
        h, w, (n, size) = self.hidden, self.weights, text.shape
        kept = {"ahead": [], "back": []}
        both = np.concatenate([self._run(text, way, kept[way]) for way in kept], axis=2)
        score = both @ w["out"] + w["bias"]
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, size):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + w["next"], 1)
        for t in range(size - 2, -1, -1):
            back[t] = _log_sum(w["next"] + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + back - total[:, None])
        grads = {k: np.zeros_like(x) for k, x in w.items()}
        places, rows = np.arange(size)[:, None], np.arange(n)
        right = score[places, rows, tags.T].sum(0)
        for t in range(1, size):
            pair = ahead[t - 1][:, :, None] + w["next"] + (score[t] + back[t])[:, None, :] - total[:, None, None]
            grads["next"] += np.exp(pair).sum(0)
            np.subtract.at(grads["next"], (tags[:, t - 1], tags[:, t]), 1)
            right += w["next"][tags[:, t - 1], tags[:, t]]
        slope[places, rows, tags.T] -= 1
        grads["out"] = np.einsum("tnh,tnk->hk", both, slope)
        grads["bias"] = slope.sum((0, 1))
        wanted = slope @ w["out"].T
        for i, way in enumerate(kept):
            short = cell = np.zeros((n, h), np.float32)
            for t, gates, before, flat, state in reversed(kept[way]):
                short = short + wanted[t][:, i * h:(i + 1) * h]
                take, hold, show, new = (gates[:, k * h:(k + 1) * h] for k in range(4))
                cell = cell + short * show * (1 - flat ** 2)
                change = np.concatenate([cell * new * take * (1 - take), cell * before * hold * (1 - hold),
                                         short * flat * show * (1 - show), cell * take * (1 - new ** 2)], axis=1)
                np.add.at(grads[f"{way}_in"], text[:, t], change)
                grads[f"{way}_state"] += state.T @ change
                short, cell = change @ w[f"{way}_state"].T, cell * hold
        return float((total - right).mean()), {k: g / n for k, g in grads.items()}

    def fit(self, text: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02) -> None:
        """Adam steps over shuffled batches, at a rate that falls to zero."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(x) for k, x in self.weights.items()}
        square = {k: np.zeros_like(x) for k, x in self.weights.items()}
        steps, step = epochs * -(-len(text) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(text))
            for at in range(0, len(text), batch):
                step += 1
                _, grads = self.gradients(text[order[at:at + batch]], tags[order[at:at + batch]])
                norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
                for k, g in grads.items():
                    g = g * min(1, 5 / (norm + 1e-9))
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g ** 2 - square[k])
                    self.weights[k] -= rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def decode(self, score: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The best tags for emission scores (place, sequence, tag); sequences
        have ``sizes`` places, and padding after them counts as tag 0."""
        size, n, tags = score.shape
        score = np.where((np.arange(size)[:, None] < sizes)[:, :, None] | (np.arange(tags) == 0), score, -1e6)
        came = np.zeros((size, n, tags), np.int8)
        best = score[0]
        for t in range(1, size):
            along = best[:, :, None] + self.weights["next"]
            came[t] = along.argmax(1)
            best = along.max(1) + score[t]
        found = np.zeros((n, size), np.int8)
        found[:, -1] = best.argmax(1)
        for t in range(size - 1, 0, -1):
            found[:, t - 1] = came[t][np.arange(n), found[:, t]]
        return found
