"""A small bidirectional LSTM that scores every item of a sequence, knowing all others."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SequenceLabeller:
    """The chance of label 1 for each item, from both directions' states at the item."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 13) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.parts = {"out": np.zeros((2 * hidden, 1)), "bias": np.zeros(1)}
        for way in "fb":
            self.parts |= {"in" + way: rng.normal(scale=0.2, size=(inputs, 4 * hidden)), "shift" + way: np.zeros(4 * hidden),
                           "state" + way: rng.normal(scale=1 / np.sqrt(hidden), size=(hidden, 4 * hidden))}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (sequences, items, hidden) of one direction; padding keeps the state."""
        n, many, length = self.hidden, *x.shape[:2]
        moved = x @ self.parts["in" + way] + self.parts["shift" + way]
        h, c, out = np.zeros((many, n)), np.zeros((many, n)), np.zeros((many, length, n))
        for t in range(length) if way == "f" else range(length - 1, -1, -1):
            gates = moved[:, t] + h @ self.parts["state" + way]
            i, f, o = (_sigmoid(gates[:, k * n:(k + 1) * n]) for k in range(3))
            g, live = np.tanh(gates[:, 3 * n:]), mask[:, t, None]
            new = f * c + i * g
            if trace is not None:
                trace.append((t, h, c, i, f, o, g, np.tanh(new), live))
            h, c = np.where(live, o * np.tanh(new), h), np.where(live, new, c)
            out[:, t] = h
        return out

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(x, mask, way) for way in "fb"], axis=2)
        return _sigmoid((states @ self.parts["out"])[:, :, 0] + self.parts["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, targets: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over known items, by backpropagation through time."""
        n, traces = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._run(x, mask, way, traces[way]) for way in "fb"], axis=2)
        error = (_sigmoid((states @ self.parts["out"])[:, :, 0] + self.parts["bias"]) - targets) * known / max(known.sum(), 1)
        grads = {"out": np.einsum("bth,bt->h", states, error)[:, None], "bias": np.array([error.sum()])}
        pull = error[:, :, None] * self.parts["out"][:, 0]
        for k, way in enumerate("fb"):
            u, dgates = self.parts["state" + way], np.zeros((*x.shape[:2], 4 * n))
            dh, dc, du = np.zeros((len(x), n)), np.zeros((len(x), n)), np.zeros_like(u)
            for t, h, c, i, f, o, g, th, live in reversed(traces[way]):
                dh = dh + pull[:, t, k * n:(k + 1) * n]
                dnew = dc + dh * o * (1 - th * th)
                d = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * th * o * (1 - o),
                                    dnew * i * (1 - g * g)], axis=1)
                dgates[:, t] = d = np.where(live, d, 0)
                du += h.T @ d
                dh, dc = np.where(live, 0, dh) + d @ u.T, np.where(live, dnew * f, dc)
            grads |= {"state" + way: du, "in" + way: np.einsum("bti,btg->ig", x, dgates, optimize=True),
                      "shift" + way: dgates.sum(axis=(0, 1))}
        return grads

    def step(self, grads: dict[str, np.ndarray], memory: dict, count: int, rate: float) -> None:
        """One Adam step; ``memory`` keeps the running means between steps."""
        for k, g in grads.items():
            first, second = memory.setdefault(k, [np.zeros_like(g), np.zeros_like(g)])
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            self.parts[k] -= rate * first / (1 - 0.9**count) / (np.sqrt(second / (1 - 0.999**count)) + 1e-8)
