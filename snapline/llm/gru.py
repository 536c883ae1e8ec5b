"""A small bidirectional gated recurrent network that labels every byte of short sequences."""

from __future__ import annotations

import numpy as np

SYMBOLS = 256
LONGEST = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_by_symbol(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = np.argsort(symbols, kind="stable")
    found, first = np.unique(symbols[order], return_index=True)
    out = np.zeros((SYMBOLS, rows.shape[1]), rows.dtype)
    out[found] = np.add.reduceat(rows[order], first)
    return out


class ByteTagger:
    """Each direction keeps a state h: h' = z * h + (1 - z) * tanh(input + r * (h @ U)).

    The gates z and r are sigmoids of input and state.  Both directions' states at a
    byte give its label scores by one linear layer and a softmax.
    """

    def __init__(self, labels: int, hidden: int = 24, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(scale=1 / np.sqrt(hidden), size=shape).astype(np.float32)
        self.hidden = hidden
        self.parts = {f"{name}{d}": draw(rows, 3 * hidden) for d in "fb" for name, rows in (("in", SYMBOLS), ("state", hidden))}
        self.parts |= {"out": draw(2 * hidden, labels), "bias": np.zeros(labels, np.float32)}

    def _run(self, data: np.ndarray, mask: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States of one direction: (steps, sequences, hidden); padding keeps the state."""
        n, u = self.hidden, self.parts["state" + way]
        steps = range(data.shape[1]) if way == "f" else range(data.shape[1] - 1, -1, -1)
        h, out = np.zeros((len(data), n), np.float32), np.zeros((data.shape[1], len(data), n), np.float32)
        for t in steps:
            x, s = self.parts["in" + way][data[:, t]], h @ u
            gates = _sigmoid(x[:, :2 * n] + s[:, :2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(x[:, 2 * n:] + r * s[:, 2 * n:])
            live = mask[:, t, None]
            if trace is not None:
                trace.append((t, h, z, r, c, s[:, 2 * n:], live))
            h = np.where(live, z * h + (1 - z) * c, h)
            out[t] = h
        return out

    def probabilities(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """(steps, sequences, labels); rows of data are padded to one width."""
        mask = np.arange(data.shape[1]) < lengths[:, None]
        return self._label(np.concatenate([self._run(data, mask, way) for way in "fb"], axis=2))

    def _label(self, states: np.ndarray) -> np.ndarray:
        odds = states @ self.parts["out"] + self.parts["bias"]
        odds = np.exp(odds - odds.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def gradients(self, data: np.ndarray, lengths: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        n, mask = self.hidden, np.arange(data.shape[1]) < lengths[:, None]
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._run(data, mask, way, traces[way]) for way in "fb"], axis=2)
        error = (self._label(states) - targets[None]) * (mask.T[:, :, None] / states.dtype.type(mask.sum()))
        grads = {"out": states.reshape(-1, 2 * n).T @ error.reshape(-1, error.shape[2]), "bias": error.sum(axis=(0, 1))}
        pull = error @ self.parts["out"].T
        for i, way in enumerate("fb"):
            u = self.parts["state" + way]
            grads["state" + way], seen, pulls = np.zeros_like(u), [], []
            dh = np.zeros((len(data), n), np.float32)
            for t, h, z, r, c, s, live in reversed(traces[way]):
                dh = dh + pull[t][:, i * n:(i + 1) * n]
                dc = dh * (1 - z) * (1 - c * c)
                dz, dr = dh * (h - c) * z * (1 - z), dc * s * r * (1 - r)
                by_input = np.where(live, np.concatenate([dz, dr, dc], axis=1), 0)
                by_state = np.where(live, np.concatenate([dz, dr, dc * r], axis=1), 0)
                seen.append(data[:, t])
                pulls.append(by_input)
                grads["state" + way] += h.T @ by_state
                dh = np.where(live, dh * z, dh) + by_state @ u.T
            grads["in" + way] = _sum_by_symbol(np.concatenate(seen), np.concatenate(pulls))
        return grads

    def fit(self, data: np.ndarray, lengths: np.ndarray, targets: np.ndarray, weights: np.ndarray,
            steps: int, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Adam steps over sequences drawn by weight; targets are label distributions."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        drawn = rng.choice(len(data), size=(steps, batch), p=weights / weights.sum())
        for i, rows in enumerate(drawn, start=1):
            width = lengths[rows].max()
            for k, g in self.gradients(data[rows, :width], lengths[rows], targets[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                move = first[k] / (1 - 0.9**i) / (np.sqrt(second[k] / (1 - 0.999**i)) + 1e-8)
                self.parts[k] -= (rate * (1 - i / (steps + 1)) * move).astype(np.float32)
