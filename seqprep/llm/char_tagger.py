"""A small character tagger: bidirectional LSTM with conditional random field transitions, in NumPy.

Arrays are time first: characters (T, B), emissions (T, B, K).
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class CharTagger:
    def __init__(self, n_chars: int, n_tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape)
        self.hidden = hidden
        self.p = {"out": draw(2 * hidden, n_tags), "out_b": np.zeros(n_tags), "next": np.zeros((n_tags, n_tags))}
        for d in "fb":
            self.p |= {d + "x": draw(n_chars, 4 * hidden), d + "h": draw(hidden, 4 * hidden)}

    def _lstm(self, chars: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        wx, wh, n = self.p[d + "x"], self.p[d + "h"], self.hidden
        h = c = np.zeros((chars.shape[1], n))
        out, kept = np.empty((*chars.shape, n)), []
        for t in range(len(chars)):
            z = wx[chars[t]] + h @ wh
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n:2 * n] + 1), _sigmoid(z[:, 2 * n:3 * n]), np.tanh(z[:, 3 * n:])
            c_new = f * c + i * g
            th = np.tanh(c_new)
            kept.append((h, c, i, f, o, g, th))
            h, c = o * th, c_new
            out[t] = h
        return out, kept

    def _lstm_back(self, chars: np.ndarray, d: str, kept: list, dout: np.ndarray, grad: dict) -> None:
        wh = self.p[d + "h"]
        gx, gh = np.zeros_like(self.p[d + "x"]), np.zeros_like(wh)
        dh = dc = np.zeros((chars.shape[1], self.hidden))
        for t in range(len(chars) - 1, -1, -1):
            h, c, i, f, o, g, th = kept[t]
            dh = dh + dout[t]
            dc = dc + dh * o * (1 - th ** 2)
            dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            np.add.at(gx, chars[t], dz)
            gh += h.T @ dz
            dh, dc = dz @ wh.T, dc * f
        grad[d + "x"], grad[d + "h"] = gx, gh

    def emissions(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        forward, kept_f = self._lstm(chars, "f")
        backward, kept_b = self._lstm(chars[::-1], "b")
        both = np.concatenate([forward, backward[::-1]], axis=2)
        return both @ self.p["out"] + self.p["out_b"], (both, kept_f, kept_b)

    def loss(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient."""
        e, (both, kept_f, kept_b) = self.emissions(chars)
        length, batch, k = e.shape
        step = self.p["next"]
        a, b = np.empty_like(e), np.zeros_like(e)
        a[0] = e[0]
        for t in range(1, length):
            a[t] = e[t] + _logsumexp(a[t - 1][:, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            b[t] = _logsumexp(step + (e[t + 1] + b[t + 1])[:, None, :], 2)
        total = _logsumexp(a[-1], 1)
        rows = np.arange(batch)
        score = np.take_along_axis(e, tags[:, :, None], 2).sum() + step[tags[:-1], tags[1:]].sum()
        de = np.exp(a + b - total[:, None])
        np.subtract.at(de, (np.arange(length)[:, None], rows, tags), 1)
        pair = np.exp(a[:-1, :, :, None] + step + (e[1:] + b[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pair, (tags[:-1], tags[1:]), 1)
        de /= batch
        grad = {"next": pair / batch, "out": np.tensordot(both, de, ((0, 1), (0, 1))), "out_b": de.sum((0, 1))}
        dboth = de @ self.p["out"].T
        self._lstm_back(chars, "f", kept_f, dboth[:, :, :self.hidden], grad)
        self._lstm_back(chars[::-1], "b", kept_b, dboth[::-1, :, self.hidden:], grad)
        return float((total.sum() - score) / batch), grad

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02, seed: int = 0) -> None:
        """Adam on shuffled batches."""
        rng, n = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(chars.shape[1])
            for i in range(0, len(order), batch):
                _, grad = self.loss(chars[:, order[i:i + batch]], tags[:, order[i:i + batch]])
                n += 1
                for k, g in grad.items():
                    g = np.clip(g, -5, 5)
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.99 * v[k] + 0.01 * g ** 2
                    self.p[k] -= rate * (m[k] / (1 - 0.9 ** n)) / (np.sqrt(v[k] / (1 - 0.99 ** n)) + 1e-8)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of every column."""
        e, _ = self.emissions(chars)
        best, back = e[0], []
        for t in range(1, len(e)):
            options = best[:, :, None] + self.p["next"]
            back.append(options.argmax(1))
            best = options.max(1) + e[t]
        tags = np.empty(chars.shape, np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(e) - 2, -1, -1):
            tags[t] = np.take_along_axis(back[t], tags[t + 1][:, None], 1)[:, 0]
        return tags
