"""A small character tagger in numpy: a bidirectional LSTM whose labels are scored as a chain."""

from __future__ import annotations

import numpy as np

#: Characters that the tagger tells apart; letters of other scripts count as one, all else as another.
ALPHABET = "".join(map(chr, range(32, 127))) + "\n\t"
CODES = np.full(0x10000, len(ALPHABET) + 1, np.int64)
CODES[0xC0:0x2000] = len(ALPHABET)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def encoded(windows: list[str], width: int) -> np.ndarray:
    """Character codes of windows of equal width, the last ones padded with line feeds."""
    text = "".join(w.ljust(width, "\n") for w in windows)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).reshape(-1, width)
    return CODES[np.minimum(points, 0xFFFF)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class CharTagger:
    """Labels every character of fixed-width windows."""

    def __init__(self, labels: int, hidden: int = 20, embed: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *s: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32)
        self.p = {"embed": new(len(ALPHABET) + 2, embed), "out": new(2 * hidden, labels), "bias": np.zeros(labels, np.float32), "move": np.zeros((labels, labels), np.float32)}
        for side in ("ahead", "back"):
            self.p[side] = new(embed + hidden, 4 * hidden)
            self.p[side + "_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)  # remember at first
        self.hidden = hidden

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each step of x (time, window, embed), and what the backward pass needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        out, saved, n = np.empty((*x.shape[:2], self.hidden), np.float32), [], self.hidden
        into = x @ self.p[side][: x.shape[2]] + self.p[side + "_bias"]
        for t in range(len(x)):
            z = into[t] + h @ self.p[side][x.shape[2] :]
            gates, new = sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, prior = h, c
            c = gates[:, n : 2 * n] * c + gates[:, :n] * new
            tc = np.tanh(c)
            h = out[t] = gates[:, 2 * n :] * tc
            saved.append((before, prior, gates, new, tc))
        return out, saved

    def _lstm_slope(self, x: np.ndarray, side: str, saved: list, dout: np.ndarray, grad: dict) -> np.ndarray:
        n, w = self.hidden, self.p[side]
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        dz = np.empty((*x.shape[:2], 4 * n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            _, prior, gates, new, tc = saved[t]
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + dout[t]
            dc = dc + dh * o * (1 - tc**2)
            dz[t] = np.concatenate((dc * new * i * (1 - i), dc * prior * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - new**2)), 1)
            dc = dc * f
            dh = dz[t] @ w[x.shape[2] :].T
        flat = dz.reshape(-1, 4 * n)
        grad[side] = np.concatenate((x.reshape(-1, x.shape[2]).T @ flat, np.concatenate([s[0] for s in saved]).T @ flat))
        grad[side + "_bias"] = flat.sum(0)
        return dz @ w[: x.shape[2]].T

    def _scores(self, codes: np.ndarray) -> tuple:
        x = self.p["embed"][codes.T]
        ahead, a = self._lstm(x, "ahead")
        back, b = self._lstm(x[::-1], "back")
        both = np.concatenate((ahead, back[::-1]), 2)
        return both @ self.p["out"] + self.p["bias"], both, x, a, b

    def _chain(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label (time, window, label), and expected moves between neighbouring labels."""
        own = np.exp(scores - scores.max(2, keepdims=True))
        move = np.exp(self.p["move"])
        f, b = np.empty_like(own), np.ones_like(own)
        f[0] = own[0] / own[0].sum(1, keepdims=True)
        for t in range(1, len(own)):
            f[t] = own[t] * (f[t - 1] @ move)
            f[t] /= f[t].sum(1, keepdims=True)
        for t in range(len(own) - 2, -1, -1):
            b[t] = (own[t + 1] * b[t + 1]) @ move.T
            b[t] /= b[t].sum(1, keepdims=True)
        p = f * b
        pair = f[:-1, :, :, None] * move * (own[1:] * b[1:])[:, :, None, :]
        return p / p.sum(2, keepdims=True), (pair / pair.sum((2, 3), keepdims=True)).sum((0, 1))

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
        """Raise the likelihood of the labels of training windows, with Adam."""
        rng, t = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), batch):
                c, y = codes[order[at : at + batch]], labels[order[at : at + batch]].T
                scores, both, x, a, b = self._scores(c)
                p, pairs = self._chain(scores)
                d = p
                d[np.arange(len(y))[:, None], np.arange(y.shape[1]), y] -= 1
                d /= y.shape[1]
                seen = np.zeros_like(self.p["move"])
                np.add.at(seen, (y[:-1].ravel(), y[1:].ravel()), 1)
                g = {"out": both.reshape(-1, both.shape[2]).T @ d.reshape(-1, d.shape[2]), "bias": d.sum((0, 1)), "move": (pairs - seen) / y.shape[1]}
                back = d @ self.p["out"].T
                dx = self._lstm_slope(x, "ahead", a, back[:, :, : self.hidden], g)
                dx += self._lstm_slope(x[::-1], "back", b, back[::-1, :, self.hidden :], g)[::-1]
                g["embed"] = np.zeros_like(self.p["embed"])
                np.add.at(g["embed"], c.T, dx)
                size, t = np.sqrt(sum(float((q**2).sum()) for q in g.values())), t + 1
                for k, q in g.items():
                    q = q / max(1.0, size / 5)
                    m[k], v[k] = 0.9 * m[k] + 0.1 * q, 0.99 * v[k] + 0.01 * q**2
                    self.p[k] -= rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best sequence of labels of each window, and the probability of each label in it."""
        scores = self._scores(codes)[0]
        p = self._chain(scores)[0]
        best, came = scores[0], []
        for s in scores[1:]:
            paths = best[:, :, None] + self.p["move"]
            came.append(paths.argmax(1))
            best = paths.max(1) + s
        labels = np.empty(codes.T.shape, np.int64)
        labels[-1] = best.argmax(1)
        rows = np.arange(len(codes))
        for t in range(len(came) - 1, -1, -1):
            labels[t] = came[t][rows, labels[t + 1]]
        return labels.T, np.take_along_axis(p, labels[:, :, None], 2)[:, :, 0].T
