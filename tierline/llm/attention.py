"""A small causal self-attention model of subword ids, trained and run in numpy.

One attention layer turns the ids before a position into weights over a set of
subword distributions; the prediction is their mixture. The distributions are
learned by expectation-maximisation, everything else by gradients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32
#: Positions at the start of a window that only give context, save in a text's first window.
CONTEXT = 6
WIDTH = 16
MIXTURE = 48
STEPS = 2000
#: Pull of each id's direct weights towards zero, which only well-known ids overcome.
DECAY = 1e-5
#: Occurrences that an id needs for half of a step over many texts.
RARE = 20
#: Windows that are run at once; small enough for the processor's cache.
BATCH = 256
MASK = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))


@dataclass
class Model:
    embedding: np.ndarray  # ids x width
    position: np.ndarray  # window x width
    project: np.ndarray  # width x 3 width: query, key and value
    output: np.ndarray  # width x width
    head: np.ndarray  # width x mixture
    direct: np.ndarray  # ids x mixture: what the last id alone tells
    subwords: np.ndarray  # ids x mixture; each column is a distribution
    begins: np.ndarray  # mixture: share of ids that begin a word

    def weights(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Mixture weights after each id of each window, and what the gradients need."""
        n, d = ids.shape[0], WIDTH
        x = self.embedding[ids] + self.position
        q = (x.reshape(-1, d) @ self.project).reshape(n, WINDOW, 3 * d)
        a = np.matmul(q[..., :d], q[..., d : 2 * d].transpose(0, 2, 1))
        a *= np.float32(d**-0.5)
        np.clip(a, np.float32(-60), np.float32(60), out=a)
        np.exp(a, out=a)
        a *= MASK
        total = a.sum(axis=2, keepdims=True)
        o = np.matmul(a, q[..., 2 * d :])
        o /= total
        h = x.reshape(-1, d) + o.reshape(-1, d) @ self.output
        w = h @ self.head
        w += self.direct[ids.ravel()]
        np.clip(w, np.float32(-60), np.float32(60), out=w)
        np.exp(w, out=w)
        w /= w.sum(axis=1, keepdims=True)
        return w, x, q, a, total, o, h

    def probabilities(self, ids: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each following id, and of any id that begins a word, at each position of the windows."""
        w = self.weights(ids)[0]
        begins = w @ self.begins
        w *= self.subwords[following.ravel()]
        return w.sum(axis=1).reshape(ids.shape), begins.reshape(ids.shape)

    def score(self, following: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Both probabilities for every id of a run of texts, each closed by `end`.

        Overlapping windows cover each text; every id is scored once, with at
        least CONTEXT ids before it where the text has them.
        """
        step = WINDOW - CONTEXT
        windows = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
        text = np.repeat(np.arange(len(lengths)), windows)
        place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        stops = np.cumsum(lengths)
        starts = (stops - lengths)[text] + place * step
        before = np.concatenate([[end], following[:-1]]).astype(following.dtype)
        p, b = np.empty(len(following), np.float32), np.empty(len(following), np.float32)
        for at in range(0, len(starts), BATCH):
            rows = slice(at, at + BATCH)
            positions = starts[rows, None] + np.arange(WINDOW)
            new = positions < stops[text[rows], None]
            new[place[rows] > 0, :CONTEXT] = False
            positions = np.minimum(positions, len(following) - 1)
            found, begins = self.probabilities(before[positions], following[positions])
            p[positions[new]], b[positions[new]] = found[new], begins[new]
        return p, b


def _column_shares(counts: np.ndarray, floor: np.ndarray) -> np.ndarray:
    return (0.98 * counts / counts.sum(axis=0) + 0.02 * floor[:, None]).astype(np.float32)


class Adam:
    """Adam steps; for a table, only of the rows that were used."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.n = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray, rows=...) -> None:
        self.n += 1
        mean = self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        square = self.square[rows] = 0.99 * self.square[rows] + 0.01 * gradient * gradient
        self.values[rows] -= self.rate * (mean / (1 - 0.9**self.n)) / (np.sqrt(square / (1 - 0.99**self.n)) + 1e-8)


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of each one's rows."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) > 0]))
    return keys[order][first], np.add.reduceat(values[order], first)


def gradients(m: Model, ids: np.ndarray, following: np.ndarray, real: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Of the negative log-likelihood of the ids that follow, summed over all `real` positions of the windows.

    Returns each position's shares in the mixture counts, the gradients by its
    id (embedding, then direct weights), and those of the other parameters.
    """
    n, d = len(ids), WIDTH
    w, x, q, a, total, o, h = m.weights(ids)
    share = w * m.subwords[following.ravel()]
    share /= share.sum(axis=1, keepdims=True)
    dw = w - share
    if real is not None:
        share *= real.reshape(-1, 1)
        dw *= real.reshape(-1, 1)
    dh = dw @ m.head.T
    do = (dh @ m.output.T).reshape(n, WINDOW, d)
    a /= total
    da = np.matmul(do, q[..., 2 * d :].transpose(0, 2, 1))
    da -= (da * a).sum(axis=2, keepdims=True)
    da *= a
    da *= np.float32(d**-0.5)
    dq = np.concatenate([np.matmul(da, q[..., d : 2 * d]), np.matmul(da.transpose(0, 2, 1), q[..., :d]), np.matmul(a.transpose(0, 2, 1), do)], axis=2).reshape(-1, 3 * d)
    dx = dh + dq @ m.project.T
    others = (dx.reshape(n, WINDOW, d).sum(axis=0), x.reshape(-1, d).T @ dq, o.reshape(-1, d).T @ dh, h.T @ dw)
    return share, np.concatenate([dx, dw], axis=1), others


#: Columns of the table of sums: mixture counts, and the gradients of an id's embedding and direct weights.
ROW = MIXTURE + WIDTH + MIXTURE
#: Parameters that are not tables by id, in the order of their gradients.
OTHERS = ("position", "project", "output", "head")


class Training:
    """A model with what its next steps need: mixture counts, how often each id was seen, and running means."""

    def __init__(self, seen: np.ndarray, begins: np.ndarray, rate: float = 0.04, seed: int = 11):
        self.rng = rng = np.random.default_rng(seed)
        ids, d = len(seen), WIDTH
        draw = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        self.seen, self.starts, self.rate = seen.astype(float), begins, rate
        self.counts = (self.floor()[:, None] * rng.gamma(2.0, size=(ids, MIXTURE)) * 1000).astype(np.float32)
        self.model = m = Model(draw(ids, d), draw(WINDOW, d), draw(d, 3 * d), draw(d, d), draw(d, MIXTURE), np.zeros((ids, MIXTURE), np.float32), _column_shares(self.counts, self.floor()), np.zeros(MIXTURE, np.float32))
        self.adam = {k: Adam(getattr(m, k), rate) for k in ("embedding", "direct", *OTHERS)}
        self.share_out()

    def floor(self) -> np.ndarray:
        return (self.seen + 0.05) / (self.seen + 0.05).sum()

    def share_out(self) -> None:
        """Make the subword distributions follow the counts."""
        self.model.subwords = _column_shares(self.counts, self.floor())
        self.model.begins = (self.model.subwords * self.starts[:, None]).sum(axis=0).astype(np.float32)

    def descend(self, rows: np.ndarray, by_id: np.ndarray, others: tuple[np.ndarray, ...], rate: float) -> None:
        """One step against the mean gradients, those by id for some rows only."""
        for k in self.adam.values():
            k.rate = rate
        self.adam["embedding"].step(by_id[:, :WIDTH], rows)
        self.adam["direct"].step(by_id[:, WIDTH:] + DECAY * self.model.direct[rows], rows)
        for k, gradient in zip(OTHERS, others):
            self.adam[k].step(gradient)

    def start(self, following: np.ndarray, end: int, steps: int = STEPS, batch: int = 128) -> None:
        """Small steps on windows drawn from a run of texts, each closed by `end`."""
        before = np.concatenate([[end], following[:-1]])
        for step in range(1, steps + 1 if len(following) > WINDOW else 0):
            positions = self.rng.integers(0, len(following) - WINDOW, batch)[:, None] + np.arange(WINDOW)
            ids, y = before[positions], following[positions]
            share, by_id, others = gradients(self.model, ids, y)
            rows, sums = _sums(share, y.ravel())
            self.counts *= np.float32(1 - 5 / (step + 50))
            self.counts[rows] += sums
            if step % 5 == 0 or step == steps:
                self.share_out()
            rows, sums = _sums(by_id, ids.ravel())
            self.descend(rows, sums / y.size, tuple(g / y.size for g in others), self.rate * (1 - (step - 1) / (steps + 1)))
        for k in self.adam.values():
            k.mean[:] = 0  # the gradients of a few windows tell nothing of those to come

    def go_on(self, sums: np.ndarray, rate: float) -> None:
        """One step from the `Sums` of many texts."""
        ids = len(self.seen)
        counts, by_id = sums[:ids, :MIXTURE], sums[:ids, MIXTURE:]
        if not (n := counts.sum()):
            return
        self.seen += counts.sum(axis=1)
        self.counts += counts.astype(np.float32)
        rest, others = sums[ids:].ravel(), []
        for k in OTHERS:
            shape = getattr(self.model, k).shape
            others.append((rest[: np.prod(shape)].reshape(shape) / n).astype(np.float32))
            rest = rest[np.prod(shape) :]
        # A softmax curves by half at most, so this step never overshoots; rare ids move less.
        self.model.direct -= (2 * by_id[:, WIDTH:] / (counts.sum(axis=1, keepdims=True) + RARE)).astype(np.float32)
        rows = np.flatnonzero(by_id.any(axis=1))
        self.adam["embedding"].rate = rate
        self.adam["embedding"].step((by_id[rows, :WIDTH] / n).astype(np.float32), rows)
        for k, gradient in zip(OTHERS, others):
            self.adam[k].rate = rate
            self.adam[k].step(gradient)
        self.share_out()


class Sums:
    """Mixture counts and gradients of whole texts, in one table.

    It has a row for each id (counts, then gradients by id); the gradients of
    the other parameters fill the rows after them.
    """

    def __init__(self, model: Model):
        self.model = model
        self.ids = len(model.embedding)
        size = sum(getattr(model, k).size for k in OTHERS)
        self.table = np.zeros((self.ids + -(-size // ROW), ROW))
        self.others = self.table[self.ids :].reshape(-1)[:size]

    def add(self, following: np.ndarray, lengths: np.ndarray, end: int) -> None:
        """Take in a run of texts, each closed by `end`; every id counts once."""
        windows = -(-lengths // WINDOW)
        stops = np.cumsum(lengths)
        place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        starts, stops = np.repeat(stops - lengths, windows) + place * WINDOW, np.repeat(stops, windows)
        before = np.concatenate([[end], following[:-1]])
        for at in range(0, len(starts), BATCH):
            positions = starts[at : at + BATCH, None] + np.arange(WINDOW)
            real = positions < stops[at : at + BATCH, None]
            positions = np.minimum(positions, len(following) - 1)
            ids, y = before[positions], following[positions]
            share, by_id, others = gradients(self.model, ids, y, real)
            for keys, values, columns in ((y, share, slice(0, MIXTURE)), (ids, by_id, slice(MIXTURE, None))):
                rows, sums = _sums(values, keys.ravel())
                self.table[rows, columns] += sums
            self.others += np.concatenate([g.ravel() for g in others])
