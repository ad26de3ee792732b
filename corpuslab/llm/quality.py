"""Text quality: gradient-boosted trees over document statistics.

Statistics are binned by quantiles. Each tree is grown level by level from
histograms of gradients, and all trees lie in flat arrays, so that a batch of
documents walks down every tree with a few numpy steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from corpuslab.llm import labelled
from corpuslab.llm.text import SPACE, words

#: What kinds of bytes are counted, in this order.
GROUPS = ("space", "line end", "small letter", "capital", "digit", "stop or comma", "other sign", "outside ASCII", "control")


def _groups() -> np.ndarray:
    out = np.full(256, 6)
    out[:32], out[127], out[128:] = 8, 8, 7
    out[SPACE], out[10] = 0, 1
    out[97:123], out[65:91], out[48:58] = 2, 3, 4
    out[[ord(c) for c in ".,;:'\"-()?"]] = 5
    return out


_GROUP = _groups()


def measure(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Length, shares of kinds of bytes, words' lengths, and shares of different words, pairs and signs after words."""
    n, size = len(bounds) - 1, np.diff(bounds)
    doc = np.repeat(np.arange(n), size)
    shares = np.bincount(doc * len(GROUPS) + _GROUP[data], minlength=n * len(GROUPS)).reshape(n, -1) / np.maximum(size, 1)[:, None]
    hashes, first = words(data, bounds)
    count = np.diff(first)
    own = np.repeat(np.arange(n), count)

    def different(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        keys, where = np.unique(values + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)
        return np.bincount(of[where], minlength=n) / np.maximum(np.bincount(of, minlength=n), 1)

    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    same = own[1:] == own[:-1]
    letters = shares[:, 2] + shares[:, 3] + shares[:, 7]
    return np.column_stack([
        np.log1p(size), shares, size * letters / np.maximum(count, 1), np.log1p(count),
        different(hashes, own), different(pairs[same], own[1:][same]),
        shares[:, 6] * size / np.maximum(count, 1), shares[:, 3] / np.maximum(letters, 1e-9),
    ])


class BoostedTrees:
    """Binary classifier. ``feature``, ``cut`` and ``value`` have a row for each tree; node i's children are 2i+1 and 2i+2."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 2.0, least: int = 10):
        self.depth, inner = depth, (1 << depth) - 1
        self.base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        trees = trees if len(set(y.tolist())) == 2 else 0
        self.feature = np.zeros((trees, inner), np.int64)
        self.cut = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, inner + 1))
        if not trees:
            return
        rows, columns = x.shape
        edges = [np.unique(np.quantile(x[:, c], np.linspace(0, 1, bins + 1)[1:-1])) for c in range(columns)]
        binned = np.stack([np.searchsorted(e, x[:, c], "left") for c, e in enumerate(edges)], 1)
        flat = binned + np.arange(columns) * bins
        total = np.full(rows, self.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(rows, np.int64)
            for level in range(depth):
                width, start = 1 << level, (1 << level) - 1
                at = ((node - start)[:, None] * (columns * bins) + flat).ravel()
                sums = [np.bincount(at, np.repeat(v, columns), width * columns * bins).reshape(width, columns, bins).cumsum(2) for v in (slope, bend, np.ones(rows))]
                (g, h, c), (gt, ht, ct) = sums, (s[:, :, -1:] for s in sums)
                gain = g**2 / (h + smooth) + (gt - g) ** 2 / (ht - h + smooth) - gt**2 / (ht + smooth)
                gain = np.where((c >= least) & (ct - c >= least), gain, 0).reshape(width, -1)
                best = gain.argmax(1)
                for i in np.flatnonzero(gain.max(1) > 1e-6):
                    column, b = divmod(int(best[i]), bins)
                    self.feature[t, start + i], self.cut[t, start + i] = column, edges[column][b] if b < len(edges[column]) else np.inf
                node = 2 * node + 1 + (x[np.arange(rows), self.feature[t, node]] > self.cut[t, node])
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, bend))
            self.value[t] = rate * g / (h + smooth)
            total = total + self.value[t, leaf]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total, trees = np.full(len(x), self.base), np.arange(len(self.feature))
        for i in range(0, len(x), 4096):
            part = x[i : i + 4096]
            rows, node = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (part[rows, self.feature[trees, node]] > self.cut[trees, node])
            total[i : i + 4096] += self.value[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, *, label: str = "quality", most: int = labelled.SAMPLE) -> BoostedTrees:
    """Trees grown from at most ``most`` labelled documents for which ``learn_from`` holds."""
    return BoostedTrees(*labelled.measured(labelled.sample(docs, labels, label, learn_from, most=most), measure))


def quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text, null and empty ones included."""
    return labelled.score(docs, measure, model)
