"""Quality rules: fixed limits on a text's counts, then gradient-boosted trees over them.

The trees are grown on the driver from a bounded labelled sample and flattened into NumPy
arrays, one row per tree with its nodes in heap order, so that a batch of texts descends
all trees together. Chosen features are monotonic: more symbols, repeats or doubled lines
can never raise a text's score, whatever the sample says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.labelled import labelled_features
from vitrine.llm.text_statistics import FEATURES, count_texts

FALLING = ("symbols", "dup_lines", "repeats", "top_word", "upper", "shouts", "bars")
TREES, DEPTH, RATE, BINS = 80, 3, 0.2, 32
MIN_WEIGHT, RIDGE = 1.0, 1.0
KEEP_SCORE = 0.5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: ``feature`` and ``threshold`` of inner nodes, ``value`` of leaves."""

    feature: np.ndarray  # trees x (2^depth - 1)
    threshold: np.ndarray
    value: np.ndarray  # trees x 2^depth
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The chance that each row of features is of good quality."""
        trees, inner = self.feature.shape
        rows, each = np.arange(len(x))[:, None], np.arange(trees)
        node = np.zeros((len(x), trees), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            right = x[rows, self.feature[each, node]] > self.threshold[each, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.base + self.value[each, node - inner].sum(axis=1))))


def _best_split(bins, gradient, weight, falling, low, high):
    """Feature and bin of the best allowed split, with the values left and right of it."""
    def values(g, w):
        return np.clip(-g / (w + RIDGE), low, high)

    def loss(v, g, w):
        return g * v + 0.5 * (w + RIDGE) * v * v

    best = None
    for f, column in enumerate(bins.T):
        g, w = (np.cumsum(np.bincount(column, x, BINS)) for x in (gradient, weight))
        gl, wl, gr, wr = g[:-1], w[:-1], g[-1] - g[:-1], w[-1] - w[:-1]
        left, right = values(gl, wl), values(gr, wr)
        total = loss(left, gl, wl) + loss(right, gr, wr)
        total[(wl < MIN_WEIGHT) | (wr < MIN_WEIGHT) | (f in falling) & (right > left)] = np.inf
        at = int(np.argmin(total))
        if np.isfinite(total[at]) and (best is None or total[at] < best[0]):
            best = total[at], f, at, left[at], right[at]
    return best and best[1:]


def grow(x: np.ndarray, good: np.ndarray, falling: tuple[str, ...] = FALLING) -> Trees:
    """Fit trees by logistic loss to rows of ``FEATURES`` and their quality (0 or 1).

    A split of a falling feature must not raise the value, and the mean of its two values
    bounds everything that grows below it, which makes the whole tree monotonic. Without
    two kinds of labels every text gets the same score.
    """
    share = np.clip(good.mean() if len(good) else 1.0, 1e-3, 1 - 1e-3)
    inner = (1 << DEPTH) - 1
    base = float(np.log(share / (1 - share)))
    feature, threshold = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, inner + 1))
    if not 0 < good.sum() < len(good):
        return Trees(feature, threshold, value, base)
    held = {FEATURES.index(f) for f in falling}
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    score = np.full(len(x), base)
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = chance - good, chance * (1 - chance)
        nodes = {0: (np.arange(len(x)), -np.inf, np.inf, 0.0)}
        for node in range(inner):
            rows, low, high, now = nodes.pop(node)
            split = _best_split(bins[rows], gradient[rows], weight[rows], held, low, high) if len(rows) else None
            if split is None:  # all rows go left, and the value stays
                nodes[2 * node + 1], nodes[2 * node + 2] = (rows, low, high, now), (rows[:0], low, high, now)
                continue
            f, at, left, right = split
            if at >= len(edges[f]):
                nodes[2 * node + 1], nodes[2 * node + 2] = (rows, low, high, now), (rows[:0], low, high, now)
                continue
            feature[t, node], threshold[t, node] = f, edges[f][at]
            goes_right, middle = bins[rows, f] > at, (left + right) / 2
            bounds = ((middle, high), (low, middle)) if f in held else ((low, high), (low, high))
            nodes[2 * node + 1] = (rows[~goes_right], *bounds[0], left)
            nodes[2 * node + 2] = (rows[goes_right], *bounds[1], right)
        for node, (rows, _, _, leaf) in nodes.items():
            value[t, node - inner] = RATE * leaf
            score[rows] += RATE * leaf
    return Trees(feature, threshold, value, base)


def judge(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """``doc_id``, its counts, ``base_failed``, ``score`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in repeated windows.
    ``kept``: passes that, and the trees, fitted to ``labels (doc_id, quality)``, give at
    least ``keep_score``. A null text counts as empty and fails. Repeated rows are judged
    alike, other columns are ignored, and without labels only the fixed limits count.
    """
    trees = grow(*labelled_features(docs, labels))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (count_texts(docs, trees.scores).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= keep_score)))
