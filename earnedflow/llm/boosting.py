"""Gradient-boosted decision trees for two classes, over columns of small whole numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: per tree a column and a limit for each inner node, a value for each leaf."""

    columns: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        inner = self.columns.shape[1]
        for column, limit, value in zip(self.columns, self.limits, self.values):
            at = np.zeros(len(rows), np.int64)
            while inner and at.size and at[0] < inner:
                at = 2 * at + 1 + (rows[every, column[at]] > limit[at])
            total += value[at - inner]
        return total


def boosted(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> Trees:
    """Trees that follow the logistic loss; each split takes the best gain over all columns and limits."""
    bins, inner = int(rows.max(initial=0)) + 1, 2**depth - 1
    columns, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), bins, np.int64)
    values, total = np.zeros((trees, inner + 1)), np.zeros(len(rows))
    cells = rows + np.arange(rows.shape[1]) * bins
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        for node in range(inner):
            mine = np.flatnonzero(at == node)
            if len(mine):
                sums = [np.bincount(cells[mine].ravel(), np.repeat(x[mine], rows.shape[1]), rows.shape[1] * bins)
                        .reshape(-1, bins).cumsum(axis=1) for x in (slope, bend)]
                (g, h), (all_g, all_h) = sums, (s[:, -1:] for s in sums)
                gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                best = int(np.argmax(gain))
                if gain.flat[best] > 1e-6:
                    columns[t, node], limits[t, node] = divmod(best, bins)
                at[mine] = 2 * node + 1 + (rows[mine, columns[t, node]] > limits[t, node])
        leaf = at - inner
        values[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += values[t][leaf]
    return Trees(columns, limits, values)
