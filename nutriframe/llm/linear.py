"""Sparse softmax regression trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np

# One example: indices of its features and their values.
Example = tuple[np.ndarray, np.ndarray]


class SparseSoftmax:
    """Weights of a linear classifier over hashed features; the last row is the bias.

    FTRL-proximal keeps a sum of gradients per weight and derives the weight
    from it, so the elastic-net penalty ``l1``, ``l2`` sets weights to exactly 0
    and every feature has its own learning rate.
    """

    def __init__(self, features: int, classes: int, alpha=0.5, beta=1.0, l1=0.05, l2=0.01):
        self._alpha, self._beta, self._l1, self._l2 = alpha, beta, l1, l2
        self._sums = np.zeros((features + 1, classes))
        self._squares = np.zeros((features + 1, classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        sums = self._sums[rows]
        rate = (self._beta + np.sqrt(self._squares[rows])) / self._alpha + self._l2
        return np.where(np.abs(sums) > self._l1, (np.sign(sums) * self._l1 - sums) / rate, 0.0)

    def fit(self, examples: list[Example], labels: np.ndarray, passes: int, seed: int = 0) -> SparseSoftmax:
        bias = len(self._sums) - 1
        order = np.random.default_rng(seed)
        for _ in range(passes):
            for number in order.permutation(len(examples)):
                features, values = examples[number]
                rows, x = np.append(features, bias), np.append(values, 1.0)
                weights = self.weights(rows)
                error = softmax(x @ weights)
                error[labels[number]] -= 1
                gradient = np.outer(x, error)
                squares = self._squares[rows]
                grown = squares + gradient**2
                self._sums[rows] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self._alpha * weights
                self._squares[rows] = grown
        return self


def logits(weights: np.ndarray, example: Example) -> np.ndarray:
    features, values = example
    return values @ weights[features] + weights[-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are most likely."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 121), key=loss))
