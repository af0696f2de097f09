"""A semi-Markov conditional random field: cuts a token sequence into labelled spans and single tokens.

A span is scored as a whole, by features of its complete text and surroundings,
and by the label before it. Label 0 marks tokens outside of any span; they have
no features. Spans have a bounded number of tokens, so that one pass over a
sequence finds the best of all its segmentations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Lattice(NamedTuple):
    """The spans possible in a sequence of ``tokens`` tokens, ordered by their end (exclusive).

    ``features`` has a row of feature numbers per span, and ``until[k]`` counts
    the spans that end at or before token ``k``.
    """

    tokens: int
    starts: np.ndarray
    features: np.ndarray
    until: np.ndarray

    @classmethod
    def of(cls, tokens: int, spans: list[tuple[int, int]], features: list[list[int]]) -> Lattice:
        order = sorted(range(len(spans)), key=lambda n: spans[n][1])
        ends = [spans[n][1] for n in order]
        return cls(
            tokens,
            np.array([spans[n][0] for n in order], int),
            np.array([features[n] for n in order], int),
            np.searchsorted(ends, np.arange(tokens + 1), side="right"),
        )


    def places(self) -> dict[tuple[int, int], int]:
        """Number of each span by its start and end."""
        ends = np.searchsorted(self.until, np.arange(len(self.starts)), side="right")
        return {(int(start), int(end)): n for n, (start, end) in enumerate(zip(self.starts, ends))}


class SpanModel:
    """Weights per feature and label, and per pair of neighbouring labels."""

    def __init__(self, features: int, labels: int):
        self.weights = np.zeros((features, labels + 1))
        self.follows = np.zeros((labels + 1, labels + 1))

    def _scores(self, lattice: Lattice) -> np.ndarray:
        if not len(lattice.starts):
            return np.zeros((0, self.weights.shape[1]))
        scores = self.weights[lattice.features].sum(axis=1)
        scores[:, 0] = -np.inf
        return scores

    def best(self, lattice: Lattice) -> list[tuple[int, int, int]]:
        """The spans of the most likely segmentation: start, end and label."""
        scores, labels = self._scores(lattice), len(self.follows)
        # Best score of each label's last segment, and the way it was reached.
        reached = np.full((lattice.tokens + 1, labels), -np.inf)
        reached[0, 0] = 0
        ways = {}
        for end in range(1, lattice.tokens + 1):
            reached[end, 0] = (reached[end - 1] + self.follows[:, 0]).max()
            first, last = lattice.until[end - 1], lattice.until[end]
            if first < last:
                starts = lattice.starts[first:last]
                totals = (reached[starts][:, :, None] + self.follows).max(axis=1) + scores[first:last]
                reached[end, 1:] = totals[:, 1:].max(axis=0)
                ways[end] = starts[totals.argmax(axis=0)]
        found, end, label = [], lattice.tokens, int(reached[-1].argmax())
        while end:
            start = int(ways[end][label]) if label else end - 1
            if label:
                found.append((start, end, label))
            end, label = start, int((reached[start] + self.follows[:, label]).argmax())
        return found[::-1]

    def _gradient(self, lattice: Lattice, truth: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
        """Expected minus true use of every span's labels and of neighbouring labels.

        Examples are short, so that plain products of weights stay within range.
        """
        powers, follows = np.exp(np.minimum(self._scores(lattice), 50)), np.exp(self.follows)
        labels = len(follows)
        # Weight of all ways from the beginning to a segment that ends at a token, by its label.
        ahead = np.zeros((lattice.tokens + 1, labels))
        ahead[0, 0] = 1
        parts = [slice(a, b) for a, b in zip(lattice.until[:-1], lattice.until[1:])]
        for end, part in enumerate(parts, 1):
            if part.start < part.stop:
                ahead[end] = ((ahead[lattice.starts[part]] @ follows) * powers[part]).sum(axis=0)
            ahead[end, 0] = ahead[end - 1] @ follows[:, 0]
        whole = ahead[-1].sum()
        # Weight of all that can follow a label that ends at a token.
        behind = np.zeros_like(ahead)
        behind[-1] = 1
        used, pairs = np.zeros_like(powers), np.zeros_like(follows)
        for end, part in reversed(list(enumerate(parts, 1))):
            behind[end - 1] += follows[:, 0] * behind[end, 0]
            pairs[:, 0] += ahead[end - 1] * follows[:, 0] * behind[end, 0]
            if part.start == part.stop:
                continue
            starts, ways = lattice.starts[part], powers[part] * behind[end]
            np.add.at(behind, starts, ways @ follows.T)
            used[part] = (ahead[starts] @ follows) * ways
            pairs += (ahead[starts].T @ ways) * follows
        used /= whole
        pairs /= whole
        last, end = 0, 0
        spans = {start: (end, label) for (start, end), label in truth.items()}
        places = lattice.places()
        while end < lattice.tokens:
            start = end
            end, label = spans.get(start, (start + 1, 0))
            pairs[last, label] -= 1
            if label:
                used[places[start, end], label] -= 1
            last = label
        return used, pairs

    def fit(self, examples: list[tuple[Lattice, dict[tuple[int, int], int]]], passes: int, rate=0.3, decay=1e-4) -> SpanModel:
        """Raise the likelihood of the true spans, one sequence after another, with a rate per weight."""
        squares, pair_squares = np.full_like(self.weights, 1e-6), np.full_like(self.follows, 1e-6)
        order = np.random.default_rng(0)
        for _ in range(passes):
            for number in order.permutation(len(examples)):
                lattice, truth = examples[number]
                used, pairs = self._gradient(lattice, truth)
                if len(used):
                    rows, places = np.unique(lattice.features, return_inverse=True)
                    change = self.weights[rows] * decay
                    np.add.at(change, places.reshape(-1), np.repeat(used, lattice.features.shape[1], axis=0))
                    squares[rows] += change**2
                    self.weights[rows] -= rate * change / np.sqrt(squares[rows])
                pair_squares += pairs**2
                self.follows -= rate * pairs / np.sqrt(pair_squares)
        return self

