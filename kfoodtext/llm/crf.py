"""A linear-chain conditional random field with two tags, 0 and 1, in numpy.

Tag weights are kept as ratios of tag 1 to tag 0, so long texts neither
overflow nor need rescaling. All documents of a batch advance together, one
token per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Layout:
    """Token positions of a batch in two orders: document by document, and step by step over all documents."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        alive = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]
        self.bounds = np.r_[0, np.cumsum(alive)]
        first = np.cumsum(lengths) - lengths
        self.is_first = np.zeros(int(lengths.sum()), dtype=bool)
        self.is_first[first[lengths > 0]] = True
        step = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
        self.by_step = self.bounds[step] + np.repeat(rank, lengths)

    def steps(self) -> list[slice]:
        return [slice(a, b) for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist())]


@dataclass
class Chain:
    """Log weights: ``emission`` of tag 1 by token kind, ``start`` of tag 1, and ``move[from][to]``."""

    emission: np.ndarray
    start: float
    move: np.ndarray

    def forward_backward(self, kinds: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, the ratio of tag 1 to tag 0 from its emission, from all up to it, and from all after it."""
        own = np.empty(len(kinds))
        own[layout.by_step] = np.exp(self.emission)[kinds]
        before, after = np.empty_like(own), np.empty_like(own)
        (stay0, to1), (to0, stay1) = np.exp(self.move)
        steps, last = layout.steps(), None
        for step in steps:
            n = step.stop - step.start
            ratio = np.full(n, np.exp(self.start)) if last is None else (to1 + stay1 * last[:n]) / (stay0 + to0 * last[:n])
            before[step] = last = own[step] * ratio
        last = np.empty(0)
        for at in range(len(steps) - 1, -1, -1):
            n = steps[at].stop - steps[at].start
            here = np.ones(n)
            here[: len(last)] = (to0 + stay1 * last) / (stay0 + to1 * last)
            after[steps[at]] = here
            last = own[steps[at]] * here
        return own[layout.by_step], before[layout.by_step], after[layout.by_step]

    def marginals(self, kinds: np.ndarray, layout: Layout) -> np.ndarray:
        """The probability of tag 1 for each token, document by document."""
        _, before, after = self.forward_backward(kinds, layout)
        ratio = before * after
        return ratio / (1 + ratio)


def train(kinds: np.ndarray, tags: np.ndarray, lengths: np.ndarray, n_kinds: int, rounds: int = 80,
          penalty: float = 0.5, rate: float = 0.3) -> Chain:
    """Fit a chain to tagged tokens by gradient ascent on the penalised likelihood.

    ``kinds`` and ``tags`` list the tokens document by document.
    """
    layout = Layout(lengths)
    inner = np.flatnonzero(~layout.is_first)
    pairs = np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4).reshape(2, 2).astype(float)
    seen = np.bincount(kinds, weights=tags, minlength=n_kinds)
    seen_start = tags[layout.is_first].sum()
    values = np.r_[np.zeros(n_kinds + 1), 0.0, 0.0, 0.0]  # emissions, start, moves 0-1, 1-0 and 1-1; move 0-0 stays at 0
    values[:n_kinds] = -2.0
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def chain() -> Chain:
        return Chain(values[:n_kinds], float(values[n_kinds]), np.array([[0.0, values[-3]], [values[-2], values[-1]]]))

    for turn in range(1, rounds + 1):
        model = chain()
        own, before, after = model.forward_backward(kinds, layout)
        tag1 = before * after / (1 + before * after)
        left, right, move = before[inner - 1], own[inner] * after[inner], np.exp(model.move)
        joint = np.array([[np.full(len(inner), move[0, 0]), move[0, 1] * right], [move[1, 0] * left, move[1, 1] * left * right]])
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        slope = np.r_[
            seen - np.bincount(kinds, weights=tag1, minlength=n_kinds), seen_start - tag1[layout.is_first].sum(),
            (pairs - expected).ravel()[1:],
        ] - penalty * values
        mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope**2
        step = (mean / (1 - 0.8**turn)) / (np.sqrt(square / (1 - 0.95**turn)) + 1e-9)
        values = values + rate * step / (1 + 3 * turn / rounds)
    return chain()
