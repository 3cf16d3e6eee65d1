"""The best candidates of many groups at once."""

from __future__ import annotations

import numpy as np


class Best:
    """The first ``k`` candidates of each group: highest score, then smallest id."""

    def __init__(self, groups: int, k: int, kind: type = np.int64):
        self.k = k
        self.group, self.score, self.id = np.zeros(0, np.int64), np.zeros(0, kind), np.zeros(0, np.int64)
        #: Members of each group, and the last member's score once there are ``k``.
        self.count, self.worst = np.zeros(groups, np.int64), np.full(groups, -np.inf if kind is float else np.iinfo(kind).min, kind)
        self._waiting: list[tuple[np.ndarray, ...]] = []

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer candidates. ``worst`` may lag behind until they are many enough to be worth sorting."""
        self._waiting.append((group, score, ids))
        if sum(len(w[0]) for w in self._waiting) > len(self.group) // 2:
            self.settle()

    def settle(self) -> Best:
        """Take in all candidates."""
        parts = [(self.group, self.score, self.id), *self._waiting]
        group, score, ids = (np.concatenate(p) for p in zip(*parts))
        self._waiting = []
        order = np.lexsort((ids, -score, group))
        group = group[order]
        new = np.ones(len(group), bool)
        new[1:] = group[1:] != group[:-1]
        nth = np.arange(len(group)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        kept = order[nth < self.k]
        self.group, self.score, self.id = group[nth < self.k], score[kept], ids[kept]
        self.count = np.bincount(self.group, minlength=len(self.count))
        full = nth == self.k - 1
        self.worst[group[full]] = score[order[full]]
        return self
