"""The best rows of many groups, gathered a tile of scores at a time in bounded memory."""

from __future__ import annotations

import numpy as np


class TopRows:
    """For each of ``groups`` groups, its ``most`` rows of the highest score; of equals, the lowest ids.

    Rows that cannot get in any more are left out before anything is sorted, but never one that ties
    with the last row of its group.  A row given twice counts once.
    """

    def __init__(self, groups: int, most: int):
        self.most = most
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> None:
        """``scores`` and ``wanted`` have a row for each of ``ids`` and a column for each of ``groups``."""
        row, column = np.nonzero(wanted & (scores >= self.least[groups]))
        if not len(row):
            return
        group = np.concatenate([self.group, groups[column]])
        score = np.concatenate([self.score, scores[row, column].astype(np.int64)])
        id_ = np.concatenate([self.id, ids[row]])
        order = np.lexsort((id_, -score, group))
        group, score, id_ = group[order], score[order], id_[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (id_[1:] != id_[:-1]) | (score[1:] != score[:-1])
        group, score, id_ = group[new], score[new], id_[new]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        keep = place < self.most
        self.group, self.score, self.id = group[keep], score[keep], id_[keep]
        full = place == self.most - 1
        self.least[group[full]] = score[full]
