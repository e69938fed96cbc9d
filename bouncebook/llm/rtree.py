"""An R-tree over count vectors, which finds similar sets (Zhang et al., TKDE 2020).

Tokens are hashed into groups, and a set becomes the point whose coordinates count its tokens in
each group. Two sets share at most the sum of their coordinate-wise minima. The same sum against
the upper corner of a node's box bounds the overlap with every set below that node.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np

from bouncebook.llm import arrays

Numbers = TypeVar("Numbers")

_FANOUT = 8
_LEAST_GROUPS, _MOST_GROUPS = 64, 4096


def meets_jaccard_threshold(
    overlap: Numbers, summed_sizes: Numbers, threshold: Fraction
) -> Numbers:
    """Whether two sets reach a Jaccard similarity, in exact integers. Takes arrays or columns."""
    needed = threshold.numerator
    whole = threshold.denominator
    return overlap * (whole + needed) >= summed_sizes * needed


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    greatest_size: int
    children: list["_Node"]


class CountVectorTree:
    """An index of non-empty sets, each an ascending array of 64-bit hashes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(tokens) for tokens in sets])
        # The bound is tight only with about as many groups as a set has tokens.
        groups = min(
            max(1 << int(self.sizes.mean()).bit_length(), _LEAST_GROUPS), _MOST_GROUPS
        )
        self.points = np.zeros(
            (len(sets), groups), np.min_scalar_type(self.sizes.max())
        )
        for point, tokens in zip(self.points, sets):
            point[:] = np.bincount(
                tokens.view(np.int64) & (groups - 1), minlength=groups
            )
        self.root = self._load(np.arange(len(sets)))

    def connect(self, labels: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Merge the labels of all similar sets; each ends with the least label connected to it.

        All sets descend the tree together. One stops where the bound rules a node out, or where
        the whole node has its label already, so a crowd of near copies costs one check each.
        """
        labels = labels.copy()
        pending = [(self.root, self.root.members)]
        while pending:
            node, probes = pending.pop()
            own = labels[node.members]
            probes = probes[probes > node.members.min()]
            if own.min() == own.max():
                probes = probes[labels[probes] != own[0]]
            if len(probes):
                probes = probes[self._may_reach(probes, node, threshold)]
            if len(probes) and node.children:
                pending += [(child, probes) for child in node.children]
                continue
            for probe in probes:
                pair = labels[probe], labels[node.members[0]]
                if pair[0] != pair[1] and self._verify(
                    probe, node.members[0], threshold
                ):
                    labels[labels == max(pair)] = min(pair)
        return labels

    def _load(self, members: np.ndarray) -> _Node:
        """Build top down, by size while sizes rule out matches, then by the widest coordinate."""
        points = self.points[members]
        sizes = self.sizes[members]
        parts = []
        if len(members) > 1:
            by_size = 4 * sizes.max() > 5 * sizes.min()
            key = sizes if by_size else points[:, np.ptp(points, axis=0).argmax()]
            parts = np.array_split(members[np.argsort(key)], min(_FANOUT, len(members)))
        return _Node(
            members,
            points.max(0),
            sizes.min(),
            sizes.max(),
            list(map(self._load, parts)),
        )

    def _may_reach(
        self, probes: np.ndarray, node: _Node, threshold: Fraction
    ) -> np.ndarray:
        bound = np.minimum(self.points[probes], node.upper_corner).sum(
            1, dtype=np.int64
        )
        bound = np.minimum(bound, node.greatest_size)
        return meets_jaccard_threshold(
            bound, self.sizes[probes] + np.maximum(bound, node.least_size), threshold
        )

    def _verify(self, one: int, other: int, threshold: Fraction) -> bool:
        overlap = np.count_nonzero(
            arrays.find_sorted(self.sets[one], self.sets[other]) >= 0
        )
        return meets_jaccard_threshold(
            overlap, self.sizes[one] + self.sizes[other], threshold
        )
