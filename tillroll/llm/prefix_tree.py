"""A prefix tree over ordered sets that finds which of them are similar."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def needed_overlap(a, b, percent: int):
    """Smallest intersection with which sets of sizes ``a`` and ``b`` are ``percent`` % similar."""
    return -((-percent * (a + b)) // (100 + percent))


@dataclass
class _Node:
    """Sets first to last (excluded) in path order; all go on with ``label`` from here."""

    first: int
    last: int
    label: np.ndarray
    rest: int  # most members that any of these sets has beyond the label
    smallest: int  # size of the smallest set
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """Sets as paths from the root, their most frequent members first.

    Similar sets share long paths, so what they have in common with another
    set is counted once for all of them.
    """

    def __init__(self, sets: list[np.ndarray]):
        members, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")
        place = np.empty(len(members), dtype=np.int64)
        place[by_count] = np.arange(len(members))
        shared = np.searchsorted(-counts[by_count], -1)  # members of one set only add to no overlap
        ends = np.cumsum([len(s) for s in sets])
        paths = [np.sort(p[p < shared]) for p in np.split(place[where], ends[:-1])]
        keys = [p.astype(">u4").tobytes() for p in paths]
        #: Positions of the sets in the given list, in path order.
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.paths = [paths[i] for i in self.order]
        self.sizes = np.array([len(sets[i]) for i in self.order])
        self.n_shared = int(shared)
        self.root = self._grow()

    def _grow(self) -> _Node:
        top = _Node(0, len(self.paths), np.empty(0, dtype=np.int64), self.n_shared, 0)
        waiting = [(top, 0, len(self.paths), 0)]
        while waiting:
            parent, first, last, depth = waiting.pop()
            # Sets in path order with the same next member form a child.
            while first < last:
                path = self.paths[first]
                end = first + 1
                if len(path) > depth:
                    while end < last and self.paths[end][depth] == path[depth]:
                        end += 1
                    other = self.paths[end - 1]
                    n = min(len(path), len(other))
                    differ = np.flatnonzero(path[depth:n] != other[depth:n])
                    stop = depth + int(differ[0]) if len(differ) else n
                else:
                    stop = depth
                rest = max(len(p) for p in self.paths[first:end]) - stop
                node = _Node(first, end, path[depth:stop], rest, int(self.sizes[first:end].min()))
                parent.children.append(node)
                if end - first > 1:
                    waiting.append((node, first, end, stop))
                first = end
        return top

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect all sets which similarity connects.

        Two sets that are connected already are not compared any more.
        """
        group = np.arange(len(self.paths))
        found = []
        holds = np.zeros(self.n_shared + 1, dtype=bool)
        for x, path in enumerate(self.paths):
            if (group == group[0]).all():
                break
            holds[path] = True
            size = int(self.sizes[x])
            waiting = [(child, 0, len(path)) for child in self.root.children]
            while waiting:
                node, overlap, left = waiting.pop()
                if node.last <= x + 1 or (group[node.first : node.last] == group[x]).all():
                    continue
                here = int(np.count_nonzero(holds[node.label]))
                overlap, left = overlap + here, left - here
                if overlap + min(node.rest, left) < needed_overlap(size, node.smallest, percent):
                    continue
                if node.children:
                    waiting += [(child, overlap, left) for child in node.children]
                elif overlap >= needed_overlap(size, int(self.sizes[node.first]), percent):
                    found.append((self.order[x], self.order[node.first]))
                    group[group == group[node.first]] = group[x]
            holds[path] = False
        return found
