"""An indexable skip list over the units of a text, based on Pugh, "A Skip List Cookbook" (1990).

The bottom level has one node per unit. Each higher level keeps a random subset of the nodes below it. Every link
stores two widths, the number of units and the number of code points it spans, so searching for a unit's rank also
yields its code point offset.
"""

from typing import NamedTuple

import numpy as np

# On average, one in this many nodes is promoted to the next level.
_NODES_PER_LINK = 16


class SkipListLevel(NamedTuple):
    """One skip list level, holding each node's forward link widths and its index in the level below."""

    unit_widths: np.ndarray
    code_point_widths: np.ndarray
    below: np.ndarray | None


class SkipList:
    """A skip list built from unit lengths in code points. ``rng`` affects only the structure, never query results."""

    def __init__(self, unit_lengths: np.ndarray, rng: np.random.Generator):
        self.n_units = len(unit_lengths)
        self.lanes = [
            SkipListLevel(np.broadcast_to(1, self.n_units), unit_lengths, None)
        ]
        while len(self.lanes[-1].unit_widths) > _NODES_PER_LINK:
            self.lanes.append(_build_upper_level(self.lanes[-1], rng))

    def code_points_before(self, rank: int) -> int:
        """Return the total number of code points in the first ``rank`` units."""
        if not 0 <= rank <= self.n_units:
            raise IndexError(f"Rank {rank} is not within {self.n_units} units.")
        node = units = code_points = 0
        for level in reversed(self.lanes):
            while units < rank and units + level.unit_widths[node] <= rank:
                units += level.unit_widths[node]
                code_points += level.code_point_widths[node]
                node += 1
            if units == rank:
                break
            node = level.below[node]
        return int(code_points)


def _build_upper_level(level: SkipListLevel, rng: np.random.Generator) -> SkipListLevel:
    is_promoted = (
        rng.integers(_NODES_PER_LINK, size=len(level.unit_widths), dtype=np.uint8) == 0
    )
    is_promoted[0] = True
    nodes = np.flatnonzero(is_promoted)
    return SkipListLevel(
        np.add.reduceat(level.unit_widths, nodes),
        np.add.reduceat(level.code_point_widths, nodes),
        nodes,
    )
