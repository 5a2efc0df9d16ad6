"""A hierarchy of square grids covering the plane, where cells at level L have side length ``2**L``.

Each shape is assigned to a level where it covers at most 3x3 cells, so large and small windows
have the same maximum replication factor.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from gridwright.operators.profiles import SMALLEST_SIZE_CLASS, Profile

# Each level's cells are 2**4 times as wide as those of the level below.
LEVEL_STEP = 4
# A finer level is only worthwhile if this fraction of every layer's shapes fits well within it or a lower level.
MIN_LEVEL_FRACTION = 0.1
# Above this size, replicating a row to another cell costs more than the comparisons saved by smaller cells.
HEAVY_ROW_BYTES = 200

_INDEX_BITS = 26


class LevelAssignment(NamedTuple):
    """A level, its largest size class, and an upper bound on its shapes' bytes after replication in one grid."""

    level: int
    largest_exponent: int
    n_bytes: int


class CellGrid(NamedTuple):
    """One of a level's two grids, for either its windows or its objects.

    Separate grids prevent shapes promoted from finer levels from being joined to each other.
    """

    level: int
    hosts_windows: bool

    @property
    def number(self) -> int:
        return 2 * (self.level - SMALLEST_SIZE_CLASS) + self.hosts_windows


@dataclass(frozen=True)
class Ladder:
    """The grid levels in use, spaced ``LEVEL_STEP`` apart from ``anchor`` and no lower than ``finest``.

    A level holds shapes of up to ``2**overhang`` times its cell size.
    """

    anchor: int
    overhang: int
    finest: int = SMALLEST_SIZE_CLASS

    @classmethod
    def fitted_to(cls, profiles: Sequence[Profile]) -> "Ladder":
        """Choose levels so that the anchor holds shapes of up to four times the coarser layer's median size."""
        profiles = [profile for profile in profiles if profile.n_rows]
        median_exponent = max(
            (profile.exponent_at(0.5) for profile in profiles), default=0
        )
        overhang = (
            0
            if any(
                profile.n_bytes > HEAVY_ROW_BYTES * profile.n_rows
                for profile in profiles
            )
            else 1
        )
        ladder = cls(median_exponent + 2 - overhang, overhang)
        finest_levels = (
            ladder.level_of(profile.exponent_at(MIN_LEVEL_FRACTION) + 2)
            for profile in profiles
        )
        return replace(ladder, finest=max(finest_levels, default=ladder.anchor))

    def level_of(self, exponent: int) -> int:
        """Return the finest level that can hold shapes of the given size class."""
        steps_from_anchor = math.ceil(
            (exponent - self.overhang - self.anchor) / LEVEL_STEP
        )
        return max(self.anchor + LEVEL_STEP * steps_from_anchor, self.finest)

    def homes(self, profile: Profile) -> list[LevelAssignment]:
        """Return the levels that a layer's shapes are assigned to, from finest to coarsest."""
        bytes_by_level = Counter()
        for exponent, _, n_bytes in profile.size_classes:
            level = self.level_of(exponent)
            cells_per_axis = 2 if exponent <= level else 3
            bytes_by_level[level] += n_bytes * cells_per_axis**2
        return [
            LevelAssignment(level, level + self.overhang, bytes_by_level[level])
            for level in sorted(bytes_by_level) or [self.finest]
        ]


def grids_sql(grids: Sequence[CellGrid]) -> str:
    """Return SQL for a constant array of each grid's number (``_grid``) and cells per unit (``_scale``)."""
    structs = (
        f"named_struct('_grid', {grid.number}L, '_scale', {2.0**-grid.level}D)"
        for grid in grids
    )
    return f"array({', '.join(structs)})"


def cell_index(coordinate: str) -> str:
    """Return SQL for a coordinate's cell index along one axis of the current row's grid."""
    return f"floor({coordinate} * _scale)"


def cell_key(column_index: str, row_index: str) -> str:
    """Return SQL that packs the current row's grid number and the cell indices into a single join key.

    Spark sorts and looks up one number much faster than three. Cells that are millions of cells apart
    may collide; the bounds comparison removes the resulting false matches.
    """
    mask = (1 << _INDEX_BITS) - 1
    return f"(shiftleft(shiftleft(_grid, {_INDEX_BITS}) | ({column_index} & {mask}), {_INDEX_BITS}) | ({row_index} & {mask}))"
