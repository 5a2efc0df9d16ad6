"""Bounding-box intersection join, implemented as an equi-join on grid cells. All spatial joins build on it.

Each shape is assigned by size to a level of a hierarchical grid (see ``ladder``). A pair is joined at the
level of the larger shape and emitted only in the cell containing the lower left corner of their
intersection. This reference point method yields every pair exactly once, without a deduplication shuffle
(Dittrich and Seeger, ICDE 2000).

Levels are chosen in one pass over the shapes' sizes. A side within the broadcast limit is broadcast in
full. Otherwise only the levels holding most of the shapes are shuffled, with hot cells salted, and the
few large shapes are broadcast so that they add nothing to the shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from gridwright.functions.sql_text import SqlBox
from gridwright.geometry import BOUNDS, infer_shape_kind, shape_columns
from gridwright.operators.ladder import (
    CellGrid,
    LevelAssignment,
    Ladder,
    cell_index,
    cell_key,
    grids_sql,
)
from gridwright.operators.profiles import Profile, profile_layers
from gridwright.plans.limits import broadcast_bytes
from gridwright.plans.skew import salt_hot_keys, salted_join

WINDOW = "w_"
OBJECT_BOUNDS = SqlBox.columns()
WINDOW_BOUNDS = SqlBox.columns(WINDOW)
SHARED_BOUNDS = OBJECT_BOUNDS.shared_with(WINDOW_BOUNDS)

Refiner = Callable[[DataFrame], DataFrame]


class JoinProfile(NamedTuple):
    """Size statistics for both sides of a join. Points need no profile, but are never broadcast without one."""

    windows: Profile
    objects: Profile | None = None

    @classmethod
    def measure(cls, objects: DataFrame, windows: DataFrame) -> "JoinProfile":
        if infer_shape_kind(objects) == "points":
            return cls(*profile_layers(windows))
        if objects is windows:
            [profile] = profile_layers(windows)
            return cls(profile, profile)
        return cls(*profile_layers(windows, objects))


def window_column_aliases(
    objects: DataFrame, windows: DataFrame, on: Sequence[str]
) -> dict[str, str]:
    """Return prefixed aliases for the windows' shape columns and any non-key columns shared with ``objects``."""
    reserved_names = {*objects.columns, *shape_columns(windows)} - set(on)
    return {name: WINDOW + name for name in windows.columns if name in reserved_names}


def bounds_join(
    objects: DataFrame,
    windows: DataFrame,
    on: Sequence[str] = (),
    refine: Refiner | None = None,
    profile: JoinProfile | None = None,
) -> DataFrame:
    """Join objects to windows where their bounding boxes intersect or touch and the ``on`` keys match.

    The result has the columns of both layers, aliased by ``window_column_aliases``. ``refine`` is applied
    directly after each underlying join, to avoid copying a large window column for every pair.
    Pass a ``profile`` to reuse the statistics of layers that are joined more than once.
    """
    profile = profile or JoinProfile.measure(objects, windows)
    has_extent = infer_shape_kind(objects) != "points"
    hierarchy = Ladder.fitted_to(profile if has_extent else [profile.windows])
    prefixed = windows.withColumnsRenamed(window_column_aliases(objects, windows, on))
    right = _Side(
        prefixed, WINDOW_BOUNDS, hierarchy.homes(profile.windows), is_window=True
    )
    if has_extent:
        left = _Side(objects, OBJECT_BOUNDS, hierarchy.homes(profile.objects))
    else:
        left = _Side(
            objects,
            SqlBox.of(objects),
            [],
            point_bytes=profile.objects and profile.objects.n_bytes,
        )

    columns = [
        f"`{name}`" for name in dict.fromkeys([*objects.columns, *prefixed.columns])
    ]
    parts = _split_join(left, right, broadcast_bytes(objects.sparkSession))
    joined = [part.join(on).selectExpr(*columns) for part in parts]
    return reduce(DataFrame.union, map(refine, joined) if refine else joined)


def points_outside(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the points that are neither inside nor on the boundary of any box, without enumerating pairs.

    Runs one anti-join per grid level, largest boxes first. An anti-join stops at a point's first match,
    and the remaining points are shuffled only for levels that are too large to broadcast.
    """
    [profile] = profile_layers(boxes)
    assignments = Ladder.fitted_to([profile]).homes(profile)
    windows = _Side(
        boxes.select(*BOUNDS).toDF(*WINDOW_BOUNDS),
        WINDOW_BOUNDS,
        assignments,
        is_window=True,
    )
    unmatched = points.select("x", "y", struct("*").alias("point"))
    for assignment in reversed(assignments):
        point_side = _Side(unmatched, SqlBox.of(unmatched), [])
        box_side = windows.only([assignment])
        left, right, keys = (
            point_side.in_cells(box_side),
            box_side.in_cells(point_side),
            ["_cell"],
        )
        can_broadcast = box_side.fits(point_side, broadcast_bytes(points.sparkSession))
        if not can_broadcast:
            left, right, keys = salt_hot_keys(left, right, keys, split_right=False)
        right = right.withColumnsRenamed({key: WINDOW + key for key in keys}).hint(
            "broadcast" if can_broadcast else "merge"
        )
        condition = " AND ".join(
            [*(f"{key} = {WINDOW}{key}" for key in keys), WINDOW_BOUNDS.holds("x", "y")]
        )
        unmatched = left.join(right, expr(condition), "left_anti").select(
            *unmatched.columns
        )
    return unmatched.select("point.*")


@dataclass(frozen=True)
class _Side:
    """One join input. Points have no level assignments (``homes``) and are joined at the other side's levels."""

    rows: DataFrame
    bounds: SqlBox
    homes: list[LevelAssignment]
    is_window: bool = False
    point_bytes: int | None = None

    def fits(self, other: "_Side", limit: int) -> bool:
        """Return whether this side fits the broadcast limit once replicated for the join with ``other``."""
        if not self.homes:
            return (
                self.point_bytes is not None
                and self.point_bytes * len(other.homes) <= limit
            )
        return (
            sum(
                assignment.n_bytes * len(self._grids(assignment, other))
                for assignment in self.homes
            )
            <= limit
        )

    def split(self, other: "_Side", limit: int) -> tuple["_Side", "_Side | None"]:
        """Split into the bulk of the shapes and as many of the coarsest levels as fit the broadcast limit."""
        for split_index in range(1, len(self.homes)):
            large = self.only(self.homes[split_index:])
            if large.fits(other, limit):
                return self.only(self.homes[:split_index]), large
        return self, None

    def only(self, assignments: list[LevelAssignment]) -> "_Side":
        return replace(
            self,
            rows=self.rows.filter(self._by_home(lambda a: str(a in assignments))),
            homes=assignments,
        )

    def in_cells(self, other: "_Side") -> DataFrame:
        """Explode each shape into one row per ``_cell`` in which it can match the other side.

        ``_starts`` is a bitmask: 1 marks the shape's leftmost column of cells and 2 marks its bottom row.
        """
        if not self.homes:
            grids = grids_sql(
                [
                    CellGrid(assignment.level, hosts_windows=True)
                    for assignment in other.homes
                ]
            )
            key = expr(cell_key(cell_index("x"), cell_index("y")))
            return (
                self.rows.selectExpr("*", f"inline({grids})")
                .withColumn("_cell", key)
                .drop("_grid", "_scale")
            )
        grids = self._by_home(
            lambda assignment: grids_sql(self._grids(assignment, other))
        )
        cells = SqlBox(*map(cell_index, self.bounds))
        start_flags = f"IF(_cx = {cells.min_x}, 1, 0) | IF(_cy = {cells.min_y}, 2, 0)"
        return (
            self.rows.selectExpr("*", f"inline({grids})")
            .selectExpr("*", f"explode(sequence({cells.min_x}, {cells.max_x})) AS _cx")
            .selectExpr("*", f"explode(sequence({cells.min_y}, {cells.max_y})) AS _cy")
            .selectExpr(
                "*", f"{cell_key('_cx', '_cy')} AS _cell", f"{start_flags} AS _starts"
            )
            .drop("_grid", "_scale", "_cx", "_cy")
        )

    def _grids(self, assignment: LevelAssignment, other: "_Side") -> list[CellGrid]:
        """Return the grids in which shapes with this level assignment are joined to the other side."""
        levels = [
            other_assignment.level for other_assignment in other.homes or [assignment]
        ]
        pairs = [
            (level, assignment.level) if self.is_window else (assignment.level, level)
            for level in levels
        ]
        return sorted(
            {
                CellGrid(max(obj_level, win_level), win_level >= obj_level)
                for obj_level, win_level in pairs
            }
        )

    def _by_home(self, to_sql: Callable[[LevelAssignment], str]) -> str:
        """Build a SQL expression that selects a value based on each shape's assigned level."""
        *finer, coarsest = self.homes
        size = self.bounds.longer_side
        cases = " ".join(
            f"WHEN {size} <= pow(2, {level.largest_exponent}) THEN {to_sql(level)}"
            for level in finer
        )
        return (
            f"CASE {cases} ELSE {to_sql(coarsest)} END" if finer else to_sql(coarsest)
        )


class _JoinPart(NamedTuple):
    """A join between subsets of the objects and windows. ``small`` is the side to broadcast, if either fits."""

    left: _Side
    right: _Side
    small: _Side | None

    def join(self, on: Sequence[str]) -> DataFrame:
        left, right, broadcast_side = self
        keys = ["_cell", *on]
        left_cells = left.in_cells(right)
        right_cells = right.in_cells(left).withColumnRenamed("_starts", "_w_starts")
        if broadcast_side is right:
            pairs = left_cells.join(broadcast(right_cells), keys)
        elif broadcast_side is left:
            pairs = broadcast(left_cells).join(right_cells, keys)
        else:
            pairs = salted_join(left_cells, right_cells, keys)
        pairs = pairs.filter(left.bounds.meets(right.bounds))
        # Deduplicate by keeping only the cell where the intersection starts. That cell is in the first
        # column of either shape and in the first row of either shape.
        return pairs.filter("(_starts | _w_starts) = 3") if left.homes else pairs


def _split_join(left: _Side, right: _Side, limit: int) -> list[_JoinPart]:
    """Split the join into broadcast and shuffle parts so that every pair belongs to exactly one."""
    if right.fits(left, limit):
        return [_JoinPart(left, right, right)]
    if left.fits(right, limit):
        return [_JoinPart(left, right, left)]
    right_bulk, right_large = right.split(left, limit)
    left_bulk, left_large = left.split(right_bulk, limit)
    parts = [
        _JoinPart(
            left_bulk,
            right_bulk,
            right_bulk if right_bulk.fits(left_bulk, limit) else None,
        ),
        _JoinPart(left, right_large, right_large),
        _JoinPart(left_large, right_bulk, left_large),
    ]
    return [part for part in parts if part.left and part.right]
