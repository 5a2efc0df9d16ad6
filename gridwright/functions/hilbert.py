"""Hilbert curve indexing, a sort order that largely preserves spatial locality."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, greatest, least, lit

from gridwright.functions.numbers import constant_array
from gridwright.geometry import Box, get_centre

ORDER = 15
MAX_INDEX = (1 << ORDER) - 1

# Hilbert values are computed five levels at a time using the state transition table built below.
_LEVELS_PER_STEP = 5
_STEP_SIDE = 1 << _LEVELS_PER_STEP
_STEP_CELLS = _STEP_SIDE * _STEP_SIDE
_TRANSPOSED, _MIRRORED = 1, 2


def with_hilbert_value(
    layer: DataFrame, extent: Box, output_col: str = "h"
) -> DataFrame:
    """Add the Hilbert value of each shape's centre. The curve covers ``extent`` from lower left to lower right."""
    centre = get_centre(layer)
    transitions = constant_array(_build_transition_table(), "bigint")
    df = layer.withColumns(
        {
            "_gx": _lattice_index(centre.x, extent.min_x, extent.max_x),
            "_gy": _lattice_index(centre.y, extent.min_y, extent.max_y),
        }
    )
    shifts = range(ORDER - _LEVELS_PER_STEP, -1, -_LEVELS_PER_STEP)
    state_offset = "0"
    for shift in shifts:
        cell_x, cell_y = (
            f"(shiftright({index}, {shift}) % {_STEP_SIDE})" for index in ("_gx", "_gy")
        )
        df = df.withColumn(
            f"_step{shift}",
            transitions[
                expr(f"int({state_offset} + {cell_x} * {_STEP_SIDE} + {cell_y})")
            ],
        )
        state_offset = f"(_step{shift} - _step{shift} % {_STEP_CELLS})"
    hilbert_value = " + ".join(
        f"shiftleft(_step{shift} % {_STEP_CELLS}, {2 * shift})" for shift in shifts
    )
    return df.withColumn(output_col, expr(hilbert_value)).drop(
        "_gx", "_gy", *(f"_step{shift}" for shift in shifts)
    )


def _lattice_index(value: Column, low: float, high: float) -> Column:
    if high == low:
        return lit(0).cast("bigint")
    return least(
        greatest(floor((value - low) * MAX_INDEX / (high - low)), lit(0)),
        lit(MAX_INDEX),
    )


@cache
def _build_transition_table() -> list[int]:
    """Map each curve state and cell of a 32x32 block to: next state * 1024 + Hilbert value within the block."""
    return [
        _compute_transition(state, x, y)
        for state in range(4)
        for x in range(_STEP_SIDE)
        for y in range(_STEP_SIDE)
    ]


def _compute_transition(state: int, x: int, y: int) -> int:
    # Map each quadrant to its traversal order and the state bits to toggle on entering it.
    quadrants = {
        (0, 0): (0, _TRANSPOSED),
        (0, 1): (1, 0),
        (1, 1): (2, 0),
        (1, 0): (3, _TRANSPOSED | _MIRRORED),
    }
    hilbert_value = 0
    for level in reversed(range(_LEVELS_PER_STEP)):
        quadrant = tuple(
            (index >> level & 1) ^ bool(state & _MIRRORED) for index in (x, y)
        )
        visit_order, toggle_mask = quadrants[
            quadrant[::-1] if state & _TRANSPOSED else quadrant
        ]
        hilbert_value, state = 4 * hilbert_value + visit_order, state ^ toggle_mask
    return state * _STEP_CELLS + hilbert_value
