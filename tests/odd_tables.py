"""Synthetic test variants of the standard tables: empty, or with edge-case rows and heavy skew."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from gridwright.sources.catalog import SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "received_ts",
    "file_name",
    "line_text",
    "layer",
    "file_format",
    "field_offset",
}
_EDGE_CASE_TIMESTAMPS = [
    datetime(2015, 3, 8, 2, 30),
    datetime(2014, 12, 31, 23, 59, 59, 999999),
    datetime(2015, 2, 1),
]


def write_empty(source, target):
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return target


def write_odd(source, target):
    """Write skewed copies of the tables with nulls, non-finite numbers and other edge cases injected.

    In each table that scales with the dataset, about a third of the rows duplicate one row under different IDs.
    """
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        id_column, *columns = table.column_names
        rows = table.to_pylist()
        hot_values = {column: rows[len(rows) // 2][column] for column in columns}
        for row in rows[1:]:
            if name not in ("counties", "taxi_zones") and rng.random() < 1 / 3:
                row.update(hot_values)
            for column in sorted(set(columns) - _NON_NULLABLE_COLUMNS):
                if rng.random() < 0.03:
                    row[column] = _edge_case_value(row[column], rng)
        if name == "postal_boxes":
            rows_by_id = {row[id_column]: row for row in rows}
            rows = [
                row for row in rows_by_id.values() for _ in range(rng.randint(1, 3))
            ]
        if name == "taxi_trips":
            rows += [dict(row, trip_id=rows[0][id_column]) for row in rows[::5]] + rows[
                ::7
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target / f"{name}.parquet",
            row_group_size=200,
        )
    return target


def _edge_case_value(value, rng):
    if isinstance(value, float):
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -0.0])
    if isinstance(value, datetime):
        return rng.choice([None, *_EDGE_CASE_TIMESTAMPS])
    if isinstance(value, list) and value and value[0]:
        return rng.choice(
            [None, [], [*value, None], [[value[0][0], None, *value[0][1:]]]]
        )
    return None
