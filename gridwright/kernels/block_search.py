"""Per-task kernel for the nearest-neighbour join: search one block of targets for a set of queries."""

import numpy as np
import pyarrow as pa

from gridwright.kernels.box_tree import LEAF_SIZE, build, search

QUERY_BATCH_SIZE = 1024

# Each row is either a candidate (target and near are set) or another block to search (block and reach are set).
RESULT_SCHEMA = pa.schema(
    [
        ("query", pa.int64()),
        ("x", pa.float64()),
        ("y", pa.float64()),
        ("target", pa.int64()),
        ("near", pa.float64()),
        ("block", pa.int32()),
        ("reach", pa.float64()),
    ]
)


def search_block(
    queries: pa.Table,
    targets: pa.Table,
    k: int,
    slack: float,
    directory: dict | None,
    stretch: float,
) -> pa.Table:
    """Return each query's candidate neighbours and, if ``directory`` is given, the other blocks to search."""
    results = [RESULT_SCHEMA.empty_table()]
    if queries.num_rows and targets.num_rows:
        target_ids = targets["target"].to_numpy()
        tree = build(
            _to_matrix(targets, "min_x", "min_y", "max_x", "max_y"),
            np.ones_like(target_ids),
            max(k, LEAF_SIZE),
        )
    for start in range(0, queries.num_rows, QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        points = _to_matrix(batch, "x", "y")
        radius = batch["reach"].to_numpy()
        if targets.num_rows:
            query_idx, target_idx, min_dist, radius = search(
                tree, points, k, radius, slack
            )
            results.append(
                _rows(batch, query_idx, target=target_ids[target_idx], near=min_dist)
            )
        if directory is not None:
            query_idx, entry_idx, _, radius = search(
                directory["tree"], points, k, radius / stretch, slack
            )
            block_ids = directory["blocks"][entry_idx]
            is_remote = block_ids != batch["block"].to_numpy()[query_idx]
            results.append(
                _rows(
                    batch,
                    query_idx[is_remote],
                    block=block_ids[is_remote],
                    reach=radius[query_idx[is_remote]],
                )
            )
    return pa.concat_tables(results)


def _to_matrix(table: pa.Table, *columns: str) -> np.ndarray:
    return np.vstack([table[name].to_numpy() for name in columns])


def _rows(queries: pa.Table, indices: np.ndarray, **values: np.ndarray) -> pa.Table:
    values |= {name: queries[name].to_numpy()[indices] for name in ("query", "x", "y")}
    return pa.table(
        [
            values.get(field.name, pa.nulls(len(indices), field.type))
            for field in RESULT_SCHEMA
        ],
        schema=RESULT_SCHEMA,
    )
