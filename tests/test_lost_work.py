"""Test that results stay correct when shuffle output is lost mid-run, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from gridwright.plans.limits import BROADCAST_BYTES, TASK_ROWS
from gridwright.queries import grids, grids_sql, joins, joins_sql, updates, updates_sql
from tests.helpers import assert_same_rows, session_settings, sql_rows


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, with exponential backoff so that every job can finish."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()

    def drop_shuffle_output():
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor(executor_id)
            delay_seconds *= 1.2

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (joins.window_point_counts, joins_sql.POINTS_PER_WINDOW),
        (joins.knn_join_points, joins_sql.FIVE_NEAREST_POINTS),
        (grids.grid_str, grids_sql.PACKED_CELLS),
        (updates.cell_counts_merge, updates_sql.CURRENT_CELL_COUNTS),
    ],
    ids=["salted join", "nearest neighbours", "global ranks", "merged table"],
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, data_root, query, statement
):
    tables = data_root / "sf0.001"
    with session_settings(
        spark, {BROADCAST_BYTES: "0", TASK_ROWS: "40"}
    ), losing_shuffle_output(spark):
        rows = query(spark, str(tables)).collect()
    assert_same_rows(rows, sql_rows(tables, statement))
