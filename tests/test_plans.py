"""Test the shared query-planning utilities and the plan properties that matter at scale."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from gridwright.operators.components import connected_components
from gridwright.operators.joins import spatial_join
from gridwright.operators.zones import Geofences
from gridwright.plans.checkpoints import CHECKPOINT_DIR, shared_folder
from gridwright.plans.limits import BROADCAST_BYTES, TASK_ROWS, row_bytes
from gridwright.plans.ordering import keys_at_ranks, with_rank
from gridwright.plans.shaping import create_local_table
from gridwright.plans.skew import join_lookup, salt_hot_keys, salted_join
from gridwright.queries import inputs, joins, selections, trips
from tests.exact_geometry import components
from tests.helpers import plan_of, session_settings, collect_sorted_tuples


def fake_cluster_session(settings):
    """Return a minimal cluster session stub and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context), checkpoint_dirs


def test_cluster_requires_checkpoint_directory():
    session, checkpoint_dirs = fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared"})
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(fake_cluster_session({})[0])


def test_hot_key_is_salted_even_when_rows_are_identical(spark):
    df = spark.range(0, 60_000, 1, 40).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    lookup = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    with session_settings(spark, {TASK_ROWS: "2000", BROADCAST_BYTES: "0"}):
        salted_df, _, join_keys = salt_hot_keys(df, lookup, ["key"])
        assert (
            salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0] <= 6000
        )
        assert collect_sorted_tuples(
            join_lookup(df, lookup, ["key"])
        ) == collect_sorted_tuples(df.join(lookup, "key", "left"))


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left = spark.range(300).selectExpr("id AS a", "IF(id % 3 = 0, 0, id) AS key")
    right = spark.range(200).selectExpr("id AS b", "IF(id % 2 = 0, 0, id) AS key")
    with session_settings(spark, {TASK_ROWS: "20"}):
        assert collect_sorted_tuples(
            salted_join(left, right, ["key"])
        ) == collect_sorted_tuples(left.join(right, "key"))


def test_key_within_row_limit_is_salted_when_join_fanout_is_high(spark):
    df = spark.range(100_000).selectExpr("id", "0 AS key")
    left, _, join_keys = salt_hot_keys(df, df, ["key"])
    assert left.select(join_keys).distinct().count() >= 16


def test_salting_bounds_group_size_with_many_hot_keys(spark):
    df = spark.range(900_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id div 3 % 12000) AS key"
    )
    with session_settings(spark, {TASK_ROWS: "5"}):
        salted_df, _, join_keys = salt_hot_keys(
            df, df.select("key").limit(1), ["key"], split_right=False
        )
    assert salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0] < 25


def test_hot_key_broadcast_respects_size_limit(spark, monkeypatch):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, -1, id div 3 % 100) AS key")
    lookup = spark.range(-1, 50).selectExpr("id AS key", "id + 1 AS value")
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda table: broadcast_row_counts.append(table.count())
        or original_broadcast(table),
    )
    with session_settings(spark, {TASK_ROWS: "5", BROADCAST_BYTES: "320"}):
        salted_df, _, join_keys = salt_hot_keys(df, lookup, ["key"], split_right=False)
        assert salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0] < 25
        assert collect_sorted_tuples(
            join_lookup(df, lookup, ["key"])
        ) == collect_sorted_tuples(df.join(lookup, "key", "left"))
    assert set(broadcast_row_counts) == {10}


def test_keys_at_ranks_handles_ties_and_recursive_bucket_splits(spark, any_size):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0.5D, sin(id)) AS x", "id")
    sorted_rows = collect_sorted_tuples(df)
    ranks = [0, 1, 17_000, 29_999]
    assert keys_at_ranks(df, ["x", "id"], len(sorted_rows), ranks) == {
        rank: sorted_rows[rank] for rank in ranks
    }
    assert keys_at_ranks(df, ["x"], len(sorted_rows), ranks) == {
        rank: sorted_rows[rank][:1] for rank in ranks
    }


def test_row_size_includes_strings_and_nested_arrays(spark):
    values = [(None, None), ("x" * 5000, None), ("", [[1.0] * 400] * 2)]
    df = create_local_table(spark, values, "text string, nested array<array<double>>")
    [(empty_bytes,), (text_bytes,), (nested_bytes,)] = collect_sorted_tuples(
        df.select(row_bytes(df))
    )
    assert text_bytes - empty_bytes == 5000
    assert nested_bytes - empty_bytes >= 800 * 8


def test_ranks_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df, count = with_rank(spark.range(1000), [col("id") % 3, "id"])
    expected = sorted(range(1000), key=lambda n: (n % 3, n))
    assert (count, collect_sorted_tuples(ranked_df, "rank", "id")) == (
        1000,
        list(enumerate(expected)),
    )


def test_connected_components_of_long_chain_star_and_small_subgraphs(spark, any_size):
    rng = random.Random(1)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(4000, 4600)),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    rng.shuffle(edges)
    expected = components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(
        connected_components(create_local_table(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected.items())


def test_range_query_pushes_down_filters_and_prunes_columns(spark, data_root):
    plan = plan_of(selections.range_points_circle(spark, str(data_root / "sf0.001")))
    assert "GreaterThanOrEqual(x,-85.0)" in plan
    assert "user_data" not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            selections.range_boxes_contained,
            "GreaterThanOrEqual(x1,-90.01), GreaterThanOrEqual(x2,-90.01)",
        ),
        (
            selections.range_boxes_meeting,
            "Or(GreaterThanOrEqual(x1,-90.01),GreaterThanOrEqual(x2,-90.01))",
        ),
    ],
)
def test_window_filters_on_unordered_corners_are_pushed_down(
    spark, data_root, query, pushed
):
    assert pushed in plan_of(query(spark, str(data_root / "sf0.001")))


def test_knn_query_avoids_full_sort(spark, data_root):
    plan = plan_of(selections.knn_points(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("query", [trips.zone_daily_pickups, joins.county_point_counts])
def test_join_with_small_polygon_layer_does_not_shuffle_points(spark, data_root, query):
    plan = plan_of(query(spark, str(data_root / "sf0.001")))
    shuffle_keys = [
        line.split("hashpartitioning(")[1]
        for line in plan.splitlines()
        if "hashpartitioning(" in line
    ]
    assert all(keys.startswith(("zone_id", "county_id")) for keys in shuffle_keys)


def test_join_with_small_batch_does_not_shuffle_large_polygon_layer(spark, data_root):
    tables = str(data_root / "sf0.01")
    batch = inputs.query_points(spark, tables)
    districts = inputs.districts(spark, tables)
    with session_settings(spark, {BROADCAST_BYTES: "200000"}):
        pairs = Geofences(districts, "district_id").holding(batch)
    assert "hashpartitioning" not in plan_of(pairs)
    assert collect_sorted_tuples(pairs) == collect_sorted_tuples(
        spatial_join(batch, districts)
    )


def test_windows_over_size_limit_are_not_broadcast(spark, data_root):
    tables = str(data_root / "sf0.001")
    assert "SortMergeJoin" not in plan_of(joins.join_point_polygon(spark, tables))
    with session_settings(spark, {BROADCAST_BYTES: "0"}):
        assert "Broadcast" not in plan_of(joins.join_point_polygon(spark, tables))
