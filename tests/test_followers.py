"""Test the spatiotemporal join against a brute-force reference implementation."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from gridwright.operators.followers import time_to_first_follower
from gridwright.plans.shaping import create_local_table
from tests.helpers import assert_same_rows

SCHEMA = "owner bigint, time timestamp_ntz, x double, y double"
# Shortly before a daylight saving time gap in the session time zone.
START = datetime(2015, 3, 8, 1, 50)
HORIZON = timedelta(seconds=300)


def random_events(seed, count):
    """Generate events with low-cardinality fields so ties are common; about a third share one position."""
    rng, events = random.Random(seed), []
    for _ in range(count):
        time = START + timedelta(seconds=rng.choice([0.25, 5, 30]) * rng.randint(0, 60))
        random_position = rng.randint(-24, 24) / 2, rng.randint(-2, 2) / 2
        events.append(
            (
                rng.randint(0, 2),
                time,
                *((0, 0) if rng.random() < 1 / 3 else random_position),
            )
        )
    return events


def min_wait_seconds(event, followers):
    owner, time, *position = event
    delays = [
        other_time - time
        for other_owner, other_time, *other_position in followers
        if other_owner != owner and math.dist(position, other_position) < 1
    ]
    return min(
        (delay.total_seconds() for delay in delays if timedelta(0) <= delay <= HORIZON),
        default=None,
    )


@pytest.mark.parametrize("crowded", [10_000, 0.5], ids=["one span", "several spans"])
def test_wait_times_match_brute_force(spark, any_size, crowded):
    events = random_events(1, 500)
    followers = random_events(2, 700)
    expected = [
        (*event, count, min_wait_seconds(event, followers))
        for event, count in Counter(events).items()
    ]
    input_dfs = create_local_table(spark, events, SCHEMA), create_local_table(
        spark, followers, SCHEMA
    )
    assert_same_rows(
        time_to_first_follower(*input_dfs, 1, HORIZON, crowded).collect(), expected
    )


def test_coincident_events_avoid_pairwise_comparison(spark):
    events = spark.range(200_000).selectExpr(
        "id AS owner", "TIMESTAMP_NTZ '2015-01-01' AS time", "0D AS x", "0D AS y"
    )
    assert (
        time_to_first_follower(events, events, 1, HORIZON).filter("wait = 0").count()
        == 200_000
    )
