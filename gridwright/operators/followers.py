"""Spatiotemporal distance join that finds the time from each event to its first nearby follower.

Joining each event to all followers within the horizon is quadratic in the event density. For dense data,
the join runs in passes over increasingly long time spans. Most events match in an early pass, and the
rest only need the earliest followers per position in each shorter span.

Times and spans are in microseconds.
"""

import math
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    xxhash64,
)

from gridwright.functions.shapes import point_distance
from gridwright.geometry import Point
from gridwright.plans.checkpoints import materialize
from gridwright.plans.limits import task_rows
from gridwright.plans.skew import salt_hot_keys

# If the average event has more candidate followers than this, shorter spans are searched first.
DENSITY_THRESHOLD = 64
SPAN_RATIO = 32
RADII_PER_CELL = 8
SAMPLE_FRACTION = 1 / 16

_EVENT_COLUMNS = ("owner", "t", "x", "y")


def time_to_first_follower(
    events: DataFrame,
    followers: DataFrame,
    radius: float,
    horizon: timedelta,
    density_threshold: float = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return each distinct event with its row count (``copies``) and the seconds to its first follower (``wait``).

    Both inputs have the columns ``owner, time, x, y``. A follower matches if it has a different owner, is
    closer than ``radius`` and occurs at most ``horizon`` later. ``wait`` is null if there is no match.
    """
    limit = horizon // timedelta(microseconds=1)
    events = _in_microseconds(events)
    followers = _in_microseconds(followers)
    followers_per_event, max_bucket_events = _estimate_density(
        events, followers, radius, limit
    )
    *short_spans, full_span = _plan_time_spans(
        followers_per_event / density_threshold, limit
    )
    with_wait = partial(
        _with_min_wait,
        radius=radius,
        limit=limit,
        salted=max_bucket_events > task_rows(events.sparkSession),
    )

    unmatched = events.groupBy(*_EVENT_COLUMNS).agg(count("*").alias("copies"))
    results = []
    if short_spans:
        followers = materialize(_get_earliest_followers(followers, span=1))
    for span in short_spans:
        candidates = _replicate_to_buckets(followers, radius, span, reach_back=0)
        wait_times = materialize(with_wait(unmatched, candidates, span))
        results.append(wait_times.filter("wait IS NOT NULL"))
        unmatched = wait_times.filter("wait IS NULL").drop("wait")
        followers = materialize(_get_earliest_followers(followers, span))
    candidates = _replicate_to_buckets(followers, radius, full_span, reach_back=limit)
    results.append(with_wait(unmatched, candidates, full_span))

    time_sql = (
        "timestampadd(MICROSECOND, t, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS time"
    )
    return reduce(DataFrame.union, results).selectExpr(
        "owner", time_sql, "x", "y", "copies", "wait / 1E6 AS wait"
    )


def _in_microseconds(df: DataFrame) -> DataFrame:
    minutes_sql = "(unix_date(date(time)) * 24L + hour(time)) * 60 + minute(time)"
    micros_sql = (
        f"({minutes_sql}) * 60000000 + bigint(extract(SECOND FROM time) * 1000000) AS t"
    )
    return df.selectExpr("owner", micros_sql, "x", "y")


def _span_start(time_sql: str, span: int) -> Column:
    return expr(f"{time_sql} - pmod({time_sql}, {span}L)")


def _cell(coordinate: Column, radius: float) -> Column:
    return floor(coordinate / (RADII_PER_CELL * radius))


def _with_bucket(df: DataFrame, radius: float, span: int) -> DataFrame:
    """Add the join key ``_bucket``, a hash of the row's time span and grid cell."""
    cell = _cell(col("x"), radius), _cell(col("y"), radius)
    return df.withColumn("_bucket", xxhash64(_span_start("t", span), *cell))


def _estimate_density(
    events: DataFrame, followers: DataFrame, radius: float, limit: int
) -> tuple[float, float]:
    """Estimate from a sample the mean followers per event and the maximum event count, per cell and horizon."""
    sampled_events = events.sample(fraction=SAMPLE_FRACTION, seed=1).withColumn(
        "is_event", lit(True)
    )
    sampled_followers = followers.sample(
        fraction=SAMPLE_FRACTION, seed=1 << 32
    ).withColumn("is_event", lit(False))
    bucket_counts = (
        _with_bucket(sampled_events.union(sampled_followers), radius, max(limit, 1))
        .groupBy("_bucket")
        .agg(
            count_if("is_event").alias("events"),
            count_if(~col("is_event")).alias("followers"),
        )
    )
    mean_followers, max_events = bucket_counts.selectExpr(
        "try_divide(sum(double(events) * followers), sum(events))", "max(events)"
    ).first()
    return (mean_followers or 0) / SAMPLE_FRACTION, (max_events or 0) / SAMPLE_FRACTION


def _plan_time_spans(density_ratio: float, limit: int) -> list[int]:
    """Return nested time spans, from one short enough for the density threshold to one that covers the horizon."""
    steps = 0
    while density_ratio > SPAN_RATIO**steps and SPAN_RATIO ** (steps + 1) <= limit:
        steps += 1
    min_span = max(math.ceil(limit / SPAN_RATIO**steps), 1)
    return [min_span * SPAN_RATIO**step for step in range(steps + 1)]


def _get_earliest_followers(followers: DataFrame, span: int) -> DataFrame:
    """Return the earliest follower of each of the first two owners per position and span.

    Two are enough because an event before the span can only exclude its own owner.
    """
    earliest_per_owner = followers.groupBy(
        "x", "y", _span_start("t", span).alias("_span"), "owner"
    ).agg(F.min("t").alias("t"))
    row_number = F.row_number().over(
        Window.partitionBy("_span", "x", "y").orderBy("t", "owner")
    )
    return (
        earliest_per_owner.withColumn("_nth", row_number)
        .filter("_nth <= 2")
        .select(*_EVENT_COLUMNS)
    )


def _replicate_to_buckets(
    followers: DataFrame, radius: float, span: int, reach_back: int
) -> DataFrame:
    """Replicate each follower to every bucket that could hold a matching event, prefixing its columns with ``f_``."""
    replicated = followers.select(
        *(col(name).alias(f"f_{name}") for name in _EVENT_COLUMNS)
    )
    for axis in "xy":
        min_cell, max_cell = (
            _cell(col(f"f_{axis}") + offset, radius) for offset in (-radius, radius)
        )
        replicated = replicated.withColumn(
            f"_c{axis}", explode(sequence(min_cell, max_cell))
        )
    span_starts = sequence(
        _span_start(f"f_t - {reach_back}L", span), _span_start("f_t", span), lit(span)
    )
    return replicated.withColumn("_span", explode(span_starts)).withColumn(
        "_bucket", xxhash64("_span", "_cx", "_cy")
    )


def _with_min_wait(
    waiting: DataFrame,
    offered: DataFrame,
    span: int,
    radius: float,
    limit: int,
    salted: bool,
) -> DataFrame:
    """Add ``wait`` to each event in ``waiting``: the minimum delay to a matching follower in ``offered``."""
    bucketed, join_keys = _with_bucket(waiting, radius, span), ["_bucket"]
    if salted:
        bucketed, offered, join_keys = salt_hot_keys(
            bucketed, offered, join_keys, split_right=False
        )
    offered = offered.withColumnsRenamed({name: f"f{name}" for name in join_keys})
    delay = col("f_t") - col("t")
    join_conditions = [
        *(col(name) == col(f"f{name}") for name in join_keys),
        delay.between(0, limit),
        col("owner") != col("f_owner"),
        point_distance(Point.columns(), Point.columns("f_")) < radius,
    ]
    # Including the join key in the grouping preserves the join's partitioning, so the pairs are never shuffled.
    pairs = bucketed.join(offered.hint("merge"), join_conditions, "left")
    return (
        pairs.groupBy(*bucketed.columns)
        .agg(F.min(delay).alias("wait"))
        .drop(*join_keys)
    )
