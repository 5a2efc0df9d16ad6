"""Spatial joins for windows with many duplicates.

Duplicates of a window near duplicates of an object would be compared pairwise even when they do not
match. These windows are therefore deduplicated first, and only the matches are joined back to the duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from gridwright.geometry import BOUNDS, shape_columns
from gridwright.operators.cell_join import (
    JoinProfile,
    Refiner,
    bounds_join,
    window_column_aliases,
)
from gridwright.operators.profiles import Profile, profile_layers
from gridwright.plans.checkpoints import materialize
from gridwright.plans.skew import LookupTable, salted_join

DUPLICATE_THRESHOLD = 32


def match_shapes(
    objects: DataFrame,
    windows: DataFrame,
    refiner: Refiner | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Run a duplicate-aware ``bounds_join``. ``refiner`` must depend only on the two geometries."""
    profile = JoinProfile.measure(objects, windows)
    return PreparedWindows(windows, profile.windows, on).match(
        objects, refiner, profile.objects
    )


class PreparedWindows:
    """Profiled windows, reusable across joins. Heavily duplicated ones are split off if the profile indicates any."""

    def __init__(self, windows: DataFrame, profile: Profile, on: Sequence[str] = ()):
        self._ordinary = windows
        self._profile = profile
        self._on = on
        self._repeats = None
        if profile.mean_copies > DUPLICATE_THRESHOLD:
            geometry_columns = [
                name
                for name in (*shape_columns(windows), "edge_index")
                if name in windows.columns
            ]
            hashed = windows.withColumn("_shape_hash", xxhash64(*geometry_columns))
            counts = hashed.groupBy("_shape_hash").count()
            hot_keys = LookupTable(
                counts.filter(col("count") > DUPLICATE_THRESHOLD), ["_shape_hash"]
            )
            self._ordinary = hot_keys.attach_to(hashed, "left_anti").drop("_shape_hash")
            self._repeats = _DuplicateShapes(
                hot_keys.attach_to(hashed, "left_semi"), geometry_columns, on
            )

    def match(
        self,
        objects: DataFrame,
        refiner: Refiner | None,
        object_profile: Profile | None = None,
    ) -> DataFrame:
        """Return the pairs accepted by ``refiner``. ``object_profile`` is required for non-point objects."""
        pairs = bounds_join(
            objects,
            self._ordinary,
            self._on,
            refiner,
            JoinProfile(self._profile, object_profile),
        )
        return (
            pairs.unionByName(self._repeats.match(objects, refiner, object_profile))
            if self._repeats
            else pairs
        )


class _DuplicateShapes:
    """Rows with duplicate shapes, plus one representative row per distinct shape."""

    def __init__(
        self, duplicates: DataFrame, geometry_columns: Sequence[str], on: Sequence[str]
    ):
        self._copies = duplicates.drop("edge_index")
        self._on = on
        deduped = duplicates.select(
            *on, *geometry_columns, "_shape_hash"
        ).dropDuplicates([*on, *BOUNDS, "_shape_hash"])
        self._stand_ins = materialize(deduped)
        [self._profile] = profile_layers(self._stand_ins)

    def match(
        self,
        objects: DataFrame,
        refiner: Refiner | None,
        object_profile: Profile | None,
    ) -> DataFrame:
        profile = JoinProfile(self._profile, object_profile)
        matches = materialize(
            bounds_join(objects, self._stand_ins, self._on, refiner, profile)
        )
        duplicates = self._copies.withColumnsRenamed(
            window_column_aliases(objects, self._copies, self._on)
        )
        join_keys = [name for name in duplicates.columns if name in matches.columns]
        return salted_join(matches, duplicates, join_keys).drop("_shape_hash")
