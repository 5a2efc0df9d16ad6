"""Streaming geofencing: match incoming points to the areas that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from gridwright.operators.zones import Geofences
from gridwright.sources.batch_tables import AppendTable
from gridwright.streaming.feeds import run_batches


def geofence_points(
    points: DataFrame,
    id_column: str,
    geofences: Geofences,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Append one row per point to ``output_dir/answers`` with its ID, ``n_areas`` and ascending ``area_ids``."""
    schema = f"{id_column} bigint, n_areas int, area_ids array<bigint>"
    results = AppendTable(points.sparkSession, f"{output_dir}/answers", schema)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        results.commit(
            batch_label,
            geofences.memberships(batch_df, id_column, "area_ids").withColumn(
                "n_areas", size("area_ids")
            ),
        )

    run_batches(points, output_dir, process_batch, interval)
    return results.read()
