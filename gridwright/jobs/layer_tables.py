"""Jobs that validate or partition a layer and write the result as tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridwright.operators.layers import validate_polygons
from gridwright.operators.tagging import Grid
from gridwright.sources.files import write_table


def validation_job(polygons: DataFrame, output_dir: str) -> DataFrame:
    """Check all ``rings`` in one pass, writing ``output/polygons/verdict=clean`` and ``.../verdict=quarantine``."""
    validated = validate_polygons(polygons).withColumn(
        "verdict", expr("IF(status = 'ok', 'clean', 'quarantine')")
    )
    return write_table(validated, output_dir, "polygons", split_by=["verdict"])


def tagging_job(
    layer: DataFrame, grid: DataFrame, output_dir: str, table_name: str = "tagged"
) -> DataFrame:
    """Write a layer partitioned by grid cell. The grid may come from another layer. Large cells span multiple files."""
    return write_table(
        Grid(grid).tag(layer).hint("rebalance", "grid_id"),
        output_dir,
        table_name,
        split_by=["grid_id"],
    )
