"""Forecast event counts per cell, date and time slot.

Demand is the product of three factors: the cell's mean level, global seasonality by weekday and slot,
and a cell-specific adjustment by slot and day type (weekday or weekend). The adjustment is shrunk
towards 1 for cells with few events. One-off surges are capped first, since they will not recur.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    to_date,
    weekday,
)

from gridwright.hotspots.cube import grid_cell_columns
from gridwright.plans.checkpoints import materialize
from gridwright.sources.files import read_latest, write_table

HOURS_PER_SLOT = 6
SLOTS = 24 // HOURS_PER_SLOT
# Pseudo-count, in events, for the prior that a cell follows the global seasonality.
PRIOR_EVENTS = 8.0
# A count is a surge if it exceeds this multiple of the median plus this many Poisson standard deviations.
SURGE_FACTOR, SURGE_DEVIATIONS = 1.5, 4

_CELL_KEY = ("cx", "cy")
_DEMAND_KEY = (*_CELL_KEY, "date", "slot")
_SEASONAL_KEY = (*_CELL_KEY, "weekend", "slot")


def count_demand(events: DataFrame, cells_per_unit: int) -> DataFrame:
    """Count events per ``cx, cy, date, slot`` as ``actual``."""
    time_columns = to_date("time").alias("date"), expr(
        f"int(hour(time) div {HOURS_PER_SLOT}) AS slot"
    )
    return events.groupBy(*grid_cell_columns(cells_per_unit), *time_columns).agg(
        count("*").alias("actual")
    )


def with_actual(df: DataFrame, demand: DataFrame) -> DataFrame:
    """Add the ``actual`` event count for each cell, date and slot, defaulting to 0."""
    return df.join(demand, list(_DEMAND_KEY), "left").fillna(0, ["actual"])


@dataclass(frozen=True)
class DemandModel:
    """Multiplicative seasonal demand model.

    ``rates`` holds the ``predicted`` events per ``cx, cy, weekday, slot`` and the cell's mean as a ``baseline``.
    """

    rates: DataFrame

    @classmethod
    def fit(cls, demand: DataFrame, start_date: date, end_date: date) -> "DemandModel":
        """Fit on the inclusive date range, which must cover at least a week. Other dates are ignored."""
        if end_date - start_date < timedelta(days=6):
            raise ValueError("the training period must cover at least one week")
        history = materialize(_build_history(demand, start_date, end_date))

        # Small enough to broadcast: one row per weekday and slot.
        seasonality = history.groupBy("weekday", "slot").agg(
            _smoothed_ratio(F.sum("usual"), F.sum("level")).alias("rhythm")
        )
        expected = history.join(broadcast(seasonality), ["weekday", "slot"]).selectExpr(
            "*", "level * rhythm AS expected"
        )
        seasonal_window = Window.partitionBy(*_SEASONAL_KEY)
        adjustment = _smoothed_ratio(
            F.sum("usual").over(seasonal_window),
            F.sum("expected").over(seasonal_window),
        )
        rates = (
            expected.withColumn("predicted", col("expected") * adjustment)
            .groupBy(*_CELL_KEY, "weekday", "slot")
            .agg(
                F.round(F.max("predicted"), 6).alias("predicted"),
                F.max("baseline").alias("baseline"),
            )
        )
        return cls(rates)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DemandModel":
        return cls(read_latest(spark, folder, "demand_model"))

    def save(self, folder: str) -> None:
        write_table(self.rates, folder, "demand_model")

    def forecast(self, start_date: date, end_date: date) -> DataFrame:
        """Return ``predicted`` and ``baseline`` for every known cell, slot and date in the inclusive range."""
        daily_rates = self.rates.withColumn(
            "date", _explode_date_range(start_date, end_date)
        )
        return daily_rates.filter("weekday(date) = weekday").select(
            *_DEMAND_KEY, "predicted", "baseline"
        )


def _build_history(demand: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build a zero-filled history with every date and slot for each observed cell.

    ``usual`` is the count with surges capped, ``level`` is its mean per cell, and ``baseline`` is the uncapped mean.
    """
    observed = demand.filter(col("date").between(start_date, end_date))
    calendar = (
        observed.select(*_CELL_KEY)
        .distinct()
        .withColumn("date", _explode_date_range(start_date, end_date))
        .withColumn("slot", expr(f"explode(sequence(0, {SLOTS - 1}))"))
        .withColumns({"weekday": weekday("date"), "weekend": weekday("date") >= 5})
    )
    median = F.median("actual").over(Window.partitionBy(*_SEASONAL_KEY))
    cell_window = Window.partitionBy(*_CELL_KEY)
    return (
        with_actual(calendar, observed)
        .repartition(*_CELL_KEY)
        .withColumn(
            "usual",
            least(
                "actual", SURGE_FACTOR * median + SURGE_DEVIATIONS * sqrt(median + 1)
            ),
        )
        .withColumns(
            {
                "level": avg("usual").over(cell_window),
                "baseline": avg("actual").over(cell_window),
            }
        )
    )


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date)))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    """Return ``observed / expected`` with additive smoothing, which shrinks it towards 1 for low counts."""
    return (observed + PRIOR_EVENTS) / (expected + PRIOR_EVENTS)
