"""Shop revenue during wet spells (contiguous intervals of rain or snow)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import to_cents, to_euros
from tillcast.functions.sql import aggregate
from tillcast.operators.intervals import (
    HOUR,
    flag_by_intervals,
    join_intervals,
    merge_intervals,
)
from tillcast.operators.weather import PRECIPITATION, get_precipitation_intervals
from tillcast.plans.features import join_shop_locations
from tillcast.plans.revenue import hourly_revenue
from tillcast.settings import LOCATION, SHOP_KEYS
from tillcast.sources.tables import load_table


def wet_spell_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales hours and revenue per shop and rain or snow spell at its location, omitting spells without sales.

    Overlapping or adjacent intervals are merged into one spell, with no length limit. Sleet counts under both labels.
    """
    intervals = get_precipitation_intervals(
        load_table(spark, data_dir, "weather_history")
    )
    spells = merge_intervals(intervals, [*LOCATION, "label"], HOUR)
    spell_sales = join_intervals(
        join_shop_locations(hourly_revenue(spark, data_dir), data_dir),
        spells,
        LOCATION,
        block_days=1,
    )
    interval_cols = ("first_ds AS first_hour", "last_ds AS last_hour", "n_intervals")
    spell_keys = (
        "label",
        *interval_cols,
        "timestampdiff(HOUR, first_ds, last_ds) + 1 AS n_hours",
    )
    total_revenue = to_euros(f"sum({to_cents('y')})")
    return aggregate(
        spell_sales,
        [*SHOP_KEYS, *LOCATION, *spell_keys],
        n_sales_hours="count(*)",
        revenue=total_revenue,
    )


def wet_hour_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's hourly revenue with the 0/1 features ``in_rain``, ``in_snow`` and ``is_wet``.

    The flags reflect both the hour's own reading and the three-hour totals reported by later readings.
    """
    intervals = get_precipitation_intervals(
        load_table(spark, data_dir, "weather_history")
    )
    flags = {f"in_{label}": [label] for label in PRECIPITATION} | {
        "is_wet": PRECIPITATION
    }
    hourly_sales = join_shop_locations(hourly_revenue(spark, data_dir), data_dir)
    return flag_by_intervals(
        hourly_sales, intervals, LOCATION, flags, HOUR, block_days=1
    ).select(*SHOP_KEYS, "ds", "y", *flags)
