"""Input tables and their declared schemas. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "till_lines": """
        order_id bigint, shop_id bigint, order_date date, order_time string, item_name string, quantity int,
        item_price bigint, note string, uploaded_at timestamp_ntz""",
    "shops": "shop_id bigint, shop_name string, shop_kind string, location_id bigint, district_id bigint",
    "bucket_files": "file_id bigint, shop_id bigint, file_path string, file_text string",
    "weather_history": """
        reading_id bigint, location_id bigint, dt bigint, dt_iso string, timezone bigint, city_name string,
        lat double, lon double, temp double, visibility double, dew_point double, feels_like double,
        temp_min double, temp_max double, pressure double, sea_level double, grnd_level double, humidity bigint,
        wind_speed double, wind_deg bigint, wind_gust double, rain_1h double, rain_3h double, snow_1h double,
        snow_3h double, clouds_all bigint, weather_id bigint, weather_main string, weather_description string,
        weather_icon string""",
    "weather_forecasts": """
        location_id bigint, forecast_dt_unixtime bigint, forecast_dt_iso string, slice_dt_unixtime bigint,
        slice_dt_iso string, lat double, lon double, temperature double, dew_point double, pressure double,
        ground_pressure double, humidity double, clouds double, wind_speed double, wind_deg double, rain double,
        snow double, ice double, fr_rain double, convective double, snow_depth double, accumulated double,
        hours double, rate double, probability double""",
    "foot_traffic": "location_id bigint, time_of_measurement string, pedestrians_count bigint",
    "planner_estimates": """
        shop_id bigint, planner string, origin date, ds date, estimate_low double, estimate double,
        estimate_high double""",
    "imported_models": """
        model_id bigint, shop_id bigint, origin date, growth string, t_start date, t_days int, y_scale double,
        cap double, k double, m double, sigma double, changepoints array<struct<s: double, delta: double>>,
        waves array<struct<name: string, mode: string, period: double, n: int, a: double, b: double>>,
        regressors array<struct<name: string, mode: string, mu: double, std: double, beta: double>>""",
    "holidays": "ds date, holiday int, holiday_name string",
    "inflation": "ds date, inflation_rate double",
    "consumer_climate": "ds date, consumption_climate double",
    "unemployment": "district_id bigint, report_date string, unemp_district string, unemp_centre string",
}


class SchemaError(ValueError):
    """Raised when an input table is unreadable, or a declared column is missing or has the wrong type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table with its declared schema, so that no file is opened during query planning."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def validate_table_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Raise a single ``SchemaError`` listing all mismatches with the declared schemas. Extra columns are allowed."""
    mismatches = [
        mismatch
        for name in names
        for mismatch in _find_schema_mismatches(spark, data_dir, name)
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
    except AnalysisException as error:
        return [f"{name} is unreadable ({error.getCondition()})"]
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    return [
        f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
