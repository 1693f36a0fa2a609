"""Declared schemas of the input and stored tables, and typed readers.

Tables are read with an explicit schema, never inferred, so a drifting file
fails loudly instead of silently changing types.  Every reader takes the folder
holding ``<name>.parquet`` as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "municipalities": _schema(
        ("city_id", LongType()), ("name", StringType()), ("ibge_code", StringType()),
        ("state", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ),
    "data_sources": _schema(("source_id", LongType()), ("name", StringType()), ("meta", StringType())),
    "case_reports": _schema(
        ("report_id", LongType()), ("municipality", StringType()), ("ibge_code", StringType()),
        ("disease", StringType()), ("onset_date", DateType()), ("epi_year", IntegerType()),
        ("epi_week", IntegerType()), ("cases", LongType()), ("source_id", LongType()),
        ("ingested_at", TimestampType()),
    ),
    "disease_feed": _schema(
        ("geocode", StringType()), ("disease", StringType()), ("year", IntegerType()),
        ("data_ini_se", DateType()), ("se", IntegerType()), ("casos", LongType()),
        ("casos_est", DoubleType()), ("fetched_at", TimestampType()),
    ),
    "station_lines": _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType())),
    "weather_payloads": _schema(
        ("request_id", LongType()), ("city_id", LongType()), ("requested_at", TimestampType()),
        ("start_date", DateType()), ("end_date", DateType()), ("payload", StringType()),
    ),
    "weather_observations": _schema(
        ("poll_id", LongType()), ("city", StringType()), ("polled_at", TimestampType()), ("payload", StringType()),
    ),
    "catalog_responses": _schema(
        ("response_id", LongType()), ("query", StringType()), ("fetched_at", TimestampType()), ("body", StringType()),
    ),
    "weekly_cases": _schema(
        ("city_id", LongType()), ("date", DateType()), ("cases", LongType()), ("total_cases", LongType()),
    ),
    "weekly_weather": _schema(
        ("city_id", LongType()), ("date", DateType()), ("temp", DoubleType()), ("prec", DoubleType()),
        ("umid", DoubleType()),
    ),
    "weekly_climate": _schema(
        ("city_id", LongType()), ("date", DateType()), ("precipitation", DoubleType()), ("pressure", DoubleType()),
        ("dew_point", DoubleType()), ("temp_max", DoubleType()), ("temp_mean", DoubleType()), ("temp_min", DoubleType()),
        ("humidity_mean", DoubleType()), ("humidity_min", DoubleType()), ("wind_gust", DoubleType()), ("wind_speed", DoubleType()),
    ),
    "csv_files": _schema(
        ("file_id", LongType()), ("file_name", StringType()), ("uploaded_at", TimestampType()), ("content", StringType()),
    ),
}

# Output tables written by the jobs.
RAW_CASES = _schema(
    ("city_id", LongType()), ("date", DateType()), ("dengue", LongType()), ("zika", LongType()),
    ("chik", LongType()), ("other", LongType()), ("total_cases", LongType()), ("source_id", LongType()),
    ("ingested_at", TimestampType()),
)
FORECASTS = _schema(
    ("city_id", LongType()), ("run_at", TimestampType()), ("model_name", StringType()), ("horizon", IntegerType()),
    ("start_date", DateType()), ("yhat", ArrayType(DoubleType())), ("lower", ArrayType(DoubleType())),
    ("upper", ArrayType(DoubleType())), ("metrics", MapType(StringType(), DoubleType())),
)
CLIMATE = _schema(
    ("source", StringType()), ("date", DateType()), ("precipitation", DoubleType()), ("pressure", DoubleType()),
    ("temperature_max", DoubleType()), ("temperature_mean", DoubleType()), ("temperature_min", DoubleType()),
    ("humidity_mean", DoubleType()), ("humidity_min", DoubleType()), ("wind_speed", DoubleType()),
)
# Weeks in the logs of the streaming jobs.
CASE_WEEK_SUMS = _schema(("city_id", LongType()), ("date", DateType()), ("cases", LongType()), ("n_records", LongType()))
FEED_WEEKS = _schema(
    ("geocode", StringType()), ("data_ini_se", DateType()), ("se", IntegerType()), ("dengue", LongType()),
    ("chikungunya", LongType()), ("zika", LongType()),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
