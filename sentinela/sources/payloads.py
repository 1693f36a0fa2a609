"""JSON payloads already fetched from web services, decoded with ``from_json``.

* daily weather-archive responses (parallel arrays per day),
* current-weather polls (one observation each),
* open-data catalog search responses (packages with resources).

All decoding is JVM-side; payloads are never parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_SCHEMA = (
    "struct<daily: struct<time: array<string>, temperature_2m_mean: array<double>, "
    "precipitation_sum: array<double>, relative_humidity_2m_mean: array<double>>>"
)
OBSERVATION_SCHEMA = "struct<dt: bigint, main: struct<temp: double, humidity: double>, rain: map<string, double>>"
CATALOG_SCHEMA = (
    "struct<success: boolean, result: struct<results: array<struct<"
    "resources: array<struct<format: string, name: string, url: string>>>>>>"
)

# Whole words, ignoring case, that mark a case-series resource by its name.
RESOURCE_NAME_WORDS = ("semana", "municipio", "município", "se", "serie", "série")
CSV_FORMATS = ("csv", "text/csv")


def decode_weather_archive(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per requested day of each archive response: request_id, city_id,
    date, temp, prec, umid (plus the ``keep`` columns).  A missing array or null
    element nulls that value only; error bodies and empty ``time`` arrays give
    no rows."""
    daily = F.from_json("payload", ARCHIVE_SCHEMA)["daily"]
    exploded = payloads.select("request_id", "city_id", *keep, daily.alias("_d")).select(
        "request_id", "city_id", *keep, "_d", F.posexplode("_d.time").alias("_i", "_t")
    )

    def at(field: str):
        return F.try_element_at(F.col(f"_d.{field}"), (F.col("_i") + 1).cast("int"))

    return exploded.select(
        "request_id",
        "city_id",
        *keep,
        F.try_to_date("_t", "yyyy-MM-dd").alias("date"),
        at("temperature_2m_mean").alias("temp"),
        at("precipitation_sum").alias("prec"),
        at("relative_humidity_2m_mean").alias("umid"),
    )


def decode_observations(polls: DataFrame) -> DataFrame:
    """Observation rows of current-weather polls: poll_id, city, polled_at,
    observed_at (from epoch seconds ``dt``), temp, humidity and rain_1h (0 when
    absent).  Error bodies without ``main`` are dropped; repeats are kept."""
    p = F.from_json("payload", OBSERVATION_SCHEMA)
    return (
        polls.select("poll_id", "city", "polled_at", p.alias("_p"))
        .filter(F.col("_p.main").isNotNull())
        .select(
            "poll_id",
            "city",
            "polled_at",
            F.timestamp_seconds(F.col("_p.dt")).alias("observed_at"),
            F.col("_p.main.temp").alias("temp"),
            F.col("_p.main.humidity").cast("double").alias("humidity"),
            F.coalesce(F.try_element_at(F.col("_p.rain"), F.lit("1h")), F.lit(0.0)).alias("rain_1h"),
        )
    )


def catalog_resources(responses: DataFrame) -> DataFrame:
    """Every resource of every package in successful catalog responses:
    response_id, format, name, url."""
    b = F.from_json("body", CATALOG_SCHEMA)
    packages = (
        responses.select("response_id", b.alias("_b"))
        .filter(F.col("_b.success") == F.lit(True))
        .select("response_id", F.explode("_b.result.results").alias("_pkg"))
    )
    return packages.select("response_id", F.explode("_pkg.resources").alias("_r")).select(
        "response_id", F.col("_r.format").alias("format"), F.col("_r.name").alias("name"), F.col("_r.url").alias("url")
    )


def select_csv_resources(resources: DataFrame) -> DataFrame:
    """Distinct downloadable CSV case-series resources: url, name, format (the
    smallest among kept occurrences) and n_responses listing the url."""
    words = "|".join(RESOURCE_NAME_WORDS)
    word_hit = F.col("name").rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})")
    url = F.trim("url")
    kept = resources.filter(
        F.lower(F.trim("format")).isin(*CSV_FORMATS) & (url != "") & word_hit
    ).withColumn("url", url)
    return kept.groupBy("url").agg(
        F.min("name").alias("name"),
        F.min("format").alias("format"),
        F.count_distinct("response_id").alias("n_responses"),
    )
