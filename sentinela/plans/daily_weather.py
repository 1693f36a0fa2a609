"""The raw daily weather table: one row per municipality and day, filled from all weather sources in order of trust."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.text import canon_key
from sentinela.functions.weeks import utc_date
from sentinela.operators.merge import last_written
from sentinela.plans.deliveries import UPLOAD, placed_weather
from sentinela.plans.features import station_cities
from sentinela.sources.case_reports import unique_names
from sentinela.sources.payloads import decode_observations, decode_weather_archive
from sentinela.sources.tables import read_table
from sentinela.storage import write_version

DAY = ["city_id", "date"]
MEASURES = {"temp": "tmed", "prec": "prcp", "umid": "umid"}
#: The most trusted source first.
SOURCES = ("station", "csv", "archive", "current")


def _observed(polls: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Daily means of the current-weather polls; an observation polled more than once counts once."""
    observed = decode_observations(polls).filter("observed_at IS NOT NULL").withColumn("_key", canon_key(F.regexp_replace("city", ",BR$", "")))
    placed = observed.join(unique_names(municipalities, canon_key("name")), "_key").withColumnRenamed("_name_city", "city_id")
    first = Window.partitionBy("city_id", "observed_at").orderBy("poll_id")
    return (
        placed.withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .groupBy("city_id", utc_date("observed_at").alias("date"))
        .agg(F.avg("temp").alias("temp"), F.lit(None).cast("double").alias("prec"), F.avg("humidity").alias("umid"))
    )


def raw_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw daily weather table.  Each measure comes from the first source that has a value, and says which."""
    table = lambda name: read_table(spark, data_dir, name)
    files, munis = table("csv_files"), table("municipalities")
    lines = placed_weather(files, munis).filter("city_id IS NOT NULL AND date IS NOT NULL")
    archive = decode_weather_archive(table("weather_payloads"), keep=("requested_at",)).filter("date IS NOT NULL")
    daily = {
        "station": station_cities(spark, data_dir).groupBy(*DAY).agg(
            F.avg("temp_mean").alias("temp"), F.avg("precipitation").alias("prec"), F.avg("humidity_mean").alias("umid")
        ),
        "csv": last_written(lines.join(files.select(*UPLOAD), "file_id"), DAY, list(MEASURES), [*UPLOAD, "line_no"], skip_nulls=True),
        "archive": last_written(archive, DAY, list(MEASURES), ["requested_at", "request_id"], skip_nulls=True),
        "current": _observed(table("weather_observations"), munis),
    }
    rows = None
    for rank, source in enumerate(SOURCES):
        some = daily[source].select(*DAY, F.lit(rank).alias("rank"), F.lit(source).alias("source"), *MEASURES)
        rows = some if rows is None else rows.unionByName(some)
    first = lambda m: F.min(F.when(F.col(m).isNotNull(), F.struct("rank", "source", F.col(m).alias("value")))).alias(m)
    chosen = rows.filter(F.coalesce(*MEASURES).isNotNull()).groupBy(*DAY).agg(*map(first, MEASURES))
    return write_version(
        chosen.select(
            *DAY, *[F.col(m)["value"].alias(out) for m, out in MEASURES.items()],
            *[F.col(m)["source"].alias(f"{out}_source") for m, out in MEASURES.items()],
        ),
        "raw_weather",
    )
