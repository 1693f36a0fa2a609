"""Jobs over raw inputs: station files, feed extracts, web payloads and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.numbers import pad_code
from sentinela.functions.text import (
    api_slug,
    canon_key,
    canon_name,
    client_slug,
    display_name,
    file_key,
    nfc,
    place_key,
    title_letter_runs,
    trim_ws,
)
from sentinela.functions.weeks import epi_week_start, iso_rule_sunday, monday_start, sunday_end, sunday_start
from sentinela.sources import feed, payloads, stations
from sentinela.sources.case_reports import unique_codes
from sentinela.sources.tables import read_table

# Allow-list of the case-record filter; entries match regardless of accents,
# case, spacing or underscores.
ALLOWED_CITIES = ("São Brás da Ventania Alta", "sao_bras_da_ventania_alta")


# --- station export files -------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_lines")


def load_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily readings per station with ten measures."""
    return stations.daily_readings(_lines(spark, data_dir))


def station_file_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separator, decimal mark, preamble, header position, date style and data
    line count of every station file."""
    return stations.dialects(_lines(spark, data_dir))


def station_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical measure name and field position of each header field."""
    return stations.header_mapping(stations.file_profiles(_lines(spark, data_dir), all_files=False))


def station_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable station content: files without header or measure, bad dates."""
    return stations.rejects(_lines(spark, data_dir))


def input_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather/case classification of input files by name, with a measure check."""
    return stations.discover_files(_lines(spark, data_dir))


def city_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather file's city from its name, resolved to a unique municipality."""
    files = _lines(spark, data_dir).select("file_name").distinct()
    named = files.withColumn(
        "city", title_letter_runs(F.array_join(stations.city_parts(F.col("file_name")), " "))
    )
    m = read_table(spark, data_dir, "municipalities")
    keys = (
        m.groupBy(place_key("name").alias("_key"))
        .agg(F.count("*").alias("_n"), F.min("city_id").alias("city_id"))
        .filter("_n = 1")
        .drop("_n")
    )
    return named.withColumn("_key", place_key(F.lower("city"))).join(keys, "_key", "left").select(
        "file_name", "city", "city_id"
    )


# --- web payloads -------------------------------------------------------------


def decode_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested day of every archive response."""
    return payloads.decode_weather_archive(read_table(spark, data_dir, "weather_payloads"))


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of current-weather polls."""
    return payloads.decode_observations(read_table(spark, data_dir, "weather_observations"))


def catalog_resource_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CSV case-series resources listed by catalog responses."""
    return payloads.select_csv_resources(payloads.catalog_resources(read_table(spark, data_dir, "catalog_responses")))


# --- feed extracts ------------------------------------------------------------


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "disease_feed")


def feed_disease_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed counts per municipality and week, one column per disease."""
    return feed.pivot_latest(_feed(spark, data_dir)).select(
        "geocode", "data_ini_se", "se", "dengue", "chikungunya", "zika", "total"
    )


def feed_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed weeks revised between fetches, with first and latest counts."""
    return feed.revisions(_feed(spark, data_dir))


def extraction_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts a fetch run should have delivered but did not."""
    return feed.grid_gaps(_feed(spark, data_dir))


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, period, municipalities and totals of the current extract."""
    p = feed.pivot_latest(_feed(spark, data_dir))
    return p.agg(
        F.count("*").alias("n_records"),
        F.min("data_ini_se").alias("first_week"),
        F.max("data_ini_se").alias("last_week"),
        F.array_sort(F.collect_set("geocode")).alias("geocodes"),
        F.sum("dengue").alias("dengue"),
        F.sum("chikungunya").alias("chikungunya"),
        F.sum("zika").alias("zika"),
        F.sum("total").alias("total"),
    )


# --- names, codes and weeks ---------------------------------------------------


def municipality_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accent-free keys of every municipality name."""
    m = read_table(spark, data_dir, "municipalities")
    return m.select(
        "city_id",
        "name",
        api_slug("name").alias("slug"),
        client_slug("name").alias("client_slug"),
        canon_name("name").alias("canon"),
        file_key("name").alias("file_key"),
    )


def display_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean display names of the city spellings in case records, with counts."""
    reports = read_table(spark, data_dir, "case_reports")
    g = reports.filter(F.col("municipality").isNotNull()).groupBy("municipality").agg(F.count("*").alias("n_rows"))
    return g.select("municipality", display_name("municipality", nfc(F.col("municipality"))).alias("display_name"), "n_rows")


def week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every onset date labelled with the three week conventions."""
    d = read_table(spark, data_dir, "case_reports").select("onset_date").filter("onset_date IS NOT NULL").distinct()
    return d.select(
        "onset_date",
        monday_start("onset_date").alias("monday_start"),
        sunday_end("onset_date").alias("sunday_end"),
        sunday_start("onset_date").alias("sunday_start"),
    )


def epi_week_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-start dates of reported (year, week) pairs by both calendars."""
    r = read_table(spark, data_dir, "case_reports").filter("epi_year IS NOT NULL AND epi_week IS NOT NULL")
    g = r.groupBy("epi_year", "epi_week").agg(F.count("*").alias("n_rows"))
    return g.select(
        "epi_year",
        "epi_week",
        iso_rule_sunday("epi_year", "epi_week").alias("iso_rule_date"),
        epi_week_start("epi_year", "epi_week").alias("epi_date"),
        "n_rows",
    )


def municipality_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered codes padded to seven digits and matched to the dimension."""
    r = read_table(spark, data_dir, "case_reports").filter("ibge_code IS NOT NULL")
    g = r.groupBy("ibge_code").agg(F.count("*").alias("n_rows")).withColumn("padded", pad_code(trim_ws("ibge_code")))
    m = unique_codes(read_table(spark, data_dir, "municipalities"), "padded")
    return g.join(m, "padded", "left").select("ibge_code", "padded", "city_id", "n_rows")


def slug_city_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text city requests resolved to stored names by slug, else passed through."""
    reqs = (
        read_table(spark, data_dir, "case_reports")
        .select(F.col("municipality").alias("request"))
        .filter("request IS NOT NULL")
        .distinct()
        .withColumn("slug", api_slug("request"))
    )
    m = read_table(spark, data_dir, "municipalities")
    by_slug = m.groupBy(api_slug("name").alias("slug")).agg(F.min("name").alias("_name"))
    return reqs.join(by_slug, "slug", "left").select(
        "request", "slug", F.coalesce("_name", "request").alias("resolved"), F.col("_name").isNotNull().alias("matched")
    )


def unknown_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-record city names with no exact match in the dimension."""
    r = read_table(spark, data_dir, "case_reports")
    g = r.groupBy("municipality").agg(F.count("*").alias("n_rows"))
    names = read_table(spark, data_dir, "municipalities").select(F.col("name").alias("municipality"))
    return g.join(names, "municipality", "left_anti")


def city_allow_list(spark: SparkSession, data_dir: str, allowed: tuple[str, ...] = ALLOWED_CITIES) -> DataFrame:
    """Case records of the allowed cities, unchanged (repeats and revisions kept)."""
    r = read_table(spark, data_dir, "case_reports")
    keys = [canon_key(F.lit(a)) for a in allowed]
    return r.filter(F.col("municipality").isNotNull() & canon_key("municipality").isin(*keys))
