"""Daily weather-station export files, delivered one row per text line.

A file is one station-year: an optional ``Key: value`` preamble, a header line
starting ``Data Medicao``, then one line per day, possibly followed by a blank
line and a free-text footer.  Files are ``;``-separated with decimal commas, or
``,``-separated with decimal points and quoted headers.

Each file's layout (header position, separator, measure positions) comes from
an aggregation over header lines only, so it is one small row per file; data
lines are joined to it (a broadcast once Spark measures it) without shuffling
the lines.  Copied lines are removed after parsing, where the rows are keyed by
(station, date).  Fields are split by a regular expression that honors quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import lenient_double
from sentinela.functions.text import trim_ws

HEADER_START = "Data Medicao"

# Canonical measure names and the header text that identifies each, in matching
# order: dew point is tested before the temperatures so it never binds to one.
HEADER_NEEDLES = [
    ("date", "DATA MEDICAO"),
    ("precipitation", "PRECIPITACAO TOTAL"),
    ("pressure", "PRESSAO ATMOSFERICA"),
    ("dew_point", "PONTO DE ORVALHO"),
    ("temp_max", "TEMPERATURA MAXIMA"),
    ("temp_mean", "TEMPERATURA MEDIA"),
    ("temp_min", "TEMPERATURA MINIMA"),
    ("humidity_mean", "UMIDADE RELATIVA DO AR, MEDIA"),
    ("humidity_min", "UMIDADE RELATIVA DO AR, MINIMA"),
    ("wind_gust", "RAJADA MAXIMA"),
    ("wind_speed", "VELOCIDADE MEDIA"),
]
MEASURES = [m for m, _ in HEADER_NEEDLES if m != "date"]

# File-name keywords of the backfill's input selection.
WEATHER_NAME_WORDS = ("weather", "inmet", "meteo", "clima", "tempo", "teofilo", "diamantina")
CASE_NAME_WORDS = ("sinan", "caso", "arbovir")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a CSV line on its separator, honoring double quotes, into an array of
    as many strings as it has fields; quotes around a field are removed."""
    # A separator outside quotes has an even number of quotes behind it.
    outside = F.concat(separator, F.lit(r'(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    unquoted = F.transform(
        F.split(line, outside),
        lambda f: F.when(f.rlike(r'(?s)^".*"$'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, separator))


def count_outside_quotes(text: Column, ch: str) -> Column:
    outside = F.regexp_replace(text, r'"[^"]*"', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(ch), F.lit("")))


def parse_day(text: Column) -> Column:
    """A date written YYYY-MM-DD or DD/MM/YYYY; anything else gives null."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    )


def day_style(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-"), "iso").otherwise("day_first")


def _is_header(line: Column) -> Column:
    return F.regexp_replace(line, '"', "").startswith(HEADER_START)


def file_profiles(lines: DataFrame, all_files: bool = True) -> DataFrame:
    """Per file: header line number and text, separator and decimal mark.

    Columns: file_name, header_line_no, header, separator, decimal_comma.  Only
    header lines are aggregated (one or a few per file); with ``all_files`` the
    files without a header are added with nulls.
    """
    hdr = (
        lines.filter(_is_header(F.col("line")))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_line_no"), F.min_by("line", "line_no").alias("header"))
    )
    if all_files:
        hdr = lines.select("file_name").distinct().join(hdr, "file_name", "left")
    header = F.col("header")
    semi = count_outside_quotes(header, ";")
    comma = count_outside_quotes(header, ",")
    separator = F.when(header.isNotNull(), F.when(semi > comma, ";").otherwise(","))
    return hdr.select(
        "file_name",
        "header_line_no",
        "header",
        separator.alias("separator"),
        (separator == ";").alias("decimal_comma"),
    )


def _measure_of(name: Column) -> Column:
    u = F.upper(name)
    expr = F.lit(None).cast("string")
    for measure, needle in reversed(HEADER_NEEDLES):
        expr = F.when(u.contains(needle), measure).otherwise(expr)
    return expr


def header_mapping(profiles: DataFrame) -> DataFrame:
    """One row per (file_name, measure) present in the file's header, with the
    1-based field position and the cleaned header text."""
    fields = profiles.filter("header IS NOT NULL").select(
        "file_name", F.posexplode(split_fields(F.col("header"), F.col("separator"))).alias("_pos", "_raw")
    )
    cleaned = F.replace(F.regexp_replace(trim_ws(F.col("_raw")), '"', ""), F.lit("Â°C"), F.lit("°C"))
    named = fields.select("file_name", (F.col("_pos") + 1).alias("position"), trim_ws(cleaned).alias("header"))
    named = named.filter(F.col("header").isNotNull() & (F.col("header") != ""))
    mapped = named.withColumn("measure", _measure_of(F.col("header"))).filter(F.col("measure").isNotNull())
    first = Window.partitionBy("file_name", "measure").orderBy("position")
    return (
        mapped.withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .select("file_name", "measure", F.col("position").cast("int").alias("position"), "header")
    )


def file_layouts(profiles: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per file with a header: separator, decimal mark, header line and the field
    position of every measure (``pos_<measure>``, null when absent), plus
    ``n_measures``, the count of measures besides the date."""
    positions = (
        mapping.groupBy("file_name")
        .pivot("measure", [m for m, _ in HEADER_NEEDLES])
        .agg(F.min("position"))
    )
    for m, _ in HEADER_NEEDLES:
        positions = positions.withColumnRenamed(m, f"pos_{m}")
    n_measures = sum((F.col(f"pos_{m}").isNotNull().cast("int") for m in MEASURES), F.lit(0))
    return (
        profiles.filter("header IS NOT NULL")
        .join(positions, "file_name", "left")
        .withColumn("n_measures", F.coalesce(n_measures, F.lit(0)))
    )


def _data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Non-empty lines after each file's header, with their split fields and date."""
    body = lines.join(layouts, "file_name").filter(
        (F.col("line_no") > F.col("header_line_no")) & (trim_ws("line") != "")
    )
    fields = split_fields(F.col("line"), F.col("separator"))
    return body.withColumn("_fields", fields).withColumn("_day_text", F.col("_fields")[0]).withColumn(
        "_day", parse_day(F.col("_day_text"))
    )


def station_of(file_name: Column) -> Column:
    """The third '_'-separated part of a file name (null when there is none)."""
    return F.try_element_at(F.split(file_name, "_"), F.lit(3))


def city_parts(file_name: Column) -> Column:
    parts = F.split(file_name, "_")
    return F.slice(parts, 4, F.greatest(F.size(parts) - 4, F.lit(0)))


def daily_readings(lines: DataFrame) -> DataFrame:
    """Typed daily readings, one row per (station, date); repeated days keep the
    first file in name order.  Files without a header or without any measure
    give no readings.

    Columns: station, city, date, the ten measures, file_name.
    """
    profiles = file_profiles(lines, all_files=False)
    # Files whose header names no measure are quarantined, not loaded.
    layouts = file_layouts(profiles, header_mapping(profiles)).filter("n_measures > 0")
    data = _data_lines(lines, layouts).filter(F.col("_day").isNotNull())
    values = [
        lenient_double(F.try_element_at(F.col("_fields"), F.col(f"pos_{m}")), F.col("decimal_comma")).alias(m)
        for m in MEASURES
    ]
    readings = data.select(
        station_of(F.col("file_name")).alias("station"),
        F.array_join(city_parts(F.col("file_name")), " ").alias("city"),
        F.col("_day").alias("date"),
        *values,
        "file_name",
        "line_no",
    )
    # Copied lines and repeated files collapse here: the first file in name order
    # (then the first line) wins each (station, date).
    first_file = Window.partitionBy("station", "date").orderBy("file_name", "line_no")
    return (
        readings.withColumn("_rn", F.row_number().over(first_file)).filter("_rn = 1").drop("_rn", "line_no")
    )


def dialects(lines: DataFrame) -> DataFrame:
    """Per file: header_line_no, separator, decimal_comma, preamble_lines,
    data_lines and date_style ('iso', 'day_first' or 'mixed')."""
    profiles = file_profiles(lines)
    data = _data_lines(lines, profiles.filter("header IS NOT NULL")).filter(F.col("_day").isNotNull())
    counts = data.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("data_lines"),
        F.collect_set(day_style(F.col("_day_text"))).alias("_styles"),
    )
    style = F.when(F.size("_styles") == 1, F.col("_styles")[0]).when(F.size("_styles") > 1, "mixed")
    return profiles.join(counts, "file_name", "left").select(
        "file_name",
        "header_line_no",
        "separator",
        "decimal_comma",
        (F.col("header_line_no") - 1).alias("preamble_lines"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.when(F.col("data_lines") > 0, style).alias("date_style"),
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Unreadable content: files without a header ('no_header') or without any
    measure ('no_measure'), and data lines whose date fails ('bad_date')."""
    profiles = file_profiles(lines)
    layouts = file_layouts(profiles, header_mapping(profiles))
    no_header = profiles.filter("header IS NULL").select(
        "file_name", F.lit(None).cast("bigint").alias("line_no"), F.lit("no_header").alias("reason"),
        F.lit(None).cast("string").alias("line"),
    )
    no_measure = layouts.filter("n_measures = 0").select(
        "file_name", F.lit(None).cast("bigint").alias("line_no"), F.lit("no_measure").alias("reason"),
        F.lit(None).cast("string").alias("line"),
    )
    bad = (
        _data_lines(lines, layouts.filter("n_measures > 0"))
        .filter(F.col("_day").isNull())
        .select("file_name", "line_no", F.lit("bad_date").alias("reason"), "line")
        .dropDuplicates(["file_name", "line_no"])
    )
    return no_header.unionByName(no_measure).unionByName(bad)


def _name_has_any(name: Column, words: tuple[str, ...]) -> Column:
    low = F.lower(name)
    return F.greatest(*[low.contains(w) for w in words]) if len(words) > 1 else low.contains(words[0])


def discover_files(lines: DataFrame) -> DataFrame:
    """Classify files by name as weather or case inputs, and flag whether the
    file's header names any measure."""
    profiles = file_profiles(lines)
    layouts = file_layouts(profiles, header_mapping(profiles)).select("file_name", "n_measures")
    return profiles.join(layouts, "file_name", "left").select(
        "file_name",
        _name_has_any(F.col("file_name"), WEATHER_NAME_WORDS).alias("is_weather"),
        _name_has_any(F.col("file_name"), CASE_NAME_WORDS).alias("is_cases"),
        (F.coalesce("n_measures", F.lit(0)) > 0).alias("has_measure"),
    )
