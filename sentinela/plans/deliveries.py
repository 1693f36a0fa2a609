"""Jobs over hand-delivered CSV files: reading them line by line, and merging them into the stored weekly tables.

Files take effect in the order of their upload.  For every city and week one aggregation finds the last file that has it,
so loading files together gives the same table as loading them one after the other, and loading them again changes
nothing.  Files that cannot be read and lines that cannot be placed are written to tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.text import canon_key, place_key
from sentinela.functions.weeks import monday_start
from sentinela.operators.merge import coalesce_upsert, last_written, overwrite_upsert
from sentinela.sources import delivered
from sentinela.sources.case_reports import city_lookup, unique_names
from sentinela.sources.tables import read_table
from sentinela.storage import write_version

KEY = ["city_id", "date"]
#: What decides which of two files came later.
UPLOAD = ["uploaded_at", "file_id"]


def _rejected_files(layouts: DataFrame, table: str) -> None:
    write_version(layouts.filter("reason IS NOT NULL").select("file_id", "file_name", "reason"), table)


def placed_cases(files: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Lines of case files with ``city_id``, null where no municipality or several have the name."""
    lines = delivered.case_lines(delivered.case_layouts(files))
    _, by_name = city_lookup(municipalities)
    return lines.withColumn("_key", canon_key("city")).join(by_name, "_key", "left").select(
        "file_id", "line_no", F.col("_name_city").alias("city_id"), "date", "cases", "city"
    )


def placed_weather(files: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Lines of weather files with ``city_id``, null where no municipality or several have the name."""
    lines = delivered.weather_lines(delivered.weather_layouts(files))
    by_name = unique_names(municipalities, place_key("name"))
    return lines.withColumn("_key", place_key("city")).join(by_name, "_key", "left").select(
        "file_id", "line_no", F.col("_name_city").alias("city_id"), "date", *delivered.MEASURES
    )


def _known(lines: DataFrame) -> DataFrame:
    return lines.filter("city_id IS NOT NULL AND date IS NOT NULL")


def load_csv_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of the delivered case files; files without the needed columns are listed aside."""
    files = read_table(spark, data_dir, "csv_files")
    _rejected_files(delivered.case_layouts(files), "case_file_rejects")
    return _known(placed_cases(files, read_table(spark, data_dir, "municipalities"))).drop("city")


def load_csv_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of the delivered weather files; files without the needed columns are listed aside."""
    files = read_table(spark, data_dir, "csv_files")
    _rejected_files(delivered.weather_layouts(files), "weather_file_rejects")
    return _known(placed_weather(files, read_table(spark, data_dir, "municipalities")))


def delivered_case_weeks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each city and week, the sum of the lines of the last file that has any."""
    weekly = _known(lines).groupBy("file_id", "city_id", monday_start("date").alias("date")).agg(F.sum("cases").alias("cases"))
    last = last_written(weekly.join(files.select(*UPLOAD), "file_id"), KEY, ["cases"], UPLOAD)
    return last.withColumn("total_cases", F.col("cases"))


def delivered_weather_weeks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """For each city and week, each measure of the last file that has a value for it."""
    weekly = _known(lines).groupBy("file_id", "city_id", monday_start("date").alias("date")).agg(
        F.avg("temp").alias("temp"), F.sum("prec").alias("prec"), F.avg("umid").alias("umid")
    )
    return last_written(weekly.join(files.select(*UPLOAD), "file_id"), KEY, delivered.MEASURES, UPLOAD, skip_nulls=True)


def csv_cases_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered case files into the stored weekly cases, replacing the weeks that they hold."""
    files, munis = read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "municipalities")
    _rejected_files(delivered.case_layouts(files), "case_file_rejects")
    lines = write_version(placed_cases(files, munis), "delivered_case_lines")
    reason = F.when(F.col("date").isNull(), "no_date").when(F.col("city_id").isNull(), "unresolved_city")
    write_version(
        lines.withColumn("reason", reason).filter("reason IS NOT NULL").select("file_id", "line_no", "reason", "city"), "case_line_rejects"
    )
    stored = read_table(spark, data_dir, "weekly_cases")
    merged = overwrite_upsert(stored, delivered_case_weeks(files, lines), KEY, ["cases", "total_cases"])
    return write_version(merged, "weekly_cases")


def csv_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered weather files into the stored weekly weather without erasing known values."""
    files, munis = read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "municipalities")
    _rejected_files(delivered.weather_layouts(files), "weather_file_rejects")
    weeks = delivered_weather_weeks(files, placed_weather(files, munis))
    return write_version(coalesce_upsert(read_table(spark, data_dir, "weekly_weather"), weeks, KEY, delivered.MEASURES), "weekly_weather")
