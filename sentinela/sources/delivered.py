"""Delivered CSV files of weekly cases or daily weather, one row per file, in any header style.

A file is told by its first line: the separator, and which column holds what.  Whole files are exploded into numbered
lines with their layout, so parsing runs in one pass; the rules that depend on a whole file (how its dates are written,
whether its total column is filled, whether it names any city) are taken over the lines of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import lenient_double
from sentinela.functions.text import trim_ws
from sentinela.sources.headers import containing, header_names, leftmost, named, without_bom
from sentinela.sources.stations import split_fields

DISEASES = ("dengue_cases", "zika_cases", "chikungunya_cases", "febre_amarela_cases")
MEASURES = ("temp", "prec", "umid")

#: Which names a column may have; the first rule that finds one decides.
CASE_COLUMNS = {
    "city": [named("municipio", "municipality", "cidade", "city")],
    "date": [named("date", "data", "semana")],
    "cases": [named("casos", "total_cases", "cases", "notificacoes")],
    **{d: [named(d)] for d in DISEASES},
}
WEATHER_COLUMNS = {
    "city": [named("municipio", "cidade", "city")],
    "date": [named("date", "data"), containing("date", "data")],
    "temp": [
        named("temp", "temperatura", "tmed"),
        containing("temp", "tmed", without="orvalho", also="media"),
        containing("temp", "tmed", without="orvalho"),
    ],
    "prec": [named("prec", "chuva", "prcp"), containing("precipitacao", "chuva", "prcp", "(mm)")],
    "umid": [named("umid", "umidade", "ur"), containing("umid", "%)")],
}


def _layouts(files: DataFrame, columns: dict) -> DataFrame:
    """The files with ``separator`` and the place of each column, ``at_<name>`` (null where absent)."""
    header = F.regexp_replace(F.substring_index(without_bom(F.col("content")), "\n", 1), "\r$", "")
    count = lambda mark: F.length(header) - F.length(F.replace(header, F.lit(mark), F.lit("")))
    separator = F.when(count(";") > count(","), ";").otherwise(",")
    named_files = files.select("*", separator.alias("separator"), header_names(header, separator).alias("_names"))
    places = [F.coalesce(*[leftmost(F.col("_names"), rule) for rule in rules], F.lit(None)).alias(f"at_{c}") for c, rules in columns.items()]
    return named_files.select("*", *places).drop("_names")


def case_layouts(files: DataFrame) -> DataFrame:
    """Layouts of case files, and ``reason`` where a file lacks a city, a date or every count column."""
    counts = F.coalesce("at_cases", *[f"at_{d}" for d in DISEASES])
    reason = F.when(trim_ws("content") == "", "empty").when(F.col("at_city").isNull(), "no_city")
    return _layouts(files, CASE_COLUMNS).withColumn(
        "reason", reason.when(F.col("at_date").isNull(), "no_date").when(counts.isNull(), "no_count")
    )


def weather_layouts(files: DataFrame) -> DataFrame:
    """Layouts of weather files, and ``reason`` where a file lacks a date or every measure."""
    measures = F.coalesce(*[f"at_{m}" for m in MEASURES])
    reason = F.when(trim_ws("content") == "", "empty").when(F.col("at_date").isNull(), "no_date")
    return _layouts(files, WEATHER_COLUMNS).withColumn("reason", reason.when(measures.isNull(), "no_measure"))


def _fields(layouts: DataFrame) -> DataFrame:
    """Lines after the header that are not blank, with ``line_no`` (the header is line 1) and their ``_fields``."""
    readable = layouts.filter("reason IS NULL")
    lines = readable.select(
        *[c for c in readable.columns if c not in ("content", "reason")], F.posexplode(F.split("content", "\n")).alias("_i", "_line")
    )
    return lines.filter((F.col("_i") > 0) & (trim_ws("_line") != "")).select(
        "*", (F.col("_i") + 1).cast("bigint").alias("line_no"),
        split_fields(F.regexp_replace("_line", "\r$", ""), F.col("separator")).alias("_fields"),
    ).drop("_i", "_line")


def _text(column: str) -> Column:
    return trim_ws(F.try_element_at("_fields", F.col(f"at_{column}")))


def _number(column: str) -> Column:
    return lenient_double(F.try_element_at("_fields", F.col(f"at_{column}")), F.col("separator") == ";")


def _date(text: Column, slashed: str) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, slashed)
    )


def _dated(lines: DataFrame) -> DataFrame:
    """Replace ``day`` by ``date``: slashed dates are month first, or day first in files where over half fail that way."""
    month_first = _date(F.col("day"), "MM/dd/yyyy")
    failed = F.avg(month_first.isNull().cast("int")).over(Window.partitionBy("file_id"))
    return lines.withColumn("_failed", failed).withColumn(
        "date", F.when(F.col("_failed") > 0.5, _date(F.col("day"), "dd/MM/yyyy")).otherwise(month_first)
    ).drop("day", "_failed")


def case_lines(layouts: DataFrame) -> DataFrame:
    """file_id, line_no, city as written, date (null where it cannot be read) and cases, for every line of readable files.

    Cases come from the total column, or from the diseases together where a file has no total or one that adds up to 0
    beside disease columns.  What cannot be read counts 0 and fractions are cut.
    """
    zero = lambda c: F.coalesce(_number(c), F.lit(0.0))
    lines = _fields(layouts).select(
        "file_id", "line_no", _text("city").alias("city"), _text("date").alias("day"), zero("cases").alias("_total"),
        sum((zero(d) for d in DISEASES), F.lit(0.0)).alias("_of_diseases"),
        F.coalesce(*[f"at_{d}" for d in DISEASES]).isNotNull().alias("_has_diseases"),
    )
    unfilled = F.sum("_total").over(Window.partitionBy("file_id")) == 0
    return _dated(lines.withColumn("_unfilled", unfilled)).select(
        "file_id", "line_no", "city", "date",
        F.when(F.col("_has_diseases") & F.col("_unfilled"), F.col("_of_diseases")).otherwise(F.col("_total")).cast("bigint").alias("cases"),
    )


def weather_lines(layouts: DataFrame) -> DataFrame:
    """file_id, line_no, city, date (null where it cannot be read), temp, prec and umid, for every line of readable files.

    The city is that of the line; a file that names none in any line is that of the city in its own name.
    """
    lines = _fields(layouts).select(
        "file_id", "file_name", "line_no", F.nullif(_text("city"), F.lit("")).alias("_city"), _text("date").alias("day"),
        *[_number(m).alias(m) for m in MEASURES],
    )
    names_none = F.count("_city").over(Window.partitionBy("file_id")) == 0
    of_file = F.regexp_replace("file_name", r"\.[^.]*$", "")
    return _dated(lines.withColumn("_names_none", names_none)).select(
        "file_id", "line_no", F.when(F.col("_names_none"), of_file).otherwise(F.col("_city")).alias("city"), "date", *MEASURES
    )
