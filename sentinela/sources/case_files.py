"""Weekly case files whose headers name the same things in different ways.

Columns are found by alias, in any order.  Counts come from the total column, or from the columns of single diseases
where a file has no total or one that is zero throughout.  Lines are those of :func:`sentinela.sources.files.read_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.numbers import lenient_double
from sentinela.functions.text import trim_ws
from sentinela.sources.headers import header_names, leftmost, named, without_bom
from sentinela.sources.stations import count_outside_quotes, split_fields

# Accepted headers, without accents and in lower case, for each column; the leftmost one in a file is used.
HEADERS = {
    "city": ("municipio", "municipality", "cidade", "city"),
    "date": ("date", "data", "semana"),
    "cases": ("casos", "total_cases", "cases", "notificacoes"),
}
DISEASE_HEADERS = ("dengue_cases", "zika_cases", "chikungunya_cases", "febre_amarela_cases")

ANY_ORDER = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd")


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file: its separator, the position of each column (null where absent) and why it cannot be read, if so.

    A file needs a date and a count; its city may also be known from elsewhere, such as the name of its folder.
    """
    header = without_bom(F.col("line"))
    separator = F.when(count_outside_quotes(header, ";") > count_outside_quotes(header, ","), ";").otherwise(",")
    first = lines.filter("line_no = 1").groupBy("file_name").agg(F.min("line").alias("line"))
    named_files = first.select("file_name", separator.alias("separator"), header_names(header, separator).alias("_names"))
    located = named_files.select(
        "file_name", "separator",
        *[leftmost(F.col("_names"), named(*accepted)).alias(f"at_{name}") for name, accepted in HEADERS.items()],
        *[leftmost(F.col("_names"), named(d)).alias(f"at_{d}") for d in DISEASE_HEADERS],
    )
    counts = F.coalesce("at_cases", *[f"at_{d}" for d in DISEASE_HEADERS])
    return located.withColumn(
        "reason", F.when(F.col("at_date").isNull(), "no_date").when(counts.isNull(), "no_count")
    )


def _day(text: Column, slashed: str) -> Column:
    return F.coalesce(*[F.try_to_date(text, f) for f in (*ANY_ORDER, slashed)])


def read_case_rows(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, ``city`` (as written; null where a file has no such column), ``date`` and ``cases``.

    Slashed dates are read month first, or day first in files where more than half of the dates fail that way; what
    still fails is tried again without anything but digits and hyphens.  Rows without a date are left out, and counts
    that are missing or no numbers are 0.  Files without a date or a count column give no rows.
    """
    body = lines.filter("line_no > 1").join(file_layouts(lines).filter("reason IS NULL"), "file_name")
    fields = split_fields(F.col("line"), F.col("separator"))

    def number(name: str) -> Column:
        return F.coalesce(lenient_double(F.try_element_at("_fields", F.col(f"at_{name}")), F.col("separator") == ";"), F.lit(0.0))

    rows = body.filter(trim_ws("line") != "").withColumn("_fields", fields).select(
        "file_name",
        trim_ws(F.try_element_at("_fields", F.col("at_city"))).alias("city"),
        trim_ws(F.try_element_at("_fields", F.col("at_date"))).alias("day"),
        number("cases").alias("total"),
        sum((number(d) for d in DISEASE_HEADERS), F.lit(0.0)).alias("of_diseases"),
        F.coalesce(*[f"at_{d}" for d in DISEASE_HEADERS]).isNotNull().alias("has_diseases"),
    )
    # Summed with partial aggregation and joined back, so that a long file is not gathered in one task.
    rules = rows.groupBy("file_name").agg(
        (F.max("has_diseases") & (F.sum("total") == 0)).alias("by_disease"),
        (F.avg(_day(F.col("day"), "M/d/yyyy").isNull().cast("int")) > 0.5).alias("day_first"),
    )
    written = F.when(F.col("day_first"), _day(F.col("day"), "d/M/yyyy")).otherwise(_day(F.col("day"), "M/d/yyyy"))
    bare = F.regexp_replace("day", r"[^\d\-]", "")
    return rows.join(rules, "file_name").select(
        "file_name", "city", F.coalesce(written, *[F.try_to_date(bare, f) for f in ("yyyy-M-d", "yyyyMMdd")]).alias("date"),
        F.when(F.col("by_disease"), F.col("of_diseases")).otherwise(F.col("total")).cast("bigint").alias("cases"),
    ).filter(F.col("date").isNotNull())
