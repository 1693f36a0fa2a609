"""Case notification records: latest version per record, city resolution,
canonical disease, and a quarantine of records that cannot be loaded.

Scale notes: the only shuffle keyed by record is the version pick (report_id is
near-unique, so it never skews).  City resolution joins against the municipality
dimension, which Spark broadcasts when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins otherwise; the
metropolis that holds a tenth of all records therefore never lands on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import pad_code
from sentinela.functions.text import canon_key, trim_ws

# Onset dates outside the surveillance period are typos (e.g. years 1905, 2031).
ONSET_FIRST = dt.date(2019, 12, 29)
ONSET_LAST = dt.date(2025, 8, 2)

# Canonical disease for each accepted spelling (after trimming, lower case, '_' as space).
DISEASE_SPELLINGS = {
    "dengue": "dengue",
    "chikungunya": "chikungunya",
    "chik": "chikungunya",
    "zika": "zika",
    "febre amarela": "yellow_fever",
}
DISEASES = ("dengue", "chikungunya", "zika", "yellow_fever", "other")


def canonical_disease(c: Column | str) -> Column:
    """Free-text disease to one of :data:`DISEASES`; unknown or null gives 'other'."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.translate(trim_ws(c), "_", " "))
    expr = F.lit("other")
    for spelling, name in reversed(list(DISEASE_SPELLINGS.items())):
        expr = F.when(t == spelling, name).otherwise(expr)
    return expr


def delivered_code(c: Column | str) -> Column:
    """Normalize a delivered municipality code: trim, drop a trailing '.0', pad to 7."""
    c = F.col(c) if isinstance(c, str) else c
    return pad_code(F.regexp_replace(trim_ws(c), r"\.0$", ""))


# Order of a record's versions, best first: latest arrival, then the larger count
# (null as 0), then the smaller disease text; remaining ties prefer filled values
# so the pick never depends on partitioning.
def version_order() -> list[Column]:
    return [
        F.col("ingested_at").desc(),
        F.coalesce("cases", F.lit(0)).desc(),
        F.col("disease").asc_nulls_last(),
        F.col("onset_date").asc_nulls_last(),
        F.col("municipality").asc_nulls_last(),
        F.col("ibge_code").asc_nulls_last(),
        F.col("cases").asc_nulls_last(),
    ]


def latest_versions(reports: DataFrame) -> DataFrame:
    """One row per report_id: the version with the latest ``ingested_at``; ties keep
    the larger ``cases`` (null as 0), then the smaller disease text (null last).
    Exact repeats collapse because any one of them is the same row."""
    w = Window.partitionBy("report_id").orderBy(*version_order())
    return reports.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def versions_now_and_then(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per report_id, the version that :func:`latest_versions` picks (``is_last``) and the one it would have picked at
    ``as_of`` (``was_last``), from one shuffle; a record whose version has not changed gives one row."""
    w = Window.partitionBy("report_id").orderBy(*version_order())
    known = F.coalesce(F.col("ingested_at") <= F.lit(as_of), F.lit(False))
    so_far = F.sum(known.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = reports.withColumn("_rn", F.row_number().over(w)).withColumn("_known", so_far)
    return (
        ranked.withColumn("is_last", F.col("_rn") == 1)
        .withColumn("was_last", known & (F.col("_known") == 1))
        .filter("is_last OR was_last")
        .drop("_rn", "_known")
    )


def unique_names(municipalities: DataFrame, key: Column) -> DataFrame:
    """``_key`` -> ``_name_city`` for every name key that exactly one municipality has."""
    return (
        municipalities.groupBy(key.alias("_key"))
        .agg(F.count("*").alias("_n"), F.min("city_id").alias("_name_city"))
        .filter("_n = 1")
        .drop("_n")
    )


def unique_codes(municipalities: DataFrame, code: str, city: str = "city_id") -> DataFrame:
    """``code`` -> ``city``, the least id where several municipalities have one code."""
    return municipalities.groupBy(F.col("ibge_code").alias(code)).agg(F.min("city_id").alias(city))


def city_lookup(municipalities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two small lookup tables: code -> city_id, and name key -> city_id for keys
    held by exactly one municipality."""
    return unique_codes(municipalities, "_code", "_code_city"), unique_names(municipalities, canon_key("name"))


def resolve_city(
    records: DataFrame,
    municipalities: DataFrame,
    name_fallback: bool = True,
    lookups: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add ``city_id`` to records (with a ``report_id``): by the normalized code first, else by the unique name key.
    ``lookups`` may pass prepared (and cached) :func:`city_lookup` tables."""
    by_code, by_name = lookups or city_lookup(municipalities)
    out = records.withColumn("_code", delivered_code("ibge_code")).join(by_code, "_code", "left")
    if name_fallback:
        # The name key (several regular expressions) is only needed where the code failed.  The other records get keys
        # that match no name, so that a shuffle spreads them instead of sending all nulls to one task.
        spread = F.concat(F.lit("#"), F.col("report_id").cast("string"))
        out = out.withColumn(
            "_key", F.when(F.col("_code_city").isNull(), canon_key("municipality")).otherwise(spread)
        ).join(by_name.filter(~F.col("_key").startswith("#")), "_key", "left")
        city = F.coalesce("_code_city", "_name_city")
        drop = ["_code", "_code_city", "_key", "_name_city"]
    else:
        city = F.col("_code_city")
        drop = ["_code", "_code_city"]
    return out.withColumn("city_id", city).drop(*drop)


def _reject_reason() -> Column:
    onset = F.col("onset_date")
    return (
        F.when(onset.isNull(), "no_onset")
        .when((onset < F.lit(ONSET_FIRST)) | (onset > F.lit(ONSET_LAST)), "onset_out_of_range")
        .when(F.col("city_id").isNull(), "unresolved_city")
    )


def judged_records(
    reports: DataFrame, municipalities: DataFrame, lookups: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Latest version of every record with its resolved city and reject reason
    (null for loadable records).  Write it when both outputs are needed."""
    return judge(latest_versions(reports), municipalities, lookups)


def judge(
    versions: DataFrame, municipalities: DataFrame, lookups: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Add ``city_id`` and ``reason`` to chosen record versions."""
    return resolve_city(versions, municipalities, lookups=lookups).withColumn("reason", _reject_reason())


def clean_records(judged: DataFrame) -> DataFrame:
    """Loadable records: report_id, city_id, disease, onset_date, cases, ingested_at."""
    return judged.filter(F.col("reason").isNull()).select(
        "report_id",
        "city_id",
        canonical_disease("disease").alias("disease"),
        "onset_date",
        F.coalesce("cases", F.lit(0)).alias("cases"),
        "ingested_at",
    )


def rejected_records(judged: DataFrame) -> DataFrame:
    """Quarantined records with the first reason that applies."""
    return judged.filter(F.col("reason").isNotNull()).select("report_id", "reason", "municipality", "ibge_code")


def load_case_reports(
    reports: DataFrame, municipalities: DataFrame, lookups: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """One clean row per record, resolved to a municipality, with a canonical disease."""
    return clean_records(judged_records(reports, municipalities, lookups))
