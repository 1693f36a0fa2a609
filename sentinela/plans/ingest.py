"""Ingestion jobs: raw inputs rolled up to weeks and merged into stored tables.

Every job reads its inputs with declared schemas, writes the merged table as a
new version (never over the folder it read) and returns that version.  Rows
that cannot be loaded are written to a quarantine table next to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import pad_code
from sentinela.functions.text import canon_key, display_name, nfc, trim_ws
from sentinela.functions.weeks import iso_week_monday, monday_start, sunday_end, sunday_start
from sentinela.operators import audit
from sentinela.operators.merge import (
    coalesce_upsert,
    conform,
    get_or_create_ids,
    insert_if_absent,
    overwrite_upsert,
)
from sentinela.operators.rollup import dense_weekly
from sentinela.operators.spelling import similar
from sentinela.plans.dashboard import weekly_csv_export
from sentinela.plans.features import station_cities
from sentinela.sources import case_files, feed, stations
from sentinela.sources import case_reports as cr
from sentinela.sources.files import read_lines
from sentinela.sources.payloads import decode_weather_archive
from sentinela.sources.tables import CLIMATE, RAW_CASES, SCHEMAS, read_table
from sentinela.storage import new_version_path, write_version

KEY = ["city_id", "date"]
CASE_VALUES = ["cases", "total_cases"]
WEATHER_VALUES = ["temp", "prec", "umid"]
# The ingestion window starts 1,835 days before the run date (2025-08-14).
INGEST_START = dt.date(2020, 8, 5)
AS_OF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "municipalities")


def _write_judged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all case records and write them once, loadable and quarantined ones in folders of their own."""
    judged = cr.judged_records(*_records(spark, data_dir)).select(
        "report_id", "municipality", "ibge_code", "city_id", "disease", "onset_date", "cases", "ingested_at", "reason",
        F.col("reason").isNull().alias("loadable"),
    )
    return write_version(judged, "judged_case_records", partition_by=["loadable"])


def _record_inserts(spark: SparkSession, table: str, inserted: Observation) -> None:
    """Write how many rows a load has added to a table."""
    row = (table, inserted.get.get("inserted"))
    write_version(spark.createDataFrame([row], "table string, inserted bigint"), "inserted_rows")


def load_case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean case records, one per record; quarantined records are written aside."""
    return cr.clean_records(_write_judged_records(spark, data_dir).filter("loadable"))


def load_case_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load a folder of weekly case files with any accepted headers: city_id, date, cases.

    The city is that of the file's ``city_id=`` folder, or the only municipality with the name in the row; rows of
    neither are left out.  Without ``path`` the stored weekly series are exported first and read back.
    """
    if path is None:
        path = new_version_path(spark, "weekly_csv_export")
        weekly_csv_export(spark, data_dir, path)
    rows = case_files.read_case_rows(read_lines(spark, path, whole_path=True))
    folder = F.nullif(F.regexp_extract("file_name", r"/city_id=(\d+)/", 1), F.lit(""))
    _, by_name = cr.city_lookup(read_table(spark, data_dir, "municipalities"))
    keyed = rows.withColumn("_folder", folder).withColumn(
        "_key", F.when(F.col("_folder").isNull(), canon_key("city")).otherwise(F.concat(F.lit("#"), F.col("_folder")))
    )
    return keyed.join(by_name, "_key", "left").select(
        F.coalesce(F.col("_folder").cast("bigint"), "_name_city").alias("city_id"), "date", "cases"
    ).filter(F.col("city_id").isNotNull())


def case_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be loaded, each with the first reason that applies."""
    reports, munis = _records(spark, data_dir)
    return cr.rejected_records(cr.judged_records(reports, munis))


def city_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city name that records could not be placed by, the registered names fewest edits away, two at most.

    ``city_id`` is given where only one municipality comes into question.
    """
    reports, munis = _records(spark, data_dir)
    lost = cr.rejected_records(cr.judged_records(reports, munis)).filter("reason = 'unresolved_city' AND municipality IS NOT NULL")
    names = lost.groupBy(canon_key("municipality").alias("name")).agg(F.count("*").alias("n_records"))
    known = munis.groupBy(canon_key("name").alias("known")).agg(F.count("*").alias("n"), F.min("city_id").alias("city_id"))
    pairs = similar(names.select("name"), known.select("known")).join(known, "known")
    # Candidates at each distance, and of these the nearest.
    at_distance = pairs.groupBy("name", "distance").agg(F.sum("n").alias("n"), F.min("city_id").alias("city_id"))
    nearest = at_distance.groupBy("name").agg(F.min(F.struct("distance", "n", "city_id")).alias("_near"))
    return names.join(nearest, "name", "left").select(
        F.col("name").alias("name_key"), "n_records", "_near.distance", F.coalesce("_near.n", F.lit(0)).alias("n_candidates"),
        F.when(F.col("_near.n") == 1, F.col("_near.city_id")).alias("city_id"),
    )


def weekly_case_batch(clean: DataFrame) -> DataFrame:
    """Monday-start weekly sums over all diseases, with the total mirroring cases."""
    return clean.groupBy("city_id", monday_start("onset_date").alias("date")).agg(
        F.sum("cases").alias("cases")
    ).withColumn("total_cases", F.col("cases"))


def backfill_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll clean records up to Monday weeks and overwrite those weeks in the
    stored table; quarantined records are written aside."""
    clean = load_case_reports(spark, data_dir)
    stored = read_table(spark, data_dir, "weekly_cases")
    return write_version(overwrite_upsert(stored, weekly_case_batch(clean), KEY, CASE_VALUES), "weekly_cases")


def weekly_disease_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-week case sums per disease in the raw table's wide layout."""
    clean = cr.load_case_reports(*_records(spark, data_dir))
    per = [
        F.sum(F.when(F.col("disease") == d, F.col("cases")).otherwise(0)).alias(d) for d in cr.DISEASES
    ]
    g = clean.groupBy("city_id", monday_start("onset_date").alias("date")).agg(*per)
    return g.withColumn("total", sum((F.col(d) for d in cr.DISEASES), F.lit(0)))


def rebuild_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense week-ending-Sunday totals per municipality, replacing the table."""
    clean = cr.load_case_reports(*_records(spark, data_dir))
    weekly = clean.groupBy("city_id", sunday_end("onset_date").alias("date")).agg(F.sum("cases").alias("total_cases"))
    return write_version(dense_weekly(weekly, ["city_id"], "date", zero_fill=["total_cases"]), "weekly_cases")


def weekly_cases_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Weekly totals known at ``as_of`` against totals known now."""
    reports, munis = _records(spark, data_dir)
    loadable = cr.judge(cr.versions_now_and_then(reports, as_of), munis).filter(F.col("reason").isNull())

    def total(which: str):
        return F.sum(F.when(F.col(which), F.coalesce("cases", F.lit(0))).otherwise(0)).alias

    cutoff = as_of.astimezone(dt.timezone.utc).date()
    weekly = loadable.groupBy("city_id", monday_start("onset_date").alias("date")).agg(
        total("was_last")("cases_as_of"), total("is_last")("cases_final")
    )
    return weekly.filter(F.col("date") <= F.lit(cutoff)).withColumn("delta", F.col("cases_final") - F.col("cases_as_of"))


def coded_extract_weekly_upsert(spark: SparkSession, data_dir: str, start: dt.date = INGEST_START) -> DataFrame:
    """Records matched by municipality code only, summed by Monday week from
    ``start`` on, overwriting those weeks in the stored table."""
    reports, munis = _records(spark, data_dir)
    latest = cr.latest_versions(reports)
    matched = latest.withColumn("_code", pad_code(trim_ws("ibge_code"))).join(cr.unique_codes(munis, "_code"), "_code")
    batch = (
        matched.filter(F.col("onset_date").isNotNull())
        .groupBy("city_id", monday_start("onset_date").alias("date"))
        .agg(F.sum(F.coalesce("cases", F.lit(0))).alias("cases"))
        .filter(F.col("date") >= F.lit(start))
        .withColumn("total_cases", F.col("cases"))
    )
    stored = read_table(spark, data_dir, "weekly_cases")
    return write_version(overwrite_upsert(stored, batch, KEY, CASE_VALUES), "weekly_cases")


def feed_weekly_totals_upsert(spark: SparkSession, data_dir: str, start: dt.date = INGEST_START) -> DataFrame:
    """Latest feed counts per epidemiological week, totalled over diseases and
    dated by the ISO-week rule, overwriting those weeks in the stored table."""
    df = read_table(spark, data_dir, "disease_feed")
    chosen = feed.pick_version(df, ["geocode", "disease", "se"])
    dated = chosen.withColumn(
        "date", iso_week_monday(F.floor(F.col("se") / 100).cast("int"), (F.col("se") % 100).cast("int"))
    ).filter(F.col("date").isNotNull())
    munis = cr.unique_codes(read_table(spark, data_dir, "municipalities"), "geocode")
    batch = (
        dated.join(munis, "geocode")
        .filter(F.col("date") >= F.lit(start))
        .groupBy("city_id", "date")
        .agg(F.sum("casos").alias("cases"))
        .withColumn("total_cases", F.col("cases"))
    )
    stored = read_table(spark, data_dir, "weekly_cases")
    return write_version(overwrite_upsert(stored, batch, KEY, CASE_VALUES), "weekly_cases")


def case_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of the notification records beside those of the feed, for every municipality, week and disease that the
    feed covers; a side without rows is null."""
    extract = read_table(spark, data_dir, "disease_feed")
    week = ["geocode", "date", "disease"]
    fed = feed.pick_version(extract, ["geocode", "disease", "data_ini_se"]).select(
        "geocode", F.col("data_ini_se").alias("date"), "disease", F.col("casos").alias("feed")
    )
    covered = extract.groupBy("geocode").agg(F.min("data_ini_se").alias("_from"), F.max("data_ini_se").alias("_to"))
    reports, munis = _records(spark, data_dir)
    clean = cr.load_case_reports(reports, munis).filter(F.col("disease").isin(*feed.FEED_DISEASES))
    recorded = (
        clean.groupBy("city_id", "disease", sunday_start("onset_date").alias("date"))
        .agg(F.sum("cases").alias("records"))
        .join(cr.unique_codes(munis, "geocode"), "city_id")
        .join(covered, "geocode")
        .filter(F.col("date").between(F.col("_from"), F.col("_to")))
        .select(*week, "records")
    )
    return recorded.join(fed, week, "full").select(
        *week, "records", "feed", (F.coalesce("records", F.lit(0)) - F.coalesce("feed", F.lit(0))).alias("difference")
    )


def feed_extract_to_raw_cases(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Pivot the first-fetched feed counts per municipality and week into the raw
    case table, inserting only weeks not yet stored.  Unknown geocodes are
    written to a quarantine table, and the number of inserted rows to one of its own."""
    df = read_table(spark, data_dir, "disease_feed")
    chosen = feed.pick_version(df, ["geocode", "disease", "data_ini_se"], latest=False)
    munis = cr.unique_codes(read_table(spark, data_dir, "municipalities"), "geocode")
    write_version(
        chosen.join(munis, "geocode", "left_anti").groupBy("geocode").agg(F.count("*").alias("n_rows")),
        "feed_unknown_geocodes",
    )
    sources = read_table(spark, data_dir, "data_sources").filter(F.col("name") == "case_feed")
    source_id = sources.agg(F.min("source_id")).first()[0]
    names = {"dengue": "dengue", "zika": "zika", "chikungunya": "chik"}
    rows = (
        chosen.join(munis, "geocode")
        .groupBy("city_id", F.col("data_ini_se").alias("date"))
        .agg(*feed.disease_columns(chosen, [], names), F.min("fetched_at").alias("ingested_at"))
        .select(
            "city_id", "date", "dengue", "zika", "chik", F.lit(0).cast("bigint").alias("other"),
            (F.col("dengue") + F.col("zika") + F.col("chik")).alias("total_cases"),
            F.lit(source_id).cast("bigint").alias("source_id"), "ingested_at",
        )
    )
    stored = spark.read.schema(RAW_CASES).parquet(target) if target else spark.createDataFrame([], RAW_CASES)
    inserted = Observation("raw_cases_insert")
    out = write_version(insert_if_absent(stored, rows, KEY, inserted), "raw_cases")
    _record_inserts(spark, "raw_cases", inserted)
    return out


def station_weather_import(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Station daily readings into the climate table keyed by (source, date); the
    first file in name order wins a repeated day and stored keys are kept."""
    daily = stations.daily_readings(read_table(spark, data_dir, "station_lines"))
    rows = daily.select(
        F.col("station").alias("source"),
        "date",
        "precipitation",
        "pressure",
        F.col("temp_max").alias("temperature_max"),
        F.col("temp_mean").alias("temperature_mean"),
        F.col("temp_min").alias("temperature_min"),
        "humidity_mean",
        "humidity_min",
        "wind_speed",
    )
    stored = spark.read.schema(CLIMATE).parquet(target) if target else spark.createDataFrame([], CLIMATE)
    inserted = Observation("climate_insert")
    out = write_version(insert_if_absent(stored, rows, ["source", "date"], inserted), "climate_data")
    _record_inserts(spark, "climate_data", inserted)
    return out


def backfill_weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings rolled up to Monday weeks per municipality and merged into
    the stored weekly weather without erasing known values.  Files without any
    measure are listed in a quarantine table."""
    lines = read_table(spark, data_dir, "station_lines")
    write_version(stations.rejects(lines).filter(F.col("reason") != "bad_date"), "station_file_rejects")
    daily = station_cities(spark, data_dir)
    batch = daily.groupBy("city_id", monday_start("date").alias("date")).agg(
        F.avg("temp_mean").alias("temp"), F.sum("precipitation").alias("prec"), F.avg("humidity_mean").alias("umid")
    )
    stored = read_table(spark, data_dir, "weekly_weather")
    return write_version(coalesce_upsert(stored, batch, KEY, WEATHER_VALUES), "weekly_weather")


def archive_daily(payloads: DataFrame) -> DataFrame:
    """Archive days per city: each measure from the latest response holding a value."""
    days = decode_weather_archive(payloads, keep=("requested_at",))

    def latest(m: str):
        return F.max(F.when(F.col(m).isNotNull(), F.struct("requested_at", m)))[m].alias(m)

    return days.filter(F.col("date").isNotNull()).groupBy("city_id", "date").agg(*[latest(m) for m in WEATHER_VALUES])


def archive_weather_to_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive responses rolled up to Monday weeks and merged into stored weekly weather."""
    daily = archive_daily(read_table(spark, data_dir, "weather_payloads"))
    batch = daily.groupBy("city_id", monday_start("date").alias("date")).agg(
        F.avg("temp").alias("temp"), F.sum("prec").alias("prec"), F.avg("umid").alias("umid")
    )
    stored = read_table(spark, data_dir, "weekly_weather")
    return write_version(coalesce_upsert(stored, batch, KEY, WEATHER_VALUES), "weekly_weather")


def weekly_cases_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the weekly case table in the current schema, each count column
    filled from the other where null."""
    wc = spark.read.parquet(f"{data_dir.rstrip('/')}/weekly_cases.parquet")
    migrated = conform(wc, SCHEMAS["weekly_cases"], fill_from={"cases": "total_cases", "total_cases": "cases"})
    return write_version(migrated, "weekly_cases")


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key, uniqueness and reference violation of the stored tables."""
    from sentinela.functions.text import api_slug

    munis = read_table(spark, data_dir, "municipalities")
    parts = []
    for name in ("weekly_cases", "weekly_weather"):
        t = read_table(spark, data_dir, name)
        key_text = F.concat_ws("|", F.col("city_id").cast("string"), F.date_format("date", "yyyy-MM-dd"))
        parts.append(audit.duplicate_keys(t, name, "primary_key", KEY, key_text))
        parts.append(audit.null_keys(t, name, KEY))
        parts.append(audit.missing_references(t, name, "city_id", munis, "city_id"))
    parts.append(audit.duplicate_keys(munis, "municipalities", "unique_id", ["city_id"], F.col("city_id").cast("string")))
    parts.append(audit.duplicate_keys(munis, "municipalities", "unique_code", ["ibge_code"], F.col("ibge_code")))
    slugged = munis.withColumn("slug", api_slug("name"))
    parts.append(audit.duplicate_keys(slugged, "municipalities", "unique_slug", ["slug"], F.col("slug")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add municipality names seen in case records but absent from the dimension,
    with new ids after the greatest existing one; write the extended dimension."""
    reports, munis = _records(spark, data_dir)
    known = munis.select(canon_key("name").alias("_key")).distinct()
    texts = (
        reports.filter(F.col("municipality").isNotNull())
        .groupBy("municipality")
        .agg(F.count("*").alias("_n"))
        .withColumn("_key", canon_key("municipality"))
        .join(known, "_key", "left_anti")
    )
    best = Window.partitionBy("_key").orderBy(F.col("_n").desc(), F.col("municipality").asc())
    new_keys = (
        texts.withColumn("_rn", F.row_number().over(best))
        .filter("_rn = 1")
        .select("_key", display_name("municipality", nfc(F.col("municipality"))).alias("name"))
    )
    added = get_or_create_ids(munis, new_keys, "city_id", "_key").select("city_id", "name", F.lit(True).alias("is_new"))
    # Codes, states and coordinates of known municipalities stay; those of new names are still unknown.
    existing = munis.withColumn("is_new", F.lit(False))
    extended = write_version(existing.unionByName(added, allowMissingColumns=True), "municipalities")
    return extended.select("city_id", "name", "is_new")
