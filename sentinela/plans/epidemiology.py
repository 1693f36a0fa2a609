"""Surveillance analyses: nowcast of recent weeks, endemic channel, yearly bulletin, and how cases follow the weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.weeks import epi_week, epi_year, monday_start
from sentinela.operators.neighbours import nearest
from sentinela.operators.series import series_value
from sentinela.sources import case_reports as cr
from sentinela.sources.tables import read_table
from sentinela.storage import write_version

WEATHER = ("temp", "prec", "umid")
NOWCAST_AS_OF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
#: The weeks to estimate, and those before them from which reporting delays are learnt.
NOWCAST_WEEKS = tuple(dt.date(2024, 12, 2) + dt.timedelta(7 * k) for k in range(12))
DELAY_WEEKS = 52
MAX_LAG = 12
#: The weeks that an outbreak is compared with, the last of them being the latest.
OUTBREAK_WEEKS = tuple(dt.date(2024, 8, 5) + dt.timedelta(7 * k) for k in range(52))


def weather_from_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of every case week, completed from the nearest municipality that has any weather."""
    cases = read_table(spark, data_dir, "weekly_cases").select("city_id", "date")
    weather = read_table(spark, data_dir, "weekly_weather")
    places = read_table(spark, data_dir, "municipalities").select("city_id", "lat", "lon")
    donors = nearest(places.join(cases, "city_id", "left_semi"), places.join(weather, "city_id", "left_semi"), "city_id")
    of_donor = weather.select(F.col("city_id").alias("donor_id"), "date", *[F.col(m).alias(f"_{m}") for m in WEATHER])
    return (
        cases.join(donors, "city_id", "left")
        .join(weather, ["city_id", "date"], "left")
        .join(of_donor, ["donor_id", "date"], "left")
        .select("city_id", "date", *[F.coalesce(m, f"_{m}").alias(m) for m in WEATHER], "donor_id", "distance_km")
    )


def recent_weeks_nowcast(spark: SparkSession, data_dir: str, as_of: dt.datetime = NOWCAST_AS_OF) -> DataFrame:
    """Known and estimated final counts of the latest weeks, from how late records of the year before arrived.

    A week's completeness is the share of earlier cases that had arrived when they were as old as the week is now.  It is
    learnt over all municipalities together, and an older week's is never lower.
    """
    first_seen = F.min("ingested_at").over(Window.partitionBy("report_id"))
    reports = read_table(spark, data_dir, "case_reports").filter(F.col("ingested_at") <= F.lit(as_of))
    judged = cr.judged_records(reports.withColumn("first_seen", first_seen), read_table(spark, data_dir, "municipalities"))
    seconds = F.unix_timestamp("first_seen") - F.unix_date("date").cast("long") * 86400
    records = judged.filter("reason IS NULL").select(
        "city_id", monday_start("onset_date").alias("date"), F.coalesce("cases", F.lit(0)).alias("cases"), "first_seen"
    ).withColumn("delay", seconds)

    first = NOWCAST_WEEKS[0]
    learnt = records.filter(F.col("date").between(F.lit(first - dt.timedelta(7 * DELAY_WEEKS)), F.lit(first - dt.timedelta(7))))
    age = lambda week: int((as_of - dt.datetime.combine(week, dt.time(), dt.timezone.utc)).total_seconds())
    in_time = [F.sum(F.when(F.col("delay") <= age(w), F.col("cases")).otherwise(0)) for w in NOWCAST_WEEKS]
    share = lambda arrived: F.when(F.sum("cases") != 0, arrived / F.sum("cases"))
    completeness = learnt.agg(
        F.array(*[F.struct(F.lit(w).alias("date"), share(s).alias("completeness")) for w, s in zip(NOWCAST_WEEKS, in_time)]).alias("weeks")
    ).select(F.inline("weeks"))  # one row for each week to estimate

    known = records.filter(F.col("date").isin(*NOWCAST_WEEKS)).groupBy("city_id", "date").agg(F.sum("cases").alias("known"))
    return known.join(F.broadcast(completeness), "date").select(
        "city_id", "date", "known", "completeness",
        F.when(F.col("completeness") != 0, F.col("known") / F.col("completeness")).alias("estimate"),
    )


def epidemiological_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per year, disease and area (country, states, municipalities), against the same weeks of the year before."""
    munis = read_table(spark, data_dir, "municipalities")
    clean = cr.load_case_reports(read_table(spark, data_dir, "case_reports"), munis)
    # Summed by municipality first, so that areas and totals are added up from few rows.
    weekly = clean.groupBy("city_id", "disease", epi_year("onset_date").alias("year"), epi_week("onset_date").alias("week")).agg(
        F.sum("cases").alias("cases")
    )
    area = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("area"))
    areas = F.array(area("country", F.lit("")), area("state", F.col("state")), area("city", F.col("city_id").cast("string")))
    spread = (
        weekly.join(munis.select("city_id", "state"), "city_id")
        .select("year", "week", "city_id", "cases", F.explode(F.array("disease", F.lit("all"))).alias("disease"), areas.alias("areas"))
        .select("year", "week", "city_id", "cases", "disease", F.inline("areas"))
    )
    group = ["year", "level", "area", "disease"]
    by_week = spread.groupBy(*group, "week").agg(F.sum("cases").alias("cases"))
    totals = by_week.groupBy(*group).agg(
        F.sum("cases").alias("cases"), F.max_by("week", F.struct("cases", -F.col("week"))).alias("peak_week")
    )
    cities = spread.groupBy(*group).agg(F.count_distinct("city_id").alias("n_cities"))
    # The year before counts only as far as this year has come.
    reached = weekly.groupBy("year").agg(F.max("week").alias("last_week"))
    before = (
        by_week.withColumn("year", F.col("year") + 1)
        .join(reached, "year")
        .filter("week <= last_week")
        .groupBy(*group)
        .agg(F.sum("cases").alias("previous_cases"))
    )
    previous = F.coalesce("previous_cases", F.lit(0))
    return totals.join(cities, group).join(before, group, "left").select(
        *group, "cases", "n_cities", "peak_week", previous.alias("previous_cases"),
        F.when(previous != 0, (F.col("cases") - previous) / previous * 100).alias("change_pct"),
    )


def endemic_channel(spark: SparkSession, data_dir: str, years: int = 5, min_years: int = 3) -> DataFrame:
    """Every weekly count against the quartiles of the same ISO week in the ``years`` years before it."""
    counts = read_table(spark, data_dir, "weekly_cases").select("city_id", "date", series_value().alias("cases")).filter("cases IS NOT NULL")
    # The Thursday of a week lies in its ISO year.
    iso_year = F.year(F.date_add(monday_start("date"), 3))
    earlier = Window.partitionBy("city_id", "_week").orderBy("_year").rangeBetween(-years, -1)
    based = counts.withColumn("_year", iso_year).withColumn("_week", F.weekofyear("date")).select(
        "city_id", "date", "cases", F.count("cases").over(earlier).alias("n_baseline"),
        F.percentile("cases", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(earlier).alias("_q"),
    )
    quartiles = based.select(
        "city_id", "date", "cases", "n_baseline",
        *[F.when(F.col("n_baseline") >= min_years, F.col("_q")[i]).alias(q) for i, q in enumerate(("q1", "median", "q3"))],
    )
    zone = F.when(F.col("cases") > F.col("q3"), "epidemic").when(F.col("cases") > F.col("median"), "alert").when(F.col("cases") > F.col("q1"), "safety")
    return quartiles.withColumn("zone", F.when(F.col("q1").isNotNull(), zone.otherwise("success")))


def climate_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Per municipality, the correlation of weekly cases with each weather measure 0 to ``max_lag`` calendar weeks earlier.

    Cases and weather of a municipality are brought together once; the earlier values are looked up there by date.
    """
    cases = read_table(spark, data_dir, "weekly_cases").select("city_id", "date", series_value().cast("double").alias("cases"))
    both = cases.filter("cases IS NOT NULL").unionByName(read_table(spark, data_dir, "weekly_weather"), allowMissingColumns=True)
    by_day = Window.partitionBy("city_id").orderBy("_day")
    earlier = lambda m, lag: F.max(m).over(by_day.rangeBetween(-7 * lag, -7 * lag))
    pair = lambda m, lag: F.struct(F.lit(m).alias("measure"), F.lit(lag).alias("lag"), earlier(m, lag).alias("value"))
    paired = both.withColumn("_day", F.unix_date("date")).select(
        "city_id", "cases", F.array(*[pair(m, lag) for m in WEATHER for lag in range(max_lag + 1)]).alias("_pairs")
    )
    rows = paired.filter("cases IS NOT NULL").select("city_id", "cases", F.inline("_pairs")).filter("value IS NOT NULL")
    varies = (F.min("cases") != F.max("cases")) & (F.min("value") != F.max("value"))
    # Spelt out, as corr fails on a constant series where dividing by zero is an error.
    spread = F.nullif(F.stddev_pop("cases") * F.stddev_pop("value"), F.lit(0.0))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop("cases", "value") / spread))
    return rows.groupBy("city_id", "measure", "lag").agg(F.count("*").alias("n"), F.when(varies, r).alias("r")).filter("n >= 3")


def outbreak_clusters(spark: SparkSession, data_dir: str, most_cities: int = 10, most_weeks: int = 8) -> DataFrame:
    """For every municipality, the group of it and its nearest neighbours whose latest weeks stand out most.

    Groups have up to ``most_cities`` municipalities and the latest 1 to ``most_weeks`` weeks.  Their cases are compared with
    what their share of the year's cases lets expect, by the likelihood ratio of a Poisson scan.
    """
    munis = read_table(spark, data_dir, "municipalities")
    placed = munis.filter("lat IS NOT NULL AND lon IS NOT NULL").select("city_id", "lat", "lon")
    clean = cr.load_case_reports(read_table(spark, data_dir, "case_reports"), munis).withColumn("date", monday_start("onset_date"))
    first, last = OUTBREAK_WEEKS[0], OUTBREAK_WEEKS[-1]
    since = [F.lit(last - dt.timedelta(7 * k)) for k in range(most_weeks)]
    recent = [F.sum(F.when(F.col("date") >= day, F.col("cases")).otherwise(0)).alias(f"w{k}") for k, day in enumerate(since, 1)]
    counts = clean.filter(F.col("date").between(F.lit(first), F.lit(last))).groupBy("city_id").agg(F.sum("cases").alias("year"), *recent)
    sums = ["year", *(f"w{k}" for k in range(1, most_weeks + 1))]
    counts = write_version(placed.join(counts, "city_id", "left").fillna(0, subset=sums), "recent_city_cases")
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).first()  # one row

    itself = placed.select("city_id", F.col("city_id").alias("donor_id"), F.lit(0).alias("rank"))
    members = itself.unionByName(nearest(placed, placed, "city_id", most_cities - 1).select("city_id", "donor_id", "rank"))
    upto = Window.partitionBy("city_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    zones = members.join(counts.select(F.col("city_id").alias("donor_id"), *sums), "donor_id").select(
        "city_id", (F.col("rank") + 1).alias("n_cities"), *[F.sum(c).over(upto).alias(c) for c in sums]
    )
    expected = lambda w: F.col("year") * F.lit(float(total[w])) / F.lit(float(max(total["year"], 1)))
    spans = [F.struct(F.lit(k).alias("n_weeks"), F.col(f"w{k}").alias("observed"), expected(f"w{k}").alias("expected")) for k in range(1, most_weeks + 1)]
    clusters = zones.select("city_id", "n_cities", F.inline(F.array(*spans))).filter("observed > expected")
    o, e, c = F.col("observed"), F.col("expected"), F.lit(float(total["year"]))
    score = o * F.log(o / e) + F.when(o < c, (c - o) * F.log((c - o) / (c - e))).otherwise(0.0)
    best = F.max_by(F.struct("n_cities", "n_weeks", "observed", "expected", "score"), F.struct("score", -F.col("n_cities"), -F.col("n_weeks")))
    return clusters.withColumn("score", score).groupBy("city_id").agg(best.alias("_best")).select("city_id", "_best.*")
