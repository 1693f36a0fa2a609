"""Feature tables, training samples, scaling and splits for the forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.text import place_key
from sentinela.functions.weeks import monday_start, sunday_end, utc_date
from sentinela.operators import samples, scaling, splits
from sentinela.operators.merge import coalesce_upsert
from sentinela.operators.rollup import dense_weekly
from sentinela.operators.series import (
    by_date,
    earliest_date,
    fill_gaps,
    lag_columns,
    mean_columns,
    seasonal_columns,
    series_value,
    with_min_history,
)
from sentinela.sources import stations
from sentinela.sources.case_reports import judge, load_case_reports, version_order
from sentinela.sources.tables import read_table
from sentinela.storage import write_version

KEY = ["city_id"]
WEATHER = ["temp", "prec", "umid"]
CASE_LAGS = list(range(1, 13))
WEATHER_LAGS = [1, 2, 4, 8]
MEAN_WINDOWS = [2, 4, 8]
CLIMATE_MEASURES = stations.MEASURES
CLIMATE_FEATURES = [*CLIMATE_MEASURES, "total_cases_lag1", "total_cases_lag2"]


def cases_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored case week with the weather of the same week (null when absent)."""
    wc = read_table(spark, data_dir, "weekly_cases").select("city_id", "date", "cases")
    ww = read_table(spark, data_dir, "weekly_weather")
    return wc.join(ww, ["city_id", "date"], "left")


def weekly_features(joined: DataFrame, origin) -> DataFrame:
    """The 45-column feature table: row lags, trailing means and seasonal terms."""
    w = by_date(KEY)
    cols = [F.col(c) for c in ["city_id", "date", "cases", *WEATHER]]
    cols += lag_columns("cases", CASE_LAGS, w)
    for c in WEATHER:
        cols += lag_columns(c, WEATHER_LAGS, w)
    for c in ["cases", *WEATHER]:
        cols += mean_columns(c, MEAN_WINDOWS, w)
    cols += seasonal_columns("date", origin)
    return joined.select(*cols)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = cases_with_weather(spark, data_dir)
    origin = earliest_date(read_table(spark, data_dir, "weekly_cases"))
    return weekly_features(joined, origin)


def feature_table_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly feature table and return the written version."""
    return write_version(build_feature_table(spark, data_dir), "features_weekly")


def compact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, four-row mean, weather, two lags and ISO week of year."""
    w = by_date(KEY)
    return cases_with_weather(spark, data_dir).select(
        "city_id",
        "date",
        "cases",
        F.avg("cases").over(w.rowsBetween(-3, 0)).alias("mm4"),
        *WEATHER,
        F.lag("cases", 1).over(w).alias("lag1"),
        F.lag("cases", 2).over(w).alias("lag2"),
        F.weekofyear("date").alias("weekofyear"),
    )


def station_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station readings resolved to municipalities by file-name city; a
    reading is kept only when exactly one municipality has its key."""
    daily = stations.daily_readings(read_table(spark, data_dir, "station_lines"))
    m = read_table(spark, data_dir, "municipalities")
    keys = (
        m.groupBy(place_key("name").alias("_key"))
        .agg(F.count("*").alias("_n"), F.min("city_id").alias("city_id"))
        .filter("_n = 1")
        .drop("_n")
    )
    return daily.withColumn("_key", place_key("city")).join(keys, "_key").drop("_key")


def weekly_climate(daily: DataFrame, dry_if_unread: bool = True) -> DataFrame:
    """Dense week-ending-Sunday climate per municipality: rain summed (without any
    reading 0, or null unless ``dry_if_unread``), other measures averaged over
    non-null readings, days counted."""
    rain = F.sum("precipitation")
    aggs = [(F.coalesce(rain, F.lit(0.0)) if dry_if_unread else rain).alias("precipitation")]
    aggs += [F.avg(m).alias(m) for m in CLIMATE_MEASURES if m != "precipitation"]
    aggs += [F.count("*").alias("n_days")]
    weekly = daily.groupBy("city_id", sunday_end("date").alias("date")).agg(*aggs)
    return dense_weekly(weekly, KEY, "date", zero_fill=["precipitation", "n_days"] if dry_if_unread else ["n_days"])


def station_weekly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly climate per municipality from station files, every week from its
    first to last reading week."""
    return weekly_climate(station_cities(spark, data_dir)).select("city_id", "date", *CLIMATE_MEASURES, "n_days")


def station_weekly_climate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stations' weekly climate into the stored table without erasing known values."""
    batch = weekly_climate(station_cities(spark, data_dir), dry_if_unread=False)
    stored = read_table(spark, data_dir, "weekly_climate")
    measures = [c for c in stored.columns if c not in ("city_id", "date")]
    return write_version(coalesce_upsert(stored, batch, ["city_id", "date"], measures), "weekly_climate")


def weekly_disease_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-ending-Sunday case totals per municipality, overall and per disease."""
    clean = load_case_reports(read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "municipalities"))
    per = {d: F.sum(F.when(F.col("disease") == d, F.col("cases")).otherwise(0)).alias(d) for d in ("dengue", "zika", "chikungunya")}
    return clean.groupBy("city_id", sunday_end("onset_date").alias("date")).agg(
        F.sum("cases").alias("total_cases"), *per.values()
    )


def climate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather weeks with case weeks (missing counts 0), two case lags, complete rows only."""
    climate = weekly_climate(station_cities(spark, data_dir)).drop("n_days")
    counts = weekly_disease_cases(spark, data_dir)
    joined = climate.join(counts, ["city_id", "date"], "left").fillna(
        0, subset=["total_cases", "dengue", "zika", "chikungunya"]
    )
    w = by_date(KEY)
    table = joined.select(
        "city_id",
        "date",
        *CLIMATE_MEASURES,
        F.col("total_cases").cast("bigint").alias("total_cases"),
        F.col("dengue").cast("bigint").alias("dengue"),
        F.col("zika").cast("bigint").alias("zika"),
        F.col("chikungunya").cast("bigint").alias("chikungunya"),
        F.lag("total_cases", 1).over(w).cast("bigint").alias("total_cases_lag1"),
        F.lag("total_cases", 2).over(w).cast("bigint").alias("total_cases_lag2"),
    )
    return table.dropna()


def gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather with gaps filled forward, then backward, then with 0."""
    ww = read_table(spark, data_dir, "weekly_weather")
    return fill_gaps(ww, KEY, WEATHER)


def minimum_history_filter(spark: SparkSession, data_dir: str, window: int = 24, horizon: int = 12) -> DataFrame:
    """Rows of municipalities with at least window + horizon weekly rows."""
    return with_min_history(read_table(spark, data_dir, "weekly_cases"), KEY, window + horizon)


def one_step_samples(spark: SparkSession, data_dir: str, lookback: int = 12) -> DataFrame:
    """Previous ``lookback`` weekly values as input, the next value as target."""
    wc = read_table(spark, data_dir, "weekly_cases")
    series = wc.select("city_id", "date", series_value(null_as_zero=True).alias("value"))
    return samples.one_step(series, KEY, "value", lookback)


def model_inputs(table: DataFrame) -> list[str]:
    """The 42 model inputs of the feature table, in column order."""
    return [c for c in table.columns if c not in ("city_id", "date", "cases")]


def multi_step_samples(spark: SparkSession, data_dir: str, lookback: int = 24, horizon: int = 12) -> DataFrame:
    """24 complete feature rows as input, the next 12 weekly counts as target."""
    table = build_feature_table(spark, data_dir).dropna()
    return samples.multi_step(table, KEY, model_inputs(table), "cases", lookback, horizon)


def samples_as_known(spark: SparkSession, data_dir: str, lookback: int = 24, horizon: int = 12) -> DataFrame:
    """Training samples whose inputs are the weekly counts as they were known on each Monday; the targets are final.

    A version of a record counts from the first Monday after it came until the one after the next version came.  Only
    these changes are summed, so no past state of the records is built again.
    """
    reports, munis = read_table(spark, data_dir, "case_reports"), read_table(spark, data_dir, "municipalities")
    later = F.lag("ingested_at").over(Window.partitionBy("report_id").orderBy(*version_order()))
    versions = judge(reports.withColumn("_replaced_at", later), munis).filter("reason IS NULL")
    monday_after = lambda ts: F.date_add(monday_start(utc_date(ts)), 7)
    counted = versions.select(
        "city_id", monday_start("onset_date").alias("week"), F.coalesce("cases", F.lit(0)).alias("cases"),
        monday_after("ingested_at").alias("_from"), monday_after("_replaced_at").alias("_to"),
    )

    final = counted.filter("_to IS NULL").groupBy("city_id", "week").agg(F.sum("cases").alias("cases"))
    span = final.groupBy("city_id").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    start, end = F.date_add("first", 7 * lookback), F.date_sub("last", 7 * (horizon - 1))
    mondays = span.filter(start <= end).select("city_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))).alias("date"))

    # How the count of a week changes with its age in weeks; at most one change for each age up to the lookback.
    age = lambda day: F.when(day.isNotNull(), F.greatest(F.lit(1), (F.datediff(day, "week") / 7).cast("int")))
    change = lambda day, sign: F.struct(age(day).alias("age"), (F.col("cases") * sign).alias("by"))
    changes = (
        counted.select("city_id", "week", F.inline(F.array(change(F.col("_from"), 1), change(F.col("_to"), -1))))
        .filter(F.col("age").isNotNull() & (F.col("age") <= lookback))
        .groupBy("city_id", "week", "age")
        .agg(F.sum("by").alias("by"))
    )
    by_age = changes.groupBy("city_id", "week").agg(F.collect_list(F.struct("age", "by")).alias("_changes"))
    so_far = lambda a: F.aggregate(F.filter("_changes", lambda c: c["age"] <= a), F.lit(0).cast("bigint"), lambda t, c: t + c["by"])
    known = by_age.select(
        "city_id", "week", F.explode(F.transform(F.sequence(F.lit(1), F.lit(lookback)), lambda a: F.struct(a.alias("age"), so_far(a).alias("n")))).alias("_k")
    ).select("city_id", F.date_add("week", 7 * F.col("_k.age")).alias("date"), (lookback - F.col("_k.age")).alias("at"), F.col("_k.n").alias("n"))
    ahead = final.select("city_id", "week", "cases", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("at")).select(
        "city_id", F.date_sub("week", 7 * F.col("at")).alias("date"), "at", F.col("cases").alias("n")
    )

    def in_order(cells: DataFrame, name: str) -> DataFrame:
        held = F.map_from_entries(F.collect_list(F.struct("at", "n")))
        return cells.groupBy("city_id", "date").agg(held.alias(name))

    def filled(name: str, length: int):
        return F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda i: F.coalesce(F.try_element_at(name, i), F.lit(0).cast("bigint"))).alias(name)

    return (
        mondays.join(in_order(known, "known"), ["city_id", "date"], "left")
        .join(in_order(ahead, "target"), ["city_id", "date"], "left")
        .select("city_id", "date", filled("known", lookback), filled("target", horizon))
    )


def point_horizon_samples(spark: SparkSession, data_dir: str, window: int = 8, horizon: int = 1) -> DataFrame:
    """Eight climate weeks as input, the case total one week later as target."""
    table = climate_feature_table(spark, data_dir)
    return samples.point_horizon(table, KEY, CLIMATE_FEATURES, "total_cases", window, horizon)


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts min-max scaled with statistics fitted over all municipalities."""
    wc = read_table(spark, data_dir, "weekly_cases")
    series = wc.select("city_id", "date", series_value(null_as_zero=True).cast("double").alias("value"))
    lo, hi = scaling.fit_minmax(series, "value")
    return scaling.apply_minmax(series, "value", lo, hi).select("city_id", "date", "value", "min", "max", "scaled")


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weather standardized per municipality with population statistics."""
    ww = read_table(spark, data_dir, "weekly_weather")
    stats = scaling.fit_standard(ww, KEY, WEATHER)
    out = scaling.apply_standard(ww, stats, KEY, WEATHER)
    return out.select(
        "city_id", "date", *[f"{c}_z" for c in WEATHER],
        *[x for c in WEATHER for x in (f"{c}_mean", f"{c}_sd")],
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality: last 52 weeks test, then an 80/20 train/validation cut."""
    wc = read_table(spark, data_dir, "weekly_cases").select("city_id", "date")
    return splits.chronological_split(wc, KEY).select("city_id", "date", "position", "split")


def seeded_random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/10/10 assignment from a hash of (seed, city, date)."""
    wc = read_table(spark, data_dir, "weekly_cases").select("city_id", "date")
    return splits.seeded_split(wc, KEY, seed)
