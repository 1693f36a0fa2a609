"""Dashboard, listing and naive-forecast jobs over the stored weekly tables.

Every job takes the folder holding the tables and returns a DataFrame covering
all municipalities at once (the dashboard's per-city requests become filters on
these results).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import round_half_up
from sentinela.functions.text import client_slug
from sentinela.operators import audit, forecast, indicators
from sentinela.operators.merge import insert_if_absent
from sentinela.operators.ranking import global_row_number
from sentinela.operators.series import last_rows, series_value
from sentinela.sources.tables import FORECASTS, read_table
from sentinela.storage import write_version

KEY = ["city_id"]
HORIZON = 12
# Cutoffs of the naive backtest (Mondays, half a year apart).
BACKTEST_CUTOFFS = (dt.date(2023, 7, 3), dt.date(2024, 1, 1), dt.date(2024, 7, 1), dt.date(2025, 1, 6))
LEDGER_RUN_AT = dt.datetime(2025, 8, 15, tzinfo=dt.timezone.utc)


def _weekly_series(spark: SparkSession, data_dir: str, null_as_zero: bool = True) -> DataFrame:
    wc = read_table(spark, data_dir, "weekly_cases")
    return wc.select("city_id", "date", series_value(null_as_zero=null_as_zero).alias("value"))


def city_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators per municipality and display range: last count, change, trend,
    four-week mean, point count and the naive outlook."""
    ranged = indicators.range_series(_weekly_series(spark, data_dir), KEY)
    return indicators.snapshot(ranged, KEY)


def range_series_with_ma4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series per municipality and display range with the four-week display mean."""
    ranged = indicators.range_series(_weekly_series(spark, data_dir), KEY)
    return ranged.select("city_id", "period", "date", F.col("value").alias("cases"), "ma4")


def dashboard_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's weekly case series with its position in date order."""
    s = _weekly_series(spark, data_dir, null_as_zero=False)
    w = Window.partitionBy("city_id").orderBy("date")
    return s.select("city_id", "date", F.col("value").alias("cases"), F.row_number().over(w).cast("int").alias("position"))


def history_with_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Observed series with temperature plus ``horizon`` naive forecast weeks per
    municipality, flagged ``predicted``; ``last_observed`` on every row."""
    wc = read_table(spark, data_dir, "weekly_cases")
    ww = read_table(spark, data_dir, "weekly_weather").select("city_id", "date", "temp")
    history = wc.select("city_id", "date", series_value().alias("cases")).join(ww, ["city_id", "date"], "left")
    last = history.groupBy("city_id").agg(
        F.max("date").alias("last_observed"), F.max_by("cases", "date").alias("_last_value")
    )
    future = last.select(
        "city_id", "last_observed", "_last_value", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k")
    ).select(
        "city_id",
        F.date_add("last_observed", F.col("_k") * 7).alias("date"),
        F.coalesce("_last_value", F.lit(0)).alias("cases"),
        F.lit(None).cast("double").alias("temp"),
        F.lit(True).alias("predicted"),
        "last_observed",
    )
    observed = history.join(last.select("city_id", "last_observed"), "city_id").select(
        "city_id", "date", "cases", "temp", F.lit(False).alias("predicted"), "last_observed"
    )
    return observed.unionByName(future)


def naive_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The served forecast: each municipality's last weekly count repeated ``horizon`` weeks."""
    return forecast.naive_forecast(_weekly_series(spark, data_dir), KEY, horizon)


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive forecast replayed from several cutoffs, scored per municipality."""
    pairs = forecast.backtest_pairs(_weekly_series(spark, data_dir), KEY, BACKTEST_CUTOFFS, HORIZON)
    return forecast.error_metrics(pairs, KEY).select("city_id", "n", "mae", "rmse", "smape")


def error_by_horizon_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive-forecast error by lead time over all municipalities and cutoffs."""
    pairs = forecast.backtest_pairs(_weekly_series(spark, data_dir), KEY, BACKTEST_CUTOFFS, HORIZON)
    return forecast.error_metrics(pairs, ["step"]).select(
        F.col("step").cast("int").alias("step"), "n", "mae", "mse", "rmse", "smape"
    )


def best_forecast_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's forecast by the simple forecaster that erred least there in the backtest, with an error band
    that holds the middle four fifths of its errors."""
    series = _weekly_series(spark, data_dir)
    latest = series.groupBy("city_id").agg(F.max("date").alias("cutoff"))
    cutoffs = latest.select("city_id", F.explode(F.array(*map(F.lit, BACKTEST_CUTOFFS))).alias("cutoff"))
    actual = series.select("city_id", "date", F.col("value").cast("double").alias("y"))
    errors = forecast.simple_forecasts(series, cutoffs, KEY, HORIZON).join(actual, ["city_id", "date"]).withColumn("_e", F.col("y") - F.col("p"))
    scored = errors.groupBy("city_id", "model").agg(
        F.avg(F.abs("_e")).alias("mae"), F.percentile("_e", F.array(F.lit(0.1), F.lit(0.9))).alias("_band")
    )
    order = F.array_position(F.array(*map(F.lit, forecast.SIMPLE_MODELS)), F.col("model"))
    best = scored.groupBy("city_id").agg(F.min_by(F.struct("model", "mae", "_band"), F.struct("mae", order)).alias("_best"))
    chosen = F.coalesce("_best.model", F.lit(forecast.SIMPLE_MODELS[0]))
    edge = lambda i: F.greatest(F.lit(0.0), F.col("p") + F.col("_best._band")[i])
    return (
        forecast.simple_forecasts(series, latest, KEY, HORIZON)
        .join(best, "city_id", "left")
        .filter(F.col("model") == chosen)
        .select(
            "city_id", "step", "date", "model", F.col("p").alias("yhat"),
            *[F.when(F.col("_best").isNotNull(), edge(i)).alias(name) for i, name in enumerate(("lower", "upper"))], "_best.mae",
        )
    )


def ledger_rows(forecasts: DataFrame, run_at: dt.datetime, horizon: int, metrics: DataFrame | None = None) -> DataFrame:
    """One ledger row per (city, model) from long forecast rows (city_id, step, date, yhat, model).

    ``metrics`` may give one row of errors per city (mae, rmse, smape); cities without any keep a null."""
    g = forecasts.groupBy("city_id", "model").agg(
        F.min("date").alias("start_date"),
        F.sort_array(F.collect_list(F.struct("step", "yhat"))).alias("_steps"),
    )
    errors = F.lit(None)
    if metrics is not None:
        named = F.create_map(*[x for m in ("mae", "rmse", "smape") for x in (F.lit(m), F.col(m))])
        g, errors = g.join(metrics.select("city_id", named.alias("_errors")), "city_id", "left"), F.col("_errors")
    return g.select(
        "city_id",
        F.lit(run_at).cast("timestamp").alias("run_at"),
        F.col("model").alias("model_name"),
        F.lit(horizon).cast("int").alias("horizon"),
        "start_date",
        F.transform("_steps", lambda s: s["yhat"]).alias("yhat"),
        F.lit(None).cast("array<double>").alias("lower"),
        F.lit(None).cast("array<double>").alias("upper"),
        errors.cast("map<string,double>").alias("metrics"),
    )


def forecast_ledger(
    spark: SparkSession, data_dir: str, ledger: str | None = None, run_at: dt.datetime = LEDGER_RUN_AT,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Record this run's naive forecasts in the ledger (keys already present keep
    their stored row) and return the ledger's new version.

    ``ledger`` is the path of the current ledger version; without it the ledger
    starts empty.  ``metrics`` are errors per municipality to record with them.
    """
    rows = ledger_rows(forecast.naive_forecast(_weekly_series(spark, data_dir), KEY, HORIZON), run_at, HORIZON, metrics)
    target = spark.read.schema(FORECASTS).parquet(ledger) if ledger else spark.createDataFrame([], FORECASTS)
    merged = insert_if_absent(target, rows, ["city_id", "run_at", "model_name"])
    return write_version(merged, "forecasts")


def forecast_ledger_metrics(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Record this run's naive forecasts together with the errors of their backtest."""
    return forecast_ledger(spark, data_dir, ledger, metrics=naive_backtest(spark, data_dir))


def weekly_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = read_table(spark, data_dir, "weekly_cases")
    ww = read_table(spark, data_dir, "weekly_weather").select("city_id", "date", "temp")
    w = Window.partitionBy("city_id").orderBy("date").rowsBetween(-3, 0)
    rows = wc.select("city_id", "date", series_value().alias("cases")).join(ww, ["city_id", "date"], "left")
    return rows.withColumn("ma4", round_half_up(F.avg(F.coalesce("cases", F.lit(0))).over(w)))


def weekly_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV folder per municipality (header date,cases,temp,ma4, rows in
    date order, nulls empty) and return the exported rows."""
    rows = weekly_export_rows(spark, data_dir)
    target = out_dir or write_target(spark, "weekly_csv_export")
    (
        rows.repartition("city_id")
        .sortWithinPartitions("city_id", "date")
        .select("city_id", F.date_format("date", "yyyy-MM-dd").alias("date"), "cases", "temp", "ma4")
        .write.partitionBy("city_id")
        .option("header", True)
        .mode("errorifexists")
        .csv(target)
    )
    return rows.select("city_id", "date", "cases", "temp", "ma4")


def write_target(spark: SparkSession, table: str) -> str:
    from sentinela.storage import new_version_path

    return new_version_path(spark, table)


def weekly_cases_legacy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly cases under city names with text dates (old layout)."""
    wc = read_table(spark, data_dir, "weekly_cases")
    m = read_table(spark, data_dir, "municipalities").select("city_id", F.col("name").alias("city"))
    return wc.join(m, "city_id").select(
        "city_id", "city", F.date_format("date", "yyyy-MM-dd").alias("date"), "cases",
        F.coalesce("total_cases", "cases").alias("total_cases"),
    )


def weather_weekly_legacy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weekly weather under city names with text dates (old layout)."""
    ww = read_table(spark, data_dir, "weekly_weather")
    m = read_table(spark, data_dir, "municipalities").select("city_id", F.col("name").alias("city"))
    return ww.join(m, "city_id").select(
        "city_id", "city", F.date_format("date", "yyyy-MM-dd").alias("date"), "temp", "prec", "umid"
    )


def last_n_weeks(spark: SparkSession, data_dir: str, n: int = 52) -> DataFrame:
    """Each municipality's latest ``n`` weekly rows, ranked from the end."""
    s = _weekly_series(spark, data_dir, null_as_zero=False)
    return last_rows(s, KEY, n).select(
        "city_id", "date", F.col("value").alias("cases"), F.col("rank_from_end").cast("int")
    )


def first_n_by_key(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored weekly rows in key order, as an inspection listing."""
    wc = read_table(spark, data_dir, "weekly_cases")
    top = wc.orderBy("city_id", "date").limit(n)
    # Numbering the at most n listed rows is a single small task by design.
    w = Window.orderBy("city_id", "date")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "city_id", "date", "cases", "total_cases")


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of municipalities with weekly case data, sorted, with URL slugs."""
    wc = read_table(spark, data_dir, "weekly_cases").select("city_id")
    m = read_table(spark, data_dir, "municipalities")
    names = m.join(wc, "city_id", "left_semi").select(F.col("name").alias("city")).distinct()
    ranked = global_row_number(names, ["city"])
    return ranked.select(F.col("position").cast("int").alias("position"), "city", client_slug("city").alias("slug"))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, first and last week per municipality and over the whole table."""
    return audit.coverage(read_table(spark, data_dir, "weekly_cases"), "city_id")
