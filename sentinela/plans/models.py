"""Forecast model jobs: training, search, scoring and backtests.

Samples are cut per municipality with window functions, scaled with statistics
fitted on training rows only, and fitted with the distributed windowed model of
:mod:`sentinela.models.linear`.  Held-out rows never reach a scaler or a fit.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.models.boosted import bin_edges, boosted_tree_errors
from sentinela.models.linear import (
    WindowModel,
    bundle_metadata,
    fit_multi_output,
    fit_window_model,
    flat,
    load_bundle,
    metrics,
    save_bundle,
    score_pairs,
    trial_table,
)
from sentinela.operators import samples, splits
from sentinela.operators.series import earliest_date, fill_gaps, series_value
from sentinela.plans.dashboard import BACKTEST_CUTOFFS
from sentinela.plans.features import (
    CLIMATE_FEATURES,
    WEATHER,
    cases_with_weather,
    climate_feature_table,
    model_inputs,
    weekly_features,
)
from sentinela.sources.tables import read_table
from sentinela.storage import write_version

KEY = ["city_id"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = read_table(spark, data_dir, "weekly_cases")
    return wc.select("city_id", "date", series_value(null_as_zero=True).cast("double").alias("value"))


def _tail_split(df: DataFrame, date_col: str, lookback: int, share: float = 0.2) -> DataFrame:
    """Per city, the ``position`` of each row and the number of ``rows``.  Of those with ``lookback`` rows before them, the
    last ceil(share·n) are 'validation', the rest 'train'."""
    n = F.count("*").over(Window.partitionBy(*KEY))
    pos = F.row_number().over(Window.partitionBy(*KEY).orderBy(date_col))
    held_out = F.col("position") > F.col("rows") - F.ceil(F.lit(share) * (F.col("rows") - lookback))
    split = F.when(F.col("position") > lookback, F.when(held_out, "validation").otherwise("train"))
    return df.withColumns({"rows": n, "position": pos}).withColumn("split", split)


def _reported(result: DataFrame, table: str, *cached: DataFrame) -> DataFrame:
    """Write a job's result, and only then release what it was computed from."""
    written = write_version(result, table)
    for df in cached:
        df.unpersist()
    return written


# --- univariate -----------------------------------------------------------------


def univariate_model_training(spark: SparkSession, data_dir: str, lookback: int = 12) -> DataFrame:
    """12 weeks in, one week out, on min-max scaled counts; reports MAE and RMSE
    per split (last 52 samples of each city are the test set)."""
    s = samples.one_step(_series(spark, data_dir), KEY, "value", lookback)
    s = splits.chronological_split(s, KEY).persist(StorageLevel.MEMORY_AND_DISK)
    lo, hi = s.filter("split = 'train'").agg(F.min("y"), F.max("y")).first()
    span = (hi - lo) if hi is not None and hi != lo else 1.0
    lo = lo or 0.0
    scaled_x = F.transform("x", lambda v: (v - F.lit(lo)) / F.lit(span))
    train = s.filter("split = 'train'")
    model = fit_window_model(
        train, scaled_x, F.array((F.col("y") - F.lit(lo)) / F.lit(span)), 1, "univariate", lookback, ["value"]
    )
    scored = s.withColumn("p", F.array(model.predict_column(scaled_x)[0] * F.lit(span) + F.lit(lo)))
    scored = scored.withColumn("ya", F.array("y"))
    pairs = score_pairs(scored, ["city_id", "split"], "ya", "p", 1)
    scalers = spark.createDataFrame([("value", float(lo), float(lo + span))], "feature string, min double, max double")
    path = save_bundle(spark, model, scalers, {"scaling": "minmax"})
    out = metrics(pairs, ["split"]).withColumn("bundle", F.lit(path))
    return _reported(out.select("split", "n", "mae", "rmse", "mse", "smape", "bundle"), "univariate_metrics", s)


# --- multi-horizon ------------------------------------------------------------------


def _standardize(table: DataFrame, cols: list[str], fit_rows: DataFrame) -> tuple[DataFrame, dict]:
    """Global population standardization fitted on ``fit_rows``; zero deviation divides by 1."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = fit_rows.agg(*aggs).first().asDict()
    stats = {c: (row[f"{c}__m"] or 0.0, row[f"{c}__s"] or 1.0) for c in cols}
    stats = {c: (m, s if s else 1.0) for c, (m, s) in stats.items()}
    scaled = table.select(
        *[
            ((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c)
            for c in table.columns
        ]
    )
    return scaled, stats


def _model_table(joined: DataFrame, origin: dt.date | None) -> DataFrame:
    """Feature rows of every week with a count.  Gaps in the weather are filled, so a city loses only the rows
    before its longest lag."""
    filled = fill_gaps(joined.filter(F.col("cases").isNotNull()), KEY, WEATHER)
    return weekly_features(filled, origin).dropna()


def _train_multi_horizon(spark: SparkSession, data_dir: str, lookback: int, horizon: int) -> tuple[DataFrame, DataFrame, WindowModel, dict, str]:
    """Fit and save the model; returns its samples, the cached table they are cut from, the model, its scalers and the
    folder of its bundle.

    Samples repeat each row of the table up to ``lookback`` times, so they are cut anew for each pass and never kept."""
    origin = earliest_date(read_table(spark, data_dir, "weekly_cases"))
    cached = table = _model_table(cases_with_weather(spark, data_dir), origin).persist(StorageLevel.MEMORY_AND_DISK)
    inputs = model_inputs(table)
    # Chronological cut at the 80th percentile date: scalers and fits see only
    # rows before it, and no training target reaches past it.
    cutoff = table.agg(F.percentile_approx(F.datediff("date", F.lit(dt.date(1970, 1, 1))), 0.8)).first()[0]
    cutoff = dt.date(1970, 1, 1) + dt.timedelta(days=int(cutoff or 0))
    table = table.withColumn("target", F.col("cases").cast("double"))
    fit_rows = table.filter(F.col("date") <= F.lit(cutoff))
    scaled, stats = _standardize(table, [*inputs, "target"], fit_rows)
    s = samples.multi_step(scaled, KEY, inputs, "target", lookback, horizon, last_date="end_date")
    s = s.withColumn(
        "split",
        F.when(F.col("end_date") <= F.lit(cutoff), "train").when(F.col("start_date") > F.lit(cutoff), "validation"),
    ).filter(F.col("split").isNotNull())
    # 24 x 42 standardized inputs: a unit ridge penalty keeps the fit stable
    # when samples are few relative to inputs.
    model = fit_multi_output(
        s.filter("split = 'train'"), flat(F.col("x")), F.col("y"), horizon, "multi_horizon", lookback, inputs,
        reg_param=1.0,
    )
    scalers = spark.createDataFrame(
        [(c, float(m), float(sd)) for c, (m, sd) in stats.items()], "feature string, mean double, sd double"
    )
    extra = {"target": "cases", "cutoff": cutoff, "seasonal_origin": origin}
    return s, cached, model, stats, save_bundle(spark, model, scalers, extra)


def _unscale(c: Column, stats: tuple[float, float]) -> Column:
    m, sd = stats
    return F.transform(c, lambda v: v * F.lit(sd) + F.lit(m))


def multi_horizon_model_training(spark: SparkSession, data_dir: str, lookback: int = 24, horizon: int = 12) -> DataFrame:
    """One pooled model: 24 weeks of 42 standardized features to the next 12
    weekly counts.  Saves the bundle and returns validation error by step."""
    s, table, model, stats, path = _train_multi_horizon(spark, data_dir, lookback, horizon)
    scored = s.withColumn("p", _unscale(model.predict_column(flat(F.col("x"))), stats["target"])).withColumn(
        "ya", _unscale(F.col("y"), stats["target"])
    )
    pairs = score_pairs(scored, ["city_id", "split"], "ya", "p", horizon)
    out = metrics(pairs, ["split", "step"]).withColumn("bundle", F.lit(path)).select(
        "split", F.col("step").cast("int").alias("step"), "n", "mae", "rmse", "smape", "bundle"
    )
    return _reported(out, "multi_horizon_metrics", table)


def latest_window_scoring(
    spark: SparkSession, data_dir: str, bundle: str | None = None, lookback: int = 24, horizon: int = 12
) -> DataFrame:
    """Each municipality's latest complete window scored with a saved
    multi-horizon bundle (its coefficients and scalers are read back from the
    bundle): one row per (city, step) with the forecast date; counts are never
    below 0.  Without ``bundle`` the model is trained and saved first."""
    if bundle is None:
        _, table, _, _, bundle = _train_multi_horizon(spark, data_dir, lookback, horizon)
        table.unpersist()
    model = load_bundle(spark, bundle)
    stats = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{bundle}/scalers").collect()}
    # The season is counted from where it was in training, whatever the table holds now.
    origin = dt.date.fromisoformat(bundle_metadata(spark, bundle)["seasonal_origin"])
    table = _model_table(cases_with_weather(spark, data_dir), origin)
    scaled = table.select(
        *KEY, "date", *[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in model.features]
    )
    lookback = model.lookback
    w = Window.partitionBy(*KEY).orderBy(F.col("date").desc())
    last = scaled.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= lookback)
    windows = (
        last.groupBy(*KEY)
        .agg(
            F.max("date").alias("last_date"),
            F.sort_array(F.collect_list(F.struct("date", F.array(*[F.col(c) for c in model.features]).alias("row")))).alias("_w"),
        )
        .filter(F.size("_w") == lookback)
        .withColumn("x", F.transform("_w", lambda e: e["row"]))
    )
    pred = _unscale(model.predict_column(flat(F.col("x"))), stats["target"])
    return windows.select(*KEY, "last_date", F.posexplode(pred).alias("_i", "yhat")).select(
        *KEY,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add("last_date", (F.col("_i") + 1) * 7).alias("date"),
        F.greatest("yhat", F.lit(0.0)).alias("yhat"),
    )


# --- tuned model search --------------------------------------------------------------


def _tuned_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    wc = read_table(spark, data_dir, "weekly_cases").select("city_id", "date", F.col("cases").cast("double"))
    ww = read_table(spark, data_dir, "weekly_weather")
    rows = wc.filter(F.col("cases").isNotNull()).join(ww, ["city_id", "date"], "left")
    return fill_gaps(rows, KEY, WEATHER).withColumn("y", F.col("cases"))


def hyperparameter_search(
    spark: SparkSession, data_dir: str, n_trials: int = 25, seed: int = 42, n_trees: int = 10
) -> DataFrame:
    """Seeded search for the boosted trees with the least validation error (weeks of cases and weather in, next week's
    cases out) over lookback, depth, row share and learning rate.

    A trial uses only cities with more than lookback + 16 rows and is pruned when fewer than 64 training or 32
    validation samples remain, or when its error is not finite.  All trials are fitted together.  Returns every trial;
    ``is_best`` marks the kept one.
    """
    max_lb = 24
    weeks = _tail_split(_tuned_weeks(spark, data_dir), "date", max_lb).filter(F.col("rows") > max_lb)
    weeks = weeks.persist(StorageLevel.MEMORY_AND_DISK)
    trials = trial_table(n_trials, seed)
    # Samples of each split for every lookback, from one pass.
    enough = weeks.agg(F.count("*").alias("n"), *[
        (F.count_if((F.col("rows") > lb + 16) & (F.col("split") == split)) >= least).alias(f"{split}_{lb}")
        for lb in sorted({t["lookback"] for t in trials}) for split, least in (("train", 64), ("validation", 32))
    ]).first()
    fitted = [t for t in trials if enough[f"train_{t['lookback']}"] and enough[f"validation_{t['lookback']}"]]
    errors: list[float | None] = [None] * n_trials
    if fitted:
        measures = ["cases", *WEATHER]
        seen = weeks.filter(F.col("split").isNull() | (F.col("split") == "train"))
        edges = seen.agg(*bin_edges(measures)).first().asDict()
        for t, mae in zip(fitted, boosted_tree_errors(weeks, KEY, edges, max_lb, fitted, n_trees, seed, enough["n"])):
            errors[t["trial"]] = mae if math.isfinite(mae) else None
    weeks.unpersist()
    best = min((e for e in errors if e is not None), default=None)
    kept = errors.index(best) if best is not None else None
    rows = [
        (*t.values(), "pruned" if e is None else "complete", e, k == kept) for k, (t, e) in enumerate(zip(trials, errors))
    ]
    return write_version(spark.createDataFrame(
        rows,
        "trial int, lookback int, max_depth int, row_share double, learning_rate double, state string, "
        "val_mae double, is_best boolean",
    ), "hyperparameter_trials")


# --- climate model ---------------------------------------------------------------------


def climate_model_training(spark: SparkSession, data_dir: str, window: int = 8, seed: int = 42) -> DataFrame:
    """Eight weeks of weather and lagged cases to next-week cases, with per-city
    scaling fitted on training windows and a seeded 80/10/10 split."""
    table = climate_feature_table(spark, data_dir)
    s = samples.point_horizon(table, KEY, CLIMATE_FEATURES, "total_cases", window, 1)
    s = splits.seeded_split(s, KEY, seed, date_col="target_date").persist(StorageLevel.MEMORY_AND_DISK)
    # Per-city statistics over the rows of training windows (rows weighted by overlap).
    rows = s.filter("split = 'train'").select(*KEY, F.explode("x").alias("row"))
    cells = rows.select(*KEY, F.posexplode("row").alias("f", "v"))
    stats = cells.groupBy(*KEY, "f").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("sd"))
    per_city = stats.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("f", "m", F.when(F.col("sd") > 0, F.col("sd")).otherwise(1.0).alias("sd")))).alias("st")
    )
    scaled_x = F.transform(
        "x", lambda r: F.zip_with(r, F.col("st"), lambda v, st: (v - st["m"]) / st["sd"])
    )
    # A city without a training window is scaled by the statistics of all cities.
    pooled = cells.groupBy("f").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("sd")).orderBy("f").collect()
    common = F.array(*[F.struct(F.lit(r.f).alias("f"), F.lit(r.m).alias("m"), F.lit(r.sd or 1.0).alias("sd")) for r in pooled])
    data = s.join(per_city, KEY, "left").withColumn("st", F.coalesce("st", common)).withColumn("xs", flat(scaled_x))
    model = fit_window_model(
        data.filter("split = 'train'"), F.col("xs"), F.array(F.col("y").cast("double")), 1, "climate", window,
        CLIMATE_FEATURES, reg_param=1e-2,
    )
    scored = data.withColumn("p", model.predict_column(F.col("xs"))).withColumn("ya", F.array(F.col("y").cast("double")))
    pairs = score_pairs(scored, ["city_id", "split"], "ya", "p", 1)
    scalers = per_city.select(*KEY, F.explode("st").alias("s")).select(
        *KEY, F.col("s.f").alias("feature_index"), F.col("s.m").alias("mean"), F.col("s.sd").alias("sd")
    )
    path = save_bundle(spark, model, scalers, {"split_seed": seed, "scaling": "standard per city"})
    out = metrics(pairs, ["split"]).withColumn("bundle", F.lit(path))
    return _reported(out.select("split", "n", "mae", "rmse", "mse", "smape", "bundle"), "climate_metrics", s)


# --- model backtest ----------------------------------------------------------------------


def _recursive_forecast(model: WindowModel, window: Column, horizon: int) -> Column:
    """Feed each one-step prediction back into the window, ``horizon`` times."""
    coef = F.array(*[F.lit(float(v)) for v in model.coefficients[0]])
    b = F.lit(float(model.intercepts[0]))
    lb = model.lookback

    def step(acc, _k):
        dot = F.aggregate(F.zip_with(acc["w"], coef, lambda a, c: a * c), F.lit(0.0), lambda t, v: t + v)
        p = F.greatest(b + dot, F.lit(0.0))
        return F.struct(
            F.concat(F.slice(acc["w"], 2, lb - 1), F.array(p)).alias("w"),
            F.concat(acc["p"], F.array(p)).alias("p"),
        )

    init = F.struct(window.alias("w"), F.array().cast("array<double>").alias("p"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["p"]


def model_backtest(spark: SparkSession, data_dir: str, lookback: int = 12, horizon: int = 12) -> DataFrame:
    """Retrain the one-step model on data up to each cutoff, forecast 12 weeks
    recursively, and score sMAPE, MAE and RMSE per municipality."""
    series = _series(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    s = samples.one_step(series, KEY, "value", lookback).persist(StorageLevel.MEMORY_AND_DISK)
    pairs_all = None
    for cutoff in BACKTEST_CUTOFFS:
        train = s.filter(F.col("date") <= F.lit(cutoff))
        if train.limit(1).count() == 0:
            continue
        model = fit_window_model(train, F.col("x"), F.array("y"), 1, "backtest", lookback, ["value"], reg_param=1e-2)
        w = Window.partitionBy(*KEY).orderBy(F.col("date").desc())
        last = (
            series.filter(F.col("date") <= F.lit(cutoff))
            .withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= lookback)
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("_w"))
            .filter(F.size("_w") == lookback)
            .select(*KEY, F.transform("_w", lambda e: e["value"]).alias("w"))
        )
        fc = last.select(*KEY, F.posexplode(_recursive_forecast(model, F.col("w"), horizon)).alias("_i", "p")).select(
            *KEY, F.lit(cutoff).alias("cutoff"), F.date_add(F.lit(cutoff), (F.col("_i") + 1) * 7).alias("date"), "p"
        )
        pairs = fc.join(series.select(*KEY, "date", F.col("value").alias("y")), [*KEY, "date"])
        pairs_all = pairs if pairs_all is None else pairs_all.unionByName(pairs)
    if pairs_all is None:
        return spark.createDataFrame([], "city_id bigint, n bigint, mae double, rmse double, smape double")
    return _reported(metrics(pairs_all, KEY).select("city_id", "n", "mae", "rmse", "smape"), "backtest_metrics", s, series)
