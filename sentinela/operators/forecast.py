"""Naive forecasting, backtesting and error metrics.

The naive forecast repeats each key's last value; it is the only forecast the
dashboard serves.  The backtest replays it from several cutoffs.  Cutoffs are a
short literal list attached to every row with ``explode`` (no join), and the
forecast-actual pairs are an equi-join on (key, date), so every stage scales
with the number of series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NAIVE_MODEL = "naive_repeat_last"


def last_values(series: DataFrame, keys: Sequence[str], value: str = "value", date_col: str = "date") -> DataFrame:
    """Per key: ``last_date`` and ``last_value`` (the value on the latest date)."""
    return series.groupBy(*keys).agg(
        F.max(date_col).alias("last_date"), F.max_by(value, date_col).alias("last_value")
    )


def naive_forecast(series: DataFrame, keys: Sequence[str], horizon: int = 12, value: str = "value") -> DataFrame:
    """One row per (key, step) for step 1..horizon: date = last date + 7·step,
    yhat = last value (double), model and confidence labels.  ``horizon`` ≤ 0
    gives no rows."""
    last = last_values(series, keys, value)
    if horizon <= 0:
        return last.select(
            *keys, F.lit(0).alias("step"), F.col("last_date").alias("date"), F.lit(0.0).alias("yhat"),
            F.lit(NAIVE_MODEL).alias("model"), F.lit("very_low").alias("confidence"),
        ).filter(F.lit(False))
    return last.select(*keys, "last_date", "last_value", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        *keys,
        "step",
        F.date_add("last_date", F.col("step") * 7).alias("date"),
        F.col("last_value").cast("double").alias("yhat"),
        F.lit(NAIVE_MODEL).alias("model"),
        F.lit("very_low").alias("confidence"),
    )


def backtest_pairs(
    series: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[dt.date],
    horizon: int = 12,
    value: str = "value",
    date_col: str = "date",
) -> DataFrame:
    """Forecast/actual pairs of the naive forecast from each cutoff.

    For every key and cutoff with data on or before the cutoff, the forecast ``p``
    is the latest such value, for dates cutoff + 7·step; a pair exists when the
    key has a row on that date (actual ``y``).  Columns: keys, cutoff, step, date,
    y, p.
    """
    cut = F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    known = series.select(*keys, date_col, value, cut).filter(F.col(date_col) <= F.col("cutoff"))
    origin = known.groupBy(*keys, "cutoff").agg(F.max_by(value, date_col).alias("p"))
    targets = origin.select(
        *keys, "cutoff", "p", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn(date_col, F.date_add("cutoff", F.col("step") * 7))
    actual = series.select(*keys, date_col, F.col(value).alias("y"))
    return targets.join(actual, [*keys, date_col])


def smape_term(y: Column, p: Column) -> Column:
    """|y−p| / ((|y|+|p|)/2); a zero denominator contributes 0."""
    den = (F.abs(y) + F.abs(p)) / 2.0
    return F.when(den == 0, F.lit(0.0)).otherwise(F.abs(y - p) / den)


def error_metrics(pairs: DataFrame, group: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, mae, mse, rmse and smape (percent) per group."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    return (
        pairs.groupBy(*group)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(yc - pc)).alias("mae"),
            F.avg((yc - pc) * (yc - pc)).alias("mse"),
            (F.avg(smape_term(yc, pc)) * 100.0).alias("smape"),
        )
        .withColumn("rmse", F.sqrt("mse"))
    )


#: Simple forecasters, the first one winning ties.
SIMPLE_MODELS = ("repeat_last", "recent_mean", "last_year")


def simple_forecasts(
    series: DataFrame, origins: DataFrame, keys: Sequence[str], horizon: int = 12, value: str = "value", date_col: str = "date"
) -> DataFrame:
    """What each of :data:`SIMPLE_MODELS` forecasts from the rows up to each origin (``keys``, ``cutoff``).

    The forecasts are the latest value, the mean of the latest four (or of all, if fewer), and the value 52 weeks before
    the forecast date, or the latest where there is none.  Origins before a key's first row give none.  Columns: keys,
    cutoff, step, date, model, p.
    """
    recent = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-3, 0)
    rows = series.select(*keys, date_col, F.col(value).cast("double").alias("_last"), F.avg(value).over(recent).alias("_mean"))
    at_origin = (
        rows.join(origins, list(keys))
        .filter(F.col(date_col) <= F.col("cutoff"))
        .groupBy(*keys, "cutoff")
        .agg(F.max_by(F.struct("_last", "_mean"), date_col).alias("_o"))
    )
    steps = at_origin.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    dated = steps.withColumn(date_col, F.date_add("cutoff", F.col("step") * 7))
    year_before = rows.select(*keys, F.date_add(date_col, 364).alias(date_col), F.col("_last").alias("_year"))
    forecasts = (F.col("_o._last"), F.col("_o._mean"), F.coalesce("_year", "_o._last"))
    named = F.array(*[F.struct(F.lit(m).alias("model"), p.alias("p")) for m, p in zip(SIMPLE_MODELS, forecasts)])
    return dated.join(year_before, [*keys, date_col], "left").select(*keys, "cutoff", "step", date_col, F.inline(named))
