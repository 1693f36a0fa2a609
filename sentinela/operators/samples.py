"""Training samples cut from keyed weekly series with sliding row frames.

Every sample is built inside the key's window partition, so samples never mix
keys.  A weekly series has at most one row per key and week, so frames and
window partitions stay small however large the table grows; the samples table
itself is ``lookback`` times the input, so build it last and persist it when a
model trains on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_step(
    series: DataFrame, keys: Sequence[str], value: str, lookback: int, date_col: str = "date"
) -> DataFrame:
    """For every row with at least ``lookback`` earlier rows: x the previous
    ``lookback`` values (oldest first), y the row's value, date the row's date."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    x = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(-lookback, -1))
    return (
        series.select(*keys, date_col, x.alias("x"), F.col(value).cast("double").alias("y"))
        .filter(F.size("x") == lookback)
    )


def multi_step(
    table: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    lookback: int,
    horizon: int,
    date_col: str = "date",
    last_date: str | None = None,
) -> DataFrame:
    """Samples anchored at row i: x rows i..i+L-1 (each the feature array), y the
    target of rows i+L..i+L+H-1, start_date the date of row i+L.  A key with n
    rows gives max(0, n-L-H+1) samples.

    ``last_date``, when given, names a column for the date of the last target row:
    weeks may be absent, so it does not follow from start_date."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    row = F.array(*[F.col(c).cast("double") for c in features])
    x = F.collect_list(row).over(w.rowsBetween(0, lookback - 1))
    y = F.collect_list(F.col(target).cast("double")).over(w.rowsBetween(lookback, lookback + horizon - 1))
    last = [F.lead(date_col, lookback + horizon - 1).over(w).alias(last_date)] if last_date else []
    return (
        table.select(*keys, F.lead(date_col, lookback).over(w).alias("start_date"), x.alias("x"), y.alias("y"), *last)
        .filter((F.size("x") == lookback) & (F.size("y") == horizon))
    )


def point_horizon(
    table: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    window: int,
    horizon: int = 1,
    date_col: str = "date",
) -> DataFrame:
    """Samples anchored at their target row t: x the ``window`` rows ending
    ``horizon`` rows before t, y the target at t, target_date t's date."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    row = F.array(*[F.col(c).cast("double") for c in features])
    x = F.collect_list(row).over(w.rowsBetween(-(window + horizon - 1), -horizon))
    return (
        table.select(*keys, F.col(date_col).alias("target_date"), x.alias("x"), F.col(target).alias("y"))
        .filter(F.size("x") == window)
    )
