"""Window features over keyed weekly series.

All features of a table share one window specification (partition by key, order
by date), so Spark plans a single exchange, a single sort and one Window
operator for every lag and moving mean together.  Lags and moving means count
rows, not calendar weeks; run a dense rollup first for calendar semantics.
A weekly series holds at most one row per key and week, so no window
partition grows with the data volume.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_date(keys: Sequence[str], date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(date_col)


def lag_columns(col: str, lags: Iterable[int], w) -> list[Column]:
    """``{col}_lag{L}``: the value L rows earlier in the key (null if none)."""
    return [F.lag(col, L).over(w).alias(f"{col}_lag{L}") for L in lags]


def mean_columns(col: str, windows: Iterable[int], w, suffix: str = "mm") -> list[Column]:
    """``{col}_mm{n}``: mean of the non-null values among the current row and the
    n-1 before it; partial frames allowed; null if all are null."""
    return [F.avg(col).over(w.rowsBetween(1 - n, 0)).alias(f"{col}_{suffix}{n}") for n in windows]


def series_value(cases: str = "cases", total: str = "total_cases", null_as_zero: bool = False) -> Column:
    """The plotted count: ``cases``, or ``total_cases`` when it is null."""
    v = F.coalesce(cases, total)
    return F.coalesce(v, F.lit(0)) if null_as_zero else v


def seasonal_columns(date_col: str, origin: dt.date, period_weeks: int = 52) -> list[Column]:
    """``s_sin``/``s_cos`` of the week count since ``origin`` and the calendar month.

    ``origin`` is the earliest date of the whole table; keep it with a model so
    later scoring uses the same phase.
    """
    wk = F.datediff(F.col(date_col), F.lit(origin)) / 7.0
    angle = wk * (2 * math.pi / period_weeks)
    return [F.sin(angle).alias("s_sin"), F.cos(angle).alias("s_cos"), F.month(date_col).alias("month")]


def earliest_date(df: DataFrame, date_col: str = "date") -> dt.date | None:
    """The table-wide earliest date (one scalar)."""
    return df.agg(F.min(date_col)).first()[0]


def fill_gaps(df: DataFrame, keys: Sequence[str], columns: Sequence[str], date_col: str = "date") -> DataFrame:
    """Nulls take the latest earlier non-null value of the key, else the earliest
    later one, else 0.  Rows are not added."""
    w = by_date(keys, date_col)
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    # The next known value is the last one seen on the way back; a frame that grows costs linear time.
    bwd = Window.partitionBy(*keys).orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {
            c: F.coalesce(
                F.col(c), F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd), F.lit(0.0)
            )
            for c in columns
        }
    )


def last_rows(df: DataFrame, keys: Sequence[str], n: int, date_col: str = "date", out: str = "rank_from_end") -> DataFrame:
    """The ``n`` latest rows per key with their rank from the end (1 = latest).
    Spark applies the limit per key before the shuffle (WindowGroupLimit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)


def with_min_history(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Rows of keys having at least ``min_rows`` rows."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") >= min_rows).drop("_n")
    return df.join(counts, list(keys), "left_semi")
