"""Dashboard series and indicators for every municipality and display range.

Display ranges keep the rows dated on or after the series' own last date minus
6, 12 or 24 calendar months (``add_months`` clamps to month end), or all rows.
The four-week display mean restarts at each range's first row.  Ranges are a
literal list exploded onto each row, so all ranges of all cities are computed
in one pass with one exchange on the city key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numbers import change_pct, round_half_up, trend_label

# Display ranges: label and trailing months (None keeps every row).
PERIODS = (("6m", 6), ("12m", 12), ("24m", 24), ("all", None))


def _periods_column():
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("period"), F.lit(m).cast("int").alias("months"))
                for p, m in PERIODS
            ]
        )
    ).alias("_p")


def range_series(series: DataFrame, keys: Sequence[str], value: str = "value", date_col: str = "date") -> DataFrame:
    """Rows kept per (key, period) with the display mean ``ma4`` (mean of the value
    over the row and up to three earlier kept rows, rounded half up)."""
    last = F.max(date_col).over(Window.partitionBy(*keys))
    expanded = series.withColumn("_last", last).select("*", _periods_column())
    months = F.col("_p.months")
    kept = expanded.filter(
        months.isNull() | (F.col(date_col) >= F.add_months(F.col("_last"), -months))
    ).withColumn("period", F.col("_p.period"))
    w = Window.partitionBy(*keys, "period").orderBy(date_col)
    return kept.select(
        *keys,
        "period",
        date_col,
        value,
        round_half_up(F.avg(value).over(w.rowsBetween(-3, 0))).alias("ma4"),
        F.lag(value, 1).over(w).alias("_prev"),
    )


def snapshot(ranged: DataFrame, keys: Sequence[str], value: str = "value", date_col: str = "date", horizon: int = 12) -> DataFrame:
    """Indicators per (key, period): last value and date, previous value (0 if
    none), change, trend label, display mean, point count and naive outlook."""
    g = ranged.groupBy(*keys, "period").agg(
        F.max_by(F.struct(date_col, value, "_prev", "ma4"), date_col).alias("_l"),
        F.count("*").alias("n_points"),
    )
    last = F.col(f"_l.{value}")
    prev = F.coalesce(F.col("_l._prev"), F.lit(0)).cast("bigint")
    pct = change_pct(prev, last)
    return g.select(
        *keys,
        "period",
        F.col(f"_l.{date_col}").alias("last_date"),
        last.alias("last_cases"),
        prev.alias("prev_cases"),
        pct.alias("change_pct"),
        trend_label(pct).alias("trend"),
        F.col("_l.ma4").alias("ma4"),
        "n_points",
        last.alias("outlook"),
    )
