"""Weekly rollups of keyed daily or per-record observations.

``weekly_rollup`` is the sparse form (a key-week exists only if it has rows);
``dense_weekly`` fills every week between each key's own first and last week.
Both are hash aggregations with map-side partial aggregation, so a key that
holds a third of all rows is pre-aggregated on every mapper before the shuffle
and never funnels raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.weeks import week_label


def _sum(c: str, empty_sum: int | float | None) -> Column:
    s = F.sum(c)
    return (F.coalesce(s, F.lit(empty_sum)) if empty_sum is not None else s).alias(c)


def weekly_rollup(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
    week: str = "monday_start",
    empty_sum: int | float | None = 0,
    extra: Sequence[Column] = (),
    out_date: str = "date",
) -> DataFrame:
    """Sum ``sums`` and average ``means`` per key and week.

    Columns absent from ``df`` are ignored.  ``empty_sum`` is the value of a sum
    over only nulls (0 by default; pass ``None`` to keep null, which is what a
    null-preserving merge needs).
    """
    present = set(df.columns)
    aggs = [_sum(c, empty_sum) for c in sums if c in present]
    aggs += [F.avg(c).alias(c) for c in means if c in present]
    aggs += list(extra)
    if not aggs:
        aggs = [F.count("*").alias("n_rows")]
    return df.groupBy(*keys, week_label(date_col, week).alias(out_date)).agg(*aggs)


def dense_weekly(
    weekly: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    zero_fill: Sequence[str] = (),
) -> DataFrame:
    """Add the missing weeks of a sparse weekly table; ``zero_fill`` columns are 0
    in added weeks, the others null."""
    following = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap = F.sequence(F.col(date_col), F.coalesce(F.date_sub("_next", 7), date_col), F.expr("INTERVAL 7 DAYS"))
    weeks = weekly.withColumn("_next", following).withColumn("_week", F.explode(gap))
    known = F.col("_week") == F.col(date_col)
    return weeks.select(
        *keys,
        F.col("_week").alias(date_col),
        *[
            F.when(known, F.coalesce(c, F.lit(0)) if c in zero_fill else F.col(c))
            .otherwise(F.lit(0) if c in zero_fill else F.lit(None)).cast(weekly.schema[c].dataType).alias(c)
            for c in weekly.columns
            if c not in (*keys, date_col)
        ],
    )
