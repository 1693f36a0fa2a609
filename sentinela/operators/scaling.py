"""Feature scaling with statistics kept apart from the data they scale.

Fitting produces a small statistics table (one row globally, or one row per
key); applying joins it back, so the same statistics can scale later data and
invert forecasts.  Constant columns scale to 0 (min-max) or divide by 1
(standard), and the standard deviation is the population one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Global min and max of ``col`` (two scalars)."""
    row = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    return row[0], row[1]


def apply_minmax(df: DataFrame, col: str, lo: float | None, hi: float | None, out: str = "scaled") -> DataFrame:
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    v = F.col(col).cast("double")
    return df.withColumns(
        {
            "min": lo_c,
            "max": hi_c,
            out: F.when(hi_c == lo_c, F.lit(0.0)).otherwise((v - lo_c) / (hi_c - lo_c)),
        }
    )


def invert_minmax(df: DataFrame, scaled: str = "scaled", out: str = "value") -> DataFrame:
    return df.withColumn(out, F.col("min") + F.col(scaled) * (F.col("max") - F.col("min")))


def fit_standard(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key: ``{c}_mean`` and population ``{c}_sd`` over non-null values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return df.groupBy(*keys).agg(*aggs)


def apply_standard(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Add ``{c}_z`` = (c − mean) / sd, dividing by 1 when sd is 0."""
    joined = df.join(stats, list(keys), "left")
    return joined.withColumns(
        {
            f"{c}_z": (F.col(c) - F.col(f"{c}_mean"))
            / F.when(F.col(f"{c}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_sd"))
            for c in cols
        }
    )
