"""Train/validation/test assignment of keyed weekly rows.

``chronological_split`` cuts each key by time; ``seeded_split`` assigns rows by a
hash of (seed, key, date), so the result does not depend on partitioning, row
order or reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chronological_split(
    df: DataFrame, keys: Sequence[str], test_rows: int = 52, train_share: float = 0.8, date_col: str = "date"
) -> DataFrame:
    """Per key: the last min(test_rows, n) rows are 'test'; of the r earlier rows
    the first floor(train_share·r) are 'train', the rest 'validation'.
    Adds ``position`` (1-based by date) and ``split``."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    n = F.count("*").over(Window.partitionBy(*keys))
    pos = F.row_number().over(w)
    out = df.withColumn("position", pos.cast("int")).withColumn("_n", n)
    test = F.least(F.lit(test_rows), F.col("_n"))
    r = F.col("_n") - test
    n_train = F.floor(F.lit(train_share) * r + F.lit(1e-9))
    split = (
        F.when(F.col("position") > r, "test").when(F.col("position") <= n_train, "train").otherwise("validation")
    )
    return out.withColumn("split", split).drop("_n")


def seeded_split(
    df: DataFrame, keys: Sequence[str], seed: int = 42, shares: tuple[float, float] = (0.8, 0.1), date_col: str = "date"
) -> DataFrame:
    """'train', 'validation' or 'test' from a 64-bit hash of (seed, key, date)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col(date_col))
    u = F.pmod(h, F.lit(1_000_000)) / 1_000_000.0
    train, val = shares
    return df.withColumn(
        "split", F.when(u < train, "train").when(u < train + val, "validation").otherwise("test")
    )
