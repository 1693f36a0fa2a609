"""Global ordering without funnelling rows into one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single
task.  ``global_row_number`` instead range-partitions the rows, writes them once
with their place in their partition, and adds the row count of all earlier
partitions (a table of one row per partition, broadcast back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.storage import write_version

# Bits that ``monotonically_increasing_id`` gives to the place within a partition.
PLACE_BITS = 33


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the order of ``order_cols``, ascending unless a column says otherwise.

    The order must be total (no ties) for the numbering to be deterministic.
    """
    # Counts and rows must come from one partitioning, so both are read from the written copy.
    placed = write_version(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_place", F.monotonically_increasing_id()),
        "ranked_rows",
    ).withColumn("_part", F.shiftright("_place", PLACE_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    return placed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + place + 1).alias(out)
    )
