"""Contiguous shards of near equal byte size, by global prefix sums.

The rows are range-partitioned in corpus order and written once, each with its place.  The byte totals of the
partitions give what stands before each partition; with the running sum inside it, every row knows its place among
all bytes, and equal parts of the total are the shards.  No task holds more than a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.storage import write_version

#: Bits that ``monotonically_increasing_id`` gives to the place within a partition.
PLACE_BITS = 33


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for what separates it from the next."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(docs: DataFrame, n_shards: int, size: Column, order_by: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 up to ``n_shards`` - 1) and ``slot`` (place in the shard, from 0 without gaps).

    Shards follow each other in ascending ``order_by``, nulls first; each holds its equal part of the sum of
    ``size``, to within about one row.  Rows with equal ``order_by`` keep the order they are read in and may fall
    into two shards; however many there are, they are dealt to several tasks.  With fewer rows than shards some
    shards stay empty, and an empty table gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = write_version(
        docs.drop("shard", "slot")
        .select(F.struct("*").alias("doc"), F.col(order_by).alias("key"), size.alias("size"))
        .withColumn("read", F.monotonically_increasing_id())
        .repartitionByRange("key", "read")
        .sortWithinPartitions("key", "read")
        .select("doc", "size", F.monotonically_increasing_id().alias("place")),
        "sharded_documents",
    ).withColumn("part", F.shiftright("place", PLACE_BITS))

    # One row for each partition, so this window and the broadcasts below stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )

    upto = F.sum("size").over(Window.partitionBy("part").orderBy("place"))
    middle = F.col("bytes_before") + upto - F.col("size") / 2
    number = F.col("rows_before") + F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    numbered = placed.drop("doc").join(F.broadcast(parts), "part").select(
        "part", "place", F.floor(middle * n_shards / F.col("total")).cast("int").alias("shard"), number.alias("number")
    )
    # A shard is one stretch of each partition it lies in.  There are no more stretches than partitions and shards, so the
    # documents themselves are not moved again.
    stretches = numbered.groupBy("part", "shard").agg(
        F.min("place").alias("from"), F.max("place").alias("to"), F.min("number").alias("number")
    ).withColumn("start", F.min("number").over(Window.partitionBy("shard")))
    inside = (F.col("d.part") == F.col("s.part")) & F.col("d.place").between(F.col("s.from"), F.col("s.to"))
    return placed.alias("d").join(F.broadcast(stretches.alias("s")), inside).select(
        "d.doc.*", "s.shard", (F.col("s.number") - F.col("s.start") + F.col("d.place") - F.col("s.from")).alias("slot")
    )
