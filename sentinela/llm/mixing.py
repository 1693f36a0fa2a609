"""Mixing sources to target weights without sorting documents.

Each source gets a target number of words.  Documents carry a hash; a source takes those whose hash lies below its
threshold, on top of as many whole copies of the source as its target holds.  Thresholds come from histograms:
words summed by source and hash bucket show the bucket in which the target is reached, and only that bucket is
divided again, until its documents stand apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.operators.ranking import global_row_number
from sentinela.storage import write_version

#: Bits of the hash that each histogram divides by, and how many histograms follow each other.
LEVEL_BITS, LEVELS = 12, 4


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources weigh ``weights`` in turn, by code point, null last, and share the sum of all sizes by weight.  No target
    is above ``most_copies`` times its source; the excess goes to the others by weight until none is above.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()])
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    capped = write_version(
        ranked.select("source", "source_size", turn.cast("double").alias("weight"), (F.col("source_size") * float(most_copies)).alias("cap")),
        "source_weights",
    )
    # What a source of weight 1 gets.  It rises as sources reach their caps, until no further one does.
    level, n_full = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("cap")
        state = capped.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if state[3] == n_full or not state[2]:
            break
        n_full, level = state[3], (state[0] - (state[1] or 0.0)) / state[2]
    return capped.select("source", "source_size", F.least(F.col("cap"), F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
    id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the document.

    The same documents are taken whenever the same table is mixed.  What a source gives misses its target by half a
    document at most, unless several rows have one id; such rows are taken or left together.  Documents without a
    source form a source of their own.  Columns that have the name of a result are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("doc"),
        F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.lit("mix"), id_col).alias("hash"),
    )
    sizes = write_version(rows.select("source", "size", "hash"), "mixing_sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # threshold: the hash prefix below which a source takes one more copy; open: what is still to be taken behind it.
    sources = source_targets(totals, weights, most_copies).select(
        "*", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("whole")
    ).select("*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("open"), F.lit(0).cast("long").alias("threshold"))
    sources = write_version(sources, "mixing_thresholds")

    for level in range(1, LEVELS + 1):
        prefix = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level)
        inside = sizes.alias("d").join(
            sources.select(F.col("source").alias("s"), "open", "threshold"), F.col("source").eqNullSafe(F.col("s"))
        ).where(F.shiftright(prefix, LEVEL_BITS) == F.col("threshold"))
        histogram = inside.groupBy("s", "open", prefix.alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        # The bucket in which the target is reached, or, in the last histogram, the end nearest to the target.
        edge = F.min(F.when(F.col("upto") > F.col("open"), F.col("bucket")))
        if level == LEVELS:
            edge = F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("open"), F.col("bucket") + 1))
        reached = histogram.withColumn("upto", upto).groupBy("s").agg(
            edge.alias("edge"), F.max(F.when(F.col("upto") <= F.col("open"), F.col("upto"))).alias("taken")
        )
        below = F.shiftleft("threshold", LEVEL_BITS)
        sources = write_version(
            sources.join(reached, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "whole",
                (F.col("open") - F.coalesce("taken", F.lit(0))).alias("open"),
                F.coalesce("edge", below).alias("threshold"),
            ),
            "mixing_thresholds",
        )

    more = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS) < F.col("threshold")
    return rows.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc.*", "size", "source_size", "target", (F.col("whole") + more.cast("long")).alias("copies")
    )


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
