"""Joining rows to one value for each key when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.llm.columns import free_name

#: A key is hot if it holds more than one in so many of all rows, so there are never more hot keys than this.
SHARE = 10_000


def join_values(rows: DataFrame, values: DataFrame, key: str, weight: str, spread_by: Column) -> DataFrame:
    """Add the columns of ``values`` to the rows with the same ``key``; rows without a match get nulls.

    ``values`` has one row for each key, with ``weight`` saying how many rows hold it, and is read several times, so it
    should be a written table.  Hot keys are broadcast; their rows pass the shuffle for all others spread by the hash of
    ``spread_by`` and find nothing there.  A null key matches nothing.
    """
    fields = [c for c in values.columns if c != key]
    total = F.lit(values.agg(F.sum(weight)).first()[0] or 0)
    is_hot = F.col(weight) * SHARE > total
    hot, found, salt = free_name(rows, "_hot"), free_name(rows, "_found"), free_name(rows, "_salt")
    packed = F.struct(*fields)
    some = values.where(is_hot).select(F.col(key), packed.alias(hot))
    others = values.where(~is_hot).select(F.col(key), F.lit(0).alias(salt), packed.alias(found))
    spread = F.when(F.col(hot).isNull() & F.col(key).isNotNull(), 0).otherwise(1 + F.pmod(F.xxhash64(spread_by), F.lit(SHARE)))
    joined = rows.join(F.broadcast(some), key, "left").withColumn(salt, spread.cast("int")).join(others, [key, salt], "left")
    value = F.coalesce(hot, found)
    return joined.select(*(F.col(f"`{c}`") for c in rows.columns), *(value[f].alias(f) for f in fields))
