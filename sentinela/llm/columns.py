"""Adding result columns to tables whose own columns may have the same names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_fields(df: DataFrame, value: Column, fields: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """Add the named fields of the struct ``value`` as columns.

    A column of ``df`` that has the name of a field is replaced; columns named in ``drop`` are left out.
    """
    held = free_name(df, "_fields")
    gone = {c.lower() for c in (*fields, *drop)}
    kept = [c for c in df.columns if c.lower() not in gone]
    return df.withColumn(held, value).select(
        *(F.col(f"`{c}`") for c in kept), *(F.col(f"`{held}`")[f].alias(f) for f in fields)
    )
