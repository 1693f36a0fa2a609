"""Constraint audits and coverage reports over stored tables.

Storage here is plain files, which enforce no keys; the audit returns every
violation as rows instead (a clean table gives none).  Each rule is one
aggregation or anti-join, so audits run on tables of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rows(df: DataFrame, table: str, rule: str, key: Column, n: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key"), n.alias("n_rows"))


def duplicate_keys(df: DataFrame, table: str, rule: str, cols: Sequence[str], key_text: Column) -> DataFrame:
    """Key values held by more than one row (rows with a null key part excluded)."""
    keyed = df.filter(" AND ".join(f"{c} IS NOT NULL" for c in cols))
    g = keyed.groupBy(*cols).agg(F.count("*").alias("_n")).filter("_n > 1")
    return _rows(g.withColumn("_k", key_text), table, rule, F.col("_k"), F.col("_n"))


def null_keys(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row counting the rows whose key has a null part, if any."""
    bad = df.filter(" OR ".join(f"{c} IS NULL" for c in cols))
    g = bad.agg(F.count("*").alias("_n")).filter("_n > 0")
    return _rows(g, table, "null_key", F.lit(""), F.col("_n"))


def missing_references(df: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Values of ``col`` absent from the parent, with the rows holding each."""
    orphans = df.filter(F.col(col).isNotNull()).join(
        parent.select(F.col(parent_col).alias(col)), col, "left_anti"
    )
    g = orphans.groupBy(col).agg(F.count("*").alias("_n"))
    return _rows(g, table, "foreign_key", F.col(col).cast("string"), F.col("_n"))


def coverage(df: DataFrame, key: str, date_col: str = "date") -> DataFrame:
    """Rows, first and last date per key, plus a total row (key null, is_total true)."""
    g = df.rollup(key).agg(
        F.count("*").alias("n_rows"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.grouping(key).alias("_g"),
    )
    return g.select(key, (F.col("_g") == 1).alias("is_total"), "n_rows", "first_date", "last_date")
