"""Pairing misspelt names with known ones without comparing all pairs.

Two names at most two edits apart become equal when up to two characters are deleted from each, so names are joined on
all the forms that such deletions leave, and only names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _without_one(text: Column) -> Column:
    """Every form that deleting one character leaves."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def shortened(text: Column) -> Column:
    """The text and every form that deleting one or two characters leaves."""
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def similar(names: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``name`` and ``known`` at most two insertions, deletions or replacements apart, with their ``distance``.

    Both tables have distinct texts in a column of that name.
    """
    met = names.select("name", F.explode(shortened(F.col("name"))).alias("form")).join(
        known.select("known", F.explode(shortened(F.col("known"))).alias("form")), "form"
    )
    pairs = met.select("name", "known").distinct().withColumn("distance", F.levenshtein("name", "known"))
    return pairs.filter(F.col("distance") <= MAX_EDITS)
