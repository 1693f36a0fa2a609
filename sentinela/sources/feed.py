"""Per-disease weekly feed extracts, re-fetched every run.

Each fetch run re-delivers six years per (municipality, disease), so a week
recurs once per run and recent weeks are revised upward.  The helpers pick a
version per (geocode, disease, week), pivot diseases into columns, list
revisions, and find extracts a run missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.weeks import utc_date

FEED_DISEASES = ("dengue", "chikungunya", "zika")


def pick_version(feed: DataFrame, keys: list[str], latest: bool = True) -> DataFrame:
    """One row per ``keys``: the latest (or earliest) ``fetched_at``; ties keep the
    larger ``casos`` (null as 0).  ``casos`` becomes 0 when null."""
    order_time = F.col("fetched_at").desc() if latest else F.col("fetched_at").asc()
    w = Window.partitionBy(*keys).orderBy(
        order_time,
        F.coalesce("casos", F.lit(0)).desc(),
        *[F.col(c).asc_nulls_last() for c in ("se", "year", "data_ini_se", "casos_est") if c not in keys],
    )
    return (
        feed.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
        .withColumn("casos", F.coalesce("casos", F.lit(0)))
    )


def disease_columns(chosen: DataFrame, keys: list[str], names: dict[str, str] | None = None) -> list[Column]:
    """Conditional sums, one per feed disease, named by ``names`` (default: the disease)."""
    names = names or {d: d for d in FEED_DISEASES}
    return [
        F.coalesce(F.sum(F.when(F.col("disease") == d, F.col("casos"))), F.lit(0)).alias(names[d])
        for d in FEED_DISEASES
    ]


def pivot_latest(feed: DataFrame) -> DataFrame:
    """Latest counts per (geocode, data_ini_se) with one column per disease and a total."""
    chosen = pick_version(feed, ["geocode", "disease", "data_ini_se"])
    return (
        chosen.groupBy("geocode", "data_ini_se")
        .agg(F.min("se").alias("se"), *disease_columns(chosen, []))
        .withColumn("total", F.col("dengue") + F.col("chikungunya") + F.col("zika"))
    )


def revisions(feed: DataFrame) -> DataFrame:
    """Feed weeks whose count changed between the first and latest fetch."""
    rows = feed.filter(F.col("casos").isNotNull())
    g = rows.groupBy("geocode", "disease", "data_ini_se").agg(
        F.min(F.struct("fetched_at", (-F.col("casos")).alias("neg"))).alias("_first"),
        F.max(F.struct("fetched_at", "casos")).alias("_last"),
        F.count_distinct("fetched_at").alias("n_fetches"),
    )
    first = -F.col("_first.neg")
    last = F.col("_last.casos")
    return g.filter(first != last).select(
        "geocode",
        "disease",
        "data_ini_se",
        first.alias("first_casos"),
        last.alias("last_casos"),
        (last - first).alias("delta"),
        "n_fetches",
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def grid_gaps(feed: DataFrame, years_back: int = 5) -> DataFrame:
    """Expected (geocode, fetch_date, disease, year) extracts with no row in the run.

    A run is a (geocode, UTC fetch date); it should hold every feed disease for
    its fetch year and the ``years_back`` years before it.
    """
    fetched = feed.select("geocode", utc_date("fetched_at").alias("fetch_date"), "disease", "year")
    runs = fetched.select("geocode", "fetch_date").distinct()
    diseases = F.array(*[F.lit(d) for d in FEED_DISEASES])
    expected = runs.select("geocode", "fetch_date", F.explode(diseases).alias("disease")).select(
        "geocode",
        "fetch_date",
        "disease",
        F.explode(F.sequence(F.year("fetch_date") - years_back, F.year("fetch_date"))).alias("year"),
    )
    present = fetched.distinct()
    return expected.join(present, ["geocode", "fetch_date", "disease", "year"], "left_anti")
