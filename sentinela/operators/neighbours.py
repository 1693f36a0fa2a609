"""The nearest of many points on the globe for each of many others, without comparing all pairs.

Points are put into the cells of a cubic grid around the unit sphere, so neither the poles nor the date line need care.
A point looks at its own cell and those around it; whatever lies outside is farther away than a cell is wide.  Points
that do not find enough that near look again in cells twice as wide, until one cell spans the sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.storage import write_version

EARTH_KM = 6371.0
#: Width of the first cells, about 50 km.
FIRST_CELL = 1 / 128


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere by the haversine formula; coordinates are in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(width: float) -> list[Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(points: DataFrame, donors: DataFrame, id_col: str, count: int = 1) -> DataFrame:
    """``id_col``, ``donor_id``, ``distance_km`` and ``rank`` (from 1) of the ``count`` nearest donors with other ids, or of as
    many as there are; ties go to the lesser id.

    Both tables have ``id_col`` (one row each), ``lat`` and ``lon``; rows that lack a coordinate neither search nor are
    found.  Points without any donor are left out.
    """
    columns = [F.col(id_col).alias("id"), F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")]
    placed = lambda df: df.select(*columns).filter("lat IS NOT NULL AND lon IS NOT NULL")
    searching, donors = placed(points), placed(donors)
    found, width = None, FIRST_CELL
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    while True:
        x, y, z = _cell(width)
        spread = searching
        for name, at in zip("xyz", (x, y, z)):
            spread = spread.withColumn("_step", F.explode(around)).withColumn(name, at + F.col("_step")).drop("_step")
        in_cells = donors.select(F.col("id").alias("donor_id"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *[c.alias(n) for n, c in zip("xyz", _cell(width))])
        km = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        near = Window.partitionBy("id").orderBy("distance_km", "donor_id")
        best = (
            spread.join(in_cells, ["x", "y", "z"])
            .filter("id <> donor_id")
            .select("id", "donor_id", km.alias("distance_km"))
            .withColumn("rank", F.row_number().over(near))
            .filter(F.col("rank") <= count)
            .groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "donor_id", "distance_km"))).alias("best"))
        )
        looked = write_version(searching.join(best, "id", "left"), "nearest_search")
        # An arc is a little longer than its chord; what lies outside the cells has a chord longer than their width.
        within = 2 * EARTH_KM * math.asin(min(1.0, width / 2)) * (1 - 1e-9)
        settled = F.coalesce(F.get("best", F.lit(count - 1))["distance_km"] <= within, F.lit(False)) | F.lit(width >= 2)
        ready = looked.filter(settled).select(F.col("id").alias(id_col), F.inline("best"))
        found = ready if found is None else found.unionByName(ready)
        searching = looked.filter(~settled).select("id", "lat", "lon")
        if width >= 2 or searching.isEmpty():
            return found
        width *= 2
