"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.storage import write_version


def _towards_least(edges: DataFrame) -> DataFrame:
    """Give each ``a`` its least neighbour, itself included, as ``least`` on all of its edges.

    Least neighbours are found with partial aggregation and joined back, so a node with very many neighbours does not
    gather in one task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    return edges.join(least, F.col("a") == F.col("node")).drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the least node of its component, for every node of the edges (``a``, ``b``) but roots.

    Two steps alternate until nothing changes: each node hands its greater neighbours to its least one, then its
    lesser neighbours.  The number of passes grows with the logarithm of the size of the largest component.  Every
    pass is written to shared storage, which cuts its lineage.  Loops and repeated edges are harmless.
    """
    down = lambda e: e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, edges = None, write_version(down(edges), "component_edges")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = down(_towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        lesser = _towards_least(greater)
        edges = write_version(
            down(lesser.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(lesser.select("a", F.col("least").alias("b")))),
            "component_edges",
        )
