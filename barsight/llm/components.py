"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsight.sources.catalog import stage_table


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a``, ``b``) the smallest node it is connected with: ``node``, ``root``.

    Alternates two steps until nothing changes: each node's larger neighbours
    move over to its smallest neighbour, then its smaller ones do.  The number of
    rounds grows with the logarithm of the longest chain, no step gathers a
    node's neighbours, and each round's links are written to the checkpoint folder.
    """
    links = stage_table(_ordered(links), "links")
    before = None
    while True:
        links = stage_table(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        before = state


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least.select("a", "least")))
