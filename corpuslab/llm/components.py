"""Connected components of links between 64-bit ids, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.session import cut_lineage


def _roots(parents: DataFrame) -> DataFrame:
    """``id, component`` with every id's last ancestor; each pass halves the way still to go."""
    while True:
        ahead = parents.select(F.col("id").alias("component"), F.col("component").alias("ahead"))
        moved = cut_lineage(parents.join(ahead, "component").select("id", F.col("ahead").alias("component"), F.col("component").alias("old")))
        parents = moved.select("id", "component")
        if moved.filter("component <> old").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every end of ``links`` (columns ``a``, ``b``); the component is its smallest id.

    In each round an id joins its smallest neighbour, if that is smaller than
    itself, and what has joined becomes one id. An id that has only larger
    neighbours is joined in this round or joins in the next, so two rounds at
    least halve the ids that still have links, whatever the links' shape. A
    link costs one row each way, so no row or group grows with a hub's links.
    """
    left, now = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()), None
    while True:
        joined = _roots(cut_lineage(left.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component"))))
        ends = [joined.select(F.col("id").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"]
        left = cut_lineage(left.join(ends[0], "a").join(ends[1], "b").filter("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct())
        if now is None:
            now = joined
        else:
            now = cut_lineage(now.join(ends[0], F.col("component") == F.col("a"), "left").select("id", F.coalesce("of_a", "component").alias("component")))
        if left.isEmpty():
            return now
