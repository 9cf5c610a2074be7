"""Connected components by alternating star operations, and the ends of chains by doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelens.llm.common import add_salt, attach_totals, materialize, totals_per_key


def _with_least(edges: DataFrame) -> DataFrame:
    """Directed edges (a, b) with the least of a's neighbours; hubs are split over salts."""
    salted = add_salt(edges, "b")
    least = totals_per_key(salted, ["a"], least=F.min("b"))
    return attach_totals(salted, least, ["a"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), the component being its smallest id.

    Each round links all larger neighbours of a node to its least one, then all smaller ones, until
    every node but the least of its component has one link, to that one.  The number of rounds grows with the
    logarithm of the longest chain.  Links of a node with itself and repeated links are harmless.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    while True:
        tops = edges.select("b").distinct()
        if edges.select("a").unionAll(tops).groupBy("a").count().where("count > 1").isEmpty():
            return edges.toDF("id", "component").unionByName(tops.select(F.col("b").alias("id"), F.col("b").alias("component")))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _with_least(large)
        edges = materialize(small.select("a", F.col("least").alias("b"))
                            .unionByName(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .distinct(), "links")


def follow_chains(steps: DataFrame) -> DataFrame:
    """(id, end): the end of each id's chain, from (id, next); chains may not form rings.

    Each round doubles the steps taken.
    """
    chain = steps.select("id", F.col("next").alias("end"))
    while True:
        ahead = materialize(chain.join(chain.select(F.col("id").alias("end"), F.col("end").alias("further")), "end", "left"),
                            "chains")
        chain = ahead.select("id", F.coalesce("further", "end").alias("end"))
        if ahead.where("further IS NOT NULL").isEmpty():
            return chain
