"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.session import checkpoint_root


def linked_classes(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and class_id for every linked node; the class is its least node.

    Two alternating steps point nodes at smaller ones until nothing changes: first
    the larger neighbours of each node go to the least of its neighbourhood, then
    the smaller ones do. The number of steps grows with the logarithm of the longest
    chain. Least neighbours come from a grouped minimum and a join, so a node with
    very many links needs no task of its own. Null ends and self-links are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"{a} <> {b}").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        lower = edges.join(least, "u")
        edges = lower.select("v", "m").where("v <> m").union(least.select("u", "m")).toDF("u", "v").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("class_id")).union(edges.select("v", "v").distinct())
