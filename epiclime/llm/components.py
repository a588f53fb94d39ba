"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiclime.llm.stored import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of each node of ``edges`` (``u, v``); a component is named by its least node.

    Each step ties all larger neighbours of a node to its least neighbour, then
    all smaller ones; the links left at the end are stars around the least
    nodes.  Long chains halve with each step.  Only grouped minima and joins on
    a node are used, so a node with very many links is summed up before it is
    shuffled.  Self links and nulls are ignored; no edges give no rows.
    """
    links = stored(edges.where("u != v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v").distinct())
        large = stored(large, "links")
        small = large.join(_lowest(large), "u")
        links = stored(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(small.select("u", "low")).where("u != v").distinct(), "links")
