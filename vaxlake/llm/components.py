"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.shared import checkpointed, with_group_minimum


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("node", "root"), F.lit(2 ** 31)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node but the roots themselves.

    ``links`` holds 64-bit columns ``a`` and ``b``. Each pass hangs every
    node's larger neighbours, then its smaller ones, on the smallest
    neighbour, until nothing changes; the passes grow with the logarithm of
    the longest chain. The neighbours of a node with very many links are
    spread over many tasks.
    """
    stars = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    seen = _signature(stars)
    while True:
        both = stars.union(stars.select("root", "node")).toDF("hub", "other")
        larger = (with_group_minimum(both, "hub", "other", "other", "low").where("other > hub")
                  .select(F.col("other").alias("node"), F.least("hub", "low").alias("root")).distinct())
        smaller = with_group_minimum(larger, "node", "root", "root", "low")
        stars = checkpointed(smaller.select("node", F.col("low").alias("root")).union(
            smaller.where("root != low").select("root", "low")).distinct())
        now = _signature(stars)
        if now == seen:
            return stars
        seen = now
