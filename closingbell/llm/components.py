"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.shared import stored


def _joined_to_lowest(pairs: DataFrame, low: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the lowest neighbour of each node.

    ``low`` is stored first, so that a node with very many pairs can be split.
    """
    return pairs.join(stored(low, "lowest-neighbours"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node but those.

    ``links`` holds pairs of long ids, in any order and repeated at will. Each
    round hangs the larger neighbours of every node under its smallest one, then
    the smaller ones; the number of rounds grows with the logarithm of the size.
    """
    first, second = links.columns
    pairs = stored(
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
        .distinct(), "component-links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.withColumnRenamed("other", "component")
        before = state
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        larger = stored(
            _joined_to_lowest(both, low).where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct(), "larger-stars")
        low = larger.groupBy("node").agg(F.min("other").alias("low"))
        under = _joined_to_lowest(larger, low)
        pairs = stored(
            under.where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
            .unionByName(low.withColumnRenamed("low", "other")).distinct(), "smaller-stars")
