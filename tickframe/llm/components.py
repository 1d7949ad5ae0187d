"""Connected components of a graph given by its links, without ever holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.sources.interim import stored


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``both_ways`` larger neighbours move, otherwise the node and its smaller ones. Minima are
    aggregated before the shuffle and joined back, so a hub's links may be split over tasks.
    """
    pairs = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn("least", F.least("least", "node"))
    met = pairs.join(smallest, F.col("high") == F.col("node"))
    if both_ways:
        moved = met.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = met.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label nodes with the smallest node they can reach.

    ``links`` has ``low`` and ``high`` with ``low < high``. Returns ``node`` and ``component`` for
    every node that has a link; for others the label is the node itself. Alternating stars need
    about as many rounds as the logarithm of the longest path.
    """
    links = stored(links.distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_toward_smallest(_toward_smallest(links, True), False))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
