"""Connected components of a large set of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.sources.io import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its least node.

    Each round points the greater neighbours of a node at the least node known near it,
    then does the same for the lesser ones, so chains shorten by a factor per round. It
    ends when a round changes nothing, however long that takes. Links with a null end are
    ignored. Every round is written to the shared checkpoint folder, so a lost executor
    repeats one round at most.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).filter("node <> near").distinct()
    edges = stage(edges, "components")
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        outward = both.filter("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        outward = stage(outward.distinct(), "components")
        least = outward.groupBy("node").agg(F.min("near").alias("least"))
        inward = outward.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))).alias("e")
        )
        contracted = stage(inward.select("e.*").filter("node <> near").distinct(), "components")
        moved = contracted.exceptAll(edges).limit(1).count() + edges.exceptAll(contracted).limit(1).count()
        edges = contracted
        if not moved:
            break
    nodes = edges.select("node", F.col("near").alias("component"))
    return nodes.unionByName(edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
