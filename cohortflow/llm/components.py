"""Connected components of a link table, by alternating star contractions.

Each round reconnects every node's larger neighbours, then its smaller ones, to
the smallest node it knows. The table ends as one star per component. Nodes with
very many links are safe: minima are taken map-side first, and the join that
follows has one row per node on one side, so an oversized node can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.sources.storage import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    smaller = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smaller.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node except each component's smallest.

    ``links`` has two columns of one type, in either order, repeats and self-links
    allowed; links with a missing end are left out. The component is named after
    its smallest node. An empty table gives an empty one.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
        .checkpoint()
    )
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    before = digest(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = digest(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "component")
