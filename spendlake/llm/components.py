"""Connected components of a link table by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows of, until every component is a star around its smallest
node. Rounds grow with the logarithm of a component's size, not its diameter.
A round only takes minima per node and joins them back, so a node with many
links is pre-aggregated in every task and never gathered in one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.common import saved


def _minima(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.join(_minima(both), "u").where(F.col("v") > F.col("u"))
    return joined.select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """`links` lead from larger to smaller nodes."""
    joined = links.join(_minima(links), "u")
    ends = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
    return joined.select(F.inline(ends)).where(F.col("u") > F.col("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    `links` has columns u and v of one orderable type. Repeated links, both
    directions and links of a node with itself are fine.
    """
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    state, before = saved(ordered, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        state = saved(_small_star(_large_star(state)).distinct(), "links")
