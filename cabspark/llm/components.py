"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that it reaches, for every linked id.

    ``links`` has ``a`` and ``b`` (long). Each round links every vertex's larger
    neighbours, then its smaller ones, to the smallest vertex it sees; rounds grow
    with the logarithm of the longest path. A round's links are written to the shared
    folder, so no plan grows and a lost executor costs one round at most. Smallest
    neighbours are pre-aggregated, and a vertex with very many links is split by
    the join's skew handling.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array("v", "u")).alias("v"), F.col("m").alias("u"))
        edges = saved(small.where("v != u").distinct(), "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
        state = new
