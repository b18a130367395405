"""Connected components of a link table, as repeated joins and aggregations.

Alternating star contraction: every node hands its neighbours to the smallest
node it sees, until each component is a star around its smallest id. The
number of passes grows with the logarithm of a component's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.session import stage


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every id that has a link; component is the
    smallest id reachable. Null ends and self-links are ignored, repeated
    links count once; an empty table gives an empty result."""
    linked = links.where(F.col(a) != F.col(b))
    pairs = stage(linked.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct())
    before = None
    while True:
        both = pairs.select(F.col("big").alias("node"), F.col("small").alias("other")).union(
            pairs.select(F.col("small").alias("node"), F.col("big").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        outward = both.where("other > node").join(least, "node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        inner = outward.groupBy("node").agg(F.min("other").alias("least"))
        joined = outward.join(inner, "node")
        pairs = stage(joined.select(F.explode(F.array(
            F.struct(F.col("node").alias("big"), F.col("least").alias("small")),
            F.struct(F.col("other").alias("big"), F.col("least").alias("small")))).alias("p"))
            .select("p.*").where("big != small").distinct())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("big").alias("node"), F.col("small").alias("component")).union(
                pairs.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct())
        before = now
