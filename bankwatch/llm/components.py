"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for each node on a link ``(a, b)``.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are linked to its smallest neighbour. The number of links never grows, and the number of
    rounds grows with the logarithm of the longest chain. Links with a NULL end or between a node
    and itself are ignored; nodes without a link do not appear.
    """
    pairs = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
                          F.countDistinct("u")).first()
        if state[0] == 0 or (state[0] == state[2] and state == before):
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        pairs = saved(small.union(lowest.select("u", "m")).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
