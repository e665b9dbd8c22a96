"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import stored


#: The links of a vertex are spread over so many tasks when they are joined.
SALTS = 8


def _with_least(links: DataFrame) -> DataFrame:
    """Directed links (u, v) with ``least``, the smallest vertex linked from u."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    spread = least.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))
    return links.withColumn("salt", F.pmod(F.hash("v"), F.lit(SALTS))).join(spread, ["u", "salt"]).drop("salt")


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``root`` (the smallest vertex reachable) for every linked vertex but the roots.

    ``links`` has columns ``a`` and ``b`` of one orderable type; order,
    repeats and loops don't matter, nulls link nothing. Rounds of two steps
    replace links by shorter ones: first every vertex links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The components stay the same, and the links end as stars around the roots
    after a number of rounds that grows with the logarithm of the size. Each
    round is written to shared storage.
    """
    ordered = lambda u, v: F.struct(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    down = links.filter("a <> b").select(ordered(F.col("a"), F.col("b")).alias("link")).select("link.*").distinct()
    down = stored(down, "links")
    state = None
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        larger = larger.distinct()
        smaller = _with_least(larger)
        joined = smaller.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        down = stored(joined.union(smaller.select("u", F.col("least").alias("v"))).distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            return down.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
        state = now
