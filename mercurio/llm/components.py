"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    ``larger_only`` keeps the neighbours above the node; otherwise links run from the
    larger end and the node itself is linked too. Minima are pre-aggregated and joined
    back, so the many links of one node are never gathered in one place.
    """
    if larger_only:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        out = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        out = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            low.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node of its component.

    ``links`` holds two comparable columns; NULL ends and self links are ignored. Each
    round is checkpointed, which cuts the lineage and survives lost executors.
    """
    first, second = links.columns[:2]
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a != b").distinct().checkpoint()
    state = None
    for _ in range(max_rounds):
        links = _toward_minimum(_toward_minimum(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
