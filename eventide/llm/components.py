"""Connected groups of documents from links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Every linked id with the smallest id that it can reach: id, root.

    ``links`` has two id columns. In each round every id moves to the smallest id
    among itself and its neighbours, and that id's own choice in turn; the links
    between the chosen ids go to the next round. Only minima are taken, which tasks
    compute before the shuffle, so no id ever gathers its neighbours in one place.
    """
    a, b = links.columns
    edges = materialize(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct(), "links")
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("root")).limit(0)
    while not edges.isEmpty():
        both = edges.union(edges.select("high", "low"))
        near = materialize(both.groupBy(F.col("low").alias("id")).agg(F.min("high").alias("up")).select("id", F.least("id", "up").alias("up")), "near")
        moved = materialize(near.join(near.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", "top"), "moved")
        low, high = (moved.withColumnsRenamed({"id": side, "top": f"{side}_top"}) for side in ("low", "high"))
        edges = materialize(edges.join(low, "low").join(high, "high")
                            .select(F.least("low_top", "high_top").alias("low"), F.greatest("low_top", "high_top").alias("high"))
                            .where("low < high").distinct(), "links")
        before = roots.join(moved.withColumnRenamed("id", "root"), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
        fresh = moved.join(roots, "id", "left_anti").withColumnRenamed("top", "root")
        roots = materialize(before.union(fresh), "roots")
    return roots
