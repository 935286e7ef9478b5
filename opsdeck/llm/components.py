"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the other) neighbours of every node on its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least")).withColumn("least", F.least("hub", "least"))
    near = edges.join(least, F.col("node") == F.col("hub"))
    if larger:
        moved = near.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = near.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return moved.where("node != root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node of its component, for all nodes but the roots.

    `edges` has two number columns, node and root, in any direction.  No node's neighbours are ever gathered in
    one place.  Each round is written to the shared folder; their number grows with the logarithm of the paths.
    """
    stars = staged(edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).where("node != root").distinct(), "stars")
    while True:
        again = stars.groupBy("node").count().where("count > 1").limit(1)
        below = stars.select(F.col("root").alias("node")).join(stars, "node", "left_semi").limit(1)
        if again.select("node").unionByName(below).isEmpty():
            return stars
        stars = staged(_star(_star(stars, True), False), "stars")
