"""Connected components of a large graph, as a union-find in rounds.

Every node points to a smaller or equal node of its component.  A round hooks each
node to the smallest node that any neighbour points to, then lets it follow the
pointer of the node it points to, which halves long chains.  Links and pointers
stay distributed; each round is cut off by a checkpoint, so a lost executor costs
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fantasy_spark.plans.storage import shared_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; ``root`` is the smallest node it can reach."""
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    pointers = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    pointers = pointers.checkpoint()
    while True:
        seen = pointers.select(F.col("node").alias("b"), F.col("root").alias("near"))
        hooks = both.join(seen, "b").groupBy("a").agg(F.min("near").alias("near"))
        hooked = pointers.join(hooks, pointers["node"] == hooks["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = (
            hooked.join(onward, "root")
            .select("node", F.least("root", "next").alias("root"), (F.least("root", "next") < F.col("old")).alias("moved"))
            .checkpoint()
        )
        pointers = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return pointers
