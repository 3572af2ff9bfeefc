"""Connected groups in a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.sources.sinks import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """`node` and `group_id`, the least node it is connected to, for every node of the links (`a`, `b`).

    Each round points every node at the least node that it or a neighbour points at, then at what
    that one points at, so that distances halve. Each round is written to the shared folder, so
    a lost executor costs none of the earlier ones. A node linked only to itself is a group of its own.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.distinct())
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("group_id")))
    while True:
        near = (
            both.join(groups.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("group_id").alias("_near"))
        )
        nearer = groups.join(near, "node").select("node", "group_id", F.least("group_id", "_near").alias("_near"))
        onward = groups.select(F.col("node").alias("_near"), F.col("group_id").alias("_onward"))
        least = F.least("_near", "_onward")
        moved = stored(
            nearer.join(onward, "_near").select("node", least.alias("group_id"), (least < F.col("group_id")).alias("_moved"))
        )
        groups = moved.select("node", "group_id")
        if moved.where("_moved").isEmpty():
            return groups
