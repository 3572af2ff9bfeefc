"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component` (its least id) for every node of the edges (`a`, `b`).

    A round has two steps: each node's larger neighbours are linked to the least node it knows,
    then its smaller ones are. It ends when nothing changes, which leaves one star for each
    component. Each round's links are written to the shared folder, so a lost executor costs no
    earlier round. An edge from a node to itself counts for nothing.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        links = links.join(known, "b").select("a", F.least("b", "least").alias("b")).distinct()
        known = links.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(
            links.join(known, "a")
            .select(F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a")).alias("a"), "least")
            .withColumnRenamed("least", "b")
            .distinct()
        )
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
