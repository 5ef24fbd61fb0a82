"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload


def _attach_smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """pairs(node, other) with ``low``: the smallest of node and its others."""
    low = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(low, "node").withColumn("low", F.least("node", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges(a, b)`` the smallest node it can reach, as (node, root).

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows.  The number of rounds grows with the logarithm of the
    longest path.  Every round is saved under ``spark.checkpoint.dir``, so plans stay short and a lost
    executor costs one round.  Nodes without an edge to another node are absent; no edges give no rows.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    links = save_and_reload(links, f"{folder}/0")
    state, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _attach_smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = large.where("node <> other").distinct()
        small = _attach_smallest_neighbour(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        step += 1
        links = save_and_reload(small.where("node <> other").distinct(), f"{folder}/{step}")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if seen == state:
            return links.select("node", F.col("other").alias("root"))
        state = seen
